"""Networks: gradients, folds trained side by side, and runs that go on where they stopped."""

from __future__ import annotations

import os

import numpy as np

from tabular_lab.operators import network

__all__ = []
FEATURES = ["x", "y", "noise"]


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    x, label = rng.normal(size=(9, 4)), rng.integers(0, 2, 9)
    weights = network.first_weights(4, 1) + rng.normal(0, 0.05, len(network.first_weights(4, 1)))

    def loss(w):
        p = network.outputs(w, x)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    slope = network.gradient(weights, x, label)
    for i in rng.choice(len(weights), 200, replace=False):
        nudge = np.zeros_like(weights)
        nudge[i] = 1e-6
        assert abs((loss(weights + nudge) - loss(weights - nudge)) / 2e-6 - slope[i]) < 1e-6
