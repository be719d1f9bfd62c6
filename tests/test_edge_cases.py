"""Small made-up tables whose right results are worked out by hand or by separate code."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pytest
from tabular_lab.operators.metrics import fit_sigmoid


def test_sigmoid_has_no_slope_left(spark):
    rng = np.random.default_rng(4)
    margin = rng.normal(0, 3, 300)
    label = (rng.random(300) < 1 / (1 + np.exp(-1.3 * margin + 0.4))).astype(int)
    n, a, b = fit_sigmoid(spark.createDataFrame(list(zip(margin.tolist(), label.tolist())), "m double, y int"), "m", "y")
    p = label.sum()
    slope = np.where(label == 1, (p + 1) / (p + 2), 1 / (300 - p + 2)) - 1 / (1 + np.exp(a * margin + b))
    assert n == 300 and a < 0 and abs(slope.sum()) < 1e-6 and abs((slope * margin).sum()) < 1e-6
    assert fit_sigmoid(spark.createDataFrame([], "m double, y int"), "m", "y") == (0, None, None)
