"""Model jobs on the small tables: one row per test case, all steps of the reports, worked out again here."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from tabular_lab.plans import  networks
from tabular_lab.plans.cases import MEASUREMENTS
from tabular_lab.plans.splits import split_cases

CURVES = ["confusion_percent", "roc_points", "precision_recall_points"]


def majority(labels) -> float:
    return max(np.mean(labels), 1 - np.mean(labels))


@pytest.mark.parametrize(
    ("job", "test_size"),
    [(networks.mlp_classify, Fraction(1, 5))],
)
def test_every_test_case_is_scored(spark, small, job, test_size):
    split = split_cases(spark, small, test_size)
    rows = job(spark, small).collect()
    assert sorted((r.id, r.label) for r in rows) == sorted(map(tuple, split.filter("split = 'test'").select("id", "label").collect()))
    assert len(rows) == -(-split.count() * test_size // 1)
    assert all(r.prediction == (r["margin"] > 0 if "margin" in r else r["score"] > 0.5) for r in rows)
    assert np.mean([r.prediction == r.label for r in rows]) >= majority([r.label for r in rows]) + 0.1


def test_network_folds(spark, small):
    train = split_cases(spark, small).filter("split = 'train'").count()
    rows = sorted(networks.mlp_cross_validate(spark, small).collect())
    assert [(r.fold, r.n) for r in rows] == [(i, train // 5 + (i < train % 5)) for i in range(5)]
    assert all(r.accuracy > 0.8 for r in rows)


def plain_votes(train, test, k):
    """Share of positives among the k nearest rows, by comparing every pair."""
    features = train[MEASUREMENTS].to_numpy()
    mean, deviation = features.mean(0), features.std(0)
    own, other = (test[MEASUREMENTS].to_numpy() - mean) / deviation, (features - mean) / deviation
    far = np.round(np.sqrt(((own[:, None] - other[None]) ** 2).sum(2)), 9)
    return np.array([train.label.to_numpy()[np.lexsort((train.id, row))[:k]].mean() for row in far])
