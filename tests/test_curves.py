"""Curve metrics of small groups against plain loops, with ties, one class, and no scores at all."""

from __future__ import annotations

import numpy as np
import pytest

from tabular_lab.operators import metrics


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(5)
    rows = [("a", float(rng.integers(0, 9)), int(rng.integers(0, 2))) for _ in range(60)] + [("a", None, 1)]
    # One score far from all others.
    rows += [("far", float(s), int(rng.random() < s)) for s in rng.random(3_000)] + [("far", 1e9, 1)]
    rows += [("ones", 0.5, 1), ("ones", 0.7, 1), ("unscored", None, 1), ("unscored", None, 0)]
    return spark.createDataFrame(rows, "run string, score double, label int").repartition(7)


def areas(rows):
    pos, neg = (np.array([s for s, label in rows if s is not None and label == one]) for one in (1, 0))
    scores = np.append(pos, neg)
    area = np.mean((pos[:, None] > neg) + (pos[:, None] == neg) / 2) if len(pos) and len(neg) else None
    return area, np.mean([(pos >= s).sum() / (scores >= s).sum() for s in pos]) if len(pos) else None


def test_areas_have_a_row_for_each_group(spark, scored):
    rows = scored.collect()
    exact = {run: areas([(r.score, r.label) for r in rows if r.run == run]) for run in ("a", "far", "ones", "unscored")}
    # Several ranges to a group, and one for all.
    for partitions in (8, 1):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            found = {r.run: (r.roc_auc, r.average_precision) for r in metrics.curve_areas(scored, ["run"]).collect()}
            curve = metrics.roc_curve(scored, ["run"]).filter("run = 'a'").orderBy("point").collect()
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
            spark.conf.set("spark.sql.shuffle.partitions", 8)
        assert found.keys() == exact.keys()
        for run, pair in exact.items():
            assert found[run] == pytest.approx(pair)
        assert [r.point for r in curve] == list(range(len(curve))) and (curve[0].fpr, curve[-1].tpr) == (0, 1)
        # Points that the curve leaves out lie on it.
        assert np.trapezoid([r.tpr for r in curve], [r.fpr for r in curve]) == pytest.approx(exact["a"][0])
    binned = {r.run: r.roc_auc for r in metrics.roc_auc_binned(scored, ["run"]).collect()}
    assert binned["ones"] is None and binned["unscored"] is None
    assert all(abs(binned[run] - exact[run][0]) < 0.005 for run in ("a", "far"))


def test_curves_of_a_group_without_scores(scored):
    none = scored.filter("run = 'unscored'")
    assert [tuple(r) for r in metrics.pr_curve(none, ["run"]).collect()] == [("unscored", None, 1.0, 0.0)]
    assert [tuple(r) for r in metrics.roc_curve(none, ["run"]).collect()] == [("unscored", 0, np.inf, 0, 0, None, None)]
