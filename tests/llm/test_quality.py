"""The quality trees against a plain walk, on held-out documents, and on odd rows."""

import os

import numpy as np

from tabular_lab.llm import jobs, quality


def test_rows_walk_all_trees():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3_000, 4)).astype(np.float32)
    answers = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    forest = quality.boost(rows[:2_000], answers[:2_000])
    scores = forest.scores(rows)
    assert ((scores[2_000:] > 0.5) == answers[2_000:]).mean() > 0.95
    for row, score in zip(rows[:50], scores, strict=False):
        total = forest.base
        for node in forest.roots.tolist():
            while forest.child[node] != node:
                node = forest.child[node] + int(row[forest.feature[node]] > forest.limit[node])
            total += forest.value[node]
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-9


def test_statistics():
    empty, line, again = quality.measure([b"", b"Ab 1, ab\nAb 1, ab\n", b"x x x x x x x x"])
    assert not empty.any()
    of = dict(zip(quality.STATISTICS, line.tolist(), strict=True))
    assert np.isclose(of["repeated lines"], 0.5) and np.isclose(of["distinct words"], 0.5) and np.isclose(of["digits"], 2 / 18)
    assert np.isclose(again[quality.STATISTICS.index("repeated neighbours")], 7 / 8)
    assert np.isclose(again[quality.STATISTICS.index("repeated runs of five")], 3 / 4)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    rows = jobs.text_quality(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 500 and rows.score.between(0, 1).all()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert (good.predicted == 1).mean() > 0.99
    assert (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.95


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 0), (1, "a b", 0), (None, "", 1), (2, "é" * 300_000, 1)], "id long, body string, __label int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "id long, good int")
    forest = quality.fit(rows, "id", "body", labels, "id", "good")
    scores = [r.s for r in rows.select(quality.score(rows.body, forest).alias("s")).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    unlearned = quality.fit(rows, "id", "body", labels.limit(0), "id", "good")
    assert rows.select(quality.score(rows.body, unlearned).alias("s")).first().s == 0.5
    assert rows.limit(0).select(quality.score(rows.body, forest)).count() == 0
