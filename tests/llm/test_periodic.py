"""Periodic runs against a search of every period, over small made-up texts."""

import numpy as np

from tabular_lab.llm import periodic


def plain_runs(words):
    """Every period tried on its own; of periods with the same stretch the smallest counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = np.random.default_rng(5)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 100, ["b", *["a"] * 30, "b", *["a"] * 31], ["a", "b", "c"] * 8, ["a", "b", "c"] * 7]
    for _ in range(400):
        letters = rng.integers(2, 5)
        text = []
        for _ in range(rng.integers(1, 5)):
            period = rng.integers(0, letters, rng.integers(1, 30)).tolist()
            text += (period * rng.integers(1, 9))[: rng.integers(20, 120)]
            text += rng.integers(0, 50, rng.integers(0, 12)).tolist()
        texts.append([f"w{w}" for w in text])
    return texts


def test_runs_equal_a_plain_search():
    texts = made_up_texts()
    found = periodic.text_runs([" ".join(t).encode() for t in texts])
    for text, runs in zip(texts, found, strict=True):
        assert runs == plain_runs(text), text


def test_long_periods():
    rng = np.random.default_rng(1)
    period = [str(w) for w in rng.integers(0, 10**6, 7_001)]
    text = (["x"] * 50 + period * 4)[:-13]
    assert periodic.text_runs([" ".join(text).encode()]) == [[(0, 50, 1), (50, len(text), 7_001)]]


def test_every_row_is_answered(spark):
    # A no-break space is part of a word.
    repeated = " ".join(["a\u00a0b", "c"] * 20)
    rows = spark.createDataFrame([(1, repeated, 0), (1, repeated, 0), (2, None, 0), (None, " \t", 0), (3, "x  y\nz", 0)], "id long, body string, key int")
    found = periodic.periodic_runs(rows, "id", "body").collect()
    assert sorted((r.key or 0, [tuple(run) for run in r.runs], r.collapsed) for r in found) == [
        (0, [], ""), (1, [(0, 40, 2)], "a\u00a0b c"), (1, [(0, 40, 2)], "a\u00a0b c"), (2, [], ""), (3, [], "x y z"),
    ]
    assert periodic.periodic_runs(rows.limit(0), "id", "body").count() == 0
