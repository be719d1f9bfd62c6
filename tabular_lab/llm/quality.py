"""How good a text is, told by gradient-boosted trees from statistics of the whole text.

The trees learn from labelled texts. Values are sorted into a fixed number of bins first, so that a
split is found in histograms. All trees lie in one set of arrays, and all rows walk down all trees
together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm.words import hash_runs, hash_words, mix, slices
from tabular_lab.llm.workers import prepare_workers

#: Labelled texts that the trees learn from; of more, as many are drawn by the hash of their key.
LABELLED = 20_000
BINS = 64

STATISTICS = (
    "bytes", "words", "lower", "upper", "digits", "sentence marks", "other marks", "beyond ASCII", "bytes a word",
    "distinct words", "most frequent word", "repeated neighbours", "repeated runs of five", "lines", "repeated lines",
)

_byte = np.arange(256)
_KINDS = np.stack([
    (_byte >= 97) & (_byte <= 122),
    (_byte >= 65) & (_byte <= 90),
    (_byte >= 48) & (_byte <= 57),
    np.isin(_byte, list(b".,;:!?'\"-")),
    (_byte > 32) & (_byte < 127) & ~np.isin(_byte, [i for i in range(128) if chr(i).isalnum()] + list(b".,;:!?'\"-")),
    _byte >= 192,
])


def _share(counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    return counts / np.maximum(of, 1)


def _distinct(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different hashes each text has, and how often its most frequent one occurs."""
    order = np.argsort(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), kind="stable")
    ordered, owner = hashes[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    often = np.diff(np.append(np.flatnonzero(new), len(order)))
    top = np.zeros(size, np.int64)
    np.maximum.at(top, owner[new], often)
    return np.bincount(owner[new], minlength=size), top


def measure(texts: list[bytes]) -> np.ndarray:
    """The STATISTICS of each text, one row a text; all are 0 for an empty one."""
    n = len(texts)
    size = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(n), size)
    data = np.frombuffer(b"".join(texts), np.uint8)
    kinds = [np.bincount(owner[kind[data]], minlength=n) for kind in _KINDS]
    words, bounds = hash_words(texts, fold_case=False)
    count = np.diff(bounds)
    text = np.repeat(np.arange(n), count)
    different, top = _distinct(words, text, n)
    same_text = text[1:] == text[:-1]
    neighbours = np.bincount(text[1:][same_text & (words[1:] == words[:-1])], minlength=n)
    runs = hash_runs(words, 5)
    whole = text[: len(runs)] == text[4:] if len(runs) else np.zeros(0, bool)
    run_text = text[: len(runs)][whole]
    run_count = np.bincount(run_text, minlength=n)
    run_different, _ = _distinct(runs[whole], run_text, n)
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    line_count = np.array([len(found) for found in lines])
    repeated = line_count - [len(set(found)) for found in lines]
    columns = [
        np.log1p(size), np.log1p(count), *(_share(k, size) for k in kinds), _share(size, count), _share(different, count), _share(top, count),
        _share(neighbours, count), _share(run_count - run_different, run_count), np.log1p(line_count), _share(repeated, line_count),
    ]
    return np.stack(columns, 1).astype(np.float32)


@dataclass(frozen=True)
class Forest:
    """Boosted trees in flat arrays.

    A row goes from node i to ``child[i]``, or to the node after it if its ``feature[i]`` is above
    ``limit[i]``. A leaf leads to itself. ``roots`` are the trees' first nodes.
    """

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row."""
        node = np.tile(self.roots, (len(rows), 1))
        every = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = self.child[node] + (rows[every, self.feature[node]] > self.limit[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(1))))


def boost(rows: np.ndarray, answers: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 1.0) -> Forest:
    """Fit trees to the logistic loss, level by level from histograms of BINS bins.

    ``least`` is the curvature that each side of a split must hold. Without rows, every score is 0.5.
    """
    total, width = rows.shape
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower") if total else np.zeros((BINS - 1, width))
    codes = np.stack([np.searchsorted(cuts[:, f], rows[:, f], "left") for f in range(width)], 1)
    share = (answers.sum() + 1) / (total + 2)
    base = float(np.log(share / (1 - share)))
    margin = np.full(total, base)
    feature, limit, child, value, roots = [], [], [], [], []

    def add() -> int:
        feature.append(0), limit.append(np.inf), child.append(len(child)), value.append(0.0)
        return len(child) - 1

    offsets = np.arange(width) * BINS
    for _ in range(trees if total else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = answers - p, np.maximum(p * (1 - p), 1e-9)
        level, where = [add()], np.zeros(total, np.int64)
        roots.append(level[0])
        at = np.full(total, level[0])
        for _ in range(depth):
            if not level:
                break
            open_rows = np.flatnonzero(where >= 0)
            keys = ((where[open_rows, None] * width * BINS) + offsets + codes[open_rows]).ravel()
            bins = len(level) * width * BINS
            histogram = lambda v: np.bincount(keys, np.repeat(v[open_rows], width), bins).reshape(len(level), width, BINS)
            below_slope, below_curve = histogram(slope).cumsum(2), histogram(curve).cumsum(2)
            all_slope, all_curve = below_slope[:, :, -1:], below_curve[:, :, -1:]
            quality = lambda s, c: s**2 / (c + 1.0)
            gain = quality(below_slope, below_curve) + quality(all_slope - below_slope, all_curve - below_curve) - quality(all_slope, all_curve)
            gain[(below_curve < least) | (all_curve - below_curve < least)] = 0
            best = gain[:, :, :-1].reshape(len(level), -1).argmax(1)
            below, nodes = np.full(len(level), -1), []
            for i, node in enumerate(level):
                f, cut = divmod(int(best[i]), BINS - 1)
                if gain[i, f, cut] > 1e-6:
                    feature[node], limit[node], child[node] = f, float(cuts[cut, f]), add()
                    add()
                    below[i] = len(nodes)
                    nodes += [child[node], child[node] + 1]
            step = below[where[open_rows]]
            moving, step = open_rows[step >= 0], step[step >= 0]
            parent = at[moving]
            up = rows[moving, np.array(feature)[parent]] > np.array(limit)[parent]
            where[:] = -1
            where[moving] = step + up
            at[moving] = np.array(child)[parent] + up
            level = nodes
        leaf_slope, leaf_curve = np.bincount(at, slope, len(value)), np.bincount(at, curve, len(value))
        for node in np.unique(at).tolist():
            value[node] = rate * float(leaf_slope[node] / (leaf_curve[node] + 1.0))
        margin += np.array(value)[at]
    arrays = (np.array(feature, np.int64), np.array(limit), np.array(child, np.int64), np.array(value), np.array(roots, np.int64))
    return Forest(*arrays, depth, base)


def measured(text: Column) -> Column:
    """The STATISTICS of a text column as an array of floats; a null text counts as empty."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf("array<float>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [measure(part) for _, part in slices((None, t) for t in texts.to_pylist())]
        flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.float32)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS), flat)

    return found(text)


def fit(rows: DataFrame, key: str, text: str, labels: DataFrame, labels_key: str, label: str) -> Forest:
    """Learn from the rows whose key has a label of 0 or 1; other labels don't count.

    At most about LABELLED labels are used, drawn by the hash of their keys; their texts' statistics
    alone come to the driver.
    """
    known = labels.select(F.col(labels_key).alias("__of"), F.col(label).cast("double").alias("__label")).filter("__of is not null and __label in (0, 1)")
    share = min(1.0, LABELLED / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64("__of"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * LABELLED)
    texts = rows.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    found = texts.join(F.broadcast(drawn), F.col("__key") == F.col("__of")).select(measured(F.col("__text")).alias("x"), "__label")
    table = found.limit(2 * LABELLED).toArrow()
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    return boost(x, table["__label"].to_numpy())


def score(text: Column, forest: Forest) -> Column:
    """The probability that a text is good, from 0 to 1."""
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(forest)

    @F.arrow_udf("double")
    def found(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(measure(part)) for _, part in slices((None, t) for t in texts.to_pylist())]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return found(text)
