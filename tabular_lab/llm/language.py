"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text's features are the runs of three and four bytes inside its words, word edges included,
hashed into buckets. The mean of their embeddings goes through a linear softmax. The model is
trained in numpy on a bounded sample of labelled rows, its scores are calibrated by a temperature
on rows kept apart, and texts below a calibrated score are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm.workers import prepare_workers

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
#: The training sample: rows of each language, the longest text in characters, and the most languages.
ROWS_PER_LANGUAGE = 1_000
LONGEST_SAMPLE = 20_000
MOST_LANGUAGES = 200
#: Bytes of text that a task scores at once.
SLICE_BYTES = 1 << 18

# Letters in lower case and all bytes of multi-byte characters; everything else separates words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets at each place of the joined texts, one row per length, and where each text starts.

    Places where no subword starts have the bucket BUCKETS.
    """
    data = [text.encode("utf-8", "replace") for text in texts]
    joined = np.frombuffer(b" " + b"    ".join(data) + b"    ", np.uint8)
    starts = np.cumsum([0, *(len(d) + 4 for d in data[:-1])])
    folded = _FOLD[joined]
    gap = folded == 32
    n = len(folded) - 4
    code = folded.astype(np.uint32)
    three = code[:n] | code[1 : n + 1] << 8 | code[2 : n + 2] << 16
    four = three ^ code[3 : n + 3] << 24
    mix = lambda x, odd: (x * np.uint32(odd)) >> np.uint32(16)
    short = np.where(gap[1 : n + 1], BUCKETS, mix(three, 2654435761))
    long = np.where(gap[1 : n + 1] | gap[2 : n + 2], BUCKETS, mix(four, 2246822519))
    return np.stack([short, long]), starts


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: each bucket's share of the scores, and the score below which texts are rejected."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least_score: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Calibrated probabilities, one row per text."""
        if not texts:
            return np.zeros((0, len(self.languages)))
        places, starts = subwords(texts)
        known = sum(np.add.reduceat((row < BUCKETS).astype(np.int64), starts) for row in places)
        logits = np.stack([sum(np.add.reduceat(w[row], starts) for row in places) for w in self.weights], 1)
        return _softmax(logits / np.maximum(known, 1)[:, None] + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 8_000, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on labelled texts by stochastic gradient descent; every fifth row calibrates the scores.

    Every row is seen at least eight times, and few rows more often, for ``steps`` steps in all.

    A single language, or none, gives a model that knows only it.
    """
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages or [UNDETERMINED], np.zeros((1, BUCKETS + 1)), np.zeros(1), 0.0)
    target = np.searchsorted(languages, labels)
    rows = []
    for text in texts:
        buckets, counts = np.unique(subwords([text])[0], return_counts=True)
        counts = np.where(buckets == BUCKETS, 0, counts)
        rows.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    epochs = max(8, steps // len(rows))
    order = rng.permutation(len(rows))
    kept_apart, learned = order[::5], np.setdiff1d(order, order[::5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            buckets, share = rows[i]
            mean = share @ embedding[buckets]
            error = _softmax((mean @ output + bias)[None])[0]
            error[target[i]] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # The mean spreads the gradient over all subwords; without this factor long texts would barely train them.
            embedding[buckets] -= step * np.outer(np.minimum(1, share * len(share)) / np.sqrt(len(share)), back)
    weights = (embedding @ output).T.astype(np.float64)
    weights[:, BUCKETS] = 0
    held = np.array([weights[:, rows[i][0]] @ rows[i][1] + bias for i in kept_apart])
    loss = lambda scale: -np.log(_softmax(held * scale)[np.arange(len(held)), target[kept_apart]] + 1e-12).mean()
    scale = min(2.0 ** np.arange(-3, 6, 0.5), key=loss)
    best = _softmax(held * scale).max(axis=1)
    # At most one in a thousand known texts is turned away, and none that is more likely right than wrong.
    least = min(0.5, float(np.quantile(best, 0.001)))
    return LanguageModel(languages, weights * scale, bias * scale, least)


def fit(documents: DataFrame, text: str, language: str, key: str) -> LanguageModel:
    """Train on a sample of ``documents``: about ROWS_PER_LANGUAGE rows of each language, chosen by key.

    Rows without text or language, and texts over LONGEST_SAMPLE characters, aren't sampled.
    """
    labelled = documents.filter(F.col(language).isNotNull())
    counts = labelled.groupBy(language).count().orderBy(F.desc("count"), language).limit(MOST_LANGUAGES).collect()
    if not counts:
        return train([], [])
    share = F.create_map(*(F.lit(x) for name, n in counts for x in (name, ROWS_PER_LANGUAGE / n)))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = labelled.filter(place < F.try_element_at(share, F.col(language)))
    sample = sample.filter(F.length(text) <= LONGEST_SAMPLE).select(key, text, language)
    rows = sorted(((str(k), t, name) for k, t, name in sample.collect()))
    return train([t for _, t, _ in rows], [name for _, _, name in rows])


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language``, ``score`` (0 to 1) and ``accepted`` for each text.

    A null text, or one without a letter, is ``und`` with score 0 and isn't accepted.
    """
    prepare_workers(SparkSession.active())
    kinds = [("language", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]

    @F.arrow_udf("language string, score double, accepted boolean")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, object)
        for texts in batches:
            parts, waiting, size = [], [], 0
            for value in texts:
                waiting.append(value.as_py() or "")
                size += len(waiting[-1])
                if size >= SLICE_BYTES:
                    parts.append(model.scores(waiting))
                    waiting, size = [], 0
            scores = np.concatenate([*parts, model.scores(waiting)])
            top = scores.max(axis=1) if len(scores) else np.zeros(0)
            columns = [pa.array(names[scores.argmax(axis=1)], pa.string()), pa.array(top), pa.array(top >= model.least_score)]
            yield pa.StructArray.from_arrays(columns, fields=[pa.field(*kind) for kind in kinds])

    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(text.rlike(r"\p{L}"), best(text)).otherwise(none)
