"""Dense networks (two ReLU layers and one sigmoid output) trained by Adam, over any number of rows.

Rows lie in shards of bounded size, by the hash of their id. In an epoch every shard trains from the
same weights in batches of 64, and the results are averaged by the shards' rows. One shard is plain
Adam; several come close to it. Networks that leave out different folds train side by side in the same
pass. Every epoch's weights are written, so a run that stops goes on from its last epoch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.functions.hashing import spread
from tabular_lab.operators.blocks import add_up, each_block, pack_rows
from tabular_lab.session import output_path, ship_package

HIDDEN = (64, 32)
BATCH = 64
EPOCHS = 30
#: Adam's rate, its two rates of decay, and the number that keeps it from dividing by 0.
RATE, DECAY, TINY = 0.001, (0.9, 0.999), 1e-7
STATE = "epoch int, network int, state array<double>"


def layers(weights: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the flat weights as each layer's matrix and constants."""
    found, at = [], 0
    for rows, columns in zip((width, *HIDDEN), (*HIDDEN, 1), strict=True):
        found.append((weights[at : at + rows * columns].reshape(rows, columns), weights[at + rows * columns : at + (rows + 1) * columns]))
        at += (rows + 1) * columns
    return found


def first_weights(width: int, seed: int) -> np.ndarray:
    """Glorot's uniform weights, with constants of 0."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum((a + 1) * b for a, b in zip((width, *HIDDEN), (*HIDDEN, 1), strict=True)))
    for matrix, _ in layers(weights, width):
        limit = np.sqrt(6 / sum(matrix.shape))
        matrix[:] = rng.uniform(-limit, limit, matrix.shape)
    return weights


def outputs(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row."""
    *hidden, (last, constant) = layers(weights, x.shape[1])
    for matrix, constants in hidden:
        x = np.maximum(x @ matrix + constants, 0)
    return _probability(x, last, constant)


def _probability(x: np.ndarray, last: np.ndarray, constant: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ last + constant, -500, 500)[:, 0]))


def gradient(weights: np.ndarray, x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The gradient of the mean cross-entropy over the rows."""
    found = np.empty_like(weights)
    known, into = layers(weights, x.shape[1]), layers(found, x.shape[1])
    inputs = [x]
    for matrix, constants in known[:-1]:
        inputs.append(np.maximum(inputs[-1] @ matrix + constants, 0))
    error = (_probability(inputs[-1], *known[-1]) - label)[:, None] / len(x)
    for (matrix, _), (slopes, constants), given in zip(reversed(known), reversed(into), reversed(inputs), strict=True):
        slopes[:], constants[:] = given.T @ error, error.sum(0)
        if given is not x:
            error = (error @ matrix.T) * (given > 0)
    return found


def train_epoch(state: np.ndarray, x: np.ndarray, label: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One pass over the rows in batches. The state is the weights, Adam's two means and its steps."""
    size = (len(state) - 1) // 3
    weights, mean, square, steps = state[:size].copy(), state[size : 2 * size].copy(), state[2 * size : -1].copy(), state[-1]
    for start in range(0, len(order), BATCH):
        batch = order[start : start + BATCH]
        slope = gradient(weights, x[batch], label[batch])
        steps += 1
        mean += (1 - DECAY[0]) * (slope - mean)
        square += (1 - DECAY[1]) * (slope**2 - square)
        weights -= RATE * np.sqrt(1 - DECAY[1] ** steps) / (1 - DECAY[0] ** steps) * mean / (np.sqrt(square) + TINY)
    return np.concatenate([weights, mean, square, [steps]])


def pack_shards(df: DataFrame, features: Sequence[str], size: int = 65_536) -> DataFrame:
    """Shards of scaled rows with a ``label`` of 0 or 1 and, if there is one, their ``fold``."""
    ship_package(df.sparkSession)
    fold = F.col("fold").cast("int") if "fold" in df.columns else F.lit(0)
    return pack_rows(df.select("id", F.col("label").cast("int").alias("label"), fold.alias("fold"), *features), features, ("label", "fold"), size=size)


def _last_epoch(spark: SparkSession, folder: str, networks: int) -> tuple[int, dict[int, np.ndarray]]:
    """The last epoch that ``folder`` holds for all networks, and its states; 0 if there is none."""
    try:
        written = spark.read.schema(STATE).option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    whole = written.groupBy("epoch").count().filter(F.col("count") == networks).agg(F.max("epoch")).first()[0]
    if whole is None:
        return 0, {}
    return whole, {r.network: np.array(r.state) for r in written.filter(F.col("epoch") == whole).collect()}


def train_networks(shards: DataFrame, width: int, left_out: Sequence[int], seed: int = 42, epochs: int = EPOCHS, folder: str | None = None) -> list[np.ndarray]:
    """Train one network for each fold to leave out (-1: none) and return their weights.

    The states of all epochs are written to ``folder``; if it holds some already, training goes on
    from the last whole one.
    """
    spark = shards.sparkSession
    folder = output_path(spark, "networks") if folder is None else folder
    done, states = _last_epoch(spark, folder, len(left_out))
    if not done:
        weights = first_weights(width, seed)
        states = dict.fromkeys(range(len(left_out)), np.concatenate([weights, np.zeros(2 * len(weights) + 1)]))
    for epoch in range(done + 1, epochs + 1):

        def one_epoch(batches: Iterator[pa.RecordBatch], states=states, epoch=epoch) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for _, found in each_block(batches):
                for network, fold in enumerate(left_out):
                    seen = np.flatnonzero(found["fold"] != fold)
                    if not len(seen):
                        continue
                    order = seen[np.argsort(spread(seed, epoch, found["key"][seen]))]
                    state = np.append(train_epoch(states[network], found["x"], found["label"], order), 1.0) * len(seen)
                    sums[network] = sums[network] + state if network in sums else state
            for network, state in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([network], pa.int32()), pa.array([state], pa.list_(pa.float64()))], ["network", "sums"])

        added = add_up(shards.mapInArrow(one_epoch, "network int, sums array<double>"), "network", "sums")
        mean = F.transform(F.slice("sums", 1, F.size("sums") - 1), lambda v: v / F.element_at("sums", -1))
        written = os.path.join(folder, f"{epoch:04d}")
        added.select(F.lit(epoch).alias("epoch"), "network", mean.alias("state")).write.mode("overwrite").parquet(written)
        # A network without rows to learn from keeps its state.
        states = states | {r.network: np.array(r.state) for r in spark.read.schema(STATE).parquet(written).collect()}
    return [states[i][: (len(states[i]) - 1) // 3] for i in range(len(left_out))]


def score_rows(shards: DataFrame, left_out: Sequence[int], weights: list[np.ndarray]) -> DataFrame:
    """``id, label, fold, score`` and ``prediction``: class 1 where the score is above 0.5.

    Networks that left out a fold answer for that fold alone.
    """
    key = shards.schema["rows"].dataType.elementType["id"].dataType.simpleString()

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in each_block(batches):
            ids = row.column("rows").flatten().field("id")
            for fold, own in zip(left_out, weights, strict=True):
                held = np.flatnonzero((found["fold"] == fold) | (fold < 0))
                columns = [pa.array(found[c][held].astype(np.int32)) for c in ("label", "fold")]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(held)), *columns, pa.array(outputs(own, found["x"][held]))], ["id", "label", "fold", "score"])

    scored = shards.mapInArrow(kernel, f"id {key}, label int, fold int, score double")
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
