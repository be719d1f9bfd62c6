"""Approximate nearest neighbours by largest inner product, with learned partitions.

The neighbour graph of a sample is cut into parts of nearly equal size that keep neighbours
together. A linear softmax learns to tell a vector's part, and so places every row and sends each
query to its most probable parts, as many as the sample needs to reach the target recall. There the
exact inner products decide. A query's first part tells how near the others' rows must be to count, so
they return few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_lab.llm.workers import prepare_workers
from tabular_lab.session import output_path

#: The number of parts is the square root of the number of rows over this, up to MOST_PARTS. So parts
#: grow with the table as well; large ones are dealt into tiles.
PART_ROOTS = 17
MOST_PARTS = 2_000
#: Vectors that the partitions are learned from: this many, and at least some for each part.
SAMPLE_ROWS = 8_000
SAMPLE_PART_ROWS = 50
#: Rows and queries that meet in one task.
TILE_ROWS = 20_000
TILE_QUERIES = 2_000
NEIGHBOURS = 10


@dataclass(frozen=True)
class Partitions:
    """A classifier of vectors into parts, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, the most probable first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :count]

    def visited(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The parts that each vector visits: ``visits`` of them, and more until they hold ``least`` rows."""
        order = self.ranked(vectors, len(sizes))
        enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
        return [parts[: max(self.visits, count)] for parts, count in zip(order, enough.tolist(), strict=True)]


def nearest_in_sample(vectors: np.ndarray, count: int) -> np.ndarray:
    """Each vector's nearest others."""
    found = []
    for start in range(0, len(vectors), 200):
        scores = vectors[start : start + 200] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def cut_graph(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Parts of nearly equal size (a tenth over the mean at most) that keep neighbours together.

    The first parts come from halving along the direction of largest spread. Then vertices move to
    the part of most of their neighbours, those with most to gain first, while it has room.
    """
    n = len(vectors)
    part = np.zeros(n, np.int64)
    pieces = [(np.arange(n), parts)]
    label = 0
    while pieces:
        members, count = pieces.pop()
        if count == 1:
            part[members] = label
            label += 1
            continue
        own = vectors[members] - vectors[members].mean(axis=0)
        direction = np.linalg.eigh(own.T @ own)[1][:, -1]
        order = members[np.argsort(own @ direction, kind="stable")]
        middle = len(order) * (count // 2) // count
        pieces += [(order[:middle], count // 2), (order[middle:], count - count // 2)]
    room = int(np.ceil(1.1 * n / parts))
    size = np.bincount(part, minlength=parts)
    both = np.concatenate([neighbours.ravel(), np.repeat(np.arange(n), neighbours.shape[1])])
    ends = np.concatenate([np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()])
    for _ in range(rounds):
        ballots, votes = np.unique(ends * parts + part[both], return_counts=True)
        voter, choice = np.divmod(ballots, parts)
        own = np.zeros(n, np.int64)
        stays = choice == part[voter]
        own[voter[stays]] = votes[stays]
        # The last ballot of each voter in this order is the one with most votes.
        order = np.lexsort((-choice, votes, voter))
        last = order[np.append(np.flatnonzero(np.diff(voter[order])), len(order) - 1)]
        gain, target = np.zeros(n, np.int64), part.copy()
        gain[voter[last]], target[voter[last]] = votes[last] - own[voter[last]], choice[last]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            to = int(target[i])
            if size[to] < room:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


def learn(vectors: np.ndarray, parts: int, recall: float, seed: int = 5) -> Partitions:
    """Learn partitions from a sample, and how many parts find ``recall`` of its neighbours."""
    dimensions = vectors.shape[1] if vectors.ndim == 2 else 1
    if parts < 2 or len(vectors) < 2 * parts:
        return Partitions(np.zeros((dimensions, 1)), np.zeros(1), 1)
    count = min(NEIGHBOURS, len(vectors) - 1)
    neighbours = nearest_in_sample(vectors, count)
    part = cut_graph(neighbours, vectors, parts)
    rng = np.random.default_rng(seed)
    scale = 1 / np.sqrt((vectors**2).sum(axis=1).mean())
    weights, bias = np.zeros((dimensions, parts)), np.zeros(parts)
    speed = np.zeros_like(weights)
    for epoch in range(30):
        for rows in np.array_split(rng.permutation(len(vectors)), -(-len(vectors) // 128)):
            x = vectors[rows] * scale
            logits = x @ weights + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), part[rows]] -= 1
            speed = 0.9 * speed + x.T @ p / len(rows)
            weights -= 4 * (1 - epoch / 30) * speed
            bias -= (1 - epoch / 30) * p.mean(axis=0)
    model = Partitions(weights * scale, bias, parts)
    order = model.ranked(vectors, parts)
    # The place of each neighbour's part among the parts that the vector would visit.
    places = np.argsort(order, axis=1)[np.arange(len(vectors))[:, None], order[neighbours, 0]]
    found = np.cumsum(np.bincount(places.ravel(), minlength=parts)) / places.size
    return Partitions(model.weights, bias, int(np.searchsorted(found, recall)) + 1)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _learn_in_task(sample: DataFrame, parts: int, recall: float) -> Partitions:
    """Learn the partitions in one task, whose sample is bounded; the driver receives the classifier."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_vectors(batch.column(0)) for batch in batches if batch.num_rows]
        if found:
            model = learn(np.concatenate(found), parts, recall)
            columns = [pa.array([v.ravel()], pa.list_(pa.float64())) for v in (model.weights, model.bias)]
            yield pa.record_batch([*columns, pa.array([model.visits], pa.int32())], ["weights", "bias", "visits"])

    row = sample.coalesce(1).mapInArrow(fit, "weights array<double>, bias array<double>, visits int").first()
    return Partitions(np.array(row["weights"]).reshape(-1, len(row["bias"])), np.array(row["bias"]), row["visits"])


def search(vectors: DataFrame, key: str, vector: str, is_query, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query``, ``rank``, ``key`` and ``score``.

    ``is_query`` is a condition on the rows. A query's own row is no candidate. Equal scores go by
    the smaller key. Vectors that are null, zero, of another length than most, or that hold null or
    non-finite numbers take no part. ``recall`` is reached on the sample's own neighbours.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter(usable).select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    if lengths is None:
        return spark.createDataFrame([], "query long, rank int, key long, score double")
    rows = rows.filter(F.size("vector") == lengths["n"])
    parts = min(MOST_PARTS, int(lengths["count"] ** 0.5 / PART_ROOTS))
    wanted = max(SAMPLE_ROWS, SAMPLE_PART_ROWS * parts)
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(min(1.0, wanted / lengths["count"]) * (1 << 30))
    # Rows may share a key and be drawn together.
    partitions = _learn_in_task(rows.filter(drawn).select("vector").limit(2 * wanted), parts, recall) if parts > 1 else learn(np.zeros((0, lengths["n"])), 1, recall)

    @F.arrow_udf("int")
    def home(values: pa.Array) -> pa.Array:
        return pa.array(partitions.ranked(_vectors(values), 1)[:, 0].astype(np.int32))

    folder = output_path(spark, "parts")
    rows.select("*", home("vector").alias("part")).write.parquet(folder)
    placed = spark.read.parquet(folder)
    sizes = np.zeros(len(partitions.bias), np.int64)
    for part, count in placed.groupBy("part").count().collect():
        sizes[part] = count

    @F.arrow_udf("array<int>")
    def visited(values: pa.Array) -> pa.Array:
        # A query's own row is no candidate, so its parts must hold one row more than it asks for.
        return pa.array([parts.astype(np.int32) for parts in partitions.visited(_vectors(values), sizes, k + 1)], pa.list_(pa.int32()))

    asked = placed.filter("asks").select(F.col("key").alias("query"), F.col("vector").alias("asked"), visited("vector").alias("visited"))
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    best = lambda found: found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query", "rank", "key", "score")
    candidates = placed.select("key", "vector", "part")

    folder = output_path(spark, "first-parts")
    least = F.lit(float("-inf"))
    best(_search_parts(candidates, asked.select("query", "asked", least.alias("least"), F.element_at("visited", 1).alias("part")), k)).write.parquet(folder)
    first = spark.read.parquet(folder)
    if len(sizes) == 1:
        return first
    bounds = first.filter(F.col("rank") == k).select("query", F.col("score").alias("bound")).groupBy("query").agg(F.max("bound").alias("bound"))
    further = asked.join(bounds, "query", "left").select(
        "query", "asked", F.coalesce("bound", least).alias("least"), F.explode(F.slice("visited", F.lit(2), F.size("visited"))).alias("part")
    )
    return best(first.drop("rank").union(_search_parts(candidates, further, k).select("query", "key", "score")))


def _search_parts(candidates: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` rows of a part, or of a tile of it, for each query (query, asked, least, part).

    Rows that score below ``least`` don't count. Large parts and many queries are dealt into tiles:
    every tile of rows meets every tile of queries.
    """
    tiles = (
        candidates.groupBy("part").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("row_tiles"))
        .join(asked.groupBy("part").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("query_tiles")), "part")
    )

    def deal(side: DataFrame, own: str, other: str, names: list[str]) -> DataFrame:
        dealt = side.join(tiles, "part").withColumn(own, F.pmod(F.xxhash64(names[0]), F.col(f"{own}s")).cast("int"))
        dealt = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        return dealt.select(*(F.col(c).alias(f"{names[0]}_{c}") for c in ("part", "row_tile", "query_tile")), *names)

    place = lambda side: [f"{side}_{c}" for c in ("part", "row_tile", "query_tile")]

    def nearest(rows: pa.Table, queries: pa.Table) -> pa.Table:
        asks = (queries["query"].to_numpy(), _vectors(queries["asked"]), queries["least"].to_numpy())
        found = best_in_tile(rows["key"].to_numpy(), _vectors(rows["vector"]), *asks, k) if len(rows) and len(queries) else []
        query, own, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"query": pa.array(query, pa.int64()), "key": pa.array(own, pa.int64()), "score": pa.array(score, pa.float64())})

    return (
        deal(candidates, "row_tile", "query_tile", ["key", "vector"]).groupBy(*place("key"))
        .cogroup(deal(asked, "query_tile", "row_tile", ["query", "asked", "least"]).groupBy(*place("query")))
        .applyInArrow(nearest, "query long, key long, score double")
    )


def best_in_tile(keys: np.ndarray, vectors: np.ndarray, queries: np.ndarray, asked: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple]:
    """For each query, arrays of itself, its nearest ``k`` keys and their scores, if these reach its bound."""
    # Of equal vectors, only the k + 1 smallest keys can be among the nearest k others.
    order = np.argsort(keys, kind="stable")
    seen: dict[bytes, int] = {}
    kept = []
    for i in order.tolist():
        value = vectors[i].tobytes()
        seen[value] = seen.get(value, 0) + 1
        if seen[value] <= k + 1:
            kept.append(i)
    keys, vectors = keys[kept], vectors[kept]
    found = []
    for start in range(0, len(queries), 200):
        scores = asked[start : start + 200] @ vectors.T
        for query, vector, bound, row in zip(queries[start : start + 200], asked[start : start + 200], bounds[start : start + 200], scores, strict=True):
            row[keys == query] = -np.inf
            least = max(bound, np.partition(row, -k)[-k] if len(row) > k else -np.inf)
            near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            # Block products round by a row's place in the block; these sums don't, so ties stay ties.
            exact = (vectors[near] * vector).sum(axis=1)
            near, exact = near[exact >= bound], exact[exact >= bound]
            best = np.lexsort((keys[near], -exact))[:k]
            found.append((np.full(len(best), query), keys[near][best], exact[best]))
    return found
