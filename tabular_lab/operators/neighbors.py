"""Exact k-nearest-neighbour join without materialising query-reference pairs.

Queries and reference rows are packed into blocks and written once. Every task holds some blocks of
queries and streams reference blocks past them (:func:`tabular_lab.operators.blocks.block_pairs`), so
rows aren't copied, whatever the shape of the data. A task keeps each query's k best so far:

1. One product of matrices in single precision gives a lower bound of every squared distance.
2. Only pairs whose bound is below the query's k-th best distance are computed exactly. Soon these are
   few.
3. A window per query over the k best of each task keeps the k best overall.

Distances are exact Euclidean distances. Ties are decided on the distance rounded to 9 decimals,
then by the smaller reference id, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_lab.operators.blocks import block_pairs, pack_points, vectors

#: Share of both squared norms that a lower bound leaves out: far above the error of single precision.
SLACK = 1e-5


def feature_vector(df: DataFrame, features: Sequence[str], name: str = "vec") -> DataFrame:
    """Add ``name``: the features as an ``array<double>`` in the given order."""
    return df.withColumn(name, F.array(*[F.col(c).cast("double") for c in features]))


class Nearest:
    """The k nearest reference rows so far of each query of one block.

    ``place`` numbers the reference rows in the order in which they came; unfilled places are -1.
    """

    def __init__(self, x: np.ndarray, k: int):
        self.x, self.k = x, k
        self.distance = np.full((len(x), k), np.inf)
        self.key, self.ref_id, self.place = self.distance.copy(), np.zeros((len(x), k), np.int64), np.full((len(x), k), -1)
        norm = (x * x).sum(1)[:, None]
        self.wide = np.concatenate([x, (1 - SLACK) * norm, np.ones_like(norm)], 1).astype(np.float32)

    def meet(self, refs: np.ndarray, wide: np.ndarray, ids: np.ndarray, start: int) -> None:
        """Take in a block of reference rows, numbered from ``start``; ``wide`` is from :func:`widened`."""
        for first in range(0, len(self.x), 512):
            rows = slice(first, first + 512)
            low = self.wide[rows] @ wide
            # A rounded distance may equal the k-th best one's though it's a little greater.
            limit = (self.key[rows, -1] + 1e-8) ** 2
            new = np.flatnonzero(np.isinf(limit))
            if len(new) and len(ids) > self.k:
                near = np.argpartition(low[new], self.k - 1, axis=1)[:, : self.k]
                limit[new] = (_distances(self.x[first + new][:, None], refs[near]).max(1) + 1e-8) ** 2
            far = low > np.nextafter(limit.astype(np.float32), np.float32(np.inf))[:, None]
            pairs = np.flatnonzero(np.logical_not(far, out=far))
            if len(pairs):
                query, ref = np.divmod(pairs, len(ids))
                self._add(first + query, ref, refs, ids, start)

    def _add(self, query: np.ndarray, ref: np.ndarray, refs: np.ndarray, ids: np.ndarray, start: int) -> None:
        distance = np.concatenate([_distances(self.x[query[i : i + 65_536]], refs[ref[i : i + 65_536]]) for i in range(0, len(query), 65_536)])
        key = np.round(distance, 9)
        better = key <= self.key[query, -1]
        query, ref, distance, key = query[better], ref[better], distance[better], key[better]
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        key = np.concatenate([self.key[touched].ravel(), key])
        distance = np.concatenate([self.distance[touched].ravel(), distance])
        ref_id = np.concatenate([self.ref_id[touched].ravel(), ids[ref]])
        place = np.concatenate([self.place[touched].ravel(), start + ref])
        order = np.lexsort((ref_id, key, query))
        firsts = np.searchsorted(query[order], touched)
        kept = order[firsts[:, None] + np.arange(self.k)]
        self.key[touched], self.distance[touched], self.ref_id[touched], self.place[touched] = key[kept], distance[kept], ref_id[kept], place[kept]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(-1))


def widened(refs: np.ndarray) -> np.ndarray:
    """Reference rows as columns that give lower bounds when multiplied with a block's queries."""
    norm = (refs * refs).sum(1)[:, None]
    return np.concatenate([-2 * refs, np.ones_like(norm), (1 - SLACK) * norm], 1).astype(np.float32).T


def knn_join(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    *,
    query_id: str = "id",
    ref_id: str = "id",
    vec: str = "vec",
    query_cols: Sequence[str] = (),
    ref_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """The k nearest reference rows of every query row, within equal ``by`` groups.

    ``queries`` has ``by``, ``query_id``, ``vec`` and ``query_cols``; ``refs`` has ``by``, ``ref_id``,
    ``vec`` and ``ref_cols``. Returns ``by..., query_id, query_cols..., rank (1-based), neighbor_id,
    ref_cols..., distance``.
    Reference ids must be unique within a group; query ids too.
    """
    by, query_cols, ref_cols = list(by), list(query_cols), list(ref_cols)
    q = pack_points(queries.select(*by, F.col(query_id).alias("id"), *query_cols, F.col(vec).alias("vec")), by)
    r = pack_points(refs.select(*by, F.col(ref_id).alias("id"), *ref_cols, F.col(vec).alias("vec")), by)
    own = [*(f"held_{c}" for c in by), *(f"held_{c}" for c in ("id", *query_cols))]
    other = [f"streamed_{c}" for c in ("id", *ref_cols)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[Nearest, list[pa.Array]]] = {}
        seen: list[list[pa.Array]] = []
        block, start, rows = None, 0, 0
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                if row.column("streamed_block")[0].as_py() != block:
                    block, start = row.column("streamed_block")[0].as_py(), start + rows
                    columns = [row.column(c).flatten() for c in other]
                    seen.append([pa.concat_arrays([c]) for c in columns])
                    ids, rows = columns[0].to_numpy(), len(columns[0])
                    x = vectors(row.column("streamed_x")[0], rows)
                    wide = widened(x)
                mine = row.column("held_block")[0].as_py()
                if mine not in found:
                    size = len(row.column("held_id").flatten())
                    fixed = [pa.array([row.column(c)[0].as_py()] * size, row.schema.field(c).type) for c in own[: len(by)]]
                    # Copies, as a slice would keep its whole batch in memory.
                    kept = [pa.concat_arrays([row.column(c).flatten()]) for c in own[len(by) :]]
                    found[mine] = Nearest(vectors(row.column("held_x")[0], size).copy(), k), fixed + kept
                found[mine][0].meet(x, wide, ids, start)
        told = [pa.concat_arrays(parts) for parts in zip(*seen, strict=True)]
        for nearest, columns in found.values():
            query, rank = np.nonzero(nearest.place >= 0)
            place = pa.array(nearest.place[query, rank])
            values = [c.take(pa.array(query)) for c in columns] + [c.take(place) for c in told]
            numbers = [pa.array(v[query, rank]) for v in (nearest.distance, nearest.key)]
            yield pa.RecordBatch.from_arrays(values + numbers, names)

    names = [*by, "__qid", *query_cols, "neighbor_id", *ref_cols, "distance", "__dkey"]
    kinds = [q.schema[c].dataType for c in by] + [q.schema[c].dataType.elementType for c in ("id", *query_cols)]
    kinds += [r.schema[c].dataType.elementType for c in ("id", *ref_cols)] + [T.DoubleType()] * 2
    schema = T.StructType([T.StructField(name, kind) for name, kind in zip(names, kinds, strict=True)])
    candidates = block_pairs(r, q, by).mapInArrow(search, schema)
    w = Window.partitionBy(*by, "__qid").orderBy("__dkey", "neighbor_id")
    best = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return best.select(
        *by, F.col("__qid").alias(query_id), *query_cols, F.col("rank").cast("int"), "neighbor_id", *ref_cols, "distance"
    )


def vote(neighbors: DataFrame, k: int, label_col: str = "label", keys: Sequence[str] = ("id",)) -> DataFrame:
    """Equal-weight vote of the k nearest: ``score`` = share of label 1, ``prediction`` = score > 0.5."""
    top = neighbors.filter(F.col("rank") <= k)
    return top.groupBy(*keys).agg(F.avg(F.col(label_col).cast("double")).alias("score")).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )


def votes_for_each_k(neighbors: DataFrame, max_k: int, label_col: str = "label", keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per query and k in 1..max_k: positives among the k nearest and the vote's prediction.

    A window over one query's at most ``max_k`` neighbours gives the running count of positives.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = neighbors.filter(F.col("rank") <= max_k).select(
        *keys, F.col("rank").alias("k"), F.sum(F.col(label_col).cast("long")).over(w).alias("positives")
    )
    return run.withColumn("prediction", (F.col("positives") * 2 > F.col("k")).cast("int"))
