"""Rows packed into blocks of bounded size, for numeric kernels that work on matrices.

A row's block and its place there follow from its id alone, so a kernel sees the same matrices however
the table was partitioned before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_lab.session import bound_batches, output_path, ship_package

#: Rows in a file of packed points, at most about so many: tasks read such files whole.
POINTS_IN_FILE = 131_072


def pack_rows(df: DataFrame, features: Sequence[str], columns: Sequence[str] = ("label",), id_col: str = "id", size: int = 65_536) -> DataFrame:
    """Write blocks of about ``size`` rows and return them: ``block``, and ``rows``, an array.

    Each element holds ``key`` (a hash of the id, which orders the rows), ``id``, the given further
    ``columns`` and the features as ``x``. Ids must be unique. Without rows there is no block.
    """
    out = output_path(df.sparkSession, "blocks")
    key = F.xxhash64(id_col)
    named = df.select(
        F.struct(
            key.alias("key"), F.col(id_col).alias("id"), *columns, F.array(*[F.col(c).cast("double") for c in features]).alias("x")
        ).alias("row")
    )
    blocks = max(1, math.ceil(df.count() / size))
    packed = named.groupBy(F.pmod("row.key", F.lit(blocks)).cast("int").alias("block")).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    packed.write.parquet(out)
    return df.sparkSession.read.parquet(out)


def pack_points(df: DataFrame, keys: Sequence[str] = (), size: int = 2_048) -> DataFrame:
    """Write blocks of at most ``size`` rows with equal ``keys`` and return them.

    ``df`` has an ``id``, ``vec`` (an array of numbers) and any further columns. A block has its
    number ``block``, the ``keys``, the vectors' doubles one after another as the bytes ``x``, and an
    array for each other column. A task packs the rows that it reads, so no group of rows is gathered.
    A block takes half a megabyte or so, and workers receive few at once.
    """
    spark = df.sparkSession
    ship_package(spark)
    bound_batches(spark)
    out = output_path(spark, "points")
    others = [f for f in df.schema if f.name not in (*keys, "vec")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [batch]
            if keys:
                places = batch.select(list(keys)).to_pandas().groupby(list(keys), sort=False, dropna=False).indices
                groups = [batch.take(pa.array(rows)) for rows in places.values()]
            for group in groups:
                for start in range(0, group.num_rows, size):
                    part = group.slice(start, size)
                    x = part.column("vec").flatten().to_numpy(zero_copy_only=False).astype(float)
                    own = [part.column(c).slice(0, 1) for c in keys]
                    lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(f.name)) for f in others]
                    yield pa.RecordBatch.from_arrays([*own, pa.array([x.tobytes()], pa.binary()), *lists], [*keys, "x", *(f.name for f in others)])

    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys]
    fields += ["x binary", *(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in others)]
    rows = df.count()
    parts = max(math.ceil(rows / POINTS_IN_FILE), min(spark.sparkContext.defaultParallelism, math.ceil(rows / size)), 1)
    packed = df.repartition(parts, "id").mapInArrow(pack, ", ".join(fields))
    packed.withColumn("block", F.monotonically_increasing_id()).write.parquet(out)
    return spark.read.parquet(out)


def block_pairs(streamed: DataFrame, held: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every pair of packed blocks with equal ``keys``; columns start with ``streamed_`` or ``held_``.

    A task reads its pairs from the two tables' files, so nothing is copied or shuffled for them. For
    each streamed block come all held blocks of the task. A task streams a million rows or so.
    """
    files = math.ceil(len(streamed.inputFiles()) * POINTS_IN_FILE / (1 << 20))
    left, right = (df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns]) for df, side in ((streamed, "streamed"), (held, "held")))
    equal = F.lit(True)
    for c in keys:
        equal = equal & F.col(f"streamed_{c}").eqNullSafe(F.col(f"held_{c}"))
    return left.coalesce(max(files, 1)).hint("shuffle_replicate_nl").join(right, equal)


def vectors(x: pa.Scalar, rows: int) -> np.ndarray:
    """A packed block's vectors, one in each row."""
    return np.frombuffer(x.as_buffer(), float).reshape(rows, -1)


def read_rows(batch: pa.RecordBatch, at: int) -> dict[str, np.ndarray]:
    """The columns of one block's rows as arrays; ``x`` has a row for each."""
    rows = batch.column("rows").slice(at, 1).flatten()
    found = {}
    for i, field in enumerate(rows.type):
        column = rows.field(i)
        if field.name == "x":
            found["x"] = column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        else:
            found[field.name] = column.to_numpy(zero_copy_only=False)
    return found


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """One row of the packed table at a time, with its rows as arrays."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1), read_rows(batch, at)


def add_up(parts: DataFrame, key: str, values: str, fan_in: int = 32) -> DataFrame:
    """Add the arrays ``values`` of equal length element by element for each ``key``.

    Partial sums meet in steps of ``fan_in`` partitions, and a task holds one sum for each key it
    sees, so ``key`` should have few values.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, k in enumerate(batch.column(0).to_pylist()):
                found = batch.column(1).slice(at, 1).flatten().to_numpy(zero_copy_only=False)
                sums[k] = sums[k] + found if k in sums else found
        for k, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], parts_key), pa.array([found], pa.list_(pa.float64()))], [key, values])

    parts_key = pa.int32()
    named = parts.select(F.col(key).cast("int").alias(key), values)
    schema = f"{key} int, {values} array<double>"
    groups = named.rdd.getNumPartitions() // fan_in
    while groups > 1:
        named = named.withColumn("__at", F.spark_partition_id() % groups).repartition(groups, key, "__at").drop("__at").mapInArrow(total, schema)
        groups //= fan_in
    return named.repartition(key).mapInArrow(total, schema)
