"""Connected components, and joins that a fixed-size filter keeps small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm.workers import prepare_workers
from tabular_lab.session import work_dir

#: Bits of one bitmap that Spark builds, and how many such bitmaps a key filter has at most.
BITMAP_BITS = 32_768
BITMAPS = 4_096
#: Keys that are sent to all tasks for a join, at most.
BROADCAST_KEYS = 500_000


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links``.

    Each round passes the smallest known node on to all neighbours and then on to those who hold
    one's own label, so long chains shrink fast. Every round is checkpointed.
    """
    work_dir(links.sparkSession)
    both = links.select(F.col(left).alias("node"), F.col(right).alias("near"))
    both = both.union(both.select("near", "node")).filter("node != near").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("near")).alias("component"))
    while True:
        heard = both.join(labels.select(F.col("node").alias("near"), "component"), "near").groupBy("node").agg(F.min("component").alias("heard"))
        passed = labels.join(heard, "node").select("node", F.col("component").alias("was"), F.least("component", "heard").alias("component"))
        of = passed.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = passed.join(of, "component", "left").select("node", "was", F.coalesce("next", "component").alias("component")).checkpoint()
        if labels.filter("component < was").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap with a bit set for each 64-bit hash: BITMAPS * BITMAP_BITS bits, however many hashes.

    It may let other hashes pass, more of them the more there are, so an exact step must follow.
    """
    place = F.pmod(F.col(column), F.lit(BITMAPS * BITMAP_BITS))
    rows = (
        hashes.select(place.alias("place"))
        .filter("place is not null")
        .groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits"))
        .collect()
    )
    bits = np.zeros((BITMAPS, BITMAP_BITS // 8), np.uint8)
    for part, found in rows:
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that ``bits`` was made from."""
    at = hashes.view(np.int64) & (BITMAPS * BITMAP_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def may_hold(bits: np.ndarray, hashes: Column) -> Column:
    """The test of passes() on a column; a null hash doesn't pass."""
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        return pa.array(passes(shared.value, values.to_numpy(zero_copy_only=False).astype(np.int64)))

    return hashes.isNotNull() & test(F.coalesce(hashes, F.lit(0)))


def without(rows: DataFrame, key: str, dropped: DataFrame, dropped_key: str) -> DataFrame:
    """The rows whose ``key`` isn't among ``dropped``; rows without a key stay.

    Up to BROADCAST_KEYS keys are sent to all tasks. With more of them, only the rows that a filter
    of fixed size can't clear are moved for the join.
    """
    gone = dropped.select(F.col(dropped_key).alias("__gone")).distinct()
    if gone.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(gone), F.col(key) == F.col("__gone"), "left_anti")
    bits = hash_filter(gone.select(F.xxhash64("__gone").alias("hash")), "hash")
    tested = rows.withColumn("__maybe", F.col(key).isNotNull() & may_hold(bits, F.xxhash64(key)))
    doubtful = tested.filter("__maybe").join(gone, F.col(key) == F.col("__gone"), "left_anti")
    return tested.filter("not __maybe").union(doubtful).drop("__maybe")


def only_with(rows: DataFrame, key: str, kept: DataFrame, kept_key: str) -> DataFrame:
    """The rows whose ``key`` is among ``kept``, for a join that follows.

    Up to BROADCAST_KEYS keys are sent to all tasks. With more of them, a filter of fixed size may let
    other rows pass as well.
    """
    wanted = kept.select(F.col(kept_key).alias("__kept")).distinct()
    if wanted.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(wanted), F.col(key) == F.col("__kept"), "left_semi")
    return rows.filter(may_hold(hash_filter(wanted.select(F.xxhash64("__kept").alias("hash")), "hash"), F.xxhash64(key)))
