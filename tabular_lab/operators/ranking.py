"""Skew-safe ordered computations: ranks and running sums inside groups.

A window partitioned only by a low-cardinality key (a binary label, a run id holding a third of
the rows) runs in one task per key. Instead, rows also carry an order-preserving ``bucket``:
bucket totals are computed by a partial aggregate, turned into offsets by a window over the small
totals table, and the row-level window runs per (group, bucket). The result equals the plain
window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_lab.session import staged


def ranked_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    bucket: str,
    sum_cols: Sequence[str] = (),
    rank_col: str | None = "rank0",
    cum_prefix: str = "cum_",
) -> DataFrame:
    """Add a 0-based ``rank_col`` and inclusive running sums ``cum_<c>`` within ``group_cols``.

    ``bucket`` must be an int column consistent with the order: every row of bucket b comes
    before every row of bucket b + 1. ``order_cols`` must totally order rows inside a bucket.
    """
    group_cols = list(group_cols)
    keys = group_cols + [bucket]
    totals = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__t_n"), *[F.sum(c).alias(f"__t_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    if not group_cols:
        before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("__t_n").over(before), F.lit(0)).alias("__o_n"),
        *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in sum_cols],
    )
    joined = df.join(offsets, on=keys, how="inner")
    inside = Window.partitionBy(*keys).orderBy(*order_cols)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    if rank_col:
        out = out.withColumn(rank_col, (F.col("__o_n") + F.row_number().over(inside) - 1).cast("long"))
    for c in sum_cols:
        out = out.withColumn(f"{cum_prefix}{c}", F.col(f"__o_{c}") + F.sum(c).over(running))
    return out.drop("__o_n", *[f"__o_{c}" for c in sum_cols])


def in_ranges(df: DataFrame, order: Sequence[Column | str], name: str = "ranges") -> DataFrame:
    """Lay rows into ranges of ``order`` with about equally many rows each and write them.

    ``__part`` is the number of a row's range, in ascending order.
    """
    return staged(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), name)
