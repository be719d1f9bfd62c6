"""Merging delivered case records into the case table: newest record per id wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_lab.session import staged
from tabular_lab.sources.tables import MEASUREMENTS


def upsert_cases(
    base: DataFrame,
    deliveries: DataFrame,
    value_cols: Sequence[str] = ("diagnosis", *MEASUREMENTS),
    id_col: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Return ``(current, quarantined_ids)``.

    ``deliveries`` has ``id``, the value columns, ``file_name``, ``line_no`` and ``received_at``.
    ``base`` has ``id`` and the value columns, and optionally ``source_file`` and ``received_at``
    (a table produced by an earlier merge); rows without ``received_at`` are older than any
    delivery. Per id the newest record wins (larger received_at, then file name, then line);
    an id won by an undated base row is quarantined when its base holds several distinct rows.

    All of this is one aggregate on the id: the greatest record struct, and the least and greatest
    undated base rows to detect conflicts. Re-applying the same deliveries changes nothing.
    """
    value_cols = list(value_cols)
    has_src = "source_file" in base.columns
    b = base.select(
        id_col,
        *value_cols,
        (F.col("source_file") if has_src else F.lit(None).cast("string")).alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        (F.col("received_at") if "received_at" in base.columns else F.lit(None).cast("timestamp")).alias("received_at"),
    )
    d = deliveries.select(id_col, *value_cols, "file_name", F.col("line_no").cast("long"), "received_at")
    rows = b.unionByName(d)
    values = F.struct(*[F.col(c) for c in value_cols])
    undated = F.col("received_at").isNull()
    record = F.struct(
        F.col("received_at").isNotNull().alias("dated"),
        "received_at", "file_name", "line_no", *[F.col(c) for c in value_cols],
    )
    agg = rows.groupBy(id_col).agg(
        F.max(record).alias("__w"),
        F.min(F.when(undated, values)).alias("__lo"),
        F.max(F.when(undated, values)).alias("__hi"),
    )
    # Both results read it.
    agg = staged(agg, "merged-cases")
    conflict = ~F.col("__w.dated") & ~F.col("__lo").eqNullSafe(F.col("__hi"))
    current = agg.filter(~conflict).select(
        id_col,
        *[F.col(f"__w.{c}").alias(c) for c in value_cols],
        F.col("__w.file_name").alias("source_file"),
        F.col("__w.received_at").alias("received_at"),
    )
    quarantined = agg.filter(conflict).select(id_col, F.lit("conflicting_base_rows").alias("reason"))
    return current, quarantined
