"""Attaching the values of a one-row result to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result (a global aggregate) to every row of ``df``.

    The row is read once and inlined as literals, so the result is a narrow projection of ``df``
    with no join; a global aggregate always has exactly one row, which bounds what is read.
    """
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    row = rows[0]
    return df.select(
        "*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in one_row.schema.fields]
    )
