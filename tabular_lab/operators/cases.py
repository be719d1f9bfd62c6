"""Preparing the case table: complete rows, exact-copy removal and unique ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_lab.functions.labels import encode_label_map
from tabular_lab.sources.tables import MEASUREMENTS


def present(c: str | Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def complete_rows(df: DataFrame, features: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Rows whose every feature is present."""
    cond = F.lit(True)
    for c in features:
        cond = cond & present(c)
    return df.filter(cond)


def unique_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one row per id whose rows are all exact copies; drop ids with conflicting rows.

    One shuffle on the id: the least and greatest row per id are compared (Spark orders NULLs and
    NaNs consistently, so equal rows compare equal), and the id survives when they agree.
    """
    others = [c for c in df.columns if c != id_col]
    row = F.struct(*[F.col(c) for c in others])
    grouped = df.groupBy(id_col).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    kept = grouped.filter(F.col("__lo") == F.col("__hi"))
    return kept.select(id_col, *[F.col("__lo")[c].alias(c) for c in others])


def labelled_cases(
    cases: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    id_col: str = "id",
    label_col: str = "diagnosis",
    require_complete: bool = True,
) -> DataFrame:
    """Usable cases: label exactly a known code, features complete, exact copies once, ids unique.

    Returns ``id, label, <features>``; the label is 1 for malignant, 0 for benign.
    """
    df = cases.filter(encode_label_map(label_col).isNotNull())
    if require_complete:
        df = complete_rows(df, features)
    df = unique_ids(df.select(id_col, label_col, *features), id_col)
    return df.select(id_col, encode_label_map(label_col).alias("label"), *features)


def complete_cases(cases: DataFrame, features: Sequence[str] = MEASUREMENTS, id_col: str = "id") -> DataFrame:
    """Rows with every feature present, exact copies once, ids unique (any diagnosis)."""
    df = complete_rows(cases, features)
    return unique_ids(df, id_col)
