"""Standardization with the population deviation, fitted globally or per group (per fold).

MLlib's ``StandardScaler`` uses the sample deviation and does not centre by default, so the
statistics are computed here with ``avg`` and ``stddev_pop`` in one partial aggregate. The fitted
statistics are one row per group, which is broadcast when applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_lab.functions.scalars import with_scalars
from tabular_lab.operators.cases import present


def fit_standardizer(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and population deviation of each column over its present (non-NULL, non-NaN) values.

    Returns one row per ``by`` group with ``<c>__mean`` and ``<c>__sd`` (a zero or undefined
    deviation is stored as 1, so constant columns are only centred).
    """
    aggs = []
    for c in cols:
        v = F.when(present(c), F.col(c))
        aggs.append(F.avg(v).alias(f"{c}__mean"))
        sd = F.stddev_pop(v)
        aggs.append(F.when((sd > 0), sd).otherwise(F.lit(1.0)).alias(f"{c}__sd"))
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def apply_standardizer(
    df: DataFrame, stats: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace each column by ``(x - mean) / sd``; a NULL or NaN value becomes NULL."""
    stat_cols = [f"{c}__{s}" for c in cols for s in ("mean", "sd")]
    if by:
        joined = df.join(F.broadcast(stats.select(*by, *stat_cols)), on=list(by), how="inner")
    else:
        joined = with_scalars(df, stats.select(*stat_cols))
    out = joined
    for c in cols:
        out = out.withColumn(
            c, F.when(present(c), (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
        )
    return out.drop(*stat_cols)


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fit on ``fit_on`` (default: ``df`` itself) and apply to ``df``."""
    stats = fit_standardizer(df if fit_on is None else fit_on, cols)
    return apply_standardizer(df, stats, cols)
