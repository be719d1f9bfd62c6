"""Reproducible splits and folds in hash order, with exact sizes.

``randomSplit`` and ``sampleBy`` give approximate sizes that depend on partitioning. Here every
row gets a rank inside its class (or overall) in hash order, computed with the skew-safe bucketed
window of :mod:`tabular_lab.operators.ranking`, and is compared with small per-class quotas.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_lab.functions.ordering import hash_bucket, hash_key
from tabular_lab.functions.scalars import with_scalars
from tabular_lab.operators.ranking import ranked_within


def hash_ranked(df: DataFrame, id_col: str = "id", group_cols=(), seed: int = 42, rank_col: str = "rank0") -> DataFrame:
    """Add the 0-based rank of each row in hash order, inside ``group_cols``."""
    keyed = df.withColumn("__h", hash_key(id_col, seed)).withColumn("__bucket", hash_bucket(F.col("__h")))
    ranked = ranked_within(keyed, list(group_cols), ["__h", id_col], "__bucket", rank_col=rank_col)
    return ranked.drop("__h", "__bucket")


def class_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per class, with ``start``: the rows of all smaller classes (a table of one row per class)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_class"))
    w_all = Window.partitionBy(F.lit(0))
    w_before = Window.partitionBy(F.lit(0)).orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        label_col,
        "n_class",
        F.sum("n_class").over(w_all).alias("n_total"),
        F.coalesce(F.sum("n_class").over(w_before), F.lit(0)).alias("start"),
    )


def split_quotas(df: DataFrame, label_col: str = "label", test_size: float | Fraction = Fraction(1, 5)) -> DataFrame:
    """Test rows per class: ceil(test_size * n) in total, shared by largest remainder.

    Remainders are compared exactly as integers; ties go to the smaller class value.
    """
    frac = Fraction(test_size).limit_denominator(10**6)
    num, den = frac.numerator, frac.denominator
    counts = class_counts(df, label_col)
    # Products of two row counts don't fit a long for large tables.
    wide = counts.withColumn("n_total", F.col("n_total").cast("decimal(19,0)"))
    base = wide.withColumn("__t", F.expr(f"(({num} * n_total + {den - 1}) div {den})::decimal(19,0)"))
    base = base.withColumn("__floor", F.expr("(__t * n_class) div n_total")).withColumn(
        "__rem", F.expr("__t * n_class - __floor * n_total")
    )
    w_all = Window.partitionBy(F.lit(0))
    by_rem = Window.partitionBy(F.lit(0)).orderBy(F.col("__rem").desc(), F.col(label_col).asc())
    base = base.withColumn("__left", F.col("__t") - F.sum("__floor").over(w_all)).withColumn(
        "__order", F.row_number().over(by_rem)
    )
    quota = F.col("__floor") + F.when(F.col("__order") <= F.col("__left"), 1).otherwise(0)
    return base.select(label_col, quota.cast("long").alias("test_quota"))


def stratified_split(
    df: DataFrame,
    id_col: str = "id",
    label_col: str = "label",
    test_size: float | Fraction = Fraction(1, 5),
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: the first quota rows of each class in hash order are 'test', the rest 'train'."""
    ranked = hash_ranked(df, id_col, [label_col], seed, "__r")
    quotas = split_quotas(df, label_col, test_size)
    out = ranked.join(F.broadcast(quotas), on=label_col, how="inner")
    split = F.when(F.col("__r") < F.col("test_quota"), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn("split", split).drop("__r", "test_quota")


def fold_quotas(df: DataFrame, label_col: str = "label", k: int = 5) -> DataFrame:
    """Per class and fold: how many rows the fold gets when class-sorted rows are dealt round-robin.

    Returns ``label, fold, lower, upper``: the class's rows ranked in [lower, upper) go to ``fold``.
    One row per class and fold.
    """
    counts = class_counts(df, label_col)
    grid = counts.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))

    def dealt(m: str):
        return F.expr(f"greatest(({m} - fold + {k - 1}) div {k}, 0)")

    grid = grid.withColumn("__end", F.col("start") + F.col("n_class"))
    grid = grid.withColumn("__q", dealt("__end") - dealt("start"))
    upto = Window.partitionBy(label_col).orderBy("fold").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("upper", F.sum("__q").over(upto))
    return grid.select(label_col, "fold", (F.col("upper") - F.col("__q")).alias("lower"), "upper")


def stratified_folds(df: DataFrame, id_col: str = "id", label_col: str = "label", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: unshuffled stratified folds; each class fills folds 0, 1, ... in hash order."""
    ranked = hash_ranked(df, id_col, [label_col], seed, "__r")
    quotas = fold_quotas(df, label_col, k).select(
        F.col(label_col).alias("__ql"), "fold", F.col("lower").alias("__lo"), F.col("upper").alias("__up")
    )
    cond = (F.col(label_col) == F.col("__ql")) & (F.col("__r") >= F.col("__lo")) & (F.col("__r") < F.col("__up"))
    out = ranked.join(F.broadcast(quotas), on=cond, how="inner")
    return out.drop("__ql", "__lo", "__up", "__r")


def shuffled_folds(df: DataFrame, id_col: str = "id", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: rows in hash order cut into k contiguous blocks, the first n mod k one larger."""
    ranked = hash_ranked(df, id_col, [], seed, "__r")
    n = df.agg(F.count(F.lit(1)).alias("__n"))
    out = with_scalars(ranked, n)
    q = F.expr(f"__n div {k}")
    r = F.col("__n") - q * F.lit(k)
    big = r * (q + 1)
    fold = F.when(F.col("__r") < big, F.expr(f"__r div (__n div {k} + 1)")).otherwise(
        r + F.expr(f"(__r - (__n - (__n div {k}) * {k}) * (__n div {k} + 1)) div (__n div {k})")
    )
    return out.withColumn("fold", fold.cast("int")).drop("__r", "__n")
