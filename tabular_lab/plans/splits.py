"""The cases that models learn from and are tested on.

The usable cases are split per label in hash order of one seed, so every model of a family sees the
same test cases. Scaling is fitted on the train rows and applied to both sides.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.operators import sampling
from tabular_lab.operators.scaling import apply_standardizer, fit_standardizer
from tabular_lab.plans.cases import MEASUREMENTS, usable_cases
from tabular_lab.session import staged

SEED = 42
FOLDS = 5
FIFTH = Fraction(1, 5)


def split_cases(spark: SparkSession, folder: str, test_size: Fraction = FIFTH) -> DataFrame:
    """Usable cases with ``split`` ('train' or 'test'). Written, as fits and searches read it often."""
    split = sampling.stratified_split(usable_cases(spark, folder), test_size=test_size, seed=SEED)
    return staged(split, "split")


def scaled_cases(
    spark: SparkSession, folder: str, test_size: Fraction = FIFTH, folds: Callable[..., DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(train, test), scaled by the train rows. ``folds`` puts the train rows into five folds.

    ``folds`` is :func:`sampling.stratified_folds` or :func:`sampling.shuffled_folds`.
    """
    split = split_cases(spark, folder, test_size)
    train, test = (split.filter(F.col("split") == side).drop("split") for side in ("train", "test"))
    stats = fit_standardizer(train, MEASUREMENTS)
    scaled = apply_standardizer(train, stats, MEASUREMENTS)
    if folds is not None:
        scaled = staged(folds(scaled, k=FOLDS, seed=SEED), "folds")
    return scaled, apply_standardizer(test, stats, MEASUREMENTS)
