"""Python workers that receive whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabular_lab.session import bound_batches, ship_package


def prepare_workers(spark: SparkSession) -> None:
    """Make this package known to the workers, and bound their batches unless the session does."""
    ship_package(spark)
    bound_batches(spark)
