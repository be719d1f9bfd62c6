"""Parquet tables of the case study, and the names of the 30 measurements."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The ten measured quantities, spelt as in the data ("compactenss" and "simmetry" included).
QUANTITIES = [
    "radius", "texture", "perimeter", "area", "smoothness",
    "compactenss", "concavity", "concave_points", "simmetry", "fractal_dimension",
]
# Table column order: all _mean columns, then all _se, then all _worst.
STATISTICS = ["mean", "se", "worst"]
MEASUREMENTS = [f"{q}_{s}" for s in STATISTICS for q in QUANTITIES]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
