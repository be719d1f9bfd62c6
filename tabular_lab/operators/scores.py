"""Model score rows: one kept row per (run, case).

Exact repeats collapse, and a (run, case) still repeated keeps the row with a non-null score,
then the latest ``scored_at``, then the larger score. This is one aggregate on (run_id, case_id)
taking the greatest struct in that order, so it shuffles once and combines map-side. The key is
not skewed: a hot run spreads over its many cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_scores(scores: DataFrame, run_col: str = "run_id", case_col: str = "case_id") -> DataFrame:
    best = F.max(
        F.struct(
            F.col("score").isNotNull().alias("has_score"),
            F.col("scored_at"),
            F.col("score"),
            F.col("label"),
            F.col("prediction"),
        )
    ).alias("__b")
    kept = scores.groupBy(run_col, case_col).agg(best)
    return kept.select(
        run_col,
        case_col,
        F.col("__b.label").alias("label"),
        F.col("__b.prediction").alias("prediction"),
        F.col("__b.score").alias("score"),
        F.col("__b.scored_at").alias("scored_at"),
    )
