"""Jobs over model runs and their per-case scores (``case_scores``, ``model_runs``).

Every job starts from the kept score rows (:func:`tabular_lab.operators.scores.kept_scores`) and
scores all runs in one pass, grouped by ``run_id``. The reference SQL constants state the same
results for DuckDB over the same tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_lab.operators import metrics as M
from tabular_lab.operators.scores import kept_scores
from tabular_lab.session import output_path
from tabular_lab.sources.tables import read_table

RUN = ["run_id"]


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    scores = read_table(spark, folder, "case_scores").select(
        "run_id", "case_id", "label", "prediction", "score", "scored_at"
    )
    return kept_scores(scores)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


# The kept score rows, as a DuckDB common table expression.
KEPT_SCORES_CTE = """
kept AS (
  SELECT run_id, case_id, label, prediction, score, scored_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, case_id
      ORDER BY (score IS NOT NULL) DESC, scored_at DESC, score DESC NULLS LAST, label DESC, prediction DESC
    ) AS rn
    FROM (SELECT DISTINCT run_id, case_id, label, prediction, score, scored_at FROM case_scores)
  ) WHERE rn = 1
)"""

# Distinct-score points per run with cumulative counts, for the curve metrics.
SCORE_POINTS_CTE = KEPT_SCORES_CTE + """,
pts AS (
  SELECT run_id, score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label <> 1 THEN 1 ELSE 0 END) AS neg
  FROM kept WHERE score IS NOT NULL GROUP BY run_id, score
),
cum AS (
  SELECT *,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    row_number() OVER (PARTITION BY run_id ORDER BY score DESC) - 1 AS i,
    lead(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS npos,
    lead(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS nneg,
    sum(pos) OVER (PARTITION BY run_id) AS P,
    sum(neg) OVER (PARTITION BY run_id) AS N
  FROM pts
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: kept rows, accuracy and error rate."""
    return M.accuracy(scored_rows(spark, folder), RUN).select("run_id", "n", "accuracy", "error_rate")


ACCURACY_SQL = "WITH " + KEPT_SCORES_CTE + """
SELECT run_id, count(*)::BIGINT AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS error_rate
FROM kept GROUP BY run_id"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the four confusion cells, empty ones as 0."""
    return M.confusion_matrix(scored_rows(spark, folder), RUN)


CONFUSION_MATRIX_SQL = "WITH " + KEPT_SCORES_CTE + """,
grid AS (SELECT r.run_id, l.label, p.prediction FROM (SELECT DISTINCT run_id FROM kept) r,
         (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction))
SELECT g.run_id, g.label, g.prediction, count(k.run_id)::BIGINT AS n
FROM grid g LEFT JOIN kept k ON k.run_id = g.run_id AND k.label = g.label AND k.prediction = g.prediction
GROUP BY g.run_id, g.label, g.prediction"""


def confusion_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: each confusion cell as a percentage of its true class."""
    return M.confusion_percent(scored_rows(spark, folder), RUN)


CONFUSION_PERCENT_SQL = "WITH " + KEPT_SCORES_CTE + """,
grid AS (SELECT r.run_id, l.label, p.prediction FROM (SELECT DISTINCT run_id FROM kept) r,
         (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)),
cells AS (
  SELECT g.run_id, g.label, g.prediction, count(k.run_id) AS n
  FROM grid g LEFT JOIN kept k ON k.run_id = g.run_id AND k.label = g.label AND k.prediction = g.prediction
  GROUP BY g.run_id, g.label, g.prediction
)
SELECT run_id, label, prediction,
       CASE WHEN sum(n) OVER (PARTITION BY run_id, label) > 0
            THEN 100.0 * n / sum(n) OVER (PARTITION BY run_id, label) END AS percent
FROM cells"""


def f1_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: F1 of class 1."""
    return M.f1_score(scored_rows(spark, folder), RUN)


F1_SCORE_SQL = "WITH " + KEPT_SCORES_CTE + """,
c AS (SELECT run_id,
        sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
        sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn
      FROM kept GROUP BY run_id)
SELECT run_id, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: precision, recall, F1 and support per class, plus accuracy and averages."""
    return M.classification_report(scored_rows(spark, folder), RUN)


CLASSIFICATION_REPORT_SQL = "WITH " + KEPT_SCORES_CTE + """,
c AS (SELECT run_id,
        sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn,
        sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
        sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
        count(*) AS n
      FROM kept GROUP BY run_id),
cls AS (
  SELECT run_id, '0' AS row_name,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall,
    CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END AS f1,
    tn + fp AS support, n FROM c
  UNION ALL
  SELECT run_id, '1',
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END,
    tp + fn, n FROM c
)
SELECT run_id, row_name, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       support::BIGINT AS support FROM cls
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, (tp + tn) / n, n::BIGINT FROM c
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), max(n)::BIGINT FROM cls GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
       sum(f1 * support) / max(n), max(n)::BIGINT FROM cls GROUP BY run_id"""


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: scored rows and mean cross-entropy with clipped probabilities."""
    return M.log_loss(scored_rows(spark, folder), RUN)


LOG_LOSS_SQL = "WITH " + KEPT_SCORES_CTE + """,
p AS (SELECT run_id, label, CASE WHEN score IS NOT NULL THEN least(greatest(score, 1e-7), 1 - 1e-7) END AS p FROM kept)
SELECT run_id, count(p)::BIGINT AS n_scored,
       avg(CASE WHEN p IS NOT NULL THEN -(label * ln(p) + (1 - label) * ln(1 - p)) END) AS log_loss
FROM p GROUP BY run_id"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: ROC points with collinear inner points dropped and (0, 0) prepended."""
    return M.roc_curve(scored_rows(spark, folder), RUN)


ROC_CURVE_SQL = "WITH " + SCORE_POINTS_CTE + """,
kept_pts AS (SELECT * FROM cum WHERE i = 0 OR npos IS NULL OR npos <> pos OR nneg <> neg),
numbered AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS point,
         score AS threshold, fp, tp, P, N FROM kept_pts
)
SELECT run_id, point::INTEGER AS point, threshold, fp::BIGINT AS fp, tp::BIGINT AS tp,
       CASE WHEN N > 0 THEN fp::DOUBLE / N END AS fpr, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS tpr
FROM numbered
UNION ALL
SELECT DISTINCT run_id, 0, 'Infinity'::DOUBLE, 0::BIGINT, 0::BIGINT,
       CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM cum"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: exact ROC area, ties counted half."""
    return M.roc_auc(scored_rows(spark, folder), RUN)


ROC_AUC_SQL = "WITH " + SCORE_POINTS_CTE + """
SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0
                    THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM cum GROUP BY run_id"""


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: ROC area within 0.005 of the exact one, from a sketch of bounded size."""
    return M.roc_auc_binned(scored_rows(spark, folder), RUN)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: precision and recall at each distinct score, plus the end point."""
    return M.pr_curve(scored_rows(spark, folder), RUN)


PR_CURVE_SQL = "WITH " + SCORE_POINTS_CTE + """
SELECT run_id, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall FROM cum
UNION ALL
SELECT DISTINCT run_id, NULL::DOUBLE, 1.0, 0.0 FROM cum"""


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: step-sum average precision."""
    return M.average_precision(scored_rows(spark, folder), RUN)


AVERAGE_PRECISION_SQL = "WITH " + SCORE_POINTS_CTE + """
SELECT run_id, CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE / P * tp / (tp + fp)) END AS average_precision
FROM cum GROUP BY run_id"""


def positive_class_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept row: the class-1 element of the probability vector [1 - score, score]."""
    kept = scored_rows(spark, folder)
    probs = F.when(F.col("score").isNotNull(), F.array(F.lit(1.0) - F.col("score"), F.col("score")))
    return kept.select("run_id", "case_id", probs.alias("probabilities")).select(
        "run_id", "case_id", F.element_at("probabilities", 2).alias("p1")
    )


POSITIVE_CLASS_SCORE_SQL = "WITH " + KEPT_SCORES_CTE + """
SELECT run_id, case_id, score AS p1 FROM kept"""


def threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept row: class at 0.5 (exactly 0.5 is class 0) and whether it matches the stored one."""
    kept = scored_rows(spark, folder)
    t = M.threshold_predictions("score", 0.5)
    return kept.select(
        "run_id", "case_id", "score", t.alias("thresholded"), (t == F.col("prediction")).alias("agrees")
    )


THRESHOLD_PREDICTIONS_SQL = "WITH " + KEPT_SCORES_CTE + """
SELECT run_id, case_id, score,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS thresholded,
       CASE WHEN score IS NULL THEN NULL ELSE (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = prediction END AS agrees
FROM kept"""


def _run_accuracy(spark: SparkSession, folder: str, split: str) -> DataFrame:
    r = runs(spark, folder).filter(F.col("split") == split)
    acc = M.accuracy(scored_rows(spark, folder), RUN)
    return acc.join(r, on="run_id", how="inner")


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and parameters: fold count, mean, population variance and deviation of fold accuracy."""
    acc = _run_accuracy(spark, folder, "cv")
    return acc.groupBy("model", "params").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.var_pop("accuracy").alias("var_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
    )


CV_SUMMARY_SQL = "WITH " + KEPT_SCORES_CTE + """,
acc AS (SELECT run_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS a FROM kept GROUP BY run_id)
SELECT r.model, r.params, count(*)::BIGINT AS n_folds, avg(a) AS mean_accuracy,
       var_pop(a) AS var_accuracy, stddev_pop(a) AS std_accuracy
FROM acc JOIN model_runs r USING (run_id) WHERE r.split = 'cv' GROUP BY r.model, r.params"""


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """Per model with a validation search: the least-error candidate, smallest grid index on ties.

    Errors are wrong / n as doubles: equal fractions divide to the same double, so ties are exact.
    """
    acc = _run_accuracy(spark, folder, "validation")
    best = acc.groupBy("model").agg(
        F.min(F.struct(F.col("error_rate"), F.col("param_index"), F.col("params"))).alias("__b")
    )
    return best.select(
        "model",
        F.col("__b.param_index").alias("param_index"),
        F.col("__b.params").alias("params"),
        F.col("__b.error_rate").alias("error"),
    )


BEST_PARAMS_SQL = "WITH " + KEPT_SCORES_CTE + """,
e AS (SELECT run_id, sum(CASE WHEN prediction <> label THEN 1 ELSE 0 END) AS wrong, count(*) AS n
      FROM kept GROUP BY run_id),
c AS (SELECT r.model, r.param_index, r.params, e.wrong, e.n,
             row_number() OVER (PARTITION BY r.model ORDER BY e.wrong::DOUBLE / e.n, r.param_index) AS rk
      FROM e JOIN model_runs r USING (run_id) WHERE r.split = 'validation')
SELECT model, param_index, params, wrong::DOUBLE / n AS error FROM c WHERE rk = 1"""


def _test_run_metrics(spark: SparkSession, folder: str, split: str) -> DataFrame:
    kept = scored_rows(spark, folder)
    r = runs(spark, folder).filter(F.col("split") == split).select("run_id", "model", "params", "fold")
    kept = kept.join(F.broadcast(r.select("run_id")), on="run_id", how="left_semi")
    acc = M.accuracy(kept, RUN)
    f1 = M.f1_score(kept, RUN)
    areas = M.curve_areas(kept, RUN)
    return (
        r.join(acc, on="run_id", how="inner")
        .join(f1, on="run_id", how="left")
        .join(areas, on="run_id", how="left")
    )


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Test-set runs ranked by ROC area (ties and NULLs ordered by run id, NULLs last)."""
    m = _test_run_metrics(spark, folder, "test")
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("run_id").asc())
    return m.select(
        "run_id", "model", "params", "accuracy", F.coalesce("f1", F.lit(0.0)).alias("f1"),
        "roc_auc", "average_precision", F.row_number().over(order).cast("int").alias("rank"),
    )


RUN_LEADERBOARD_SQL = "WITH " + SCORE_POINTS_CTE + """,
acc AS (SELECT run_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
          sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
          sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
          sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn
        FROM kept GROUP BY run_id),
auc AS (SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
               CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE / P * tp / (tp + fp)) END AS average_precision
        FROM cum GROUP BY run_id),
m AS (SELECT r.run_id, r.model, r.params, a.accuracy,
             CASE WHEN 2 * a.tp + a.fp + a.fn > 0 THEN 2.0 * a.tp / (2 * a.tp + a.fp + a.fn) ELSE 0.0 END AS f1,
             u.roc_auc, u.average_precision
      FROM model_runs r JOIN acc a USING (run_id) LEFT JOIN auc u USING (run_id) WHERE r.split = 'test')
SELECT *, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id))::INTEGER AS rank FROM m"""


def run_metrics_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per cross-validation fold run: size, accuracy and ROC area."""
    m = _test_run_metrics(spark, folder, "cv")
    return m.select("run_id", "model", "params", "fold", "n", "accuracy", "roc_auc")


RUN_METRICS_BY_FOLD_SQL = "WITH " + SCORE_POINTS_CTE + """,
acc AS (SELECT run_id, count(*)::BIGINT AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM kept GROUP BY run_id),
auc AS (SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
        FROM cum GROUP BY run_id)
SELECT r.run_id, r.model, r.params, r.fold, a.n, a.accuracy, u.roc_auc
FROM model_runs r JOIN acc a USING (run_id) LEFT JOIN auc u USING (run_id) WHERE r.split = 'cv'"""


SCORE_COLUMNS = ["run_id", "case_id", "label", "score", "prediction", "scored_at", "model", "split"]


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The sigmoid that turns the SVM test run's margins into probabilities: n, a and b.

    A score's log odds stand in for its margin, so scores of null, 0 and 1 have none.
    """
    svm = runs(spark, folder).filter((F.col("model") == "svm_rbf") & (F.col("split") == "test")).select("run_id")
    usable = scored_rows(spark, folder).join(F.broadcast(svm), "run_id", "left_semi").filter((F.col("score") > 0) & (F.col("score") < 1))
    # Every step of the fit reads these two columns again.
    out = output_path(spark, "margins")
    usable.select(F.log(F.col("score") / (1 - F.col("score"))).alias("margin"), "label").write.parquet(out)
    n, a, b = M.fit_sigmoid(spark.read.parquet(out), "margin", "label")
    return spark.createDataFrame([(n, a, b)], "n long, a double, b double")


def validated_scores(scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Kept score rows with their run's model and split, and a ``reason`` when unusable.

    The dedup rule is idempotent (the kept row of a key is kept again when its rows are
    ingested twice), so re-running on the union of old and new deliveries gives the same table.
    The run table has one row per run and is joined by key; adaptive execution broadcasts it
    when it is measured small.
    """
    kept = kept_scores(scores.select("run_id", "case_id", "label", "prediction", "score", "scored_at"))
    details = model_runs.select("run_id", "model", "split", F.lit(True).alias("__known"))
    joined = kept.join(details, "run_id", "left")
    reason = (
        F.when(F.col("score").isNull(), F.lit("missing score"))
        .when((F.col("score") < 0) | (F.col("score") > 1) | F.isnan("score"), F.lit("score outside [0, 1]"))
        .when(~F.col("prediction").isin(0, 1) | F.col("prediction").isNull(), F.lit("prediction not 0 or 1"))
        .when(F.col("__known").isNull(), F.lit("unknown run"))
    )
    return joined.withColumn("reason", reason).drop("__known")


def score_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One validated score row per (run, case) with run details; unusable rows go to quarantine.

    Both tables are written under the work dir from one staged pass; the score table is
    returned as read back.
    """
    staged_rows = validated_scores(read_table(spark, folder, "case_scores"), runs(spark, folder))
    out = output_path(spark, "case_scores_clean")
    staged_rows.write.parquet(out + "__all")
    staged = spark.read.parquet(out + "__all")
    staged.filter(F.col("reason").isNotNull()).select("run_id", "case_id", "reason").write.parquet(
        output_path(spark, "case_scores_quarantine")
    )
    staged.filter(F.col("reason").isNull()).select(*SCORE_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


SCORE_INGEST_SQL = "WITH " + KEPT_SCORES_CTE + """
SELECT k.run_id, k.case_id, k.label, k.score, k.prediction, k.scored_at, r.model, r.split
FROM kept k JOIN model_runs r USING (run_id)
WHERE k.score IS NOT NULL AND isfinite(k.score) AND k.score BETWEEN 0 AND 1 AND k.prediction IN (0, 1)"""
