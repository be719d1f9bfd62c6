"""Evaluation metrics of binary classifiers over a scored frame.

A scored frame has ``label`` (0/1), ``prediction`` (0/1) and optionally ``score`` (probability
of class 1), plus any grouping columns passed as ``by`` (a run, a fold, a candidate), so every
group is scored in one pass. Count metrics are partial aggregates. Curve metrics aggregate to
one row per distinct score first and lay these into ranges of equal size, so a group holding a large
share of the rows is still spread over many tasks, however its scores are distributed.

Definitions follow the usual conventions: F1 of class 1 is 2TP / (2TP + FP + FN) with 0/0 = 0;
the ROC area counts tied scores as half; average precision is the step sum
sum (R_n - R_(n-1)) P_n, not a trapezoid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_lab.operators.ranking import in_ranges, ranked_within


def _safe_div(num, den):
    return F.when(den != 0, num / den)


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``accuracy`` (share with prediction = label) and ``error_rate`` per group."""
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return agg.withColumn("error_rate", F.lit(1.0) - F.col("accuracy"))


def _cell_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    def is_(l, p):
        return ((F.col("label") == l) & (F.col("prediction") == p)).cast("long")

    return scored.groupBy(*by).agg(
        F.sum(is_(0, 0)).alias("tn"),
        F.sum(is_(0, 1)).alias("fp"),
        F.sum(is_(1, 0)).alias("fn"),
        F.sum(is_(1, 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and (label, prediction) in {0, 1} x {0, 1}, with ``n`` (0 for empty cells)."""
    cells = _cell_counts(scored, by)
    stacked = cells.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
                F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
                F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
                F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
            )
        ).alias("__c"),
    )
    return stacked.select(*by, "__c.label", "__c.prediction", F.col("__c.n").cast("long").alias("n"))


def confusion_percent(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each confusion cell as a percentage of its true class; NULL when the class has no rows."""
    cm = confusion_matrix(scored, by)
    per_label = Window.partitionBy(*by, "label")
    return cm.select(
        *by, "label", "prediction",
        _safe_div(F.lit(100.0) * F.col("n"), F.sum("n").over(per_label)).alias("percent"),
    )


def f1_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """F1 of class 1 per group; 0 when there is no positive label or prediction."""
    c = _cell_counts(scored, by)
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return c.select(*by, F.coalesce(_safe_div(2.0 * F.col("tp"), den), F.lit(0.0)).alias("f1"))


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' (0/0 is 0)."""
    c = _cell_counts(scored, by)
    def z(e):
        return F.coalesce(e, F.lit(0.0))

    # Class 1 as positive.
    p1 = z(_safe_div(F.col("tp").cast("double"), F.col("tp") + F.col("fp")))
    r1 = z(_safe_div(F.col("tp").cast("double"), F.col("tp") + F.col("fn")))
    f1 = z(_safe_div(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    s1 = F.col("tp") + F.col("fn")
    # Class 0 as positive: its true positives are tn, false positives fn, false negatives fp.
    p0 = z(_safe_div(F.col("tn").cast("double"), F.col("tn") + F.col("fn")))
    r0 = z(_safe_div(F.col("tn").cast("double"), F.col("tn") + F.col("fp")))
    f0 = z(_safe_div(2.0 * F.col("tn"), 2 * F.col("tn") + F.col("fn") + F.col("fp")))
    s0 = F.col("tn") + F.col("fp")
    acc = _safe_div((F.col("tp") + F.col("tn")).cast("double"), F.col("n"))
    n = F.col("n")

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    def wavg(a, b):
        return _safe_div(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return c.select(*by, F.explode(rows).alias("__r")).select(*by, "__r.*")


def log_loss(scored: DataFrame, by: Sequence[str] = (), eps: float = 1e-7) -> DataFrame:
    """``n_scored`` and the mean cross-entropy over rows with a score (clipped to [eps, 1 - eps])."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1.0 - eps))
    ll = -(F.col("label") * F.log(p) + (F.lit(1) - F.col("label")) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*by).agg(
        F.count("score").alias("n_scored"),
        F.avg(F.when(F.col("score").isNotNull(), ll)).alias("log_loss"),
    )


def score_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score, in descending score order.

    Columns: ``by``, ``score``, ``pos``/``neg`` (rows at that score), ``tp``/``fp`` (rows at or
    above it), ``next_pos``/``next_neg`` (rows at the next score, null after the last), ``P``/``N``
    (group totals), ``__i`` (0-based position) and ``__part``. Rows without a score give one more
    point with a null score that counts none of them, so a group without scores has a point too.
    """
    by = list(by)
    counted = lambda is_one: F.count_if(F.col("score").isNotNull() & is_one)
    pts = scored.groupBy(*by, "score").agg(counted(F.col("label") == 1).alias("pos"), counted(F.col("label") != 1).alias("neg"))
    descending = F.col("score").desc_nulls_last()
    pts = in_ranges(pts, [*by, descending], "score-points")
    # One row for each range and group in it: a group's totals come from these, not from its points.
    parts = pts.groupBy(*by, "__part").agg(
        F.sum("pos").alias("__pos"), F.sum("neg").alias("__neg"), F.count(F.lit(1)).alias("__n"), F.max(F.struct("score", "pos", "neg")).alias("__first")
    )
    group = Window.partitionBy(*(by or [F.lit(0)]))
    ordered = group.orderBy("__part")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *by, "__part",
        *[F.coalesce(F.sum(f"__{c}").over(before), F.lit(0)).alias(f"__{c}_before") for c in ("pos", "neg", "n")],
        F.lead("__first").over(ordered).alias("__after"),
        F.sum("__pos").over(group).alias("P"), F.sum("__neg").over(group).alias("N"),
    )
    inside = Window.partitionBy(*by, "__part").orderBy(descending)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pts.join(parts, [*by, "__part"]).select(
        *by, "__part", "score", "pos", "neg", "P", "N",
        (F.col("__pos_before") + F.sum("pos").over(running)).alias("tp"),
        (F.col("__neg_before") + F.sum("neg").over(running)).alias("fp"),
        (F.col("__n_before") + F.row_number().over(inside) - 1).alias("__i"),
        *[F.coalesce(F.lead(c).over(inside), F.col("__after")[c]).alias(f"next_{c}") for c in ("pos", "neg")],
    )


def curve_areas(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``roc_auc`` and ``average_precision`` of each group, from one pass over its points.

    The ROC area is the share of (positive, negative) pairs ranked correctly, ties half; it is NULL
    without pairs. The average precision is a step sum over distinct scores, NULL without positives.
    """
    pairs = F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)
    step = F.try_divide("pos", "P") * F.try_divide("tp", F.col("tp") + F.col("fp"))
    total = F.max("P").cast("double") * F.max("N")
    return score_points(scored, by).groupBy(*by).agg(F.try_divide(F.sum(pairs), total).alias("roc_auc"), F.sum(step).alias("average_precision"))


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return curve_areas(scored, by).select(*by, "roc_auc")


def average_precision(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return curve_areas(scored, by).select(*by, "average_precision")


def pr_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at each distinct score, plus the end point (recall 0, precision 1)."""
    by = list(by)
    pts = score_points(scored, by)
    curve = pts.filter("score is not null").select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide("tp", "P").alias("recall"),
    )
    groups = pts.select(*by).distinct() if by else pts.limit(1).select()
    end = groups.select(
        *by, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return curve.unionByName(end)


def roc_curve(scored: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True) -> DataFrame:
    """ROC points at each distinct score, descending, with (0, 0) at +Infinity prepended.

    With ``drop_intermediate``, an inner point is dropped when both fp and tp have zero second
    difference there, i.e. when the next distinct score adds the same positives and negatives.
    """
    by = list(by)
    all_pts = score_points(scored, by)
    pts = all_pts.filter("score is not null")
    if drop_intermediate:
        same = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
        pts = pts.filter((F.col("__i") == 0) | ~F.coalesce(same, F.lit(False))).drop("__i")
        pts = ranked_within(pts, by, [F.col("score").desc()], "__part", rank_col="__i")
    curve = pts.select(
        *by,
        (F.col("__i") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.col("fp").cast("long").alias("fp"),
        F.col("tp").cast("long").alias("tp"),
        F.try_divide("fp", "N").alias("fpr"),
        F.try_divide("tp", "P").alias("tpr"),
    )
    totals = all_pts.groupBy(*by).agg(F.max("P").alias("P"), F.max("N").alias("N"))
    origin = totals.select(
        *by,
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
        F.try_divide(F.lit(0.0), "N").alias("fpr"),
        F.try_divide(F.lit(0.0), "P").alias("tpr"),
    )
    return origin.unionByName(curve)


def roc_auc_binned(scored: DataFrame, by: Sequence[str] = (), bins: int = 400) -> DataFrame:
    """Approximate ROC area from ``bins`` equally large bins of the positives and of the negatives.

    One aggregate with a sketch of bounded size for each group. A bin's middle score stands for its
    rows, which moves each side's distribution by half a bin at most: the area is off by 1 / ``bins``
    and the sketch's own error of 0.0002 at most. NULL for a group with one class.
    """
    middles = F.array(*[F.lit((i + 0.5) / bins) for i in range(bins)])
    of = lambda is_one: F.percentile_approx(F.when(is_one, F.col("score")), middles, 10_000)
    sketched = scored.groupBy(*by).agg(of(F.col("label") == 1).alias("pos"), of(F.col("label") != 1).alias("neg"))
    below = lambda p: F.size(F.filter("neg", lambda n: n < p)) + F.size(F.filter("neg", lambda n: n <= p))
    pairs = F.aggregate("pos", F.lit(0).cast("long"), lambda total, p: total + below(p))
    return sketched.select(*by, F.when(F.col("neg").isNotNull(), pairs / (2.0 * bins * bins)).alias("roc_auc"))


def threshold_predictions(col: str = "score", threshold: float = 0.5):
    """Class 1 when the score is above the threshold; exactly the threshold is class 0."""
    return F.when(F.col(col).isNotNull(), (F.col(col) > F.lit(threshold)).cast("int"))


def fit_sigmoid(rows: DataFrame, margin: str, label: str, steps: int = 100) -> tuple[int, float | None, float | None]:
    """Row count and the a, b that minimize the cross-entropy of 1 / (1 + exp(a m + b)).

    Targets are smoothed by the class counts: (P + 1) / (P + 2) and 1 / (N + 2). Each Newton step
    is one aggregate over the rows; a step that doesn't lower the loss is halved. Without rows, a
    and b are null.
    """
    positive = F.coalesce(F.sum((F.col(label) == 1).cast("long")), F.lit(0))
    n, p = rows.agg(F.count("*"), positive).first()
    if n == 0:
        return 0, None, None
    m = F.col(margin)
    target = F.when(F.col(label) == 1, F.lit((p + 1) / (p + 2))).otherwise(F.lit(1 / (n - p + 2)))

    def at(a: float, b: float):
        z = F.lit(a) * m + F.lit(b)
        # log(1 + exp(z)) without overflow; the loss is target * that + (1 - target) * (that - z).
        soft = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
        q = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
        slope, curve = target - q, q * (F.lit(1.0) - q)
        return rows.agg(F.avg(soft - (F.lit(1.0) - target) * z), F.avg(slope * m), F.avg(slope), F.avg(curve * m * m), F.avg(curve * m), F.avg(curve)).first()

    a, b = 0.0, math.log((n - p + 1) / (p + 1))
    loss, ga, gb, haa, hab, hbb = at(a, b)
    size = 1.0
    for _ in range(steps):
        determinant = (haa + 1e-12) * (hbb + 1e-12) - hab * hab
        da, db = ((hbb + 1e-12) * ga - hab * gb) / determinant, ((haa + 1e-12) * gb - hab * ga) / determinant
        if max(abs(da), abs(db)) * size < 1e-10:
            break
        found = at(a - size * da, b - size * db)
        if found[0] <= loss:
            a, b = a - size * da, b - size * db
            loss, ga, gb, haa, hab, hbb = found
            size = min(1.0, 2 * size)
        else:
            size /= 2
    return n, a, b
