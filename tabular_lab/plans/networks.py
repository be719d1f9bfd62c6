"""Dense networks over the cases: one for the test cases, five folds, a report.

A network has layers of 64 and 32 ReLU units and one sigmoid output, and trains for 30 epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_lab.operators import sampling
from tabular_lab.operators.metrics import accuracy, log_loss
from tabular_lab.operators.network import pack_shards, score_rows, train_networks
from tabular_lab.operators.reports import fold_values, test_steps, test_values, write_report
from tabular_lab.plans.cases import MEASUREMENTS
from tabular_lab.plans.splits import FOLDS, scaled_cases
from tabular_lab.session import staged

#: The network that leaves no fold out.
ALL = -1


def mlp_classify(spark: SparkSession, folder: str) -> DataFrame:
    """A network trained on the train rows scores the test cases."""
    train, test = scaled_cases(spark, folder)
    weights = train_networks(pack_shards(train, MEASUREMENTS), len(MEASUREMENTS), [ALL])
    return score_rows(pack_shards(test, MEASUREMENTS), [ALL], weights).select("id", "label", "score", "prediction")


def mlp_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Size and accuracy of each of five folds, scored by the network that didn't see it."""
    train, _ = scaled_cases(spark, folder, folds=sampling.shuffled_folds)
    shards, folds = pack_shards(train, MEASUREMENTS), range(FOLDS)
    scored = score_rows(shards, folds, train_networks(shards, len(MEASUREMENTS), folds))
    return accuracy(scored, ["fold"]).select("fold", "n", "accuracy")


def mlp_report(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Train the network and those of the five folds side by side, and report on the test cases.

    The weights of each epoch are written to ``progress``; a run that is given the folder of one that
    stopped goes on from its last epoch. Steps beside the metrics: ``folds``, ``confusion_percent``,
    ``roc_points`` and ``precision_recall_points``.
    """
    train, test = scaled_cases(spark, folder, folds=sampling.shuffled_folds)
    shards, left_out = pack_shards(train, MEASUREMENTS), [ALL, *range(FOLDS)]
    weights = train_networks(shards, len(MEASUREMENTS), left_out, folder=progress)
    folds = staged(accuracy(score_rows(shards, left_out[1:], weights[1:]), ["fold"]), "folds")
    scored = staged(score_rows(pack_shards(test, MEASUREMENTS), [ALL], weights[:1]), "network-scores")
    values = {**fold_values(folds), "test_loss": log_loss(scored).first()["log_loss"], **test_values(scored)}
    return write_report(spark, "mlp-report", values, {"folds": folds, **test_steps(scored)})
