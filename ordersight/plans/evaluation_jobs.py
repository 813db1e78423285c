"""Jobs evaluating the stored prediction log against the outcomes of finished orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import metrics as E
from ordersight.sources.tables import Tables


def _scored(spark: SparkSession, tables_dir: str, per_version: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.scored_set(t.raw("production_orders"), t.raw("delay_predictions"), per_version)


def roc_auc(spark, tables_dir):
    return E.roc_auc(_scored(spark, tables_dir))


def average_precision(spark, tables_dir):
    return E.average_precision(_scored(spark, tables_dir))


def precision_at_recall(spark, tables_dir):
    return E.precision_at_recall(_scored(spark, tables_dir))


def threshold_metrics(spark, tables_dir):
    return E.threshold_metrics(_scored(spark, tables_dir))


def brier_score(spark, tables_dir):
    return E.brier_score(_scored(spark, tables_dir))


def calibration_error(spark, tables_dir):
    return E.calibration_error(_scored(spark, tables_dir))


def calibration_curve(spark, tables_dir):
    return E.calibration_curve(_scored(spark, tables_dir))


def confusion_matrix(spark, tables_dir):
    return E.confusion_matrix(_scored(spark, tables_dir))


def evaluate_task(spark, tables_dir):
    return E.evaluate_task(_scored(spark, tables_dir, per_version=True), ["model_version"])


def model_leaderboard(spark, tables_dir):
    return E.model_leaderboard(_scored(spark, tables_dir, per_version=True))


def exemplar_orders(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return E.exemplar_orders(t.raw("production_orders"), t.raw("delay_predictions"))


def regression_metrics(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return E.regression_metrics(t.raw("production_orders"), t.raw("delay_predictions"))


def classification_report(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return E.classification_report(t.raw("production_orders"), t.raw("delay_predictions"))
