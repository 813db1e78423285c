"""Jobs deriving calendar, label, history-window and split columns from the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import features as P
from ordersight.operators import history_windows as W
from ordersight.operators import machine_windows as MW
from ordersight.operators.operations import operator_concurrency
from ordersight.session import run_folder
from ordersight.sources.tables import Tables, dated_history, write_parquet


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).history()


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dated_history(_history(spark, tables_dir))


def _stored_history(spark: SparkSession, tables_dir: str, *more: Column) -> DataFrame:
    """The dated rows with the columns that history windows read, written once.

    A window meets the history as events and as probes, several times over. Reading them from a
    narrow table saves scanning and de-duplicating the whole history each time.
    """
    path = os.path.join(run_folder(spark, "window_history"), "table")
    write_parquet(_dated(spark, tables_dir).select(*W.WINDOW_INPUTS, *more), path)
    return spark.read.parquet(path)


def shift_features(spark, tables_dir):
    return P.shift_features(_dated(spark, tables_dir))


def period_end_flags(spark, tables_dir):
    return P.period_end_flags(_dated(spark, tables_dir))


def working_time_offsets(spark, tables_dir):
    return P.working_time_offsets(_dated(spark, tables_dir))


def planning_features(spark, tables_dir):
    return P.planning_features(Tables(spark, tables_dir).raw("production_orders"))


def encode_categories(spark, tables_dir):
    return P.encode_categories(_history(spark, tables_dir))


def delay_labels(spark, tables_dir):
    return P.delay_labels(_history(spark, tables_dir))


def root_cause_labels(spark, tables_dir):
    return P.root_cause_labels(_history(spark, tables_dir))


def consolidate_classes(spark, tables_dir):
    return P.consolidate_classes(_history(spark, tables_dir))


def task_frames(spark, tables_dir):
    return P.task_frames(_history(spark, tables_dir))


def rolling_delay_rates(spark, tables_dir):
    return W.rolling_delay_rates(_stored_history(spark, tables_dir))


def rolling_first_pass_yield(spark, tables_dir):
    return W.rolling_first_pass_yield(_stored_history(spark, tables_dir))


def rolling_setup_overrun(spark, tables_dir):
    return W.rolling_setup_overrun(_stored_history(spark, tables_dir))


def expanding_machine_delay(spark, tables_dir):
    return W.expanding_machine_delay(_stored_history(spark, tables_dir))


def temporal_split(spark, tables_dir):
    return W.temporal_split(_dated(spark, tables_dir)).select("order_id", "position", "split")


def time_series_folds(spark, tables_dir):
    return W.time_series_folds(W.temporal_split(_dated(spark, tables_dir)), "is_delayed")


def holdout_machine_delay(spark, tables_dir):
    return W.holdout_machine_delay(W.temporal_split(_dated(spark, tables_dir)))


def class_weights(spark, tables_dir):
    return W.class_weights(W.temporal_split(_dated(spark, tables_dir)))


def background_sample(spark, tables_dir):
    return W.background_sample(W.temporal_split(_dated(spark, tables_dir)))


def changeover_flag(spark, tables_dir):
    return MW.changeover_flag(Tables(spark, tables_dir).raw("production_orders"))


def queue_flag(spark, tables_dir):
    return MW.queue_flag(Tables(spark, tables_dir).raw("production_orders"))


def trailing_downtime(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return MW.trailing_downtime(t.raw("production_orders"), t.raw("machine_events"))


def trailing_utilization(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return MW.trailing_utilization(t.raw("production_orders"), t.raw("machine_events"))


def maintenance_features(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return MW.maintenance_features(t.raw("production_orders"), t.raw("machine_events"))


def serving_features(spark, tables_dir):
    t = Tables(spark, tables_dir)
    orders = t.raw("production_orders")
    active = orders.filter(F.col("status").isin("pending", "in_progress"))
    return MW.serving_features(active, t.raw("products"), t.raw("machines"), t.raw("operators"),
                               t.raw("machine_utilization_logs"), operator_concurrency(orders))


def training_snapshot(spark, tables_dir):
    """One typed training row per order from the calendar, window and label rules.

    The calendar, label and cause rules are row-wise, so they are stored with the columns that
    the rolling windows read; only the windows are joined back on order_id. The snapshot is
    written as a new table and read back.
    """
    ends = F.col("planned_end_ts").isNotNull() & F.col("actual_end_ts").isNotNull()
    labels = F.struct(*P.shift_columns(), *P.period_end_columns(), *P.delay_label_columns(),
                      P.root_cause_column(P.cause_flags().cast("array<string>")).alias("root_cause"))
    h = _stored_history(spark, tables_dir, F.when(ends, labels).alias("labels")).filter("labels is not null")
    rows = h.select("order_id", "labels.*")
    windows = W.history_window_features(h)
    snapshot = rows.join(windows, "order_id").select(
        "order_id", "hour", "weekday", "hours_into_shift", "is_month_end",
        "is_quarter_end", "product_rate", "machine_rate", "operator_rate",
        "product_machine_rate", "shift_rate", "first_pass_yield",
        "setup_overrun_rate", "is_delayed", "delay_minutes", "delay_category",
        "root_cause")
    path = os.path.join(run_folder(spark, "training_snapshot"), "table")
    write_parquet(snapshot, path)
    return spark.read.parquet(path)
