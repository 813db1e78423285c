"""Jobs answering the operational questions over a folder of tables.

Every job takes (spark, tables_dir) and returns a lazy DataFrame. Day and
as-of parameters are taken from the data: the busiest planned day for daily
boards and the newest timestamp for thirty-day and seven-day windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import latest as L
from ordersight.operators import operations as Q
from ordersight.plans import params
from ordersight.session import run_folder
from ordersight.sources.tables import Tables


def order_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.order_lookup(t.raw("production_orders"), t.raw("products"), t.raw("machines"),
                          t.raw("operators"))


def active_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.active_orders(Tables(spark, tables_dir).raw("production_orders"))


def orders_for_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = Tables(spark, tables_dir).raw("production_orders")
    return Q.orders_for_day(orders, params.busiest_day(orders))


def orders_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.orders_at_risk(t.raw("production_orders"), t.raw("delay_predictions"))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = Tables(spark, tables_dir).raw("delay_predictions")
    return L.latest_predictions(preds).select("id", "production_order_id", "created_at",
                                              "delay_probability")


def order_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.order_prediction(t.raw("production_orders"), t.raw("delay_predictions"))


def order_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.order_explanation(t.raw("production_orders"), t.raw("delay_predictions"))


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.risk_summary(t.raw("production_orders"), t.raw("delay_predictions"))


def latest_machine_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_machine_snapshot(Tables(spark, tables_dir).raw("machine_utilization_logs"))


def machine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    logs = t.raw("machine_utilization_logs")
    return Q.machine_history(t.raw("machines"), logs, params.latest_time(logs, "snapshot_at"))


def bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.bottlenecks(t.raw("machine_events"), t.raw("machines"))


def operator_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.operator_concurrency(Tables(spark, tables_dir).raw("production_orders"))


def shift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = t.raw("production_orders")
    return Q.shift_summary(orders, t.raw("delay_predictions"), params.busiest_day(orders))


def kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = t.raw("production_orders")
    return Q.kpi_dashboard(orders, t.raw("delay_predictions"),
                           params.latest_time(orders, "planned_start"))


def open_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.open_recommendations(Tables(spark, tables_dir).raw("recommendations"))


def recent_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run records of the automation workflows."""
    return Q.recent_executions(Tables(spark, tables_dir).raw("workflow_runs"))


def risk_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = t.raw("production_orders")
    return Q.risk_board(orders, t.raw("delay_predictions"), params.busiest_day(orders))


def risk_board_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    orders = t.raw("production_orders")
    return Q.risk_board_totals(orders, t.raw("delay_predictions"), params.busiest_day(orders))


def risk_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest rows for every day from the first to the last planned start."""
    t = Tables(spark, tables_dir)
    orders = t.raw("production_orders")
    first, last = params.day_span(orders)
    out = run_folder(spark, "risk_digest")
    digest_path = os.path.join(out, "digest")
    Q.risk_digest(orders, t.raw("delay_predictions"), first, last) \
        .write.mode("errorifexists").parquet(digest_path)
    digest = spark.read.parquet(digest_path)
    digest.select(F.lit("morning_risk_digest").alias("workflow_name"),
                  F.lit("cron").alias("trigger_type"), F.lit("success").alias("status"),
                  "day", "scanned", "failed", "high_risk") \
        .write.mode("errorifexists").json(os.path.join(out, "audit"))
    return digest


def morning_risk_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's orders ranked by newest score; also writes the digest row and a run record."""
    t = Tables(spark, tables_dir)
    orders, preds = t.raw("production_orders"), t.raw("delay_predictions")
    day = params.busiest_day(orders)
    out = run_folder(spark, "morning_risk_sweep")
    sweep_path = os.path.join(out, "sweep")
    Q.morning_risk_sweep(orders, preds, day).write.mode("errorifexists").parquet(sweep_path)
    sweep = spark.read.parquet(sweep_path)
    Q.risk_digest(orders, preds, day, day).write.mode("errorifexists").parquet(
        os.path.join(out, "digest"))
    sweep.agg(F.lit("morning_risk_sweep").alias("workflow_name"), F.lit("cron").alias("trigger_type"),
              F.lit("success").alias("status"), F.lit(str(day)).alias("day"),
              F.count(F.lit(1)).alias("scanned"),
              F.count_if(F.col("root_cause") == "scoring_failed").alias("failed")) \
        .write.mode("errorifexists").json(os.path.join(out, "run_record"))
    return sweep
