"""Recurring reports and automations; each run archives its result and leaves one audit row."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import monitoring as R
from ordersight.plans import params
from ordersight.session import run_folder
from ordersight.sources.appends import kept_folder
from ordersight.sources.tables import Tables, write_parquet

AUDIT = ("id string, workflow_name string, trigger_type string, status string, input_data string, output_data string, "
         "error_message string, started_at timestamp, completed_at timestamp")


def audited(spark: SparkSession, tables_dir: str, workflow: str, work: Callable[[str], dict]) -> str:
    """Run ``work`` on a new folder and record the run, failed or not; returns the folder.

    ``work`` returns the figures to record with it.
    """
    folder, started = run_folder(spark, workflow), dt.datetime.now(dt.timezone.utc)

    def record(status: str, output: dict | None, error: str | None) -> None:
        row = (str(uuid.uuid4()), workflow, "scheduled", status, json.dumps({"tables": tables_dir}),
               None if output is None else json.dumps({**output, "folder": folder}), error, started, dt.datetime.now(dt.timezone.utc))
        spark.createDataFrame([row], AUDIT).coalesce(1).write.mode("append").parquet(kept_folder(spark, tables_dir, "run_audit"))

    try:
        output = work(folder)
    except Exception as problem:
        record("failed", None, str(problem)[:1000])
        raise
    record("success", output, None)
    return folder


def _report(spark: SparkSession, tables_dir: str, workflow: str, report: DataFrame, partition_by: list[str]) -> DataFrame:
    """Archive a small report, audited, and return it as stored."""
    def work(folder: str) -> dict:
        write_parquet(report.coalesce(1), os.path.join(folder, "report"), partition_by)
        return {"rows": spark.read.parquet(os.path.join(folder, "report")).count()}

    folder = audited(spark, tables_dir, workflow, work)
    return spark.read.schema(report.schema).parquet(os.path.join(folder, "report"))


def shift_handover_report(spark, tables_dir):
    """Handover figures of every shift, archived by date (in folders by month) and shift."""
    t = Tables(spark, tables_dir)
    report = R.shift_handover_report(t.raw("production_orders"), t.raw("delay_predictions"), t.once("machine_events"))
    dated = report.withColumns({"date": F.to_date("shift_start"), "month": F.date_format("shift_start", "yyyy-MM")})
    return _report(spark, tables_dir, "shift_handover_report", dated.sort("shift_start"), ["month", "shift"]).select(*report.columns)


def outcome_feedback_monitor(spark, tables_dir):
    """Daily quality of the predictions; writes one outcome record for each judged order."""
    t = Tables(spark, tables_dir)

    def work(folder: str) -> dict:
        write_parquet(R.judged_orders(t.raw("production_orders"), t.raw("delay_predictions")), os.path.join(folder, "outcomes"))
        write_parquet(R.outcome_feedback(spark.read.parquet(os.path.join(folder, "outcomes"))), os.path.join(folder, "report"))
        return {"alerts": spark.read.parquet(os.path.join(folder, "report")).filter("retrain_alert").count()}

    return spark.read.parquet(os.path.join(audited(spark, tables_dir, "outcome_feedback_loop", work), "report"))


def bottleneck_escalation(spark, tables_dir, recommendations: str | None = None):
    """Escalate severe open bottlenecks once; the recommendation table with the new rows is written to the run's folder.

    ``recommendations`` is the path of that table from an earlier run, to go on from there.
    """
    t = Tables(spark, tables_dir)
    current = spark.read.parquet(recommendations) if recommendations else t.raw("recommendations")
    events = t.once("machine_events")

    def work(folder: str) -> dict:
        write_parquet(R.bottleneck_actions(events, t.raw("machines"), current), os.path.join(folder, "actions"))
        actions = spark.read.parquet(os.path.join(folder, "actions"))
        new = R.escalations(actions, current, params.latest_time(events, "started_at"))
        write_parquet(current.unionByName(new), os.path.join(folder, "recommendations"))
        return dict(actions.groupBy("action").count().collect())

    return spark.read.parquet(os.path.join(audited(spark, tables_dir, "bottleneck_escalation", work), "actions"))


def weekly_management_report(spark, tables_dir):
    """Management figures of every week, archived by week."""
    t = Tables(spark, tables_dir)
    report = R.weekly_management_report(t.raw("production_orders"), t.once("machine_events"), t.raw("recommendations"), t.raw("workflow_runs"))
    return _report(spark, tables_dir, "weekly_management_report", report.withColumn("week", F.col("week_start")), ["week"]).select(*report.columns)
