"""Laws of the reports: what comes later changes nothing, and a second run repeats nothing."""

from __future__ import annotations

import math
import os
import uuid

import pytest
from pyspark.sql import functions as F
from ordersight.operators import monitoring as R
from ordersight.plans import automation_jobs as aj
from ordersight.session import shared_root
from ordersight.sources.appends import kept_folder


@pytest.fixture
def tables(spark, sf001):
    return lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))


def test_bottlenecks_are_escalated_once(spark, sf001, tables):
    first = aj.bottleneck_escalation(spark, sf001)
    where = os.path.join(os.path.dirname(first.inputFiles()[0].removeprefix("file://")), "..", "recommendations")
    new = {r["event_id"] for r in first.filter("action = 'escalated'").collect()}
    after = spark.read.parquet(where)
    assert new and after.count() == tables("recommendations").count() + len(new)
    assert after.columns == tables("recommendations").columns
    added = after.filter(F.col("bottleneck_id").isin(*new)).collect()
    assert all((r["category"], r["status"]) == ("escalation", "open") and r["urgency"] in ("critical", "high") for r in added)
    again = aj.bottleneck_escalation(spark, sf001, where)
    assert {r["event_id"] for r in again.filter("action = 'already_escalated'").collect()} >= new
    assert again.filter("action = 'escalated'").count() == 0


def test_later_outcomes_and_predictions_change_no_earlier_day(spark, tables):
    orders, predictions = tables("production_orders"), tables("delay_predictions")
    whole = R.outcome_feedback(R.judged_orders(orders, predictions))
    middle = whole.agg(F.percentile_approx(F.unix_date("day"), 0.5)).first()[0]
    day = F.date_from_unix_date(F.lit(middle))
    part = R.outcome_feedback(R.judged_orders(orders.filter(F.to_date("actual_end") <= day), predictions.filter(F.to_date("created_at") <= day)))
    earlier = sorted(map(tuple, whole.filter(F.col("day") <= day).collect()))
    assert earlier and earlier == sorted(map(tuple, part.collect()))


def test_failed_runs_leave_an_audit_row(spark):
    name = f"made-up-{uuid.uuid4().hex}"
    with pytest.raises(ZeroDivisionError):
        aj.audited(spark, name, "weekly_management_report", lambda folder: {"share": 1 / 0})
    aj.audited(spark, name, "weekly_management_report", lambda folder: {"rows": 3})
    rows = spark.read.parquet(kept_folder(spark, name, "run_audit")).orderBy("started_at").collect()
    assert [r["status"] for r in rows] == ["failed", "success"] and "division" in rows[0]["error_message"]
    assert rows[1]["output_data"].startswith('{"rows": 3') and shared_root(spark) in rows[1]["output_data"]
