"""Plan shape: work stays JVM-side, top-k stays top-k, filters reach the scan, hot keys are split."""

from __future__ import annotations

import re

import pytest

from ordersight.operators.history_windows import trailing_counts
from ordersight.plans import history_jobs as hj
from ordersight.plans import operations_jobs as oj
from ordersight.plans import profiling_jobs as pj
from ordersight.sources.tables import Tables, dated_history


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(oj.orders_at_risk(spark, sf001))
    assert "TakeOrderedAndProject" in plan(oj.active_orders(spark, sf001))


def test_newest_logs_use_window_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(oj.machine_history(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    text = plan(oj.orders_at_risk(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(delay_probability,0\.65\)", text)
    text = plan(hj.trailing_downtime(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(kind,downtime\)", text)


def test_history_windows_partition_by_time_bucket(spark, sf001):
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan(hj.rolling_delay_rates(spark, sf001)))
    per_row = [w for w in windows if "_bucket" in w]
    assert per_row, windows


def test_windows_read_the_history_once(spark, sf001):
    """The plans read the narrow stored rows, not the wide history again."""
    for job in (hj.rolling_delay_rates, hj.expanding_machine_delay, hj.rolling_first_pass_yield):
        assert not re.search(r"Location: \S* \[[^\]]*order_history", plan(job(spark, sf001)))


def test_window_counts_need_no_join(spark, sf001):
    """Each row finds the totals of earlier days in its own bucket."""
    history = dated_history(Tables(spark, sf001).history())
    assert "Join" not in plan(trailing_counts(history, [("machine", ["machine_id"], 90)]))


def test_window_counts_are_shuffled_once_per_order(spark, sf001):
    """The counts of all kinds go straight to their order, with no grouping by kind before."""
    text = plan(hj.rolling_delay_rates(spark, sf001))
    assert re.search(r"hashpartitioning\(order_id", text) and not re.search(r"hashpartitioning\(order_id\S*, kind", text)


def test_percentiles_run_no_job_while_planned(spark, sf001):
    spark.sparkContext.setJobGroup("planning", "percentiles are planned only")
    try:
        pj.describe_features(spark, sf001)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 1  # reading the file's schema
