"""Worked cases of the calendar, label, interaction, metric and narrative rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ordersight.operators import explain as X
from ordersight.operators import features as P
from ordersight.operators import metrics as E
from ordersight.operators import preprocess as PP
from ordersight.operators import profiling as D

UTC = dt.timezone.utc


def test_delay_labels_boundaries(spark):
    planned = dt.datetime(2024, 1, 1, 8, 0, tzinfo=UTC)
    cases = [("late30s", dt.timedelta(seconds=30), 1, 0, "on_time"),
             ("early", dt.timedelta(minutes=-5), 0, 0, "on_time"),
             ("m60", dt.timedelta(minutes=60), 1, 60, "minor_delay"),
             ("m61", dt.timedelta(minutes=61), 1, 61, "moderate_delay"),
             ("m480", dt.timedelta(minutes=480), 1, 480, "moderate_delay"),
             ("m481", dt.timedelta(minutes=481), 1, 481, "major_delay"),
             ("m1440", dt.timedelta(minutes=1440), 1, 1440, "major_delay"),
             ("m1441", dt.timedelta(minutes=1441, seconds=59), 1, 1441, "critical_delay")]
    df = spark.createDataFrame([(c[0], planned, planned + c[1]) for c in cases] +
                               [("broken", planned, None)],
                               "order_id string, planned_end_ts timestamp, actual_end_ts timestamp")
    got = {r["order_id"]: (r["is_delayed"], r["delay_minutes"], r["delay_category"])
           for r in P.delay_labels(df).collect()}
    assert "broken" not in got
    for name, _, flag, minutes, cat in cases:
        assert got[name] == (flag, minutes, cat)


def test_month_and_quarter_end(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 26, 9, tzinfo=UTC)), ("b", dt.datetime(2024, 1, 25, 9, tzinfo=UTC)),
         ("c", dt.datetime(2024, 3, 29, 9, tzinfo=UTC))],
        "order_id string, planned_start_ts timestamp")
    got = {r["order_id"]: (r["is_month_end"], r["is_quarter_end"])
           for r in P.period_end_flags(df).collect()}
    assert got == {"a": (1, 0), "b": (0, 0), "c": (1, 1)}


def test_work_end_moves_off_weekend(spark):
    friday = dt.datetime(2024, 1, 5, 20, 0, tzinfo=UTC)
    df = spark.createDataFrame([("a", friday, 10.0), ("b", friday, 1.0)],
                               "order_id string, planned_start_ts timestamp, "
                               "estimated_total_hours double")
    got = {r["order_id"]: r for r in P.working_time_offsets(df, n=5).collect()}
    assert got["a"]["work_end"].astimezone(UTC) == dt.datetime(2024, 1, 8, 6, 0, tzinfo=UTC)
    assert got["b"]["work_end"].astimezone(UTC) == dt.datetime(2024, 1, 5, 21, 0, tzinfo=UTC)
    assert got["a"]["due_date"] == dt.date(2024, 1, 12)


def test_nth_weekday_against_calendar_walk(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(14)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (0, 1, 4, 5, 6, 11):
        got = [r[0] for r in df.select(P.nth_weekday_after(F.col("d"), n)).collect()]
        for d, g in zip(days, got):
            want, left = d, n
            while left:
                want += dt.timedelta(days=1)
                if want.weekday() < 5:
                    left -= 1
            assert g == want, (d, n)


def test_interactions_examples(spark):
    df = spark.createDataFrame([
        ("a", 60.0, 48.0, 0.6, 1.0, 36, 2.0, 0.72, 10.0, 0.7),
        ("b", 0.0, 48.0, 0.9, 0.0, 0, 5.0, 0.60, 60.0, 0.5),
        ("c", 1.0, 0.0, None, 1.0, 12, 0.0, 0.80, 30.0, 0.5),
    ], "order_id string, release_lag_hours double, planned_lead_time_hours double, "
       "schedule_tightness_ratio double, work_center_queue_depth_at_release double, "
       "operator_experience_months long, operator_concurrent_order_count double, "
       "machine_oee_30d double, days_since_last_planned_maintenance double, "
       "machine_utilization_at_release double")
    got = {r["order_id"]: r for r in PP.interaction_features(df).collect()}
    assert got["a"]["lag_as_pct_of_window"] == pytest.approx(1.25)
    assert got["b"]["lag_as_pct_of_window"] == 0.0
    assert got["c"]["lag_as_pct_of_window"] == 10.0
    assert got["a"]["tightness_x_queue"] == pytest.approx(0.6)
    assert got["b"]["tightness_x_queue"] == 0.0
    assert got["c"]["tightness_x_queue"] is None
    assert got["a"]["log_experience_x_concurrent"] == pytest.approx(2 * math.log(37))
    assert got["b"]["log_experience_x_concurrent"] == 0.0
    assert got["a"]["oee_x_maintenance_ratio"] == pytest.approx(0.72)
    assert got["b"]["oee_x_maintenance_ratio"] == pytest.approx(0.30)


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "p double, y long")


def test_perfect_and_constant_scores(spark):
    perfect = _scored(spark, [(float(i % 2), i % 2) for i in range(100)])
    assert E.roc_auc(perfect).first()["auc"] == 1.0
    assert E.precision_at_recall(perfect).first()["precision"] == 1.0
    assert E.brier_score(perfect).first()["brier"] == 0.0
    assert E.calibration_error(perfect).first()["ece"] == 0.0
    flat = _scored(spark, [(0.5, i % 2) for i in range(100)])
    assert E.roc_auc(flat).first()["auc"] == 0.5


def test_auc_reverses_and_counts_ties_half(spark):
    pairs = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.7, 0)]
    auc = E.roc_auc(_scored(spark, pairs)).first()["auc"]
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(want)
    rev = E.roc_auc(_scored(spark, [(1 - p, y) for p, y in pairs])).first()["auc"]
    assert rev == pytest.approx(1 - want)


def test_single_class_fails(spark):
    with pytest.raises(Exception):
        E.roc_auc(_scored(spark, [(0.2, 1), (0.4, 1)])).collect()


def test_calibration_edges_use_literal_doubles(spark):
    s = _scored(spark, [(0.3, 0), (0.7, 1), (1.0, 1), (0.0, 0)])
    bins = s.select(E._bin_left_closed(F.col("p")).alias("b")).collect()
    assert [r["b"] for r in bins] == [2, 6, 9, 0]
    right = s.select(E._bin_right_closed(F.col("p")).alias("b")).collect()
    assert [r["b"] for r in right] == [2, 6, 9, 0]


def test_skewness_is_bias_corrected(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    n = F.count("x")
    val = df.agg(D.corrected_skewness(F.col("x"), n)).first()[0]
    assert val == pytest.approx(1.7636, abs=1e-4)


def test_narrative_four_sentences(spark):
    factor = "struct<feature_name:string,human_label:string,value:double," \
             "shap_contribution:double,direction:string,magnitude:string>"
    df = spark.createDataFrame([
        ("p1", 0.72, "high", 385.0, "machine_breakdown",
         [("a", "Machine utilization", 0.9, 0.8, "increases_risk", "high"),
          ("b", "Queue depth", 3.0, 0.3, "increases_risk", "medium")],
         [("c", "Operator Experience", 36.0, -0.2, "decreases_risk", "medium")]),
        ("p2", 0.125, "low", None, None, None, []),
    ], f"id string, delay_probability double, confidence string, delay_minutes_estimate double, "
       f"root_cause string, top_risk_factors array<{factor}>, mitigating_factors array<{factor}>")
    got = {r["prediction_id"]: r["narrative"] for r in X.risk_narratives(df).collect()}
    assert got["p1"] == ("This order has a high risk of delay (72% probability).\n\n"
                         "The main risk factors are: Machine utilization (high impact), "
                         "Queue depth (medium impact).\n\n"
                         "Risk is partially offset by: operator experience.\n\n"
                         "If delayed, the predicted root cause is machine breakdown with an "
                         "estimated delay of 385 minutes.")
    assert got["p2"].startswith("This order has a low risk of delay (12% probability).")
    assert "No significant risk factors were identified." in got["p2"]
    assert got["p2"].endswith("the predicted root cause is unknown.")


def test_top_factors_rank_and_magnitude(spark):
    df = spark.createDataFrame([("p", '{"a": 0.5, "b": -1.0, "c": 0.1, "d": 0.5, "e": 0.0}')],
                               "id string, shap_values string")
    rows = X.top_factors(df).orderBy("kind", "position").collect()
    risk = [(r["feature_name"], r["magnitude"]) for r in rows if r["kind"] == "risk"]
    mit = [(r["feature_name"], r["magnitude"]) for r in rows if r["kind"] == "mitigating"]
    assert risk == [("a", "high"), ("d", "high"), ("c", "low")]
    assert mit == [("b", "high")]
