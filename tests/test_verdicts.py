"""Inputs at the edge: one class only, inputs without values, whole rows in written tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordersight.operators import explain, metrics, profiling
from ordersight.operators import tables as S
from ordersight.sources.tables import Tables


def test_metrics_of_a_single_class(spark):
    rows = [("late", 0.2, 1), ("late", 0.9, 1), ("on_time", 0.3, 0), ("on_time", 0.8, 0), ("both", 0.1, 0), ("both", 0.7, 1)]
    scored = spark.createDataFrame(rows, "version string, p double, y long")
    found = {(r["version"], r["metric"]): r["value"] for r in metrics.evaluate_task(scored, ["version"]).collect()}
    assert found["late", "auc"] is None and found["on_time", "auc"] is None and found["both", "auc"] == 1
    none_late = metrics.precision_at_recall(scored.filter("version = 'on_time'")).first()
    assert none_late["precision"] == 0


def test_multiclass_auc_needs_every_class(spark):
    rows = [("a", [0.9, 0.1, 0.0]), ("b", [0.2, 0.8, 0.0])]
    frame = spark.createDataFrame(rows, "label string, probabilities array<double>")
    assert metrics.multiclass_auc(frame, ["a", "b", "c"]).first()["auc"] is None
    two = frame.withColumn("probabilities", F.slice("probabilities", 1, 2))
    assert metrics.multiclass_auc(two, ["a", "b"]).first()["auc"] == 1


def test_inputs_without_values_are_described(spark, sf001):
    history = Tables(spark, sf001).raw("order_history").withColumn("planned_lead_time_hours", F.lit(None).cast("double"))
    rows = {r["feature"]: r for r in profiling.describe_features(history).collect()}
    assert len(rows) == 37
    assert rows["planned_lead_time_hours"]["count"] == 0 and rows["planned_lead_time_hours"]["median"] is None


def test_percent_rounds_the_exact_value(spark):
    # 0.665 is stored a little above, 0.285 a little below the half; 0.125 and 0.375 are exact.
    shares = {0.665: 67, 0.285: 28, 0.125: 12, 0.375: 38, 0.0: 0, 1.0: 100, 0.004: 0}
    frame = spark.createDataFrame([(k,) for k in shares], "p double")
    assert {r["p"]: r["n"] for r in frame.select("p", explain.whole_percent(F.col("p")).alias("n")).collect()} == shares


def test_merged_tables_keep_every_column(spark, sf001):
    t = Tables(spark, sf001)
    orders, recs, changes = t.raw("production_orders"), t.raw("recommendations"), t.raw("status_changes")
    for table, merged in ((orders, S.order_status_merge(orders, changes)[0]), (recs, S.recommendation_status_merge(recs, changes)[0])):
        assert merged.columns == table.columns
        untouched = [c for c in table.columns if c not in ("status", "notes", "updated_at", "actioned_by", "actioned_at")]
        assert merged.select(*untouched).exceptAll(table.select(*untouched)).count() == 0
    sliced = S.replace_slice(orders, dt.date(2024, 7, 1))
    assert set(sliced.columns) == set(orders.columns)
    assert sliced.count() == orders.count() + 10 == sliced.select("id").distinct().count()
    accepted = S.check_recommendations(recs).filter("accepted")
    assert accepted.select("description", "order_id").exceptAll(recs.select("description", "order_id")).count() == 0
