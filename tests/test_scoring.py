"""Scoring with released models: one shared log, and the same scores in a stream."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators.operations import operator_concurrency
from ordersight.plans import model_jobs as mj
from ordersight.plans import scoring_jobs as sj
from ordersight.session import shared_root
from ordersight.sources import releases
from ordersight.streaming.order_release import order_release_triage

TABLES = ["products", "machines", "operators", "machine_utilization_logs", "order_history"]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    """The tables with live orders in three files, one order twice, in a folder of their own."""
    folder = os.path.join(shared_root(spark), f"tables-{uuid.uuid4().hex}")
    for name in TABLES:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    orders = spark.read.parquet(os.path.join(sf001, "production_orders.parquet"))
    orders.repartition(3, "id").write.parquet(os.path.join(folder, "production_orders.parquet"))
    return folder


@pytest.fixture(scope="module")
def released(spark, tables):
    with pytest.raises(LookupError, match="model_training_run"):
        sj.load_models(spark, tables)
    frame = mj.model_frame(spark, tables)
    models = mj.train_all(frame, mj.SCORING_TASKS)
    mj.release_models(spark, tables, frame, models)
    return frame, models


@pytest.fixture(scope="module")
def scores(spark, tables, released):
    return {r[sj.KEY]: r for r in sj.batch_order_scoring(spark, tables).collect()}


def test_every_active_order_has_one_sound_score(spark, tables, scores):
    active = spark.read.parquet(os.path.join(tables, "production_orders.parquet")).filter(F.col("status").isin(*K.ACTIVE_STATUSES))
    assert scores.keys() == {r["id"] for r in active.select("id").collect()}
    for r in scores.values():
        assert 0 <= r["delay_probability"] <= 1 and r["delay_minutes_estimate"] >= 0 and r["narrative"]
        up, down = ([f["shap_contribution"] for f in r[c]] for c in ("top_risk_factors", "mitigating_factors"))
        assert up == sorted(up, reverse=True) and down == sorted(down) and len(up) <= 3 and len(down) <= 3
        assert all(c > 0 for c in up) and all(c < 0 for c in down)


def test_released_models_score_like_the_fitted_pipelines(spark, tables, released, scores):
    _, models = released
    t = sj.Tables(spark, tables)
    serving = sj.serving_rows(t, t.raw("production_orders").filter(F.col("status").isin(*K.ACTIVE_STATUSES)))
    scored = sj.M.score_task(models["is_delayed"][0], serving, "is_delayed").select(sj.KEY, "probability_1").collect()
    assert all(scores[r[0]]["delay_probability"] == pytest.approx(r[1], abs=1e-12) for r in scored)


def test_runs_share_one_log_and_repeats_add_nothing(spark, tables, released, scores):
    def logged():
        return dict(sj.prediction_log(spark, tables).groupBy("model_version").count().collect())

    assert logged() == {"ordersight-1": len(scores)}
    sj.batch_order_scoring(spark, tables)
    assert logged() == {"ordersight-1": len(scores)}
    mj.release_models(spark, tables, *released)
    assert releases.in_service(spark, tables).version == "ordersight-2"
    sj.batch_order_scoring(spark, tables)
    assert logged() == {"ordersight-1": len(scores), "ordersight-2": len(scores)}
    log = sj.prediction_log(spark, tables)
    assert log.select("id").distinct().count() == log.count()


def test_batches_share_one_summary_of_logs_and_operator_load(spark, tables):
    t = sj.Tables(spark, tables)
    orders = t.raw("production_orders").filter("status = 'pending'").limit(5)
    stored = sj.materialize(spark, orders, "few_orders")
    rows = sj.serving_rows(t, stored, sj.shop_state(t))
    assert not [f for f in rows.inputFiles() if "/machine_utilization_logs.parquet" in f or "/production_orders.parquet" in f]
    whole = {r["id"]: r["concurrent_orders"] for r in operator_concurrency(t.raw("production_orders").dropDuplicates(["id"])).collect()}
    found = {r[sj.KEY]: r["operator_concurrent_order_count"] for r in rows.collect()}
    assert found and all(whole[key] == n for key, n in found.items())


@pytest.mark.parametrize("files", [1, 64])
def test_orders_are_released_as_the_batch_scores_them(spark, tables, scores, files):
    out = os.path.join(shared_root(spark), f"release-{uuid.uuid4().hex}")
    found = order_release_triage(spark, tables, out, files).collect()
    pending = spark.read.parquet(os.path.join(tables, "production_orders.parquet")).filter("status = 'pending' and id not like 'new-%'") \
        .dropDuplicates(["id"])
    found = [r for r in found if not r[sj.KEY].startswith("new-")]
    assert sorted(r[sj.KEY] for r in found) == sorted(r["id"] for r in pending.select("id").collect())
    for r in found:
        score = scores[r[sj.KEY]]
        assert (r["delay_probability"], r["root_cause"]) == (pytest.approx(score["delay_probability"], abs=1e-12), score["root_cause"])
        held = score["delay_probability"] >= 0.70
        route = ("procurement" if score["root_cause"] == "material_unavailability" else "planner") if held else None
        assert (r["decision"], r["route"]) == ("hold" if held else "release", route)
    opened = spark.read.parquet(os.path.join(out, "recommendations")).filter("order_id not like 'new-%'")
    assert sorted(r[0] for r in opened.select("order_id").collect()) == sorted(r[sj.KEY] for r in found if r["decision"] == "hold")
    # A restart with an order that arrives again decides only on what is new.
    again = pending.limit(1).unionByName(pending.limit(1).withColumn("id", F.lit(f"new-{files}")))
    again.write.mode("append").parquet(os.path.join(tables, "production_orders.parquet"))
    later = order_release_triage(spark, tables, out, files).collect()
    new = [r[sj.KEY] for r in later if r[sj.KEY].startswith("new-")]
    assert f"new-{files}" in new and len(set(new)) == len(new) and len(later) == len(found) + len(new)
