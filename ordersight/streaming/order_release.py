"""Release of new orders: each is scored as it streams in, and released or held.

A decision is made once for every order. The stream remembers the orders it has seen, and a batch
that runs again after a failure finds its rows already stored in the three tables it appends to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.plans import params
from ordersight.plans.model_jobs import materialize
from ordersight.plans.scoring_jobs import KEY, load_models, log_scores, score_orders, serving_rows, shop_state
from ordersight.session import run_folder
from ordersight.sources.appends import append_new, derived_id, read_appended
from ordersight.sources.tables import Tables
from ordersight.streaming.alerts import stream_table

DECISIONS = f"{KEY} string, delay_probability double, root_cause string, decision string, route string"


def decide(scores: DataFrame, threshold: float = K.ALERT_THRESHOLD) -> DataFrame:
    """Hold orders at or above the threshold, for procurement where material is the likely cause."""
    return _decided(scores, threshold).select(KEY, "delay_probability", "root_cause", "decision", "route")


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    held = F.col("delay_probability") >= threshold
    return scores.select(
        "*", F.when(held, "hold").otherwise("release").alias("decision"),
        F.when(held & (F.col("root_cause") == "material_unavailability"), "procurement").when(held, "planner").alias("route"))


def hold_recommendations(scores: DataFrame, now, threshold: float = K.ALERT_THRESHOLD) -> DataFrame:
    """One open recommendation for each held order, with all columns of the recommendation table."""
    decided = _decided(scores, threshold).filter("decision = 'hold'")
    time, text = F.lit(now).cast("timestamp"), F.lit(None).cast("string")
    return decided.select(
        derived_id(F.lit("hold"), KEY).alias("id"),
        F.format_string("Hold order for the %s: %.0f%% delay risk", "route", F.col("delay_probability") * 100).alias("title"),
        F.col("narrative").alias("description"), F.lit("escalation").alias("category"), F.lit("high").alias("urgency"),
        F.col(KEY).alias("order_id"), F.lit(None).cast("long").alias("bottleneck_id"), F.lit("open").alias("status"),
        text.alias("actioned_by"), time.alias("created_at"), F.lit(None).cast("timestamp").alias("actioned_at"), time.alias("updated_at"))


def order_release_triage(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int = 64) -> DataFrame:
    """Decide on every pending order with the models in service; goes on from the checkpoint in ``out_dir``.

    Machine logs and operator load are summed up once, so a batch's work follows from its own orders.
    Writes ``decisions`` and ``recommendations`` there, and the scores to the prediction log.
    """
    out_dir = out_dir or run_folder(spark, "order_release")
    tables, models = Tables(spark, tables_dir), load_models(spark, tables_dir)
    now, state = params.latest_time(tables.raw("production_orders"), "updated_at"), shop_state(tables)
    arriving = stream_table(spark, tables_dir, "production_orders", files_per_batch) \
        .filter(F.col("status") == "pending").dropDuplicates(["id"])

    def write(batch: DataFrame, number: int) -> None:
        scores = materialize(spark, score_orders(models, serving_rows(tables, batch, state)), "release_scores")
        log_scores(scores, tables_dir, models.version, now)
        append_new(hold_recommendations(scores, now), os.path.join(out_dir, "recommendations"), "id", str(number))
        append_new(decide(scores), decisions, KEY, str(number))

    decisions = os.path.join(out_dir, "decisions")
    append_new(spark.createDataFrame([], DECISIONS), decisions, KEY, "start")
    arriving.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "checkpoint")) \
        .trigger(availableNow=True).start().awaitTermination()
    return read_appended(spark.createDataFrame([], DECISIONS), decisions)
