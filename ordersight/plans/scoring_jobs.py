"""Scoring orders with the models in service, and the log that all scores are appended to.

Nothing is trained here: ``model_jobs.model_training_run`` releases models, and scoring loads the
newest release from its known path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import confidence_tier
from ordersight.operators import explain as X
from ordersight.operators import machine_windows as MW
from ordersight.operators import models as M
from ordersight.operators.latest import newest_per_key
from ordersight.operators.operations import operator_load, with_concurrency
from ordersight.plans import params
from ordersight.plans.model_jobs import materialize
from ordersight.sources import releases
from ordersight.sources.appends import append_new, derived_id, kept_folder
from ordersight.sources.tables import Tables

KEY = "production_order_id"
SCORES = [KEY, "delay_probability", "delay_minutes_estimate", "root_cause", "confidence",
          "top_risk_factors", "mitigating_factors", "narrative"]


@dataclass
class ScoringModels:
    version: str
    pipelines: dict[str, PipelineModel]
    background_means: list[float]


def load_models(spark: SparkSession, tables_dir: str) -> ScoringModels:
    """The models in service for these tables; fails if none was ever released."""
    release = releases.in_service(spark, tables_dir)
    if release is None:
        raise LookupError(f"no models are released for {tables_dir}; run model_training_run first")
    stored = dict(spark.read.parquet(release.paths["background_means"]).collect())
    pipelines = {task: PipelineModel.load(release.paths[task]) for task in ("is_delayed", "delay_minutes", "delay_root_cause")}
    return ScoringModels(release.version, pipelines, [stored[f] for f in K.MODEL_MATRIX])


@dataclass
class ShopState:
    """What scoring needs of the large tables: each machine's newest log and each operator's load."""

    machine_logs: DataFrame
    operator_load: DataFrame


def shop_state(tables: Tables) -> ShopState:
    """The state of the whole tables, stored so that any number of batches can be scored on it."""
    # An order that has arrived twice counts once.
    load = operator_load(tables.raw("production_orders").dropDuplicates(["id"]))
    newest = newest_per_key(tables.raw("machine_utilization_logs"), "machine_id", ["snapshot_at", "id"])
    return ShopState(materialize(tables.spark, newest, "machine_logs"), materialize(tables.spark, load, "operator_load"))


def serving_rows(tables: Tables, orders: DataFrame, state: ShopState | None = None) -> DataFrame:
    """Model inputs of the given orders; masters, machine logs and operator load come from the whole tables."""
    state = state or shop_state(tables)
    return MW.serving_features(with_concurrency(orders, state.operator_load), tables.raw("products"), tables.raw("machines"),
                               tables.raw("operators"), state.machine_logs)


def score_orders(models: ScoringModels, serving: DataFrame) -> DataFrame:
    """Probability, minutes, cause, tier, ranked factors and narrative per order.

    The released pipelines share their preprocessing, so the model matrix is made once and
    the three models read it one after another, in one narrow stage without joins.
    """
    binary, minutes, cause = (models.pipelines[t] for t in ("is_delayed", "delay_minutes", "delay_root_cause"))
    raw = F.struct(*[F.col(f).cast("double").alias(f) for f in K.FEATURES]).alias("_raw")
    rows = binary.stages[0].transform(serving.select(KEY, *K.FEATURES, raw)).select(KEY, "_raw", "features")
    p = vector_to_array("probability")[1]
    rows = binary.stages[-1].transform(rows).select(
        KEY, "_raw", "features", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("delay_probability"))
    rows = M.score_task(minutes.stages[-1], rows, "delay_minutes").select(
        KEY, "_raw", "features", "delay_probability", F.col("predicted_minutes").alias("delay_minutes_estimate"))
    rows = M.score_task(cause.stages[-1], rows, "delay_root_cause", list(cause.stages[1].labels)).select(
        KEY, "_raw", vector_to_array("features").alias("_m"), "delay_probability", "delay_minutes_estimate",
        F.coalesce("predicted_class", F.lit("unknown")).alias("root_cause"))
    coefs, _ = X.linear_coefficients(binary)
    contrib = X.array_contributions(coefs, models.background_means, F.col("_m"))
    entries = F.array(*[F.struct(
        F.lit(f).alias("feature"), contrib[f].alias("contribution"),
        (F.col(f"_raw.{f}") if f in K.FEATURES else F.lit(None).cast("double")).alias("value")) for f in K.MODEL_MATRIX])
    done = [KEY, "delay_probability", "delay_minutes_estimate", "root_cause", confidence_tier("delay_probability").alias("confidence")]
    risks, mitigators = X.ranked_factors(F.col("_e"))
    # The entries are built once in a projection of their own; ranking then reads the column.
    rows = rows.select(*done, entries.alias("_e")).select(
        *done[:-1], "confidence", X.factor_structs(risks).alias("top_risk_factors"), X.factor_structs(mitigators).alias("mitigating_factors"))
    story = X.narrative(F.col("confidence"), F.col("delay_probability"), F.col("top_risk_factors"),
                        F.col("mitigating_factors"), F.col("root_cause"), F.col("delay_minutes_estimate"))
    return rows.withColumn("narrative", story).select(*SCORES)


def log_scores(scores: DataFrame, tables_dir: str, version: str, scored_at) -> str:
    """Append scores to the prediction log; returns its path.

    Ids come from order, model version and time, so scoring the same again adds no row.
    """
    path = kept_folder(scores.sparkSession, tables_dir, "prediction_log")
    time = F.lit(scored_at).cast("timestamp")
    rows = scores.select(derived_id(KEY, F.lit(version), F.unix_micros(time).cast("string")).alias("id"), *SCORES,
                         F.lit(version).alias("model_version"), time.alias("created_at"))
    append_new(rows, path, "id", f"{version} {scored_at:%Y-%m-%d %H-%M-%S.%f}")
    return path


def batch_order_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every active order with the models in service and append the results to the prediction log."""
    models, tables = load_models(spark, tables_dir), Tables(spark, tables_dir)
    orders = tables.raw("production_orders")
    scored_at = params.latest_time(orders, "updated_at")
    scores = materialize(spark, score_orders(models, serving_rows(tables, orders.filter(F.col("status").isin(*K.ACTIVE_STATUSES)))), "scores")
    if scored_at is not None:
        log_scores(scores, tables_dir, models.version, scored_at)
    return scores


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scores that runs have logged for these tables."""
    return spark.read.parquet(kept_folder(spark, tables_dir, "prediction_log"))
