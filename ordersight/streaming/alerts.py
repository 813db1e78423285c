"""Alerting on the prediction log with Structured Streaming.

The same row-level logic serves batch and stream: ``alert_rows`` and
``alert_audit_rows`` are plain DataFrame functions, and the streaming jobs apply
them to a ``readStream`` source with a checkpointed Parquet sink. Repeated
payloads are removed with streaming de-duplication on the prediction id, so a
restart from the checkpoint neither loses nor repeats an alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.session import ensure_utc, run_folder
from ordersight.sources.tables import table_path

AUDIT_WORKFLOW = "order_released_alert"


def _reaches(p, threshold: float):
    return p.isNotNull() & ~F.isnan(p) & (p >= threshold)


def alert_audit_rows(predictions: DataFrame, threshold: float = K.ALERT_THRESHOLD) -> DataFrame:
    """One audit row per received prediction: probability, threshold and the decision."""
    p = F.col("delay_probability")
    return predictions.select(
        F.col("id").alias("prediction_id"),
        F.lit(AUDIT_WORKFLOW).alias("workflow_name"),
        F.lit("webhook").alias("trigger_type"),
        p.alias("delay_probability"),
        F.lit(threshold).alias("threshold"),
        _reaches(p, threshold).alias("alert_triggered"),
        F.lit("success").alias("status"),
        F.col("created_at").alias("received_at"))


def alert_rows(predictions: DataFrame, orders: DataFrame,
               threshold: float = K.ALERT_THRESHOLD) -> DataFrame:
    """Alerts for predictions reaching ``threshold`` whose order exists."""
    p = F.col("delay_probability")
    o = orders.select(F.col("id").alias("production_order_id"), "order_number",
                      F.col("priority").alias("_priority"))
    hits = predictions.filter(_reaches(p, threshold)).join(o, "production_order_id")
    top = F.transform(F.slice(F.coalesce("top_risk_factors", F.array()), 1, 3),
                      lambda f: f["human_label"])
    out = hits.select(
        F.col("id").alias("prediction_id"), "order_number",
        F.coalesce(F.upper("_priority"), F.lit("NORMAL")).alias("priority"),
        p.alias("delay_probability"),
        F.coalesce("root_cause", F.lit("unknown")).alias("root_cause"),
        top.cast("array<string>").alias("top_factors"),
        F.coalesce(F.substring("narrative", 1, 300), F.lit("")).alias("summary"))
    text = F.format_string(
        "High delay risk: order %s (priority %s) at %.1f%% probability. Likely cause: %s. "
        "Top factors: %s. %s",
        F.col("order_number"), F.col("priority"), F.col("delay_probability") * 100,
        F.regexp_replace("root_cause", "_", " "),
        F.when(F.size("top_factors") == 0, F.lit("none")).otherwise(
            F.array_join("top_factors", ", ")),
        F.col("summary"))
    return out.withColumn("alert_text", F.trim(text))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """A table, one file or a folder of them, read as a stream; new files are picked up as they land."""
    ensure_utc(spark)
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    # Streams take a plain path for a folder; this pattern matches the table as a file, too.
    pattern = os.path.join(tables_dir, f"{name}.parque[t]")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def run_to_parquet(stream: DataFrame, out_dir: str, query_name: str) -> str:
    """Drain all available input into a checkpointed Parquet sink; return the sink path."""
    sink = os.path.join(out_dir, "table")
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .option("path", sink).queryName(query_name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def stream_alert_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit every received prediction once; restartable from the checkpoint in ``out_dir``."""
    out_dir = out_dir or run_folder(spark, "alert_audit")
    src = stream_table(spark, tables_dir, "delay_predictions").dropDuplicates(["id"])
    sink = run_to_parquet(alert_audit_rows(src), out_dir, "alert_audit")
    return spark.read.parquet(sink)


def stream_risk_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise each high-risk alert exactly once (stream-static join to the order table)."""
    out_dir = out_dir or run_folder(spark, "risk_alerts")
    orders = spark.read.parquet(table_path(tables_dir, "production_orders"))
    src = stream_table(spark, tables_dir, "delay_predictions").dropDuplicates(["id"])
    sink = run_to_parquet(alert_rows(src, orders), out_dir, "risk_alerts")
    return spark.read.parquet(sink)
