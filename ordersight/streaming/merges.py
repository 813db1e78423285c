"""Continuously merged tables fed by Structured Streaming.

Both jobs keep their per-key state in Spark's checkpointed state store as an
order-independent aggregate (a maximum over (seq, value) or (time, id) pairs),
so late, out-of-order and repeated rows give the same state as one batch run.
Each micro-batch's changed keys are written by ``foreachBatch`` into a folder
named by the batch id (overwritten on replay, hence exactly once), followed by
a new version of the whole merged table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators.latest import newest_per_key
from ordersight.operators.tables import apply_order_fold
from ordersight.session import run_folder
from ordersight.sources.tables import table_path
from ordersight.streaming.alerts import stream_table


def _run(stream: DataFrame, out_dir: str, schema: str,
         table_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drain the stream of changed keys; after each micro-batch, write the table anew.

    ``table_of`` makes the current table from all changes so far. Version -1 is the table
    before any change, so a reader finds one whatever has arrived, on any storage.
    """
    spark = stream.sparkSession
    changes, table = os.path.join(out_dir, "updates"), os.path.join(out_dir, "table")

    def publish(version: int, mode: str) -> None:
        now = table_of(spark.read.schema(schema).parquet(changes))
        now.write.mode(mode).parquet(os.path.join(table, f"version={version}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))
        publish(batch_id, "overwrite")

    spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(changes, "batch=-1"))
    publish(-1, "ignore")
    (stream.writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return versions if newest is None else versions.filter(F.col("version") == newest).drop("version")


SNAPSHOT_SCHEMA = ("machine_id string, snapshot_at timestamp, utilization_pct double, "
                   "queue_depth bigint, unplanned_downtime_hours double, id string")


def stream_latest_machine_snapshot(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Newest reading per machine kept current as logs stream in; late older readings never win."""
    out_dir = out_dir or run_folder(spark, "machine_snapshot")
    logs = stream_table(spark, tables_dir, "machine_utilization_logs")
    state = logs.groupBy("machine_id").agg(F.max_by(
        F.struct("snapshot_at", "utilization_pct", "queue_depth", "unplanned_downtime_hours", "id"),
        F.struct("snapshot_at", "id")).alias("s")).select("machine_id", "s.*")
    values = ["snapshot_at", "utilization_pct", "queue_depth", "unplanned_downtime_hours"]
    return _run(state, out_dir, SNAPSHOT_SCHEMA,
                lambda changes: newest_per_key(changes, "machine_id", ["snapshot_at", "id"], values))


FOLD_SCHEMA = ("entity_id string, _status struct<seq:bigint,new_status:string>, "
               "_notes struct<seq:bigint,notes:string>, _requested timestamp")


def stream_order_status_merge(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Fold order status changes as they arrive; equals the batch merge after any restart.

    Changes are validated against the order table (stream-static join);
    rejected ones are appended with a reason, accepted ones fold in the state
    store per order.
    """
    out_dir = out_dir or run_folder(spark, "order_status_stream")
    orders = spark.read.parquet(table_path(tables_dir, "production_orders"))
    ids = orders.select(F.col("id").alias("entity_id"), F.lit(True).alias("_known"))
    changes = stream_table(spark, tables_dir, "status_changes") \
        .filter(F.col("entity") == "order").join(ids, "entity_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    valid = F.coalesce(F.col("new_status").isin(*K.ORDER_STATUSES), F.lit(False))
    rejected = changes.filter(~(known & valid)).withColumn(
        "reason", F.when(~known, F.lit("unknown id")).otherwise(F.lit("invalid status"))) \
        .drop("_known").dropDuplicates(["change_id"])
    rq = (rejected.writeStream.format("parquet").outputMode("append")
          .option("path", os.path.join(out_dir, "rejected"))
          .option("checkpointLocation", os.path.join(out_dir, "checkpoint_rejected"))
          .trigger(availableNow=True).start())
    fold = changes.filter(known & valid).groupBy("entity_id").agg(
        F.max(F.struct("seq", "new_status")).alias("_status"),
        F.max(F.when(F.col("notes").isNotNull(), F.struct("seq", "notes"))).alias("_notes"),
        F.max("requested_at").alias("_requested"))

    def merged(updates: DataFrame) -> DataFrame:
        return apply_order_fold(orders, updates.groupBy("entity_id").agg(
            F.max("_status").alias("_status"), F.max("_notes").alias("_notes"),
            F.max("_requested").alias("_requested")))

    table = _run(fold, out_dir, FOLD_SCHEMA, merged)
    rq.awaitTermination()
    return table.select("id", "status", "notes", "updated_at")
