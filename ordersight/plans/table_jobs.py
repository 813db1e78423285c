"""Jobs loading, merging and maintaining tables, writing each result as a new snapshot."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import history_windows as W
from ordersight.operators import tables as S
from ordersight.plans import params
from ordersight.session import ensure_utc, run_folder
from ordersight.sources.tables import (Tables, distinct_rows, history_schema, parse_history, table_path,
                                       write_parquet)


def _write_json(spark: SparkSession, doc: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(doc, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def _next_day(orders: DataFrame):
    last = params.latest_time(orders, "planned_start")
    return (last.date() if isinstance(last, dt.datetime) else last) + dt.timedelta(days=1)


def read_order_history(spark, tables_dir):
    return S.read_order_history(Tables(spark, tables_dir).raw("order_history"))


def training_dataset_build(spark, tables_dir, out_dir: str | None = None):
    """Quarantine unparseable rows, drop repeats, split in time, write splits and a summary.

    Whole rows are shuffled twice: to drop repeats, after which they are stored for all further
    steps, and to meet their place in time, which is found on ids and start times alone.
    """
    ensure_utc(spark)
    out = out_dir or run_folder(spark, "training_dataset")
    # The declared schema is binding: a file with other types fails here, not in a model.
    raw = spark.read.schema(history_schema()).parquet(table_path(tables_dir, "order_history"))
    once = os.path.join(run_folder(spark, "distinct_history"), "table")
    write_parquet(distinct_rows(raw, "order_history"), once)
    accepted, bad = S.quarantine(parse_history(spark.read.parquet(once)))
    write_parquet(bad, os.path.join(out, "quarantine"))
    places = W.temporal_split(accepted.select("order_id", W.TS)).select(
        F.col("order_id").alias("_id"), "position", "split")
    # Ids are unique now, so a task's share of the places is small and even; whole rows need no sort.
    split = accepted.join(places.hint("shuffle_hash"), F.col("order_id").eqNullSafe(F.col("_id"))).drop("_id")
    table = os.path.join(out, "accepted")
    write_parquet(split.drop("planned_start_ts", "actual_end_ts", "planned_end_ts",
                             "release_time_ts"), table, partition_by=["split"])
    written = spark.read.parquet(table)
    summary = written.agg(F.count(F.lit(1)).alias("rows"), F.avg("is_delayed").alias("delay_rate"),
                          *[F.count_if(F.col("split") == s).alias(f"{s}_rows")
                            for s in ("train", "validation", "test")]).first().asDict()
    _write_json(spark, summary, os.path.join(out, "summary.json"))
    return parse_history(written).select("order_id", "split", F.col(W.TS).alias("planned_start"),
                                         "is_delayed")


def extract_products(spark, tables_dir):
    return S.extract_products(Tables(spark, tables_dir).history())


def extract_machines(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return S.extract_machines(t.history(), t.raw("machines"))


def extract_operators(spark, tables_dir):
    return S.extract_operators(Tables(spark, tables_dir).history())


def build_order_facts(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return S.build_order_facts(t.history(), t.raw("products"), t.raw("machines"),
                               t.raw("operators"))


def operational_db_seed(spark, tables_dir):
    """Masters, order rows and the demo slice loaded idempotently into a new store."""
    t = Tables(spark, tables_dir)
    h = t.history()
    out = run_folder(spark, "operational_store")
    for name, frame in (("products", S.extract_products(h)),
                        ("machines", S.extract_machines(h, t.raw("machines"))),
                        ("operators", S.extract_operators(h))):
        write_parquet(frame, os.path.join(out, name))
    batch = S.seed_orders(h)
    merged, _ = S.insert_if_absent(batch.limit(0), batch, "order_number")
    write_parquet(merged.drop("origin"), os.path.join(out, "orders"))
    target = spark.read.parquet(os.path.join(out, "orders"))
    counts = {"inserted": target.count()}  # the store was empty
    slice_day = _next_day(target)
    write_parquet(S.replace_slice(target, slice_day), os.path.join(out, "orders_with_slice"))
    _write_json(spark, counts, os.path.join(out, "load_report.json"))
    return target


def rebase_recent_orders(spark, tables_dir):
    orders = Tables(spark, tables_dir).raw("production_orders")
    return S.rebase_recent_orders(orders, _next_day(orders))


def replace_slice(spark, tables_dir):
    orders = Tables(spark, tables_dir).raw("production_orders")
    out = run_folder(spark, "order_slice")
    write_parquet(S.replace_slice(orders, _next_day(orders)), out)
    return spark.read.parquet(out).select("order_number", "planned_start", "planned_end")


def insert_if_absent(spark, tables_dir):
    """Load all orders over those created before the midpoint of the creation range."""
    orders = Tables(spark, tables_dir).raw("production_orders")
    cutoff = params.midpoint_time(orders, "created_at")
    target = orders.filter(F.col("created_at") < F.lit(cutoff))
    batch = orders.withColumn("updated_at", F.lit(cutoff).cast("timestamp"))
    merged, inserted = S.insert_if_absent(target, batch, "order_number")
    out = run_folder(spark, "order_load")
    write_parquet(merged, os.path.join(out, "snapshot"))
    _write_json(spark, {"inserted": inserted.count()}, os.path.join(out, "report.json"))
    return spark.read.parquet(os.path.join(out, "snapshot")).select("order_number", "origin",
                                                                  "updated_at")


def order_intake(spark, tables_dir):
    orders = Tables(spark, tables_dir).raw("production_orders")
    checked = S.check_orders(orders)
    out = run_folder(spark, "order_intake")
    write_parquet(checked.filter("accepted").drop("accepted", "reasons"), os.path.join(out, "orders"))
    write_parquet(checked.filter(~F.col("accepted")), os.path.join(out, "rejected"))
    return S.order_intake(orders)


def recommendation_intake(spark, tables_dir):
    recs = Tables(spark, tables_dir).raw("recommendations")
    checked = S.check_recommendations(recs)
    out = run_folder(spark, "recommendation_intake")
    write_parquet(checked.filter("accepted").select(*recs.columns), os.path.join(out, "accepted"))
    write_parquet(checked.filter(~F.col("accepted")), os.path.join(out, "refused"))
    return S.recommendation_intake(recs).drop("reason")


def order_status_merge(spark, tables_dir):
    t = Tables(spark, tables_dir)
    merged, rejected = S.order_status_merge(t.raw("production_orders"), t.raw("status_changes"))
    out = run_folder(spark, "order_status_merge")
    write_parquet(merged, os.path.join(out, "orders"))
    write_parquet(rejected, os.path.join(out, "rejected"))
    return spark.read.parquet(os.path.join(out, "orders")).select("id", "status", "notes", "updated_at")


def recommendation_status_merge(spark, tables_dir):
    t = Tables(spark, tables_dir)
    merged, rejected = S.recommendation_status_merge(t.raw("recommendations"),
                                                     t.raw("status_changes"))
    out = run_folder(spark, "recommendation_status_merge")
    write_parquet(merged, os.path.join(out, "recommendations"))
    write_parquet(rejected, os.path.join(out, "rejected"))
    return spark.read.parquet(os.path.join(out, "recommendations")).select(
        "id", "status", "actioned_by", "actioned_at", "updated_at")


def chat_message_append(spark, tables_dir):
    """Append the message table to an empty store twice; the second append adds nothing."""
    batch = Tables(spark, tables_dir).raw("chat_messages")
    out = run_folder(spark, "chat_store")
    store, sessions = None, None
    for run in (1, 2):
        new = S.append_messages(store, batch)
        sessions = S.upsert_sessions(sessions, new)
        msg_path, ses_path = os.path.join(out, f"messages_v{run}"), os.path.join(out, f"sessions_v{run}")
        write_parquet(new if store is None else store.unionByName(new), msg_path)
        write_parquet(sessions, ses_path)
        store, sessions = spark.read.parquet(msg_path), spark.read.parquet(ses_path)
    return sessions.select("session_token", F.col("message_count").cast("long"), "created_at",
                           "updated_at")


def session_purge(spark, tables_dir):
    """Purge the session holding the most messages (ties: smallest token)."""
    messages = Tables(spark, tables_dir).raw("chat_messages")
    top = messages.groupBy("session_token").count() \
        .orderBy(F.col("count").desc(), F.col("session_token")).limit(1)
    kept = S.purge_sessions(messages, top)
    out = run_folder(spark, "chat_purge")
    write_parquet(kept, os.path.join(out, "messages"))
    write_parquet(S.session_table(kept), os.path.join(out, "sessions"))
    return spark.read.parquet(os.path.join(out, "messages")).select(
        "id", "session_token", "role", "created_at")
