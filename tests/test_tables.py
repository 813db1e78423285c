"""Loads are idempotent, merges fold in sequence order, intake rules hold."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from ordersight.operators import tables as S
from ordersight.plans import table_jobs as tj
from ordersight.sources.tables import history_schema

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v long")
    batch = spark.createDataFrame([("B", 20), ("C", 30), ("C", 30)], "k string, v long")
    merged, inserted = S.insert_if_absent(target, batch, "k")
    assert inserted.count() == 1
    again, inserted2 = S.insert_if_absent(merged.drop("origin"), batch, "k")
    assert inserted2.count() == 0
    assert sorted(map(tuple, again.select("k", "v").collect())) == [("A", 1), ("B", 2), ("C", 30)]


def test_order_merge_folds_by_seq_not_arrival(spark):
    orders = spark.createDataFrame([("o1", "pending", None, T0), ("o2", "pending", "x", T0)],
                                   "id string, status string, notes string, updated_at timestamp")
    # made-up change requests, listed out of sequence order on purpose
    changes = spark.createDataFrame([
        (3, "order", "o1", "completed", None, T0 + dt.timedelta(hours=3), 3),
        (1, "order", "o1", "in_progress", "started", T0 + dt.timedelta(hours=1), 1),
        (2, "order", "o1", "cancelled", "bad", T0 + dt.timedelta(hours=5), 2),
        (4, "order", "zz", "completed", None, T0, 4),
        (1, "order", "o1", "in_progress", "started", T0 + dt.timedelta(hours=1), 1),
    ], "change_id long, entity string, entity_id string, new_status string, notes string, "
       "requested_at timestamp, seq long")
    merged, rejected = S.order_status_merge(orders, changes.dropDuplicates(["change_id"]))
    got = {r["id"]: r for r in merged.collect()}
    assert got["o1"]["status"] == "completed" and got["o1"]["notes"] == "started"
    assert got["o1"]["updated_at"].astimezone(UTC) == T0 + dt.timedelta(hours=3)
    assert got["o2"]["status"] == "pending" and got["o2"]["notes"] == "x"
    assert {r["reason"] for r in rejected.collect()} == {"unknown id", "invalid status"}


def test_recommendation_merge_keeps_blank_actor_out(spark):
    recs = spark.createDataFrame([("r1", "open", None, None, T0)],
                                 "id string, status string, actioned_by string, "
                                 "actioned_at timestamp, updated_at timestamp")
    changes = spark.createDataFrame([
        (1, "recommendation", "r1", "actioned", "ana", T0 + dt.timedelta(hours=1), 1),
        (2, "recommendation", "r1", "acknowledged", "  ", T0 + dt.timedelta(hours=2), 2),
        (3, "recommendation", "r1", "ACTIONED", "bob", T0 + dt.timedelta(hours=3), 3),
    ], "change_id long, entity string, entity_id string, new_status string, actioned_by string, "
       "requested_at timestamp, seq long").withColumn("notes", F.lit(None).cast("string"))
    merged, rejected = S.recommendation_status_merge(recs, changes)
    r = merged.first()
    assert (r["status"], r["actioned_by"]) == ("acknowledged", "ana")
    assert r["actioned_at"].astimezone(UTC) == T0 + dt.timedelta(hours=1)
    assert rejected.count() == 1


def test_order_intake_rules(spark):
    df = spark.createDataFrame([
        ("ok", 1, 1.0, 1.0, "normal"), ("x" * 51, 0, 0.0, -1.0, "low"), (None, 5, 2.0, 2.0, "High")],
        "order_number string, quantity long, estimated_total_hours double, "
        "planned_lead_time_hours double, priority string")
    got = {r["order_number"]: r for r in S.order_intake(df).collect()}
    assert got["ok"]["accepted"] and got["ok"]["status"] == "pending" and got["ok"]["reasons"] == []
    assert got["x" * 51]["reasons"] == ["order_number", "quantity", "estimated_total_hours",
                                        "planned_lead_time_hours", "priority"]
    assert got[None]["reasons"] == ["order_number", "priority"]


def test_rebase_moves_latest_ten(spark):
    rows = [(f"N{i:02d}", T0 + dt.timedelta(days=i, hours=22), T0 + dt.timedelta(days=i + 1, hours=2))
            for i in range(15)]
    df = spark.createDataFrame(rows, "order_number string, planned_start timestamp, "
                                     "planned_end timestamp")
    out = S.rebase_recent_orders(df, "2025-03-03").collect()
    moved = [r for r in out if r["rebased"]]
    assert len(out) == 15 and len(moved) == 10
    assert all(r["order_number"].endswith("-TODAY") for r in moved)
    first = [r for r in moved if r["order_number"] == "N14-TODAY"][0]
    assert first["planned_start"].astimezone(UTC) == dt.datetime(2025, 3, 3, 22, tzinfo=UTC)
    assert first["planned_end"].astimezone(UTC) == dt.datetime(2025, 3, 4, 2, tzinfo=UTC)
    with_slice = df.unionByName(S.rebase_recent_orders(df, "2025-03-03", today_only=True)
                                .drop("rebased"))
    replaced = S.replace_slice(with_slice, "2025-04-01")
    today = replaced.filter(F.col("order_number").endswith("-TODAY"))
    assert today.count() == 10 and replaced.count() == 25
    assert today.filter(F.to_date("planned_start") == F.lit("2025-04-01").cast("date")).count() == 10
    kept = replaced.filter(~F.col("order_number").endswith("-TODAY"))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))


def test_chat_append_twice_adds_nothing(spark):
    # made-up chat messages for the test
    msgs = spark.createDataFrame([("m1", "s1", "user", "hi", T0), ("m2", "s1", "assistant", "yo", T0),
                                  ("m3", "s2", "user", "q", T0)],
                                 "id string, session_token string, role string, content string, "
                                 "created_at timestamp")
    first = S.append_messages(None, msgs)
    sessions = S.upsert_sessions(None, first)
    second = S.append_messages(first, msgs)
    assert second.count() == 0
    sessions = S.upsert_sessions(sessions, second)
    assert dict(sessions.select("session_token", "message_count").collect()) == {"s1": 2, "s2": 1}


def test_incoming_orders_get_defaults(spark):
    rows = [("A", 1, 1.0, 1.0, None), ("B", 1, 1.0, 1.0, True)]
    df = spark.createDataFrame(rows, "order_number string, quantity long, estimated_total_hours double, "
                                     "planned_lead_time_hours double, is_expedited boolean")
    got = S.check_orders(df).orderBy("order_number").collect()
    assert [(r["accepted"], r["is_expedited"], r["priority"]) for r in got] == [(True, False, "normal"), (True, True, "normal")]
    assert (got[0]["material_availability_at_release"], got[0]["component_shortage_count"]) == (True, 0)


def test_training_dataset_is_split_and_written_whole(spark, odd_dir, tmp_path):
    out = str(tmp_path / "dataset")
    rows = tj.training_dataset_build(spark, odd_dir, out).collect()
    raw = spark.read.parquet(f"{odd_dir}/order_history.parquet")
    written, bad = spark.read.parquet(f"{out}/accepted"), spark.read.parquet(f"{out}/quarantine")
    assert len(rows) + bad.count() == raw.select("order_id").distinct().count()
    assert written.count() == len(rows) == len({r["order_id"] for r in rows}) and bad.filter("reason = ''").count() == 0
    ends = {s: [r["planned_start"] for r in rows if r["split"] == s] for s in ("train", "validation", "test")}
    assert max(ends["train"]) <= min(ends["validation"]) and max(ends["validation"]) <= min(ends["test"])
    assert len(ends["train"]) == round(0.71 * len(rows)) and len(ends["validation"]) == round(0.18 * len(rows))
    other = raw.withColumn("quantity", raw["quantity"].cast("string"))
    other.write.parquet(str(tmp_path / "order_history.parquet"))
    with pytest.raises(Exception, match="quantity"):
        tj.training_dataset_build(spark, str(tmp_path), str(tmp_path / "refused"))


def _history(spark, folder, rows):
    """A stored order history with these (order_id, planned_start, actual_end, is_delayed); the rest is null."""
    names = ("order_id", "planned_start", "actual_end", "is_delayed")
    fields = history_schema()
    whole = [tuple(dict(zip(names, r)).get(f.name) for f in fields) for r in rows]
    spark.createDataFrame(whole, fields).write.parquet(f"{folder}/order_history.parquet")
    return str(folder)


def test_training_dataset_of_odd_rows(spark, tmp_path):
    rows = [(f"O-{i:02}", f"2024-01-{i + 1:02}T08:00:00", "2024-03-01T00:00:00", i % 2) for i in range(8)]
    rows += [rows[3], (None, "2024-01-20T08:00:00.5", "2024-03-01T00:00:00", None),
             ("O-90", "2024-01-21T08:00:00", "N/A", 1), ("O-91", None, None, 0)]
    out = str(tmp_path / "dataset")
    got = tj.training_dataset_build(spark, _history(spark, tmp_path, rows), out)
    assert got.dtypes == [("order_id", "string"), ("split", "string"), ("planned_start", "timestamp"), ("is_delayed", "bigint")]
    assert {(r["order_id"], r["split"], r["is_delayed"]) for r in got.collect()} == {
        *((f"O-{i:02}", "train" if i < 6 else "validation", i % 2) for i in range(8)), (None, "test", None)}
    written = spark.read.parquet(f"{out}/accepted")
    assert written.columns == [*history_schema().names, "position", "split"]
    assert sorted(r["position"] for r in written.collect()) == list(range(1, 10))
    bad = {r["order_id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {"O-90": "unparseable actual_end", "O-91": "unparseable planned_start, unparseable actual_end"}


def test_training_dataset_returns_the_written_rows(spark, tmp_path):
    """The result is read from the written splits; nothing is numbered or shuffled again."""
    folder = _history(spark, tmp_path, [("O-1", "2024-01-01T08:00:00", "2024-03-01T00:00:00", 1)])
    got = tj.training_dataset_build(spark, folder)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString() and got.count() == 1
