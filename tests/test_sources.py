"""Reading and writing: declared-schema CSV round trip, ISO parsing, run folders."""

from __future__ import annotations

import datetime as dt
import os
import re

from ordersight.functions.columns import parse_iso
from ordersight.session import run_folder
from ordersight.sources.tables import Tables, distinct_whole_rows, history_schema, read_history_csv

def test_history_csv_round_trip(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).raw("order_history")
    assert raw.columns == history_schema().fieldNames()
    path = str(tmp_path / "history_csv")
    raw.write.option("header", True).csv(path)
    back = read_history_csv(spark, path)
    assert back.schema == history_schema()
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0

def test_iso_parsing_rules(spark):
    texts = ["2024-01-05T08:30:00", "2024-01-05T08:30:00.5", "2024-01-05T08:30:00.123456",
             "2024-02-30T08:00:00", "", "N/A", "2024-01-05 08:30:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso("t")).collect()]
    utc = dt.timezone.utc
    assert [g.astimezone(utc) if g else None for g in got] == [
        dt.datetime(2024, 1, 5, 8, 30, tzinfo=utc),
        dt.datetime(2024, 1, 5, 8, 30, 0, 500000, tzinfo=utc),
        dt.datetime(2024, 1, 5, 8, 30, 0, 123456, tzinfo=utc),
        None, None, None, None, None]

def test_repeats_count_once(spark, odd_dir):
    t = Tables(spark, odd_dir)
    raw = t.raw("order_history")
    once = t.once("order_history")
    assert once.count() == raw.select("order_id").distinct().count()
    assert once.count() == raw.distinct().count()

def test_run_folders_are_fresh(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and not os.path.exists(a)

def test_whole_rows_are_dealt_out_once(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("a", 1, "x"), (None, 3, "y")], "order_id string, n int, t string")
    once = distinct_whole_rows(rows, "order_history")
    assert sorted(map(tuple, once.collect()), key=str) == sorted([("a", 1, "x"), ("b", 2, None), (None, 3, "y")], key=str)
    joined = once.join(rows.groupBy("order_id").count().hint("merge"), "order_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # one for each side
