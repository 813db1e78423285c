"""Streaming jobs equal their batch counterparts, also after a restart from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordersight.operators import latest as L
from ordersight.operators import tables as S
from ordersight.sources.tables import Tables
from ordersight.streaming import alerts, merges


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_status_stream_equals_batch_and_restarts(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    batch, _ = S.order_status_merge(t.raw("production_orders"), t.raw("status_changes"))
    out = str(tmp_path / "merge")
    first = merges.stream_order_status_merge(spark, sf001, out)
    batch = batch.select(*first.columns)
    assert _same(first, batch)
    again = merges.stream_order_status_merge(spark, sf001, out)
    assert _same(again, batch)


def test_machine_snapshot_stream_equals_batch(spark, sf001, tmp_path):
    batch = L.latest_machine_snapshot(Tables(spark, sf001).raw("machine_utilization_logs"))
    assert _same(merges.stream_latest_machine_snapshot(spark, sf001, str(tmp_path / "s")), batch)


def test_alert_audit_once_per_prediction_after_restart(spark, sf001, tmp_path):
    out = str(tmp_path / "audit")
    first = alerts.stream_alert_audit(spark, sf001, out).count()
    second = alerts.stream_alert_audit(spark, sf001, out)
    preds = Tables(spark, sf001).raw("delay_predictions")
    assert first == second.count() == preds.select("id").distinct().count()
    batch = alerts.alert_audit_rows(preds)
    assert _same(second.select(*batch.columns), batch)


def test_risk_alerts_exactly_once(spark, sf001, tmp_path):
    out = str(tmp_path / "alerts")
    alerts.stream_risk_alerts(spark, sf001, out)
    got = alerts.stream_risk_alerts(spark, sf001, out)
    assert got.count() == got.select("prediction_id").distinct().count()
    assert got.filter("delay_probability < 0.7 OR isnan(delay_probability)").count() == 0


def test_streams_read_folders_of_files_by_uri(spark, sf001, tmp_path):
    """Tables stored as folders of part files, and an output folder named by a URI; new files arrive later."""
    t = Tables(spark, sf001)
    orders, changes = t.raw("production_orders"), t.raw("status_changes")
    early = F.col("seq") % 2 == 0
    orders.repartition(3).write.parquet(str(tmp_path / "production_orders.parquet"))
    changes.filter(early).repartition(3).write.parquet(str(tmp_path / "status_changes.parquet"))
    out = (tmp_path / "out").as_uri()
    expected = lambda rows: S.order_status_merge(orders, rows)[0]
    first = merges.stream_order_status_merge(spark, str(tmp_path), out)
    assert _same(first, expected(changes.filter(early)).select(*first.columns))
    changes.filter(~early).write.mode("append").parquet(str(tmp_path / "status_changes.parquet"))
    second = merges.stream_order_status_merge(spark, str(tmp_path), out)
    assert _same(second, expected(changes).select(*second.columns))
    table = spark.read.parquet(f"{out}/table")
    newest = table.filter(F.col("version") == table.agg(F.max("version")).first()[0]).drop("version")
    assert _same(newest.select(*orders.columns), expected(changes))
