"""Picking the newest row per key without sending a hot key to one task.

A single order may hold a large share of the prediction log (it is rescored
again and again), so the picks below are aggregations: Spark combines them
map-side, and each task ships at most one row per key to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key, order: list[str], cols: list[str] | None = None,
                   name: str = "_newest") -> DataFrame:
    """One row per ``key`` (a column or list of columns): the row with the greatest ``order``.

    The order must end in a unique tie-break. Implemented as
    ``max_by(struct(row), struct(order))`` so partial aggregation collapses each
    key before the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = cols or [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
        .alias(name))
    return picked.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in cols])


def newest_prediction(predictions: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each order's single newest prediction: greatest created_at, then greatest id."""
    cols = cols or [c for c in predictions.columns if c != "production_order_id"]
    if "id" not in cols:
        cols = ["id"] + cols
    return newest_per_key(predictions, "production_order_id", ["created_at", "id"], cols)


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Every prediction made at its order's newest prediction time (ties kept).

    The newest time per order is an aggregate (combined map-side); the rows are
    then recovered with an equi-join on (order, time), which spreads a hot
    order's rows over its distinct times.
    """
    newest = predictions.groupBy("production_order_id") \
        .agg(F.max("created_at").alias("created_at"))
    return predictions.join(newest, ["production_order_id", "created_at"], "left_semi")


def latest_machine_snapshot(logs: DataFrame) -> DataFrame:
    """Newest utilisation log per machine (greatest snapshot_at, then id)."""
    return newest_per_key(logs, "machine_id", ["snapshot_at", "id"],
                          ["snapshot_at", "utilization_pct", "queue_depth",
                           "unplanned_downtime_hours"])


LATEST_PREDICTIONS_SQL = """
SELECT p.id, p.production_order_id, p.created_at, p.delay_probability
FROM delay_predictions p
JOIN (SELECT production_order_id, max(created_at) AS m FROM delay_predictions
      GROUP BY production_order_id) x
  ON p.production_order_id = x.production_order_id AND p.created_at = x.m
"""

LATEST_MACHINE_SNAPSHOT_SQL = """
SELECT machine_id, snapshot_at, utilization_pct, queue_depth, unplanned_downtime_hours
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id
                                   ORDER BY snapshot_at DESC, id DESC) AS rn
      FROM machine_utilization_logs) t
WHERE rn = 1
"""
