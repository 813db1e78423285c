"""Operational queries over live orders, the prediction log, machines and work items.

Each function answers one question for every key at once (lookups take a
table of keys), with thresholds and limits as parameters. "Active" means
status exactly 'pending' or 'in_progress'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import (MICROS_PER_DAY, MICROS_PER_HOUR, confidence_tier,
                                          display_case, zero_div)
from ordersight.operators.latest import latest_predictions, newest_prediction
from ordersight.operators.ordering import global_row_number


def _active(c: str = "status") -> Column:
    return F.col(c).isin(*K.ACTIVE_STATUSES)


def _number_small(df: DataFrame, order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already limited (small) result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))


def _day_bounds(day) -> tuple[Column, Column]:
    start = F.to_timestamp(F.lit(str(day)))
    return start, start + F.expr("INTERVAL 1 DAY")


def _on_day(orders: DataFrame, day) -> DataFrame:
    lo, hi = _day_bounds(day)
    return orders.filter((F.col("planned_start") >= lo) & (F.col("planned_start") < hi))


def _usable(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p)


def _score_bucket(p: Column, buckets: int = 1024) -> Column:
    """Bucket consistent with ordering by p descending (NaN first, nulls last)."""
    clipped = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return (F.when(p.isNull(), F.lit(buckets + 1)).when(F.isnan(p), F.lit(-buckets - 1))
            .otherwise(-F.floor(clipped * buckets))).cast("long")


# ---------------------------------------------------------------- lookups

def order_lookup(orders: DataFrame, products: DataFrame, machines: DataFrame,
                 operators: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Readable order view with product, machine and operator names resolved.

    ``numbers`` is an optional one-column DataFrame of order numbers to find;
    unknown numbers give no row. The masters join on their ids; Spark
    broadcasts them when their size statistics are below the broadcast limit.
    """
    if numbers is not None:
        orders = orders.join(numbers.select("order_number").distinct(), "order_number", "left_semi")
    p = products.select(F.col("id").alias("_pid"), "sku")
    m = machines.select(F.col("id").alias("_mid"), "machine_code")
    o = operators.select(F.col("id").alias("_oid"), F.col("name").alias("operator_name"))
    return (orders
            .join(p, orders["product_id"] == p["_pid"], "left")
            .join(m, orders["machine_id"] == m["_mid"], "left")
            .join(o, orders["operator_id"] == o["_oid"], "left")
            .select("order_number", "status", "priority", "quantity", "planned_start",
                    "planned_end", "actual_start", "actual_end", "estimated_total_hours",
                    "is_expedited", "notes", "sku", "machine_code", "operator_name"))


def active_orders(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Active orders starting soonest (top-k, no global sort)."""
    order = [F.col("planned_start").asc(), F.col("order_number").asc()]
    top = orders.filter(_active()).orderBy(*order).limit(limit) \
        .select("order_number", "status", "priority", "planned_start")
    return _number_small(top, order).select("rank", "order_number", "status", "priority",
                                            "planned_start")


def orders_for_day(orders: DataFrame, day) -> DataFrame:
    """All orders planned to start on a UTC day, ranked earliest first."""
    day_orders = _on_day(orders, day).withColumn(
        "_b", F.floor(F.unix_micros("planned_start") / F.lit(MICROS_PER_HOUR)))
    ranked = global_row_number(day_orders, ["_b"],
                               [F.col("planned_start").asc(), F.col("order_number").asc()])
    return ranked.select("order_number", "status", "priority", "planned_start", "rank")


# ---------------------------------------------------------------- risk

def orders_at_risk(orders: DataFrame, predictions: DataFrame, threshold: float = K.RISK_HIGH,
                   limit: int = 10) -> DataFrame:
    """Active orders whose latest score reaches ``threshold``, highest first.

    Latest means every prediction at the order's newest time (ties kept); the
    threshold applies only after that choice, and NaN never qualifies.
    """
    latest = latest_predictions(predictions)
    active = orders.filter(_active()).select(F.col("id").alias("production_order_id"),
                                             "order_number")
    p = F.col("delay_probability")
    hits = latest.join(active, "production_order_id").filter(_usable(p) & (p >= threshold))
    order = [p.desc(), F.col("order_number").asc(), F.col("id").asc()]
    top = hits.orderBy(*order).limit(limit)
    return _number_small(top, order).select(
        "rank", "order_number", F.round(p, 3).alias("probability"), "root_cause",
        "confidence", "narrative")


def order_prediction(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each order's single newest prediction with version, time and percent text."""
    newest = newest_prediction(predictions, ["id", "delay_probability", "model_version",
                                             "created_at"])
    return (newest.join(orders.select(F.col("id").alias("production_order_id"), "order_number"),
                        "production_order_id")
            .select("order_number", F.col("id").alias("prediction_id"), "delay_probability",
                    "model_version", "created_at",
                    F.when(F.isnan("delay_probability"), F.lit("n/a"))
                    .otherwise(F.format_string("%.1f%%", F.col("delay_probability") * 100))
                    .alias("percent_text")))


def order_explanation(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Stored risk and mitigating factors of each order's newest prediction, one row each."""
    newest = newest_prediction(predictions, ["id", "top_risk_factors", "mitigating_factors"])
    base = newest.join(orders.select(F.col("id").alias("production_order_id"), "order_number"),
                       "production_order_id")
    empty = F.array().cast(predictions.schema["top_risk_factors"].dataType)
    parts = []
    for kind, column in (("risk", "top_risk_factors"), ("mitigating", "mitigating_factors")):
        parts.append(base.select(
            "order_number", F.lit(kind).alias("kind"),
            F.posexplode(F.coalesce(F.col(column), empty)).alias("pos", "f")))
    out = parts[0].unionByName(parts[1])
    return out.select("order_number", "kind", (F.col("pos") + 1).cast("long").alias("position"),
                      "f.feature_name", "f.human_label", "f.value", "f.shap_contribution",
                      "f.direction", "f.magnitude")


def risk_summary(orders: DataFrame, predictions: DataFrame) -> DataFrame:
    """Latest predictions of active orders counted by risk band, with the mean."""
    latest = latest_predictions(predictions)
    active = orders.filter(_active()).select(F.col("id").alias("production_order_id"))
    p = F.col("delay_probability")
    rows = latest.join(active, "production_order_id").filter(_usable(p))
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(p >= K.RISK_HIGH).alias("high"),
        F.count_if((p >= K.RISK_MEDIUM) & (p < K.RISK_HIGH)).alias("medium"),
        F.count_if(p < K.RISK_MEDIUM).alias("low"),
        F.coalesce(F.round(F.avg(p), 3), F.lit(0.0)).alias("mean_probability"))


# ---------------------------------------------------------------- machines

def machine_history(machines: DataFrame, logs: DataFrame, as_of, days: int = 7,
                    max_logs: int = 100, recent: int = 20) -> DataFrame:
    """Per machine: summary of its newest logs (at most ``max_logs``) since as_of - days.

    Repeated log rows (same id) count once; they are removed after the time
    filter so the filter reaches the Parquet scan.

    ``row_number() <= k`` over the machine plans as a window group limit, which
    keeps only the top rows of each machine in every task before the shuffle.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    w = Window.partitionBy("machine_id").orderBy(F.col("snapshot_at").desc(), F.col("id").desc())
    top = (logs.filter(F.col("snapshot_at") >= cutoff).dropDuplicates(["id"])
           .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_logs))
    summary = top.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("log_count"),
        F.avg(F.round("utilization_pct", 3)).alias("mean_utilization"),
        F.round(F.sum("unplanned_downtime_hours"), 2).alias("total_downtime_hours"),
        F.collect_list(F.when(F.col("_rn") <= recent, F.struct(
            F.col("_rn"), F.col("snapshot_at"), F.col("utilization_pct"), F.col("queue_depth"))))
        .alias("_recent"))
    summary = summary.withColumn("recent", F.transform(
        F.array_sort("_recent"),
        lambda x: F.struct(x["snapshot_at"].alias("snapshot_at"),
                           x["utilization_pct"].alias("utilization_pct"),
                           x["queue_depth"].alias("queue_depth"))))
    recent_type = "array<struct<snapshot_at:timestamp,utilization_pct:double,queue_depth:bigint>>"
    return (machines.select(F.col("id").alias("machine_id"), "machine_code")
            .join(summary, "machine_id", "left")
            .select("machine_code",
                    F.coalesce("log_count", F.lit(0)).cast("long").alias("log_count"),
                    F.coalesce("mean_utilization", F.lit(0.0)).alias("mean_utilization"),
                    F.coalesce("total_downtime_hours", F.lit(0.0)).alias("total_downtime_hours"),
                    F.coalesce("recent", F.array().cast(recent_type)).alias("recent")))


def bottlenecks(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Unresolved bottleneck detections with machine details, most severe, then newest, first."""
    sev = (F.when(F.col("severity") == "critical", 4).when(F.col("severity") == "high", 3)
           .when(F.col("severity") == "medium", 2).otherwise(1))
    open_ = (events.filter((F.col("kind") == "bottleneck") & F.col("resolved_at").isNull())
             .dropDuplicates(["event_id"]).withColumn("_sev", sev))
    m = machines.select(F.col("id").alias("_mid"), "machine_code", "machine_type")
    joined = open_.join(m, open_["machine_id"] == m["_mid"], "left") \
        .withColumn("_b0", -F.col("_sev")) \
        .withColumn("_b1", -F.floor(F.unix_micros("started_at") / F.lit(MICROS_PER_DAY)))
    ranked = global_row_number(joined, ["_b0", "_b1"],
                               [F.col("_sev").desc(), F.col("started_at").desc(),
                                F.col("event_id").asc()])
    return ranked.select("rank", "event_id",
                         F.coalesce("machine_code", F.lit("unknown")).alias("machine_code"),
                         F.coalesce("machine_type", F.lit("unknown")).alias("machine_type"),
                         "severity", "affected_order_count", "started_at", "description")


def operator_load(orders: DataFrame) -> DataFrame:
    """Active orders of each operator."""
    return orders.filter(_active() & F.col("operator_id").isNotNull()) \
        .groupBy("operator_id").agg(F.count(F.lit(1)).alias("active_orders"))


def with_concurrency(orders: DataFrame, load: DataFrame) -> DataFrame:
    """The orders with ``concurrent_orders``: their operator's other active orders, from ``operator_load``."""
    others = F.coalesce("active_orders", F.lit(0)) - F.when(_active(), 1).otherwise(0)
    return orders.join(load, "operator_id", "left").withColumn(
        "concurrent_orders", F.when(F.col("operator_id").isNull(), F.lit(0)).otherwise(others).cast("long")).drop("active_orders")


def operator_concurrency(orders: DataFrame) -> DataFrame:
    """Other active orders sharing each order's operator (no time-overlap test)."""
    return with_concurrency(orders, operator_load(orders)).select("id", "concurrent_orders")


# ---------------------------------------------------------------- dashboards

def _of_orders(predictions: DataFrame, orders: DataFrame) -> DataFrame:
    """Only the predictions of these orders, so that the rest of the log isn't aggregated."""
    return predictions.join(orders.select(F.col("id").alias("production_order_id")), "production_order_id", "left_semi")


def _per_order_predictions(predictions: DataFrame) -> DataFrame:
    """Per order: sum and count of minute estimates and the count of high-risk scores.

    Every prediction counts (not only the newest). Aggregating before the join
    collapses a heavily rescored order map-side instead of joining its rows.
    """
    p = F.col("delay_probability")
    return predictions.groupBy("production_order_id").agg(
        F.sum("delay_minutes_estimate").alias("_sum"), F.count("delay_minutes_estimate").alias("_n"),
        F.count_if(_usable(p) & (p >= K.RISK_HIGH)).alias("_high"))


def _mean_estimate(per_order: DataFrame, ids: DataFrame) -> DataFrame:
    return per_order.join(ids, "production_order_id", "left_semi").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("_m"))


def shift_summary(orders: DataFrame, predictions: DataFrame, day) -> DataFrame:
    """One UTC day: counts by status, on-time rate and mean predicted minutes of delayed orders.

    The mean uses every prediction of the day's delayed orders, not only the
    newest, and a mean of exactly 0 is shown as null.
    """
    day_orders = _on_day(orders, day)
    counts = day_orders.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s) for s in K.ORDER_STATUSES])
    of_delayed = _of_orders(predictions, day_orders.filter(F.col("status") == "delayed"))
    mean = of_delayed.agg(F.avg("delay_minutes_estimate").alias("_m"))
    return counts.crossJoin(F.broadcast(mean)).select(
        "total", *K.ORDER_STATUSES,
        F.round(zero_div(F.col("completed"), F.col("total")), 3).alias("on_time_rate"),
        F.when(F.col("_m") == 0, F.lit(None)).otherwise(F.round("_m", 1)).cast("double")
        .alias("mean_predicted_delay_minutes"))


def kpi_dashboard(orders: DataFrame, predictions: DataFrame, as_of) -> DataFrame:
    """Thirty-day totals and rates, plus high-risk predictions on active orders of any date."""
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 30 DAYS")
    recent = orders.filter(F.col("planned_start") >= since)
    counts = recent.agg(F.count(F.lit(1)).alias("total_orders"),
                        F.count_if(F.col("status") == "completed").alias("completed"),
                        F.count_if(F.col("status") == "delayed").alias("delayed"))
    delayed_ids = recent.filter(F.col("status") == "delayed").select(
        F.col("id").alias("production_order_id"))
    per_order = _per_order_predictions(predictions)
    mean = _mean_estimate(per_order, delayed_ids)
    active_ids = orders.filter(_active()).select(F.col("id").alias("production_order_id"))
    high = per_order.join(active_ids, "production_order_id", "left_semi") \
        .agg(F.coalesce(F.sum("_high"), F.lit(0)).cast("long").alias("high_risk_predictions"))
    return counts.crossJoin(F.broadcast(mean)).crossJoin(F.broadcast(high)).select(
        "total_orders", "completed", "delayed",
        F.round(zero_div(F.col("completed"), F.col("total_orders")), 3).alias("on_time_rate"),
        F.when(F.col("_m") == 0, F.lit(None)).otherwise(F.round("_m", 1)).cast("double")
        .alias("mean_predicted_delay_minutes"),
        "high_risk_predictions")


def open_recommendations(recommendations: DataFrame, status: str = "open",
                         limit: int = 10) -> DataFrame:
    """Recommendations by status ('all' for any), urgency as text descending, then newest."""
    recs = recommendations if status == "all" else recommendations.filter(
        F.col("status") == status)
    order = [F.col("urgency").desc(), F.col("created_at").desc(), F.col("id").asc()]
    top = recs.orderBy(*order).limit(limit)
    return _number_small(top, order).select("rank", "id", "title", "category", "urgency",
                                            "status", "created_at")


def recent_executions(executions: DataFrame, limit: int = 50) -> DataFrame:
    """Newest workflow run records; the limit is clamped to [1, 500]."""
    limit = max(1, min(500, int(limit)))
    order = [F.col("started_at").desc(), F.col("id").asc()]
    top = executions.orderBy(*order).limit(limit)
    return _number_small(top, order).select("rank", "id", "workflow_name", "trigger_type", "status", "started_at",
                                            "completed_at", "error_message")


# ---------------------------------------------------------------- daily boards

def _day_with_newest(orders: DataFrame, predictions: DataFrame, day_filter: DataFrame,
                     cols: list[str]) -> DataFrame:
    newest = newest_prediction(_of_orders(predictions, day_filter), cols)
    return day_filter.join(newest.withColumnRenamed("production_order_id", "_poid")
                           .withColumnRenamed("id", "prediction_id"),
                           day_filter["id"] == F.col("_poid"), "left")


def risk_board(orders: DataFrame, predictions: DataFrame, day) -> DataFrame:
    """The day's orders by falling newest probability, with display text."""
    rows = _day_with_newest(orders, predictions, _on_day(orders, day),
                            ["id", "delay_probability", "delay_minutes_estimate", "root_cause"])
    p = F.col("delay_probability")
    m = F.col("delay_minutes_estimate").cast("long")
    hours, mins = F.floor(m / 60), m % 60
    duration = (F.when(F.col("delay_minutes_estimate").isNull(), F.lit(None))
                .when(m < 60, F.format_string("%dm", m))
                .when(mins == 0, F.format_string("%dh", hours))
                .otherwise(F.format_string("%dh %dm", hours, mins)))
    tier = (F.when(~_usable(p), F.lit(None)).when(p >= K.RISK_HIGH, "High Risk")
            .when(p >= K.RISK_MEDIUM, "Medium Risk").otherwise("Low Risk"))
    rows = rows.withColumn("_b", _score_bucket(p))
    ranked = global_row_number(rows, ["_b"], [p.desc_nulls_last(), F.col("order_number").asc()])
    return ranked.select("order_number", p.alias("probability"), tier.alias("tier"),
                         duration.alias("duration"),
                         display_case("status").alias("status_display"),
                         display_case("root_cause").alias("cause_display"), "rank")


def risk_board_totals(orders: DataFrame, predictions: DataFrame, day) -> DataFrame:
    """Status counts and the high-risk count as a share of all and of scored orders."""
    rows = _day_with_newest(orders, predictions, _on_day(orders, day),
                            ["id", "delay_probability"])
    p = F.col("delay_probability")
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_usable(p)).alias("scored"),
        *[F.count_if(F.col("status") == s).alias(s) for s in K.ORDER_STATUSES],
        F.count_if(_usable(p) & (p >= K.RISK_HIGH)).alias("high_risk"))
    return agg.select("*", F.try_divide(F.col("high_risk"), F.col("total")).alias("high_risk_share_all"),
                      F.try_divide(F.col("high_risk"), F.col("scored"))
                      .alias("high_risk_share_scored"))


def morning_risk_sweep(orders: DataFrame, predictions: DataFrame, day) -> DataFrame:
    """Newest score for every order of the day; failed scores stay visible; ranked by risk."""
    rows = _day_with_newest(orders, predictions, _on_day(orders, day),
                            ["id", "delay_probability", "root_cause", "top_risk_factors"])
    p = F.col("delay_probability")
    ok = _usable(p)
    first_label = F.try_element_at(F.col("top_risk_factors"), F.lit(1))["human_label"]
    swept = rows.select(
        "order_number",
        F.when(ok, p).otherwise(F.lit(0.0)).alias("delay_probability"),
        F.when(ok, F.coalesce("root_cause", F.lit("unknown"))).otherwise(F.lit("scoring_failed"))
        .alias("root_cause"),
        F.when(~ok, F.lit("n/a")).when(p >= K.CONFIDENCE_HIGH, "high")
        .when(p >= K.CONFIDENCE_MEDIUM, "medium").otherwise("low").alias("tier"),
        F.when(ok, F.coalesce(first_label, F.lit("n/a"))).otherwise(F.lit("n/a"))
        .alias("top_factor"))
    swept = swept.withColumn("_b", _score_bucket(F.col("delay_probability")))
    ranked = global_row_number(swept, ["_b"], [F.col("delay_probability").desc(),
                                               F.col("order_number").asc()])
    return ranked.drop("_b")


def risk_digest(orders: DataFrame, predictions: DataFrame, first_day, last_day,
                threshold: float = K.ALERT_THRESHOLD) -> DataFrame:
    """One row per day of [first_day, last_day]: scanned, failed and high-risk orders."""
    first = dt.date.fromisoformat(str(first_day))
    last = dt.date.fromisoformat(str(last_day))
    spine = orders.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    lo = F.to_timestamp(F.lit(str(first)))
    hi = F.to_timestamp(F.lit(str(last))) + F.expr("INTERVAL 1 DAY")
    in_range = orders.filter((F.col("planned_start") >= lo) & (F.col("planned_start") < hi))
    rows = _day_with_newest(orders, predictions, in_range, ["id", "delay_probability"]) \
        .withColumn("day", F.to_date("planned_start"))
    p = F.col("delay_probability")
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(~_usable(p)).alias("failed"),
        F.count_if(_usable(p) & (p >= threshold)).alias("high_risk"),
        F.collect_list(F.when(_usable(p) & (p >= threshold),
                              F.struct((-p).alias("k"), F.col("order_number")))).alias("_hits"))
    out = spine.join(per_day, "day", "left")
    names = F.transform(F.array_sort(F.coalesce("_hits", F.array())), lambda x: x["order_number"])
    out = out.select(
        "day", F.coalesce("scanned", F.lit(0)).cast("long").alias("scanned"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("high_risk", F.lit(0)).cast("long").alias("high_risk"),
        names.cast("array<string>").alias("high_risk_orders"))
    numbered = F.transform("high_risk_orders",
                           lambda x, i: F.format_string("%d. %s", i + 1, x))
    return out.withColumn("digest_text", F.when(
        F.size("high_risk_orders") == 0, F.lit("No high-risk orders."))
        .otherwise(F.array_join(numbered, "\n")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own names.
# Parameters are derived from the data exactly as the jobs derive them.

BUSIEST_DAY_SQL = """
SELECT d FROM (SELECT CAST(timezone('UTC', planned_start) AS DATE) AS d, count(*) AS c
               FROM production_orders GROUP BY 1) ORDER BY c DESC, d LIMIT 1
"""

ACTIVE_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY planned_start, order_number) AS rank,
       order_number, status, priority, planned_start
FROM production_orders WHERE status IN ('pending', 'in_progress')
ORDER BY planned_start, order_number LIMIT 20
"""

ORDERS_FOR_DAY_SQL = f"""
WITH p AS ({BUSIEST_DAY_SQL})
SELECT order_number, status, priority, planned_start,
       row_number() OVER (ORDER BY planned_start, order_number) AS rank
FROM production_orders, p
WHERE CAST(timezone('UTC', planned_start) AS DATE) = p.d
"""

ORDERS_AT_RISK_SQL = """
WITH latest AS (
  SELECT p.* FROM delay_predictions p
  JOIN (SELECT production_order_id, max(created_at) m FROM delay_predictions GROUP BY 1) x
    ON p.production_order_id = x.production_order_id AND p.created_at = x.m),
hits AS (
  SELECT o.order_number, l.id, l.delay_probability, l.root_cause, l.confidence, l.narrative
  FROM latest l JOIN production_orders o ON o.id = l.production_order_id
  WHERE o.status IN ('pending', 'in_progress') AND isfinite(l.delay_probability)
    AND l.delay_probability >= 0.65)
SELECT row_number() OVER (ORDER BY delay_probability DESC, order_number, id) AS rank,
       order_number, round(delay_probability, 3) AS probability, root_cause, confidence, narrative
FROM hits ORDER BY delay_probability DESC, order_number, id LIMIT 10
"""

RISK_SUMMARY_SQL = """
WITH latest AS (
  SELECT p.* FROM delay_predictions p
  JOIN (SELECT production_order_id, max(created_at) m FROM delay_predictions GROUP BY 1) x
    ON p.production_order_id = x.production_order_id AND p.created_at = x.m),
r AS (SELECT l.delay_probability AS p FROM latest l
      JOIN production_orders o ON o.id = l.production_order_id
      WHERE o.status IN ('pending', 'in_progress') AND isfinite(l.delay_probability))
SELECT count(*) AS total, count(*) FILTER (WHERE p >= 0.65) AS high,
       count(*) FILTER (WHERE p >= 0.40 AND p < 0.65) AS medium,
       count(*) FILTER (WHERE p < 0.40) AS low,
       coalesce(round(avg(p), 3), 0.0) AS mean_probability
FROM r
"""

ORDER_PREDICTION_SQL = """
SELECT o.order_number, p.id AS prediction_id, p.delay_probability, p.model_version, p.created_at,
       CASE WHEN NOT isfinite(p.delay_probability) THEN 'n/a'
            ELSE printf('%.1f%%', p.delay_probability * 100) END AS percent_text
FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                   ORDER BY created_at DESC, id DESC) rn
      FROM delay_predictions) p
JOIN production_orders o ON o.id = p.production_order_id
WHERE rn = 1
"""

OPERATOR_CONCURRENCY_SQL = """
WITH a AS (SELECT operator_id, count(*) n FROM production_orders
           WHERE status IN ('pending', 'in_progress') AND operator_id IS NOT NULL GROUP BY 1)
SELECT o.id, CASE WHEN o.operator_id IS NULL THEN 0
                  ELSE coalesce(a.n, 0) - CASE WHEN o.status IN ('pending', 'in_progress')
                                               THEN 1 ELSE 0 END END AS concurrent_orders
FROM production_orders o LEFT JOIN a ON a.operator_id = o.operator_id
"""

BOTTLENECKS_SQL = """
WITH e AS (SELECT DISTINCT * FROM machine_events
           WHERE kind = 'bottleneck' AND resolved_at IS NULL)
SELECT row_number() OVER (ORDER BY CASE e.severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3
                                   WHEN 'medium' THEN 2 ELSE 1 END DESC,
                          e.started_at DESC, e.event_id) AS rank,
       e.event_id, coalesce(m.machine_code, 'unknown') AS machine_code,
       coalesce(m.machine_type, 'unknown') AS machine_type, e.severity,
       e.affected_order_count, e.started_at, e.description
FROM e LEFT JOIN machines m ON m.id = e.machine_id
"""

OPEN_RECOMMENDATIONS_SQL = """
SELECT row_number() OVER (ORDER BY urgency COLLATE "C" DESC, created_at DESC, id) AS rank,
       id, title, category, urgency, status, created_at
FROM recommendations WHERE status = 'open'
ORDER BY urgency COLLATE "C" DESC, created_at DESC, id LIMIT 10
"""

SHIFT_SUMMARY_SQL = f"""
WITH p AS ({BUSIEST_DAY_SQL}),
d AS (SELECT o.* FROM production_orders o, p
      WHERE CAST(timezone('UTC', o.planned_start) AS DATE) = p.d),
m AS (SELECT avg(delay_minutes_estimate) AS m FROM delay_predictions
      WHERE production_order_id IN (SELECT id FROM d WHERE status = 'delayed'))
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'delayed') AS delayed,
       coalesce(round(count(*) FILTER (WHERE status = 'completed') / nullif(count(*), 0), 3), 0)
         AS on_time_rate,
       (SELECT CASE WHEN m = 0 THEN NULL ELSE round(m, 1) END FROM m)
         AS mean_predicted_delay_minutes
FROM d
"""

KPI_DASHBOARD_SQL = """
WITH a AS (SELECT max(planned_start) AS as_of FROM production_orders),
r AS (SELECT o.* FROM production_orders o, a
      WHERE o.planned_start >= a.as_of - INTERVAL 30 DAY),
m AS (SELECT avg(delay_minutes_estimate) AS m FROM delay_predictions
      WHERE production_order_id IN (SELECT id FROM r WHERE status = 'delayed'))
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'delayed') AS delayed,
       coalesce(round(count(*) FILTER (WHERE status = 'completed') / nullif(count(*), 0), 3), 0)
         AS on_time_rate,
       (SELECT CASE WHEN m = 0 THEN NULL ELSE round(m, 1) END FROM m)
         AS mean_predicted_delay_minutes,
       (SELECT count(*) FROM delay_predictions
        WHERE isfinite(delay_probability) AND delay_probability >= 0.65
          AND production_order_id IN (SELECT id FROM production_orders
                                      WHERE status IN ('pending', 'in_progress')))
         AS high_risk_predictions
FROM r
"""

RISK_BOARD_TOTALS_SQL = f"""
WITH p AS ({BUSIEST_DAY_SQL}),
d AS (SELECT o.* FROM production_orders o, p
      WHERE CAST(timezone('UTC', o.planned_start) AS DATE) = p.d),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                  ORDER BY created_at DESC, id DESC) rn
                     FROM delay_predictions) WHERE rn = 1),
j AS (SELECT d.status, n.delay_probability AS prob,
             n.delay_probability IS NOT NULL AND isfinite(n.delay_probability) AS ok
      FROM d LEFT JOIN n ON n.production_order_id = d.id)
SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS scored,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'delayed') AS delayed,
       count(*) FILTER (WHERE ok AND prob >= 0.65) AS high_risk,
       count(*) FILTER (WHERE ok AND prob >= 0.65) / nullif(count(*), 0) AS high_risk_share_all,
       count(*) FILTER (WHERE ok AND prob >= 0.65) / nullif(count(*) FILTER (WHERE ok), 0)
         AS high_risk_share_scored
FROM j
"""

MACHINE_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM machine_utilization_logs),
a AS (SELECT max(snapshot_at) AS as_of FROM machine_utilization_logs),
t AS (SELECT l.*, row_number() OVER (PARTITION BY machine_id
                                     ORDER BY snapshot_at DESC, id DESC) rn
      FROM l, a WHERE l.snapshot_at >= a.as_of - INTERVAL 7 DAY),
s AS (SELECT machine_id, count(*) AS log_count, avg(round(utilization_pct, 3)) AS mu,
             round(sum(unplanned_downtime_hours), 2) AS dt
      FROM t WHERE rn <= 100 GROUP BY 1),
r AS (SELECT machine_id,
             list({'snapshot_at': snapshot_at, 'utilization_pct': utilization_pct,
                   'queue_depth': queue_depth} ORDER BY snapshot_at DESC, id DESC) AS recent
      FROM t WHERE rn <= 20 GROUP BY 1)
SELECT m.machine_code, coalesce(s.log_count, 0) AS log_count,
       coalesce(s.mu, 0.0) AS mean_utilization, coalesce(s.dt, 0.0) AS total_downtime_hours,
       coalesce(r.recent, []) AS recent
FROM machines m LEFT JOIN s ON s.machine_id = m.id LEFT JOIN r ON r.machine_id = m.id
"""

RISK_BOARD_SQL = f"""
WITH p AS ({BUSIEST_DAY_SQL}),
d AS (SELECT o.* FROM production_orders o, p
      WHERE CAST(timezone('UTC', o.planned_start) AS DATE) = p.d),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                  ORDER BY created_at DESC, id DESC) rn
                     FROM delay_predictions) WHERE rn = 1),
j AS (SELECT d.order_number, d.status, n.delay_probability AS probability, n.root_cause,
             CAST(trunc(n.delay_minutes_estimate) AS BIGINT) AS m, n.delay_minutes_estimate AS e
      FROM d LEFT JOIN n ON n.production_order_id = d.id)
SELECT order_number, probability,
       CASE WHEN probability IS NULL OR NOT isfinite(probability) THEN NULL
            WHEN probability >= 0.65 THEN 'High Risk' WHEN probability >= 0.40 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS tier,
       CASE WHEN e IS NULL THEN NULL WHEN m < 60 THEN m || 'm'
            WHEN m % 60 = 0 THEN (m // 60) || 'h' ELSE (m // 60) || 'h ' || (m % 60) || 'm' END AS duration,
       array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS status_display,
       array_to_string(list_transform(string_split(replace(root_cause, '_', ' '), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS cause_display,
       row_number() OVER (ORDER BY probability DESC NULLS LAST, order_number) AS rank
FROM j
"""

MORNING_RISK_SWEEP_SQL = f"""
WITH p AS ({BUSIEST_DAY_SQL}),
d AS (SELECT o.* FROM production_orders o, p
      WHERE CAST(timezone('UTC', o.planned_start) AS DATE) = p.d),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                  ORDER BY created_at DESC, id DESC) rn
                     FROM delay_predictions) WHERE rn = 1),
j AS (SELECT d.order_number, n.delay_probability AS pr, n.root_cause, n.top_risk_factors,
             n.delay_probability IS NOT NULL AND isfinite(n.delay_probability) AS ok
      FROM d LEFT JOIN n ON n.production_order_id = d.id),
s AS (SELECT order_number, CASE WHEN ok THEN pr ELSE 0.0 END AS delay_probability,
             CASE WHEN ok THEN coalesce(root_cause, 'unknown') ELSE 'scoring_failed' END AS root_cause,
             CASE WHEN NOT ok THEN 'n/a' WHEN pr >= 0.65 THEN 'high' WHEN pr >= 0.35 THEN 'medium'
                  ELSE 'low' END AS tier,
             CASE WHEN ok THEN coalesce(top_risk_factors[1].human_label, 'n/a') ELSE 'n/a' END
               AS top_factor
      FROM j)
SELECT *, row_number() OVER (ORDER BY delay_probability DESC, order_number) AS rank FROM s
"""

ORDER_LOOKUP_SQL = """
SELECT o.order_number, o.status, o.priority, o.quantity, o.planned_start, o.planned_end,
       o.actual_start, o.actual_end, o.estimated_total_hours, o.is_expedited, o.notes,
       p.sku, m.machine_code, op.name AS operator_name
FROM production_orders o LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN machines m ON m.id = o.machine_id LEFT JOIN operators op ON op.id = o.operator_id
"""

ORDER_EXPLANATION_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                       ORDER BY created_at DESC, id DESC) rn
                          FROM delay_predictions) WHERE rn = 1),
j AS (SELECT o.order_number, n.top_risk_factors AS r, n.mitigating_factors AS m
      FROM n JOIN production_orders o ON o.id = n.production_order_id),
f AS (SELECT order_number, 'risk' AS kind, unnest(range(1, len(r) + 1)) AS position,
             unnest(r) AS x FROM j WHERE r IS NOT NULL AND len(r) > 0
      UNION ALL
      SELECT order_number, 'mitigating', unnest(range(1, len(m) + 1)), unnest(m)
      FROM j WHERE m IS NOT NULL AND len(m) > 0)
SELECT order_number, kind, position, x.feature_name, x.human_label, x.value, x.shap_contribution,
       x.direction, x.magnitude
FROM f
"""

RISK_DIGEST_SQL = """
WITH span AS (SELECT min(CAST(timezone('UTC', planned_start) AS DATE)) AS a,
                     max(CAST(timezone('UTC', planned_start) AS DATE)) AS b FROM production_orders),
days AS (SELECT CAST(unnest(range(a, b + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY production_order_id
                                                  ORDER BY created_at DESC, id DESC) rn
                     FROM delay_predictions) WHERE rn = 1),
j AS (SELECT CAST(timezone('UTC', o.planned_start) AS DATE) AS day, o.order_number,
             n.delay_probability AS p,
             n.delay_probability IS NOT NULL AND isfinite(n.delay_probability) AS ok
      FROM production_orders o LEFT JOIN n ON n.production_order_id = o.id),
g AS (SELECT day, count(*) AS scanned, count(*) FILTER (WHERE NOT ok) AS failed,
             count(*) FILTER (WHERE ok AND p >= 0.7) AS high_risk,
             list(order_number ORDER BY p DESC, order_number) FILTER (WHERE ok AND p >= 0.7) AS hits
      FROM j GROUP BY day)
SELECT days.day, coalesce(scanned, 0) AS scanned, coalesce(failed, 0) AS failed,
       coalesce(high_risk, 0) AS high_risk, coalesce(hits, []) AS high_risk_orders,
       CASE WHEN coalesce(len(hits), 0) = 0 THEN 'No high-risk orders.'
            ELSE array_to_string(list_transform(hits, lambda x, i: i || '. ' || x), chr(10)) END
         AS digest_text
FROM days LEFT JOIN g ON g.day = days.day
"""

RECENT_EXECUTIONS_SQL = """
SELECT row_number() OVER (ORDER BY started_at DESC, id) AS rank, id, workflow_name, trigger_type, status, started_at, completed_at, error_message
FROM workflow_runs ORDER BY rank LIMIT 50
"""
