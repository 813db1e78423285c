"""Reports on shifts, weeks, prediction quality and open bottlenecks.

Each report first counts events in their shift, day or week, combined map-side, and then works on
that small table. How many orders or bottlenecks are open at a time comes from running sums of
starts and ends, so nothing is compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, micros, zero_div
from ordersight.operators.ordering import prefix_at_probes
from ordersight.sources.appends import derived_id

SHIFT_HOURS = 8
SHIFT_MICROS = SHIFT_HOURS * MICROS_PER_HOUR
#: The first shift of a UTC day starts at this hour.
FIRST_SHIFT = 6 * MICROS_PER_HOUR


def _spine(orders: DataFrame, slot: Column) -> DataFrame:
    """Every slot from that of the first order to that of the last."""
    return orders.agg(F.min(slot).alias("a"), F.max(slot).alias("b")).filter("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("slot"))


def prediction_before(predictions: DataFrame, probes: DataFrame, inclusive: bool) -> DataFrame:
    """The newest prediction (ties: greatest id) of each order before a moment of its own.

    ``probes`` has ``production_order_id``, the moment ``x`` in microseconds and further columns.
    An order that is scored again and again is searched in time slices.
    """
    events = predictions.select("production_order_id", micros("created_at").alias("x"), F.struct(
        F.col("created_at").alias("at"), "id", F.col("delay_probability").alias("p")).alias("last"))
    return prefix_at_probes(events, probes, ["production_order_id"], ["x"], [("last", "last", "max")], events_first=inclusive) \
        .withColumn("p", F.col("last.p")).drop("last")


# ---------------------------------------------------------------- shifts

def shift_number(time: str | Column) -> Column:
    """Number of the eight-hour shift that holds a UTC time."""
    return F.floor((micros(time) - FIRST_SHIFT) / F.lit(SHIFT_MICROS)).cast("long")


def _shift_micros(number: Column) -> Column:
    return number * SHIFT_MICROS + FIRST_SHIFT


def _open_at_end(starts: DataFrame) -> DataFrame:
    """(slot, change): what is open at the end of a shift is the running sum of ``change``.

    It started before that moment and ended at it or later, or not at all.
    """
    change = F.explode(F.array(F.struct(F.col("a").alias("slot"), F.lit(1).alias("change")),
                               F.struct(F.col("b").alias("slot"), F.lit(-1).alias("change"))))
    return starts.filter("a is not null and (b is null or b > a)").select(change.alias("c")) \
        .select("c.*").filter("slot is not null").groupBy("slot").agg(F.sum("change").alias("change"))


def _running(spine: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("slot"))
    return spine.withColumn("own", F.lit(True)).join(changes, "slot", "full").select("slot", "own", total.alias(name)) \
        .filter("own").drop("own")


def shift_handover_report(orders: DataFrame, predictions: DataFrame, events: DataFrame,
                          threshold: float = K.RISK_HIGH) -> DataFrame:
    """Figures of every shift between the first planned order and the last, quiet shifts included."""
    spine = _spine(orders, shift_number("planned_start"))
    planned = orders.groupBy(shift_number("planned_start").alias("slot")).agg(F.count(F.lit(1)).alias("planned"))
    finished = orders.filter("actual_end is not null").groupBy(shift_number("actual_end").alias("slot")).agg(
        F.count(F.lit(1)).alias("finished"), F.count_if(F.col("actual_end") > F.col("planned_end")).alias("finished_late"))
    running = _running(spine, _open_at_end(orders.select(shift_number("actual_start").alias("a"), shift_number("actual_end").alias("b"))), "running")
    stuck = events.filter("kind = 'bottleneck'").select(shift_number("started_at").alias("a"), shift_number("resolved_at").alias("b"))
    bottlenecks = _running(spine, _open_at_end(stuck), "open_bottlenecks")
    # A downtime is cut at the shifts' borders.
    down = events.filter("kind = 'downtime' and ended_at > started_at").select(
        micros("started_at").alias("a"), micros("ended_at").alias("b"),
        F.explode(F.sequence(shift_number("started_at"), shift_number("ended_at"))).alias("slot"))
    low = _shift_micros(F.col("slot"))
    hours = down.groupBy("slot").agg((F.sum(F.least("b", low + SHIFT_MICROS) - F.greatest("a", low)) / F.lit(float(MICROS_PER_HOUR)))
                                     .alias("downtime_hours"))
    # An order counts for the shift before its own, by what was known when its own began.
    probes = orders.select(F.col("id").alias("production_order_id"), _shift_micros(shift_number("planned_start")).alias("x"),
                           (shift_number("planned_start") - 1).alias("slot"))
    risky = prediction_before(predictions, probes, inclusive=False).filter((F.col("p") >= threshold) & ~F.isnan("p")) \
        .groupBy("slot").agg(F.count(F.lit(1)).alias("next_high_risk"))
    report = spine
    for part in (planned, finished, running, hours, bottlenecks, risky):
        report = report.join(part, "slot", "left")
    names = F.array(*(F.lit(s) for s in K.SHIFTS))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("planned", "finished", "finished_late", "running")]
    return report.select(
        F.timestamp_micros(_shift_micros(F.col("slot"))).alias("shift_start"),
        F.get(names, F.pmod("slot", F.lit(3)).cast("int")).alias("shift"), *counts, F.coalesce("downtime_hours", F.lit(0.0)).alias("downtime_hours"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("open_bottlenecks", "next_high_risk")))


# ---------------------------------------------------------------- outcomes

def judged_orders(orders: DataFrame, predictions: DataFrame, cut: float = K.EVAL_THRESHOLD) -> DataFrame:
    """Finished orders against their newest prediction up to their end; those without one are left out."""
    done = orders.filter(F.col("status").isin(*K.FINISHED_STATUSES) & F.col("actual_end").isNotNull()).select(
        F.col("id").alias("production_order_id"), micros("actual_end").alias("x"), F.to_date("actual_end").alias("day"),
        (F.col("status") == "delayed").alias("late"))
    usable = predictions.filter("delay_probability is not null and not isnan(delay_probability)")
    return prediction_before(usable, done, inclusive=True).filter("p is not null") \
        .select("production_order_id", "day", F.col("p").alias("delay_probability"), (F.col("p") >= cut).alias("predicted_late"), "late")


def outcome_feedback(judged: DataFrame, floor: float = 0.5, days: int = 30) -> DataFrame:
    """Daily counts and rolling accuracy, precision and recall over the calendar days up to each day."""
    said, was = F.col("predicted_late"), F.col("late")
    daily = judged.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.count_if(said == was).alias("correct"),
                                      F.count_if(said & was).alias("hits"), F.count_if(said).alias("said"), F.count_if(was).alias("was"))
    recent = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    total = {c: F.sum(c).over(recent) for c in ("orders", "correct", "hits", "said", "was")}
    rates = daily.select("day", "orders", "correct", zero_div(total["correct"], total["orders"]).alias(f"accuracy_{days}d"),
                         zero_div(total["hits"], total["said"]).alias(f"precision_{days}d"), zero_div(total["hits"], total["was"]).alias(f"recall_{days}d"))
    return rates.withColumn("retrain_alert", F.col(f"accuracy_{days}d") < floor)


# ---------------------------------------------------------------- bottlenecks

def bottleneck_actions(events: DataFrame, machines: DataFrame, recommendations: DataFrame) -> DataFrame:
    """What to do with each open bottleneck: escalate severe ones that no recommendation names yet, log the others."""
    names = machines.select(F.col("id").alias("machine_id"), "machine_code")
    known = recommendations.filter("bottleneck_id is not null").select(F.col("bottleneck_id").alias("event_id")).distinct() \
        .withColumn("known", F.lit(True))
    severe = F.coalesce(F.col("severity").isin("critical", "high"), F.lit(False))
    return events.filter("kind = 'bottleneck' and resolved_at is null").join(names, "machine_id", "left").join(known, "event_id", "left").select(
        "event_id", F.coalesce("machine_code", F.lit("unknown")).alias("machine_code"), "severity",
        F.when(F.col("known"), "already_escalated").when(severe, "escalated").otherwise("logged").alias("action"))


def escalations(actions: DataFrame, like: DataFrame, now) -> DataFrame:
    """One open recommendation for each escalated bottleneck, with the columns of ``like``."""
    time = F.lit(now).cast("timestamp")
    values = {"id": derived_id(F.lit("bottleneck"), F.col("event_id").cast("string")),
              "title": F.concat(F.lit("Resolve bottleneck at machine "), F.col("machine_code")),
              "description": F.format_string("Bottleneck %d at machine %s is unresolved (severity %s).", "event_id", "machine_code", "severity"),
              "category": F.lit("escalation"), "urgency": F.col("severity"), "bottleneck_id": F.col("event_id"), "status": F.lit("open"),
              "created_at": time, "updated_at": time}
    return actions.filter("action = 'escalated'").select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema))


# ---------------------------------------------------------------- weeks

def week_start(time: str) -> Column:
    return F.to_date(F.date_trunc("week", time))


def weekly_management_report(orders: DataFrame, events: DataFrame, recommendations: DataFrame, runs: DataFrame) -> DataFrame:
    """Figures of every week (from Monday) between the first planned order and the last, quiet weeks included."""
    def share(condition: str) -> Column:
        return F.count_if(F.expr(condition))

    week = F.floor((F.unix_date(week_start("planned_start")) + 3) / 7)
    spine = _spine(orders, week.cast("long")).select(F.date_from_unix_date((F.col("slot") * 7 - 3).cast("int")).alias("week_start"))
    stuck = events.filter("kind = 'bottleneck'")
    hours = (micros("resolved_at") - micros("started_at")) / F.lit(float(MICROS_PER_HOUR))
    parts = [
        orders.groupBy(week_start("planned_start").alias("week_start")).agg(
            F.count(F.lit(1)).alias("orders"), share("status = 'completed'").alias("completed"), share("status = 'delayed'").alias("delayed")),
        stuck.groupBy(week_start("started_at").alias("week_start")).agg(F.count(F.lit(1)).alias("bottlenecks")),
        stuck.filter("resolved_at is not null").groupBy(week_start("resolved_at").alias("week_start")).agg(F.avg(hours).alias("dwell_hours")),
        recommendations.groupBy(week_start("created_at").alias("week_start")).agg(
            F.count(F.lit(1)).alias("recommendations"), share("status = 'actioned'").alias("actioned")),
        runs.groupBy(week_start("started_at").alias("week_start")).agg(
            F.count(F.lit(1)).alias("runs"), share("status = 'failed'").alias("failed"), share("status in ('failed', 'success')").alias("ended")),
    ]
    report = spine
    for part in parts:
        report = report.join(part, "week_start", "left")
    report = report.fillna(0, ["orders", "completed", "delayed", "bottlenecks", "recommendations", "actioned", "runs", "failed", "ended"])
    change = F.col("bottlenecks") - F.lag("bottlenecks").over(Window.orderBy("week_start"))
    return report.select(
        "week_start", "orders", "completed", "delayed", zero_div("completed", "orders").alias("on_time_rate"), "bottlenecks",
        change.alias("bottleneck_change"), "dwell_hours", "recommendations", zero_div("actioned", "recommendations").alias("action_rate"),
        "runs", zero_div("failed", "ended").alias("failure_rate"))


# ---------------------------------------------------------------- reference SQL

SHIFT_HANDOVER_REPORT_SQL = """
WITH b AS (SELECT min(planned_start) AS lo, max(planned_start) AS hi FROM production_orders),
s AS (SELECT make_timestamp((n * 8 + 6) * 3600000000) AS s, make_timestamp((n * 8 + 14) * 3600000000) AS e
      FROM b, unnest(generate_series((epoch_us(lo) // 3600000000 - 6) // 8, (epoch_us(hi) // 3600000000 - 6) // 8)) AS t(n)),
ev AS (SELECT DISTINCT * FROM machine_events),
o AS (SELECT *, planned_start::TIMESTAMP AS ps, actual_start::TIMESTAMP AS ast, actual_end::TIMESTAMP AS ae FROM production_orders),
nx AS (SELECT s.s, o.id, arg_max(p.delay_probability, (p.created_at, p.id)) AS p
       FROM s JOIN o ON o.ps >= s.e AND o.ps < s.e + INTERVAL 8 HOUR
       JOIN delay_predictions p ON p.production_order_id = o.id AND p.created_at::TIMESTAMP < s.e GROUP BY s.s, o.id)
SELECT s AS shift_start, CASE hour(s) WHEN 6 THEN 'morning' WHEN 14 THEN 'afternoon' ELSE 'night' END AS shift,
       (SELECT count(*) FROM o WHERE ps >= s AND ps < e) AS planned,
       (SELECT count(*) FROM o WHERE ae >= s AND ae < e) AS finished,
       (SELECT count(*) FROM o WHERE ae >= s AND ae < e AND actual_end > planned_end) AS finished_late,
       (SELECT count(*) FROM o WHERE ast < e AND (ae IS NULL OR ae >= e)) AS running,
       (SELECT coalesce(sum(greatest(epoch_us(least(ended_at::TIMESTAMP, e)) - epoch_us(greatest(started_at::TIMESTAMP, s)), 0)), 0) / 3600000000.0
        FROM ev WHERE kind = 'downtime' AND ended_at IS NOT NULL) AS downtime_hours,
       (SELECT count(*) FROM ev WHERE kind = 'bottleneck' AND started_at::TIMESTAMP < e
          AND (resolved_at IS NULL OR resolved_at::TIMESTAMP >= e)) AS open_bottlenecks,
       (SELECT count(*) FROM nx WHERE nx.s = s.s AND nx.p >= 0.65 AND NOT isnan(nx.p)) AS next_high_risk
FROM s
"""

OUTCOME_FEEDBACK_MONITOR_SQL = """
WITH j AS (SELECT o.id, (o.actual_end::TIMESTAMP)::DATE AS day, o.status = 'delayed' AS late,
                  arg_max(p.delay_probability, (p.created_at, p.id)) >= 0.40 AS said
           FROM production_orders o JOIN delay_predictions p ON p.production_order_id = o.id AND p.created_at <= o.actual_end
           WHERE o.status IN ('completed', 'delayed') AND NOT isnan(p.delay_probability) GROUP BY ALL),
d AS (SELECT day, count(*) AS orders, count_if(said = late) AS correct FROM j GROUP BY day),
r AS (SELECT d.day, count(*) AS n, count_if(said = late) AS ok, count_if(said AND late) AS hit, count_if(said) AS said, count_if(late) AS late
      FROM d JOIN j ON j.day BETWEEN d.day - 29 AND d.day GROUP BY d.day)
SELECT day, orders, correct, ok / n AS accuracy_30d, CASE WHEN said = 0 THEN 0 ELSE hit / said END AS precision_30d,
       CASE WHEN late = 0 THEN 0 ELSE hit / late END AS recall_30d, ok / n < 0.5 AS retrain_alert
FROM d JOIN r USING (day)
"""

BOTTLENECK_ESCALATION_SQL = """
SELECT event_id, coalesce(machine_code, 'unknown') AS machine_code, severity,
       CASE WHEN event_id IN (SELECT bottleneck_id FROM recommendations WHERE bottleneck_id IS NOT NULL) THEN 'already_escalated'
            WHEN severity IN ('critical', 'high') THEN 'escalated' ELSE 'logged' END AS action
FROM (SELECT DISTINCT * FROM machine_events) e LEFT JOIN machines m ON m.id = e.machine_id
WHERE kind = 'bottleneck' AND resolved_at IS NULL
"""

WEEKLY_MANAGEMENT_REPORT_SQL = """
WITH w AS (SELECT unnest(generate_series(date_trunc('week', min(planned_start::TIMESTAMP)), date_trunc('week', max(planned_start::TIMESTAMP)),
                                         INTERVAL 7 DAY))::DATE AS week_start FROM production_orders),
ev AS (SELECT DISTINCT * FROM machine_events WHERE kind = 'bottleneck'),
o AS (SELECT date_trunc('week', planned_start::TIMESTAMP)::DATE AS week_start, count(*) AS orders, count_if(status = 'completed') AS completed,
             count_if(status = 'delayed') AS delayed FROM production_orders GROUP BY 1),
b AS (SELECT date_trunc('week', started_at::TIMESTAMP)::DATE AS week_start, count(*) AS bottlenecks FROM ev GROUP BY 1),
h AS (SELECT date_trunc('week', resolved_at::TIMESTAMP)::DATE AS week_start,
             avg((epoch_us(resolved_at) - epoch_us(started_at)) / 3600000000.0) AS dwell_hours FROM ev WHERE resolved_at IS NOT NULL GROUP BY 1),
r AS (SELECT date_trunc('week', created_at::TIMESTAMP)::DATE AS week_start, count(*) AS n, count_if(status = 'actioned') AS done
      FROM recommendations GROUP BY 1),
x AS (SELECT date_trunc('week', started_at::TIMESTAMP)::DATE AS week_start, count(*) AS n, count_if(status = 'failed') AS failed,
             count_if(status IN ('failed', 'success')) AS ended FROM workflow_runs GROUP BY 1)
SELECT week_start, coalesce(orders, 0) AS orders, coalesce(completed, 0) AS completed, coalesce(delayed, 0) AS delayed,
       coalesce(completed / nullif(orders, 0), 0.0) AS on_time_rate, coalesce(bottlenecks, 0) AS bottlenecks,
       coalesce(bottlenecks, 0) - lag(coalesce(bottlenecks, 0)) OVER (ORDER BY week_start) AS bottleneck_change, dwell_hours,
       coalesce(r.n, 0) AS recommendations, coalesce(done / nullif(r.n, 0), 0.0) AS action_rate, coalesce(x.n, 0) AS runs,
       coalesce(failed / nullif(ended, 0), 0.0) AS failure_rate
FROM w LEFT JOIN o USING (week_start) LEFT JOIN b USING (week_start) LEFT JOIN h USING (week_start) LEFT JOIN r USING (week_start)
LEFT JOIN x USING (week_start)
"""
