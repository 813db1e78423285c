"""Row-level projections: calendar, planning, label and encoding columns.

All are pure column expressions, so they fuse into one whole-stage-codegen
projection with whatever reads the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.functions.columns import (MICROS_PER_HOUR, hours_between, lookup, priority_buffer,
                                          severity, whole_minutes_late)


# ---------------------------------------------------------------- calendar

def clock_shift(hour: Column) -> Column:
    return (F.when((hour >= 6) & (hour < 14), "morning")
            .when((hour >= 14) & (hour < 22), "afternoon").otherwise("night"))


def shift_columns(ts: str = "planned_start_ts") -> list[Column]:
    """hour, weekday, clock_shift and hours_into_shift as column expressions."""
    hour = F.hour(ts).cast("long")
    start = lookup("shift_type", K.SHIFT_START)
    into = F.least(F.pmod(hour - start, F.lit(24)).cast("double"), F.lit(7.5))
    return [hour.alias("hour"), F.weekday(ts).cast("long").alias("weekday"),
            clock_shift(hour).alias("clock_shift"),
            F.when(start.isNull(), F.lit(None).cast("double")).otherwise(into)
            .alias("hours_into_shift")]


def shift_features(history: DataFrame, ts: str = "planned_start_ts") -> DataFrame:
    """Hour, weekday (Monday 0), clock shift and hours into the operator's shift (cap 7.5)."""
    return history.select("order_id", *shift_columns(ts))


def weekdays_to_month_end(d: Column) -> Column:
    """Weekdays from d to the last day of its month, both inclusive."""
    return F.size(F.filter(F.sequence(d, F.last_day(d)), lambda x: F.weekday(x) < 5))


def period_end_columns(ts: str = "planned_start_ts") -> list[Column]:
    """is_month_end and is_quarter_end as column expressions."""
    d = F.to_date(ts)
    month_end = (weekdays_to_month_end(d) <= 4)
    return [month_end.cast("long").alias("is_month_end"),
            (month_end & (F.month(d) % 3 == 0)).cast("long").alias("is_quarter_end")]


def period_end_flags(history: DataFrame, ts: str = "planned_start_ts") -> DataFrame:
    """Month end: at most 4 weekdays left in the month; quarter end: also month 3, 6, 9, 12."""
    return history.select("order_id", *period_end_columns(ts))


def nth_weekday_after(d: Column, n: int) -> Column:
    """The nth weekday strictly after date d (n = 0 gives d), in closed form."""
    if n == 0:
        return d
    w = F.weekday(d)
    base = F.when(w >= 5, F.date_sub(d, w - 4)).otherwise(d)
    wb = F.least(w, F.lit(4))
    weeks, rest = n // 5, n % 5
    shifted = F.date_add(base, 7 * weeks)
    if rest == 0:
        return shifted
    return F.date_add(shifted, F.when(wb + rest <= 4, F.lit(rest)).otherwise(F.lit(rest + 2)))


def off_weekend(ts: Column) -> Column:
    """A time on Saturday or Sunday moves to the following Monday 06:00."""
    w = F.weekday(ts)
    monday = F.date_add(F.to_date(ts), 7 - w)
    return F.when(w >= 5, F.to_timestamp(monday) + F.expr("INTERVAL 6 HOURS")).otherwise(ts)


def working_time_offsets(history: DataFrame, n: int = 5, ts: str = "planned_start_ts",
                         hours: str = "estimated_total_hours") -> DataFrame:
    end = F.timestamp_micros(F.unix_micros(ts) + F.floor(F.col(hours) * MICROS_PER_HOUR))
    return history.select("order_id", nth_weekday_after(F.to_date(ts), n).alias("due_date"),
                          off_weekend(end).alias("work_end"))


# ---------------------------------------------------------------- planning

def planning_features(orders: DataFrame) -> DataFrame:
    """Planned window from estimate and priority buffer, lead time and clipped tightness."""
    window = F.col("estimated_total_hours") * priority_buffer("priority")
    tight = F.try_divide(F.col("estimated_total_hours"), window)
    return orders.select(
        "id", window.alias("window_hours"),
        hours_between("planned_end", "created_at").alias("lead_time_hours"),
        F.when(window == 0, F.lit(None).cast("double"))
        .otherwise(F.least(F.greatest(tight, F.lit(0.18)), F.lit(1.02))).alias("tightness"))


# ---------------------------------------------------------------- encodings and labels

def _strict_code(c: str, mapping: dict) -> Column:
    code = lookup(c, mapping)
    return (F.when(F.col(c).isNull(), F.lit(None))
            .when(code.isNull(), F.raise_error(F.concat(F.lit(f"unknown {c} label: "), F.col(c))))
            .otherwise(code)).cast("long")


def encode_categories(history: DataFrame) -> DataFrame:
    """Fixed integer codes; a label outside the known classes fails the job."""
    return history.select(
        "order_id",
        _strict_code("priority", K.PRIORITY_CODES).alias("priority_code"),
        _strict_code("shift_type", K.SHIFT_CODES).alias("shift_code"),
        _strict_code("delay_category", K.SEVERITY_CODES).alias("severity_code"),
        _strict_code("delay_root_cause", K.CAUSE_CODES).alias("cause_code"))


def delay_label_columns(planned: str = "planned_end_ts",
                        actual: str = "actual_end_ts") -> list[Column]:
    """is_delayed, delay_minutes and delay_category for rows with both end times."""
    minutes = whole_minutes_late(actual, planned)
    return [(F.col(actual) > F.col(planned)).cast("long").alias("is_delayed"),
            minutes.alias("delay_minutes"), severity(minutes).alias("delay_category")]


def delay_labels(history: DataFrame, planned: str = "planned_end_ts",
                 actual: str = "actual_end_ts") -> DataFrame:
    """Delay flag, whole minutes late and severity; unparseable end times are dropped."""
    rows = history.filter(F.col(planned).isNotNull() & F.col(actual).isNotNull())
    return rows.select("order_id", *delay_label_columns(planned, actual))


CAUSE_FLAG_ORDER = ["material_unavailability", "machine_breakdown", "planning_schedule_conflict",
                    "setup_overrun", "quality_failure_rework"]


def cause_flags() -> Column:
    """Raised cause flags, in fixed order."""
    conds = [
        F.col("material_availability_at_release") == 0,
        F.col("had_breakdown"),
        (F.col("work_center_queue_depth_at_release") > 0)
        & (F.col("machine_utilization_at_release") > 0.70),
        F.col("setup_ratio") > 1.70,
        ~F.col("first_pass_pass"),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in zip(conds, CAUSE_FLAG_ORDER)]))


def root_cause_column(flags: Column) -> Column:
    """The single flagged cause, ``multiple_causes``, or ``none`` for on-time or unflagged rows."""
    n = F.size(flags)
    return (F.when((F.col("is_delayed") == 0) | (n == 0), "none")
            .when(n == 1, flags[0]).otherwise("multiple_causes"))


def root_cause_labels(history: DataFrame) -> DataFrame:
    flags = cause_flags()
    rows = history.select("order_id", "is_delayed", flags.cast("array<string>").alias("flags"))
    return rows.select("order_id", "flags", root_cause_column(F.col("flags")).alias("root_cause"))


def consolidate_cause(c: Column) -> Column:
    return F.when(c.isin("machine_breakdown", "quality_failure_rework"),
                  F.lit("equipment_process_failure")).otherwise(c)


def consolidate_classes(history: DataFrame) -> DataFrame:
    return history.select("order_id", consolidate_cause(F.col("delay_root_cause"))
                          .alias("root_cause6"))


def task_frames(history: DataFrame) -> DataFrame:
    """Per-task label frames: flag and severity on all rows, minutes and cause on delayed rows."""
    nul_d, nul_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    delayed = history.filter(F.col("is_delayed") == 1)
    parts = [
        history.select(F.lit("is_delayed").alias("task"), "order_id",
                       F.col("is_delayed").cast("double").alias("label_num"),
                       nul_s.alias("label_text")),
        history.select(F.lit("delay_category").alias("task"), "order_id",
                       nul_d.alias("label_num"), F.col("delay_category").alias("label_text")),
        delayed.select(F.lit("delay_minutes").alias("task"), "order_id",
                       F.log1p(F.col("delay_minutes").cast("double")).alias("label_num"),
                       nul_s.alias("label_text")),
        delayed.select(F.lit("delay_root_cause").alias("task"), "order_id",
                       nul_d.alias("label_num"), F.col("delay_root_cause").alias("label_text")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def serving_month_end(d: Column) -> Column:
    """The serving rule for month end: day of month 28 or later."""
    return (F.dayofmonth(d) >= 28).cast("long")


# ---------------------------------------------------------------- reference SQL

_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$'"
PARSED_CTE = f"""
H AS (SELECT *,
        CASE WHEN regexp_matches(planned_start, {_ISO}) THEN try_cast(planned_start AS TIMESTAMP) END AS ps,
        CASE WHEN regexp_matches(planned_end, {_ISO}) THEN try_cast(planned_end AS TIMESTAMP) END AS pe,
        CASE WHEN regexp_matches(actual_end, {_ISO}) THEN try_cast(actual_end AS TIMESTAMP) END AS ae
      FROM (SELECT DISTINCT * FROM order_history))
"""

SHIFT_FEATURES_SQL = f"""
WITH {PARSED_CTE}
SELECT order_id, hour(ps) AS hour, isodow(ps) - 1 AS weekday,
       CASE WHEN hour(ps) >= 6 AND hour(ps) < 14 THEN 'morning'
            WHEN hour(ps) >= 14 AND hour(ps) < 22 THEN 'afternoon' ELSE 'night' END AS clock_shift,
       CASE shift_type WHEN 'morning' THEN least(CAST(((hour(ps) - 6) % 24 + 24) % 24 AS DOUBLE), 7.5)
                       WHEN 'afternoon' THEN least(CAST(((hour(ps) - 14) % 24 + 24) % 24 AS DOUBLE), 7.5)
                       WHEN 'night' THEN least(CAST(((hour(ps) - 22) % 24 + 24) % 24 AS DOUBLE), 7.5)
       END AS hours_into_shift
FROM H WHERE ps IS NOT NULL
"""

PERIOD_END_FLAGS_SQL = f"""
WITH {PARSED_CTE},
D AS (SELECT order_id, CAST(ps AS DATE) AS d FROM H WHERE ps IS NOT NULL),
W AS (SELECT order_id, d, (SELECT count(*) FROM range(d, last_day(d) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
                           WHERE isodow(x) <= 5) AS left_days FROM D)
SELECT order_id, CASE WHEN left_days <= 4 THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN left_days <= 4 AND month(d) IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS is_quarter_end
FROM W
"""

DELAY_LABELS_SQL = f"""
WITH {PARSED_CTE},
M AS (SELECT order_id, ae > pe AS late,
             CASE WHEN epoch_us(ae) - epoch_us(pe) > 0
                  THEN CAST(floor((epoch_us(ae) - epoch_us(pe)) / 60000000) AS BIGINT) ELSE 0 END AS m
      FROM H WHERE pe IS NOT NULL AND ae IS NOT NULL)
SELECT order_id, CAST(late AS BIGINT) AS is_delayed, m AS delay_minutes,
       CASE WHEN m <= 0 THEN 'on_time' WHEN m <= 60 THEN 'minor_delay' WHEN m <= 480 THEN 'moderate_delay'
            WHEN m <= 1440 THEN 'major_delay' ELSE 'critical_delay' END AS delay_category
FROM M
"""

ROOT_CAUSE_LABELS_SQL = """
WITH H AS (SELECT DISTINCT * FROM order_history),
F AS (SELECT order_id, is_delayed,
             list_filter([CASE WHEN material_availability_at_release = 0 THEN 'material_unavailability' END,
                          CASE WHEN had_breakdown THEN 'machine_breakdown' END,
                          CASE WHEN work_center_queue_depth_at_release > 0
                                    AND machine_utilization_at_release > 0.70
                               THEN 'planning_schedule_conflict' END,
                          CASE WHEN setup_ratio > 1.70 THEN 'setup_overrun' END,
                          CASE WHEN NOT first_pass_pass THEN 'quality_failure_rework' END],
                         lambda x: x IS NOT NULL) AS flags
      FROM H)
SELECT order_id, flags,
       CASE WHEN is_delayed = 0 OR len(flags) = 0 THEN 'none' WHEN len(flags) = 1 THEN flags[1]
            ELSE 'multiple_causes' END AS root_cause
FROM F
"""

CONSOLIDATE_CLASSES_SQL = """
SELECT order_id, CASE WHEN delay_root_cause IN ('machine_breakdown', 'quality_failure_rework')
                      THEN 'equipment_process_failure' ELSE delay_root_cause END AS root_cause6
FROM (SELECT DISTINCT * FROM order_history)
"""

ENCODE_CATEGORIES_SQL = """
SELECT order_id,
       CASE priority WHEN 'low' THEN 0 WHEN 'normal' THEN 1 WHEN 'high' THEN 2 WHEN 'critical' THEN 3 END
         AS priority_code,
       CASE shift_type WHEN 'morning' THEN 0 WHEN 'afternoon' THEN 1 WHEN 'night' THEN 2 END AS shift_code,
       CASE delay_category WHEN 'on_time' THEN 0 WHEN 'minor_delay' THEN 1 WHEN 'moderate_delay' THEN 2
                           WHEN 'major_delay' THEN 3 WHEN 'critical_delay' THEN 4 END AS severity_code,
       CASE delay_root_cause WHEN 'machine_breakdown' THEN 0 WHEN 'material_unavailability' THEN 1
                             WHEN 'multiple_causes' THEN 2 WHEN 'none' THEN 3
                             WHEN 'planning_schedule_conflict' THEN 4 WHEN 'quality_failure_rework' THEN 5
                             WHEN 'setup_overrun' THEN 6 END AS cause_code
FROM (SELECT DISTINCT * FROM order_history)
"""

PLANNING_FEATURES_SQL = """
WITH b AS (SELECT *, estimated_total_hours * CASE priority WHEN 'critical' THEN 1.15 WHEN 'high' THEN 1.5
                                              WHEN 'normal' THEN 1.8 WHEN 'low' THEN 2.5 ELSE 1.8 END AS w
           FROM production_orders)
SELECT id, w AS window_hours, (epoch_us(planned_end) - epoch_us(created_at)) / 3600000000.0 AS lead_time_hours,
       CASE WHEN w = 0 THEN NULL ELSE least(greatest(estimated_total_hours / w, 0.18), 1.02) END AS tightness
FROM b
"""

TASK_FRAMES_SQL = """
WITH H AS (SELECT DISTINCT * FROM order_history)
SELECT 'is_delayed' AS task, order_id, CAST(is_delayed AS DOUBLE) AS label_num, NULL::VARCHAR AS label_text FROM H
UNION ALL SELECT 'delay_category', order_id, NULL::DOUBLE, delay_category FROM H
UNION ALL SELECT 'delay_minutes', order_id, ln(1 + delay_minutes), NULL::VARCHAR FROM H WHERE is_delayed = 1
UNION ALL SELECT 'delay_root_cause', order_id, NULL::DOUBLE, delay_root_cause FROM H WHERE is_delayed = 1
"""

WORKING_TIME_OFFSETS_SQL = f"""
WITH {PARSED_CTE},
d AS (SELECT order_id, ps, CAST(ps AS DATE) AS day,
             make_timestamp(epoch_us(ps) + CAST(floor(estimated_total_hours * 3600000000) AS BIGINT)) AS e
      FROM H WHERE ps IS NOT NULL),
w AS (SELECT order_id, day, e, (SELECT x FROM (SELECT x, row_number() OVER (ORDER BY x) AS k
                                              FROM range(day + INTERVAL 1 DAY, day + INTERVAL 15 DAY,
                                                         INTERVAL 1 DAY) t(x)
                                              WHERE isodow(x) <= 5) WHERE k = 5) AS due
      FROM d)
SELECT order_id, CAST(due AS DATE) AS due_date,
       CASE WHEN isodow(e) >= 6 THEN CAST(CAST(e AS DATE) + CAST(8 - isodow(e) AS INTEGER) AS TIMESTAMP) + INTERVAL 6 HOUR
            ELSE e END AS work_end
FROM w
"""
