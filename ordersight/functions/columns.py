"""Column-expression helpers shared by the operators (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.functions import constants as K

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c) -> Column:
    """ISO text 'YYYY-MM-DDTHH:MM:SS[.ffffff]' to a UTC timestamp; anything else null."""
    c = col(c)
    return F.when(c.rlike(ISO_PATTERN), c.try_cast("timestamp"))


def micros(c) -> Column:
    return F.unix_micros(col(c))


def add_hours(ts, hours) -> Column:
    """ts + hours, truncated to the microsecond."""
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.floor(col(hours) * MICROS_PER_HOUR))


def hours_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def whole_minutes_late(actual_end, planned_end) -> Column:
    """Whole minutes of (actual - planned), truncated, floored at 0."""
    diff = micros(actual_end) - micros(planned_end)
    return F.when(diff > 0, F.floor(diff / F.lit(MICROS_PER_MINUTE))).otherwise(F.lit(0)).cast("long")


def severity(minutes) -> Column:
    """Five-level severity of whole minutes late; bounds are inclusive."""
    m = col(minutes)
    expr = F.when(m <= 0, F.lit("on_time"))
    for bound, name in K.SEVERITY_BOUNDS[1:]:
        expr = expr.when(m <= bound, F.lit(name))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("critical_delay")))


def priority_buffer(priority) -> Column:
    p = col(priority)
    expr = None
    for name, value in K.PRIORITY_BUFFER.items():
        expr = (F.when(p == name, F.lit(value)) if expr is None
                else expr.when(p == name, F.lit(value)))
    return expr.otherwise(F.lit(K.DEFAULT_BUFFER))


def lookup(c, mapping: dict, default=None) -> Column:
    """Exact-match lookup of a literal dict."""
    c = col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, F.lit(value)) if expr is None else expr.when(c == key, F.lit(value))
    return expr.otherwise(F.lit(default))


def confidence_tier(p) -> Column:
    p = col(p)
    return (F.when(p >= K.CONFIDENCE_HIGH, "high")
            .when(p >= K.CONFIDENCE_MEDIUM, "medium").otherwise("low"))


def is_nan_or_null(c) -> Column:
    c = col(c)
    return c.isNull() | F.isnan(c)


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI)."""
    return F.try_divide(col(num), col(den))


def zero_div(num, den) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(col(num), col(den)), F.lit(0.0))


def display_case(c) -> Column:
    """'in_progress' -> 'In Progress'."""
    return F.initcap(F.regexp_replace(col(c), "_", " "))


def day_start(d) -> Column:
    """UTC midnight timestamp of a date column or literal."""
    return F.to_timestamp(col(d))


def round_half_even(c, scale: int = 0) -> Column:
    return F.bround(col(c), scale)


def unique_uuid_pattern() -> str:
    return r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
