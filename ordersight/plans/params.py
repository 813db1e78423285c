"""Run parameters derived from the data (never from the wall clock).

Each helper runs one small aggregate and returns a scalar, so reports are
reproducible on a fixed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_day(orders: DataFrame):
    """The UTC date with the most planned starts (earliest on ties)."""
    row = (orders.groupBy(F.to_date("planned_start").alias("d")).count()
           .orderBy(F.col("count").desc(), F.col("d").asc()).first())
    return row["d"] if row else None


def latest_time(df: DataFrame, column: str):
    return df.agg(F.max(column)).first()[0]


def day_span(orders: DataFrame, column: str = "planned_start"):
    row = orders.agg(F.min(F.to_date(column)), F.max(F.to_date(column))).first()
    return row[0], row[1]


def midpoint_time(df: DataFrame, column: str):
    """Timestamp halfway between the earliest and latest value of a column."""
    return df.agg(F.timestamp_micros(F.floor(
        (F.min(F.unix_micros(column)) + F.max(F.unix_micros(column))) / 2))).first()[0]
