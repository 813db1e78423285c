"""Table access: named Parquet tables, declared schemas, de-duplication and parsing.

Every operator takes DataFrames; this module is the only place that knows how
tables are laid out on storage (one Parquet dataset per table under a folder).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions import constants as K
from ordersight.functions.columns import parse_iso
from ordersight.session import ensure_utc

# Natural key of each table whose identical repeated rows must count once.
# Rows sharing this key are exact copies, so de-duplicating on the key alone is
# exact and shuffles only the key instead of whole rows.
COPY_KEYS = {
    "order_history": ["order_id"],
    "status_changes": ["change_id"],
    "machine_utilization_logs": ["id"],
    "machine_events": ["event_id"],
    "service_logs": ["source", "line_no"],
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the session is pinned to UTC first."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Identical repeated rows once; uses the table's copy key when known."""
    key = COPY_KEYS.get(name or "")
    return df.dropDuplicates(key) if key else df.dropDuplicates()


def distinct_whole_rows(df: DataFrame, name: str) -> DataFrame:
    """As ``distinct_rows``, for wide rows that are needed whole: they are dealt out by key once and kept as one value."""
    key = COPY_KEYS[name]
    row = F.first(F.struct(*[c for c in df.columns if c not in key])).alias("_row")
    return df.repartition(*key).groupBy(*key).agg(row).select(*key, "_row.*")


class Tables:
    """Lazy accessor for the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        ensure_utc(spark)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def once(self, name: str) -> DataFrame:
        """The table with identical repeats counted once."""
        return distinct_rows(self.raw(name), name)

    def history(self) -> DataFrame:
        """Order history, repeats once, with parsed timestamp columns added."""
        return parse_history(self.once("order_history"))


def parse_history(df: DataFrame) -> DataFrame:
    """Add ``*_ts`` timestamp columns parsed from the ISO text columns."""
    out = df
    for c in ("planned_start", "actual_end", "planned_end", "release_time"):
        if c in df.columns:
            out = out.withColumn(f"{c}_ts", parse_iso(c))
    return out


def dated_history(df: DataFrame) -> DataFrame:
    """History rows whose planned_start parses (the input of time-ordered jobs)."""
    if "planned_start_ts" not in df.columns:
        df = parse_history(df)
    return df.filter(F.col("planned_start_ts").isNotNull())


def history_schema() -> T.StructType:
    """Declared schema of the exported order history (55 columns)."""
    fields = []
    for name in K.STORED_FEATURES:
        dtype = T.LongType() if name in K.LONG_FEATURES else T.DoubleType()
        fields.append(T.StructField(name, dtype, True))
    fields += [
        T.StructField("is_delayed", T.LongType(), True),
        T.StructField("delay_minutes", T.LongType(), True),
        T.StructField("delay_category", T.StringType(), True),
        T.StructField("delay_root_cause", T.StringType(), True),
    ]
    for name in ("order_id", "po_number", "product_id", "machine_id", "operator_id",
                 "priority", "shift_type", "planned_start", "actual_end", "planned_end",
                 "release_time"):
        fields.append(T.StructField(name, T.StringType(), True))
    fields += [
        T.StructField("setup_ratio", T.DoubleType(), True),
        T.StructField("first_pass_pass", T.BooleanType(), True),
        T.StructField("had_breakdown", T.BooleanType(), True),
    ]
    return T.StructType(fields)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported order-history CSV with a header and the declared schema."""
    ensure_utc(spark)
    return (spark.read.schema(history_schema())
            .option("header", True).option("mode", "PERMISSIVE")
            .option("emptyValue", "").csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new snapshot folder (never a path the same plan reads)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
