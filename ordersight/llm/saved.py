"""Intermediate tables in the shared folder, which cut a plan and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordersight.session import run_folder


def saved(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write the rows once to a new folder named for the job, and read them from there."""
    path = run_folder(rows.sparkSession, name)
    rows.write.option("compression", compression).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
