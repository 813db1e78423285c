"""Versions of the saved models, found under a known path; the newest is in service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ordersight.sources.appends import kept_folder

SCHEMA = "number long, part string, path string"


@dataclass
class Release:
    version: str
    paths: dict[str, str]
    """Saved pipeline of each task, and ``background_means``."""


def _all(spark: SparkSession, tables_dir: str):
    path = kept_folder(spark, tables_dir, "model_releases")
    spark.createDataFrame([], SCHEMA).write.mode("ignore").parquet(path)
    return path, spark.read.schema(SCHEMA).parquet(path)


def in_service(spark: SparkSession, tables_dir: str) -> Release | None:
    """The newest release for these tables; None before the first."""
    _, releases = _all(spark, tables_dir)
    number = releases.agg(F.max("number")).first()[0]
    if number is None:
        return None
    parts = releases.filter(F.col("number") == number).collect()
    return Release(f"ordersight-{number}", {r["part"]: r["path"] for r in parts})


def release(spark: SparkSession, tables_dir: str, paths: dict[str, str]) -> None:
    """Put saved models into service, in one write, as the next version."""
    path, releases = _all(spark, tables_dir)
    number = (releases.agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, part, where) for part, where in paths.items()], SCHEMA) \
        .coalesce(1).write.mode("append").parquet(path)
