"""Tables that runs append to, where a repeated run or a replayed batch adds nothing."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import shared_root


def kept_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A lasting folder under the shared root for what belongs to one folder of tables."""
    owner = re.sub(r"\W+", "-", tables_dir.rstrip("/")).strip("-")
    return os.path.join(shared_root(spark), "kept", owner, name)


def append_new(rows: DataFrame, path: str, key: str, run: str) -> None:
    """Append the rows of one run whose ``key`` it hasn't stored yet; the table is made if need be.

    Each run has a partition of its own, so only that is searched however long the table grows.
    """
    stored = rows.withColumn("run", F.lit(run))
    stored.limit(0).write.mode("ignore").partitionBy("run").parquet(path)
    known = read_appended(stored, path).filter(F.col("run") == run).select(key)
    stored.join(known, key, "left_anti").write.mode("append").partitionBy("run").parquet(path)


def read_appended(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, which may still be empty, with the columns of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def derived_id(*parts: Column | str) -> Column:
    """An id in UUID form that the same parts always give."""
    digest = F.md5(F.concat_ws("|", *parts))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
