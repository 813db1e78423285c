"""Jobs profiling the order history: distributions, correlations, drift of cold-start values."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators import history_windows as W
from ordersight.operators import profiling as D
from ordersight.operators.ordering import exact_percentiles
from ordersight.session import run_folder
from ordersight.sources.tables import Tables, dated_history


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).history()


def describe_features(spark, tables_dir):
    return D.describe_features(_history(spark, tables_dir))


def approx_describe_features(spark, tables_dir):
    return D.describe_features(_history(spark, tables_dir), approximate=True)


def validate_dataset(spark, tables_dir):
    return D.validate_dataset(Tables(spark, tables_dir).raw("order_history"))


def missing_values(spark, tables_dir):
    return D.missing_values(Tables(spark, tables_dir).raw("order_history"))


def value_distribution(spark, tables_dir):
    return D.value_distribution(_history(spark, tables_dir))


def delay_quantiles(spark, tables_dir):
    return D.delay_quantiles(_history(spark, tables_dir))


def approx_delay_quantiles(spark, tables_dir):
    return D.approx_delay_quantiles(_history(spark, tables_dir))


def delay_histogram(spark, tables_dir):
    return D.delay_histogram(_history(spark, tables_dir))


def density_by_class(spark, tables_dir):
    return D.density_by_class(_history(spark, tables_dir))


def split_audit(spark, tables_dir):
    t = Tables(spark, tables_dir)
    split = W.temporal_split(dated_history(t.history()))
    return D.split_audit(split, t.raw("order_history"))


def rate_by_quantile(spark, tables_dir):
    return D.rate_by_quantile(_history(spark, tables_dir))


def rate_by_segment(spark, tables_dir):
    return D.rate_by_segment(_history(spark, tables_dir))


def plausibility_checks(spark, tables_dir):
    return D.plausibility_checks(_history(spark, tables_dir))


def target_correlation(spark, tables_dir):
    return D.target_correlation(_history(spark, tables_dir))


def collinear_pairs(spark, tables_dir):
    return D.collinear_pairs(_history(spark, tables_dir))


def cold_start_timeline(spark, tables_dir):
    return D.cold_start_timeline(dated_history(_history(spark, tables_dir)))


def cold_start_exposure(spark, tables_dir):
    return D.cold_start_exposure(_history(spark, tables_dir))


def weekly_delay_trend(spark, tables_dir):
    return D.weekly_delay_trend(dated_history(_history(spark, tables_dir)))


def delay_rate_swing(spark, tables_dir):
    return D.delay_rate_swing(D.weekly_delay_trend(dated_history(_history(spark, tables_dir))))


def skewness_profile(spark, tables_dir):
    return D.skewness_profile(_history(spark, tables_dir))


def log_transform_check(spark, tables_dir):
    return D.log_transform_check(_history(spark, tables_dir))


def dataset_report_frame(history: DataFrame) -> DataFrame:
    """Metric-value rows: size, delay rate, minutes, cause shares, verdict and split sizes."""
    delayed = F.when(F.col("is_delayed") == 1, F.col("delay_minutes").cast("double"))
    base = history.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.avg("is_delayed").alias("delay_rate"),
        F.avg(delayed).alias("minutes_mean"),
        *[F.try_divide(F.count_if(F.col("delay_root_cause") == c), F.count(F.lit(1)))
          .alias(f"cause_share:{c}") for c in K.ROOT_CAUSES])
    verdict = D.plausibility_checks(history).filter(F.col("check") == "overall") \
        .select(F.col("passed").cast("double").alias("plausible"))
    sizes = W.temporal_split(dated_history(history)).groupBy().agg(
        *[F.count_if(F.col("split") == s).cast("double").alias(f"{s}_rows")
          for s in ("train", "validation", "test")])
    pct = exact_percentiles(history.select(delayed.alias("m")), [], "m", [0.5, 0.95]).agg(
        F.max(F.when(F.col("q") == 0.5, F.col("percentile"))).alias("minutes_median"),
        F.max(F.when(F.col("q") == 0.95, F.col("percentile"))).alias("minutes_p95"))
    wide = base.crossJoin(pct).crossJoin(verdict).crossJoin(sizes)
    metrics = [c for c in wide.columns]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("double").alias("value"))
        for m in metrics])).alias("r")).select("r.metric", "r.value")


def dataset_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history summary as rows; also written as one JSON document."""
    report = dataset_report_frame(_history(spark, tables_dir)).cache()
    out_dir = out_dir or run_folder(spark, "dataset_report")
    os.makedirs(out_dir, exist_ok=True) if "://" not in out_dir else None
    doc = {r["metric"]: r["value"] for r in report.collect()}
    path = os.path.join(out_dir, "report.json")
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)
    return report
