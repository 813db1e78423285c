"""Profiling and data-quality tables over the order history.

The inputs are unpivoted to (feature, value) rows once and aggregated per
feature, so one pass serves all 37 inputs. Exact percentiles first collapse
repeated values to (value, count) pairs and then pick ranks from cumulative
counts; the ``approx_*`` variants trade exactness for a single aggregate with
``percentile_approx``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators.ordering import exact_percentiles

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
Q_NAMES = ["p25", "p50", "p75", "p90", "p95", "p99"]
NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint", "decimal")


def long_features(history: DataFrame, features: list[str] | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """(extra..., feature, value double) rows, nulls kept."""
    features = features or K.STORED_FEATURES
    extra = extra or []
    cast = history.select(*extra, *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot(extra, features, "feature", "value")


def describe_features(history: DataFrame, approximate: bool = False,
                      accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, median and max per input; nulls ignored, but every input listed."""
    rows = long_features(history)
    lf = rows.filter(F.col("value").isNotNull())
    moments = rows.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    if approximate:
        med = lf.groupBy("feature").agg(
            F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
        out = moments.join(med, "feature", "left")
        return out.select("feature", "count", "mean", "std", "min", "max", "approx_median")
    med = exact_percentiles(lf, ["feature"], "value", [0.5]).select(
        "feature", F.col("percentile").alias("median"))
    return moments.join(med, "feature", "left").select("feature", "count", "mean", "std", "min",
                                               "median", "max")


def validate_dataset(history: DataFrame) -> DataFrame:
    """Eight structural and domain checks with offending counts."""
    cols = history.columns
    types = dict(history.dtypes)
    missing_f = [f for f in K.STORED_FEATURES if f not in cols]
    missing_t = [t for t in K.TARGETS if t not in cols]
    present = [c for c in K.STORED_FEATURES + K.TARGETS if c in cols]
    non_numeric = [f for f in K.STORED_FEATURES if f in cols
                   and not types[f].startswith(NUMERIC_TYPES)]
    both = set(K.STORED_FEATURES) & set(K.TARGETS)
    aggs = [F.sum(sum((F.col(c).isNull().cast("long") for c in present), F.lit(0)))
            .alias("no_nulls")]
    aggs.append(F.count_if(~F.coalesce(F.col("delay_category").isin(*K.SEVERITIES), F.lit(False)))
                .alias("category_domain") if "delay_category" in cols
                else F.lit(0).alias("category_domain"))
    aggs.append(F.count_if(~F.coalesce(F.col("delay_root_cause").isin(*K.ROOT_CAUSES),
                                       F.lit(False))).alias("cause_domain")
                if "delay_root_cause" in cols else F.lit(0).alias("cause_domain"))
    counts = history.agg(*aggs)
    fixed = [("column_count", abs(len(cols) - K.HISTORY_COLUMN_COUNT)),
             ("features_present", len(missing_f)), ("targets_present", len(missing_t)),
             ("numeric_types", len(non_numeric)), ("features_targets_disjoint", len(both))]
    rows = [F.struct(F.lit(n).alias("check"), F.lit(v).cast("long").alias("offending"))
            for n, v in fixed]
    rows += [F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("long")
                      .alias("offending")) for n in ("no_nulls", "category_domain", "cause_domain")]
    order = ["column_count", "features_present", "targets_present", "no_nulls", "numeric_types",
             "features_targets_disjoint", "category_domain", "cause_domain"]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.check", "r.offending")
    return out.select("check", (F.col("offending") == 0).alias("passed"), "offending") \
        .orderBy(F.array_position(F.array(*[F.lit(o) for o in order]), F.col("check")))


def missing_values(history: DataFrame) -> DataFrame:
    """Null cells per column (NaN and '' are values) and overall completeness."""
    cols = history.columns
    agg = history.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    per = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("r"))
    per = per.select("r.column", F.col("r.nulls").cast("long").alias("nulls"), "_rows")
    total = per.groupBy().agg(F.sum("nulls").alias("nulls"), F.first("_rows").alias("_rows"))
    out = per.select("column", "nulls",
                     (1 - F.try_divide(F.col("nulls"), F.col("_rows"))).alias("completeness"))
    star = total.select(F.lit("*").alias("column"), F.col("nulls").cast("long").alias("nulls"),
                        (1 - F.try_divide(F.col("nulls"), F.col("_rows") * len(cols)))
                        .alias("completeness"))
    return out.unionByName(star)


DISTRIBUTION_CLASSES = {
    "is_delayed": ["0", "1"],
    "delay_category": K.SEVERITIES,
    "delay_root_cause": K.ROOT_CAUSES,
    "priority": K.PRIORITIES,
    "shift_type": K.SHIFTS,
}


def value_distribution(history: DataFrame) -> DataFrame:
    """Counts and shares per class, overall and among delayed rows; absent classes are 0."""
    spark = history.sparkSession
    cols = list(DISTRIBUTION_CLASSES)
    base = history.select(F.col("is_delayed").alias("_flag"),
                          *[F.col(c).cast("string").alias(c) for c in cols])
    scoped = base.select(F.explode(F.array(
        F.lit("all"), F.when(F.col("_flag") == 1, F.lit("delayed")))).alias("scope"), *cols) \
        .filter(F.col("scope").isNotNull())
    long = scoped.unpivot(["scope"], cols, "column", "value")
    counts = long.groupBy("scope", "column", "value").agg(F.count(F.lit(1)).alias("count"))
    sizes = scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("_n"))
    known = spark.createDataFrame(
        [(s, c, v) for s in ("all", "delayed") for c, vs in DISTRIBUTION_CLASSES.items()
         for v in vs], "scope string, column string, value string")
    keys = known.unionByName(counts.select("scope", "column", "value")).distinct()
    found = counts.select(F.col("scope").alias("_s"), F.col("column").alias("_c"),
                          F.col("value").alias("_v"), F.col("count").alias("_count"))
    cond = ((F.col("scope") == F.col("_s")) & (F.col("column") == F.col("_c"))
            & F.col("value").eqNullSafe(F.col("_v")))
    joined = keys.join(found, cond, "left").select(
        "scope", "column", "value", F.coalesce("_count", F.lit(0)).cast("long").alias("count"))
    return joined.join(sizes, "scope", "left").select(
        "scope", "column", "value", "count",
        F.coalesce(F.try_divide(F.col("count"), F.col("_n")), F.lit(0.0)).alias("share"))


def _delayed_minutes(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_delayed") == 1).select(
        F.col("delay_minutes").cast("double").alias("m"))


def delay_quantiles(history: DataFrame) -> DataFrame:
    """Count, mean, sample std, extremes and exact interpolated percentiles of minutes late."""
    rows = _delayed_minutes(history)
    moments = rows.agg(F.count(F.lit(1)).alias("count"), F.avg("m").alias("mean"),
                       F.stddev_samp("m").alias("std"), F.min("m").alias("min"),
                       F.max("m").alias("max"))
    pct = exact_percentiles(rows, [], "m", QUANTILES).agg(
        *[F.max(F.when(F.col("q") == q, F.col("percentile"))).alias(n)
          for q, n in zip(QUANTILES, Q_NAMES)])
    out = moments.crossJoin(F.broadcast(pct))
    return out.select("count", "mean", "std", "min", "max", *Q_NAMES)


def approx_delay_quantiles(history: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Percentiles of minutes late within a relative rank error (values present in the data)."""
    accuracy = int(round(1.0 / rank_error)) * 10
    rows = _delayed_minutes(history)
    out = rows.agg(F.count(F.lit(1)).alias("count"),
                   F.percentile_approx("m", QUANTILES, accuracy).alias("q"))
    return out.select("count", *[F.col("q")[i].cast("double").alias(n)
                                 for i, n in enumerate(Q_NAMES)])


def delay_histogram(history: DataFrame) -> DataFrame:
    """Equal-width histograms of minutes late (60 raw bins, 50 log bins) with cumulative share."""
    rows = _delayed_minutes(history)
    kinds = rows.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("kind"), F.col("m").alias("x"), F.lit(60).alias("B")),
        F.struct(F.lit("log").alias("kind"), F.log1p("m").alias("x"), F.lit(50).alias("B"))))
        .alias("r")).select("r.*")
    stats = kinds.groupBy("kind").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                      F.first("B").alias("B"), F.count(F.lit(1)).alias("total"))
    w = (F.col("hi") - F.col("lo")) / F.col("B")
    binned = kinds.drop("B").join(F.broadcast(stats), "kind").withColumn(
        "bin", F.when(w == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / w) + 1, F.col("B"))).cast("long"))
    counts = binned.groupBy("kind", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = stats.select("kind", "lo", "hi", "B", "total",
                         F.explode(F.sequence(F.lit(1), F.col("B"))).alias("bin")) \
        .withColumn("bin", F.col("bin").cast("long"))
    out = spine.join(counts, ["kind", "bin"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long"))
    cum = Window.partitionBy("kind").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("kind", "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                      (F.col("lo") + F.col("bin") * w).alias("upper"), "count",
                      (F.sum("count").over(cum) / F.col("total")).alias("cumulative_share"))


def density_by_class(history: DataFrame, grid_points: int = 100) -> DataFrame:
    """Gaussian KDE per input and delay class on a common grid (Scott-style bandwidth).

    Rows collapse to (feature, class, value, count) before meeting the grid,
    which has a fixed size (inputs x grid points) and is broadcast.
    """
    lf = long_features(history, extra=["is_delayed"]).filter(F.col("value").isNotNull())
    overall = lf.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.count_distinct("value").alias("_d"))
    grid = overall.filter(F.col("_d") >= 2).select(
        "feature", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)))
        .alias("grid_index")).select(
        "feature", F.col("grid_index").cast("long").alias("grid_index"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("grid_index") / (grid_points - 1))
        .alias("x"))
    per_class = lf.groupBy("feature", "is_delayed").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    per_class = per_class.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    values = lf.groupBy("feature", "is_delayed", "value").agg(F.count(F.lit(1)).alias("c")) \
        .join(per_class, ["feature", "is_delayed"])
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * z * z) / F.sqrt(F.lit(2 * 3.141592653589793))
    dens = values.join(F.broadcast(grid), "feature").groupBy(
        "feature", "is_delayed", "grid_index", "x", "n", "h").agg(F.sum(kernel).alias("_k"))
    return dens.select("feature", F.col("is_delayed").cast("long").alias("is_delayed"),
                       "grid_index", "x", (F.col("_k") / (F.col("n") * F.col("h")))
                       .alias("density"))


def split_audit(split: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Rows, share, time range and delay rate per split; overlaps and repeated raw ids."""
    per = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("planned_start_ts").alias("first_start"),
        F.max("planned_start_ts").alias("last_start"), F.avg("is_delayed").alias("delay_rate"))
    repeated = raw_history.groupBy("order_id").count().filter(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    order = F.array_position(F.array(F.lit("train"), F.lit("validation"), F.lit("test")),
                             F.col("split"))
    w = Window.orderBy(order)
    return per.crossJoin(F.broadcast(repeated)).select(
        "split", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
        "first_start", "last_start", "delay_rate",
        F.coalesce(F.col("first_start") < F.lag("last_start").over(w), F.lit(False))
        .alias("overlaps_previous"), F.col("repeated_ids").cast("long").alias("repeated_ids"))


def rate_by_quantile(history: DataFrame, column: str = "schedule_tightness_ratio") -> DataFrame:
    """Delay rate per quartile of a column with right-closed value edges."""
    rows = history.filter(F.col(column).isNotNull()).select(
        F.col(column).cast("double").alias("x"), "is_delayed")
    qs = (0.0, 0.25, 0.5, 0.75, 1.0)
    edges = exact_percentiles(rows, [], "x", list(qs)).agg(
        F.array(*[F.max(F.when(F.col("q") == q, F.col("percentile"))) for q in qs]).alias("e"))
    distinct_edges = F.size(F.array_distinct("e")) == 5
    checked = edges.select(F.when(distinct_edges, F.col("e")).otherwise(
        F.raise_error(F.lit("quartile edges are not distinct")).cast("array<double>")).alias("e"))
    q = (F.when(F.col("x") <= F.col("e")[1], 1).when(F.col("x") <= F.col("e")[2], 2)
         .when(F.col("x") <= F.col("e")[3], 3).otherwise(4))
    per = rows.crossJoin(F.broadcast(checked)).groupBy(q.alias("quartile")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("is_delayed").alias("delay_rate"))
    spine = checked.select(F.explode(F.array(*[F.struct(
        F.lit(i).alias("quartile"), F.col("e")[i - 1].alias("lower"), F.col("e")[i].alias("upper"))
        for i in range(1, 5)])).alias("s")).select("s.*")
    out = spine.join(per, "quartile", "left").select(
        F.col("quartile").cast("long").alias("quartile"), "lower", "upper",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "delay_rate")
    rates = out.agg(F.array_sort(F.collect_list(F.struct("quartile", "delay_rate"))).alias("_r"))
    rises = F.aggregate(F.sequence(F.lit(1), F.lit(3)), F.lit(True), lambda acc, i: acc & F.coalesce(
        F.col("_r")[i]["delay_rate"] > F.col("_r")[i - 1]["delay_rate"], F.lit(False)))
    return out.crossJoin(F.broadcast(rates.select(
        (F.when(F.size("_r") == 4, rises).otherwise(F.lit(False))).alias("rises"))))


def utilization_band(c: Column) -> Column:
    return (F.when((c > 0) & (c <= 0.5), "0-0.5").when((c > 0.5) & (c <= 0.70), "0.5-0.7")
            .when((c > 0.70) & (c <= 0.85), "0.7-0.85").when((c > 0.85) & (c <= 1.01), "0.85-1.01"))


def rate_by_segment(history: DataFrame) -> DataFrame:
    u = F.col("machine_utilization_at_release")
    seg = history.select("is_delayed", F.explode(F.array(
        F.struct(F.lit("material").alias("segment"),
                 F.col("material_availability_at_release").cast("string").alias("value"),
                 F.lit(True).alias("keep")),
        F.struct(F.lit("priority").alias("segment"), F.col("priority").alias("value"),
                 F.lit(True).alias("keep")),
        F.struct(F.lit("utilization_band").alias("segment"), utilization_band(u).alias("value"),
                 (u.isNull() | utilization_band(u).isNotNull()).alias("keep")))).alias("s"))
    return seg.filter("s.keep").groupBy("s.segment", "s.value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("is_delayed").alias("delay_rate"))


def _rate_diff(cond_a: Column, cond_b: Column) -> Column:
    return F.avg(F.when(cond_a, F.col("is_delayed"))) - F.avg(F.when(cond_b, F.col("is_delayed")))


def plausibility_checks(history: DataFrame) -> DataFrame:
    """Delay rate in range; higher with load and short material; seniors not worse; no gaps."""
    util = F.col("machine_utilization_at_release")
    mat = F.col("material_availability_at_release")
    tier = F.col("operator_skill_tier_encoded")
    nulls = sum((F.col(f).isNull().cast("long") for f in K.STORED_FEATURES), F.lit(0))
    v = history.agg(
        F.avg("is_delayed").alias("delay_rate"),
        _rate_diff(util > 0.70, util <= 0.70).alias("high_utilization"),
        _rate_diff(mat == 0, mat == 1).alias("material_short"),
        _rate_diff(tier == 2, tier == 0).alias("skill"),
        F.sum(nulls).cast("double").alias("no_missing_features"))
    checks = [
        ("delay_rate", (F.col("delay_rate") >= 0.22) & (F.col("delay_rate") <= 0.40)),
        ("high_utilization", F.col("high_utilization") > 0),
        ("material_short", F.col("material_short") > 0),
        ("skill", F.col("skill") <= 0),
        ("no_missing_features", F.coalesce(F.col("no_missing_features"), F.lit(0.0)) == 0),
    ]
    passed = [F.coalesce(c, F.lit(False)) for _, c in checks]
    overall = passed[0]
    for p in passed[1:]:
        overall = overall & p
    rows = [F.struct(F.lit(n).alias("check"), F.col(n).cast("double").alias("value"),
                     p.alias("passed")) for (n, _), p in zip(checks, passed)]
    rows.append(F.struct(F.lit("overall").alias("check"), F.lit(None).cast("double").alias("value"),
                         overall.alias("passed")))
    return v.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict:
    """Pairwise-complete first and second moments of numeric columns.

    Each task sums, over its Arrow batches with NumPy, four k x k matrices
    restricted to the rows where both columns of a pair are present: the
    count, the sum of the first column, the sum of its square and the cross
    product. Spark adds the task partials element by element, so only 4 k^2
    numbers reach the driver however many rows or missing-value patterns
    there are. Columns are shifted by their means first to keep the sums well
    conditioned.
    """
    k = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]) \
        .first()
    shift = np.array([0.0 if means[i] is None else float(means[i]) for i in range(k)])
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])

    def partial(batches):
        acc = np.zeros((4, k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - shift
            present = (~np.isnan(x)).astype(float)
            x0 = np.where(present > 0, x, 0.0)
            acc[0] += present.T @ present
            acc[1] += x0.T @ present
            acc[2] += (x0 * x0).T @ present
            acc[3] += x0.T @ x0
        yield pd.DataFrame({"v": [acc.ravel().tolist()]})

    parts = data.mapInPandas(partial, "v array<double>")
    summed = parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    flat = np.zeros(4 * k * k)
    for r in summed.collect():
        flat[r["i"]] = r["x"]
    n, s1, s2, c = flat.reshape(4, k, k)
    return {"k": k, "n": n, "sum": s1, "square": s2, "cross": c}


def _pair_r(moments: dict, i: int, j: int):
    n = moments["n"][i, j]
    if n == 0:
        return None
    si, sj = moments["sum"][i, j], moments["sum"][j, i]
    cii, cjj = moments["square"][i, j], moments["square"][j, i]
    cij = moments["cross"][i, j]
    cov = cij / n - (si / n) * (sj / n)
    vi = cii / n - (si / n) ** 2
    vj = cjj / n - (sj / n) ** 2
    if vi <= 1e-12 * max(cii / n, 1e-300) or vj <= 1e-12 * max(cjj / n, 1e-300):
        return None
    return float(cov / math.sqrt(vi * vj))


def target_correlation(history: DataFrame, top: int = 15, weak: float = 0.10) -> DataFrame:
    """Pearson r of each input with the delay flag (null for a constant input)."""
    feats = K.STORED_FEATURES
    moments = pairwise_moments(history, feats + ["is_delayed"])
    rows = [(f, _pair_r(moments, i, len(feats))) for i, f in enumerate(feats)]
    r = history.sparkSession.createDataFrame(rows, "feature string, r double")
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))
    return r.select("feature", "r", F.row_number().over(w).cast("long").alias("rank")).select(
        "feature", "r", "rank", ((F.col("rank") <= top) & F.col("r").isNotNull()).alias("top15"),
        (F.col("r").isNotNull() & (F.abs("r") < weak)).alias("weak"))


def collinear_pairs(history: DataFrame, threshold: float = 0.80, high: float = 0.90) -> DataFrame:
    """Input pairs with |r| >= threshold over rows where both are present."""
    feats = K.STORED_FEATURES
    moments = pairwise_moments(history, feats)
    rows = []
    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            r = _pair_r(moments, i, j)
            if r is not None and abs(r) >= threshold:
                rows.append((feats[i], feats[j], r, "high" if abs(r) >= high else "moderate"))
    return history.sparkSession.createDataFrame(
        rows, "feature_a string, feature_b string, r double, risk string")


def cold_start_timeline(dated: DataFrame, days: int = 10) -> DataFrame:
    """Median of each history-window feature per fixed-length bin from the first order."""
    t0 = dated.agg(F.min(F.unix_micros("planned_start_ts")).alias("_t0"))
    binned = dated.crossJoin(F.broadcast(t0)).withColumn(
        "bin", F.floor((F.unix_micros("planned_start_ts") - F.col("_t0"))
                       / F.lit(days * 86400 * 1_000_000)).cast("long"))
    lf = long_features(binned, K.RATE_FEATURES, extra=["bin"])
    med = exact_percentiles(lf, ["bin", "feature"], "value", [0.5]).select(
        "bin", "feature", F.col("percentile").alias("median"), F.col("n").alias("values"))
    keys = lf.select("bin", "feature").distinct()
    return keys.join(med, ["bin", "feature"], "left").select(
        "bin", "feature", "median", F.coalesce("values", F.lit(0)).cast("long").alias("values"))


def cold_start_exposure(history: DataFrame, tolerance: float = 0.001) -> DataFrame:
    rows = [F.struct(F.lit(f).alias("feature"),
                     F.count_if(F.abs(F.col(f) - F.lit(K.HISTORY_SEEDS[f])) < tolerance)
                     .alias("at_seed"), F.avg(f).alias("mean"))
            for f in K.RATE_FEATURES]
    agg = history.agg(F.count(F.lit(1)).alias("_n"), *[r.alias(f"r{i}") for i, r in enumerate(rows)])
    out = agg.select("_n", F.explode(F.array(*[F.col(f"r{i}") for i in range(len(rows))]))
                     .alias("r"))
    return out.select("r.feature", F.col("r.at_seed").cast("long").alias("at_seed"),
                      F.try_divide(F.col("r.at_seed"), F.col("_n")).alias("share"), "r.mean")


def weekly_delay_trend(dated: DataFrame, days: int = 7) -> DataFrame:
    """Delay rate per fixed block from the first order, with a centred 4-block mean."""
    t0 = dated.agg(F.min(F.unix_micros("planned_start_ts")).alias("_t0"))
    span = days * 86400 * 1_000_000
    blocks = dated.crossJoin(F.broadcast(t0)).withColumn(
        "block", F.floor((F.unix_micros("planned_start_ts") - F.col("_t0")) / F.lit(span))
        .cast("long")).groupBy("block", "_t0").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("is_delayed").alias("delay_rate"))
    w = Window.orderBy("block").rowsBetween(-2, 1)
    return blocks.select(
        "block", F.timestamp_micros(F.col("_t0") + F.col("block") * F.lit(span)).alias("block_start"),
        "rows", "delay_rate",
        F.when(F.count("delay_rate").over(w) >= 2, F.avg("delay_rate").over(w)).alias("centred_rate"))


def delay_rate_swing(trend: DataFrame, span: int = 13, min_periods: int = 5,
                     limit: float = 0.15) -> DataFrame:
    w = Window.orderBy("block").rowsBetween(-(span - 1), 0)
    swings = trend.select("block", F.when(F.count("delay_rate").over(w) >= min_periods,
                                          F.max("delay_rate").over(w) - F.min("delay_rate").over(w))
                          .alias("swing"))
    agg = swings.agg(F.max("swing").alias("worst_swing"),
                     F.min_by("block", F.when(F.col("swing").isNotNull(), F.struct(
                         (-F.col("swing")).alias("k"), F.col("block")))).alias("worst_block"),
                     F.avg("swing").alias("mean_swing"), F.stddev_samp("swing").alias("std_swing"))
    return agg.select("worst_swing", F.col("worst_block").cast("long").alias("worst_block"),
                      "mean_swing", "std_swing",
                      F.when(F.col("worst_swing").isNull(), F.lit(None).cast("boolean"))
                      .otherwise(F.col("worst_swing") <= limit).alias("passed"))


def corrected_skewness(c: Column, n: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population skewness."""
    return F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2)


def skewness_profile(history: DataFrame, min_distinct: int = 3) -> DataFrame:
    lf = long_features(history).filter(F.col("value").isNotNull())
    agg = lf.groupBy("feature").agg(F.count_distinct("value").alias("distinct"),
                                    F.count("value").alias("_n"), F.skewness("value").alias("_g1"))
    sk = F.col("_g1") * F.sqrt(F.col("_n") * (F.col("_n") - 1)) / (F.col("_n") - 2)
    return agg.filter(F.col("distinct") > min_distinct).select(
        "feature", F.col("distinct").cast("long").alias("distinct"), sk.alias("skewness"),
        F.when(F.abs(sk) >= 1.5, "high").when(F.abs(sk) >= 1.0, "moderate").otherwise("none")
        .alias("flag"))


LOG_CHECK_FEATURES = ["planned_lead_time_hours", "release_lag_hours", "quantity",
                      "estimated_total_hours", "machine_unplanned_downtime_hours_30d",
                      "operator_experience_months"]


def log_transform_check(history: DataFrame) -> DataFrame:
    lf = long_features(history, LOG_CHECK_FEATURES).filter(F.col("value").isNotNull())
    after_v = F.when(F.col("value") > -1, F.log1p("value"))
    agg = lf.groupBy("feature").agg(
        F.count("value").alias("n1"), F.skewness("value").alias("g1"),
        F.count(after_v).alias("n2"), F.skewness(after_v).alias("g2"))

    def corr(g, n):
        return F.col(g) * F.sqrt(F.col(n) * (F.col(n) - 1)) / (F.col(n) - 2)

    out = agg.select("feature", corr("g1", "n1").alias("before"), corr("g2", "n2").alias("after"))
    return out.select("feature", "before", "after",
                      ((F.abs("after") < F.abs("before")) & (F.col("after") > -1.5))
                      .alias("passed"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements, generated from the feature list where they repeat per input.

HISTORY_ONCE = "(SELECT DISTINCT * FROM order_history)"


def _union_per_feature(template: str, features: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(f=f) for f in features)


DESCRIBE_FEATURES_SQL = _union_per_feature(
    "SELECT '{f}' AS feature, count({f}) AS count, avg({f}) AS mean, stddev_samp({f}) AS std, "
    "CAST(min({f}) AS DOUBLE) AS min, quantile_cont({f}, 0.5) AS median, "
    "CAST(max({f}) AS DOUBLE) AS max FROM " + HISTORY_ONCE, K.STORED_FEATURES)

DELAY_QUANTILES_SQL = f"""
SELECT count(*) AS count, avg(delay_minutes) AS mean, stddev_samp(delay_minutes) AS std,
       CAST(min(delay_minutes) AS DOUBLE) AS min, CAST(max(delay_minutes) AS DOUBLE) AS max,
       quantile_cont(delay_minutes, 0.25) AS p25, quantile_cont(delay_minutes, 0.5) AS p50,
       quantile_cont(delay_minutes, 0.75) AS p75, quantile_cont(delay_minutes, 0.9) AS p90,
       quantile_cont(delay_minutes, 0.95) AS p95, quantile_cont(delay_minutes, 0.99) AS p99
FROM {HISTORY_ONCE} WHERE is_delayed = 1
"""

RATE_BY_SEGMENT_SQL = f"""
WITH h AS {HISTORY_ONCE}
SELECT 'material' AS segment, CAST(material_availability_at_release AS VARCHAR) AS value,
       count(*) AS rows, avg(is_delayed) AS delay_rate FROM h GROUP BY 2
UNION ALL
SELECT 'priority', priority, count(*), avg(is_delayed) FROM h GROUP BY 2
UNION ALL
SELECT 'utilization_band', b, count(*), avg(is_delayed) FROM (
  SELECT is_delayed, machine_utilization_at_release AS u,
         CASE WHEN u > 0 AND u <= 0.5 THEN '0-0.5' WHEN u > 0.5 AND u <= 0.7 THEN '0.5-0.7'
              WHEN u > 0.7 AND u <= 0.85 THEN '0.7-0.85' WHEN u > 0.85 AND u <= 1.01
              THEN '0.85-1.01' END AS b FROM h) WHERE u IS NULL OR b IS NOT NULL GROUP BY 2
"""

COLD_START_EXPOSURE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(*) FILTER (WHERE abs({f} - {K.HISTORY_SEEDS[f]}) < 0.001) "
    f"AS at_seed, count(*) FILTER (WHERE abs({f} - {K.HISTORY_SEEDS[f]}) < 0.001) / count(*) "
    f"AS share, avg({f}) AS mean FROM {HISTORY_ONCE}" for f in K.RATE_FEATURES)

SKEWNESS_PROFILE_SQL = "SELECT * FROM (" + _union_per_feature(
    "SELECT '{f}' AS feature, count(DISTINCT {f}) AS \"distinct\", skewness({f}) AS skewness, "
    "CASE WHEN abs(skewness({f})) >= 1.5 THEN 'high' WHEN abs(skewness({f})) >= 1.0 "
    "THEN 'moderate' ELSE 'none' END AS flag FROM " + HISTORY_ONCE,
    K.STORED_FEATURES) + ") WHERE \"distinct\" > 3"

TARGET_CORRELATION_SQL = "WITH c AS (" + _union_per_feature(
    "SELECT '{f}' AS feature, CASE WHEN stddev_pop({f}) = 0 OR "
    "stddev_pop(CASE WHEN {f} IS NOT NULL THEN is_delayed END) = 0 THEN NULL "
    "ELSE corr({f}, is_delayed) END AS r FROM " + HISTORY_ONCE, K.STORED_FEATURES) + """)
SELECT feature, r, rank, rank <= 15 AND r IS NOT NULL AS top15,
       r IS NOT NULL AND abs(r) < 0.1 AS weak
FROM (SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS rank FROM c)
"""

COLLINEAR_PAIRS_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr({a}, {b}) AS r FROM {HISTORY_ONCE}"
    for i, a in enumerate(K.STORED_FEATURES) for b in K.STORED_FEATURES[i + 1:]) + """)
SELECT feature_a, feature_b, r, CASE WHEN abs(r) >= 0.9 THEN 'high' ELSE 'moderate' END AS risk
FROM c WHERE isfinite(r) AND abs(r) >= 0.8
"""

VALUE_DISTRIBUTION_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_history),
s AS (SELECT 'all' AS scope, * FROM h UNION ALL SELECT 'delayed', * FROM h WHERE is_delayed = 1),
l AS (SELECT scope, 'is_delayed' AS "column", CAST(is_delayed AS VARCHAR) AS value FROM s
      UNION ALL SELECT scope, 'delay_category', delay_category FROM s
      UNION ALL SELECT scope, 'delay_root_cause', delay_root_cause FROM s
      UNION ALL SELECT scope, 'priority', priority FROM s
      UNION ALL SELECT scope, 'shift_type', shift_type FROM s),
known AS (SELECT sc AS scope, c AS "column", v AS value FROM (VALUES ('all'), ('delayed')) a(sc),
          (VALUES ('is_delayed', '0'), ('is_delayed', '1'),
                  ('delay_category', 'on_time'), ('delay_category', 'minor_delay'),
                  ('delay_category', 'moderate_delay'), ('delay_category', 'major_delay'),
                  ('delay_category', 'critical_delay'),
                  ('delay_root_cause', 'machine_breakdown'), ('delay_root_cause', 'material_unavailability'),
                  ('delay_root_cause', 'multiple_causes'), ('delay_root_cause', 'none'),
                  ('delay_root_cause', 'planning_schedule_conflict'),
                  ('delay_root_cause', 'quality_failure_rework'), ('delay_root_cause', 'setup_overrun'),
                  ('priority', 'low'), ('priority', 'normal'), ('priority', 'high'), ('priority', 'critical'),
                  ('shift_type', 'morning'), ('shift_type', 'afternoon'), ('shift_type', 'night')) b(c, v)),
c AS (SELECT scope, "column", value, count(*) AS cnt FROM l GROUP BY ALL),
keys AS (SELECT scope, "column", value FROM known UNION SELECT scope, "column", value FROM c),
n AS (SELECT scope, count(*) AS n FROM s GROUP BY scope)
SELECT k.scope, k."column", k.value, coalesce(c.cnt, 0) AS count,
       coalesce(coalesce(c.cnt, 0) / n.n, 0.0) AS share
FROM keys k LEFT JOIN c ON c.scope = k.scope AND c."column" = k."column"
  AND c.value IS NOT DISTINCT FROM k.value
LEFT JOIN n ON n.scope = k.scope
"""

DELAY_HISTOGRAM_SQL = """
WITH d AS (SELECT CAST(delay_minutes AS DOUBLE) AS m FROM (SELECT DISTINCT * FROM order_history)
           WHERE is_delayed = 1),
k AS (SELECT 'raw' AS kind, m AS x, 60 AS b FROM d UNION ALL SELECT 'log', ln(1 + m), 50 FROM d),
st AS (SELECT kind, min(x) AS lo, max(x) AS hi, any_value(b) AS b, count(*) AS total FROM k GROUP BY kind),
bn AS (SELECT k.kind, CASE WHEN (st.hi - st.lo) = 0 THEN 1
                           ELSE least(CAST(floor((k.x - st.lo) / ((st.hi - st.lo) / st.b)) AS BIGINT) + 1, st.b)
                      END AS bin
       FROM k JOIN st ON st.kind = k.kind),
cnt AS (SELECT kind, bin, count(*) AS c FROM bn GROUP BY ALL),
sp AS (SELECT kind, lo, hi, b, total, unnest(range(1, b + 1)) AS bin FROM st)
SELECT sp.kind, sp.bin, sp.lo + (sp.bin - 1) * ((sp.hi - sp.lo) / sp.b) AS lower,
       sp.lo + sp.bin * ((sp.hi - sp.lo) / sp.b) AS upper, coalesce(cnt.c, 0) AS count,
       sum(coalesce(cnt.c, 0)) OVER (PARTITION BY sp.kind ORDER BY sp.bin) / sp.total AS cumulative_share
FROM sp LEFT JOIN cnt ON cnt.kind = sp.kind AND cnt.bin = sp.bin
"""

_PS_PARSED = r"""CASE WHEN regexp_matches(planned_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                      THEN try_cast(planned_start AS TIMESTAMP) END"""

WEEKLY_DELAY_TREND_SQL = f"""
WITH h AS (SELECT *, {_PS_PARSED} AS ps FROM (SELECT DISTINCT * FROM order_history)),
d AS (SELECT * FROM h WHERE ps IS NOT NULL),
t AS (SELECT min(epoch_us(ps)) AS t0 FROM d),
b AS (SELECT CAST(floor((epoch_us(ps) - t0) / 604800000000) AS BIGINT) AS block, t0, is_delayed FROM d, t),
g AS (SELECT block, any_value(t0) AS t0, count(*) AS rows, avg(is_delayed) AS delay_rate FROM b GROUP BY block)
SELECT block, make_timestamp(t0 + block * 604800000000) AS block_start, rows, delay_rate,
       CASE WHEN count(delay_rate) OVER w >= 2 THEN avg(delay_rate) OVER w END AS centred_rate
FROM g WINDOW w AS (ORDER BY block ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""

PLAUSIBILITY_CHECKS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_history),
v AS (SELECT avg(is_delayed) AS delay_rate,
             avg(is_delayed) FILTER (WHERE machine_utilization_at_release > 0.7)
               - avg(is_delayed) FILTER (WHERE machine_utilization_at_release <= 0.7) AS high_utilization,
             avg(is_delayed) FILTER (WHERE material_availability_at_release = 0)
               - avg(is_delayed) FILTER (WHERE material_availability_at_release = 1) AS material_short,
             avg(is_delayed) FILTER (WHERE operator_skill_tier_encoded = 2)
               - avg(is_delayed) FILTER (WHERE operator_skill_tier_encoded = 0) AS skill
      FROM h),
c AS (SELECT 'delay_rate' AS "check", delay_rate AS value,
             coalesce(delay_rate >= 0.22 AND delay_rate <= 0.40, false) AS passed FROM v
      UNION ALL SELECT 'high_utilization', high_utilization, coalesce(high_utilization > 0, false) FROM v
      UNION ALL SELECT 'material_short', material_short, coalesce(material_short > 0, false) FROM v
      UNION ALL SELECT 'skill', skill, coalesce(skill <= 0, false) FROM v)
SELECT * FROM c
UNION ALL SELECT 'no_missing_features', CAST(sum(__NULLS__) AS DOUBLE), coalesce(sum(__NULLS__), 0) = 0 FROM h
"""
PLAUSIBILITY_CHECKS_SQL = PLAUSIBILITY_CHECKS_SQL.replace(
    "__NULLS__", " + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in K.STORED_FEATURES))
PLAUSIBILITY_CHECKS_SQL = f"""
WITH p AS ({PLAUSIBILITY_CHECKS_SQL})
SELECT * FROM p
UNION ALL SELECT 'overall', NULL::DOUBLE, bool_and(passed) FROM p
"""

DELAY_RATE_SWING_SQL = f"""
WITH t AS ({WEEKLY_DELAY_TREND_SQL}),
s AS (SELECT block, CASE WHEN count(delay_rate) OVER w >= 5
                         THEN max(delay_rate) OVER w - min(delay_rate) OVER w END AS swing
      FROM t WINDOW w AS (ORDER BY block ROWS BETWEEN 12 PRECEDING AND CURRENT ROW))
SELECT max(swing) AS worst_swing, arg_min(block, -swing) FILTER (WHERE swing IS NOT NULL) AS worst_block,
       avg(swing) AS mean_swing, stddev_samp(swing) AS std_swing,
       CASE WHEN max(swing) IS NULL THEN NULL ELSE max(swing) <= 0.15 END AS passed
FROM s
"""

RATE_BY_QUANTILE_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_history),
x AS (SELECT schedule_tightness_ratio AS x, is_delayed FROM h WHERE schedule_tightness_ratio IS NOT NULL),
e AS (SELECT quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM x),
q AS (SELECT CASE WHEN x <= e[2] THEN 1 WHEN x <= e[3] THEN 2 WHEN x <= e[4] THEN 3 ELSE 4 END AS quartile,
             is_delayed FROM x, e),
g AS (SELECT quartile, count(*) AS rows, avg(is_delayed) AS delay_rate FROM q GROUP BY 1),
sp AS (SELECT i AS quartile, e[i] AS lower, e[i + 1] AS upper FROM e, range(1, 5) r(i)),
o AS (SELECT sp.quartile, lower, upper, coalesce(rows, 0) AS rows, delay_rate
      FROM sp LEFT JOIN g ON g.quartile = sp.quartile),
r AS (SELECT coalesce(bool_and(delay_rate > prev), false) AND count(*) = 3 AS rises
      FROM (SELECT delay_rate, lag(delay_rate) OVER (ORDER BY quartile) AS prev FROM o)
      WHERE prev IS NOT NULL AND delay_rate IS NOT NULL)
SELECT o.*, r.rises FROM o, r
"""

COLD_START_TIMELINE_SQL = f"""
WITH h AS (SELECT *, {_PS_PARSED} AS ps FROM (SELECT DISTINCT * FROM order_history)),
d AS (SELECT * FROM h WHERE ps IS NOT NULL),
t AS (SELECT min(epoch_us(ps)) AS t0 FROM d),
b AS (SELECT CAST(floor((epoch_us(ps) - t0) / 864000000000) AS BIGINT) AS bin, d.* FROM d, t),
l AS (UNPIVOT (SELECT bin, {", ".join(K.RATE_FEATURES)} FROM b)
      ON {", ".join(K.RATE_FEATURES)} INTO NAME feature VALUE v),
k AS (SELECT DISTINCT bin, f AS feature FROM b, (VALUES {", ".join(f"('{f}')" for f in K.RATE_FEATURES)}) x(f))
SELECT k.bin, k.feature, quantile_cont(l.v, 0.5) AS median, count(l.v) AS "values"
FROM k LEFT JOIN l ON l.bin = k.bin AND l.feature = k.feature GROUP BY k.bin, k.feature
"""

LOG_TRANSFORM_CHECK_SQL = "WITH h AS (SELECT DISTINCT * FROM order_history),\nc AS (" + \
    "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, skewness({f}) AS before, "
        f"skewness(CASE WHEN {f} > -1 THEN ln(1 + {f}) END) AS after FROM h"
        for f in LOG_CHECK_FEATURES) + """)
SELECT feature, before, after, abs(after) < abs(before) AND after > -1.5 AS passed FROM c
"""

SPLIT_AUDIT_SQL = f"""
WITH h AS (SELECT *, {_PS_PARSED} AS ps FROM (SELECT DISTINCT * FROM order_history)),
d AS (SELECT * FROM h WHERE ps IS NOT NULL),
p AS (SELECT *, row_number() OVER (ORDER BY ps, order_id) AS position, count(*) OVER () AS n FROM d),
c AS (SELECT *, (71 * n) // 100 + CASE WHEN (71 * n) % 100 > 50 OR ((71 * n) % 100 = 50
                  AND ((71 * n) // 100) % 2 = 1) THEN 1 ELSE 0 END AS c1,
               (18 * n) // 100 + CASE WHEN (18 * n) % 100 > 50 OR ((18 * n) % 100 = 50
                  AND ((18 * n) // 100) % 2 = 1) THEN 1 ELSE 0 END AS c2 FROM p),
s AS (SELECT *, CASE WHEN position <= c1 THEN 'train' WHEN position <= c1 + c2 THEN 'validation'
                     ELSE 'test' END AS split FROM c),
g AS (SELECT split, count(*) AS rows, min(ps) AS first_start, max(ps) AS last_start,
             avg(is_delayed) AS delay_rate,
             CASE split WHEN 'train' THEN 1 WHEN 'validation' THEN 2 ELSE 3 END AS o FROM s GROUP BY split),
r AS (SELECT count(*) AS repeated_ids FROM (SELECT order_id FROM order_history GROUP BY 1 HAVING count(*) > 1))
SELECT split, rows, rows / sum(rows) OVER () AS share, first_start, last_start, delay_rate,
       coalesce(first_start < lag(last_start) OVER (ORDER BY o), false) AS overlaps_previous,
       repeated_ids
FROM g, r
"""

def _history_columns():
    from ordersight.sources.tables import history_schema
    return history_schema().fields


MISSING_VALUES_SQL = "WITH h AS (SELECT * FROM order_history),\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"1 - count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS completeness FROM h"
    for c in [f.name for f in _history_columns()]) + f""")
SELECT * FROM c
UNION ALL SELECT '*', sum(nulls), 1 - sum(nulls) / ((SELECT count(*) FROM h) * {len(_history_columns())})
FROM c
"""

DENSITY_BY_CLASS_SQL = "WITH h AS (SELECT DISTINCT * FROM order_history),\nl AS (" + \
    "\nUNION ALL\n".join(f"SELECT '{f}' AS feature, is_delayed, CAST({f} AS DOUBLE) AS v FROM h "
                         f"WHERE {f} IS NOT NULL" for f in K.STORED_FEATURES) + """),
o AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM l GROUP BY feature HAVING count(DISTINCT v) >= 2),
g AS (SELECT feature, j AS grid_index, lo + (hi - lo) * j / 99 AS x FROM o, range(100) r(j)),
c AS (SELECT feature, is_delayed, count(*) AS n, stddev_samp(v) AS s FROM l GROUP BY ALL
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
k AS (SELECT c.feature, c.is_delayed, c.n, c.s * pow(c.n, -0.2) AS h FROM c)
SELECT g.feature, k.is_delayed, g.grid_index, g.x,
       sum(exp(-0.5 * pow((g.x - l.v) / k.h, 2)) / sqrt(2 * pi())) / (any_value(k.n) * any_value(k.h))
         AS density
FROM g JOIN k ON k.feature = g.feature
JOIN l ON l.feature = g.feature AND l.is_delayed = k.is_delayed
GROUP BY g.feature, k.is_delayed, g.grid_index, g.x
"""

VALIDATE_DATASET_SQL = """
WITH h AS (SELECT * FROM order_history),
n AS (SELECT sum(""" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in K.STORED_FEATURES + K.TARGETS) + """) AS nulls,
             count(*) FILTER (WHERE NOT coalesce(delay_category IN ('on_time', 'minor_delay', 'moderate_delay',
                                                                    'major_delay', 'critical_delay'), false)) AS cat,
             count(*) FILTER (WHERE NOT coalesce(delay_root_cause IN ('machine_breakdown', 'material_unavailability',
                 'multiple_causes', 'none', 'planning_schedule_conflict', 'quality_failure_rework',
                 'setup_overrun'), false)) AS cause
      FROM h),
c AS (SELECT count(*) AS cols FROM (DESCRIBE order_history)),
r AS (SELECT 'column_count' AS "check", abs(cols - 55) AS offending FROM c
      UNION ALL SELECT 'features_present', 0 UNION ALL SELECT 'targets_present', 0
      UNION ALL SELECT 'no_nulls', coalesce(nulls, 0) FROM n
      UNION ALL SELECT 'numeric_types', 0 UNION ALL SELECT 'features_targets_disjoint', 0
      UNION ALL SELECT 'category_domain', cat FROM n UNION ALL SELECT 'cause_domain', cause FROM n)
SELECT "check", offending = 0 AS passed, offending FROM r
"""
