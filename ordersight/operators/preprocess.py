"""Model-input preparation: contract checks, cold-start filling, interactions and scaling.

``DelayPreprocessor`` is a ``pyspark.ml`` Estimator: ``fit`` runs one
aggregation over the training rows (means of the history features, then
means and population deviations of the log and scale groups) and the fitted
``DelayPreprocessorModel`` applies them as literals in a single projection,
so it works on batch and streaming frames alike and saves with the pipeline.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K

HISTORY_FEATURES = list(K.HISTORY_SEEDS)


# ---------------------------------------------------------------- expressions

def interaction_columns(lag_clip_upper: float = 10.0,
                        oee_maintenance_scale: float = 30.0) -> dict[str, Column]:
    """The six interaction features; a null input gives a null result."""
    c = F.col

    def guarded(expr: Column, *inputs: str) -> Column:
        cond = None
        for i in inputs:
            cond = c(i).isNull() if cond is None else cond | c(i).isNull()
        return F.when(cond, F.lit(None).cast("double")).otherwise(expr)

    return {
        "lag_as_pct_of_window": guarded(
            F.least(c("release_lag_hours") / F.greatest(c("planned_lead_time_hours"), F.lit(0.1)),
                    F.lit(lag_clip_upper)), "release_lag_hours", "planned_lead_time_hours"),
        "tightness_x_queue": guarded(
            c("schedule_tightness_ratio") * c("work_center_queue_depth_at_release"),
            "schedule_tightness_ratio", "work_center_queue_depth_at_release"),
        "log_experience_x_concurrent": guarded(
            F.log1p(c("operator_experience_months").cast("double"))
            * c("operator_concurrent_order_count"),
            "operator_experience_months", "operator_concurrent_order_count"),
        "oee_x_maintenance_ratio": guarded(
            c("machine_oee_30d") / F.greatest(
                c("days_since_last_planned_maintenance") / oee_maintenance_scale, F.lit(1.0)),
            "machine_oee_30d", "days_since_last_planned_maintenance"),
        "util_x_queue": guarded(
            c("machine_utilization_at_release") * c("work_center_queue_depth_at_release"),
            "machine_utilization_at_release", "work_center_queue_depth_at_release"),
        "util_x_tight": guarded(
            c("machine_utilization_at_release") * c("schedule_tightness_ratio"),
            "machine_utilization_at_release", "schedule_tightness_ratio"),
    }


def interaction_features(df: DataFrame, key: str = "order_id") -> DataFrame:
    cols = interaction_columns()
    return df.select(key, *[e.alias(n) for n, e in cols.items()])


def fill_values(train: DataFrame) -> DataFrame:
    """Training means of the eight history features; the seed for an all-missing column."""
    row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in HISTORY_FEATURES])
    return row.select(*[F.coalesce(F.col(f), F.lit(K.HISTORY_SEEDS[f])).alias(f)
                        for f in HISTORY_FEATURES])


def impute_report(frame: DataFrame, train: DataFrame) -> DataFrame:
    """(feature, fill_value, null_rows) for the eight history features."""
    fills = fill_values(train)
    nulls = frame.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in HISTORY_FEATURES])
    fv = fills.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                   F.col(f).alias("fill_value"))
                                          for f in HISTORY_FEATURES])).alias("r")).select("r.*")
    nv = nulls.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                   F.col(f).cast("long").alias("null_rows"))
                                          for f in HISTORY_FEATURES])).alias("r")).select("r.*")
    return fv.join(nv, "feature")


def enforce_contract(frame: DataFrame, strict: bool = False) -> DataFrame:
    """Check a feature frame against the 38-input contract.

    Missing features and target columns fail at once (schema checks need no
    scan); the report counts values that coercion to double turns into nulls,
    and strict mode fails on any such value.
    """
    targets = [t for t in K.TARGETS if t in frame.columns]
    if targets:
        raise ValueError(f"target columns passed as features: {targets}")
    missing = [f for f in K.FEATURES if f not in frame.columns]
    if missing:
        raise ValueError(f"missing contract features: {missing}")
    aggs = []
    for i, f in enumerate(K.FEATURES):
        coerced = F.col(f).cast("string").try_cast("double") \
            if dict(frame.dtypes)[f] == "string" else F.col(f).cast("double")
        aggs += [F.count_if(coerced.isNull()).alias(f"a{i}"),
                 F.count_if(F.col(f).isNull()).alias(f"b{i}")]
    counts = frame.agg(*aggs)
    rows = counts.select(F.explode(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.lit(i + 1).cast("long").alias("position"),
        F.lit(True).alias("present"), F.col(f"a{i}").cast("long").alias("null_count"),
        (F.col(f"a{i}") - F.col(f"b{i}")).cast("long").alias("new_nulls"))
        for i, f in enumerate(K.FEATURES)])).alias("r")).select("r.*")
    if strict:
        rows = rows.withColumn("new_nulls", F.when(
            F.col("new_nulls") > 0,
            F.raise_error(F.concat(F.lit("coercion created nulls in "), F.col("feature"))))
            .otherwise(F.col("new_nulls")).cast("long"))
    return rows


def audit_invalid_values(filled: DataFrame) -> DataFrame:
    """(column, problem, count) for features still null and non-finite interactions."""
    aggs, rows = [], []
    for i, f in enumerate(K.FEATURES):
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"n{i}"))
        rows.append(F.struct(F.lit(f).alias("column"), F.lit("null").alias("problem"),
                             F.col(f"n{i}").cast("long").alias("count")))
    for i, f in enumerate(K.INTERACTIONS):
        aggs.append(F.count_if(F.isnan(f)).alias(f"x{i}"))
        aggs.append(F.count_if(F.abs(F.col(f)) == float("inf")).alias(f"i{i}"))
        rows.append(F.struct(F.lit(f).alias("column"), F.lit("nan").alias("problem"),
                             F.col(f"x{i}").cast("long").alias("count")))
        rows.append(F.struct(F.lit(f).alias("column"), F.lit("infinite").alias("problem"),
                             F.col(f"i{i}").cast("long").alias("count")))
    out = filled.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.filter(F.col("count") > 0)


def constant_column_drift(train: DataFrame, later: DataFrame,
                          features: list[str] | None = None) -> DataFrame:
    """Values seen later for features that were constant (or all missing) in training."""
    features = features or K.STORED_FEATURES
    stats = train.agg(*[F.struct(F.count_distinct(F.col(f)).alias("d"),
                                 F.min(F.col(f).cast("double")).alias("v")).alias(f"s{i}")
                        for i, f in enumerate(features)])
    remembered = stats.select(F.explode(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"s{i}.d").alias("d"),
        F.coalesce(F.col(f"s{i}.v"), F.lit(0.0)).alias("train_value"))
        for i, f in enumerate(features)])).alias("r")).select("r.*") \
        .filter(F.col("d") <= 1).drop("d")
    long = later.select(*[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot([], features, "feature", "seen_value").filter(F.col("seen_value").isNotNull())
    seen = long.groupBy("feature", "seen_value").agg(F.count(F.lit(1)).alias("rows"))
    return seen.join(F.broadcast(remembered), "feature") \
        .filter(F.col("seen_value") != F.col("train_value")) \
        .select("feature", "train_value", "seen_value", "rows")


# ---------------------------------------------------------------- estimator

class _PreprocessParams(Params):
    fillValues = Param(Params._dummy(), "fillValues", "fill per history feature",
                       typeConverter=TypeConverters.toListFloat)
    logMeans = Param(Params._dummy(), "logMeans", "train means of log1p(x), log group",
                     typeConverter=TypeConverters.toListFloat)
    logStds = Param(Params._dummy(), "logStds", "train population stds of log1p(x)",
                    typeConverter=TypeConverters.toListFloat)
    scaleMeans = Param(Params._dummy(), "scaleMeans", "train means, scale group",
                       typeConverter=TypeConverters.toListFloat)
    scaleStds = Param(Params._dummy(), "scaleStds", "train population stds, scale group",
                      typeConverter=TypeConverters.toListFloat)
    outputCol = Param(Params._dummy(), "outputCol", "assembled vector column",
                      typeConverter=TypeConverters.toString)


def _filled_with_interactions(df: DataFrame, fills: list[float]) -> DataFrame:
    filled = df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(v))
                             for f, v in zip(HISTORY_FEATURES, fills)})
    return filled.withColumns(interaction_columns())


class DelayPreprocessor(Estimator, _PreprocessParams, DefaultParamsReadable,
                        DefaultParamsWritable):
    """Fits fill values and scaling statistics on the rows it is given (the train split)."""

    def __init__(self, outputCol: str = "features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> "DelayPreprocessorModel":
        fills = fill_values(dataset).first()
        fill_list = [float(fills[f]) for f in HISTORY_FEATURES]
        prepared = _filled_with_interactions(dataset, fill_list)
        aggs = []
        for i, f in enumerate(K.LOG_GROUP):
            x = F.log1p(F.col(f).cast("double"))
            aggs += [F.avg(x).alias(f"lm{i}"), F.stddev_pop(x).alias(f"ls{i}")]
        for i, f in enumerate(K.SCALE_GROUP):
            x = F.col(f).cast("double")
            aggs += [F.avg(x).alias(f"sm{i}"), F.stddev_pop(x).alias(f"ss{i}")]
        st = prepared.agg(*aggs).first()

        def std(v):
            return 1.0 if v is None or v == 0 else float(v)

        model = DelayPreprocessorModel()
        model._set(fillValues=fill_list,
                   logMeans=[float(st[f"lm{i}"] or 0.0) for i in range(len(K.LOG_GROUP))],
                   logStds=[std(st[f"ls{i}"]) for i in range(len(K.LOG_GROUP))],
                   scaleMeans=[float(st[f"sm{i}"] or 0.0) for i in range(len(K.SCALE_GROUP))],
                   scaleStds=[std(st[f"ss{i}"]) for i in range(len(K.SCALE_GROUP))],
                   outputCol=self.getOrDefault(self.outputCol))
        return model


class DelayPreprocessorModel(Model, _PreprocessParams, DefaultParamsReadable,
                             DefaultParamsWritable):
    """Applies the fitted statistics: 44 named model columns plus an assembled vector."""

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features")

    def matrix_columns(self) -> dict[str, Column]:
        cols: dict[str, Column] = {}
        lm, ls = self.getOrDefault(self.logMeans), self.getOrDefault(self.logStds)
        sm, ss = self.getOrDefault(self.scaleMeans), self.getOrDefault(self.scaleStds)
        for i, f in enumerate(K.LOG_GROUP):
            cols[f] = (F.log1p(F.col(f).cast("double")) - F.lit(lm[i])) / F.lit(ls[i])
        for i, f in enumerate(K.SCALE_GROUP):
            cols[f] = (F.col(f).cast("double") - F.lit(sm[i])) / F.lit(ss[i])
        for f in K.PASSTHROUGH_GROUP:
            cols[f] = F.col(f).cast("double")
        return cols

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepared = _filled_with_interactions(dataset, self.getOrDefault(self.fillValues))
        cols = self.matrix_columns()
        out = prepared.withColumns(cols)
        vector = F.array(*[F.col(f) for f in K.MODEL_MATRIX])
        from pyspark.ml.functions import array_to_vector
        return out.withColumn(self.getOrDefault(self.outputCol), array_to_vector(vector))


def model_matrix_long(scored: DataFrame, key: str = "order_id") -> DataFrame:
    """(key, feature, value) rows of the 44 model columns."""
    return scored.select(key, *K.MODEL_MATRIX).unpivot([key], K.MODEL_MATRIX, "feature", "value")


# ---------------------------------------------------------------- reference SQL

INTERACTION_FEATURES_SQL = """
SELECT order_id,
       CASE WHEN release_lag_hours IS NULL OR planned_lead_time_hours IS NULL THEN NULL
            ELSE least(release_lag_hours / greatest(planned_lead_time_hours, 0.1), 10.0) END
         AS lag_as_pct_of_window,
       schedule_tightness_ratio * work_center_queue_depth_at_release AS tightness_x_queue,
       ln(1 + operator_experience_months) * operator_concurrent_order_count AS log_experience_x_concurrent,
       CASE WHEN machine_oee_30d IS NULL OR days_since_last_planned_maintenance IS NULL THEN NULL
            ELSE machine_oee_30d / greatest(days_since_last_planned_maintenance / 30.0, 1.0) END
         AS oee_x_maintenance_ratio,
       machine_utilization_at_release * work_center_queue_depth_at_release AS util_x_queue,
       machine_utilization_at_release * schedule_tightness_ratio AS util_x_tight
FROM (SELECT DISTINCT * FROM order_history)
"""

_SPLIT_HISTORY = r"""
H AS (SELECT *, CASE WHEN regexp_matches(planned_start, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                     THEN try_cast(planned_start AS TIMESTAMP) END AS ps
      FROM (SELECT DISTINCT * FROM order_history)),
D AS (SELECT *, avg(delay_minutes) OVER (PARTITION BY machine_id ORDER BY ps, order_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS emd
      FROM H WHERE ps IS NOT NULL),
E AS (SELECT *, CASE WHEN machine_id IS NULL THEN NULL ELSE emd END AS machine_avg_delay_minutes_90d,
             row_number() OVER (ORDER BY ps, order_id) AS position, count(*) OVER () AS n FROM D),
T AS (SELECT * FROM E WHERE position <= (71 * n) // 100 + CASE WHEN (71 * n) % 100 > 50
        OR ((71 * n) % 100 = 50 AND ((71 * n) // 100) % 2 = 1) THEN 1 ELSE 0 END)
"""

IMPUTE_COLD_START_SQL = "WITH " + _SPLIT_HISTORY + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, coalesce((SELECT avg({f}) FROM T), {v}) AS fill_value, "
    f"(SELECT count(*) FROM E WHERE {f} IS NULL) AS null_rows"
    for f, v in K.HISTORY_SEEDS.items())
