"""Delay models on Spark MLlib: fitting and scoring.

Each model is a ``pyspark.ml.Pipeline`` of the fitted preprocessing and one
MLlib estimator, saved and loaded as a unit, so a reloaded pipeline scores
exactly as the fitted one. Cross-validation and the settings search are in ``model_search``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators.features import consolidate_cause
from ordersight.operators.metrics import class_report, roc_auc
from ordersight.operators.preprocess import DelayPreprocessor, DelayPreprocessorModel
from ordersight.session import shared_root

TASKS = ("is_delayed", "delay_minutes", "delay_category", "delay_root_cause")
DEFAULT_FOREST = {"numTrees": 30, "maxDepth": 6, "subsamplingRate": 0.8,
                  "minInstancesPerNode": 5, "featureSubsetStrategy": "sqrt"}


def task_rows(frame: DataFrame, task: str) -> DataFrame:
    """Rows and label column ``label_value`` for a task (minutes and cause: delayed rows only)."""
    if task == "is_delayed":
        return frame.withColumn("label_value", F.col("is_delayed").cast("double"))
    if task == "delay_category":
        return frame.withColumn("label_value", F.col("delay_category"))
    delayed = frame.filter(F.col("is_delayed") == 1)
    if task == "delay_minutes":
        return delayed.withColumn("label_value", F.log1p(F.col("delay_minutes").cast("double")))
    if task == "delay_root_cause":
        return delayed.withColumn("label_value", consolidate_cause(F.col("delay_root_cause")))
    raise ValueError(f"unknown task {task}")


def balanced_weights(rows: DataFrame, label: str = "label_value") -> DataFrame:
    """Attach weight n / (k x class count); the class table is tiny and broadcast."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    size = counts.agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = counts.crossJoin(size).select(label, (F.col("_n") / (F.col("_k") * F.col("_c")))
                                      .alias("weight"))
    return rows.join(F.broadcast(w), label, "left")


def binary_weights(rows: DataFrame) -> DataFrame:
    """Positives weigh negatives / positives (63 / 37 with no positives), negatives 1."""
    tot = rows.agg(F.count_if(F.col("label_value") == 0).alias("_neg"),
                   F.count_if(F.col("label_value") == 1).alias("_pos"))
    ratio = F.when(F.col("_pos") > 0, F.col("_neg") / F.col("_pos")).otherwise(63 / 37)
    return rows.crossJoin(F.broadcast(tot)).withColumn(
        "weight", F.when(F.col("label_value") == 1, ratio).otherwise(F.lit(1.0))) \
        .drop("_neg", "_pos")


def class_labels(rows: DataFrame, task: str) -> list[str]:
    """Class order of a multiclass task: fixed severities, or the causes present (sorted)."""
    if task == "delay_category":
        return list(K.SEVERITIES)
    present = [r[0] for r in rows.select("label_value").distinct().collect() if r[0] is not None]
    return sorted(present)


def estimator(task: str, params: dict | None = None, seed: int = 42):
    """The MLlib learner of a task, on the columns ``features``, ``label_value`` and ``weight``."""
    params = {**DEFAULT_FOREST, **(params or {})}
    if task == "is_delayed":
        return LogisticRegression(featuresCol="features", labelCol="label_value",
                                  weightCol="weight", maxIter=30, tol=1e-5, regParam=1e-3,
                                  elasticNetParam=0.0, standardization=True)
    if task == "delay_minutes":
        return RandomForestRegressor(featuresCol="features", labelCol="label_value", seed=seed,
                                     **params)
    return RandomForestClassifier(featuresCol="features", labelCol="label_idx", weightCol="weight",
                                  seed=seed, **params)


def class_indexer(labels: list[str]) -> StringIndexerModel:
    return StringIndexerModel.from_labels(labels, inputCol="label_value", outputCol="label_idx",
                                          handleInvalid="keep")


def build_pipeline(task: str, labels: list[str] | None = None, params: dict | None = None,
                   seed: int = 42, preprocessor: DelayPreprocessorModel | None = None) -> Pipeline:
    """Preprocessing, fitted with the model unless a fitted one is given, and the task's learner."""
    stages = [preprocessor or DelayPreprocessor(outputCol="features")]
    if labels:
        stages.append(class_indexer(labels))
    return Pipeline(stages=[*stages, estimator(task, params, seed)])


def labelled_rows(train: DataFrame, task: str) -> tuple[DataFrame, list[str] | None]:
    """A task's training rows with label and weight, and its classes, if any."""
    rows = task_rows(train, task)
    if task == "is_delayed":
        return binary_weights(rows), None
    if task == "delay_minutes":
        return rows, None
    return balanced_weights(rows), class_labels(rows, task)


def fit_preprocessor(train: DataFrame) -> DelayPreprocessorModel:
    """Fill values and scaling from all training rows, for models that share one matrix."""
    return DelayPreprocessor(outputCol="features").fit(train)


def fit_task(train: DataFrame, task: str, params: dict | None = None,
             preprocessor: DelayPreprocessorModel | None = None,
             partitions: int = 32) -> tuple[PipelineModel, list[str] | None]:
    """Fit a task's pipeline on the training rows; returns it with its classes, if any.

    Forests draw their samples by partition and position, so the rows are laid out by order
    in ``partitions`` parts first: the same rows then give the same model however they were
    stored. Raise it with the size of the history.
    """
    return fit_laid_out(stored_layout(train, partitions), task, params, preprocessor)


def fit_laid_out(train: DataFrame, task: str, params: dict | None = None,
                 preprocessor: DelayPreprocessorModel | None = None) -> tuple[PipelineModel, list[str] | None]:
    """As ``fit_task``, on rows from ``stored_layout``, which several tasks can share."""
    rows, labels = labelled_rows(train, task)
    return build_pipeline(task, labels, params, preprocessor=preprocessor).fit(rows), labels


def laid_out(rows: DataFrame, partitions: int) -> DataFrame:
    """The rows by order in ``partitions`` parts, however they were stored."""
    return rows.repartition(partitions, "order_id").sortWithinPartitions("order_id")


def stored_layout(rows: DataFrame, partitions: int = 32) -> DataFrame:
    """``laid_out`` rows, stored part by part.

    Fitting passes over its rows many times, and each pass would otherwise shuffle and sort them again.
    """
    shared_root(rows.sparkSession)  # names the checkpoint folder
    return laid_out(rows, partitions).checkpoint()


def score_task(model: PipelineModel, rows: DataFrame, task: str,
               labels: list[str] | None = None) -> DataFrame:
    """Model outputs per row: probability, predicted_log / predicted_minutes, or class and probabilities."""
    out = model.transform(rows)
    if task == "is_delayed":
        return out.withColumn("probability_1", vector_to_array("probability")[1])
    if task == "delay_minutes":
        return out.withColumn("predicted_log", F.col("prediction")) \
            .withColumn("predicted_minutes", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    probs = F.slice(vector_to_array("probability"), 1, len(labels))
    names = F.array(*[F.lit(x) for x in labels])
    return out.withColumn("class_probabilities", probs).withColumn(
        "predicted_class", F.element_at(names, F.col("prediction").cast("int") + 1))


def fold_score(scored: DataFrame, task: str) -> float:
    """ROC-AUC, minus MAE of log minutes, weighted F1 or macro F1; 0 for a fold without rows or with one class."""
    if task == "is_delayed":
        s = scored.select(F.col("probability_1").alias("p"),
                          F.col("label_value").cast("long").alias("y"))
        r = roc_auc(s, fail_on_one_class=False).first()
        return float(r["auc"]) if r and r["auc"] is not None else 0.0
    if task == "delay_minutes":
        r = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label_value")))).first()
        return -float(r[0]) if r[0] is not None else 0.0
    rep = class_report(scored.select(F.col("label_value").alias("actual"),
                                     F.col("predicted_class").alias("predicted")))
    name = "weighted_avg" if task == "delay_category" else "macro_avg"
    r = rep.filter(F.col("class") == name).first()
    return float(r["f1"]) if r and r["f1"] is not None else 0.0
