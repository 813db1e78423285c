"""Jobs preparing model inputs, and training and evaluating the delay models.

The training frame (deduplicated history with parsed times, the time split and
the expanding machine delay) is written once to the run folder and read back,
which cuts its window lineage before the many passes that model fitting makes.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators import explain as X
from ordersight.operators import history_windows as W
from ordersight.operators import metrics as E
from ordersight.operators import model_search as MS
from ordersight.operators import models as M
from ordersight.operators import preprocess as PP
from ordersight.operators.tree_explain import tree_attributions
from ordersight.session import run_folder
from ordersight.sources import releases
from ordersight.sources.tables import Tables, dated_history, distinct_rows, distinct_whole_rows, write_parquet


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the run folder and read it back (durable, lineage cut)."""
    path = os.path.join(run_folder(spark, name), "table")
    write_parquet(df, path)
    return spark.read.parquet(path)


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with the split and the derived machine delay feature.

    The windows run on the few columns they read. Whole rows are dealt out by order once, which
    serves both the removal of copies and the join with what the windows found.
    """
    raw = Tables(spark, tables_dir).raw("order_history")
    times = dated_history(distinct_rows(raw.select("order_id", "planned_start", "machine_id", "delay_minutes"), "order_history"))
    times = materialize(spark, times.drop("planned_start"), "order_times")
    split = W.temporal_split(times).select("order_id", W.TS, "position", "split")
    emd = W.expanding_machine_delay(times).withColumnRenamed("machine_avg_delay", K.DERIVED_FEATURE)
    rows = distinct_whole_rows(raw.select("order_id", "machine_id", *K.STORED_FEATURES, *K.TARGETS), "order_history")
    return materialize(spark, rows.join(split.join(emd, "order_id"), "order_id"), "model_frame")


def _train(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("split") == "train")


def _held_out(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("split") != "train")


# ---------------------------------------------------------------- preprocessing

def enforce_contract(spark, tables_dir):
    """Contract check of every history row (unparseable start times included)."""
    h = Tables(spark, tables_dir).history()
    emd = W.expanding_machine_delay(dated_history(h)) \
        .withColumnRenamed("machine_avg_delay", K.DERIVED_FEATURE)
    return PP.enforce_contract(h.join(emd, "order_id", "left").select(*K.FEATURES))


def impute_cold_start(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    return PP.impute_report(frame, _train(frame))


def audit_invalid_values(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    fills = PP.fill_values(_train(frame)).first()
    filled = PP._filled_with_interactions(frame, [float(fills[f]) for f in PP.HISTORY_FEATURES])
    return PP.audit_invalid_values(filled)


def constant_column_drift(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    return PP.constant_column_drift(_train(frame), _held_out(frame))


def interaction_features(spark, tables_dir):
    return PP.interaction_features(Tables(spark, tables_dir).history())


def _fitted_preprocessor(frame: DataFrame):
    return PP.DelayPreprocessor().fit(_train(frame))


def log_scale(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    return _fitted_preprocessor(frame).transform(frame).select("order_id", *K.LOG_GROUP)


def standard_scale(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    return _fitted_preprocessor(frame).transform(frame).select("order_id", *K.SCALE_GROUP)


def preprocess_features(spark, tables_dir):
    """The 44-value model matrix per order, long format; the fitted stage is saved."""
    frame = model_frame(spark, tables_dir)
    model = _fitted_preprocessor(frame)
    model.write().save(os.path.join(run_folder(spark, "preprocessor"), "model"))
    return PP.model_matrix_long(model.transform(frame))


# ---------------------------------------------------------------- models

def _save(model: PipelineModel, spark: SparkSession, name: str) -> str:
    path = os.path.join(run_folder(spark, name), "pipeline")
    model.write().save(path)
    return path


def train_delay_classifier(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    model, _ = M.fit_task(_train(frame), "is_delayed")
    _save(model, spark, "delay_classifier")
    scored = M.score_task(model, M.task_rows(_held_out(frame), "is_delayed"), "is_delayed")
    return scored.select("order_id", "split", F.col("probability_1").alias("probability"))


def train_delay_regressor(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    model, _ = M.fit_task(_train(frame), "delay_minutes")
    _save(model, spark, "delay_regressor")
    scored = M.score_task(model, M.task_rows(_held_out(frame), "delay_minutes"), "delay_minutes")
    return scored.select("order_id", "split", "predicted_log", "predicted_minutes")


def _multiclass(spark, tables_dir, task: str, name: str, out_col: str):
    frame = model_frame(spark, tables_dir)
    model, labels = train_all(frame, [task])[task]
    _save(model, spark, name)
    scored = M.score_task(model, M.task_rows(_held_out(frame), task), task, labels)
    return scored.select("order_id", "split", F.col("predicted_class").alias(out_col),
                         F.col("class_probabilities").alias("probabilities"))


def train_severity_classifier(spark, tables_dir):
    return _multiclass(spark, tables_dir, "delay_category", "severity_classifier",
                       "predicted_class")


def train_cause_classifier(spark, tables_dir):
    return _multiclass(spark, tables_dir, "delay_root_cause", "cause_classifier",
                       "predicted_cause")


def multiclass_auc(spark, tables_dir):
    """Weighted one-vs-rest AUC of the severity model on validation orders."""
    frame = model_frame(spark, tables_dir)
    model, labels = M.fit_task(_train(frame), "delay_category")
    rows = M.task_rows(frame.filter(F.col("split") == "validation"), "delay_category")
    scored = M.score_task(model, rows, "delay_category", labels)
    return E.multiclass_auc(scored.select(F.col("label_value").alias("label"),
                                          F.col("class_probabilities").alias("probabilities")),
                            labels)


def _folds(spark, frame: DataFrame, task: str, k: int) -> list[MS.Fold]:
    folds = materialize(spark, W.time_series_folds(frame, task, k), "folds")
    return MS.prepared_folds(frame, folds, task, lambda rows, name: materialize(spark, rows, name))


def cross_validate(spark, tables_dir, task: str = "is_delayed", k: int = 5):
    scores = MS.cross_validate(_folds(spark, model_frame(spark, tables_dir), task, k), task)
    return MS.cross_validation_rows(spark, scores)


def tune_model(spark, tables_dir, task: str = "is_delayed", seed: int = 42, trials: int = 10,
               k: int = 5):
    """Seeded settings search on the folds of ``cross_validate``; the best setting is refitted on the whole train split and saved."""
    frame = model_frame(spark, tables_dir)
    results = MS.tune(_folds(spark, frame, task, k), task, seed, trials)
    best = [r for r in results if r["best"]]
    if best:
        whole = _whole(spark, frame, task)
        model = MS.tuned_estimator(task, best[0]["setting"], seed).fit(whole.train)
        _save(PipelineModel(stages=[whole.preprocessor, model]), spark, f"tuned_{task}")
    return spark.createDataFrame([(r["trial"], r["params"], r["score"], r["best"]) for r in results],
                                 "trial bigint, params string, score double, best boolean")


def _whole(spark, frame: DataFrame, task: str) -> MS.Fold:
    """All training rows against the validation rows, as one fold."""
    return MS.prepare(0, _train(frame), frame.filter(F.col("split") == "validation"), task,
                      lambda rows, name: materialize(spark, rows, name))


def baseline_model_comparison(spark, tables_dir, seed: int = 42, k: int = 5):
    """Four kinds of delay-flag model side by side; the champion is saved with its preprocessing."""
    frame = model_frame(spark, tables_dir)
    table, champion = MS.compare(_folds(spark, frame, "is_delayed", k), _whole(spark, frame, "is_delayed"),
                                 MS.delay_flag_models(seed))
    _save(champion, spark, "champion")
    return table


SCORING_TASKS = ("is_delayed", "delay_minutes", "delay_root_cause")


def train_all(frame: DataFrame, tasks=M.TASKS) -> dict:
    """A fitted pipeline and its classes for each task, all on the same model matrix."""
    train = M.stored_layout(_train(frame))
    shared = M.fit_preprocessor(train)
    return {task: M.fit_laid_out(train, task, preprocessor=shared) for task in tasks}


GATES = {"is_delayed": ("auc", 0.75), "delay_minutes": ("log_r2", 0.0),
         "delay_category": ("weighted_f1", None), "delay_root_cause": ("macro_f1", None)}


def evaluate_models(frame: DataFrame, models: dict) -> list[tuple]:
    """Validation metric per task with its gate; class gates beat the majority class."""
    val = frame.filter(F.col("split") == "validation")
    train = _train(frame)
    out = []
    for task, (model, labels) in models.items():
        rows = M.task_rows(val, task)
        scored = M.score_task(model, rows, task, labels)
        metric, gate = GATES[task]
        if task == "delay_minutes":
            r = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("label_value"), 2)).alias("mse"),
                           F.var_pop("label_value").alias("v")).first()
            value = 1 - r["mse"] / r["v"] if r["v"] else None
        else:
            value = M.fold_score(scored, task)
        if gate is None:
            top = M.task_rows(train, task).groupBy("label_value").count() \
                .orderBy(F.col("count").desc(), "label_value").first()[0]
            base = M.fold_score(rows.withColumn("predicted_class", F.lit(top)), task)
            gate = base
        passed = value is not None and value > gate if task != "is_delayed" else \
            value is not None and value >= gate
        out.append((task, metric, value, float(gate), bool(passed)))
    return out


def model_training_run(spark, tables_dir):
    """Fit the four models, check validation gates, save each pipeline, and release them for scoring."""
    frame = model_frame(spark, tables_dir)
    models = train_all(frame)
    paths = release_models(spark, tables_dir, frame, models)
    rows = [(t, metric, v, g, p, paths[t]) for t, metric, v, g, p in evaluate_models(frame, models)]
    return spark.createDataFrame(rows, "task string, metric string, value double, gate double, "
                                       "passed boolean, model_path string")


def release_models(spark, tables_dir, frame: DataFrame, models: dict) -> dict[str, str]:
    """Save fitted models with the binary model's background means as the version in service; returns the paths."""
    paths = {task: _save(m, spark, f"model_{task}") for task, (m, _) in models.items()}
    background = frame.join(W.background_sample(frame), "order_id", "left_semi")
    means = X.background_means(models["is_delayed"][0], background)
    paths["background_means"] = os.path.join(run_folder(spark, "background_means"), "table")
    write_parquet(spark.createDataFrame(list(zip(K.MODEL_MATRIX, means)), "feature string, mean double"),
                  paths["background_means"])
    releases.release(spark, tables_dir, paths)
    return paths


# ---------------------------------------------------------------- explanation

def feature_attributions(spark, tables_dir):
    frame = model_frame(spark, tables_dir)
    model, _ = M.fit_task(_train(frame), "is_delayed")
    background = frame.join(W.background_sample(frame), "order_id", "left_semi")
    return X.feature_attributions(model, _held_out(frame), background)


def boosted_attributions(spark, tables_dir, seed: int = 42):
    """As ``feature_attributions``, for boosted trees: what moves each held-out order's log-odds of a delay."""
    frame = model_frame(spark, tables_dir)
    whole = _whole(spark, frame, "is_delayed")
    model = PipelineModel(stages=[whole.preprocessor, MS.delay_flag_models(seed)["boosted_trees"].fit(whole.train)])
    background = frame.join(W.background_sample(frame), "order_id", "left_semi")
    return tree_attributions(model, _held_out(frame), background)


def top_factors(spark, tables_dir):
    return X.top_factors(Tables(spark, tables_dir).raw("delay_predictions"))


def risk_narratives(spark, tables_dir):
    return X.risk_narratives(Tables(spark, tables_dir).raw("delay_predictions"))


def global_importance(spark, tables_dir):
    return X.global_importance(Tables(spark, tables_dir).raw("delay_predictions"))
