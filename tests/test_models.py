"""Model pipelines: gates, save and reload, and attributions that add up."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators import explain as X
from ordersight.operators import history_windows as W
from ordersight.operators import metrics as E
from ordersight.operators import models as M
from ordersight.plans import model_jobs as mj


@pytest.fixture(scope="module")
def frame(spark, sf001):
    return mj.model_frame(spark, sf001)


@pytest.fixture(scope="module")
def binary(frame):
    return M.fit_task(frame.filter(F.col("split") == "train"), "is_delayed")[0]


def test_classifier_beats_gate_and_reloads(spark, frame, binary, tmp_path):
    val = M.task_rows(frame.filter(F.col("split") == "validation"), "is_delayed")
    scored = M.score_task(binary, val, "is_delayed")
    auc = E.roc_auc(scored.select(F.col("probability_1").alias("p"),
                                  F.col("label_value").cast("long").alias("y"))).first()["auc"]
    assert auc >= 0.75
    path = os.path.join(str(tmp_path), "clf")
    binary.write().save(path)
    again = M.score_task(PipelineModel.load(path), val, "is_delayed")
    a = {r["order_id"]: r["probability_1"] for r in scored.select("order_id", "probability_1").collect()}
    b = {r["order_id"]: r["probability_1"] for r in again.select("order_id", "probability_1").collect()}
    assert a == b


def test_scores_do_not_depend_on_partitioning(frame, binary):
    rows = M.task_rows(frame.filter(F.col("split") == "test"), "is_delayed")
    one = M.score_task(binary, rows.repartition(1), "is_delayed")
    many = M.score_task(binary, rows.repartition(7, "order_id"), "is_delayed")
    a = dict(one.select("order_id", "probability_1").collect())
    b = dict(many.select("order_id", "probability_1").collect())
    assert a == b


@pytest.mark.parametrize("task, output", [("delay_minutes", "predicted_minutes"), ("delay_root_cause", "predicted_class")])
def test_fits_do_not_depend_on_partitioning(frame, task, output):
    train, rows = frame.filter(F.col("split") == "train"), M.task_rows(frame.filter(F.col("split") == "test"), task)
    results = []
    for stored in (train.repartition(1), train.repartition(7)):
        model, labels = M.fit_task(stored, task)
        results.append(dict(M.score_task(model, rows, task, labels).select("order_id", output).collect()))
    assert results[0] == results[1] and results[0]


def test_folds_score_zero_without_rows_and_fail_on_errors(frame):
    empty = frame.limit(0).select(F.lit(0.5).alias("probability_1"), F.lit("1").alias("label_value"),
                                  F.lit("a").alias("predicted_class"), F.lit(0.0).alias("prediction"))
    assert [M.fold_score(empty, task) for task in M.TASKS] == [0.0] * len(M.TASKS)
    with pytest.raises(Exception, match="label_value"):
        M.fold_score(empty.drop("label_value"), "is_delayed")


def test_attributions_sum_to_margin_difference(spark, frame, binary):
    background = frame.join(W.background_sample(frame), "order_id", "left_semi")
    rows = frame.filter(F.col("split") == "test")
    contrib = X.feature_attributions(binary, rows, background)
    sums = dict(contrib.groupBy("order_id").agg(F.sum("contribution")).collect())
    coefs, intercept = X.linear_coefficients(binary)
    margin = F.aggregate(F.zip_with(vector_to_array("features"),
                                    F.array(*[F.lit(c) for c in coefs]), lambda a, b: a * b),
                         F.lit(intercept), lambda acc, x: acc + x)
    prep = binary.stages[0]
    bg_mean = prep.transform(background).agg(F.avg(margin)).first()[0]
    margins = dict(prep.transform(rows).select("order_id", margin).collect())
    for oid, total in sums.items():
        assert total == pytest.approx(margins[oid] - bg_mean, rel=1e-6, abs=1e-9)
    assert contrib.select("feature").distinct().count() == len(K.MODEL_MATRIX)


def test_multiclass_probabilities_sum_to_one(frame):
    model, labels = M.fit_task(frame.filter(F.col("split") == "train"), "delay_category")
    assert labels == K.SEVERITIES
    scored = M.score_task(model, M.task_rows(frame.filter(F.col("split") == "validation"),
                                             "delay_category"), "delay_category", labels)
    sums = scored.select(F.aggregate("class_probabilities", F.lit(0.0), lambda a, x: a + x)
                         .alias("s"), F.size("class_probabilities").alias("n")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 and r["n"] == 5 for r in sums)


def test_background_sample_is_seeded_and_partition_free(spark, frame):
    a = {r[0] for r in W.background_sample(frame, seed=1).collect()}
    b = {r[0] for r in W.background_sample(frame.repartition(5), seed=1).collect()}
    c = {r[0] for r in W.background_sample(frame, seed=2).collect()}
    assert a == b and len(a) == 200 and a != c


def test_preprocessed_matrix_has_no_gaps(spark, sf001):
    long = mj.preprocess_features(spark, sf001)
    bad = long.filter(F.col("value").isNull() | F.isnan("value")).count()
    per_order = long.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert bad == 0 and tuple(per_order) == (44, 44)
