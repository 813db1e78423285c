"""Attributions of tree models against all subsets of inputs, and against the model's own margin."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from ordersight.functions import constants as K
from ordersight.operators.tree_explain import tree_attributions

INPUTS = K.MODEL_MATRIX[:4]


def subsets(predict, row, background):
    """Shapley values by trying every subset of inputs."""
    n, out = len(row), np.zeros(len(row))
    for j in range(n):
        others = [i for i in range(n) if i != j]
        for size in range(n):
            for chosen in combinations(others, size):
                weight = factorial(size) * factorial(n - size - 1) / factorial(n)
                for z in background:
                    without, used = z.copy(), z.copy()
                    without[list(chosen)] = row[list(chosen)]
                    used[[*chosen, j]] = row[[*chosen, j]]
                    out[j] += weight * (predict(used) - predict(without)) / len(background)
    return out


@pytest.mark.parametrize("kind,settings", [(GBTClassifier, {"maxIter": 4}), (RandomForestRegressor, {"numTrees": 5})], ids=["boosted", "forest"])
def test_attributions_equal_all_subsets(spark, kind, settings):
    draw = np.random.default_rng(1)
    x = draw.integers(0, 5, size=(300, 4)).astype(float)
    y = ((x[:, 0] * x[:, 1] > 4) ^ (x[:, 2] > 2)).astype(float)
    frame = VectorAssembler(inputCols=INPUTS, outputCol="features")
    rows = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                                 ["order_id", *INPUTS, "y"])
    model = kind(labelCol="y", maxDepth=4, seed=1, **settings).fit(frame.transform(rows))
    # The grid of all input values gives the model's output for any mix of two rows.
    grid = [(float(a), float(b), float(c), float(d)) for a in range(5) for b in range(5) for c in range(5) for d in range(5)]
    scored = model.transform(frame.transform(spark.createDataFrame(grid, INPUTS)))
    output = scored.select(*INPUTS, (2 * vector_to_array("rawPrediction")[1] if "rawPrediction" in scored.columns
                                     else F.col("prediction")).alias("out")).collect()
    table = {tuple(r[:4]): r["out"] for r in output}
    background, asked = rows.filter("order_id < 12"), rows.filter("order_id >= 290")
    found = tree_attributions(PipelineModel(stages=[frame, model]), asked, background).collect()
    got = {(r["order_id"], r["feature"]): r["contribution"] for r in found}
    assert len(got) == len(found) == 40
    for i in range(290, 300):
        wanted = subsets(lambda v: table[tuple(v)], x[i], x[:12])
        assert [got[i, f] for f in INPUTS] == pytest.approx(list(wanted), abs=1e-9)
