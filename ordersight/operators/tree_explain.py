"""Exact attributions for boosted trees and regression forests.

The interventional Shapley value of an input compares a row with each background row: of all
orders in which inputs switch from the background's value to the row's, how much does the
prediction move when this one switches, on average? A leaf is reached by a mix of the two rows
only if some inputs come from the row and some from the background, and for each leaf those sets
are small. So the answer per leaf depends only on which of its conditions the row meets; it is
worked out once for every such pattern, and rows just look it up, in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import constants as K

STEP = re.compile(r"( *)(?:(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: (\S+))$")


@dataclass
class Leaf:
    value: float
    inputs: np.ndarray
    above: np.ndarray
    """The row must lie above these thresholds ..."""
    up_to: np.ndarray
    """... and not above these."""

    def patterns(self, rows: np.ndarray) -> np.ndarray:
        """For each row, a number whose bits tell which inputs meet the leaf's conditions."""
        own = rows[:, self.inputs]
        return ((own > self.above) & (own <= self.up_to)) @ (1 << np.arange(len(self.inputs)))


def leaves(model) -> list[Leaf]:
    """All leaves of a fitted model with the conditions that lead to them.

    Values add up to the model's output: log-odds of a classifier, the prediction of a regression.
    """
    if not isinstance(model, (GBTClassificationModel, GBTRegressionModel, RandomForestRegressionModel)):
        raise TypeError(f"no attributions for {type(model).__name__}")
    weights = [1 / model.getNumTrees] * model.getNumTrees if isinstance(model, RandomForestRegressionModel) else model.treeWeights
    scale = 2.0 if isinstance(model, GBTClassificationModel) else 1.0  # its probability is logistic in twice the sum
    found = []
    for weight, tree in zip(weights, model.trees):
        path: list[tuple[int, int, str, float]] = []
        for line in tree.toDebugString.splitlines()[1:]:
            step = STEP.match(line)
            if step is None:
                raise ValueError(f"can't read the tree at {line.strip()!r}")
            depth, side, feature, threshold, value = len(step[1]), *step.groups()[1:]
            path = [p for p in path if p[0] < depth]
            if value is None:
                path.append((depth, int(feature), side, float(threshold)))
                continue
            inputs = sorted({p[1] for p in path})
            above = [max((t for _, f, side, t in path if f == i and side == "Else"), default=-np.inf) for i in inputs]
            up_to = [min((t for _, f, side, t in path if f == i and side == "If"), default=np.inf) for i in inputs]
            found.append(Leaf(scale * weight * float(value), np.array(inputs, dtype=int), np.array(above), np.array(up_to)))
    return found


def leaf_shares(leaf: Leaf, background: np.ndarray) -> np.ndarray:
    """Shapley values of the leaf's inputs for every pattern of a row, averaged over the background rows."""
    size = len(leaf.inputs)
    bits = (np.arange(1 << size)[:, None] >> np.arange(size)) & 1
    shares = np.zeros((1 << size, size))
    for pattern, count in zip(*np.unique(leaf.patterns(background), return_counts=True)):
        other = bits[pattern]
        reachable = (bits | other).all(axis=1)
        own, others = bits & ~other & 1, ~bits & other & 1
        for row in np.flatnonzero(reachable):
            p, q = int(own[row].sum()), int(others[row].sum())
            if p:
                shares[row] += count * own[row] * factorial(p - 1) * factorial(q) / factorial(p + q)
            if q:
                shares[row] -= count * others[row] * factorial(p) * factorial(q - 1) / factorial(p + q)
    return leaf.value * shares / len(background)


def tree_attributions(model: PipelineModel, rows: DataFrame, background: DataFrame, key: str = "order_id") -> DataFrame:
    """(key, feature, contribution) for every row and input of a pipeline that ends in a tree model.

    Contributions of a row add up to its output less the mean output of the background rows. The
    background is a fixed small sample; it and the tables per leaf travel with the tasks.
    """
    def matrix(frame: DataFrame) -> DataFrame:
        return model.stages[0].transform(frame).select(key, vector_to_array("features").alias("x"))

    sample = np.array([r["x"] for r in matrix(background).collect()])
    if not len(sample):
        raise ValueError("attributions need background rows")
    tables = [(leaf, leaf_shares(leaf, sample)) for leaf in leaves(model.stages[-1]) if len(leaf.inputs)]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, sample.shape[1])
            out = np.zeros_like(x)
            for leaf, shares in tables:
                out[:, leaf.inputs] += shares[leaf.patterns(x)]
            values = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [key, "contributions"])

    kind = rows.schema[key].dataType.simpleString()
    names = F.array(*(F.lit(f) for f in K.MODEL_MATRIX))
    return matrix(rows).mapInArrow(explain, f"{key} {kind}, contributions array<double>") \
        .select(key, F.posexplode("contributions").alias("i", "contribution")).select(key, F.get(names, F.col("i")).alias("feature"), "contribution")
