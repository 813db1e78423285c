"""Whitening against NumPy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ordersight.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, number int, x string"


def test_whitened_values_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(W, "ROWS", 16)
    monkeypatch.setattr(W, "TOGETHER", 2)
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    vectors[200:] = vectors[7]  # a third of all rows are one vector
    rows = [(i, v.tolist(), 0, "own") for i, v in enumerate(vectors)]
    odd = [(900, None, 0, ""), (901, [1.0] * 5 + [None], 0, ""), (902, [float("nan")] * 6, 0, ""), (903, [float("inf")] * 6, 0, ""),
           (904, [1.0], 0, ""), (905, [], 0, "")]
    found = W.whiten(spark.createDataFrame(rows + odd, SCHEMA)).orderBy("vec_id", "component").collect()
    x = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r["whitened"] for r in found]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-9)
    assert {r["n"] for r in found} == {len(fit)}
    assert [r["deviation"] for r in found[::4]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in found[:4]], values[::-1][:4] / values.sum())
    assert found[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, 0, "")], [(1, [0.5, 0.5], 0, ""), (2, [0.5, 0.5], 0, "")]], ids=["empty", "null", "one vector"])
def test_without_variance_there_are_no_components(spark, rows):
    assert W.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_flat_directions_have_no_component(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], 0, "") for i in range(5)]
    assert {r["component"] for r in W.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
