"""Whitening against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetscope.llm.whitening import identity_error, learn_whitening, whitened

SCHEMA = "id long, vector array<double>"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)], SCHEMA)


def covariance(x):
    centred = x - x.mean(0)
    return centred.T @ centred / len(x)


def test_components_equal_eigenvectors(spark):
    chosen = np.random.default_rng(3)
    x = chosen.standard_normal((400, 12)) @ chosen.standard_normal((12, 12)) + 1e6
    rows = table(spark, x)
    model = learn_whitening(rows, "vector", 5)
    values, vectors = np.linalg.eigh(covariance(x - 1e6))
    assert model.deviations ** 2 == pytest.approx(values[:-6:-1], rel=1e-9)
    assert np.abs((model.directions * vectors[:, :-6:-1]).sum(0)) == pytest.approx(np.ones(5), abs=1e-9)
    assert model.explained == pytest.approx(values[:-6:-1] / values.sum(), rel=1e-9)
    found = np.array([r[0] for r in rows.select(whitened(F.col("vector"), model)).collect()])
    assert np.abs(covariance(found) - np.eye(5)).max() < 1e-9 and identity_error(rows, "vector", model) < 1e-9


def test_equal_variances_are_all_found(spark):
    x = np.vstack([np.eye(8)] * 5)
    model = learn_whitening(table(spark, x), "vector", 8)
    assert model.deviations ** 2 == pytest.approx([0.125] * 7)
    assert model.directions.T @ model.directions == pytest.approx(np.eye(7), abs=1e-12)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = table(spark, [None, [], [1, None], [nan, 1], [inf, 1], [1, 2], [1, 2], [3, 2]])
    model = learn_whitening(rows, "vector", 4)
    assert model.n == 3 and len(model.deviations) == 1
    found = [r[0] for r in rows.orderBy("id").select(whitened(F.col("vector"), model)).collect()]
    assert found[:5] == [None] * 5 and np.abs(np.ravel(found[5:])) == pytest.approx([0.5 ** 0.5] * 2 + [2 ** 0.5])
    for none in (rows.limit(0), table(spark, [[1, 2], [1, 2]])):
        model = learn_whitening(none, "vector", 4)
        assert len(model.deviations) == 0 and identity_error(none, "vector", model) == 0
    with pytest.raises(ValueError):
        learn_whitening(table(spark, [[1, 2], [1]]), "vector", 1)
