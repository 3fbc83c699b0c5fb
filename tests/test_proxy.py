"""Share-based poverty model: quality measures against brute force, and a
fit on the odd tables."""

from __future__ import annotations

import itertools
import os

import pytest

from budgetscope.operators import proxy
from budgetscope.plans import jobs


def _brute_auc(rows):
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0
               for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_quality_matches_brute_force(spark):
    # Ties in probability across and within classes, and a fold with one class.
    scored = [("test", 0.9, True), ("test", 0.4, True), ("test", 0.4, False),
              ("test", 0.1, False), ("test", 0.6, False), ("test", 0.6, True),
              ("train", 0.2, False), ("train", 0.7, False)]
    rows = [(i, f, y, p, p >= 0.5) for i, (f, p, y) in enumerate(scored)]
    df = spark.createDataFrame(
        rows, "household_id bigint, fold string, poor boolean, probability double, "
              "predicted boolean")
    got = {r["fold"]: r for r in proxy.quality(df).collect()}
    test = [(p, y) for f, p, y in scored if f == "test"]
    assert got["test"]["auc"] == pytest.approx(_brute_auc(test))
    assert got["test"]["households"] == 6
    assert got["test"]["accuracy"] == pytest.approx(4 / 6)
    assert got["test"]["precision"] == pytest.approx(2 / 3)
    assert got["test"]["recall"] == pytest.approx(2 / 3)
    assert got["train"]["auc"] is None and got["train"]["recall"] is None


def test_proxy_model_on_odd_tables(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    scored = jobs.poverty_proxy_model(spark, data)
    assert scored.columns == ["household_id", "fold", "poor", "probability", "predicted"]
    rows = scored.collect()
    assert len({r["household_id"] for r in rows}) == len(rows)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    kept = jobs.kept_households(spark, data).where("basket = 'refined'").count()
    assert len(rows) == kept
    weights = jobs.poverty_proxy_weights(spark, data).collect()
    assert weights[-1]["term"] == "(intercept)"
