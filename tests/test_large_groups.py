"""The distributed paths for groups too large to sort in one task.

The bracketed quantiles and the sort-and-offset ranking are forced here on
small inputs and compared with a brute-force answer.
"""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from budgetscope.operators.distribution import global_positions
from budgetscope.operators.quantiles import exact_quantiles, sorted_quantiles


def brute(values, q):
    v = sorted(values)
    pos = (len(v) - 1) * q
    k = math.floor(pos)
    if k == len(v) - 1:
        return v[k]
    return v[k] + (pos - k) * (v[k + 1] - v[k])


def frame(spark, groups):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "g string, x double")


PROBS = [0.0, 0.1, 0.35, 0.5, 0.9, 1.0]


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.lists(st.integers(-50, 50), min_size=1, max_size=60),
                       min_size=1))
def test_bracketed_quantiles_equal_brute_force(spark, groups):
    df = frame(spark, groups)
    names = [f"q{i}" for i in range(len(PROBS))]
    for result in (exact_quantiles(df, ["g"], "x", PROBS, names),
                   sorted_quantiles(df, ["g"], "x", PROBS, names)):
        got = {r["g"]: r for r in result.collect()}
        for g, xs in groups.items():
            assert got[g]["n"] == len(xs)
            for q, name in zip(PROBS, names):
                assert got[g][name] == pytest.approx(brute(xs, q))


def test_bracketed_quantiles_with_many_ties(spark):
    random.seed(7)
    xs = [random.choice([1.0, 2.0, 2.0, 2.0, 3.0]) for _ in range(5000)] + \
        [random.random() for _ in range(20000)]
    df = spark.createDataFrame([("a", x) for x in xs], "g string, x double").repartition(7)
    got = exact_quantiles(df, ["g"], "x", [0.35, 0.5], ["l", "m"], accuracy=100).first()
    assert got["l"] == pytest.approx(brute(xs, 0.35))
    assert got["m"] == pytest.approx(brute(xs, 0.5))


def test_global_positions_match_sorted_order(spark):
    random.seed(3)
    rows = [(g, i, float(random.randint(0, 30))) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id bigint, x double").repartition(5)
    got = global_positions(df, ["g"], ["x", "id"], partitions=4).collect()
    for g in ("a", "b"):
        mine = sorted((r["position"], r["x"], r["id"]) for r in got if r["g"] == g)
        assert [p for p, _, _ in mine] == list(range(1, 501))
        expected = sorted((x, i) for gg, i, x in rows if gg == g)
        assert [(x, i) for _, x, i in mine] == expected


def test_analysis_large_paths_equal_small_paths(spark):
    from tests.builders import WORKED_EXAMPLE, analysis
    small = analysis(spark, WORKED_EXAMPLE)
    large = analysis(spark, WORKED_EXAMPLE)
    large.__dict__["largest_group"] = 10 ** 9
    key = lambda df, cols: sorted(tuple(r[c] for c in cols) for r in df.collect())
    cols = ["basket", "median_log", "mad", "lower", "upper"]
    for a_row, b_row in zip(key(small.bounds, cols), key(large.bounds, cols)):
        assert a_row[0] == b_row[0] and a_row[1:] == pytest.approx(b_row[1:])
    assert key(small.lines, ["basket", "line"]) == key(large.lines, ["basket", "line"])
    ecdf_cols = ["series", "position", "value", "proportion"]
    assert key(small.spending_ecdf, ecdf_cols) == key(large.spending_ecdf, ecdf_cols)
    gini = lambda a: {r["basket"]: r["gini"] for r in a.spending_gini.collect()}
    assert gini(small) == pytest.approx(gini(large))
