"""The analysis on the hand-checkable worked example."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import WORKED_EXAMPLE, analysis


@pytest.fixture(scope="module")
def example(spark):
    return analysis(spark, WORKED_EXAMPLE)


def by_basket(df, *cols):
    return {r["basket"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_counts(example):
    counts = by_basket(example.audit_counts, "records", "records_removed", "households",
                       "households_kept")
    assert counts == {"raw": (18, 0, 9, 7), "refined": (15, 3, 8, 6)}


def test_bounds(example):
    b = by_basket(example.bounds, "median_log", "mad", "lower", "upper")
    assert b["raw"] == pytest.approx((5.142907, 0.270542, 3.939590, 6.346224), abs=1e-6)
    assert b["refined"] == pytest.approx((4.967964, 0.244588, 3.880085, 6.055842), abs=1e-6)


def test_poverty_line_and_headcounts(example):
    lines = by_basket(example.lines, "line")
    assert lines["raw"][0] == pytest.approx(160.638298, abs=1e-6)
    assert lines["refined"][0] == pytest.approx(125.0, abs=1e-9)
    heads = by_basket(example.headcount_at_line, "real_poor", "nominal_poor")
    assert heads == {"raw": (3, 4), "refined": (2, 3)}


def test_kept_refined_households(example):
    kept = sorted((r["household_id"], r["nominal"]) for r in example.kept_refined.collect())
    assert kept == [(1, 94.0), (2, 110.0), (3, 120.0), (4, 150.0), (5, 150.0), (6, 180.0)]


def test_group_shares(example):
    shares = {(r["basket"], r["group_name"]): r["share"] for r in example.group_shares.collect()}
    expected = {
        "Educação, Lazer e Cultura": (0.026930, 0.037313),
        "Transporte": (0.053860, 0.074627),
        "Outras Despesas": (0.089767, 0.124378),
        "Alimentação": (0.251346, 0.348259),
        "Habitação": (0.533214, 0.415423),
    }
    for group, (raw, refined) in expected.items():
        assert shares[("raw", group)] == pytest.approx(raw, abs=1e-6)
        assert shares[("refined", group)] == pytest.approx(refined, abs=1e-6)
    assert shares[("raw", "Vestuário")] == pytest.approx(0.044883, abs=1e-6)
    assert ("refined", "Vestuário") not in shares
    for basket in ("raw", "refined"):
        assert sum(v for (b, _), v in shares.items() if b == basket) == pytest.approx(1.0)


def test_compare_keeps_group_of_one_basket(example):
    rows = {r["group_name"]: (r["raw_pct"], r["refined_pct"])
            for r in example.compare_baskets.collect()}
    assert rows["Vestuário"] == (4.49, None)
    assert rows["Habitação"] == (53.32, 41.54)


def test_item_shares_include_outliers(example):
    rows = {(r["group_name"], r["item_name"]): (r["amount"], r["share_pct"])
            for r in example.item_shares.where(F.col("basket") == "refined").collect()}
    assert rows[("Alimentação", "rice")][1] == pytest.approx(50.177936, abs=1e-6)
    assert rows[("Alimentação", "black beans")][1] == pytest.approx(28.469751, abs=1e-6)
    assert rows[("Alimentação", "beans")][1] == pytest.approx(21.352313, abs=1e-6)
    assert rows[("Habitação", "rent")] == (50334.0, 100.0)


def test_sensitivity(example):
    rows = {r["label"]: (r["threshold"], r["real_pct"], r["nominal_pct"])
            for r in example.line_sensitivity.collect()}
    expected = {"+10%": (137.5, 3, 3), "+5%": (131.25, 3, 3), "P35": (125.0, 2, 3),
                "-5%": (118.75, 2, 2), "-10%": (112.5, 1, 2)}
    for label, (threshold, real, nominal) in expected.items():
        t, r, n = rows[label]
        assert t == pytest.approx(threshold)
        assert (r, n) == pytest.approx((100 * real / 6, 100 * nominal / 6))


def test_band_with_literal_line(spark):
    a = analysis(spark, WORKED_EXAMPLE)
    a.__dict__["refined_line"] = spark.createDataFrame([(26, 125.0)], "region int, line double")
    rows = sorted((r["point"], r["threshold"], r["real_pct"], r["nominal_pct"])
                  for r in a.line_band.collect())
    thresholds = [100, 105, 110, 115, 120, 125, 130, 135, 140, 145, 150]
    real = [1, 1, 1, 1, 2, 2, 3, 3, 3, 3, 3]
    nominal = [1, 1, 2, 2, 3, 3, 3, 3, 3, 3, 5]
    for (point, t, r, n), et, er, en in zip(rows, thresholds, real, nominal):
        assert t == pytest.approx(et)
        assert r == pytest.approx(100 * er / 6) and n == pytest.approx(100 * en / 6), point


def test_poor_composition(example):
    groups = {r["group_name"]: (r["mean_amount"], r["share_of_total"])
              for r in example.poor_group_composition.collect()}
    assert groups["Alimentação"] == pytest.approx((45.0, 0.441176), abs=1e-6)
    assert groups["Habitação"] == pytest.approx((57.0, 0.558824), abs=1e-6)
    assert groups["Transporte"] == (0.0, 0.0)
    items = {r["item_code"]: (r["item_name"], r["mean_amount"], r["share_of_group"],
                              r["share_of_total"])
             for r in example.poor_item_composition.collect()}
    assert items[1101001][:2] == ("rice", 30.0)
    assert items[1101001][2:] == pytest.approx((0.666667, 0.294118), abs=1e-6)
    assert items[1101002] == ("beans", None, None, None)
    assert items[8101001] == ("school", None, 0.0, None)
    assert items[2101001][1:3] == (57.0, 1.0)
    assert set(items) == {1101001, 1101002, 8101001, 2101001, 9901001, 5101001}


def test_ecdf_ties_take_consecutive_positions(example):
    rows = sorted((r["position"], r["value"], r["proportion"])
                  for r in example.spending_ecdf.where(F.col("series") == "nominal").collect())
    assert [v for _, v, _ in rows] == [94.0, 110.0, 120.0, 150.0, 150.0, 180.0]
    assert [p for _, _, p in rows] == pytest.approx([i / 6 for i in range(1, 7)])


def test_density_bandwidth(example):
    from budgetscope.operators.distribution import density_grid
    h = {r["basket"]: r["h"] for r in density_grid(example.kept, 200, 3.0).collect()}
    assert h["raw"] == pytest.approx(30.228791, abs=1e-6)
    assert h["refined"] == pytest.approx(23.509419, abs=1e-6)


def test_by_region_matches_single_region(spark):
    every = analysis(spark, WORKED_EXAMPLE, region=None)
    lines = {(r["region"], r["basket"]): r["line"] for r in every.lines.collect()}
    assert lines[(26, "refined")] == pytest.approx(125.0)
    assert lines[(35, "raw")] == pytest.approx(999.0 / 0.94)
