"""Edge cases of classification, trimming, shares and formatting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from budgetscope.config import DEFAULT_EXCLUDED_CODES
from budgetscope.functions.formatting import format_fixed, offset_label
from budgetscope.operators import basket
from budgetscope.sources import tables
from tests.builders import WORKED_EXAMPLE, analysis, records


def test_prefix_edges(spark):
    codes = [1099999, 1100000, 1299999, 1300000, 5200000, None]
    df = spark.createDataFrame([(c,) for c in codes], "item_code bigint")
    got = basket.classify(df, basket.prefix_lookup(tables.read_group_rules(spark))).collect()
    by_code = {r["item_code"]: r["group_name"] for r in got}
    assert by_code == {1099999: "Outras Despesas", 1100000: "Alimentação",
                       1299999: "Alimentação", 1300000: "Outras Despesas",
                       5200000: "Outras Despesas", None: "Outras Despesas"}


def test_exclusions_keep_other_and_null_codes(spark):
    codes = [*DEFAULT_EXCLUDED_CODES, 1201002, None]
    df = spark.createDataFrame([(c,) for c in codes], "item_code bigint")
    kept = basket.refine(df, basket.code_lookup(tables.read_excluded_codes(spark))).collect()
    assert {r["item_code"] for r in kept} == {1201002, None}
    assert len(kept) == 2


def _household_rows(totals, start=1):
    return [(i, hid, 26, 1101001, "rice", float(t))
            for i, (hid, t) in enumerate(((start + j, t) for j, t in enumerate(totals)), 1)]


def test_interpolated_line(spark):
    # Real spending 0, 1, 2, 3 (nominal scaled by the deflator).
    rows = [(i + 1, i + 1, 26, 1101001, "rice", round(v * 0.94, 2)) for i, v in enumerate([0, 1, 2, 3])]
    a = analysis(spark, rows, deflator=0.94)
    reals = sorted(r["real"] for r in a.kept.where(F.col("basket") == "raw").collect())
    assert reals == pytest.approx([0, 1, 2, 3])
    line = a.lines.where(F.col("basket") == "raw").first()["line"]
    assert line == pytest.approx(1.05)


def test_zero_mad_keeps_only_the_median(spark):
    a = analysis(spark, _household_rows([10, 10, 10, 11, 50]))
    bounds = a.bounds.where(F.col("basket") == "raw").first()
    assert bounds["mad"] == 0.0
    assert a.kept.where(F.col("basket") == "raw").count() == 3


def test_outlier_only_group_keeps_zero_share(spark):
    rows = WORKED_EXAMPLE + [(20, 7, 26, 6101001, "medicine", 10.0)]
    shares = {(r["basket"], r["group_name"]): r["share"]
              for r in analysis(spark, rows).group_shares.collect()}
    assert shares[("raw", "Saúde e Cuidados Pessoais")] == 0.0


def test_negative_total_does_not_move_line(spark):
    base = analysis(spark, WORKED_EXAMPLE)
    more = analysis(spark, WORKED_EXAMPLE + [(20, 11, 26, 1101001, "refund", -5.0)])
    key = lambda a: sorted((r["basket"], r["line"]) for r in a.lines.collect())
    assert key(base) == key(more)
    kept = lambda a: sorted((r["basket"], r["household_id"]) for r in a.kept.collect())
    assert kept(base) == kept(more)
    sides = {r["household_id"]: r["side"] for r in more.trimmed.collect()}
    assert sides[11] == "undefined"


def test_null_amount_household_has_zero_total(spark):
    rows = WORKED_EXAMPLE + [(20, 11, 26, 1101001, "rice", None)]
    welfare = {(r["basket"], r["household_id"]): r["nominal"]
               for r in analysis(spark, rows).welfare.collect()}
    assert welfare[("raw", 11)] == 0.0


def test_null_household_counts_in_item_shares_only(spark):
    rows = WORKED_EXAMPLE + [(20, None, 26, 1101001, "rice", 1000.0)]
    a = analysis(spark, rows)
    assert a.matrix.where(F.col("household_id").isNull()).count() == 0
    rice = a.item_totals.where((F.col("basket") == "raw") & (F.col("item_name") == "rice")).first()
    assert rice["amount"] == 30 + 20 + 40 + 50 + 1 + 1000


def test_null_label_counts_in_group_total(spark):
    rows = [(1, 1, 26, 1101001, "rice", 30.0), (2, 1, 26, 1101001, None, 10.0)]
    shares = analysis(spark, rows).item_shares.where(F.col("basket") == "raw").collect()
    assert len(shares) == 1 and shares[0]["share_pct"] == pytest.approx(75.0)


def test_zero_group_total_gives_null_share(spark):
    rows = WORKED_EXAMPLE + [(20, 1, 26, 6101001, "gift", 0.0)]
    health = analysis(spark, rows).item_shares.where(
        F.col("group_name") == "Saúde e Cuidados Pessoais").collect()
    assert health and all(r["share_pct"] is None for r in health)


def test_share_of_group_may_exceed_one(spark):
    # Two poor households; only one buys the group's single item, for 10.
    rows = [(1, 1, 26, 1101001, "rice", 50.0), (2, 2, 26, 1101001, "rice", 50.0),
            (3, 1, 26, 7101001, "haircut", 10.0),
            (4, 3, 26, 1101001, "rice", 70.0), (5, 4, 26, 1101001, "rice", 80.0),
            (6, 5, 26, 1101001, "rice", 90.0), (7, 6, 26, 1101001, "rice", 100.0)]
    a = analysis(spark, rows)
    poor = {r["household_id"] for r in a.poor.collect()}
    assert poor == {1, 2}
    group = {r["group_name"]: r["mean_amount"] for r in a.poor_group_composition.collect()}
    assert group["Despesas Pessoais"] == 5.0
    item = a.poor_item_composition.where(F.col("item_code") == 7101001).first()
    assert item["mean_amount"] == 10.0 and item["share_of_group"] == 2.0


def test_empty_region(spark):
    a = analysis(spark, WORKED_EXAMPLE, region=99)
    assert a.welfare.count() == 0
    assert a.lines.count() == 0
    assert a.basket_summary.count() == 0


def test_number_formatting(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234.5,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(format_fixed(F.col("x"), 2)).collect()]
    assert got == ["0.12", "2.67", "1234.50", "-0.00"]


def test_offset_labels(spark):
    df = spark.createDataFrame([(0.1,), (0.05,), (0.0,), (-0.05,), (-0.1,)], "o double")
    got = [r[0] for r in df.select(offset_label(F.col("o"))).collect()]
    assert got == ["+10%", "+5%", "P35", "-5%", "-10%"]


def test_copies_collapse(spark):
    rows = WORKED_EXAMPLE + [WORKED_EXAMPLE[0], WORKED_EXAMPLE[0]]
    df = records(spark, rows)
    assert tables.clean_records(df).count() == len(WORKED_EXAMPLE)
    a = analysis(spark, rows)
    welfare = {(r["basket"], r["household_id"]): r["nominal"] for r in a.welfare.collect()}
    assert welfare[("raw", 1)] == 94.0


def test_nan_amount_is_null(spark):
    df = records(spark, [(1, 1, 26, 1101001, "rice", float("nan"))])
    assert tables.clean_records(df).first()["amount"] is None
