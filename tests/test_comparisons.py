"""States, months, items and repaired records against plain pandas."""

from __future__ import annotations

import csv

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from budgetscope.config import AnalysisConfig
from budgetscope.operators import repairs
from budgetscope.plans import comparisons, jobs
from budgetscope.plans.analysis import WelfareAnalysis
from budgetscope.sources import tables
from tests.builders import WORKED_EXAMPLE, analysis, records
from tests.conftest import data_root
from tests.rows import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


def test_item_parts_equal_all_pairs_of_households(spark):
    # Households 3 and 5 spend the same, and one record has no code.
    rows = [*WORKED_EXAMPLE[:15], (30, 6, 26, None, "?", 20.0), (31, 3, 26, 1101001, "rice", None)]
    a = analysis(spark, rows)
    kept = {(r["basket"], r["household_id"]): r["nominal"] for r in a.kept.collect()}
    expected = []
    for basket in ("raw", "refined"):
        own = {h: x for (b, h), x in kept.items() if b == basket}
        rank = {h: np.mean([i + 1 for i, y in enumerate(sorted(own.values())) if y == x]) for h, x in own.items()}
        n, total = len(own), sum(own.values())
        bought = pd.DataFrame([r for r in a.tagged.where(F.col("basket") == basket).collect() if r["household_id"] in own], columns=a.tagged.columns)
        for (code, group), g in bought.groupby(["item_code", "group_name"], dropna=False):
            amount, part = g.amount.sum(), sum(x * (rank[h] - (n + 1) / 2) for h, x in zip(g.household_id, g.amount.fillna(0)))
            expected.append((basket, None if pd.isna(code) else int(code), group, g.household_id.nunique(), amount, amount / total, 2 * part / n / total))
    found = comparisons.inequality_by_item(a).select("basket", "item_code", "group_name", "households", "amount", "share", "gini_part").collect()
    assert_same_rows(found, expected)


def test_item_parts_sum_to_the_gini_coefficient(spark, folder):
    parts = jobs.inequality_by_item(spark, folder).groupBy("basket").agg(F.sum("share"), F.sum("gini_part"))
    assert_same_rows(parts.collect(), [(r["basket"], 1.0, r["gini"]) for r in jobs.spending_gini(spark, folder).collect()], rel=1e-6)


def test_national_line(spark, folder):
    a = jobs.analysis(spark, folder, None)
    every = a.welfare.toPandas()
    a.release()
    weight = pd.read_parquet(f"{folder}/household_weights.parquet").set_index("household_id").weight
    weight = weight[(weight > 0) & np.isfinite(weight)]
    expected = []
    for basket, g in every.groupby("basket"):
        middle = g.log_real.median()
        spread = 3 * 1.4826 * (g.log_real - middle).abs().median()
        kept = g[(g.log_real >= middle - spread) & (g.log_real <= middle + spread)].assign(weight=lambda k: k.household_id.map(weight).fillna(0))
        line = kept.real.quantile(0.35)
        kept["poor"] = kept.real <= line
        all_poor = kept.weight[kept.poor].sum()
        for region, r in kept.groupby("region"):
            people, poor = r.weight.sum(), r.weight[r.poor].sum()
            expected.append((region, basket, line, len(r), r.poor.sum(), people, poor, 100 * poor / people if people else None, poor / all_poor))
    assert_same_rows(jobs.poverty_at_national_line(spark, folder).collect(), expected)


def test_each_month_is_an_analysis_of_the_records_so_far(spark, folder):
    found = jobs.poverty_line_revisions(spark, folder).toPandas()
    months = sorted(set(found.month))
    for month in (months[1], months[5], months[-1]):
        end = pd.Timestamp(month) + pd.offsets.MonthBegin(1)
        so_far = tables.read_records(spark, folder).where(F.col("received_at") < F.lit(end.to_pydatetime()))
        a = WelfareAnalysis(so_far, tables.read_group_rules(spark, folder), tables.read_excluded_codes(spark, folder), config=AnalysisConfig())
        own = found[found.month == month]
        assert_same_rows(own[["basket", "records", "households", "kept", "line"]].itertuples(index=False), a.basket_summary.select("basket", "records", "households", "kept", "line").collect())
        a.release()
    assert (found[found.month == months[-1]].ratio_to_final == 1).all()


def test_repaired_values(spark):
    rows = [(1, 1, 26, 5, "a", 1.0), (2, 1, 35, 5, "a", 4.0), (3, 1, None, 5, "a", 2.0), (4, 1, 0, 5, "a", None),  # 26 and 35 tie
            (5, 2, 0, 5, "a", 9.0), (6, None, None, 5, "a", None), (7, 3, 41, 5, "a", None), (8, 3, 41, None, "a", None), (9, 3, 41, 6, "a", None), (10, 3, 41, 7, "a", 0.0)]
    found = {r["record_id"]: r for r in repairs.repair_amounts(repairs.repair_regions(records(spark, rows))).collect()}
    assert len(found) == len(rows)
    assert {k: r["region"] for k, r in found.items() if r["region_repaired"]} == {3: 26, 4: 26}
    assert [found[k]["region"] for k in (5, 6)] == [0, None]
    # The median in state 26 is that of 1 and 2; anywhere it is that of 1, 2, 4 and 9.
    assert {k: r["amount"] for k, r in found.items() if r["amount_repaired"]} == {4: 1.5, 6: 3.0, 7: 3.0}
    assert [found[k]["amount"] for k in (8, 9, 10)] == [None, None, 0.0]
    assert repairs.repair_amounts(repairs.repair_regions(records(spark, []))).count() == 0


def test_repaired_records_of_a_survey(spark, folder):
    raw = tables.read_records(spark, folder).toPandas()
    known = raw[raw.region.fillna(0) != 0].groupby(["household_id", "region"]).size().reset_index(name="n").sort_values(["n", "region"], ascending=[False, True])
    usual = known.drop_duplicates("household_id").set_index("household_id").region
    region = raw.region.where(raw.region.fillna(0) != 0, raw.household_id.map(usual)).fillna(raw.region)
    local, anywhere = raw.groupby([raw.item_code, region]).amount.median(), raw.groupby("item_code").amount.median()
    keys = pd.MultiIndex.from_arrays([raw.item_code, region])
    amount = raw.amount.fillna(pd.Series(local.reindex(keys).to_numpy(), raw.index)).fillna(raw.item_code.map(anywhere))
    found = jobs.repaired_records(spark, folder).toPandas().set_index("record_id").loc[raw.record_id]
    assert np.allclose(found.region.astype(float), region.astype(float), equal_nan=True)
    assert np.allclose(found.amount.astype(float), amount, equal_nan=True)
    assert found.amount_repaired.sum() == (raw.amount.isna() & amount.notna()).sum() > 0


def test_a_survey_file_gives_the_same_report_as_the_tables(spark, folder, tmp_path):
    with open(tmp_path / "survey.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(["domicilio", "uf", "cod_subitem", "subitem", "gasto"])
        writer.writerows(r[1:] for r in WORKED_EXAMPLE)
    columns = ["group_name", "item_code", "item_name", "mean_amount", "share_of_group", "share_of_total"]
    expected = analysis(spark, WORKED_EXAMPLE).poor_item_composition.select(*columns).collect()
    assert_same_rows(jobs.analyse_survey_file(spark, str(tmp_path / "survey.csv"), folder).select(*columns).collect(), expected)
