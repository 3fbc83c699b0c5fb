"""Queries over states, weights and trial baskets, against plain pandas on the same kept households."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pytest

from budgetscope.operators import labels, population
from budgetscope.plans import jobs
from budgetscope.sources import tables
from tests.builders import WORKED_EXAMPLE, analysis
from tests.conftest import data_root
from tests.rows import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="module")
def every_state(spark, folder):
    """Kept households with their line, and what they spend in each group."""
    a = jobs.analysis(spark, folder, None)
    kept = a.kept.join(a.lines.select("region", "basket", "line"), ["region", "basket"]).drop("groups").toPandas()
    matrix = a.matrix.toPandas().merge(kept, on=["region", "basket", "household_id"])
    a.release()
    return kept, matrix


@pytest.fixture(scope="module")
def weights(folder):
    w = pd.read_parquet(f"{folder}/household_weights.parquet")
    return w[(w.weight > 0) & np.isfinite(w.weight)]


def test_engel_curves(spark, folder, every_state):
    own = every_state[1].query("region == 26 and nominal > 0")
    expected = []
    for (basket, group), g in own.groupby(["basket", "group_name"]):
        share = g.amount / g.nominal
        slope, intercept = np.polyfit(g.log_real, share, 1)
        expected.append((basket, group, len(g), share.mean(), slope, intercept, 1 + slope / share.mean() if share.mean() else None))
    assert_same_rows(jobs.engel_curves(spark, folder).collect(), expected, rel=1e-6)


def test_one_household_has_no_engel_curve(spark):
    a = analysis(spark, [(1, 1, 26, 1101001, "rice", 30.0)])
    row = population.engel_curves(a.kept, a.basket_groups).where("basket = 'raw'").first()
    assert (row["mean_share"], row["slope"], row["intercept"], row["elasticity"]) == (1.0, None, None, None)


def test_inequality_parts_add_up_to_the_national_index(spark, folder, every_state):
    got = jobs.inequality_between_states(spark, folder).toPandas()
    for basket, g in every_state[0].query("real > 0").groupby("basket"):
        ratio = g.real / g.real.mean()
        own = got[got.basket == basket]
        assert own.households.sum() == len(g)
        assert own.spending_share.sum() == pytest.approx(1)
        assert (own.within + own.between).sum() == pytest.approx((ratio * np.log(ratio)).mean())


def test_population_poverty(spark, folder, every_state, weights):
    joined = every_state[0].merge(weights, on="household_id", how="left")
    expected = []
    for (region, basket), g in joined.groupby(["region", "basket"]):
        all_people, poor = g.weight.sum(), g.weight[g.real <= g.line].sum()
        expected.append((region, basket, g.line.iloc[0], len(g), int(g.weight.isna().sum()), all_people, poor,
                         100 * poor / all_people if all_people else None, (g.weight * g.real).sum() / all_people if all_people else None))
    assert_same_rows(jobs.population_poverty_by_region(spark, folder).collect(), expected)


def test_unusable_weights_leave_a_household_unweighted(spark):
    a = analysis(spark, WORKED_EXAMPLE)
    given = spark.createDataFrame([(1, float("nan")), (2, float("inf")), (3, 0.0), (4, -1.0), (5, None)], "household_id long, weight double")
    weighted = population.attach_weights(a.kept, given)
    for row in population.population_poverty(weighted, a.lines).collect():
        assert row["unweighted"] == row["households"] and row["population"] == 0 and row["headcount_pct"] is None and row["mean_real"] is None
    assert {r["share"] for r in population.population_group_shares(weighted, a.basket_groups).collect()} == {None}


def test_population_group_shares(spark, folder, every_state, weights):
    joined = every_state[1].merge(weights, on="household_id")
    spent = (joined.weight * joined.amount).groupby([joined.region, joined.basket, joined.group_name]).sum()
    got = jobs.population_group_shares_by_region(spark, folder).toPandas().set_index(["region", "basket", "group_name"])
    ranked = jobs.group_shares_by_region(spark, folder)
    assert len(got) == ranked.count()
    np.testing.assert_allclose(got.population_amount, spent.reindex(got.index).fillna(0), rtol=1e-9)
    sums = got.share.groupby(level=[0, 1]).sum(min_count=1).dropna()
    np.testing.assert_allclose(sums, 1)


def test_each_trial_basket_equals_an_analysis_without_that_exclusion(spark, folder):
    codes = [r[0] for r in tables.read_excluded_codes(spark, folder).collect()]
    got = {r["item_code"]: r for r in jobs.exclusion_sensitivity(spark, folder).collect()}
    assert set(got) == set(codes)
    records = jobs.analysis(spark, folder).region_records.toPandas()
    bought = records[records.item_code.isin(codes)].item_code.value_counts()
    absent = next(c for c in codes if c not in bought) if len(bought) < len(codes) else None

    def poor_and_line(excluded):
        kept_records = records[~records.item_code.isin(excluded) & records.household_id.notna()]
        real = kept_records.groupby("household_id").amount.sum() / 0.94
        log = np.log(real[real > -1] + 1)
        sigma = 1.4826 * (log - log.median()).abs().median()
        kept = real[log.index][(log - log.median()).abs() <= 3 * sigma]
        line = kept.quantile(0.35)
        return set(kept.index[kept <= line + 1e-9]), line, len(kept)

    refined, refined_line, _ = poor_and_line(codes)
    for code in [*bought.index[:2], *bought.index[-1:]]:
        trial, line, n = poor_and_line([c for c in codes if c != code])
        row = got[code]
        assert (row["refined_line"], row["trial_line"]) == (pytest.approx(refined_line), pytest.approx(line))
        assert (row["trial_kept"], row["newly_poor"], row["no_longer_poor"]) == (n, len(trial - refined), len(refined - trial))
    if absent:
        assert got[absent]["trial_line"] == got[absent]["refined_line"]
        assert got[absent]["newly_poor"] == got[absent]["no_longer_poor"] == 0


def test_item_dictionary(spark):
    rows = [(1, "Café"), (1, unicodedata.normalize("NFD", " CAFÉ ")), (1, "tea"), (1, None), (1, " \t"), (2, "b"), (2, "a"), (None, "x"), (3, "")]
    got = labels.item_dictionary(spark.createDataFrame(rows, "item_code long, item_name string"))
    assert_same_rows(got.collect(), [(1, "café", 3, 2, 2, 3), (2, "a", 2, 1, 2, 2)])


def test_reviews_of_learnt_groups(spark, folder):
    assigned = jobs.item_group_from_label(spark, folder).toPandas().set_index("record_id").group_name
    reviews = pd.read_parquet(f"{folder}/reviewed_groups.parquet").dropna()
    reviews = reviews[reviews.record_id.isin(assigned.index)]
    same = reviews.group_name == reviews.record_id.map(assigned)
    expected = [(g, len(s), int(s.sum()), s.mean()) for g, s in same.groupby(reviews.group_name, observed=True)]
    got = jobs.item_group_from_label_review(spark, folder).collect()
    assert_same_rows(got, expected)
    assert sum(r["agreed"] for r in got) > max(r["reviewed"] for r in got)


def test_integrated_summary_counts_both_sources(spark, folder):
    got = jobs.integrated_survey_summary(spark, folder).toPandas().query("basket == 'raw'")
    delivered = tables.read_records(spark, folder).where("region is not null").count()
    uploaded = jobs.ingest_survey_uploads(spark, folder).where("region is not null").count()
    assert (got.records.sum(), got.uploaded_records.sum()) == (delivered + uploaded, uploaded)


def test_near_lines_of_small_states_stay_in_range(spark, folder, every_state):
    got = jobs.approx_poverty_line_by_region(spark, folder).toPandas()
    joined = every_state[0].drop(columns="line").merge(got, on=["region", "basket"])
    exact = every_state[0].groupby(["region", "basket"]).line.first()
    for key, g in joined.groupby(["region", "basket"]):
        assert 0.34 <= (g.real <= g.line).mean() <= 0.36 or g.line.iloc[0] == pytest.approx(exact[key])
