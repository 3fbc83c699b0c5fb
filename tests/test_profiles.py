"""Consumption profiles against k-means in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from budgetscope.operators import profiles
from budgetscope.plans import jobs, report
from budgetscope.session import shared_path
from tests.conftest import data_root


def _least_cost(x: np.ndarray, k: int, starts: int = 60) -> float:
    rng, least = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(100):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.stack([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
        least = min(least, ((x[:, None] - centres) ** 2).sum(2).min(1).sum())
    return least


def test_division_is_close_to_the_best(spark):
    folder = f"{data_root()}/sf0.01"
    found = jobs.consumption_profiles(spark, folder).toPandas()
    a = jobs.analysis(spark, folder, None)
    kept = a.kept.where("basket = 'refined' and nominal > 0").select("household_id", "region")
    amounts = a.matrix.where("basket = 'refined'").join(kept, ["household_id", "region"]).toPandas()
    a.release()
    wide = amounts.pivot_table(index=["household_id", "region"], columns="group_name", values="amount", fill_value=0)
    wide = wide.div(wide.sum(axis=1), axis=0)
    profile = found.set_index(["household_id", "region"]).profile
    assert profile.index.is_unique and set(profile.index) == set(wide.index)
    profile = profile.loc[wide.index].to_numpy()
    sizes = np.bincount(profile)[1:]
    assert len(sizes) == 5 and sizes.min() > 0 and (np.diff(sizes) <= 0).all()

    x = wide.to_numpy()
    centres = np.stack([x[profile == k].mean(0) for k in range(1, 6)])
    apart = ((x[:, None] - centres) ** 2).sum(2)
    own = apart[np.arange(len(x)), profile - 1]
    assert (own > apart.min(1) + 1e-12).mean() <= 0.01
    assert own.sum() <= 1.1 * _least_cost(x, 5)

    means = spark.read.parquet(report.report_tables(spark, shared_path(spark, "reports", "consumption_profiles"))["profiles"]).toPandas()
    for r in means.itertuples():
        assert r.households == sizes[r.profile - 1]
        assert r.mean_share == pytest.approx(centres[r.profile - 1, wide.columns.get_loc(r.group_name)], abs=1e-9)


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6])
def test_few_different_households(spark, different):
    # Set k of shares belongs to 40 * (k + 1) households.
    rows = [(k * 1000 + i, 26, [k / 10, 1 - k / 10]) for k in range(different) for i in range(40 * (k + 1))]
    households = spark.createDataFrame(rows, "household_id bigint, region int, shares array<double>")
    found = profiles.consumption_profiles(households, 2).collect()
    assert len(found) == len(rows)
    pairs = {(tuple(r["shares"]), r["profile"]) for r in found}
    assert len(pairs) == different
    assert {p for _, p in pairs} == set(range(1, min(different, 5) + 1))
