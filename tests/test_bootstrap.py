"""Bootstrap of the poverty line: the two-pass weighted quantile against a
brute-force expansion of every replicate, and the summary's shape."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetscope.operators import bootstrap
from budgetscope.plans import jobs
from tests.builders import WORKED_EXAMPLE, analysis

KEYS = ["region", "basket"]


def _kept_table(spark):
    # Two groups: one with ties, a zero and a spread of values; one of a
    # single household.
    reals = [0.0, 1.0, 2.0, 2.0, 2.0, 3.5, 7.0, 7.0, 10.0, 11.0, 12.5, 40.0, 41.0, 90.0]
    rows = [(26, "refined", hid, v, round(v * 0.94, 2), math.log(v + 1.0))
            for hid, v in enumerate(reals, 1)]
    rows.append((35, "refined", 100, 5.0, 4.7, math.log(6.0)))
    return spark.createDataFrame(
        rows, "region int, basket string, household_id bigint, real double, "
              "nominal double, log_real double")


def _brute_force(spark, kept, replicates, seed, quantile):
    """Expand every replicate into its repeated values and take the quantile."""
    rep = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")
    weights = kept.select(*KEYS, "household_id", "real", "nominal", rep).withColumn(
        "weight", bootstrap.replicate_weight(KEYS, "household_id", F.col("replicate"), seed))
    pdf = weights.toPandas()
    out = {}
    for (region, basket, r), g in pdf.groupby(["region", "basket", "replicate"]):
        values = np.repeat(g["real"].to_numpy(), g["weight"].to_numpy())
        if len(values) == 0:
            continue
        line = float(np.quantile(np.sort(values), quantile))
        nominal = np.repeat(g["nominal"].to_numpy(), g["weight"].to_numpy())
        out[(region, basket, r)] = (line, len(values),
                                    100.0 * np.mean(values <= line),
                                    100.0 * np.mean(nominal <= line))
    return out


@pytest.mark.parametrize("bins", [1, 3, 50])
def test_replicate_lines_match_brute_force(spark, bins):
    kept = _kept_table(spark)
    got = bootstrap.replicate_estimates(kept, KEYS, 0.35, 40, 7, bins).collect()
    want = _brute_force(spark, kept, 40, 7, 0.35)
    assert {(r["region"], r["basket"], r["replicate"]) for r in got} == set(want)
    for r in got:
        line, drawn, real_pct, nominal_pct = want[(r["region"], r["basket"], r["replicate"])]
        assert r["line"] == pytest.approx(line, abs=1e-9)
        assert r["drawn"] == drawn
        assert r["real_pct"] == pytest.approx(real_pct)
        assert r["nominal_pct"] == pytest.approx(nominal_pct)


def test_poisson_weights_have_unit_mean(spark):
    draws = spark.range(200_000).select(
        bootstrap.poisson_weight(bootstrap.unit_hash(F.col("id"), F.lit(3))).alias("w"))
    row = draws.agg(F.avg("w").alias("m"), F.variance("w").alias("v"),
                    F.min("w").alias("lo")).first()
    assert row["m"] == pytest.approx(1.0, abs=0.01)
    assert row["v"] == pytest.approx(1.0, abs=0.02)
    assert row["lo"] == 0


def test_summary_of_worked_example(spark):
    a = analysis(spark, WORKED_EXAMPLE)
    summary = a.line_bootstrap(replicates=60, seed=3).collect()
    stats = {(r["basket"], r["statistic"]): r for r in summary}
    assert set(stats) == {(b, s) for b in ("raw", "refined")
                          for s in ("line", "real_pct", "nominal_pct")}
    points = {r["basket"]: r for r in a.headcount_at_line.collect()}
    for (b, s), r in stats.items():
        # A resample of a handful of households can draw none; it has no line.
        assert 50 <= r["replicates"] <= 60
        assert r["estimate"] == pytest.approx(points[b][s])
        assert r["ci_low"] <= r["ci_high"]
        assert r["std_error"] >= 0


def test_bootstrap_job_on_odd_tables(spark):
    df = jobs.poverty_line_bootstrap(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"),
                                     replicates=30)
    rows = df.collect()
    assert df.columns == ["basket", "statistic", "estimate", "replicate_mean", "std_error",
                          "ci_low", "ci_high", "replicates"]
    line = {r["basket"]: r for r in rows if r["statistic"] == "line"}
    for r in line.values():
        assert 25 <= r["replicates"] <= 30
        assert r["ci_low"] <= r["estimate"] * 1.5 and r["ci_high"] >= r["estimate"] / 1.5
