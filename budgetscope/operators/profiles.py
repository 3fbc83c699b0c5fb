"""Typical consumption profiles: households sorted by what they spend their budget on.

Spark ML's k-means is run from several starts, and the best division is
refined until no centre moves.  Each step sums the households of a profile
where they are, so only the centres come to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

PROFILES = 5
# The division found depends on where k-means starts; the best of so many is taken.
STARTS = 6
MAX_STEPS = 60
# Households in one part of the table: many small parts cost each step more than its sums.
PART_ROWS = 50_000
# Centres that move less than this have settled.
SETTLED = 1e-6


def budget_shares(kept: DataFrame, groups: list[str]) -> DataFrame:
    """``shares`` of each household's spending, in the order of ``groups``; households without positive spending are left out."""
    bought = [F.coalesce(F.try_element_at("groups", F.lit(g)), F.lit(0)) / F.col("nominal_cents") for g in groups]
    return kept.where("nominal_cents > 0").select("household_id", "region", F.array(*bought).alias("shares"))


def _nearest(centres: list[list[float]]) -> Column:
    """The squared distance to the nearest centre and that centre's number."""
    def distance(centre: list[float]) -> Column:
        apart = [F.col("shares")[i] - F.lit(x) for i, x in enumerate(centre)]
        return sum((d * d for d in apart[1:]), apart[0] * apart[0])

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(k).alias("centre")) for k, c in enumerate(centres))))


def _starting_centres(households: DataFrame, width: int, profiles: int) -> list[list[float]]:
    columns = [f"share_{i}" for i in range(width)]
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(
        households.select(*(F.col("shares")[i].alias(c) for i, c in enumerate(columns)))).select("features").persist()
    try:
        fits = [KMeans(k=profiles, seed=seed, maxIter=MAX_STEPS, tol=SETTLED).fit(vectors) for seed in range(STARTS)]
        return [c.tolist() for c in min(fits, key=lambda m: m.summary.trainingCost).clusterCenters()]
    finally:
        vectors.unpersist()


def _divided(households: DataFrame, centres: list[list[float]], width: int) -> list[Row]:
    """For each centre that has households, from most to fewest: their number, their mean and the farthest one."""
    return households.withColumn("at", _nearest(centres)).groupBy("at.centre").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.avg(F.col("shares")[i]) for i in range(width))).alias("mean"),
        F.max(F.struct("at.distance", "shares")).alias("farthest")).orderBy(F.desc("n"), "centre").collect()


def consumption_profiles(households: DataFrame, width: int, profiles: int = PROFILES) -> DataFrame:
    """Adds ``profile``, numbered from 1 by falling number of households, to a table of ``shares`` with ``width`` groups.

    Households with equal shares have the same profile.  If there are fewer
    different sets of shares than ``profiles``, each is a profile of its own.
    The table is read once for each step, so cache it.
    """
    wanted = households.select("shares").distinct().limit(profiles).count()
    if not wanted:
        return households.withColumn("profile", F.lit(None).cast("int"))
    centres = _starting_centres(households, width, profiles)
    found = _divided(households, centres, width)
    for _ in range(MAX_STEPS):
        if len(found) < wanted:
            # A profile without households starts anew at the household that is farthest from its centre.
            centres = [r["mean"] for r in found] + [max(r["farthest"] for r in found)["shares"]]
        elif any(abs(x - y) >= SETTLED for r in found for x, y in zip(r["mean"], centres[r["centre"]])):
            centres = [r["mean"] for r in found]
        else:
            break
        found = _divided(households, centres, width)
    number = F.create_map(*(F.lit(x) for k, r in enumerate(found) for x in (r["centre"], k + 1)))
    return households.withColumn("profile", number[_nearest(centres)["centre"]])


def profile_means(profiled: DataFrame, groups: list[str]) -> DataFrame:
    """Each profile's number of households and their mean share of each group."""
    names = F.array(*map(F.lit, groups))
    return profiled.select("profile", F.explode(F.arrays_zip(names.alias("group_name"), F.col("shares").alias("share"))).alias("s")) \
        .groupBy("profile", F.col("s.group_name").alias("group_name")).agg(F.count(F.lit(1)).alias("households"), F.avg("s.share").alias("mean_share"))
