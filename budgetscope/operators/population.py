"""Welfare of whole populations: survey weights, states side by side, and budget
shares along the range of household welfare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetscope.functions.expressions import from_cents

GROUP_KEYS = ("region", "basket")


def attach_weights(kept: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``weight``: how many households each one stands for.

    It is null for a household that has no positive, finite weight.
    """
    usable = (F.col("weight") > 0) & (F.col("weight") < float("inf"))  # NaN counts as larger than infinity
    return kept.join(weights.select("household_id", F.when(usable, F.col("weight")).alias("weight")), "household_id", "left")


def population_poverty(weighted: DataFrame, lines: DataFrame) -> DataFrame:
    """Poor and all people of each group by weight; unweighted households are only counted."""
    rows = weighted.join(F.broadcast(lines.select(*GROUP_KEYS, "line")), list(GROUP_KEYS))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    sums = rows.groupBy(*GROUP_KEYS, "line").agg(
        F.count(F.lit(1)).alias("households"), F.count_if(F.col("weight").isNull()).alias("unweighted"),
        total(F.col("weight")).alias("population"),
        total(F.when(F.col("real") <= F.col("line"), F.col("weight"))).alias("poor_population"),
        F.sum(F.col("weight") * F.col("real")).alias("_real"))
    return sums.select(*GROUP_KEYS, "line", "households", "unweighted", "population", "poor_population",
                       F.try_divide(F.lit(100.0) * F.col("poor_population"), F.col("population")).alias("headcount_pct"),
                       F.try_divide("_real", "population").alias("mean_real"))


def population_group_shares(weighted: DataFrame, groups: DataFrame) -> DataFrame:
    """Weighted spending of each consumption group and its share; 0 for groups without any."""
    spent = weighted.where("weight is not null").select(*GROUP_KEYS, "weight", F.explode("groups").alias("group_name", "cents")) \
        .groupBy(*GROUP_KEYS, "group_name").agg(F.sum(F.col("weight") * from_cents("cents")).alias("amount"))
    amounts = groups.join(F.broadcast(spent), [*GROUP_KEYS, "group_name"], "left") \
        .select(*GROUP_KEYS, "group_name", F.coalesce("amount", F.lit(0.0)).alias("population_amount"))
    whole = F.sum("population_amount").over(Window.partitionBy(*GROUP_KEYS))
    return amounts.withColumn("share", F.try_divide(F.col("population_amount"), whole))


def inequality_between_regions(kept: DataFrame) -> DataFrame:
    """The Theil index of real spending, split into the part within each region and the part between them.

    Households without positive spending are left out.  Summed over the regions of a
    basket, both parts give the index of all its households together.
    """
    positive = kept.where("real > 0")
    # One row for each region and basket.
    means = positive.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("households"), F.avg("real").alias("mean_real"), F.sum("real").alias("_sum"))
    ratio = F.col("real") / F.col("mean_real")
    theil = positive.join(F.broadcast(means.select(*GROUP_KEYS, "mean_real")), list(GROUP_KEYS)) \
        .groupBy(*GROUP_KEYS).agg(F.avg(ratio * F.log(ratio)).alias("theil"))
    nation = Window.partitionBy("basket")
    national_mean = F.sum("_sum").over(nation) / F.sum("households").over(nation)
    return means.join(theil, list(GROUP_KEYS)) \
        .withColumn("spending_share", F.col("_sum") / F.sum("_sum").over(nation)) \
        .withColumn("between", F.col("spending_share") * F.log(F.col("mean_real") / national_mean)) \
        .select(*GROUP_KEYS, "households", "mean_real", "spending_share", "theil",
                (F.col("spending_share") * F.col("theil")).alias("within"), "between")


def engel_curves(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """For each consumption group, the line through the households' budget shares over their log real spending.

    An elasticity under 1 marks a necessity, one above 1 a luxury.  Households
    without positive spending have no shares and are left out.
    """
    lists = groups.groupBy(*GROUP_KEYS).agg(F.collect_set("group_name").alias("_all"))
    bought = F.coalesce(F.try_element_at("groups", F.col("group_name")), F.lit(0))
    rows = kept.where("nominal_cents > 0").join(F.broadcast(lists), list(GROUP_KEYS)) \
        .select(*GROUP_KEYS, "log_real", "nominal_cents", "groups", F.explode("_all").alias("group_name")) \
        .withColumn("share", bought / F.col("nominal_cents"))
    spread = F.min("log_real") < F.max("log_real")
    fitted = rows.groupBy(*GROUP_KEYS, "group_name").agg(
        F.count(F.lit(1)).alias("households"), F.avg("share").alias("mean_share"),
        F.when(spread, F.regr_slope("share", "log_real")).alias("slope"),
        F.when(spread, F.regr_intercept("share", "log_real")).alias("intercept"))
    return fitted.withColumn("elasticity", 1 + F.try_divide("slope", "mean_share"))


def trial_baskets(classified: DataFrame, codes: list[int], refined: str) -> DataFrame:
    """Spending in cents of each household in the refined basket, and in as many others
    as there are excluded codes, each with the records of one code added.

    ``basket`` is ``refined`` or the code as text.  Records are summed once for
    all baskets; a household is in a basket if it has a record there.
    """
    extra: Column = F.when(F.col("item_code").isin(codes), F.col("item_code").cast("string")) if codes else F.lit(None).cast("string")
    amount = F.coalesce(F.round(F.col("amount") * 100).cast("bigint"), F.lit(0))
    sums = classified.where("household_id is not null").withColumn("extra", F.coalesce(extra, F.lit(refined))) \
        .groupBy("region", "household_id", "extra").agg(F.sum(amount).alias("cents")) \
        .groupBy("region", "household_id").agg(F.map_from_entries(F.collect_list(F.struct("extra", "cents"))).alias("sums"))
    names = F.array(*(F.lit(n) for n in (refined, *map(str, codes))))
    base = F.col("sums")[refined]
    return sums.withColumn("basket", F.explode(names)) \
        .where(base.isNotNull() | F.col("sums")[F.col("basket")].isNotNull()) \
        .select("basket", "region", "household_id", (F.coalesce(base, F.lit(0)) + F.when(
            F.col("basket") != refined, F.coalesce(F.col("sums")[F.col("basket")], F.lit(0))).otherwise(0)).alias("nominal_cents"))
