"""Household spending: the household-by-group matrix and welfare measures.

Households are keyed by (household_id, region) within a basket.  Records
are first summed per household and group (map-side combined, so a
household with many records, or a hot item, costs one shuffled row per
input partition), then rolled up to one row per household that carries its
group totals in a small map.  Later steps (shares, the matrix, the poor
households' composition) read that household table instead of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.functions.expressions import cents, from_cents, log_spending
from budgetscope.operators.lookups import join_small

HOUSEHOLD_KEYS = ("basket", "region", "household_id")


def household_groups(tagged: DataFrame) -> DataFrame:
    """Spending in cents per (basket, region, household, group)."""
    return tagged.where(F.col("household_id").isNotNull()) \
        .groupBy("basket", "region", "household_id", "group_name") \
        .agg(F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"))


def household_table(tagged: DataFrame, deflator: float) -> DataFrame:
    """One row per basket and household with nominal, real and log real
    spending and a map ``groups`` from group name to spending in cents."""
    per_group = household_groups(tagged)
    households = per_group.groupBy(*HOUSEHOLD_KEYS).agg(
        F.sum("cents").alias("nominal_cents"),
        F.map_from_entries(F.collect_list(F.struct("group_name", "cents"))).alias("groups"))
    return welfare_of(households.select(*HOUSEHOLD_KEYS, "groups", "nominal_cents"), deflator)


def welfare_of(households: DataFrame, deflator: float) -> DataFrame:
    """Add nominal, real and log real spending to households with ``nominal_cents``."""
    nominal = from_cents("nominal_cents")
    return households.select("*", nominal.alias("nominal"), (nominal / F.lit(float(deflator))).alias("real")) \
        .withColumn("log_real", log_spending("real"))


def basket_groups(tagged: DataFrame) -> DataFrame:
    """Groups occurring among each (region, basket)'s household records."""
    return tagged.where(F.col("household_id").isNotNull()) \
        .select("region", "basket", "group_name").distinct()


def welfare_columns(households: DataFrame) -> DataFrame:
    """The public household welfare columns."""
    return households.select("basket", "household_id", "region", "nominal", "real", "log_real")


def household_matrix(households: DataFrame, groups: DataFrame) -> DataFrame:
    """Long-form matrix: one row per basket, household and group of that
    basket, with 0 where the household bought nothing in the group.

    The group list of each (region, basket) has at most as many entries as
    there are group labels, so each household expands to a bounded number of
    rows; the list is joined on (region, basket), not crossed.
    """
    group_lists = groups.groupBy("region", "basket").agg(
        F.array_sort(F.collect_set("group_name")).alias("_all"))
    dense = join_small(households, group_lists, ["region", "basket"]) \
        .select("basket", "household_id", "region", "groups",
                F.explode("_all").alias("group_name"))
    amount = F.coalesce(F.try_element_at(F.col("groups"), F.col("group_name")), F.lit(0))
    return dense.select("basket", "household_id", "region", "group_name",
                        from_cents(amount).alias("amount"))
