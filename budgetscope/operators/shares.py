"""Budget shares of groups and items, and the comparison of the baskets.

Group shares are taken over kept households only; item shares over every
record of the basket, outliers and records without a household included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetscope.config import RAW, REFINED
from budgetscope.functions.expressions import cents, from_cents
from budgetscope.functions.formatting import round_half_even_binary
from budgetscope.operators.distribution import global_positions

GROUP_KEYS = ("region", "basket")


def group_shares(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Share of each group in kept households' total spending, ranked.

    ``groups`` lists the groups of each (region, basket) among all its
    households, so a group bought only by trimmed households stays with
    share 0.  Rank 1 is the largest share; equal shares are ordered by
    group name.
    """
    spent = kept.select(*GROUP_KEYS, F.explode("groups").alias("group_name", "cents")) \
        .groupBy(*GROUP_KEYS, "group_name").agg(F.sum("cents").alias("cents"))
    totals = groups.join(spent, [*GROUP_KEYS, "group_name"], "left") \
        .withColumn("cents", F.coalesce("cents", F.lit(0)))
    whole = F.sum("cents").over(Window.partitionBy(*GROUP_KEYS))
    share = F.try_divide(F.col("cents").cast("double"), whole.cast("double"))
    ranked = totals.withColumn("share", share)
    order = Window.partitionBy(*GROUP_KEYS).orderBy(F.desc_nulls_last("share"), "group_name")
    return ranked.select(*GROUP_KEYS, F.row_number().over(order).cast("int").alias("group_rank"),
                         "group_name", "share")


def item_amounts(tagged: DataFrame) -> DataFrame:
    """Cents per (region, basket, group, code, label), null codes and labels kept.

    One aggregate serves both item totals and group totals: the group total
    is the sum of this table's rows, which is small next to the records.
    """
    return tagged.groupBy(*GROUP_KEYS, "group_name", "item_code", "item_name") \
        .agg(F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"))


def item_totals(amounts: DataFrame) -> DataFrame:
    """Item totals: rows with a non-null code and label."""
    return amounts.where(F.col("item_code").isNotNull() & F.col("item_name").isNotNull()) \
        .select(*GROUP_KEYS, "group_name", "item_code", "item_name",
                from_cents("cents").alias("amount"))


def item_shares(amounts: DataFrame) -> DataFrame:
    """100 * item amount / group total, the total over all the group's records.

    Group totals have one row per (region, basket, group), a number bounded
    by the group rules, so they are broadcast back to the item rows.
    """
    totals = amounts.groupBy(*GROUP_KEYS, "group_name") \
        .agg(from_cents(F.sum("cents")).alias("_total"))
    items = amounts.where(F.col("item_code").isNotNull() & F.col("item_name").isNotNull()) \
        .join(F.broadcast(totals), [*GROUP_KEYS, "group_name"])
    amount = from_cents("cents")
    return items.select(*GROUP_KEYS, "group_name", "item_code", "item_name",
                        amount.alias("amount"),
                        F.try_divide(F.lit(100.0) * amount, F.col("_total")).alias("share_pct"))


def item_detail(shares: DataFrame, ranked_groups: DataFrame) -> DataFrame:
    """Item shares of ranked groups, with the group's rank and an item rank.

    Free-text labels make the items of a group grow with the data, so they are
    ranked by a distributed sort.
    """
    joined = shares.join(ranked_groups.select(*GROUP_KEYS, "group_name", "group_rank"),
                         [*GROUP_KEYS, "group_name"])
    ranked = global_positions(joined, [*GROUP_KEYS, "group_name"],
                              [F.desc_nulls_last("share_pct"), "item_code", "item_name"])
    return ranked.select(*GROUP_KEYS, "group_rank", "group_name",
                         F.col("position").cast("int").alias("item_rank"),
                         "item_code", "item_name", "amount", "share_pct")


def compare_baskets(ranked_groups: DataFrame) -> DataFrame:
    """Raw and refined displayed percentages per group, full outer on group."""
    shown = ranked_groups.select(
        "region", "basket", "group_name",
        round_half_even_binary(F.lit(100.0) * F.col("share"), 2).alias("pct"))
    raw = shown.where(F.col("basket") == RAW).select(
        "region", "group_name", F.col("pct").alias("raw_pct"))
    refined = shown.where(F.col("basket") == REFINED).select(
        "region", "group_name", F.col("pct").alias("refined_pct"))
    return raw.join(refined, ["region", "group_name"], "full")
