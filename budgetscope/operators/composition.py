"""What poor households buy: group means and item-level composition.

Poor households are the refined basket's kept households at or under the
refined poverty line.  Group means divide by the number of poor households
(households without the group count as zero); item means are per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.functions.expressions import cents, from_cents, guarded_share


def poor_households(kept_refined: DataFrame, lines: DataFrame) -> DataFrame:
    """Refined kept households with real <= their region's refined line."""
    return kept_refined.join(F.broadcast(lines.select("region", "line")), "region") \
        .where(F.col("real") <= F.col("line")).drop("line")


def poor_records(refined: DataFrame, poor: DataFrame) -> DataFrame:
    """Refined records of poor households: a semi join on (household_id, region).

    The poor are about a third of all households, so the join is left to
    the planner (shuffle join, with adaptive skew splitting) rather than
    forced to broadcast.
    """
    return refined.join(poor.select("household_id", "region"),
                        ["household_id", "region"], "left_semi")


def poor_group_composition(poor: DataFrame, refined_groups: DataFrame) -> DataFrame:
    """Mean spending per group over all poor households, and its share of the
    summed means (0 when that sum is not positive)."""
    spent = poor.select("region", F.explode("groups").alias("group_name", "cents")) \
        .groupBy("region", "group_name").agg(F.sum("cents").alias("cents"))
    n_poor = poor.groupBy("region").agg(F.count(F.lit(1)).alias("poor"))
    groups = refined_groups.select("region", "group_name")
    means = groups.join(spent, ["region", "group_name"], "left") \
        .join(n_poor, "region", "left") \
        .select("region", "group_name",
                F.try_divide(from_cents(F.coalesce("cents", F.lit(0))),
                             F.col("poor").cast("double")).alias("mean_amount"))
    total = means.groupBy("region").agg(F.sum("mean_amount").alias("_t"))
    return means.join(total, "region") \
        .select("region", "group_name", "mean_amount",
                guarded_share(F.col("mean_amount"), F.col("_t")).alias("share_of_total"))


def household_items(refined: DataFrame) -> DataFrame:
    """Per refined household and item: records, cents and non-null amounts.

    Pre-aggregating repeated purchases of an item by one household shrinks
    the rows that the join with the poor households has to move.
    """
    return refined.where(F.col("household_id").isNotNull() & F.col("item_code").isNotNull()) \
        .groupBy("region", "household_id", "item_code").agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"),
            F.count("amount").alias("amounts"))


def poor_item_means(refined: DataFrame, poor: DataFrame) -> DataFrame:
    """Mean amount per record of each item among poor households' records."""
    items = household_items(refined).join(poor.select("household_id", "region"),
                                          ["household_id", "region"], "left_semi")
    return items.groupBy("region", "item_code").agg(
        F.sum("records").alias("records"),
        F.try_divide(from_cents(F.sum("cents")), F.sum("amounts").cast("double"))
        .alias("mean_amount"))


def item_catalogue(refined: DataFrame) -> DataFrame:
    """Distinct (group, code) of the refined records, with the first label.

    The first label is that of the record with the smallest record_id,
    null when that record has no label.
    """
    return refined.where(F.col("item_code").isNotNull()) \
        .groupBy("region", "group_name", "item_code").agg(
            F.count(F.lit(1)).alias("records"),
            F.min_by("item_name", "record_id").alias("item_name"))


def poor_item_composition(catalogue: DataFrame, item_means: DataFrame,
                          group_means: DataFrame) -> DataFrame:
    """Every catalogue item with the poor households' per-record mean and its
    share of the group mean and of the summed group means."""
    totals = group_means.groupBy("region").agg(F.sum("mean_amount").alias("_t"))
    g = group_means.select("region", "group_name", F.col("mean_amount").alias("_g"))
    joined = catalogue.join(item_means.select("region", "item_code", "mean_amount"),
                            ["region", "item_code"], "left") \
        .join(F.broadcast(g), ["region", "group_name"], "left") \
        .join(F.broadcast(totals), "region", "left")
    return joined.select(
        "region", "group_name", "item_code", "item_name", "mean_amount",
        guarded_share(F.col("mean_amount"), F.col("_g")).alias("share_of_group"),
        guarded_share(F.col("mean_amount"), F.col("_t")).alias("share_of_total"))
