"""Values that are missing in delivered records, taken from like records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.operators.lookups import join_small


def repair_regions(records: DataFrame) -> DataFrame:
    """Give records without a state (null or 0) the one that most records of their household have.

    The smallest wins a tie.  A record stays as it is if it has no household or
    none of the household's records names a state.  Adds ``region_repaired``.
    """
    missing = F.col("region").isNull() | (F.col("region") == 0)
    named = records.where(~missing & F.col("household_id").isNotNull()).groupBy("household_id", "region").agg(F.count(F.lit(1)).alias("_n"))
    usual = named.groupBy("household_id").agg(F.max_by("region", F.struct("_n", -F.col("region"))).alias("_usual"))
    # Few records lack a state, so only their households are looked up.
    repaired = records.where(missing).join(usual, "household_id", "left")
    found = F.col("_usual").isNotNull()
    return records.where(~missing).withColumn("region_repaired", F.lit(False)).unionByName(
        repaired.withColumns({"region": F.coalesce("_usual", "region"), "region_repaired": found}).drop("_usual"))


def repair_amounts(records: DataFrame) -> DataFrame:
    """Give records without an amount the median of their item in their state, or else of the item anywhere.

    Amounts are counted by value before they are ordered, so an item that makes
    up a large part of all records costs no more than its different prices.
    Adds ``amount_repaired``.
    """
    known = records.where(F.col("amount").isNotNull() & F.col("item_code").isNotNull()) \
        .groupBy("item_code", "region", "amount").agg(F.count(F.lit(1)).alias("_n"))
    median = lambda name: F.percentile("amount", F.lit(0.5), F.col("_n")).alias(name)
    local = known.where("region is not null").groupBy("item_code", "region").agg(median("_local"))
    anywhere = known.groupBy("item_code").agg(median("_anywhere"))
    repaired = join_small(join_small(records.where("amount is null"), local, ["item_code", "region"], "left"), anywhere, "item_code", "left")
    value = F.coalesce("_local", "_anywhere")
    return records.where("amount is not null").withColumn("amount_repaired", F.lit(False)).unionByName(
        repaired.withColumns({"amount": value, "amount_repaired": value.isNotNull()}).drop("_local", "_anywhere"))
