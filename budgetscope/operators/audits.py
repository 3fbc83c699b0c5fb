"""Validation and audit tables over the delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.config import LATE_AFTER_DAYS
from budgetscope.functions.expressions import exact_sum, utc_date

MICROS_PER_DAY = 86_400_000_000


def delay_micros() -> F.Column:
    """received_at - collected_at in microseconds (null without collected_at)."""
    return F.unix_micros("received_at") - F.unix_micros("collected_at")


def is_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """Arrived more than ``days`` days after collection (false without a date)."""
    return F.coalesce(delay_micros() > F.lit(days * MICROS_PER_DAY), F.lit(False))


def record_quality_audit(raw: DataFrame, records: DataFrame, rules: DataFrame,
                         late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """One row per defect check with the number of records it finds.

    ``raw`` is the delivered table (for the copy count); ``records`` the
    clean one.  All checks run in one aggregate over the records.
    """
    from budgetscope.functions.expressions import code_prefix
    from budgetscope.operators.basket import prefix_lookup

    prefixes = prefix_lookup(rules).select("prefix").distinct().withColumn("_m", F.lit(True))
    with_match = records.withColumn("prefix", code_prefix("item_code").cast("bigint")) \
        .join(F.broadcast(prefixes), "prefix", "left")
    counts = with_match.agg(
        F.count_if(F.col("household_id").isNull()).alias("null_household_id"),
        F.count_if(F.col("region").isNull()).alias("null_region"),
        F.count_if(F.col("item_code").isNull()).alias("null_item_code"),
        F.count_if(F.col("item_name").isNull()).alias("null_item_name"),
        F.count_if(F.col("amount").isNull() | F.isnan("amount")).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(F.col("collected_at").isNull()).alias("null_collected_at"),
        F.count_if(F.col("item_code").isNotNull() & F.col("_m").isNull()).alias("unmatched_prefix"),
        F.count_if(is_late(late_days)).alias("late_arrival"),
        F.count(F.lit(1)).alias("_records"))
    copies = raw.agg((F.count(F.lit(1)) - F.countDistinct("record_id")).cast("bigint")
                     .alias("rows")).select(F.lit("copy_rows").alias("check_name"), "rows")
    names = ["null_household_id", "null_region", "null_item_code",
             "null_item_name", "null_amount", "negative_amount", "zero_amount",
             "null_collected_at", "unmatched_prefix", "late_arrival"]
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"),
                               F.col(n).cast("bigint").alias("rows")) for n in names])
    return copies.unionByName(counts.select(F.inline(pairs)))


def late_record_audit(records: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Records, late records and the longest delay per state and collection month."""
    month = F.trunc(utc_date("collected_at"), "month")
    return records.withColumn("month", month).groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_late(late_days)).alias("late_records"),
        (F.max(delay_micros()) / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"))


def exclusion_impact(classified: DataFrame, codes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Records, households and spending per excluded code in the state.

    ``codes`` and ``prefixes`` are the local lookups of the basket module.
    """
    from budgetscope.operators.basket import classify

    codes = classify(codes, prefixes) \
        .select("item_code", "group_name")
    hits = classified.join(codes.select("item_code"), "item_code", "left_semi") \
        .groupBy("item_code").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.when(F.col("household_id").isNotNull(),
                                    F.struct("household_id", "region"))).alias("households"),
            exact_sum("amount").alias("amount"))
    return codes.join(hits, "item_code", "left").select(
        "item_code", "group_name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"))


def item_label_conflicts(records: DataFrame) -> DataFrame:
    """Codes recorded under two or more distinct labels (compared exactly).

    Labels are first reduced to distinct (code, label) pairs with counts, so
    the per-code list holds each spelling once however many records use it.
    """
    pairs = records.where(F.col("item_code").isNotNull() & F.col("item_name").isNotNull()) \
        .groupBy("item_code", "item_name").agg(F.count(F.lit(1)).alias("records"))
    return pairs.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("label_count"),
        F.array_sort(F.collect_list("item_name")).alias("labels"),
        F.sum("records").alias("records")) \
        .where(F.col("label_count") >= 2)


def approx_household_count_by_region(records: DataFrame, rsd: float = 0.01,
                                     exact_below: int = 1000) -> DataFrame:
    """Estimated distinct households per state, exact for small states.

    A HyperLogLog++ sketch per state (relative error about ``rsd``) gives
    the estimate in one pass with map-side merging.  States whose estimate
    is under ``exact_below`` are recounted exactly; they are small by
    definition, so the exact distinct count there is cheap.
    """
    states = records.where(F.col("region").isNotNull())
    approx = states.groupBy("region").agg(
        F.approx_count_distinct("household_id", rsd).alias("_approx"),
        F.count(F.lit(1)).alias("records"))
    small = approx.where(F.col("_approx") < exact_below).select("region")
    exact = states.join(F.broadcast(small), "region", "left_semi") \
        .groupBy("region").agg(F.count_distinct("household_id").alias("_exact"))
    return approx.join(exact, "region", "left").select(
        "region", F.coalesce("_exact", "_approx").cast("bigint").alias("households"),
        F.col("records").cast("bigint"))
