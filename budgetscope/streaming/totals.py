"""Running totals over the record stream.

Each total is a streaming aggregate whose state holds one row per output
key (household, state and group, or state and day).  Every micro-batch stores
only the totals that it changed, in a folder of its own, and a reader takes the
newest row of each key.  So what a batch writes follows the keys it touches,
and a batch that runs again after a restart rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetscope.config import LATE_AFTER_DAYS
from budgetscope.functions.expressions import exact_sum, utc_date
from budgetscope.operators.audits import delay_micros, MICROS_PER_DAY
from budgetscope.operators.basket import classify, prefix_lookup

# The columns that say what a total is of; all others are its values.
KEY_COLUMNS = ("household_id", "region", "group_name", "day")


def household_totals(records: DataFrame) -> DataFrame:
    """Records, nominal spending and last arrival per (household, state)."""
    return records.where(F.col("household_id").isNotNull()) \
        .groupBy("household_id", "region").agg(
            F.count(F.lit(1)).alias("records"), exact_sum("amount").alias("nominal"),
            F.max("received_at").alias("last_received_at"))


def group_totals(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Records and spending per (state, consumption group), raw basket."""
    return classify(records, prefix_lookup(rules)).groupBy("region", "group_name").agg(
        F.count(F.lit(1)).alias("records"), exact_sum("amount").alias("amount"))


def daily_region_spend(records: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """On-time records and spending per (state, collection day); late ones counted."""
    on_time = delay_micros() <= F.lit(late_days * MICROS_PER_DAY)
    dated = records.where(F.col("collected_at").isNotNull() & F.col("region").isNotNull()) \
        .withColumn("day", utc_date("collected_at")).withColumn("_on_time", on_time)
    return dated.groupBy("region", "day").agg(
        F.count_if("_on_time").alias("records"),
        F.coalesce(F.sum(F.when(F.col("_on_time"), F.round(F.col("amount") * 100).cast("bigint"))),
                   F.lit(0)).cast("double").alias("_cents"),
        F.count_if(~F.col("_on_time")).alias("late_records")) \
        .select("region", "day", "records", (F.col("_cents") / F.lit(100.0)).alias("amount"),
                "late_records")


def write_running(totals: DataFrame, table_dir: str, checkpoint_dir: str,
                  available_now: bool = True):
    """Store the totals that a batch changed, after every batch, in ``table_dir``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(store) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest total of each key that ``write_running`` stored."""
    stored = spark.read.parquet(table_dir)
    keys = [c for c in stored.columns if c in KEY_COLUMNS]
    values = [c for c in stored.columns if c not in (*keys, "v")]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "v").alias("newest")).select(*keys, "newest.*")


def run_running_total(spark: SparkSession, records: DataFrame,
                      build: Callable[[DataFrame], DataFrame], table_dir: str,
                      checkpoint_dir: str) -> DataFrame:
    """Run a running total to the end of the available input and read it back."""
    query = write_running(build(records), table_dir, checkpoint_dir)
    query.awaitTermination()
    return current_totals(spark, table_dir)
