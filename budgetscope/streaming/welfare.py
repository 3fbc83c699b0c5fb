"""Keeping household welfare and the basket summary current as records arrive.

Every micro-batch of new records is summed by household, and the sums are
stored under its batch id.  Added to the exact sums of the stored welfare table,
they give what the touched households spent in all their records so far
(untouched households keep their rows), without reading earlier records again.
Each merged table is a new version, written under the batch id
with overwrite, so a batch replayed after a stop writes the same version
again and changes nothing.  The summary statistics are then recomputed from
the household table, which is far smaller than the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetscope.config import AnalysisConfig
from budgetscope.functions.expressions import cents
from budgetscope.operators import basket, households as hh
from budgetscope.plans.analysis import WelfareAnalysis
from budgetscope.session import path_exists
from budgetscope.streaming.records import read_record_stream, unique_records

WELFARE_COLUMNS = ("basket", "household_id", "region", "nominal", "real", "log_real")
SUMMARY_COLUMNS = ("basket", "records", "households", "kept", "median_log", "mad", "lower",
                   "upper", "line", "real_poor", "nominal_poor")


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest version (partition ``v``) of a versioned table; None before the first."""
    if not path_exists(spark, path):
        return None
    versions = spark.read.parquet(path)
    if before is not None:
        versions = versions.where(F.col("v") < before)
    newest = versions.agg(F.max("v")).first()[0]
    if newest is None:
        return None
    return versions.where(F.col("v") == newest).drop("v")


class WelfareMerger:
    """foreachBatch handler that keeps the household welfare table current."""

    def __init__(self, spark: SparkSession, store_dir: str, rules: DataFrame,
                 excluded: DataFrame, config: AnalysisConfig | None = None,
                 summary: bool = False):
        self.spark = spark
        self.store = store_dir.rstrip("/")
        self.prefixes = basket.prefix_lookup(rules)
        self.codes = basket.code_lookup(excluded)
        self.config = config or AnalysisConfig()
        self.summary = summary

    @property
    def sums_path(self) -> str:
        return f"{self.store}/sums"

    @property
    def welfare_path(self) -> str:
        return f"{self.store}/welfare"

    @property
    def counts_path(self) -> str:
        return f"{self.store}/record_counts"

    @property
    def summary_path(self) -> str:
        return f"{self.store}/summary"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        records = basket.region_records(batch, self.config.region)
        tagged = basket.tag_baskets(basket.classify(records, self.prefixes), self.codes)
        arrived = f"{self.sums_path}/batch_id={batch_id}"
        tagged.groupBy(*hh.HOUSEHOLD_KEYS).agg(
            F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("nominal_cents")) \
            .write.mode("overwrite").parquet(arrived)
        sums = spark.read.parquet(arrived).where(F.col("household_id").isNotNull()) \
            .select(*hh.HOUSEHOLD_KEYS, "nominal_cents")
        stored = latest_version(spark, self.welfare_path, before=batch_id)
        if stored is not None:
            sums = sums.unionByName(stored.select(*sums.columns))
        merged = hh.welfare_of(sums.groupBy(*hh.HOUSEHOLD_KEYS).agg(F.sum("nominal_cents").alias("nominal_cents")),
                               self.config.deflator)
        merged.select(*WELFARE_COLUMNS, "nominal_cents").write.mode("overwrite") \
            .parquet(f"{self.welfare_path}/v={batch_id}")
        if self.summary:
            self._refresh_summary(batch_id)

    def _refresh_summary(self, batch_id: int) -> None:
        spark = self.spark
        spark.read.parquet(f"{self.sums_path}/batch_id={batch_id}").groupBy("region", "basket") \
            .agg(F.sum("records").alias("records")) \
            .write.mode("overwrite").parquet(f"{self.counts_path}/batch_id={batch_id}")
        counts = spark.read.parquet(self.counts_path).where(F.col("batch_id") <= batch_id) \
            .groupBy("region", "basket").agg(F.sum("records").alias("records"))
        households = spark.read.parquet(f"{self.welfare_path}/v={batch_id}")
        analysis = WelfareAnalysis.from_households(households, counts, self.config)
        try:
            analysis.basket_summary.select(*SUMMARY_COLUMNS).write.mode("overwrite") \
                .parquet(f"{self.summary_path}/v={batch_id}")
        finally:
            analysis.release()

    def welfare(self) -> DataFrame:
        return latest_version(self.spark, self.welfare_path).select(*WELFARE_COLUMNS)

    def summary_table(self) -> DataFrame:
        return latest_version(self.spark, self.summary_path)


def run_welfare_merge(spark: SparkSession, source_dir: str, store_dir: str,
                      checkpoint_dir: str, rules: DataFrame, excluded: DataFrame,
                      config: AnalysisConfig | None = None, summary: bool = False,
                      files_per_trigger: int | None = 1, available_now: bool = True):
    """Start the merge stream; returns (query, merger)."""
    merger = WelfareMerger(spark, store_dir, rules, excluded, config, summary)
    records = unique_records(read_record_stream(spark, source_dir, files_per_trigger))
    writer = records.writeStream.foreachBatch(merger).option("checkpointLocation",
                                                              checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), merger
