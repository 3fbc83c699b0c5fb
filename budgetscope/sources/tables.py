"""Readers of the survey tables.

All readers take the folder that holds the tables as an argument and return
lazy DataFrames, so filters and column selections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetscope.config import (DEFAULT_EXCLUDED_CODES, DEFAULT_GROUP_RULES,
                                DEFAULT_LINE_OFFSETS)

RECORD_COLUMNS = ("record_id", "household_id", "region", "item_code",
                  "item_name", "amount", "collected_at", "received_at")

RECORD_TYPES = {
    "record_id": T.LongType(),
    "household_id": T.LongType(),
    "region": T.IntegerType(),
    "item_code": T.LongType(),
    "item_name": T.StringType(),
    "amount": T.DoubleType(),
    "collected_at": T.TimestampType(),
    "received_at": T.TimestampType(),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def clean_records(raw: DataFrame) -> DataFrame:
    """Collapse re-delivered copies and turn NaN amounts into null.

    Rows that share a record_id are copies of one record, equal in every
    column, so one row per record_id is kept.  The deduplication is an
    aggregate with map-side combining, so a record delivered many times
    costs one row per input partition in the shuffle, not one per copy.
    Columns that a later step does not select are pruned before the
    shuffle.  The region is part of the deduplication key: copies share it,
    so the result is the same, and a later filter on the region is pushed
    below the aggregate into the scan.
    """
    present = [c for c in RECORD_COLUMNS if c in raw.columns]
    typed = raw.select([F.col(c).cast(RECORD_TYPES[c]).alias(c) for c in present])
    keys = [c for c in ("record_id", "region") if c in present]
    deduped = typed.dropDuplicates(keys)
    if "amount" in present:
        deduped = deduped.withColumn(
            "amount", F.when(F.isnan("amount"), F.lit(None)).otherwise(F.col("amount")))
    return deduped


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean records table: one row per record_id, NaN amounts as null."""
    return clean_records(read_table(spark, data_dir, "expenditure_records"))


def read_group_rules(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Group rules (prefix_low, prefix_high, group_name); defaults without a folder."""
    if data_dir is None:
        return spark.createDataFrame(
            list(DEFAULT_GROUP_RULES),
            "prefix_low int, prefix_high int, group_name string")
    return read_table(spark, data_dir, "group_rules").select(
        F.col("prefix_low").cast("int"), F.col("prefix_high").cast("int"),
        F.col("group_name").cast("string"))


def read_excluded_codes(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Excluded item codes (item_code); defaults without a folder."""
    if data_dir is None:
        return spark.createDataFrame([(c,) for c in DEFAULT_EXCLUDED_CODES],
                                     "item_code bigint")
    return read_table(spark, data_dir, "excluded_codes").select(
        F.col("item_code").cast("bigint"))


def read_line_offsets(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Line offsets (position, offset); defaults without a folder."""
    if data_dir is None:
        return spark.createDataFrame(
            [(i + 1, o) for i, o in enumerate(DEFAULT_LINE_OFFSETS)],
            "position int, offset double")
    return read_table(spark, data_dir, "line_offsets").select(
        F.col("position").cast("int"), F.col("offset").cast("double"))
