"""Streaming ingest of delivered expenditure records.

Records are read from a folder of Parquet files as they land, in any
order.  A copy may come long after its original, so the ids of all records
stay in the stream's state, and no record is dropped for coming late.  For
very long streams, keep that state on disk: set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
Progress lives in the checkpoint, and the Parquet file sink commits each
micro-batch exactly once, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetscope.sources.tables import RECORD_COLUMNS, RECORD_TYPES

RECORD_SCHEMA = T.StructType([T.StructField(c, RECORD_TYPES[c]) for c in RECORD_COLUMNS])


def read_record_stream(spark: SparkSession, source_dir: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Records landing in ``source_dir`` as a stream (oldest files first).

    ``source_dir`` may be a glob such as ``landing/*`` when files land in
    sub-folders.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def unique_records(stream: DataFrame) -> DataFrame:
    """Each record once across batches, NaN amounts as null."""
    typed = stream.select([F.col(c).cast(RECORD_TYPES[c]).alias(c) for c in RECORD_COLUMNS])
    return typed.dropDuplicates(["record_id"]).withColumn(
        "amount", F.when(F.isnan("amount"), F.lit(None)).otherwise(F.col("amount")))


def ingest_records(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   files_per_trigger: int | None = None, available_now: bool = True):
    """Append newly arrived records to the Parquet records table.

    Returns the started query; with ``available_now`` it processes what has
    landed and stops.
    """
    records = unique_records(read_record_stream(spark, source_dir, files_per_trigger))
    writer = records.writeStream.format("parquet").outputMode("append") \
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
