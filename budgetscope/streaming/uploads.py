"""Streaming ingest of survey CSV upload files landing in a folder.

Each file is read whole, as one row, so its header travels with its lines
and every file is parsed on its own with the batch upload rules.  Records
and quarantined lines of a micro-batch are written below a folder named for
the batch id with overwrite, so a batch replayed after a restart replaces
its own output and the checkpoint's file log keeps processed files from
being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetscope.sources import uploads


# A micro-batch takes so many bytes of waiting files, and at least one file.
BATCH_BYTES = 256 * 1024 * 1024


def read_upload_stream(spark: SparkSession, landing_dir: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV files landing anywhere below ``landing_dir``.

    Files that wait together are read together, up to ``BATCH_BYTES``, so many
    small files don't each cost a micro-batch; ``files_per_trigger`` limits their
    number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    files = spark.readStream.format("text").option("wholetext", True) \
        .option("recursiveFileLookup", True) \
        .option(*limit).load(landing_dir) \
        .select("value", F.col("_metadata.file_path").alias("file_path"))
    return uploads.lines_from_text_files(files, landing_dir)


def ingest_upload_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                         checkpoint_dir: str, files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Parse landed files into ``output_dir/records`` and ``output_dir/quarantine``."""
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records, quarantine, parsed = uploads.parse_upload_lines(batch)
        parsed.persist()  # both tables are parts of it
        try:
            records.write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = read_upload_stream(spark, landing_dir, files_per_trigger).writeStream \
        .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, output_dir: str, table: str = "records") -> DataFrame:
    """The union of every batch's output of one table."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/{table}").drop("batch_id")
