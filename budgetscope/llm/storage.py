"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetscope.session import fresh_shared_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a table below ``spark.checkpoint.dir`` and reads it back.

    What follows starts from the files, so it neither computes the table again
    nor depends on the executors that made it.  The files stay, since the
    returned DataFrame reads them; clear the folder once its readers are done.
    """
    path = fresh_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Stores a file below ``spark.checkpoint.dir`` and gives every executor, also later ones, a copy.

    Tasks find it with ``SparkFiles.get`` and the name returned.
    """
    path = fresh_shared_path(spark, name)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(content)
    finally:
        stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]
