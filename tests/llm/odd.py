"""Rows that corpora have now and then; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, shard int, word string, n long"
LONG = "Der lange Satz hat viele Worte. " * 4000


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, very long and repeated texts, repeated rows, a null id, and extra columns with common names."""
    texts = [None, "", " \n\t", "a", "'re 12 ½ é漢😀", LONG, "same text in two rows", "same text in two rows", "x" * 5000]
    rows = [(i, t, "de" if i % 2 else None, 7, "w", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", "de", 7, "w", None)], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
