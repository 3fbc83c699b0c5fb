"""Surveys as CSV files: one large file, or folders of them.

Each file names its columns in a header of its own order.  A first scan over
the lines finds the headers and the files with line breaks inside quoted
fields.  Only those must be read from their start by one task each; all others
are cut into parts that many tasks read at the same time.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetscope.config import UPLOAD_COLUMNS
from budgetscope.operators.lookups import join_small

SURVEY_COLUMNS = (("record_id", "record_id"), *UPLOAD_COLUMNS)
TYPES = {"record_id": "bigint", "household_id": "bigint", "region": "int", "item_code": "bigint", "item_name": "string", "amount": "double"}
QUOTING = {"quote": '"', "escape": '"'}


def _scanned_files(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files below ``path``, by the names in their header and whether fields hold line breaks."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"), "value", F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("row")).alias("place"))
    # A quoted field that goes on in the next line leaves an odd number of quotes in this one.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    # A header has the names of all columns, so few other lines are collected with it.
    named = F.lit(True)
    for source, _ in UPLOAD_COLUMNS:
        named &= F.contains("value", F.lit(source))
    files = lines.groupBy("file").agg(
        F.max(quotes % 2).alias("breaks"), F.min("place").alias("first"),
        F.array_min(F.collect_list(F.when(named, F.struct("place", "value")))).alias("header"))
    found = defaultdict(list)
    for r in files.orderBy("file").collect():
        names = next(csv.reader([r["header"]["value"].lstrip("\ufeff")])) if r["header"] and r["header"]["place"] == r["first"] else []
        names = tuple(n.strip() for n in names)
        if missing := {source for source, _ in UPLOAD_COLUMNS} - set(names):
            raise ValueError(f"{r['file']} has no column {', '.join(sorted(missing))}")
        found[names, bool(r["breaks"])].append(r["file"])
    return found


def _row_number(rows: DataFrame) -> DataFrame:
    """``rows`` with ``number``: a row's place in the survey, counted from 1, its files in the order of their names.

    A part of a file is read by one task in order, so the rows before it and the place within it give the number.
    """
    parts = rows.groupBy("file", "part").agg(F.count(F.lit(1)).alias("_rows"), F.min("row").alias("_first"))
    # One row for each part of a file.
    before = F.sum("_rows").over(Window.orderBy("file", "part")) - F.col("_rows")
    return join_small(rows, parts.select("file", "part", "_first", before.alias("_before")), ["file", "part"]) \
        .withColumn("number", F.col("_before") + F.col("row") - F.col("_first") + 1)


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed expenditure records of a CSV file, or of all below the folder ``path``, bound to columns by header name.

    Fields that are empty or ``NA`` are null.  Without a column ``record_id`` in
    any file, each data row is a record and its place in the survey is its id.  A
    path that doesn't exist, a file without one of the other columns and a number
    that isn't one raise an error.
    """
    found = _scanned_files(spark, path)
    keyed = any("record_id" in names for names, _ in found)
    value = lambda column: F.when(~column.isin("", "NA"), column)
    survey = None
    for (names, breaks), files in found.items():
        raw = spark.read.schema(", ".join(f"c{i} string" for i in range(len(names)))) \
            .options(header=True, multiLine=breaks, **QUOTING).csv(files)
        bound: list[Column] = [value(F.col(f"c{names.index(source)}") if source in names else F.lit(None).cast("string")).cast(TYPES[name]).alias(name)
                               for source, name in SURVEY_COLUMNS]
        rows = raw.select(*bound, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                          F.monotonically_increasing_id().alias("row"))
        survey = rows if survey is None else survey.unionByName(rows)
    if survey is None:
        return spark.createDataFrame([], ", ".join(f"{name} {TYPES[name]}" for _, name in SURVEY_COLUMNS))
    if not keyed:
        survey = _row_number(survey).withColumn("record_id", F.col("number"))
    return survey.select(*(name for _, name in SURVEY_COLUMNS))
