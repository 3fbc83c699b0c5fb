"""Contiguous shards of nearly equal size.

The rows are taken in the order of their key.  Sums of size and row count per
range of keys are added up first, so that each row's place in the whole order
follows from its range alone, and the order is cut where the running sum of
sizes passes an equal part of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetscope.llm.ranked import range_number, range_starts


def balanced_shards(rows: DataFrame, shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``rows`` with ``shard``, 0 to ``shards`` - 1, and ``slot``, its place in the shard counted from 0
    (columns of these names are replaced).

    A shard holds neighbours in the order of ``key`` (rows without a key come
    first; rows that share one are ordered by their other columns).  Its size
    differs from the equal part by at most the size of one row.  Sizes must be
    non-negative; null counts as 0.  If all sizes are 0, there is one shard.
    """
    rows = rows.drop("shard", "slot")
    taken = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), *(c for c in rows.columns if c != key)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranged = rows.withColumn("_range", range_number(F.col(key), range_starts(rows, key))) \
        .withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
    totals = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n")).orderBy("_range").collect()
    if not totals:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    bytes_before, rows_before = [0] * (totals[-1]["_range"] + 1), [0] * (totals[-1]["_range"] + 1)
    total = n = 0
    for part in totals:
        bytes_before[part["_range"]], rows_before[part["_range"]] = total, n
        total, n = total + part["bytes"], n + part["n"]

    at = lambda sums: F.lit(sums).cast("array<long>")[F.col("_range")]
    middle = at(bytes_before) + F.coalesce(F.sum("_size").over(taken), F.lit(0)) + F.col("_size") / 2
    placed = ranged.withColumns({
        "shard": F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"),
        "_place": at(rows_before) + F.count("*").over(taken)})
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    return placed.join(F.broadcast(starts), "shard") \
        .select(*(rows[c] for c in rows.columns), "shard", (F.col("_place") - F.col("_start")).alias("slot"))
