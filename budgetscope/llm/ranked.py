"""Rows in the order of a key, cut into ranges of about equally many rows.

The ranges let a job work along a global order without a single task that
sees all rows: the cut points are keys that occur, so no range is empty and
each starts with a known row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def range_starts(df: DataFrame, key: str, ranges: int | None = None) -> list:
    """The smallest key and further cut points, ascending; empty if there is no key.

    Without ``ranges``, there are four to each shuffle partition, so that
    partitions that get several ranges still differ little.  Keys are numbers,
    or else of any type that Spark can sort, such as text.
    """
    n = ranges or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not isinstance(df.schema[key].dataType, NumericType):
        known = df.select(key).where(F.col(key).isNotNull())
        cuts = known.repartitionByRange(n, key).groupBy(F.spark_partition_id()).agg(F.min(key)).collect()
        return sorted({r[1] for r in cuts})
    least, cuts = df.agg(F.min(key), F.percentile_approx(key, [i / n for i in range(1, n)], 100 * n)).first() if n > 1 \
        else (df.agg(F.min(key)).first()[0], [])
    return [] if least is None else sorted({least, *(cuts or [])})


def range_number(key: Column, starts: list) -> Column:
    """The range that a key falls into, counted from 0; a null key belongs to the first."""
    if len(starts) < 2:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.lit(starts[1:]), lambda s: s <= key)), F.lit(0))


def with_next(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the value of ``column`` in the next row by ``key``; after the last, in the first.

    Each row is shuffled once.  The first row of a range also goes to the range
    before it, where it stands behind the last row.  Rows that share a key
    follow each other in the order of ``column``; rows without one come first
    and are never wrapped around to.
    """
    starts = range_starts(df, key)
    own, n = range_number(F.col(key), starts), max(1, len(starts))
    place = lambda number, behind: F.struct(number.cast("int").alias("range"), F.lit(behind).alias("behind"))
    places = F.when(F.col(key).isin(starts), F.array(place(own, False), place(F.pmod(own - 1, F.lit(n)), True))) if starts else F.lit(None)
    order = Window.partitionBy("_place.range").orderBy("_place.behind", F.col(key).asc_nulls_first(), column)
    return df.withColumn("_place", F.explode(F.coalesce(places, F.array(place(own, False))))) \
        .withColumn(name, F.lead(column).over(order)).where("not _place.behind").drop("_place")


def numbered(df: DataFrame, group: str, key: str, tie: str) -> DataFrame:
    """``df`` with ``place``, a row's place in its group by ``key`` and then ``tie``, counted from 0, and ``n``, the rows of the group.

    Rows without a group form one of their own, and those without a key come
    first in theirs.  A large group is sorted in ranges of its keys.
    """
    ranged = df.withColumn("_range", range_number(F.col(key), range_starts(df, key)))
    within, whole = Window.partitionBy("_group").orderBy("_number"), Window.partitionBy("_group")
    totals = ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_number")).agg(F.count("*").alias("_rows")) \
        .withColumns({"_before": F.sum("_rows").over(within) - F.col("_rows"), "n": F.sum("_rows").over(whole)})
    order = Window.partitionBy(group, "_range").orderBy(F.col(key).asc_nulls_first(), tie)
    return ranged.withColumn("_row", F.row_number().over(order)) \
        .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_number"))) \
        .withColumn("place", F.col("_before") + F.col("_row") - 1).select(*df.columns, "place", "n")
