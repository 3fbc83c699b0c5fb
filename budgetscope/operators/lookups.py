"""Joins with small parameter tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest parameter table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str,
               how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a table that is expected to be small.

    The small side is counted first; it is broadcast only when it holds at
    most ``max_rows`` rows.  Otherwise the join is left to the planner,
    which shuffles both sides (and, with adaptive execution, may still pick a
    broadcast at run time from measured sizes).
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A small table built from literals, evaluated in the JVM.

    The optimizer folds it into a local relation of known size; unlike a
    DataFrame made from Python objects, reading it needs no Python worker.
    """
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))) \
        .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def local_table(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A driver-side copy of a small table, refused when it is large.

    The copy is a local relation whose size the planner knows exactly, so
    joins with it are broadcast without counting it again.
    """
    rows = collect_small(df, max_rows)
    return literal_table(df.sparkSession, [tuple(r) for r in rows], df.schema)


def collect_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> list:
    """Collect a parameter table to the driver, refusing large ones."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"parameter table has more than {max_rows} rows")
    return rows
