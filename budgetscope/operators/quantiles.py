"""Exact and approximate quantiles per group, for groups of any size.

Spark's exact ``percentile`` aggregate holds every value of a group in one
task.  That breaks when one state holds hundreds of millions of households.
``exact_quantiles`` gets the same exact answer in two distributed passes:

1. ``percentile_approx`` brackets each wanted rank between two values whose
   rank error is at most ``n / accuracy``;
2. one aggregate counts the values below the bracket and sorts only the few
   values inside it (about ``6 n / accuracy`` of them), and the wanted order
   statistics are picked from that short sorted array.

The driver then checks, per group, that the bracket held both ranks and
widens it for the groups where it did not.  Only one row per group ever
reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetscope.operators.lookups import literal_table

DEFAULT_ACCURACY = 10000
# Groups of at most this many values are sorted whole, in one aggregate.
SMALL_GROUP_LIMIT = 200_000


def _positions(n: int, prob: float) -> tuple[int, float]:
    """Zero-based lower index and fraction of the interpolated quantile."""
    pos = (n - 1) * prob
    k = math.floor(pos)
    return k, pos - k


def interpolate(low: float, high: float | None, frac: float) -> float:
    """v(k) + frac * (v(k+1) - v(k)); v(k) when there is no v(k+1)."""
    if high is None:
        return low
    return low + frac * (high - low)


def _brackets(values: DataFrame, keys: list[str], key_fields: list, probs: Sequence[float],
              margin: float | None, accuracy: int, counts: dict) -> DataFrame:
    """Pass 1: per group, count and a value bracket around each wanted rank."""
    spark = values.sparkSession
    if margin is None:
        first = values.groupBy(*keys).agg(F.count("_v").alias("_n")).collect()
    else:
        bracket_probs = []
        for q in probs:
            bracket_probs += [max(0.0, q - margin), min(1.0, q + margin)]
        first = values.groupBy(*keys).agg(
            F.count("_v").alias("_n"),
            F.percentile_approx("_v", bracket_probs, accuracy).alias("_b"),
        ).collect()
    rows = []
    for row in first:
        key = tuple(row[k] for k in keys)
        n = counts[key] = row["_n"]
        entry = list(key)
        for i, q in enumerate(probs):
            if margin is None:
                lo, hi = -math.inf, math.inf
            else:
                lo, hi = float(row["_b"][2 * i]), float(row["_b"][2 * i + 1])
            entry += [lo, hi, _positions(n, q)[0]]
        rows.append(entry)
    schema = T.StructType(key_fields + [
        f for i in range(len(probs)) for f in (
            T.StructField(f"_lo{i}", T.DoubleType()),
            T.StructField(f"_hi{i}", T.DoubleType()),
            T.StructField(f"_k{i}", T.LongType()))])
    return literal_table(spark, rows, schema)


def _pick(values: DataFrame, brackets: DataFrame, keys: list[str], count: int) -> list[Row]:
    """Pass 2: rank below each bracket and the order statistics inside it."""
    aggs = []
    for i in range(count):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        inside = F.array_sort(F.collect_list(
            F.when((F.col("_v") >= lo) & (F.col("_v") <= hi), F.col("_v"))))
        aggs += [F.count_if(F.col("_v") < lo).alias(f"_below{i}"),
                 inside.alias(f"_in{i}"), F.first(f"_k{i}").alias(f"_k{i}")]
    # The bracket table has one row per group, so broadcasting it is safe.
    second = values.join(F.broadcast(brackets), keys).groupBy(*keys).agg(*aggs)
    picks = []
    for i in range(count):
        arr, below, k = F.col(f"_in{i}"), F.col(f"_below{i}"), F.col(f"_k{i}")
        idx = (k - below + 1).cast("int")
        picks += [
            F.when((idx >= 1) & (idx <= F.size(arr)), F.try_element_at(arr, idx)).alias(f"_vk{i}"),
            F.when((idx >= 0) & (idx + 1 <= F.size(arr)),
                   F.try_element_at(arr, idx + 1)).alias(f"_vn{i}"),
            F.size(arr).alias(f"_size{i}"), below.alias(f"_b{i}"),
        ]
    return second.select(*keys, *picks).collect()


def _check(row: Row, n: int, probs: Sequence[float], names: Sequence[str]) -> dict | None:
    """Interpolated quantiles of one group, or None when a bracket missed."""
    vals = {}
    for i, q in enumerate(probs):
        k, frac = _positions(n, q)
        need_next = k < n - 1 and frac > 0
        below, size = row[f"_b{i}"], row[f"_size{i}"]
        if not (below <= k and below + size >= k + (2 if need_next else 1)):
            return None
        vals[names[i]] = interpolate(row[f"_vk{i}"], row[f"_vn{i}"] if need_next else None, frac)
    return vals


def sorted_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles from each group's sorted values, in one lazy aggregate.

    Only for groups whose size has been checked against
    ``SMALL_GROUP_LIMIT``: each group's values are sorted in one task.
    """
    keys = list(keys)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.array_sort(F.collect_list(F.col(value).cast("double"))).alias("_s"))
    cols = []
    for q, name in zip(probs, names):
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(q))
        k = F.floor(pos)
        frac = pos - k
        low = F.element_at(F.col("_s"), (k + 1).cast("int"))
        high = F.element_at(F.col("_s"), F.least(k + 2, F.col("n")).cast("int"))
        cols.append(F.when(frac > 0, low + frac * (high - low)).otherwise(low).alias(name))
    return agg.select(*keys, "n", *cols)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY,
                    size_bound: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``keys``.

    For each probability q the result is v(k) + (p - k) (v(k+1) - v(k)),
    p = (n - 1) q, k = floor(p), over the group's non-null values sorted
    ascending (ties count separately), and v(k) when k = n - 1.

    Returns a small DataFrame with the key columns, ``n`` (non-null count)
    and one double column per probability, named by ``names``.  Groups
    without values are absent.  When ``size_bound`` (an upper bound of every
    group's size) is at most ``SMALL_GROUP_LIMIT``, the groups are sorted
    whole in one lazy aggregate; otherwise the bracketed two-pass method
    runs, reading the input three times, so callers should persist it.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    if size_bound is not None and size_bound <= SMALL_GROUP_LIMIT:
        return sorted_quantiles(df, keys, value, probs, names)
    spark = df.sparkSession
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v"))
    key_fields = [values.schema[k] for k in keys]

    counts: dict[tuple, int] = {}
    results: dict[tuple, dict] = {}
    pending_keys: list[tuple] | None = None
    # Bracket half-widths tried in turn; None means the whole value range.
    for margin in (3.0 / accuracy, 48.0 / accuracy, None):
        scope = values
        if pending_keys is not None:
            if not pending_keys:
                break
            keep = literal_table(spark, [list(k) for k in pending_keys],
                                 T.StructType(key_fields))
            scope = values.join(F.broadcast(keep), keys, "left_semi")
        brackets = _brackets(scope, keys, key_fields, probs, margin, accuracy, counts)
        picked = _pick(scope, brackets, keys, len(probs))
        pending_keys = []
        for row in picked:
            key = tuple(row[k] for k in keys)
            vals = _check(row, counts[key], probs, names)
            if vals is None:
                pending_keys.append(key)
            else:
                results[key] = vals

    out_schema = T.StructType(key_fields + [T.StructField("n", T.LongType())] + [
        T.StructField(name, T.DoubleType()) for name in names])
    out_rows = [list(key) + [counts[key]] + [vals[name] for name in names]
                for key, vals in results.items()]
    return literal_table(spark, out_rows, out_schema)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str] | None = None,
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles at rank error at most n / accuracy, in one aggregate pass.

    Partial sketches are merged across partitions, so no task holds more than
    one sketch per group.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def near_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                   names: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """As approx_quantiles, but exact for groups of at most ``accuracy`` values.

    In a small group a single rank is a large part of all, and an interpolated
    quantile may lie between two values, where no sketch has one.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    sized = df.join(F.broadcast(counts), list(keys))
    return sorted_quantiles(sized.where(F.col("_size") <= accuracy), keys, value, probs, names).unionByName(
        approx_quantiles(sized.where(F.col("_size") > accuracy), keys, value, probs, names, accuracy))
