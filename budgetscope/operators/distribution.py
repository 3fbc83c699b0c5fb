"""Spending distributions: cumulative curve, inequality, deciles, density.

Ranking every household of a state would put the whole state in one task
if written as an unpartitioned window.  ``global_positions`` ranks with a
distributed sort instead: the range-partitioned sort is written once as a
reliable checkpoint, each partition's row count per group is summed into an
offset (one small row per partition and group), and a row's position is
its partition's offset plus its place inside the partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetscope.operators.lookups import join_small
from budgetscope.operators.quantiles import SMALL_GROUP_LIMIT
from budgetscope.session import checkpoint_root

GROUP_KEYS = ("region", "basket")


def global_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1..n within each group of ``keys``) in ``order``.

    ``order`` must make rows unique within a group (add a key as tie
    breaker) so the positions do not depend on the partitioning.
    """
    spark = df.sparkSession
    keys, order = list(keys), list(order)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n_parts, *keys, *order) \
        .sortWithinPartitions(*keys, *order) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(spark)
    # Freeze the partitioning and row ids so both uses below see the same rows.
    frozen = sorted_rows.checkpoint(eager=True)
    per_part = frozen.groupBy(*keys, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    positioned = join_small(frozen, offsets.select(*keys, "_pid", "_offset", "_first"),
                            [*keys, "_pid"])
    return positioned.withColumn(
        "position", F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)) \
        .drop("_pid", "_mid", "_offset", "_first")


def window_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Positions by a window per group; only for groups of checked, bounded size."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("bigint"))


def ranked_kept(kept: DataFrame, size_bound: int | None = None,
                small_limit: int = SMALL_GROUP_LIMIT) -> DataFrame:
    """Kept households with their ascending real-spending position and n.

    Groups known to hold at most ``small_limit`` households are ranked by a
    window per group; otherwise the distributed ranking runs.
    """
    rows = kept.select(*GROUP_KEYS, "household_id", "nominal", "real")
    order = ["real", "household_id"]
    if size_bound is not None and size_bound <= small_limit:
        ranked = window_positions(rows, GROUP_KEYS, order)
        n = F.count(F.lit(1)).over(Window.partitionBy(*GROUP_KEYS))
        return ranked.withColumn("n", n)
    ranked = global_positions(rows, GROUP_KEYS, order)
    counts = kept.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(F.broadcast(counts), list(GROUP_KEYS))


def spending_ecdf(ranked: DataFrame) -> DataFrame:
    """Series 'real' and 'nominal': i-th smallest value and i / n.

    Real spending is nominal spending divided by a positive constant, so one
    sort orders both series.
    """
    series = F.array(
        F.struct(F.lit("real").alias("series"), F.col("real").alias("value")),
        F.struct(F.lit("nominal").alias("series"), F.col("nominal").alias("value")))
    return ranked.select(*GROUP_KEYS, "position", "n", F.inline(series)) \
        .select(*GROUP_KEYS, "series", "position", "value",
                (F.col("position") / F.col("n")).alias("proportion"))


def spending_gini(ranked: DataFrame) -> DataFrame:
    """Gini coefficient of real spending per group.

    sum over ordered pairs |xi - xj| = 2 * sum_i (2i - n - 1) x(i) for the
    ascending order x(1..n), so one pass over the ranked rows suffices.
    """
    weight = (F.lit(2) * F.col("position") - F.col("n") - F.lit(1)).cast("double")
    agg = ranked.groupBy(*GROUP_KEYS).agg(
        F.first("n").alias("households"), F.avg("real").alias("mean_real"),
        F.sum(weight * F.col("real")).alias("_s"))
    n = F.col("households").cast("double")
    gini = F.when((F.col("households") > 0) & (F.col("mean_real") > 0),
                  (F.lit(2.0) * F.col("_s")) / (F.lit(2.0) * n * n * F.col("mean_real")))
    return agg.select(*GROUP_KEYS, "households", "mean_real", gini.alias("gini"))


def decile_shares(ranked: DataFrame) -> DataFrame:
    """Households, real total and share of the group total per decile."""
    decile = F.ceil(F.lit(10) * F.col("position") / F.col("n")).cast("int")
    per = ranked.withColumn("decile", decile).groupBy(*GROUP_KEYS, "decile").agg(
        F.count(F.lit(1)).alias("households"), F.sum("real").alias("real_total"))
    total = F.sum("real_total").over(Window.partitionBy(*GROUP_KEYS))
    return per.select(*GROUP_KEYS, "decile", "households", "real_total",
                      F.try_divide(F.col("real_total"), total).alias("share"))


def density_grid(kept: DataFrame, points: int, cut: float) -> DataFrame:
    """Bandwidth and grid ends per group (Scott's rule: h = sd * n^(-1/5)).

    Groups with fewer than two households or zero variance get no grid.
    """
    stats = kept.groupBy(*GROUP_KEYS).agg(
        F.count("real").alias("n"), F.stddev_samp("real").alias("sd"),
        F.min("real").alias("lo"), F.max("real").alias("hi"))
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return stats.where((F.col("n") >= 2) & (F.col("sd") > 0)) \
        .withColumn("h", h) \
        .withColumn("x0", F.col("lo") - F.lit(float(cut)) * F.col("h")) \
        .withColumn("x1", F.col("hi") + F.lit(float(cut)) * F.col("h")) \
        .withColumn("step", (F.col("x1") - F.col("x0")) / F.lit(float(points - 1)))


def grid_x(point: F.Column, points: int) -> F.Column:
    """Evenly spaced grid value; the last point is exactly the upper end."""
    return F.when(point == points - 1, F.col("x1")).otherwise(F.col("x0") + point * F.col("step"))


def spending_density(kept: DataFrame, points: int, cut: float) -> DataFrame:
    """Exact Gaussian kernel density of real spending on the grid.

    Each amount adds its kernel to every grid point, times the households that
    spend it; the points are generated inside the map stage and summed by partial
    aggregation, so only ``points`` rows per partition and group are shuffled.
    """
    grid = density_grid(kept, points, cut)
    norm = math.sqrt(2.0 * math.pi)
    amounts = kept.groupBy(*GROUP_KEYS, "real").agg(F.count(F.lit(1)).alias("_same"))
    rows = amounts.join(
        F.broadcast(grid.select(*GROUP_KEYS, "n", "h", "x0", "x1", "step")), list(GROUP_KEYS)) \
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = grid_x(F.col("point"), points)
    u = (x - F.col("real")) / F.col("h")
    dens = rows.groupBy(*GROUP_KEYS, "point").agg(
        F.sum(F.col("_same") * F.exp(F.lit(-0.5) * u * u)).alias("_k"),
        F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("x0").alias("x0"), F.first("x1").alias("x1"), F.first("step").alias("step"))
    return dens.select(*GROUP_KEYS, F.col("point").cast("int").alias("point"),
                       grid_x(F.col("point"), points).alias("x"),
                       (F.col("_k") / (F.col("n") * F.col("h") * F.lit(norm))).alias("density"))


def approx_spending_density(kept: DataFrame, points: int, cut: float,
                            bins_per_bandwidth: int = 200) -> DataFrame:
    """Kernel density from linearly binned data, for very many households.

    Households are first spread over a fine grid of bins (width h / 200),
    each between its two nearest bin centres; the kernel sum then runs over
    bins instead of households.  The number of bins depends on the spread
    of the data in bandwidths, not on the number of households, and linear
    binning keeps the error far below 1% of the peak density.
    """
    grid = density_grid(kept, points, cut)
    norm = math.sqrt(2.0 * math.pi)
    g = F.broadcast(grid.select(*GROUP_KEYS, "n", "h", "lo", "x0", "x1", "step"))
    width = F.col("h") / F.lit(float(bins_per_bandwidth))
    pos = (F.col("real") - F.col("lo")) / width
    base = F.floor(pos)
    frac = pos - base
    spread = kept.select(*GROUP_KEYS, "real").join(g, list(GROUP_KEYS)) \
        .select(*GROUP_KEYS, F.inline(F.array(
            F.struct(base.alias("bin"), (F.lit(1.0) - frac).alias("w")),
            F.struct((base + 1).alias("bin"), frac.alias("w")))))
    bins = spread.groupBy(*GROUP_KEYS, "bin").agg(F.sum("w").alias("w")) \
        .where(F.col("w") > 0)
    rows = bins.join(g, list(GROUP_KEYS)) \
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    centre = F.col("lo") + F.col("bin") * F.col("h") / F.lit(float(bins_per_bandwidth))
    u = (grid_x(F.col("point"), points) - centre) / F.col("h")
    dens = rows.groupBy(*GROUP_KEYS, "point").agg(
        F.sum(F.col("w") * F.exp(F.lit(-0.5) * u * u)).alias("_k"),
        F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("x0").alias("x0"), F.first("x1").alias("x1"), F.first("step").alias("step"))
    return dens.select(*GROUP_KEYS, F.col("point").cast("int").alias("point"),
                       grid_x(F.col("point"), points).alias("x"),
                       (F.col("_k") / (F.col("n") * F.col("h") * F.lit(norm))).alias("density"))
