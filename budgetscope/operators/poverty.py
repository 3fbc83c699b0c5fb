"""Outlier trimming, the relative poverty line and headcount rates.

Statistics are computed per (region, basket) group.  Each statistic table
has one row per group, so it is small and is joined to the households by an
equi-join on the group keys, broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.operators.quantiles import exact_quantiles, near_quantiles

GROUP_KEYS = ("region", "basket")


def _quantiles(approximate: bool, size_bound: int | None):
    if approximate:
        return near_quantiles
    return lambda *a, **k: exact_quantiles(*a, size_bound=size_bound, **k)


def outlier_bounds(households: DataFrame, mad_scale: float, cutoff: float,
                   approximate: bool = False, size_bound: int | None = None) -> DataFrame:
    """Median, MAD, sigma and bounds of log real spending per group.

    Two dependent quantile passes: the median of log_real, then the median
    of the absolute deviations from it.  With ``approximate`` both medians
    come from one sketch pass each instead of the exact bracketed method.
    """
    quantiles = _quantiles(approximate, size_bound)
    valid = households.where(F.col("log_real").isNotNull())
    median = quantiles(valid, GROUP_KEYS, "log_real", [0.5], ["median_log"])
    deviations = valid.join(F.broadcast(median.select(*GROUP_KEYS, "median_log")),
                            list(GROUP_KEYS)) \
        .select(*GROUP_KEYS, F.abs(F.col("log_real") - F.col("median_log")).alias("dev"))
    mad = quantiles(deviations, GROUP_KEYS, "dev", [0.5], ["mad"])
    sigma = F.lit(float(mad_scale)) * F.col("mad")
    return median.withColumnRenamed("n", "households") \
        .join(mad.select(*GROUP_KEYS, "mad"), list(GROUP_KEYS)) \
        .select(*GROUP_KEYS, "households", "median_log", "mad", sigma.alias("sigma"),
                (F.col("median_log") - F.lit(float(cutoff)) * sigma).alias("lower"),
                (F.col("median_log") + F.lit(float(cutoff)) * sigma).alias("upper"))


def attach(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give every row its group's statistics (one stats row per group)."""
    return df.join(F.broadcast(stats.select(*GROUP_KEYS, *columns)), list(GROUP_KEYS))


def kept_households(households: DataFrame, bounds: DataFrame) -> DataFrame:
    """Households with lower <= log_real <= upper (null log_real never kept)."""
    return attach(households, bounds, ["lower", "upper"]) \
        .where((F.col("log_real") >= F.col("lower")) & (F.col("log_real") <= F.col("upper"))) \
        .drop("lower", "upper")


def trimmed_households(households: DataFrame, bounds: DataFrame) -> DataFrame:
    """Households outside the bounds, with the side they fell on."""
    side = F.when(F.col("log_real").isNull(), F.lit("undefined")) \
        .when(F.col("log_real") < F.col("lower"), F.lit("low")) \
        .when(F.col("log_real") > F.col("upper"), F.lit("high"))
    # A group without bounds (no household with a log) trims everyone.
    flagged = households.join(F.broadcast(bounds.select(*GROUP_KEYS, "lower", "upper")),
                              list(GROUP_KEYS), "left")
    return flagged.withColumn("side", F.coalesce(side, F.when(F.col("lower").isNull(),
                                                              F.lit("undefined")))) \
        .where(F.col("side").isNotNull()).drop("lower", "upper")


def poverty_lines(kept: DataFrame, quantile: float, approximate: bool = False,
                  size_bound: int | None = None) -> DataFrame:
    """The poverty line per group: the interpolated quantile of kept real spending."""
    quantiles = _quantiles(approximate, size_bound)
    return quantiles(kept, GROUP_KEYS, "real", [quantile], ["line"]) \
        .withColumnRenamed("n", "households")


def percentile_values(kept: DataFrame, percentiles: Sequence[int],
                      size_bound: int | None = None) -> DataFrame:
    """Real spending at each percentile marker, long form (group, percentile, value)."""
    names = [f"p{p}" for p in percentiles]
    wide = exact_quantiles(kept, GROUP_KEYS, "real", [p / 100.0 for p in percentiles], names,
                           size_bound=size_bound)
    pairs = F.array(*[F.struct(F.lit(p).alias("percentile"), F.col(name).alias("value"))
                      for p, name in zip(percentiles, names)])
    return wide.select(*GROUP_KEYS, F.inline(pairs))


def headcounts(kept: DataFrame, thresholds: DataFrame, index: str) -> DataFrame:
    """Share of kept households at or under each threshold, real and nominal.

    ``thresholds`` has the group keys, ``index`` and ``threshold``; it is
    small (a few rows per group), so it is broadcast and every household is
    compared with its group's thresholds in one aggregate pass.  Thresholds
    without any household still give a row, because the comparison is an
    aggregated flag, not a filter.
    """
    joined = kept.select(*GROUP_KEYS, "real", "nominal") \
        .join(F.broadcast(thresholds.select(*GROUP_KEYS, index, "threshold")),
              list(GROUP_KEYS))
    return joined.groupBy(*GROUP_KEYS, index, "threshold").agg(
        F.count(F.lit(1)).alias("households"),
        F.count_if(F.col("real") <= F.col("threshold")).alias("real_count"),
        F.count_if(F.col("nominal") <= F.col("threshold")).alias("nominal_count"))


def pct(count: str, total: str) -> F.Column:
    """100 * count / total."""
    return F.lit(100.0) * F.col(count) / F.col(total)
