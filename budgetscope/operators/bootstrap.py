"""Bootstrap confidence intervals for the poverty line and headcounts.

Households are resampled with the Poisson bootstrap: in replicate ``b`` a
household appears ``w`` times, ``w`` drawn from Poisson(1).  The draw is a
pure function of (region, household_id, b, seed) through a 64-bit hash, so
it needs no coordination between tasks, does not depend on the
partitioning, and a task re-run after a lost executor draws the same
weights.  Every replicate is therefore a weighted copy of the kept
households, and the replicate line is the interpolated quantile of that
weighted sample: with W = sum of weights and h = (W - 1) * q, it lies
between the values at weighted ranks floor(h) and floor(h) + 1.

The ranks are found in two passes without sorting a whole state:

1. Households are put into ``bins`` equal-width bins of log real spending
   (monotone in spending, and bounded because kept households lie inside
   the trimming bounds).  Replicate weights are summed per (group,
   replicate, bin) with map-side combining, so the shuffle carries at most
   replicates x bins rows per task, whatever the number of households.
   A running sum over the bins (bins rows per replicate) finds the bin that
   holds each wanted rank.
2. Only the households of those bins are re-read, joined to the at most
   2 x replicates (group, replicate, bin) targets, and ordered inside their
   bin to read off the two order statistics.

Headcounts at each replicate's line are one more weighted pass whose
partial aggregates are one row per replicate and task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetscope.operators.lookups import join_small

# Poisson(1) weights above this value have probability below 1e-16.
MAX_POISSON_WEIGHT = 18
# Largest number of replicates.
MAX_REPLICATES = 10_000


def poisson_cdf(mean: float = 1.0, top: int = MAX_POISSON_WEIGHT) -> list[float]:
    """P(X <= k) for k = 0..top-1 of a Poisson variable."""
    term, total, out = math.exp(-mean), 0.0, []
    for k in range(top):
        total += term
        out.append(total)
        term *= mean / (k + 1)
    return out


def unit_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from the 64-bit hash of the columns."""
    mantissa = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return mantissa.cast("double") / F.lit(float(1 << 53))


def poisson_weight(u: Column) -> Column:
    """Poisson(1) draw by inverting its distribution at the uniform ``u``."""
    return sum(((u >= F.lit(c)).cast("int") for c in poisson_cdf()), F.lit(0))


def replicate_weight(keys: Sequence[str], household: str, replicate: Column,
                     seed: int) -> Column:
    """Household weight in a replicate, deterministic in its inputs."""
    return poisson_weight(unit_hash(*[F.col(k) for k in keys], F.col(household),
                                    replicate, F.lit(seed)))


def choose_bins(households: int, replicates: int) -> int:
    """Bins that keep both passes small.

    Pass 1 holds up to replicates x bins partial sums per task, so bins stay
    under a million / replicates; pass 2 sorts the households of one bin,
    about 2.4 n / bins for log-normal spending, so bins grow as 4 x sqrt(n)
    until that cap.
    """
    cap = max(1, 1_000_000 // max(replicates, 1))
    return max(1, min(cap, int(math.ceil(4 * math.sqrt(max(households, 1))))))


def _binned(kept: DataFrame, keys: list[str], bins: int) -> DataFrame:
    ext = kept.groupBy(*keys).agg(F.min("log_real").alias("_lo"),
                                  F.max("log_real").alias("_hi"))
    # At most one row per group of keys; groups are regions x baskets.
    joined = kept.join(F.broadcast(ext), keys)
    width = F.width_bucket(F.col("log_real"), F.col("_lo"),
                           F.col("_hi") + F.lit(1e-9), F.lit(bins))
    bin_col = F.when(F.col("_hi") > F.col("_lo"), F.least(width, F.lit(bins))).otherwise(1)
    return joined.withColumn("bin", bin_col.cast("int")).drop("_lo", "_hi")


def _exploded(binned: DataFrame, keys: list[str], replicates: int, seed: int) -> DataFrame:
    rep = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")
    return binned.select(*keys, "household_id", "real", "nominal", "bin", rep) \
        .withColumn("weight", replicate_weight(keys, "household_id", F.col("replicate"), seed)) \
        .where(F.col("weight") > 0)


def replicate_lines(kept: DataFrame, keys: Sequence[str], quantile: float,
                    replicates: int, seed: int, bins: int) -> DataFrame:
    """Per (keys, replicate): total weight and the weighted-quantile line."""
    keys = list(keys)
    if not 1 <= replicates <= MAX_REPLICATES:
        raise ValueError(f"replicates must be within 1..{MAX_REPLICATES}")
    binned = _binned(kept.where(F.col("log_real").isNotNull()), keys, bins)
    rep_keys = [*keys, "replicate"]

    # Pass 1: weight per bin, running sums, and the bins holding the ranks.
    per_bin = _exploded(binned, keys, replicates, seed) \
        .groupBy(*rep_keys, "bin").agg(F.sum("weight").alias("bin_weight"))
    running = Window.partitionBy(*rep_keys).orderBy("bin") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*rep_keys)
    cum = per_bin.withColumn("end", F.sum("bin_weight").over(running)) \
        .withColumn("total", F.sum("bin_weight").over(whole)) \
        .withColumn("start", F.col("end") - F.col("bin_weight"))
    h = (F.col("total") - F.lit(1)).cast("double") * F.lit(float(quantile))
    low_rank = F.floor(h)
    ranks = cum.withColumn("frac", h - low_rank) \
        .withColumn("r0", low_rank.cast("bigint")) \
        .withColumn("r1", F.least(low_rank + F.lit(1), F.col("total") - F.lit(1)).cast("bigint"))
    # Each replicate's two wanted ranks, kept on the bin whose range holds them.
    wanted = F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("r0").alias("rank")),
        F.struct(F.lit(1).alias("which"), F.col("r1").alias("rank")))).alias("t")
    targets = ranks.select(*rep_keys, "bin", "start", "end", "total", "frac", wanted) \
        .select(*rep_keys, "bin", "start", "end", "total", "frac", "t.which", "t.rank") \
        .where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end"))) \
        .drop("end").persist(StorageLevel.MEMORY_AND_DISK)

    # Pass 2: households of the target bins, ordered inside their bin.
    # Targets hold at most 2 x replicates rows per group of keys; they are
    # broadcast after a count that also materialises them once.
    candidates = join_small(binned.select(*keys, "household_id", "real", "bin"),
                            targets, [*keys, "bin"]) \
        .withColumn("weight", replicate_weight(keys, "household_id", F.col("replicate"), seed)) \
        .where(F.col("weight") > 0)
    inside = Window.partitionBy(*rep_keys, "which").orderBy("real", "household_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = candidates.withColumn("_upto", F.col("start") + F.sum("weight").over(inside))
    hit = placed.where((F.col("rank") < F.col("_upto"))
                       & (F.col("rank") >= F.col("_upto") - F.col("weight")))
    picked = hit.groupBy(*rep_keys).agg(
        F.max(F.when(F.col("which") == 0, F.col("real"))).alias("_x0"),
        F.max(F.when(F.col("which") == 1, F.col("real"))).alias("_x1"),
        F.first("frac").alias("_frac"), F.first("total").alias("total"))
    line = F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0"))
    return picked.select(*rep_keys, "total", line.alias("line"))


def replicate_estimates(kept: DataFrame, keys: Sequence[str], quantile: float,
                        replicates: int, seed: int, bins: int) -> DataFrame:
    """Per (keys, replicate): line, households drawn, and the shares of the
    weighted sample at or under the line in real and in nominal spending."""
    keys = list(keys)
    lines = replicate_lines(kept, keys, quantile, replicates, seed, bins) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    binned = _binned(kept.where(F.col("log_real").isNotNull()), keys, bins)
    # One line per group of keys and replicate: broadcast behind a count.
    weighted = join_small(_exploded(binned, keys, replicates, seed),
                          lines.select(*keys, "replicate", "line"), [*keys, "replicate"])
    w = F.col("weight")
    counts = weighted.groupBy(*keys, "replicate").agg(
        F.sum(w).alias("drawn"),
        F.sum(F.when(F.col("real") <= F.col("line"), w).otherwise(0)).alias("_real"),
        F.sum(F.when(F.col("nominal") <= F.col("line"), w).otherwise(0)).alias("_nominal"))
    return counts.join(lines.select(*keys, "replicate", "line"), [*keys, "replicate"]).select(
        *keys, "replicate", "line", "drawn",
        (F.lit(100.0) * F.col("_real") / F.col("drawn")).alias("real_pct"),
        (F.lit(100.0) * F.col("_nominal") / F.col("drawn")).alias("nominal_pct"))


def interval_summary(estimates: DataFrame, points: DataFrame, keys: Sequence[str],
                     confidence: float) -> DataFrame:
    """Bootstrap summary per (keys, statistic): point estimate, replicate
    mean, standard error and the percentile interval.

    ``points`` has the keys and the statistics of the full sample.
    ``replicates`` counts the resamples used: one that draws no household
    has no line and is left out.  Each
    group has as many replicate values as replicates, so the exact
    percentiles below aggregate a bounded number of values.
    """
    keys = list(keys)
    stats = ("line", "real_pct", "nominal_pct")
    long = estimates.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
        for s in stats])))
    alpha = (1.0 - confidence) / 2.0
    summary = long.groupBy(*keys, "statistic").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("value").alias("replicate_mean"),
        F.stddev_samp("value").alias("std_error"),
        F.percentile(F.col("value"), F.lit(alpha)).alias("ci_low"),
        F.percentile(F.col("value"), F.lit(1.0 - alpha)).alias("ci_high"))
    point_long = points.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("estimate"))
        for s in stats])))
    return point_long.join(summary, [*keys, "statistic"], "left").select(
        *keys, "statistic", "estimate", "replicate_mean", "std_error", "ci_low", "ci_high",
        F.coalesce(F.col("replicates"), F.lit(0)).cast("bigint").alias("replicates"))
