"""The consumption welfare analysis as one reusable plan.

``WelfareAnalysis`` builds every table of the analysis from the clean
records and the parameter tables.  Tables are built lazily and shared: the
household table is persisted because the bounds, the kept set, the poverty
line and the shares all read it.  Every table is keyed by region and
basket, so one plan serves a single state (``region=26``) or every state at
once (``region=None``), each state with its own bounds, line and kept set.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.config import REFINED, AnalysisConfig
from budgetscope.functions.expressions import from_cents, log_spending
from budgetscope.functions.formatting import offset_label
from budgetscope.operators import (basket, bootstrap, composition, distribution,
                                   households, population, poverty, proxy, shares)
from budgetscope.operators.lookups import collect_small
from budgetscope.operators.quantiles import approx_quantiles
from budgetscope.session import bound_partitions

GROUP_KEYS = ["region", "basket"]


class WelfareAnalysis:
    """All tables of the welfare analysis for one state or for every state."""

    def __init__(self, records: DataFrame, rules: DataFrame, excluded: DataFrame,
                 offsets: DataFrame | None = None, config: AnalysisConfig | None = None):
        if records is not None:
            bound_partitions(records.sparkSession)
        self.records = records
        self.rules = rules
        self.excluded = excluded
        # The parameter tables are small and fixed; they are collected once,
        # size-checked, and joined as broadcast local tables.
        self.prefixes = basket.prefix_lookup(rules) if rules is not None else None
        self.codes = basket.code_lookup(excluded) if excluded is not None else None
        self.offsets = offsets
        self.config = config or AnalysisConfig()
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_households(cls, households: DataFrame, record_counts: DataFrame,
                        config: AnalysisConfig | None = None) -> "WelfareAnalysis":
        """An analysis over an already computed household welfare table.

        Statistics that need only households (bounds, kept set, line,
        headcounts, summary) work; record-level tables do not.
        ``record_counts`` has (region, basket, records).
        """
        a = cls(None, None, None, None, config)
        a.__dict__["households"] = households
        a.__dict__["record_counts"] = record_counts
        return a

    def _persist(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a table until this analysis is released."""
        return self._persist(df)

    def hold(self, other: "WelfareAnalysis") -> None:
        """Release what another analysis has cached together with this one's tables."""
        self._persisted += other._persisted

    def keep_classified(self) -> None:
        """Classify the records once for all tables, for runs that need many of them."""
        self.__dict__["classified"] = self._persist(self.classified)

    def release(self) -> None:
        """Drop cached tables of this analysis."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # Records and baskets ------------------------------------------------

    @cached_property
    def region_records(self) -> DataFrame:
        cols = ["record_id", "household_id", "region", "item_code", "item_name", "amount"]
        return basket.region_records(self.records, self.config.region).select(*cols)

    @cached_property
    def classified(self) -> DataFrame:
        return basket.classify(self.region_records, self.prefixes).select(
            *basket.CLASSIFIED_COLUMNS)

    @cached_property
    def refined(self) -> DataFrame:
        return basket.refine(self.classified, self.codes).select(*basket.CLASSIFIED_COLUMNS)

    @cached_property
    def tagged(self) -> DataFrame:
        """Classified records, once per basket they belong to."""
        return basket.tag_baskets(self.classified, self.codes)

    # Households ---------------------------------------------------------

    @cached_property
    def households(self) -> DataFrame:
        return self._persist(households.household_table(self.tagged, self.config.deflator))

    @cached_property
    def largest_group(self) -> int:
        """Households in the largest (region, basket) group.

        It bounds every per-group statistic's input (kept households and
        deviations are subsets), and picks between sorting small groups whole
        and the distributed methods for large ones.
        """
        row = self.households.groupBy(*GROUP_KEYS).count().agg(F.max("count")).first()
        return int(row[0] or 0)

    @cached_property
    def basket_groups(self) -> DataFrame:
        return households.basket_groups(self.tagged)

    @cached_property
    def welfare(self) -> DataFrame:
        return households.welfare_columns(self.households)

    @cached_property
    def matrix(self) -> DataFrame:
        return households.household_matrix(self.households, self.basket_groups)

    # Trimming and the poverty line -------------------------------------

    @cached_property
    def bounds(self) -> DataFrame:
        c = self.config
        return poverty.outlier_bounds(self.households, c.mad_scale, c.mad_cutoff,
                                      size_bound=self.largest_group)

    @cached_property
    def kept(self) -> DataFrame:
        return self._persist(poverty.kept_households(self.households, self.bounds))

    @cached_property
    def trimmed(self) -> DataFrame:
        return poverty.trimmed_households(self.households, self.bounds)

    @cached_property
    def lines(self) -> DataFrame:
        return poverty.poverty_lines(self.kept, self.config.poverty_quantile,
                                     size_bound=self.largest_group)

    @cached_property
    def refined_line(self) -> DataFrame:
        return self.lines.where(F.col("basket") == REFINED).select("region", "line")

    @cached_property
    def kept_refined(self) -> DataFrame:
        return self.kept.where(F.col("basket") == REFINED)

    @cached_property
    def headcount_at_line(self) -> DataFrame:
        thresholds = self.lines.select(*GROUP_KEYS, F.lit(0).alias("i"),
                                       F.col("line").alias("threshold"))
        counts = poverty.headcounts(self.kept, thresholds, "i")
        return counts.select(
            *GROUP_KEYS, F.col("threshold").alias("line"), "households",
            F.col("real_count").alias("real_poor"), F.col("nominal_count").alias("nominal_poor"),
            poverty.pct("real_count", "households").alias("real_pct"),
            poverty.pct("nominal_count", "households").alias("nominal_pct"))

    @cached_property
    def gap_indices(self) -> DataFrame:
        """Headcount, depth and severity of poverty at each basket's own line.

        A poor household's gap is its shortfall as a part of the line; the others'
        is 0.  Both indices are null for a line of 0 or less.
        """
        poor = F.col("real") <= F.col("line")
        gap = F.when(F.col("line") > 0, F.when(poor, (F.col("line") - F.col("real")) / F.col("line")).otherwise(0.0))
        return self.kept.join(F.broadcast(self.lines.select(*GROUP_KEYS, "line")), GROUP_KEYS).groupBy(*GROUP_KEYS, "line").agg(
            F.count(F.lit(1)).alias("households"), F.count_if(poor).alias("poor"), F.avg(poor.cast("double")).alias("headcount"),
            F.avg(gap).alias("gap_index"), F.avg(gap * gap).alias("severity_index"),
            F.avg(F.when(poor, F.col("line") - F.col("real"))).alias("mean_shortfall"))

    @cached_property
    def status_changes(self) -> DataFrame:
        """Households by their status in the raw and in the refined basket, with their mean real spending in each."""
        keys = ["region", "household_id"]
        kept = self.kept.join(F.broadcast(self.lines.select(*GROUP_KEYS, "line")), GROUP_KEYS) \
            .select(*GROUP_KEYS, "household_id", F.when(F.col("real") <= F.col("line"), "poor").otherwise("not_poor").alias("status"))
        status = self.welfare.join(kept, [*GROUP_KEYS, "household_id"], "left") \
            .select(*GROUP_KEYS, "household_id", "real", F.coalesce("status", F.lit("trimmed")).alias("status"))
        of = lambda basket: [F.max(F.when(F.col("basket") == basket, F.col(c))).alias(f"{basket}_{c}") for c in ("status", "real")]
        return status.groupBy(*keys).agg(*of("raw"), *of(REFINED)).where("raw_status is not null") \
            .groupBy("region", "raw_status", F.coalesce(f"{REFINED}_status", F.lit("absent")).alias("refined_status")).agg(
                F.count(F.lit(1)).alias("households"), F.avg("raw_real").alias("mean_raw_real"), F.avg(f"{REFINED}_real").alias("mean_refined_real"))

    @cached_property
    def percentiles(self) -> DataFrame:
        values = poverty.percentile_values(self.kept, self.config.percentile_markers,
                                           size_bound=self.largest_group)
        thresholds = values.select(*GROUP_KEYS, "percentile", F.col("value").alias("threshold"))
        counts = poverty.headcounts(self.kept, thresholds, "percentile")
        return counts.select(*GROUP_KEYS, F.col("percentile").cast("int").alias("percentile"),
                             F.col("threshold").alias("value"),
                             (F.col("real_count") / F.col("households")).alias("real_share"))

    # Sensitivity of the refined headcount to the line ------------------

    def _offset_rows(self) -> list:
        rows = collect_small(self.offsets.select("position", "offset"))
        return sorted((r["position"], r["offset"]) for r in rows)

    @cached_property
    def line_sensitivity(self) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(p).cast("int").alias("position"),
                                     F.lit(float(o)).alias("offset"))
                            for p, o in self._offset_rows()])
        thresholds = self.refined_line.select("region", F.inline(entries), "line") \
            .withColumn("threshold", F.col("line") * (F.lit(1.0) + F.col("offset"))) \
            .withColumn("basket", F.lit(REFINED))
        counts = poverty.headcounts(self.kept_refined, thresholds, "position")
        offsets = thresholds.select("region", "position", "offset")
        real = poverty.pct("real_count", "households")
        nominal = poverty.pct("nominal_count", "households")
        return counts.join(F.broadcast(offsets), ["region", "position"]).select(
            "region", "position", "offset", offset_label(F.col("offset")).alias("label"),
            "threshold", real.alias("real_pct"), nominal.alias("nominal_pct"),
            (real - nominal).alias("diff_pp"))

    def _band_thresholds(self) -> DataFrame:
        c = self.config
        last = c.band_points - 1
        low = F.lit(float(c.band_low)) * F.col("line")
        high = F.lit(float(c.band_high)) * F.col("line")
        point = F.col("point")
        threshold = F.when(point == last, high).otherwise(
            low + point.cast("double") * (high - low) / F.lit(float(last)))
        return self.refined_line.select(
            "region", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("point"), "line") \
            .select("region", F.lit(REFINED).alias("basket"), "point",
                    threshold.alias("threshold"))

    @cached_property
    def line_band(self) -> DataFrame:
        counts = poverty.headcounts(self.kept_refined, self._band_thresholds(), "point")
        real = poverty.pct("real_count", "households")
        nominal = poverty.pct("nominal_count", "households")
        return counts.select(
            "region", F.col("point").cast("int").alias("point"), "threshold",
            real.alias("real_pct"), nominal.alias("nominal_pct"),
            (real - nominal).alias("diff_pp"),
            (F.col("real_count") / F.col("households")).alias("real_share"),
            (F.col("nominal_count") / F.col("households")).alias("nominal_share"))

    @cached_property
    def band_extent(self) -> DataFrame:
        c = self.config
        ends = self.refined_line.select(
            "region", F.lit(REFINED).alias("basket"), "line",
            (F.lit(float(c.band_low)) * F.col("line")).alias("low"),
            (F.lit(float(c.band_high)) * F.col("line")).alias("high"))
        joined = self.kept_refined.select("region", "real").join(F.broadcast(ends), "region")
        n = F.count(F.lit(1))
        return joined.groupBy("region").agg(
            F.first("low").alias("low"), F.first("line").alias("line"),
            F.first("high").alias("high"),
            (F.count_if(F.col("real") <= F.col("low")) / n).alias("low_share"),
            (F.count_if(F.col("real") <= F.col("line")) / n).alias("line_share"),
            (F.count_if(F.col("real") <= F.col("high")) / n).alias("high_share"))

    # Sampling uncertainty of the line and headcounts -------------------

    def bootstrap_estimates(self, replicates: int = 200, seed: int = 1) -> DataFrame:
        """Per (region, basket, replicate): line and headcounts of a Poisson
        bootstrap resample of the kept households (the trimming bounds are
        those of the full sample)."""
        bins = bootstrap.choose_bins(self.largest_group, replicates)
        return bootstrap.replicate_estimates(self.kept, GROUP_KEYS, self.config.poverty_quantile,
                                             replicates, seed, bins)

    def line_bootstrap(self, replicates: int = 200, seed: int = 1,
                       confidence: float = 0.95) -> DataFrame:
        """Point estimate, bootstrap standard error and percentile interval of
        the poverty line and of the real and nominal headcount rates."""
        points = self.headcount_at_line.select(*GROUP_KEYS, "line", "real_pct", "nominal_pct")
        return bootstrap.interval_summary(self.bootstrap_estimates(replicates, seed), points,
                                          GROUP_KEYS, confidence)

    # Poverty from budget shares ----------------------------------------

    @cached_property
    def proxy_fit(self) -> tuple[DataFrame, DataFrame]:
        """(scored households, weights) of the share-based poverty model."""
        groups = proxy.group_list(self.basket_groups.where(F.col("basket") == REFINED))
        features = proxy.share_features(self.kept_refined, self.refined_line, groups)
        return proxy.fit_and_score(features, groups)

    @cached_property
    def proxy_quality(self) -> DataFrame:
        return proxy.quality(self.proxy_fit[0])

    # Shares ---------------------------------------------------------------

    @cached_property
    def group_shares(self) -> DataFrame:
        return shares.group_shares(self.kept, self.basket_groups)

    @cached_property
    def item_amounts(self) -> DataFrame:
        return shares.item_amounts(self.tagged)

    @cached_property
    def item_totals(self) -> DataFrame:
        return shares.item_totals(self.item_amounts)

    @cached_property
    def item_shares(self) -> DataFrame:
        return shares.item_shares(self.item_amounts)

    @cached_property
    def item_detail(self) -> DataFrame:
        return shares.item_detail(self.item_shares, self.group_shares)

    @cached_property
    def compare_baskets(self) -> DataFrame:
        return shares.compare_baskets(self.group_shares)

    # Counts -----------------------------------------------------------

    @cached_property
    def record_counts(self) -> DataFrame:
        return self.tagged.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("records"))

    @cached_property
    def household_counts(self) -> DataFrame:
        all_h = self.households.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("households"))
        kept = self.kept.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("kept"))
        return all_h.join(kept, GROUP_KEYS, "left") \
            .withColumn("kept", F.coalesce("kept", F.lit(0)))

    @cached_property
    def audit_counts(self) -> DataFrame:
        raw = self.record_counts.where(F.col("basket") == "raw") \
            .select("region", F.col("records").alias("_raw"), F.explode(F.array(F.lit("raw"), F.lit(REFINED))).alias("basket"))
        counts = raw.join(self.record_counts, GROUP_KEYS, "left").withColumn("records", F.coalesce("records", F.lit(0))) \
            .join(self.household_counts, GROUP_KEYS, "left")
        removed = F.when(F.col("basket") == REFINED, F.col("_raw") - F.col("records")) \
            .otherwise(F.lit(0))
        return counts.select(
            *GROUP_KEYS, F.col("records").cast("bigint").alias("records"),
            removed.cast("bigint").alias("records_removed"),
            F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("households_kept"))

    @cached_property
    def basket_summary(self) -> DataFrame:
        head = self.headcount_at_line.select(*GROUP_KEYS, "line", "real_poor", "nominal_poor")
        b = self.bounds.select(*GROUP_KEYS, "median_log", "mad", "lower", "upper")
        return self.household_counts.join(self.record_counts, GROUP_KEYS, "left") \
            .join(b, GROUP_KEYS, "left").join(head, GROUP_KEYS, "left") \
            .select(*GROUP_KEYS, F.col("records").cast("bigint"),
                    F.col("households").cast("bigint"), F.col("kept").cast("bigint"),
                    "median_log", "mad", "lower", "upper", "line",
                    F.coalesce("real_poor", F.lit(0)).cast("bigint").alias("real_poor"),
                    F.coalesce("nominal_poor", F.lit(0)).cast("bigint").alias("nominal_poor"))

    # Poor households -----------------------------------------------------

    @cached_property
    def poor(self) -> DataFrame:
        return composition.poor_households(self.kept_refined, self.refined_line)

    @cached_property
    def poor_records(self) -> DataFrame:
        return composition.poor_records(self.refined, self.poor)

    @cached_property
    def poor_group_composition(self) -> DataFrame:
        refined_groups = self.basket_groups.where(F.col("basket") == REFINED)
        return composition.poor_group_composition(self.poor, refined_groups)

    @cached_property
    def poor_item_means(self) -> DataFrame:
        return composition.poor_item_means(self.refined, self.poor)

    @cached_property
    def item_catalogue(self) -> DataFrame:
        return composition.item_catalogue(self.refined)

    @cached_property
    def poor_item_composition(self) -> DataFrame:
        return composition.poor_item_composition(
            self.item_catalogue, self.poor_item_means, self.poor_group_composition)

    # One excluded item back in the basket ------------------------------------

    @cached_property
    def exclusion_sensitivity(self) -> DataFrame:
        """For each excluded code, the line and the poor if that item alone returned to the refined basket."""
        codes = sorted(r["item_code"] for r in collect_small(self.codes))
        real = from_cents("nominal_cents") / F.lit(float(self.config.deflator))
        table = population.trial_baskets(self.classified, codes, REFINED) \
            .withColumn("nominal", from_cents("nominal_cents")).withColumn("real", real).withColumn("log_real", log_spending("real"))
        trial = WelfareAnalysis.from_households(self._persist(table), None, self.config)
        kept = trial.kept.join(F.broadcast(trial.lines.select(*GROUP_KEYS, "line")), GROUP_KEYS)
        self._persisted += trial._persisted
        poor = kept.where(F.col("real") <= F.col("line")).select(*GROUP_KEYS, "household_id")
        refined_poor = poor.where(F.col("basket") == REFINED).select("region", "household_id", F.lit(1).alias("both"))
        # One row for each basket.
        counts = poor.join(refined_poor, ["region", "household_id"], "left").groupBy("basket") \
            .agg(F.count(F.lit(1)).alias("poor"), F.count("both").alias("both"))
        baskets = kept.groupBy("basket").agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("kept")).join(counts, "basket", "left")
        refined = baskets.where(F.col("basket") == REFINED).select(F.max("line").alias("refined_line"), F.coalesce(F.max("poor"), F.lit(0)).alias("refined_poor"))
        # The refined basket gives a single row, which goes beside each code.
        rows = self.codes.withColumn("basket", F.col("item_code").cast("string")).join(F.broadcast(baskets), "basket", "left") \
            .withColumn("_one", F.lit(1)).join(F.broadcast(refined.withColumn("_one", F.lit(1))), "_one")
        both = F.coalesce("both", F.lit(0))
        return rows.select("item_code", "refined_line", F.col("line").alias("trial_line"), F.coalesce("kept", F.lit(0)).alias("trial_kept"),
                           (F.coalesce("poor", F.lit(0)) - both).alias("newly_poor"), (F.col("refined_poor") - both).alias("no_longer_poor"))

    # Distributions -------------------------------------------------------

    @cached_property
    def ranked(self) -> DataFrame:
        return self._persist(distribution.ranked_kept(self.kept, self.largest_group))

    @cached_property
    def spending_ecdf(self) -> DataFrame:
        return distribution.spending_ecdf(self.ranked.where(F.col("basket") == REFINED))

    @cached_property
    def spending_gini(self) -> DataFrame:
        return distribution.spending_gini(self.ranked)

    @cached_property
    def decile_shares(self) -> DataFrame:
        return distribution.decile_shares(self.ranked)

    @cached_property
    def spending_density(self) -> DataFrame:
        c = self.config
        dens = distribution.spending_density(self.kept, c.density_points, c.density_cut)
        return dens.join(F.broadcast(self.lines.select(*GROUP_KEYS, "line")), GROUP_KEYS)

    @cached_property
    def approx_spending_density(self) -> DataFrame:
        c = self.config
        dens = distribution.approx_spending_density(self.kept, c.density_points, c.density_cut)
        return dens.join(F.broadcast(self.lines.select(*GROUP_KEYS, "line")), GROUP_KEYS)

    # Approximate statistics ---------------------------------------------

    @cached_property
    def approx_bounds(self) -> DataFrame:
        c = self.config
        return poverty.outlier_bounds(self.households, c.mad_scale, c.mad_cutoff,
                                      approximate=True)

    @cached_property
    def approx_lines(self) -> DataFrame:
        return poverty.poverty_lines(self.kept, self.config.poverty_quantile, approximate=True)

    @cached_property
    def approx_ecdf(self) -> DataFrame:
        probs = [p / 100.0 for p in range(101)]
        names = [f"p{p}" for p in range(101)]
        kept = self.kept_refined
        out = []
        for series in ("real", "nominal"):
            q = approx_quantiles(kept, GROUP_KEYS, series, probs, names)
            ext = kept.groupBy(*GROUP_KEYS).agg(F.min(series).alias("_min"),
                                                F.max(series).alias("_max"))
            q = q.join(ext, GROUP_KEYS)
            pairs = F.array(*[F.struct(
                F.lit(p).alias("percent"),
                (F.col("_min") if p == 0 else F.col("_max") if p == 100 else F.col(n))
                .alias("value")) for p, n in zip(range(101), names)])
            out.append(q.select(*GROUP_KEYS, F.lit(series).alias("series"), F.inline(pairs)))
        return out[0].unionByName(out[1])
