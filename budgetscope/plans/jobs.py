"""Query jobs: each takes a session and the folder holding the survey tables.

A job reads the tables, runs its part of the analysis and returns a
DataFrame with the documented columns.  One-state jobs analyse the default
state (26); the ``*_by_region`` jobs analyse every state on its own in a
single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetscope.config import DEFAULT_REGION, REFINED, AnalysisConfig
from budgetscope.functions.formatting import format_amount, format_fixed, format_percent
from budgetscope.operators import audits, basket, labels, population, profiles, proxy, repairs
from budgetscope.plans import comparisons
from budgetscope.plans.analysis import WelfareAnalysis
from budgetscope.session import fresh_shared_path
from budgetscope.sources import tables


def analysis(spark: SparkSession, data_dir: str, region: int | None = DEFAULT_REGION,
             **params) -> WelfareAnalysis:
    """The welfare analysis over the tables in ``data_dir``."""
    return WelfareAnalysis(
        tables.read_records(spark, data_dir),
        tables.read_group_rules(spark, data_dir),
        tables.read_excluded_codes(spark, data_dir),
        tables.read_line_offsets(spark, data_dir),
        AnalysisConfig(region=region, **params))


def _one(df: DataFrame, *cols: str) -> DataFrame:
    """Columns of a one-state table (the region column dropped)."""
    return df.select(*cols)


# Records and baskets --------------------------------------------------------

def load_expenditure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean records table to a new folder and reads it back, so a rerun
    after a stop starts afresh and leaves the same rows."""
    path = fresh_shared_path(spark, "records")
    tables.read_records(spark, data_dir).select(*tables.RECORD_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def region_records(spark: SparkSession, data_dir: str, region: int = DEFAULT_REGION) -> DataFrame:
    return analysis(spark, data_dir, region).region_records


def classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).classified


def refined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).refined


def household_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).matrix


def household_welfare(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).welfare


# Trimming and poverty line --------------------------------------------------

BOUNDS = ("basket", "households", "median_log", "mad", "sigma", "lower", "upper")
WELFARE = ("basket", "household_id", "region", "nominal", "real", "log_real")


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).bounds, *BOUNDS)


def kept_households(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).kept, *WELFARE)


def trimmed_households(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).trimmed, *WELFARE, "side")


def poverty_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).lines, "basket", "line")


def poverty_line_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).lines.select("region", "basket", "line")


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).audit_counts,
                "basket", "records", "records_removed", "households", "households_kept")


def headcount_at_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).headcount_at_line, "basket", "line", "households",
                "real_poor", "nominal_poor", "real_pct", "nominal_pct")


SUMMARY = ("basket", "records", "households", "kept", "median_log", "mad", "lower", "upper",
           "line", "real_poor", "nominal_poor")


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).basket_summary, *SUMMARY)


def basket_summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).basket_summary.select("region", *SUMMARY)


def poverty_line_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).percentiles,
                "basket", "percentile", "value", "real_share")


def poverty_line_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 200,
                           seed: int = 1, confidence: float = 0.95) -> DataFrame:
    """Bootstrap confidence intervals of the line and headcount rates, per basket.

    One row per basket and statistic (line, real_pct, nominal_pct) with the
    full-sample estimate, the replicate mean, the standard error and the
    percentile interval over ``replicates`` Poisson resamples of households.
    """
    summary = analysis(spark, data_dir).line_bootstrap(replicates, seed, confidence)
    return _one(summary, "basket", "statistic", "estimate", "replicate_mean", "std_error",
                "ci_low", "ci_high", "replicates")


def poverty_line_bootstrap_by_region(spark: SparkSession, data_dir: str,
                                     replicates: int = 200, seed: int = 1,
                                     confidence: float = 0.95) -> DataFrame:
    """Bootstrap intervals of every state's line and headcount rates, each
    state resampling its own kept households, in one job."""
    return analysis(spark, data_dir, None).line_bootstrap(replicates, seed, confidence)


# Sensitivity ---------------------------------------------------------------

SENSITIVITY = ("position", "offset", "label", "threshold", "real_pct", "nominal_pct", "diff_pp")
BAND = ("point", "threshold", "real_pct", "nominal_pct", "diff_pp")


def line_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).line_sensitivity, *SENSITIVITY)


def line_sensitivity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).line_sensitivity.select("region", *SENSITIVITY)


def line_sensitivity_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    s = analysis(spark, data_dir).line_sensitivity
    return s.select("position", "label",
                    format_fixed(F.col("threshold"), 2).alias("threshold_text"),
                    format_fixed(F.col("real_pct"), 1).alias("real_text"),
                    format_fixed(F.col("nominal_pct"), 1).alias("nominal_text"),
                    format_fixed(F.col("diff_pp"), 1).alias("diff_text"))


def line_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).line_band, *BAND)


def line_band_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).line_band.select("region", *BAND)


def line_band_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    b = analysis(spark, data_dir).line_band
    diff = (F.col("real_share") - F.col("nominal_share")) * F.lit(100.0)
    return b.select("point",
                    format_amount(F.col("threshold"), 2, "R$").alias("value_text"),
                    format_fixed(F.col("real_pct"), 2).alias("real_text"),
                    format_fixed(F.col("nominal_pct"), 2).alias("nominal_text"),
                    format_fixed(diff, 2).alias("diff_text"))


def band_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).band_extent,
                "low", "line", "high", "low_share", "line_share", "high_share")


# Shares --------------------------------------------------------------------

def group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).group_shares,
                "basket", "group_rank", "group_name", "share")


def group_shares_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).group_shares.select(
        "region", "basket", "group_rank", "group_name", "share")


def group_shares_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    g = analysis(spark, data_dir).group_shares
    return g.select("basket", "group_rank", "group_name",
                    format_percent(F.lit(100.0) * F.col("share")).alias("share_text"))


ITEMS = ("basket", "group_name", "item_code", "item_name", "amount")


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).item_totals, *ITEMS)


def item_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).item_shares, *ITEMS, "share_pct")


def item_shares_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).item_shares.select("region", *ITEMS, "share_pct")


def item_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).item_detail,
                "basket", "group_rank", "group_name", "item_rank", "item_code", "item_name",
                "amount", "share_pct")


def compare_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).compare_baskets, "group_name", "raw_pct", "refined_pct")


def compare_baskets_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).compare_baskets.select(
        "region", "group_name", "raw_pct", "refined_pct")


# Poor households -------------------------------------------------------------

def poor_households(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).poor, "household_id", "region", "nominal", "real")


def poor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).poor_records, "record_id", "household_id", "region",
                "item_code", "item_name", "amount", "group_name")


def poor_group_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).poor_group_composition,
                "group_name", "mean_amount", "share_of_total")


def poor_group_composition_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).poor_group_composition.select(
        "region", "group_name", "mean_amount", "share_of_total")


def poor_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).poor_item_means, "item_code", "records", "mean_amount")


COMPOSITION = ("group_name", "item_code", "item_name", "mean_amount", "share_of_group",
               "share_of_total")


def poor_item_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).poor_item_composition, *COMPOSITION)


def poor_item_composition_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).poor_item_composition.select("region", *COMPOSITION)


def item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).item_catalogue, "group_name", "item_code", "records")


def item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).item_catalogue, "item_code", "item_name")


# Groups learnt from labels -----------------------------------------------------

def item_group_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record whose code gives no group (null, not seven digits, or a
    prefix no rule covers), with a group predicted from its label."""
    prefixes = basket.prefix_lookup(tables.read_group_rules(spark, data_dir))
    records = tables.read_records(spark, data_dir).select(
        "record_id", "household_id", "region", "item_code", "item_name", "amount")
    return labels.assign_groups_from_labels(records, prefixes)


def item_group_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the label classifier on records with a rule group."""
    prefixes = basket.prefix_lookup(tables.read_group_rules(spark, data_dir))
    records = tables.read_records(spark, data_dir).select(
        "record_id", "item_code", "item_name")
    return labels.held_out_accuracy(records, prefixes)


# Poverty from budget shares ---------------------------------------------------

def poverty_proxy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept household's predicted probability of being poor from its
    group budget shares, with its fold (train or held-out test)."""
    scored, _ = analysis(spark, data_dir).proxy_fit
    return _one(scored, "household_id", "fold", "poor", "probability", "predicted")


def poverty_proxy_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and AUC of the share-based poverty model
    on its training fold and on the held-out fold."""
    return analysis(spark, data_dir).proxy_quality


def poverty_proxy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted coefficient of each group share and the intercept."""
    _, weights = analysis(spark, data_dir).proxy_fit
    return weights


# Distributions ---------------------------------------------------------------

def spending_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).spending_ecdf, "series", "position", "value",
                "proportion")


DENSITY = ("basket", "point", "x", "density", "line")


def spending_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).spending_density, *DENSITY)


def spending_density_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).spending_density.select("region", *DENSITY)


def spending_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).spending_gini, "basket", "households", "mean_real",
                "gini")


def spending_decile_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).decile_shares, "basket", "decile", "households",
                "real_total", "share")


# Approximate statistics ---------------------------------------------------------

def approx_poverty_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).approx_lines, "basket", "households", "line")


def approx_poverty_line_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir, None).approx_lines.select(
        "region", "basket", "households", "line")


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).approx_bounds, *BOUNDS)


def approx_spending_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).approx_ecdf, "series", "percent", "value")


def approx_spending_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one(analysis(spark, data_dir).approx_spending_density, *DENSITY)


def approx_household_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_household_count_by_region(tables.read_records(spark, data_dir))


# Audits -----------------------------------------------------------------------

def record_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_table(spark, data_dir, "expenditure_records")
    return audits.record_quality_audit(raw, tables.read_records(spark, data_dir),
                                       tables.read_group_rules(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_record_audit(tables.read_records(spark, data_dir))


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return audits.exclusion_impact(a.classified, a.codes, a.prefixes)


def item_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.item_label_conflicts(tables.read_records(spark, data_dir))


def poverty_gap_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).gap_indices.select(
        "basket", "line", "households", "poor", "headcount", "gap_index", "severity_index", "mean_shortfall")


def poverty_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).status_changes.select(
        "raw_status", "refined_status", "households", "mean_raw_real", "mean_refined_real")


# States and whole populations ----------------------------------------------------

def engel_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the budget share of each group changes with household welfare."""
    a = analysis(spark, data_dir)
    return _one(population.engel_curves(a.kept, a.basket_groups),
                "basket", "group_name", "households", "mean_share", "slope", "intercept", "elasticity")


def inequality_between_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inequality of real spending within each state and between states."""
    return population.inequality_between_regions(analysis(spark, data_dir, None).kept)


def population_poverty_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty of every state's whole population, by survey weights."""
    a = analysis(spark, data_dir, None)
    weights = tables.read_table(spark, data_dir, "household_weights")
    return population.population_poverty(population.attach_weights(a.kept, weights), a.lines)


def population_group_shares_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget shares of every state's whole population, by survey weights."""
    a = analysis(spark, data_dir, None)
    weights = tables.read_table(spark, data_dir, "household_weights")
    return population.population_group_shares(population.attach_weights(a.kept, weights), a.basket_groups)


def exclusion_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each excluded item would move the line if it returned to the basket."""
    return analysis(spark, data_dir).exclusion_sensitivity


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean label for each item code."""
    return labels.item_dictionary(tables.read_records(spark, data_dir))


def item_group_from_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often reviewers agree with the groups learnt from labels."""
    return labels.reviewed_agreement(item_group_from_label(spark, data_dir), tables.read_table(spark, data_dir, "reviewed_groups"))


def integrated_survey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's headline statistics over delivered and uploaded records together.

    The joint records table names each record's source.  It and the quarantined
    upload lines replace those of the run before as one.
    """
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    from budgetscope.sources import uploads
    columns = ["record_id", "household_id", "region", "item_code", "item_name", "amount"]
    lines = uploads.read_upload_lines(spark, tables.table_path(data_dir, "survey_upload_lines"))
    accepted, quarantine, _ = uploads.parse_upload_lines(lines)
    joint = tables.read_records(spark, data_dir).select(F.lit("delivery").alias("source"), *columns).unionByName(
        accepted.select(F.lit("upload").alias("source"), F.lit(None).cast("bigint").alias("record_id"), *columns[1:]))
    path = shared_path(spark, "ingest", "integrated_survey")
    report.write_report(spark, {"records": joint, "quarantine": quarantine}, path)
    records = spark.read.parquet(report.report_tables(spark, path)["records"])
    over = lambda rows: WelfareAnalysis(rows, tables.read_group_rules(spark, data_dir), tables.read_excluded_codes(spark, data_dir),
                                        config=AnalysisConfig(region=None))
    uploaded = over(records.where("source = 'upload'")).record_counts.withColumnRenamed("records", "uploaded")
    return over(records).basket_summary.join(uploaded, ["region", "basket"], "left").select(
        "region", "basket", F.coalesce("uploaded", F.lit(0)).alias("uploaded_records"), "records", "households", "kept", "line", "real_poor")


def poverty_at_national_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the country's poor live: every state's population measured against one line."""
    weights = tables.read_table(spark, data_dir, "household_weights")
    return comparisons.poverty_at_national_line(analysis(spark, data_dir, None), weights).select(
        "region", "basket", "line", "households", "poor", "population", "poor_population", "headcount_pct", "share_of_poor")


def poverty_line_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would have been published at each month's end, next to the final line."""
    return comparisons.poverty_line_revisions(analysis(spark, data_dir))


def inequality_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's part in the Gini coefficient of household spending."""
    return _one(comparisons.inequality_by_item(analysis(spark, data_dir)),
                "basket", "item_code", "group_name", "households", "amount", "share", "gini_part")


def consumption_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorts the country's households into typical profiles by what they spend their budget on.

    Also writes each profile's size and mean share of each group, as table
    ``profiles`` beside ``households``, replacing those of the run before.
    """
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    a = analysis(spark, data_dir, None)
    path = shared_path(spark, "reports", "consumption_profiles")
    try:
        refined = F.col("basket") == REFINED
        groups = proxy.group_list(a.basket_groups.where(refined))
        # Each step of the search reads all shares, so they are kept in a few parts of some MB.
        shares = profiles.budget_shares(a.kept.where(refined), groups)
        households = a.keep(shares.coalesce(1 + shares.count() // profiles.PART_ROWS))
        profiled = profiles.consumption_profiles(households, len(groups))
        report.write_report(spark, {"households": profiled.select("household_id", "region", "profile"),
                                    "profiles": profiles.profile_means(profiled, groups)}, path)
    finally:
        a.release()
    return spark.read.parquet(report.report_tables(spark, path)["households"])


def repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the records with missing states and amounts filled in, replacing those of the run before."""
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    columns = ["record_id", "household_id", "region", "item_code", "item_name", "amount"]
    repaired = repairs.repair_amounts(repairs.repair_regions(tables.read_records(spark, data_dir).select(*columns)))
    path = shared_path(spark, "ingest", "repaired_records")
    report.write_report(spark, {"records": repaired.select(*columns, "region_repaired", "amount_repaired")}, path)
    return spark.read.parquet(report.report_tables(spark, path)["records"])


def analyse_survey_file(spark: SparkSession, survey: str, data_dir: str, region: int = DEFAULT_REGION) -> DataFrame:
    """Writes the whole report of a survey that arrives as CSV, and returns its item composition of poor households.

    ``survey`` is a file or folder, which needs no record key; ``data_dir`` holds
    the parameter tables.  The report replaces that of an earlier survey.
    """
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    from budgetscope.sources.survey_csv import read_survey_csv
    a = WelfareAnalysis(read_survey_csv(spark, survey), tables.read_group_rules(spark, data_dir), tables.read_excluded_codes(spark, data_dir),
                        tables.read_line_offsets(spark, data_dir), AnalysisConfig(region=region))
    path = shared_path(spark, "reports", "survey_report")
    report.welfare_report(spark, a, path)
    return spark.read.parquet(report.report_tables(spark, path)["poor_item_composition"])


# Reports and ingest ------------------------------------------------------------
# These jobs write to folders below the session's shared checkpoint folder
# (``spark.checkpoint.dir``) and return what they wrote.

def welfare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    return report.welfare_report(spark, analysis(spark, data_dir),
                                 shared_path(spark, "reports", "welfare_report"))


def regional_welfare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    return report.regional_welfare_report(spark, analysis(spark, data_dir, None),
                                          shared_path(spark, "reports", "regional_welfare_report"))


def poor_composition_update(spark: SparkSession, data_dir: str) -> DataFrame:
    from budgetscope.plans import report
    from budgetscope.session import shared_path
    return report.poor_composition_update(spark, analysis(spark, data_dir),
                                          shared_path(spark, "reports", "welfare_report"))


def ingest_survey_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    from budgetscope.session import shared_path
    from budgetscope.sources import uploads
    lines = uploads.read_upload_lines(spark, tables.table_path(data_dir, "survey_upload_lines"))
    return uploads.ingest_uploads(spark, lines, shared_path(spark, "ingest", "survey_uploads"))


def upload_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from budgetscope.sources import uploads
    lines = uploads.read_upload_lines(spark, tables.table_path(data_dir, "survey_upload_lines"))
    return uploads.quarantine_summary(uploads.parse_upload_lines(lines)[2])
