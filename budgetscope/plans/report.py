"""Report writers: named result tables stored as Parquet datasets.

Each run writes its tables to a new folder inside the report's.  Once all are
complete, a list of tables and their folders is added, and the newest list is
the report.  So a rerun replaces the report whole, a run that stops half way
leaves the earlier one as it was, and readers of that aren't disturbed.  An
update lists its tables together with the others of the report, whose files stay.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from budgetscope.plans.analysis import WelfareAnalysis
from budgetscope.streaming.welfare import latest_version

WELFARE_TABLES = ("group_shares", "item_detail", "compare_baskets", "poverty_line",
                  "audit_counts", "line_sensitivity", "line_band", "band_extent",
                  "spending_density", "spending_ecdf", "poor_group_composition",
                  "poor_item_composition")

REGIONAL_TABLES = ("basket_summary_by_region", "group_shares_by_region",
                   "item_shares_by_region", "compare_baskets_by_region",
                   "line_sensitivity_by_region", "line_band_by_region",
                   "poor_group_composition_by_region", "poor_item_composition_by_region",
                   "spending_density_by_region")

COMPOSITION_TABLES = ("poor_group_composition", "poor_item_composition")


def report_tables(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each table of the report at ``path``; empty before the first."""
    lists = latest_version(spark, f"{path.rstrip('/')}/tables")
    return {} if lists is None else {r["table_name"]: r["folder"] for r in lists.collect()}


def write_report(spark: SparkSession, tables: Mapping[str, DataFrame], path: str,
                 fmt: str = "parquet", update: bool = False) -> DataFrame:
    """Write every table and return (table_name, row_count) of what was written.

    The report then consists of these tables; with ``update``, also of those
    that it had under other names.  Row counts are read back from the written
    datasets.
    """
    root, run = path.rstrip("/"), uuid.uuid4().hex
    folders, counts = report_tables(spark, path) if update else {}, []
    for name, df in tables.items():
        folders[name] = f"{root}/run-{run}/{name}"
        df.write.format(fmt).save(folders[name])
        counts.append((name, spark.read.format(fmt).load(folders[name]).count()))
    spark.createDataFrame(list(folders.items()), "table_name string, folder string").coalesce(1) \
        .write.parquet(f"{root}/tables/v={time.time_ns()}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def welfare_tables(a: WelfareAnalysis) -> dict[str, DataFrame]:
    """The twelve tables of the one-state report, with their public columns."""
    return {
        "group_shares": a.group_shares.select("basket", "group_rank", "group_name", "share"),
        "item_detail": a.item_detail.select(
            "basket", "group_rank", "group_name", "item_rank", "item_code", "item_name",
            "amount", "share_pct"),
        "compare_baskets": a.compare_baskets.select("group_name", "raw_pct", "refined_pct"),
        "poverty_line": a.lines.select("basket", "line"),
        "audit_counts": a.audit_counts.select(
            "basket", "records", "records_removed", "households", "households_kept"),
        "line_sensitivity": a.line_sensitivity.select(
            "position", "offset", "label", "threshold", "real_pct", "nominal_pct", "diff_pp"),
        "line_band": a.line_band.select(
            "point", "threshold", "real_pct", "nominal_pct", "diff_pp"),
        "band_extent": a.band_extent.select(
            "low", "line", "high", "low_share", "line_share", "high_share"),
        "spending_density": a.spending_density.select("basket", "point", "x", "density", "line"),
        "spending_ecdf": a.spending_ecdf.select("series", "position", "value", "proportion"),
        **composition_tables(a),
    }


def composition_tables(a: WelfareAnalysis) -> dict[str, DataFrame]:
    """The two poor-household composition tables of the one-state report."""
    return {
        "poor_group_composition": a.poor_group_composition.select(
            "group_name", "mean_amount", "share_of_total"),
        "poor_item_composition": a.poor_item_composition.select(
            "group_name", "item_code", "item_name", "mean_amount", "share_of_group",
            "share_of_total"),
    }


def regional_tables(a: WelfareAnalysis) -> dict[str, DataFrame]:
    """The nine per-state tables (``a`` analyses every state)."""
    return {
        "basket_summary_by_region": a.basket_summary.select(
            "region", "basket", "records", "households", "kept", "median_log", "mad",
            "lower", "upper", "line", "real_poor", "nominal_poor"),
        "group_shares_by_region": a.group_shares.select(
            "region", "basket", "group_rank", "group_name", "share"),
        "item_shares_by_region": a.item_shares.select(
            "region", "basket", "group_name", "item_code", "item_name", "amount", "share_pct"),
        "compare_baskets_by_region": a.compare_baskets.select(
            "region", "group_name", "raw_pct", "refined_pct"),
        "line_sensitivity_by_region": a.line_sensitivity.select(
            "region", "position", "offset", "label", "threshold", "real_pct", "nominal_pct",
            "diff_pp"),
        "line_band_by_region": a.line_band.select(
            "region", "point", "threshold", "real_pct", "nominal_pct", "diff_pp"),
        "poor_group_composition_by_region": a.poor_group_composition.select(
            "region", "group_name", "mean_amount", "share_of_total"),
        "poor_item_composition_by_region": a.poor_item_composition.select(
            "region", "group_name", "item_code", "item_name", "mean_amount", "share_of_group",
            "share_of_total"),
        "spending_density_by_region": a.spending_density.select(
            "region", "basket", "point", "x", "density", "line"),
    }


def welfare_report(spark: SparkSession, a: WelfareAnalysis, path: str) -> DataFrame:
    """Write the one-state report to ``path``, replacing any earlier one."""
    a.keep_classified()
    try:
        return write_report(spark, welfare_tables(a), path)
    finally:
        a.release()


def regional_welfare_report(spark: SparkSession, a: WelfareAnalysis, path: str) -> DataFrame:
    """Write the per-state report to ``path``, replacing any earlier one."""
    a.keep_classified()
    try:
        return write_report(spark, regional_tables(a), path)
    finally:
        a.release()


def poor_composition_update(spark: SparkSession, a: WelfareAnalysis, path: str) -> DataFrame:
    """Add or replace the two composition tables of the report at ``path``."""
    try:
        return write_report(spark, composition_tables(a), path, update=True)
    finally:
        a.release()
