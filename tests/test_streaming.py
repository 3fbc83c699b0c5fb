"""Streams keep every record once, in whatever order files land, and reports are replaced whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from budgetscope.operators import audits
from budgetscope.plans import jobs, report
from budgetscope.sources import tables
from budgetscope.streaming import records, totals, uploads, welfare
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def land(spark, folder: str, target: str, order) -> None:
    """Five files of records by arrival, landing one after the other in the given order."""
    raw = tables.read_table(spark, folder, "expenditure_records").withColumn(
        "part", F.ntile(5).over(Window.orderBy("received_at", "record_id")))
    for part in order:
        raw.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{target}/{order.index(part)}")


@pytest.mark.parametrize("order", [[1, 2, 3, 4, 5], [5, 4, 3, 2, 1], [3, 1, 5, 2, 4]])
def test_no_record_is_lost(spark, folder, scratch_dir, order):
    land(spark, folder, f"{scratch_dir}/in", order)
    wanted = {tuple(r) for r in tables.read_records(spark, folder).select("record_id", "amount").collect()}
    for _ in range(2):  # the second start finds nothing new
        records.ingest_records(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/table", f"{scratch_dir}/ck", files_per_trigger=1).awaitTermination()
        found = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/table").select("record_id", "amount").collect()]
        assert len(found) == len(wanted) and set(found) == wanted


def test_running_totals_equal_the_batch(spark, folder, scratch_dir):
    land(spark, folder, f"{scratch_dir}/in", [4, 2, 5, 1, 3])
    clean = tables.read_records(spark, folder)
    for name, build in (("households", totals.household_totals), ("days", totals.daily_region_spend)):
        stream = records.unique_records(records.read_record_stream(spark, f"{scratch_dir}/in/*", 1))
        found = totals.run_running_total(spark, stream, build, f"{scratch_dir}/{name}", f"{scratch_dir}/ck-{name}")
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in build(clean).collect()}


def test_a_batch_stores_only_the_totals_it_changes(spark, scratch_dir):
    batches = [[(1, 10, 26, 5.0), (2, 11, 26, 1.0)], [(3, 10, 26, 2.5), (1, 10, 26, 5.0)], [(4, 12, None, 7.0)]]
    for i, rows in enumerate(batches):
        new = spark.createDataFrame(rows, "record_id long, household_id long, region int, amount double")
        new.select("*", *(F.lit(None).cast(tables.RECORD_TYPES[c]).alias(c) for c in tables.RECORD_COLUMNS if c not in new.columns)) \
            .coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
        stream = records.unique_records(records.read_record_stream(spark, f"{scratch_dir}/in/*", 1))
        found = totals.run_running_total(spark, stream, totals.household_totals, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert {tuple(r) for r in found.select("household_id", "region", "records", "nominal").collect()} == {
        (10, 26, 2, 7.5), (11, 26, 1, 1.0), (12, None, 1, 7.0)}
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 4


def test_merged_welfare_and_summary_equal_the_batch(spark, folder, scratch_dir):
    land(spark, folder, f"{scratch_dir}/in", [2, 1, 3, 5, 4])
    query, merger = welfare.run_welfare_merge(
        spark, f"{scratch_dir}/in/*", f"{scratch_dir}/store", f"{scratch_dir}/ck",
        tables.read_group_rules(spark, folder), tables.read_excluded_codes(spark, folder), summary=True)
    query.awaitTermination()
    rows = lambda df, columns: sorted(map(tuple, df.select(*columns).collect()))
    assert rows(merger.welfare(), welfare.WELFARE_COLUMNS) == rows(jobs.household_welfare(spark, folder), welfare.WELFARE_COLUMNS)
    for found, wanted in zip(rows(merger.summary_table(), welfare.SUMMARY_COLUMNS), rows(jobs.basket_summary(spark, folder), welfare.SUMMARY_COLUMNS), strict=True):
        assert found[0] == wanted[0] and found[1:] == pytest.approx(wanted[1:])


def test_merging_stores_sums_not_records(spark, scratch_dir):
    for i in range(2):
        new = spark.range(50 * i, 50 * i + 50).selectExpr("id as record_id", "id % 2 as household_id", "26 as region", "1101001L as item_code", "1.5D as amount")
        new.select("*", *(F.lit(None).cast(tables.RECORD_TYPES[c]).alias(c) for c in tables.RECORD_COLUMNS if c not in new.columns)) \
            .coalesce(1).write.parquet(f"{scratch_dir}/in/{i}")
    query, merger = welfare.run_welfare_merge(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/store", f"{scratch_dir}/ck",
                                              tables.read_group_rules(spark), tables.read_excluded_codes(spark))
    query.awaitTermination()
    assert sorted(map(tuple, merger.welfare().select("basket", "household_id", "nominal").collect())) == [
        (basket, household, 75.0) for basket in ("raw", "refined") for household in (0, 1)]
    stored = spark.read.option("recursiveFileLookup", True).schema("household_id long").parquet(f"{scratch_dir}/store")
    assert stored.count() == 16  # two batches of sums and two versions, each of two households in two baskets


def test_waiting_upload_files_share_a_batch(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for i in range(5):
        with open(f"{scratch_dir}/in/{i}.csv", "w") as f:
            f.write(f"uf,domicilio,cod_subitem,subitem,gasto\n26,{i},1101001,rice,{i}.5\n")
    for _ in range(2):  # the second start finds nothing new
        uploads.ingest_upload_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
        found = uploads.read_ingested(spark, f"{scratch_dir}/out").select("file_name", "line_no", "household_id", "amount").collect()
        assert sorted(map(tuple, found)) == [(f"{i}.csv", 2, i, i + 0.5) for i in range(5)]
        assert [d for d in os.listdir(f"{scratch_dir}/out/records") if d.startswith("batch_id=")] == ["batch_id=0"]


def test_only_a_missing_table_counts_as_none(spark, scratch_dir):
    assert welfare.latest_version(spark, f"{scratch_dir}/none") is None
    os.makedirs(f"{scratch_dir}/bad/v=1")
    with open(f"{scratch_dir}/bad/v=1/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        welfare.latest_version(spark, f"{scratch_dir}/bad")


def test_dates_are_utc_in_any_session(spark, folder):
    clean = tables.read_records(spark, folder)
    wanted = {tuple(r) for r in audits.late_record_audit(clean).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Recife")
    try:
        assert {tuple(r) for r in audits.late_record_audit(clean).collect()} == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_are_replaced_whole(spark, scratch_dir):
    path, table = f"{scratch_dir}/report", lambda n: spark.range(n)
    report.write_report(spark, {"old": table(1), "both": table(2)}, path)
    with pytest.raises(Exception):
        report.write_report(spark, {"both": table(9), "broken": table(1).select(F.raise_error(F.lit("stop")))}, path)
    assert set(report.report_tables(spark, path)) == {"old", "both"}
    assert spark.read.parquet(report.report_tables(spark, path)["both"]).count() == 2
    report.write_report(spark, {"both": table(3), "new": table(4)}, path)
    before = report.report_tables(spark, path)
    assert set(before) == {"both", "new"}
    report.write_report(spark, {"new": table(5)}, path, update=True)
    after = report.report_tables(spark, path)
    assert after["both"] == before["both"] and spark.read.parquet(after["new"]).count() == 5


def test_gap_indices_and_status_changes(spark, folder):
    kept = jobs.kept_households(spark, folder).toPandas()
    lines = jobs.poverty_line(spark, folder).toPandas().set_index("basket")["line"]
    found = jobs.poverty_gap_indices(spark, folder).toPandas().set_index("basket")
    for basket, rows in kept.groupby("basket"):
        line, short = lines[basket], lines[basket] - rows["real"]
        gap = (short / line).where(rows["real"] <= line, 0)
        assert found.loc[basket, "gap_index"] == pytest.approx(gap.mean())
        assert found.loc[basket, "severity_index"] == pytest.approx((gap ** 2).mean())
        assert found.loc[basket, "mean_shortfall"] == pytest.approx(short[rows["real"] <= line].mean())
    changes = jobs.poverty_status_changes(spark, folder).toPandas()
    households = jobs.household_welfare(spark, folder).toPandas()
    assert changes["households"].sum() == (households["basket"] == "raw").sum()
    assert changes[changes["raw_status"] == "poor"]["households"].sum() == found.loc["raw", "poor"]


def test_state_with_only_excluded_codes_has_both_baskets(spark):
    from budgetscope.config import AnalysisConfig
    from budgetscope.plans.analysis import WelfareAnalysis
    code = tables.read_excluded_codes(spark).first()[0]
    rows = spark.createDataFrame([(i, i, 26, code, "x", 5.0) for i in range(4)], "record_id long, household_id long, region int, item_code long, item_name string, amount double")
    found = WelfareAnalysis(rows, tables.read_group_rules(spark), tables.read_excluded_codes(spark), tables.read_line_offsets(spark), AnalysisConfig(region=26)).audit_counts
    assert {r["basket"]: (r["records"], r["records_removed"]) for r in found.collect()} == {"raw": (4, 0), "refined": (0, 4)}
