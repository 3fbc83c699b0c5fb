"""Small input tables built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetscope.config import AnalysisConfig
from budgetscope.plans.analysis import WelfareAnalysis
from budgetscope.sources import tables

RECORD_SCHEMA = ("record_id bigint, household_id bigint, region int, item_code bigint, "
                 "item_name string, amount double")

# A worked example: ten households, small enough to follow by hand.  Household 1
# repeats an item, 4 and 5 tie once refined, 7 and 8 are the high and low
# outliers, 9 buys only an excluded item, 10 lives in another state, code
# 1101002 has two labels and the only clothing item is excluded.
WORKED_EXAMPLE = [
    (1, 1, 26, 1101001, "rice", 30.0),
    (2, 1, 26, 1101001, "rice", 20.0),
    (3, 1, 26, 2101001, "rent", 44.0),
    (4, 2, 26, 1101001, "rice", 40.0),
    (5, 2, 26, 2101001, "rent", 70.0),
    (6, 2, 26, 3101002, "sofa", 100.0),
    (7, 3, 26, 1101002, "beans", 60.0),
    (8, 3, 26, 5101001, "bus", 60.0),
    (9, 4, 26, 1101001, "rice", 50.0),
    (10, 4, 26, 2101001, "rent", 100.0),
    (11, 5, 26, 2101001, "rent", 120.0),
    (12, 5, 26, 8101001, "school", 30.0),
    (13, 5, 26, 4301002, "ring", 50.0),
    (14, 6, 26, 1101002, "black beans", 80.0),
    (15, 6, 26, 9901001, "misc", 100.0),
    (16, 7, 26, 2101001, "rent", 50000.0),
    (17, 8, 26, 1101001, "rice", 1.0),
    (18, 9, 26, 3101002, "sofa", 160.0),
    (19, 10, 35, 1101001, "rice", 999.0),
]


def records(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), RECORD_SCHEMA)


def analysis(spark: SparkSession, rows, **params) -> WelfareAnalysis:
    return WelfareAnalysis(tables.clean_records(records(spark, rows)),
                           tables.read_group_rules(spark),
                           tables.read_excluded_codes(spark), tables.read_line_offsets(spark),
                           AnalysisConfig(**params))
