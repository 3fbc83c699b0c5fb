"""Records of a state, their consumption groups, and the two baskets.

The raw basket holds every record of the state; the refined basket drops
the excluded item codes.  Both baskets are produced in one scan: each record
is tagged with the baskets it belongs to and exploded, so every later
aggregate computes both baskets in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.config import CATCH_ALL_GROUP, RAW, REFINED
from budgetscope.functions.expressions import code_prefix
from budgetscope.operators.lookups import BROADCAST_ROW_LIMIT, local_table

CLASSIFIED_COLUMNS = ("record_id", "household_id", "region", "item_code",
                      "item_name", "amount", "prefix", "group_name")


def region_records(records: DataFrame, region: int | None) -> DataFrame:
    """Records of one state; with ``region=None`` those of every non-null state.

    A null region never matches.  The predicate is pushed to the scan.
    """
    if region is None:
        return records.where(F.col("region").isNotNull())
    return records.where(F.col("region") == F.lit(region))


def prefix_table(rules: DataFrame) -> DataFrame:
    """One row per two-digit prefix covered by a rule: (prefix, group_name)."""
    return rules.select(
        F.explode(F.sequence(F.col("prefix_low").cast("bigint"),
                             F.col("prefix_high").cast("bigint"))).alias("prefix"),
        "group_name")


def prefix_lookup(rules: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The rules expanded to one row per prefix, as a small local table."""
    return local_table(prefix_table(rules), max_rows)


def code_lookup(excluded: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The distinct excluded codes, as a small local table."""
    return local_table(excluded.select(F.col("item_code").cast("bigint")).distinct(), max_rows)


def classify(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``prefix`` and ``group_name`` to each record.

    prefix = floor(item_code / 100000).  The group is that of the rule whose
    range holds the prefix, or the catch-all group for an unmatched or null
    code.  ``prefixes`` comes from ``prefix_lookup``: a local table of at most
    a hundred two-digit prefixes, so the range rules become a broadcast
    equi-join on the prefix inside the scan stage.
    """
    with_prefix = records.withColumn("prefix", code_prefix("item_code").cast("bigint"))
    joined = with_prefix.join(F.broadcast(prefixes.withColumnRenamed("group_name", "_g")),
                              "prefix", "left")
    return joined.withColumn("group_name", F.coalesce(F.col("_g"), F.lit(CATCH_ALL_GROUP))) \
        .drop("_g")


def flag_excluded(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``excluded``: whether the record's code is on the exclusion list.

    A null code is never excluded.  ``codes`` comes from ``code_lookup`` and
    is broadcast.
    """
    marked = codes.select("item_code", F.lit(True).alias("_x"))
    joined = records.join(F.broadcast(marked), "item_code", "left")
    return joined.withColumn("excluded", F.coalesce(F.col("_x"), F.lit(False))).drop("_x")


def refine(classified: DataFrame, codes: DataFrame) -> DataFrame:
    """The refined basket: classified records whose code is not excluded."""
    return flag_excluded(classified, codes).where(~F.col("excluded")).drop("excluded")


def tag_baskets(classified: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per record and basket it belongs to, with a ``basket`` column.

    Every record is in the raw basket; records without an excluded code are
    in the refined basket as well.
    """
    flagged = flag_excluded(classified, codes)
    baskets = F.when(F.col("excluded"), F.array(F.lit(RAW))) \
        .otherwise(F.array(F.lit(RAW), F.lit(REFINED)))
    return flagged.withColumn("basket", F.explode(baskets)).drop("excluded")
