"""The work of one task stays small, however large the tables are."""

from __future__ import annotations

from budgetscope.session import PARTITION_BYTES, SHUFFLE_PARTS, bound_partitions
from tests.builders import WORKED_EXAMPLE, analysis

FILES = "spark.sql.files.maxPartitionBytes"
SHUFFLES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_an_analysis_bounds_partitions_and_keeps_lower_limits(spark):
    session = spark.newSession()
    session.conf.set(FILES, "128MB")
    session.conf.set(SHUFFLES, "1m")
    analysis(session, WORKED_EXAMPLE)
    assert session.conf.get(FILES) == f"{PARTITION_BYTES}b"
    assert session.conf.get(SHUFFLES) in ("1m", "1048576b")
    assert int(session.conf.get(PARTS)) == SHUFFLE_PARTS
    session.conf.set(PARTS, 5000)
    bound_partitions(session)
    assert int(session.conf.get(PARTS)) == 5000


def test_a_small_cached_table_has_few_parts(spark):
    session = spark.newSession()
    welfare = analysis(session, WORKED_EXAMPLE)
    try:
        assert welfare.households.count() > 0
        assert welfare.households.rdd.getNumPartitions() < 10
    finally:
        welfare.release()
