"""Surveys of several CSV files with headers of their own order."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from budgetscope.sources.survey_csv import read_survey_csv
from tests.rows import assert_same_rows


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_columns_bind_by_name_and_labels_stay_as_typed(spark, tmp_path):
    write(tmp_path / "a.csv", 'record_id,domicilio,uf,cod_subitem,subitem,gasto\n1,10,26,1100104,"rice, ""white"" \\ \r\nand\nlong ",12.34\n2,NA,,NA,NA,NA\n')
    write(tmp_path / "deep/b.csv", 'gasto,quadro,subitem,record_id,uf,cod_subitem,domicilio\n0.1,x," café\\",3,35,1100105,11\n')
    write(tmp_path / "only_header.csv", "record_id,domicilio,uf,cod_subitem,subitem,gasto\n")
    got = read_survey_csv(spark, str(tmp_path))
    assert got.columns == ["record_id", "household_id", "region", "item_code", "item_name", "amount"]
    assert_same_rows(got.collect(), [(1, 10, 26, 1100104, 'rice, "white" \\ \r\nand\nlong ', 12.34), (2, None, None, None, None, None),
                                     (3, 11, 35, 1100105, " café\\", 0.1)])


def test_a_missing_path_or_column_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_survey_csv(spark, str(tmp_path / "none")).collect()
    write(tmp_path / "a.csv", 'record_id,uf\n1,"domicilio,uf,cod_subitem,subitem,gasto"\n')
    with pytest.raises(Exception, match="has no column"):
        read_survey_csv(spark, str(tmp_path)).collect()


HEADER = "domicilio,uf,cod_subitem,subitem,gasto"


def test_many_tasks_read_one_file_without_record_key(spark, tmp_path):
    rows = [(i // 7, 26, 1100104 + i % 3, f'item "{i}", {"x" * (i % 50)}', i / 4) for i in range(3000)]
    quoted = lambda label: label.replace('"', '""')
    write(tmp_path / "survey.csv", "\n".join([HEADER, *(f'{h},{r},{c},"{quoted(n)}",{a}' for h, r, c, n, a in rows)]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_survey_csv(spark, str(tmp_path / "survey.csv"))
        assert got.rdd.getNumPartitions() > 5
        assert [tuple(r) for r in got.orderBy("record_id").collect()] == [(i + 1, *r) for i, r in enumerate(rows)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_keyless_files_are_numbered_in_order_whatever_their_labels_hold(spark, tmp_path):
    write(tmp_path / "1.csv", HEADER + '\n1,26,5,"one\ntwo",1\n1,26,5,"one\ntwo",1\n')
    write(tmp_path / "2.csv", "gasto,uf,subitem,domicilio,cod_subitem\n2,26,a,3,7\n")
    assert_same_rows(read_survey_csv(spark, str(tmp_path)).collect(), [(1, 1, 26, 5, "one\ntwo", 1.0), (2, 1, 26, 5, "one\ntwo", 1.0), (3, 3, 26, 7, "a", 2.0)])


def test_needed_columns_may_stand_far_behind(spark, tmp_path):
    write(tmp_path / "a.csv", ",".join([*(f"x{i}" for i in range(60)), HEADER]) + "\n" + "0," * 60 + "1,26,5,a,1\n")
    assert_same_rows(read_survey_csv(spark, str(tmp_path)).collect(), [(1, 1, 26, 5, "a", 1.0)])
