"""Tests for reading standard CSV files by header. The files and malformed records are synthetic."""

import csv
import random
import re

import pytest
from pyspark.sql.types import StructType

from rentframe.plans.cleaning import read_csv_folder
from tests.support import collect_sorted_rows, session_settings, values


def write_input_files(tmp_path, **contents):
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content, newline="")
    return f"{tmp_path}/in"


def read(spark, tmp_path, **contents):
    """Write and read CSV files, returning accepted rows and (file_name, reason, line) for rejected records."""
    schema = StructType.fromDDL("n int, note string, price double")
    accepted = read_csv_folder(
        spark, write_input_files(tmp_path, **contents), schema, f"{tmp_path}/bad"
    )
    rejected = spark.read.parquet(f"{tmp_path}/bad").select(
        "file_name", "reason", "line"
    )
    return collect_sorted_rows(accepted.drop("line_id")), collect_sorted_rows(rejected)


def override_split_size(spark, size):
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(size)})


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, caplog):
    accepted, rejected = read(
        spark,
        tmp_path,
        plain="n,note,price\n1,a,1.5\n\nn,note,price\n",
        turned='\N{BYTE ORDER MARK}\r\nPRICE,"Note",N\r\nNA,"b\r\nc",2\r\n2,d,x\r\n',
        other="floor,n\n9,3\n9,4,5",
        empty="",
    )
    assert accepted == [(1, "a", 1.5), (2, "b\r\nc", None), (3, None, None)]
    assert rejected == [
        ("other.csv", "bad_shape", "9,4,5"),
        ("turned.csv", "bad_number", "2,d,x"),
    ]
    assert (
        "absent columns: note, price" in caplog.text
        and "unknown columns: floor" in caplog.text
    )


def test_malformed_records_do_not_affect_valid_records_in_multiline_csv(
    spark, tmp_path
):
    expected_by_record = {
        '1,"never closed,1': None,
        "2,plain,2": (2, "plain", 2.0),
        '3,"looks like\n4,a record,4\n",3': (3, "looks like\n4,a record,4\n", 3.0),
        '5,"a surplus\nfield",5,5': None,
        '6,an "inner quote,6': (6, 'an "inner quote', 6.0),
        '7,"cut short': None,
        "8,between two cuts,8": (8, "between two cuts", 8.0),
        '9,"': None,
        '10,"open to the end': None,
        "11,last,11": (11, "last", 11.0),
    }
    accepted, rejected = read(
        spark, tmp_path, ads="\n".join(["n,note,price", *expected_by_record])
    )
    assert accepted == [row for row in expected_by_record.values() if row]
    assert {line for _, _, line in rejected} == {
        record for record, row in expected_by_record.items() if not row
    }
