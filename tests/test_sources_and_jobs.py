"""Writers, save modes, daily zones and the batch jobs, on files the tests write."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import os

import pytest

from dialstat.operators.reconcile import changed_days, reconcile_bags_by_day
from dialstat.operators.calls import clean_call_records
from dialstat.sources.readers import read_call_files, read_table


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def rows_of_any(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def result(spark):
    return spark.createDataFrame(
        [("0900000001", dt.date(2020, 1, 1)), ("0900000002", None)], "phone_number string, real_activation_date date"
    )


def write_day(folder, day, lines):
    os.makedirs(folder, exist_ok=True)
    header = "from_phone_number;to_phone_number;start_time;call_duration;imei;location"
    with open(f"{folder}/call_histories_{day:%Y%m%d}.csv", "w") as f:
        f.write("\n".join([header, *lines]) + "\n")


def digest(folder):
    h = hashlib.sha256()
    for p in sorted(glob.glob(f"{folder}/**/*.parquet", recursive=True)):
        h.update(p.encode())
        h.update(open(p, "rb").read())
    return h.hexdigest()


@pytest.fixture()
def raw_folder(scratch):
    # Three made-up daily files with deliberately dirty values.
    raw = f"{scratch}/raw"
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    write_day(raw, d1, ["0900000001;0900000002;01/03/2024 09:00:00;60;351;A", "0900000001;0900000002;01/03/2024 09:00:00;60s;0351;A"])
    write_day(raw, d2, ["0900000001;0900000003;1/3/2024 23:0:0;5;351;B", "0900000002;0900000001;02/03/2024 10:00:00;7;352;A"])
    write_day(raw, d3, [";0900000003;03/03/2024 10:00:00;5;351;B", "0900000002;0900000001;03/03/2024 19:00:00;n/a;352;"])
    return raw


DAY = dt.date(2024, 3, 2)


def test_call_files_are_read_by_their_headers(spark, scratch):
    # Made-up calls in two layouts; the second has one more column.
    os.makedirs(f"{scratch}/raw files")
    with open(f"{scratch}/raw files/call_histories_20240301.csv", "w") as f:
        f.write("from_phone_number;to_phone_number;start_time;call_duration;imei;location\n1;2;01/03/2024 09:00:00;60;351;A\n")
    with open(f"{scratch}/raw files/call_histories_20240401.csv", "w") as f:
        f.write("to_phone_number;call_type;from_phone_number;location;start_time;imei;call_duration\n2; Voice;1;A;01/04/2024 09:00:00;351;60\n")
    open(f"{scratch}/raw files/call_histories_20240402.csv", "w").close()
    got = clean_call_records(read_call_files(spark, f"{scratch}/raw files"))
    assert got.columns[-2:] == ["source_file", "call_type"]
    columns = ["from_phone_number", "to_phone_number", "call_duration", "imei", "location", "call_type", "source_file"]
    assert set(rows_of_any(got.select(columns))) == {
        ("1", "2", 60, "351", "A", None, "call_histories_20240301.csv"),
        ("1", "2", 60, "351", "A", " Voice", "call_histories_20240401.csv"),
    }


def test_csv_without_a_schema_keeps_text(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("phone_number,activation_date\n0900000001,2020-01-01\n")
    table = read_table(spark, f"{scratch}/a.csv", "csv")
    assert table.dtypes == [("phone_number", "string"), ("activation_date", "string")]
    assert rows_of(table) == [("0900000001", "2020-01-01")]


def test_only_days_that_differ_are_compared(spark):
    rows = [(None, "a", None), (1, "a", None), (1, "a", None), (2, None, "b"), (3, "x", "y")]
    table = spark.createDataFrame(rows, "day int, a string, b string")
    assert changed_days(table, table.orderBy("a"), "day") == []
    # One row less, a value in another column, and a day that only one side has.
    other = spark.createDataFrame([(None, "a", None), (1, "a", None), (2, "b", None), (3, "x", "y"), (4, "z", "z")], "day int, a string, b string")
    assert set(changed_days(table, other, "day")) == {1, 2, 4}
    assert rows_of_any(reconcile_bags_by_day(table, other, "day").groupBy("day").count().orderBy("day")) == [(1, 1), (2, 2), (4, 1)]
    assert reconcile_bags_by_day(table, table, "day").count() == 0
    moved = table.where("day is not null").unionByName(spark.createDataFrame([(None, "c", None)], table.schema))
    assert changed_days(table, moved, "day") == [None] and reconcile_bags_by_day(table, moved, "day").count() == 2
