"""Streaming jobs over daily files the test writes, checked against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from dialstat.operators.calls import clean_call_records
from dialstat.operators.ownership import real_activation_date
from dialstat.operators.profile import call_metrics, caller_profile
from dialstat.sources.readers import read_call_files
from dialstat.streaming import activation

# Daily call files made up for the tests, dirty values included on purpose.
HEADER = "from_phone_number;to_phone_number;start_time;call_duration;imei;location"

DAYS = {
    1: [
        "0900000001;0900000002;01/03/2024 09:00:00;60;351;A",
        "0900000001;0900000002;01/03/2024 09:00:00;60s;0351;A",
        "0900000002;0900000001;01/03/2024 18:30:00;5;352;B",
        ";0900000001;01/03/2024 10:00:00;n/a;;",
    ],
    2: [
        "0900000001;0900000002;01/03/2024 09:00:00;60;351;A",
        "0900000003;0900000001;2/3/2024 8:0:0;7;353;a",
        "0900000003;0900000001;unknown;7;353;a",
    ],
    3: ["0900000001;0900000009;03/03/2024 17:59:59;1;351; A", "0900000002;0900000001;01/03/2024 11:00:00;9;352;B"],
}


def deliver(folder, day, mtime):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/call_histories_202403{day:02d}.csv"
    with open(path, "w") as f:
        f.write("\n".join([HEADER, *DAYS[day]]) + "\n")
    os.utime(path, (mtime, mtime))


def batch_clean(spark, folder):
    return clean_call_records(read_call_files(spark, folder))


def test_streamed_activation_matches_batch(spark, scratch):
    rows = [
        ("0900000001", dt.date(2020, 1, 1), dt.date(2020, 2, 1)),
        ("0900000001", dt.date(2020, 3, 1), None),
        ("0900000001", dt.date(2020, 2, 1), dt.date(2020, 3, 1)),  # arrives late and joins two runs
        ("0900000002", dt.date(2021, 1, 1), None),
        ("0900000002", dt.date(2021, 1, 1), None),
    ]
    schema = "phone_number string, activation_date date, deactivation_date date"
    inbox = f"{scratch}/inbox"
    for i, chunk in enumerate([rows[:2], rows[2:3], rows[3:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{scratch}/part{i}")
        part = [p for p in os.listdir(f"{scratch}/part{i}") if p.startswith("part-")][0]
        os.makedirs(inbox, exist_ok=True)
        shutil.copy(f"{scratch}/part{i}/{part}", f"{inbox}/history-{i}.parquet")
        os.utime(f"{inbox}/history-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        got = activation.stream_real_activation_date(spark, inbox, f"{scratch}/state", f"{scratch}/ck")
    expected = real_activation_date(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert dict(map(tuple, got.collect()))["0900000001"] == dt.date(2020, 1, 1)


def april_file(folder, day, lines, mtime):
    # Made-up calls in another layout with one more column.
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/call_histories_202404{day:02d}.csv"
    with open(path, "w") as f:
        f.write("\n".join(["to_phone_number;from_phone_number;start_time;call_type;call_duration;location;imei", *lines]) + "\n")
    os.utime(path, (mtime, mtime))


APRIL = ["0900000009;0900000001;01/04/2024 09:00:00; Voice;60;A;351", "0900000009;0900000001;01/04/2024 09:00:00; Voice;60s;A;0351"]


def files_below(folder):
    return sum(len(files) for _, _, files in os.walk(folder))
