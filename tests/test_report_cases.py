"""Reports over a few rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from dialstat.operators.traffic import unusual_daily_callers
from dialstat.plans import reports
from dialstat.sources.schemas import RAW_CALLS

# Made-up numbers and handsets. The first two handsets are of one type.
ANN, BEN, CAM, DOT, EVE = (f"090000000{i}" for i in range(1, 6))
FIRST, SECOND, OTHER = "351234560000001", "351234560000002", "359999990000001"

CALLS = [
    (ANN, BEN, "01/03/2024 09:10:00", "60", FIRST, "X"),
    (ANN, BEN, "01/03/2024 09:10:00", "60", FIRST, "X"),
    (ANN, BEN, "01/03/2024 09:50:00", "30", FIRST, "X"),
    (ANN, CAM, "02/03/2024 18:00:00", "10", SECOND, "X"),
    (BEN, CAM, "01/03/2024 09:00:00", "5", FIRST, "Y"),
    (CAM, BEN, "03/03/2024 00:00:00", "7", OTHER, "Y"),
    (None, BEN, "01/03/2024 09:30:00", "9", None, "Y"),
]
PERIODS = [
    (ANN, dt.date(2020, 1, 1), dt.date(2020, 3, 1)),
    (ANN, dt.date(2024, 3, 1), None),
    (BEN, dt.date(2021, 1, 1), None),
    (DOT, dt.date(2020, 5, 1), None),
    (EVE, dt.date(2020, 5, 1), dt.date(2023, 5, 1)),
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="dialstat-cases-")
    names = ["from_phone_number", "to_phone_number", "start_time", "call_duration", "imei", "location"]
    assert sorted(names) == sorted(RAW_CALLS.names)
    schema = ", ".join(f"{c} string" for c in [*names, "source_file"])
    spark.createDataFrame([(*c, "call_histories_20240303.csv") for c in CALLS], schema).write.parquet(f"{folder}/call_records.parquet")
    spark.createDataFrame(PERIODS, "phone_number string, activation_date date, deactivation_date date").write.parquet(f"{folder}/subscriptions.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_rankings_count_repeated_rows_once_and_break_ties_by_number(spark, tables):
    assert rows(reports.top_callers(spark, tables)) == [(1, ANN, 3), (2, BEN, 1), (3, CAM, 1)]
    assert rows(reports.top_callers(spark, tables, k=2)) == [(1, ANN, 3), (2, BEN, 1)]
    assert rows(reports.top_called_numbers(spark, tables)) == [(1, BEN, 4, 2), (2, CAM, 2, 2)]


def test_handsets(spark, tables):
    assert rows(reports.shared_handsets(spark, tables)) == [(FIRST, 2, 3, [ANN, BEN])]
    assert rows(reports.calls_by_handset_type(spark, tables)) == [("35123456", 2, 2, 4), ("35999999", 1, 1, 1)]
    assert rows(reports.handset_switch_events(spark, tables)) == [(ANN, dt.date(2024, 3, 2), dt.date(2024, 3, 1), FIRST, SECOND)]


def test_calls_by_hour(spark, tables):
    assert rows(reports.hourly_call_histogram(spark, tables)) == [(0, 1, 7.0, False), (9, 4, 26.0, True), (18, 1, 10.0, False)]


def test_callers_and_subscribers_are_matched(spark, tables):
    assert rows(reports.callers_without_subscription(spark, tables)) == [(CAM, 1)]
    assert rows(reports.silent_active_numbers(spark, tables)) == [(DOT, dt.date(2020, 5, 1))]
    found = reports.subscriber_profiles(spark, tables).select("from_phone_number", "real_activation_date", "tenure_days")
    assert {r[0]: r[1:] for r in found.collect()} == {ANN: (dt.date(2024, 3, 1), 30), BEN: (dt.date(2021, 1, 1), 1185), CAM: (None, None)}


def test_a_day_on_the_threshold_is_not_unusual(spark):
    # One day of three calls among days of one call lies sqrt(days - 1) deviations above the mean.
    calls = [(caller, dt.datetime(2024, 3, day, hour)) for caller, days in ((ANN, 11), (BEN, 10)) for day in range(1, days + 1) for hour in range(3 if day == 5 else 1)]
    found = unusual_daily_callers(spark.createDataFrame(calls, "from_phone_number string, start_time timestamp_ntz")).collect()
    assert [(r.from_phone_number, r.call_date, r.calls) for r in found] == [(ANN, dt.date(2024, 3, 5), 3)]
    assert found[0].mean_calls == pytest.approx(13 / 11) and found[0].sd_calls == pytest.approx(40**0.5 / 11)
