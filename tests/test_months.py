"""Changes between months, busiest moments and wrong dates, on rows with known answers."""

from __future__ import annotations

import datetime as dt

from dialstat.functions import fold_location
from dialstat.operators import months, ownership, traffic
from dialstat.operators.calls import drop_calls_seen_in_earlier_files

SCHEMA = (
    "from_phone_number string, to_phone_number string, start_time timestamp_ntz, call_duration bigint, "
    "imei string, location string, source_file string"
)


def call(caller, start, imei="1", cell="A", seconds=60, file="call_histories_20240501.csv"):
    return (caller, "x", start, seconds, imei, cell, file)


def result(df):
    return {tuple(r) for r in df.collect()}


def test_profile_changes_compare_consecutive_months_only(spark):
    t = dt.datetime
    rows = [
        call("a", t(2024, 3, 1), "1", "A"), call("a", t(2024, 3, 2), "1", "B"), call("a", t(2024, 4, 1), None, "B"), call("a", t(2024, 4, 2), None, "A"),
        call("b", t(2024, 3, 1)), call("b", t(2024, 5, 1)),
        call("c", t(2023, 12, 31), None, "A"), call("c", t(2024, 1, 1), None, "B"),
        call(None, t(2024, 3, 1)), call(None, t(2024, 4, 1)), call("d", None),
    ]
    got = months.monthly_profile_changes(spark.createDataFrame(rows, SCHEMA)).collect()
    short = {(r.month, r.from_phone_number, r.previous_calls, r.calls, r.handset_changed, r.locations_changed) for r in got}
    assert short == {(dt.date(2024, 4, 1), "a", 2, 2, True, False), (dt.date(2024, 1, 1), "c", 1, 1, False, True)}


def test_number_changes_need_one_stop_and_one_start_on_a_handset(spark):
    march, april = dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 5)
    rows = [
        call("01", march, "h1"), call("02", april, "h1"),
        call("03", march, "h2"), call("04", march, "h2"), call("05", april, "h2"),  # two stopped
        call("06", march, "h3"), call("+846", april, "h3"),  # one number in two spellings
        call("07", march, None), call("08", april, None),
    ]
    assert result(months.number_change_candidates(spark.createDataFrame(rows, SCHEMA))) == {("01", "02", dt.date(2024, 4, 1), "h1")}


def test_busiest_moment_of_a_cell(spark):
    t = dt.datetime
    rows = [
        call("a", t(2024, 3, 1, 10, 0, 0), cell="A", seconds=60), call("b", t(2024, 3, 1, 10, 1, 0), cell="A", seconds=60),  # no overlap
        call("a", t(2024, 3, 1, 23, 59, 0), cell="B", seconds=2**63 - 1), call("b", t(2024, 3, 2, 0, 0, 5), cell="B", seconds=10),
        call("c", t(2024, 3, 3, 0, 0, 5), cell="B", seconds=10), call("c", t(2024, 3, 3, 0, 0, 5), cell="B", seconds=0),
        call("c", None, cell="C"), call("c", t(2024, 3, 3), cell=None),
    ]
    assert result(traffic.peak_simultaneous_calls(spark.createDataFrame(rows, SCHEMA))) == {
        ("A", 1, t(2024, 3, 1, 10, 0, 0)), ("B", 2, t(2024, 3, 2, 0, 0, 5)),
    }


def test_resent_calls_stay_in_their_first_file(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [call("a", t, file="2.csv"), call("a", t, file="1.csv"), call("a", None, None, file="3.csv"), call("a", None, None, file="2.csv")]
    got = drop_calls_seen_in_earlier_files(spark.createDataFrame(rows, SCHEMA))
    assert {(r.start_time, r.source_file) for r in got.collect()} == {(t, "1.csv"), (None, "2.csv")}


def test_month_ends_stop_at_the_day_asked_for(spark):
    history = spark.createDataFrame([("1", dt.date(2024, 1, 15), None)], "phone_number string, activation_date date, deactivation_date date")
    ends = [r.month_end for r in ownership.active_base_by_month(history, "2024-03-10").collect()]
    assert sorted(ends) == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def test_upper_casing_keeps_the_number_of_letters(spark):
    df = spark.createDataFrame([(" stra\u00dfe ",), ("STRASSE",), (None,), ("",)], "c string")
    assert [r[0] for r in df.select(fold_location("c")).collect()] == ["STRA\u00dfE", "STRASSE", None, ""]
