"""Calls tied to ownership runs, and totals too large for 64 bits, on cases made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dialstat.operators import coverage, profile, traffic

D = dt.date
HISTORY = "phone_number string, activation_date date, deactivation_date date"
CALLS = "from_phone_number string, to_phone_number string, start_time timestamp_ntz, call_duration long, imei string, location string, source_file string"


def call(number, day, hour=9, duration=1):
    start = None if day is None else dt.datetime(day.year, day.month, day.day, hour)
    return (number, "9", start, duration, "1", "A", "call_histories_20240301.csv")


def test_each_call_goes_to_the_latest_run_active_on_its_day(spark):
    rows = [
        ("1", D(2024, 1, 1), None),  # run 1, still open ...
        ("1", D(2024, 2, 1), D(2024, 2, 10)),  # ... while run 2 comes and goes
        ("2", D(2024, 1, 1), D(2024, 1, 5)),
        ("2", D(2024, 1, 5), D(2024, 1, 9)),  # continues run 1
        ("2", D(2024, 1, 5), D(2024, 1, 9)),  # its twin starts run 2
        ("3", None, D(2024, 1, 9)),
    ]
    calls = [call("1", D(2024, 2, 5)), call("1", D(2024, 2, 10), 18, None), call("1", D(2023, 1, 1)), call("2", D(2024, 1, 8), 8, 5)]
    calls += [call("2", D(2024, 1, 2)), call("2", D(2024, 1, 9)), call("3", D(2024, 1, 1)), call(None, D(2024, 1, 1)), call("1", None)]
    got = coverage.runs_with_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(rows, HISTORY))
    assert got.columns[:5] == ["phone_number", "run_number", "run_start", "run_end", "is_latest"]
    figures = {(r.phone_number, r.run_number): tuple(r)[5:] for r in got.collect()}
    assert figures == {("1", 1): (1, None, 0), ("1", 2): (1, 1, 1), ("2", 1): (1, 1, 1), ("2", 2): (1, 5, 1), ("3", 1): (0, None, 0)}


def test_runs_by_day_equal_brute_force(spark):
    draw = random.Random(4)

    def day():
        return D(2024, 1, 1) + dt.timedelta(draw.randint(0, 25))

    rows = [(str(draw.randint(1, 12)), draw.choice([None, *[day()] * 9]), draw.choice([None, *[day()] * 4])) for _ in range(150)]
    rows += rows[:40]
    days = [(str(n), D(2024, 1, 1) + dt.timedelta(k), n * k) for n in range(1, 14) for k in range(30)]
    expected = {}
    for number in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == number), key=lambda r: (r[1] is not None, r[1] or D.min, r[2] is None, r[2] or D.min))
        run, before = 0, None
        for _, start, end in own:
            run += start is None or start != before
            before = end
            for n, at, _ in days:
                if n == number and start is not None and start <= at and (end is None or at < end):
                    expected[n, at] = run
    found = coverage.runs_by_day(spark.createDataFrame(days, "phone_number string, day date, extra int"), spark.createDataFrame(rows, HISTORY)).collect()
    assert {(r.phone_number, r.day): r.run_number for r in found} == expected
    assert all(r.extra == int(r.phone_number) * (r.day - D(2024, 1, 1)).days for r in found)
    intervals = coverage.active_intervals(spark.createDataFrame(rows, HISTORY)).collect()
    assert {(n, at) for n, at, _ in days for r in intervals if r.phone_number == n and r.active_from <= at < r.active_to} == expected.keys()
    assert len({(r.phone_number, r.active_to) for r in intervals}) == len(intervals)


@pytest.fixture()
def endless_calls(spark):
    return spark.createDataFrame([call("1", D(2024, 3, 1), 9, 9 * 10**18), call("1", D(2024, 3, 1), 10, 9 * 10**18), call("2", D(2024, 3, 1), 9, 3)], CALLS)


def test_totals_that_do_not_fit_are_null(spark, endless_calls):
    history = spark.createDataFrame([("1", D(2024, 1, 1), None), ("2", D(2024, 1, 1), None)], HISTORY)
    for table in (profile.caller_profile(endless_calls), profile.call_metrics(endless_calls), coverage.runs_with_calls(endless_calls, history)):
        assert sorted((r.number_of_call, r.total_call_duration) for r in table.collect()) == [(1, 3), (2, None)]
    assert [r.total_duration for r in traffic.daily_location_traffic(endless_calls).collect()] == [None]
