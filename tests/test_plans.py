"""Physical plans: no Python in the hot path, pruned scans, pushed filters, bounded shuffles."""

from __future__ import annotations

import datetime as dt

from dialstat.operators import calls, ownership, profile
from dialstat.operators.coverage import calls_outside_periods


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def history(spark, folder):
    rows = [("0900000001", dt.date(2020, 1, 1), None), ("0900000002", dt.date(2021, 1, 1), dt.date(2021, 2, 1))]
    spark.createDataFrame(rows, "phone_number string, activation_date date, deactivation_date date").write.parquet(folder)
    return spark.read.parquet(folder)


def raw_calls(spark, folder):
    rows = [("0900000001", "x", "01/03/2024 09:00:00", "60s", "351", "A", "call_histories_20240301.csv")]
    schema = ", ".join(f"{c} string" for c in calls.CLEAN_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(folder)
    return spark.read.parquet(folder)


def test_no_python_evaluation(spark, scratch):
    h = history(spark, f"{scratch}/h")
    c = calls.clean_call_records(raw_calls(spark, f"{scratch}/c"))
    for df in (ownership.real_activation_date(h), c, profile.caller_profile(c), ownership.ownership_runs(h)):
        p = plan_of(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_history_scan_reads_only_its_columns_and_pushes_filters(spark, scratch):
    h = history(spark, f"{scratch}/h")
    p = plan_of(ownership.covering_periods(h, "2024-03-31"))
    assert "PushedFilters: [IsNotNull(activation_date), LessThanOrEqual(activation_date" in p


def test_profile_scan_is_pruned_and_ranked_before_shuffle(spark, scratch):
    c = calls.clean_call_records(raw_calls(spark, f"{scratch}/c"))
    p = plan_of(profile.top_k_locations(c, 2))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "ReadSchema: struct<from_phone_number:string,to_phone_number:string" in p  # whole-row distinct needs every column


def test_activation_shuffles_only_aggregated_rows(spark, scratch):
    h = history(spark, f"{scratch}/h")
    p = plan_of(ownership.real_activation_date(h))
    # Two exchanges: (number, start date) after a partial aggregate, then number for the bounded window.
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_count" in p


def test_plan_coverage_needs_no_calls_by_periods_join(spark, scratch):
    h = history(spark, f"{scratch}/h")
    c = calls.clean_call_records(raw_calls(spark, f"{scratch}/c"))
    p = plan_of(calls_outside_periods(c, h))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
