"""Which days a phone number holds an active plan, and under which owner, checked against calls.

A plan period is active on day ``x`` when it started on or before ``x`` and
ends after ``x`` or is open. Calls are never joined with every period of their
number: histories are first reduced to intervals or to one step per start
date, of which the calendar allows only so many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialstat.functions import is_working_hour
from dialstat.operators.calls import CALLER, CLEAN_COLUMNS, DURATION, START
from dialstat.operators.ownership import ownership_runs, period_transitions
from dialstat.operators.profile import WORKING_HOURS

OPEN_END = "9999-12-31"


def active_intervals(history: DataFrame) -> DataFrame:
    """The days on which each number has an active period, as intervals with gaps between them.

    Columns: ``phone_number``, ``active_from`` and ``active_to`` (exclusive).
    Periods are first reduced to the latest end per start date, so the windows
    are bounded by the calendar.
    """
    ends = F.coalesce(F.col("deactivation_date"), F.lit(OPEN_END).cast("date"))
    steps = history.where(F.col("activation_date") < ends).groupBy("phone_number", "activation_date").agg(F.max(ends).alias("_to"))
    by_start = Window.partitionBy("phone_number").orderBy("activation_date")
    reached = F.max("_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("activation_date") > reached, F.lit(True))
    numbered = steps.withColumn("_apart", apart.cast("int")).withColumn("_interval", F.sum("_apart").over(by_start))
    return (
        numbered.groupBy("phone_number", "_interval")
        .agg(F.min("activation_date").alias("active_from"), F.max("_to").alias("active_to"))
        .drop("_interval")
    )


def calls_outside_periods(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Cleaned calls by a number with history on a day it had no active period.

    Calls without a caller or a start time, and callers with no history at
    all, never appear. The result is a bag of cleaned rows.
    """
    calls = clean.where(F.col(CALLER).isNotNull() & F.col(START).isNotNull())
    known = history.select(F.col("phone_number").alias(CALLER)).distinct()
    active = active_intervals(history)
    day = F.to_date(START)
    covered = (F.col(CALLER) == active["phone_number"]) & (active["active_from"] <= day) & (day < active["active_to"])
    return calls.join(known, CALLER, "left_semi").join(active, covered, "left_anti").select(*CLEAN_COLUMNS)


def runs_by_day(days: DataFrame, history: DataFrame) -> DataFrame:
    """Which ownership run holds each day: ``days`` with ``run_number``, without those that fit no run.

    ``days`` has one row per ``(phone_number, day)`` and any further columns. If
    several runs have an active period on a day, the latest run holds it.

    Of all periods that start on one date, the last one in history order ends
    last and belongs to the latest run, so it stands for the others. What a day
    is compared with is thus one step per start date, however many rows the
    history has.
    """
    ends = F.coalesce(F.col("deactivation_date"), F.lit(OPEN_END).cast("date"))
    steps = (
        period_transitions(history)
        .where(F.col("activation_date") < ends)
        .groupBy("phone_number", F.col("activation_date").alias("_from"))
        .agg(F.max(ends).alias("_to"), F.max(F.col("starts_before") + F.col("starts")).alias("run_number"))
    )
    active = days.join(steps, "phone_number").where((F.col("_from") <= F.col("day")) & (F.col("day") < F.col("_to")))
    rest = [c for c in days.columns if c not in ("phone_number", "day")]
    latest = active.groupBy("phone_number", "day").agg(F.max("run_number").alias("run_number"), *[F.first(c).alias(c) for c in rest])
    return latest.select("phone_number", "day", F.col("run_number").cast("int").alias("run_number"), *rest)


def runs_with_calls(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Every ownership run with the calls its owner made: number, total duration, in working hours.

    A call belongs to the latest run of its number that has a period active on
    the day of the call. Calls are first added up per number and day. A total
    that doesn't fit into 64 bits is NULL, as is that of a run without durations.
    """
    per_day = (
        clean.where(F.col(CALLER).isNotNull() & F.col(START).isNotNull())
        .groupBy(F.col(CALLER).alias("phone_number"), F.to_date(START).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("number_of_call"),
            F.sum(F.col(DURATION).cast("decimal(38,0)")).alias("total_call_duration"),
            F.count_if(is_working_hour(START, *WORKING_HOURS)).alias("call_in_working_hour"),
        )
    )
    measures = ["number_of_call", "total_call_duration", "call_in_working_hour"]
    per_run = runs_by_day(per_day, history).groupBy("phone_number", "run_number").agg(*[F.sum(c).alias(c) for c in measures])
    runs = ownership_runs(history).drop("periods").join(per_run, ["phone_number", "run_number"], "left")
    return runs.withColumn("total_call_duration", F.col("total_call_duration").try_cast("long")).na.fill(0, ["number_of_call", "call_in_working_hour"])
