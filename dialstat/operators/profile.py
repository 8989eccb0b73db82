"""Per-caller usage profiles over cleaned calls.

A profile holds the call count, the total duration, the calls started in
working hours, the most used handset and the two most used locations. All
parts come from one aggregation per caller and value, which combines map-side
and so shrinks a call-centre number with millions of calls to a few rows per
handset and cell before anything is shuffled. Rankings use ``row_number``
filters, which Spark plans with a partial per-group limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialstat.functions import is_working_hour
from dialstat.operators.calls import CALLER, DURATION, IMEI, LOCATION, START

WORKING_HOURS = (8, 17)


def _metric_columns(hours: tuple[int, int]) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("number_of_call"),
        F.try_sum(DURATION).alias("total_call_duration"),
        F.count_if(is_working_hour(START, *hours)).alias("call_in_working_hour"),
    ]


def call_metrics(clean: DataFrame, keys: Sequence[str] = (CALLER,), hours: tuple[int, int] = WORKING_HOURS) -> DataFrame:
    """Calls, total duration and working-hour calls per key.

    NULL keys form their own group. ``total_call_duration`` is NULL when no
    call of the group has a duration; working hours are ``hours`` inclusive,
    so (8, 17) covers 08:00:00 to 17:59:59.
    """
    return clean.groupBy(*keys).agg(*_metric_columns(hours))


def value_counts(df: DataFrame, keys: Sequence[str], value: str, out: str = "calls") -> DataFrame:
    """Rows per ``(keys, value)``; NULL values count as a value of their own."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(out))


def rank_values(counts: DataFrame, keys: Sequence[str], value: str, count: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent values per key, numbered 1..k without gaps.

    Ties go to the smaller value by code point, and a NULL value ranks after
    every non-NULL value with the same count.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(count).desc(), F.col(value).asc_nulls_last())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_values(df: DataFrame, keys: Sequence[str], value: str, k: int, rank: str = "rank", count: str = "calls") -> DataFrame:
    """Count ``value`` per key and keep the ``k`` most frequent, ranked."""
    return rank_values(value_counts(df, keys, value, count), keys, value, count, k, rank)


#: Columns of :func:`profile_facts` besides the keys.
PROFILE_FACTS = "kind int, value string, n long, duration decimal(38,0), working long"


def profile_facts(clean: DataFrame, group_keys: Sequence[str] = (), hours: tuple[int, int] = WORKING_HOURS) -> DataFrame:
    """What profiles are made of: how often each non-NULL caller used each value.

    Every call is seen as three facts: one with its figures (``kind`` 0), its
    handset (1) and its cell (2). They are counted per caller, kind and value.
    Facts of separate sets of calls may be added up; durations should then be
    decimals, as a total that is too large for its type is NULL.
    """
    facts = F.array(
        F.struct(F.lit(0).alias("kind"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit(1).alias("kind"), F.col(IMEI).alias("value")),
        F.struct(F.lit(2).alias("kind"), F.col(LOCATION).alias("value")),
    )
    keys = [*group_keys, CALLER]
    exploded = clean.where(F.col(CALLER).isNotNull()).select(*keys, DURATION, is_working_hour(START, *hours).alias("_work"), F.inline(facts))
    metric = F.col("kind") == 0
    return exploded.groupBy(*keys, "kind", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_sum(F.when(metric, F.col(DURATION))).alias("duration"),
        F.count_if(metric & F.col("_work")).alias("working"),
    )


def profiles_of_facts(facts: DataFrame, group_keys: Sequence[str] = (), locations: int = 2) -> DataFrame:
    """The profile of every caller in ``facts``; see :func:`caller_profile`."""
    keys = [*group_keys, CALLER]
    kind, metric = F.col("kind"), F.col("kind") == 0
    top = rank_values(facts, [*keys, "kind"], "value", "n", max(1, locations), "_r")
    folded = top.groupBy(*keys).agg(
        F.max(F.when(metric, F.col("n"))).alias("number_of_call"),
        F.max(F.when(metric, F.col("duration"))).try_cast("long").alias("total_call_duration"),
        F.max(F.when(metric, F.col("working"))).alias("call_in_working_hour"),
        F.max(F.when((kind == 1) & (F.col("_r") == 1), F.struct(F.col("value").alias("v")))).alias("_imei"),
        F.array_sort(F.collect_list(F.when(kind == 2, F.struct(F.col("_r"), F.col("value").alias("v"))))).alias("_cells"),
    )
    most_location = F.filter(F.transform(F.col("_cells"), lambda s: s["v"]), lambda v: v.isNotNull())
    return folded.select(
        *keys,
        "number_of_call",
        "total_call_duration",
        "call_in_working_hour",
        F.col("_imei.v").alias("most_imei"),
        most_location.alias("most_location"),
    )


def caller_profile(
    clean: DataFrame,
    group_keys: Sequence[str] = (),
    hours: tuple[int, int] = WORKING_HOURS,
    locations: int = 2,
) -> DataFrame:
    """One profile row per non-NULL caller (within each ``group_keys`` group).

    ``most_imei`` is the caller's most frequent IMEI, NULL competing as a
    value; ``most_location`` lists up to ``locations`` most frequent cells,
    most frequent first, after dropping a NULL cell that took a slot. A total
    duration that doesn't fit into 64 bits is NULL.

    The cleaned calls are read once and counted with a map-side partial
    aggregate, so a caller with a third of all calls reaches each shuffle as a
    handful of partial rows per task. One ranking window keeps the top values
    per kind, and a last aggregate folds at most ``2 + locations`` rows per caller.
    """
    return profiles_of_facts(profile_facts(clean, group_keys, hours), group_keys, locations)


def most_used_handset(clean: DataFrame) -> DataFrame:
    """Each non-NULL caller's most frequent IMEI and its call count."""
    top = top_values(clean.where(F.col(CALLER).isNotNull()), [CALLER], IMEI, 1, "_r", "imei_calls")
    return top.select(CALLER, F.col(IMEI).alias("most_imei"), "imei_calls")


def top_k_locations(clean: DataFrame, k: int = 2) -> DataFrame:
    """Each non-NULL caller's ``k`` most frequent cells as ranked rows."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = top_values(clean.where(F.col(CALLER).isNotNull()), [CALLER], LOCATION, k, "location_rank", "calls")
    return top.select(CALLER, F.col("location_rank").cast("int").alias("location_rank"), LOCATION, "calls")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding their key's largest ``order`` value, ties all kept.

    The largest value per key comes from a map-side combined aggregation and
    the rows are matched back with a semi join on ``(keys, order)``, so no
    window has to sort a hot key's rows in one task. Keys whose ``order`` is
    NULL on every row keep those rows, since NULL is then their only value.
    """
    best = df.groupBy(*keys).agg(F.max(order).alias("_best"))
    cond = [df[k].eqNullSafe(best[k]) for k in keys] + [df[order].eqNullSafe(best["_best"])]
    return df.join(best, cond, "left_semi")
