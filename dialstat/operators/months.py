"""How callers change from one calendar month to the next.

A call belongs to the month of its own start time, whichever file brought it.
Profiles are built once per caller and month; a caller then has one row per
month, so comparing neighbouring months never sorts a caller's calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialstat.functions import normal_phone_number
from dialstat.operators.calls import CALLER, START
from dialstat.operators.profile import caller_profile

MONTH = "month"


def monthly_profiles(clean: DataFrame) -> DataFrame:
    """Caller profiles per calendar month, over calls with a caller and a start time."""
    dated = clean.where(F.col(CALLER).isNotNull() & F.col(START).isNotNull())
    return caller_profile(dated.withColumn(MONTH, F.trunc(F.to_date(START), "month")), group_keys=[MONTH])


def monthly_profile_changes(clean: DataFrame) -> DataFrame:
    """Callers with calls in two consecutive months, with both months' profiles.

    ``handset_changed`` compares the most used handsets, NULLs being equal;
    ``locations_changed`` the most used cells, whatever their order.
    """
    by_month = Window.partitionBy(CALLER).orderBy(MONTH)
    now = F.struct(MONTH, "number_of_call", "most_imei", "most_location")
    pairs = monthly_profiles(clean).withColumn("_last", F.lag(now).over(by_month)).where(F.add_months("_last.month", 1) == F.col(MONTH))
    return pairs.select(
        MONTH,
        CALLER,
        F.col("_last.number_of_call").alias("previous_calls"),
        F.col("number_of_call").alias("calls"),
        F.col("_last.most_imei").alias("previous_imei"),
        "most_imei",
        (~F.col("_last.most_imei").eqNullSafe(F.col("most_imei"))).alias("handset_changed"),
        F.col("_last.most_location").alias("previous_location"),
        "most_location",
        (F.array_sort("_last.most_location") != F.array_sort("most_location")).alias("locations_changed"),
    )


def number_change_candidates(clean: DataFrame) -> DataFrame:
    """Numbers that fell silent, each with the one that started on its handset a month later.

    Spellings of one number count as that number. A pair is returned only if,
    for that handset and month, exactly one number stopped and one started.
    """
    profiles = monthly_profiles(clean.withColumn(CALLER, normal_phone_number(CALLER)))
    at = F.struct(F.col(MONTH), F.col("most_imei").alias("imei"))
    lives = profiles.groupBy(CALLER).agg(F.min_by(at, MONTH).alias("first"), F.max_by(at, MONTH).alias("last"))
    none = F.lit(None).cast("string")
    stopped = F.struct(F.add_months("last.month", 1).alias(MONTH), F.col("last.imei").alias("imei"), F.col(CALLER).alias("old"), none.alias("new"))
    started = F.struct(F.col("first.month").alias(MONTH), F.col("first.imei").alias("imei"), none.alias("old"), F.col(CALLER).alias("new"))
    return (
        lives.select(F.inline(F.array(stopped, started)))
        .where(F.col("imei").isNotNull())
        .groupBy(MONTH, "imei")
        .agg(F.count("old").alias("_stopped"), F.count("new").alias("_started"), F.max("old").alias("old_number"), F.max("new").alias("new_number"))
        .where("_stopped = 1 and _started = 1")
        .select("old_number", "new_number", MONTH, "imei")
    )
