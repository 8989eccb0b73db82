"""How callers move between cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialstat.functions import fold_location, normal_phone_number
from dialstat.operators.calls import CALLER, LOCATION, START


def cell_to_cell_moves(calls: DataFrame) -> DataFrame:
    """How often callers went from one cell to another between two calls: ``from_location, to_location, moves, callers``.

    Reads caller, typed start time and location; calls that lack one are left
    out. Spellings of a number or a cell count as one. Calls of one caller with equal time and
    cell count once, so repeated and re-sent rows change nothing. Calls of the same
    second are taken in order of their cells.

    Calls are put in order within each hour of a caller. Only the first and the last cell of
    every hour are then compared across hours, so a call centre's calls are never sorted in one task.
    """
    seen = (
        calls.select(normal_phone_number(CALLER).alias("caller"), F.col(START).alias("at"), fold_location(LOCATION).alias("cell"))
        .dropna()
        .distinct()
        .select("caller", F.to_date("at").alias("day"), F.hour("at").alias("hour"), "at", "cell")
    )
    in_hour = Window.partitionBy("caller", "day", "hour").orderBy("at", "cell")
    whole_hour = in_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = seen.select("caller", "day", "hour", "cell", F.lag("cell").over(in_hour).alias("before"), F.last("cell").over(whole_hour).alias("last"))
    by_hour = Window.partitionBy("caller").orderBy("day", "hour")
    across = ordered.where("before is null").select("caller", F.lag("last").over(by_hour).alias("before"), "cell")
    steps = ordered.where("before is not null").select("caller", "before", "cell").unionByName(across).where("before != cell")
    return (
        steps.groupBy(F.col("before").alias("from_location"), F.col("cell").alias("to_location"), "caller")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_location", "to_location")
        .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("callers"))
    )
