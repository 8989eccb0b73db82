"""Reconciliation of a computed table against an expected one.

Both comparisons stack the two inputs with a side marker and aggregate once
over all columns, so NULLs compare equal and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(actual: DataFrame, expected: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = actual.columns
    if len(cols) != len(expected.columns):
        raise ValueError("tables have different numbers of columns")
    # Columns are matched by position, as in a SQL set difference.
    right = expected.toDF(*cols)
    stacked = actual.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    return stacked, cols


def missing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (columns by position)."""
    return left.subtract(right.toDF(*left.columns))


def reconcile_sets(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Distinct rows present on one side only, tagged ``actual_only`` or ``expected_only``."""
    stacked, cols = _stack(actual, expected)
    per_row = stacked.groupBy(*cols).agg(F.max("_side").alias("_hi"), F.min("_side").alias("_lo"))
    return per_row.where(F.col("_hi") == F.col("_lo")).select(
        F.when(F.col("_hi") == 1, "actual_only").otherwise("expected_only").alias("side"), *cols
    )


def reconcile_bags(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with the difference.

    ``side`` is ``actual_only`` when actual holds more copies, and
    ``copies`` is the absolute difference. An empty result means the two
    tables are equal as bags.
    """
    stacked, cols = _stack(actual, expected)
    per_row = stacked.groupBy(*cols).agg(F.sum("_side").alias("_diff"))
    return per_row.where(F.col("_diff") != 0).select(
        F.when(F.col("_diff") > 0, "actual_only").otherwise("expected_only").alias("side"),
        *cols,
        F.abs(F.col("_diff")).cast("long").alias("copies"),
    )


def row_hashes(df: DataFrame) -> list[Column]:
    """Two hashes of whole rows, ``_hash1`` and ``_hash2``."""
    # Hashes skip NULLs, so where they stand is hashed too.
    parts = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_hash{seed}") for seed in (1, 2)]


def digests(df: DataFrame, day: str) -> DataFrame:
    """Per value of ``day``, how many rows there are and two sums of hashes over them.

    The order of the rows and their files don't matter, repeats do.
    """
    sums = [F.sum(h.cast("decimal(38,0)")).alias(f"_digest{seed}") for seed, h in enumerate(row_hashes(df), 1)]
    return df.groupBy(day).agg(F.count(F.lit(1)).alias("_rows"), *sums)


def changed_days(actual: DataFrame, expected: DataFrame, day: str) -> list:
    """The values of ``day`` whose rows differ between two tables with the same columns, one entry for each."""
    both = digests(actual, day).unionByName(digests(expected.select(actual.columns), day))
    alike = both.groupBy(*both.columns).agg(F.count(F.lit(1)).alias("_sides"))
    return [row[0] for row in alike.where("_sides = 1").select(day).distinct().collect()]


def reconcile_bags_by_day(actual: DataFrame, expected: DataFrame, day: str) -> DataFrame:
    """:func:`reconcile_bags` of two tables that have a column ``day``, which skips days with equal digests.

    Only the days that differ are compared row by row. If the tables are
    partitioned by ``day``, no others are read again.
    """
    days = changed_days(actual, expected, day)
    dated = [d for d in days if d is not None]
    differs = F.col(day).isin(dated) | (F.col(day).isNull() if None in days else F.lit(False))
    return reconcile_bags(actual.where(differs), expected.select(actual.columns).where(differs))


def row_count(df: DataFrame) -> int:
    """Number of rows, computed on the executors."""
    return df.count()
