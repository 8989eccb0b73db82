"""Cleaning, quarantine and data-quality checks of raw call detail records.

Raw call files arrive as text. Cleaning types three columns with the native
cleaners of :mod:`dialstat.functions` and then removes whole-row duplicates.
Because ``source_file`` is one of the compared columns, duplicates are only
removed within a daily file; the same call re-sent in a later file survives
and is handled by :func:`drop_calls_seen_in_earlier_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.functions import (
    batch_date_of_file,
    digits_as_id,
    digits_as_long,
    fold_location,
    normal_phone_number,
    parse_day_first_timestamp,
)

CALLER = "from_phone_number"
CALLEE = "to_phone_number"
START = "start_time"
DURATION = "call_duration"
IMEI = "imei"
LOCATION = "location"
SOURCE = "source_file"

CALL_COLUMNS = [CALLER, CALLEE, START, DURATION, IMEI, LOCATION]
CLEAN_COLUMNS = CALL_COLUMNS + [SOURCE]
#: Cleaning leaves these as they are, so calls that become equal are equal here from the start.
UNCHANGED = [CALLER, CALLEE, LOCATION]


def cleaners(strict: bool = False) -> dict[str, Column]:
    """The column rewrites of cleaning, by output column."""
    return {
        START: parse_day_first_timestamp(START),
        DURATION: digits_as_long(DURATION, strict=strict),
        IMEI: digits_as_id(IMEI),
    }


def apply_cleaners(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Replace the named columns by their cleaned forms and keep all others.

    ``rules`` maps a column name to any ``Column`` expression, including a
    Pandas UDF applied to the raw column, so callers can plug in rules of
    their own; the built-in ones stay in the JVM.
    """
    return df.withColumns(rules)


def clean_call_records(raw: DataFrame, strict: bool = False, gather_by: Sequence[int | str] = ()) -> DataFrame:
    """Typed, duplicate-free call rows from raw text rows.

    ``start_time`` becomes a zoneless timestamp, ``call_duration`` a ``long``
    and ``imei`` a digit string without leading zeros; unreadable values are
    NULL (or fail the job with ``strict``). Rows then equal in every column,
    NULLs included, are kept once. Further columns pass through unchanged.

    With ``gather_by``, the shuffle that finds equal rows goes by these columns
    alone (a number of partitions may come first), so its output is already
    gathered by them and can be written as it is.
    """
    typed = apply_cleaners(raw, cleaners(strict))
    return (typed.repartition(*gather_by) if gather_by else typed).dropDuplicates()


def _reason(raw: DataFrame) -> Column:
    c = cleaners()
    return (
        F.when(F.col(CALLER).isNull(), F.lit("null_caller"))
        .when(c[START].isNull(), F.lit("bad_start_time"))
        .when(c[DURATION].isNull(), F.lit("bad_duration"))
    )


def quarantine_call_records(raw: DataFrame, gather_by: Sequence[int | str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into rejected rows with a reason and cleaned accepted rows.

    A row is rejected for a NULL caller, else an unreadable start time, else
    an unreadable duration; only the first reason is given. Rejected rows
    keep their raw text. Accepted rows are cleaned and de-duplicated exactly
    like :func:`clean_call_records`, which also explains ``gather_by``.
    """
    tagged = raw.withColumn("reason", _reason(raw))
    rejected = tagged.where(F.col("reason").isNotNull())
    accepted = clean_call_records(tagged.where(F.col("reason").isNull()).drop("reason"), gather_by=gather_by)
    return rejected, accepted


def call_file_quality_report(raw: DataFrame, gather_by: Sequence[int | str] = ()) -> DataFrame:
    """Per daily file: raw rows, repeats, surviving rows and unusable values.

    ``repeat_rows`` is raw rows minus distinct raw rows, ``clean_rows`` the
    file's rows after cleaning, and ``late_rows`` the cleaned rows dated
    before the file's own day. All counts come from two aggregations that
    combine map-side, so a huge file never gathers its rows in one task.
    With ``gather_by``, which must name columns of ``UNCHANGED`` (a number of
    partitions may come first), one shuffle by these serves both.
    """
    c = cleaners()
    raw = raw.repartition(*gather_by) if gather_by else raw
    typed = raw.select(
        *CLEAN_COLUMNS,
        F.col(CALLER).isNull().alias("_null_caller"),
        F.col(LOCATION).isNull().alias("_null_location"),
        c[START].alias("_t"),
        c[DURATION].alias("_d"),
        c[IMEI].alias("_i"),
    )
    # One row per distinct raw row: how often it came, and its cleaned form.
    distinct_raw = typed.groupBy(*CLEAN_COLUMNS, "_t", "_d", "_i", "_null_caller", "_null_location").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    # Distinct cleaned rows per file: raw rows that clean alike collapse.
    clean = distinct_raw.groupBy(CALLER, CALLEE, "_t", "_d", "_i", LOCATION, SOURCE).agg(F.lit(1).alias("_one"))
    clean_counts = clean.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.to_date("_t") < batch_date_of_file(F.col(SOURCE))).alias("late_rows"),
    )
    n = F.col("_copies")
    raw_counts = distinct_raw.groupBy(SOURCE).agg(
        F.sum(n).alias("raw_rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeat_rows"),
        F.sum(F.when(F.col("_null_caller"), n).otherwise(0)).alias("null_caller"),
        F.sum(F.when(F.col("_t").isNull(), n).otherwise(0)).alias("bad_start_time"),
        F.sum(F.when(F.col("_d").isNull(), n).otherwise(0)).alias("bad_duration"),
        F.sum(F.when(F.col("_i").isNull(), n).otherwise(0)).alias("bad_imei"),
        F.sum(F.when(F.col("_null_location"), n).otherwise(0)).alias("null_location"),
    )
    return raw_counts.join(clean_counts, SOURCE, "left").select(
        SOURCE,
        batch_date_of_file(F.col(SOURCE)).alias("batch_date"),
        *[F.col(c).cast("long").alias(c) for c in ("raw_rows", "repeat_rows")],
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        *[F.col(c).cast("long").alias(c) for c in ("null_caller", "bad_start_time", "bad_duration", "bad_imei", "null_location")],
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
    )


def spelling_variants(raw: DataFrame, column: str, normal: Column, names: tuple[str, str, str, str]) -> DataFrame:
    """Values whose raw text varies but whose normal form is the same.

    Returns one row per normal form with two or more distinct raw texts:
    ``names`` gives the output names of the normal form, the number of raw
    texts, their sorted list and the raw row count. Raw texts are first
    counted per distinct text, so the final list holds one entry per
    spelling, never one per row.
    """
    norm_name, forms_name, list_name, rows_name = names
    per_text = (
        raw.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_norm", normal)
        .where(F.col("_norm").isNotNull())
    )
    return (
        per_text.groupBy("_norm")
        .agg(
            F.count(F.lit(1)).alias(forms_name),
            F.array_sort(F.collect_list(column)).alias(list_name),
            F.sum("_rows").alias(rows_name),
        )
        .where(F.col(forms_name) >= 2)
        .select(F.col("_norm").alias(norm_name), forms_name, list_name, F.col(rows_name).cast("long").alias(rows_name))
    )


def imei_form_variants(raw: DataFrame) -> DataFrame:
    """Handset identities written several ways that clean to one IMEI."""
    return spelling_variants(raw, IMEI, digits_as_id(IMEI), ("imei", "raw_forms", "raw_list", "rows"))


def location_spelling_variants(raw: DataFrame) -> DataFrame:
    """Cells written several ways that differ only in case or outer spaces."""
    return spelling_variants(
        raw, LOCATION, fold_location(LOCATION), ("folded_location", "spellings", "spelling_list", "rows")
    )


def caller_number_variants(raw: DataFrame) -> DataFrame:
    """Calling numbers written several ways (``+84`` prefix, outer spaces)."""
    return spelling_variants(raw, CALLER, normal_phone_number(CALLER), ("normal_number", "forms", "form_list", "rows"))


def drop_calls_seen_in_earlier_files(clean: DataFrame) -> DataFrame:
    """Keep each call only in the earliest daily file that delivered it.

    A call is its six columns besides ``source_file``, NULLs equal. One
    aggregation with a map-side part finds its first file.
    """
    return clean.groupBy(*CALL_COLUMNS).agg(F.min(SOURCE).alias(SOURCE))


def resent_calls(clean: DataFrame) -> DataFrame:
    """Calls delivered in two or more daily files, with the first and last file."""
    return (
        clean.groupBy(*CALL_COLUMNS)
        .agg(
            F.count_distinct(SOURCE).alias("files"),
            F.min(SOURCE).alias("first_file"),
            F.max(SOURCE).alias("last_file"),
        )
        .where(F.col("files") >= 2)
    )
