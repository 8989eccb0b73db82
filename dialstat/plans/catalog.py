"""Tables of a data folder: one Parquet dataset per table, named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialstat.operators.calls import UNCHANGED, clean_call_records
from dialstat.sources.partitions import bytes_in
from dialstat.sources.readers import read_parquet
from dialstat.sources.schemas import HISTORY

SUBSCRIPTIONS = "subscriptions"
SUBSCRIPTION_EXPORTS = "subscription_exports"
SUBSCRIPTION_CHANGES = "subscription_changes"
LATER_EXPORTS = "subscription_exports_2024"
CALL_RECORDS = "call_records"
LATER_CALLS = "call_records_april"
#: Bytes of a call table that a task compares for repeats: about a million calls.
TASK_BYTES = 16 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name), schema)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan-period history under its declared schema, bound by column name."""
    return table(spark, tables_dir, SUBSCRIPTIONS, HISTORY)


def raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, CALL_RECORDS)


def gathered_by(spark: SparkSession, tables_dir: str, *names: str) -> list[int | str]:
    """What to gather the calls of some tables by to find repeats, so that more calls make more tasks, not larger ones.

    Empty if the session's usual number of shuffle partitions is enough.
    """
    needed = -(-bytes_in(spark, [table_path(tables_dir, name) for name in names]) // TASK_BYTES)
    return [needed, *UNCHANGED] if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def raw_calls_of_both_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both call tables, matched by column name; columns that one lacks are NULL there."""
    return raw_calls(spark, tables_dir).unionByName(table(spark, tables_dir, LATER_CALLS), allowMissingColumns=True)


def clean_calls_of_both_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned calls of both call tables, matched by column name."""
    first = raw_calls(spark, tables_dir)
    both = first.unionByName(table(spark, tables_dir, LATER_CALLS).select(first.columns))
    return clean_call_records(both, gather_by=gathered_by(spark, tables_dir, CALL_RECORDS, LATER_CALLS))


def clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, per-file duplicate-free calls of the raw call table."""
    return clean_call_records(raw_calls(spark, tables_dir), gather_by=gathered_by(spark, tables_dir, CALL_RECORDS))
