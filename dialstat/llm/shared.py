"""Helpers that the corpus operators share: words, written intermediate tables, checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.sources.workspace import new_work_dir

#: Words are what stands between runs of ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: A table is broadcast only if its Parquet files are no larger than this.
BROADCAST_BYTES = 16_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def write_out(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to the shared folder; return it as read back, and where it lies."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and safe if an executor is lost."""
    return write_out(df, name)[0]


def written_for_join(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`written`, marked for broadcast if its files are small enough.

    Larger tables carry no hint, so Spark shuffles both sides of the join.
    """
    table, path = write_out(df, name)
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return F.broadcast(table) if files.getContentSummary(folder).getLength() <= BROADCAST_BYTES else table
