"""Single partitions of a Parquet folder: read, replaced and added to without listing the others."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Digits, of which calls and pseudonyms mostly consist, take far less room than with Spark's default.
PARQUET_COMPRESSION = "zstd"


def _path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in whatever file system it names."""
    p, files = _path(spark, path)
    return files.exists(p)


def names_in(spark: SparkSession, path: str) -> set[str]:
    """The names of what lies directly in a folder; none if there is no such folder."""
    p, files = _path(spark, path)
    return {status.getPath().getName() for status in files.listStatus(p)} if files.exists(p) else set()


def bytes_in(spark: SparkSession, paths: Iterable[str]) -> int:
    """The size of all files at or below some paths; those that don't exist count nothing."""
    found = [_path(spark, path) for path in paths]
    return sum(files.getContentSummary(p).getLength() for p, files in found if files.exists(p))


def partition_folder(path: str, column: str, value: object) -> str:
    return f"{path.rstrip('/')}/{column}={NO_VALUE if value is None else value}"


def read_partitions(spark: SparkSession, path: str, column: str, values: Iterable) -> DataFrame | None:
    """The partitions of ``values``, or None if the folder has none of them.

    Only their own folders are listed. Columns are those of all of their files.
    """
    folders = [f for f in (partition_folder(path, column, v) for v in values) if path_exists(spark, f)]
    return spark.read.option("basePath", path).option("mergeSchema", True).parquet(*folders) if folders else None


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Replace the partitions of ``values`` in a Parquet folder; leave all others untouched.

    ``df`` holds the new rows of these partitions. A partition for which it has
    none becomes empty: dynamic partition overwrite would keep its old rows, so
    it is overwritten with a file that holds the columns only.
    """
    spark = df.sparkSession
    folders = [partition_folder(path, column, value) for value in values]
    before = {folder: names_in(spark, folder) for folder in folders}
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", PARQUET_COMPRESSION)
    writer.partitionBy(column).parquet(path)
    no_rows = spark.createDataFrame([], df.drop(column).schema)
    for folder in folders:
        if not names_in(spark, folder) - before[folder]:
            no_rows.write.mode("overwrite").parquet(folder)


def rows_not_in(new: DataFrame, old: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``new`` that no row of ``old`` equals in ``columns``, NULLs being equal.

    A column that ``old`` lacks counts as NULL there.
    """
    known = old.select(*[(F.col(c) if c in old.columns else F.lit(None)).alias(f"__{k}") for k, c in enumerate(columns)])
    same = [F.col(c).eqNullSafe(F.col(f"__{k}")) for k, c in enumerate(columns)]
    return new.join(known, same, "left_anti")
