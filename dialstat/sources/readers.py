"""Readers for CSV and Parquet inputs.

Each reader declares its schema up front where one is known, so Spark needs
no extra pass over the files to infer it, and never infers types from text:
inference would turn the phone number ``0900...`` into ``900...``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dialstat.sources import schemas

FORMATS = ("csv", "parquet")
#: A file's name without its folder and the ending of a compressed file.
PLAIN_NAME = r"([^/]*?)(?:\.gz)?$"
_CALLS_AS_READ = StructType([*schemas.RAW_CALLS.fields, StructField(schemas.SOURCE_FILE, StringType())])


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType, sep: str = ",") -> DataFrame:
    """CSV with a header row under a declared schema, columns bound by position."""
    return spark.read.schema(schema).csv(path, header=True, sep=sep, mode="PERMISSIVE")


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with names from the header row and every value read as text."""
    return spark.read.csv(path, header=True, sep=sep, inferSchema=False)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet under its own schema, or under a declared one bound by name.

    A declared column missing from the files reads as NULL.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Read CSV or Parquet; CSV without a schema keeps all values as text."""
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "csv":
        if schema is None:
            return read_csv_header(spark, path, sep)
        return read_csv_typed(spark, path, schema, sep)
    raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")


def read_call_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw semicolon-separated daily call files, all text, plus ``source_file``.

    Columns are matched by each file's own header, so files may order them
    differently. The declared call columns come first, then any further ones;
    a column that a file lacks is NULL for its rows. ``source_file`` is the
    base name of the file a row came from, without the ``.gz`` of a compressed one. Files with equal headers are read
    together, so the plan grows with the number of layouts, not of files.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda file: tuple(read_csv_header(spark, file, sep=";").columns), files)
        for file, header in zip(files, headers, strict=True):
            layouts.setdefault(header, []).append(file)
    rows = spark.createDataFrame([], _CALLS_AS_READ)
    for header, alike in layouts.items():
        if header:
            part = read_csv_typed(spark, alike, StructType([StructField(c, StringType()) for c in header]), sep=";")
            part = part.withColumn(schemas.SOURCE_FILE, F.regexp_extract(F.col("_metadata.file_name"), PLAIN_NAME, 1))
            rows = rows.unionByName(part, allowMissingColumns=True)
    return rows
