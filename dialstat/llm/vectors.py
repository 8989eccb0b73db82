"""Helpers for tables of vectors: finite ones, whole-number components, sums over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def whole_numbers(vector: Column, scale: int, largest: int) -> Column:
    """The components times ``scale``, rounded down; one of ``largest`` or more after that stops the job."""
    scaled = F.transform(vector, lambda c: F.floor(F.when(F.abs(c * scale) < largest, c.cast("double") * scale)))
    refused = F.raise_error(F.lit(f"a component is {largest // scale} or more"))
    return F.when(F.forall(scaled, lambda c: c.isNotNull()), scaled).otherwise(refused)


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(rows, -1)


def array_sums(partials: DataFrame, column: str, kind: str, *keys: str) -> DataFrame:
    """The arrays in ``column`` added up place by place: ``keys``, ``place`` and ``total``, of type ``kind``."""
    return partials.select(*keys, F.posexplode(column).alias("place", "__part")).groupBy(*keys, "place").agg(F.sum(F.col("__part").cast(kind)).alias("total"))
