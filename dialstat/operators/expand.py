"""Turn a row carrying a repeat count back into that many rows.

Aggregating identical rows into ``(row, count)`` lets skewed inputs shrink
before a shuffle; some results are bags, though, and need the copies again.
Every count is cut into chunks that are spread across partitions first, so a
row repeated a billion times does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def expand_counts(df: DataFrame, count_col: str, index_col: str | None = None, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    The count column is dropped. With ``index_col`` each copy also gets its
    position, 1 to count, as a ``long``.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    chunks = df.where(n >= 1).withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(chunk).cast("long"))))
    copies = F.explode(F.sequence(F.col("_first"), F.least(F.col("_first") + (chunk - 1), n)))
    out = chunks.repartition("_first", *cols).select(*cols, copies.alias("_copy"))
    if index_col is None:
        return out.drop("_copy")
    return out.withColumnRenamed("_copy", index_col)
