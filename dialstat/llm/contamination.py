"""Finds benchmark items inside documents.

An item counts as contained in a document if at least a given share of its
five-word shingles occurs there. A document may be thousands of times longer
than an item, so comparing signatures of equal length would miss most cases.
Instead, each item keeps its smallest shingle hashes, one more than may be
missing from a document: every document that contains the item shares at least
one of them. Items are partitioned by size. A document only looks up hashes up
to the largest one kept for the sizes that could fit into it. The pairs found
are then confirmed on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import written, written_for_join

WIDTH = 5


def _plain_words(text: str) -> Column:
    """Lower-case runs of letters and digits, so that case and punctuation make no difference."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]++"), "")


def _shingles(parts: str, join: Callable[[Column, Column], Column]) -> Column:
    """Every run of five neighbours in the array column ``parts``, joined pair by pair."""

    def shifted(array: Column, start: int, less: int) -> Column:
        return F.slice(array, start, F.greatest(F.size(parts) - less, F.lit(0)))

    fours = F.zip_with(
        F.zip_with(shifted(F.col(parts), 1, 4), shifted(F.col(parts), 2, 4), join),
        F.zip_with(shifted(F.col(parts), 3, 4), shifted(F.col(parts), 4, 4), join),
        join,
    )
    return F.array_distinct(F.zip_with(fours, shifted(F.col(parts), 5, 4), join))


def _with_hashes(table: DataFrame, text: str) -> DataFrame:
    """``table`` with the distinct hashes of its texts' shingles, none of them negative."""
    return (
        table.withColumn("__words", F.transform(_plain_words(text), lambda w: F.shiftrightunsigned(F.xxhash64(w), 1)))
        .withColumn("__hashes", _shingles("__words", lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 1)))
        .drop("__words")
    )


def find_contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """One row per document and item it contains: ``doc_id, item_id, n_item_shingles, n_shared, containment``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``. Texts that are NULL or shorter than five words have no shingles:
    such items are never found, such documents contain nothing. Repeated rows
    give one result row.
    """
    per_cent = round(100 * share)
    n = F.size("__hashes")
    kept = n - F.ceil(n * per_cent / 100).cast("int") + 1
    sketches = written(
        _with_hashes(items.select("item_id", "text"), "text")
        .where(n > 0)
        .select("item_id", F.floor(F.log2(n)).alias("size_class"), n.alias("n"), F.slice(F.sort_array("__hashes"), 1, kept).alias("sketch")),
        "item-sketches",
    )
    # One row per power of two of the item sizes, so this is a few dozen rows at most.
    classes = sketches.groupBy("size_class").agg(F.min("n").alias("least"), F.max(F.element_at("sketch", -1)).alias("limit")).collect()
    limit = F.greatest(
        F.lit(-1).cast("long"), F.lit(-1).cast("long"), *[F.when(100 * n >= per_cent * row["least"], F.lit(row["limit"])) for row in classes]
    )
    looked_up = (
        _with_hashes(docs.select("doc_id", "text"), "text")
        .withColumn("__limit", limit)
        # The plain form would first filter on the size of the array, which computes it several times.
        .select("doc_id", F.explode_outer(F.filter("__hashes", lambda h: h <= F.col("__limit"))).alias("hash"))
        .where(F.col("hash").isNotNull())
    )
    keys = written_for_join(sketches.select("item_id", F.explode("sketch").alias("hash")), "item-keys")
    pairs = written_for_join(looked_up.join(keys, "hash").select("doc_id", "item_id").distinct(), "item-pairs")

    def spelled(table: DataFrame, name: str) -> DataFrame:
        words = table.withColumn("__words", _plain_words("text"))
        return words.withColumn(name, _shingles("__words", lambda a, b: F.concat_ws(" ", a, b))).drop("__words", "text")

    found = spelled(docs.select("doc_id", "text").join(pairs, "doc_id"), "__in_doc").join(
        spelled(items.select("item_id", "text"), "__in_item"), "item_id"
    )
    shared = F.size(F.array_intersect("__in_item", "__in_doc"))
    return (
        found.select("doc_id", "item_id", F.size("__in_item").alias("n_item_shingles"), shared.alias("n_shared"))
        .where(100 * F.col("n_shared") >= per_cent * F.col("n_item_shingles"))
        .withColumn("containment", F.col("n_shared") / F.col("n_item_shingles"))
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    return docs.join(written_for_join(find_contained_items(docs, items, share).select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)
