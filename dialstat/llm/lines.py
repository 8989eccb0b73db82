"""Removes runs of lines that repeat earlier ones, across and within documents.

A repeated passage is a run of three lines or more, or a shorter one of over 50
words or at least 300 characters, that occurred before: in a document with a
smaller id, or further up in the same one. Of any three neighbouring lines, the
one with the smallest hash is a fingerprint, and so is every long line or pair
of lines. Equal runs have equal fingerprints, so only fingerprints that occur
more than once need a closer look. Around those, the runs are extended both
ways, compared as wholes, and all but the first go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import words_of, written, written_for_join

RUN = 3
#: A run of fewer lines counts if it has more words than this, or at least so many characters (not all scripts part words).
MANY_WORDS = 50
MANY_CHARS = 300


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Per fingerprint: its hash, the document, and the runs around it as (hash, first line, last line)."""
    lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(F.xxhash64(F.trim(line)).alias("key"), i.alias("line"), F.length(F.trim(line)).alias("chars"), F.size(words_of(line)).alias("words")),
    )
    size = F.greatest(F.size("lines") - (RUN - 1), F.lit(0))

    def at(start: int) -> Column:
        return F.slice("lines", start, size)

    chosen = F.array_distinct(F.transform("triples", lambda t: F.least(t["a"], t["b"], t["c"])))

    def run_hash(t: Column) -> Column:
        return F.struct(F.xxhash64(t["a"]["key"], t["b"]["key"], t["c"]["key"]).alias("run"), t["a"]["line"].alias("first"), t["c"]["line"].alias("last"))

    def around(p: Column) -> Column:
        # The place of a line among those with text: its runs start up to two places before it.
        start = F.greatest(p["place"] - RUN + 1, F.lit(0))
        return F.transform(F.slice("triples", start + 1, p["place"] - start + 1), run_hash)

    def long_run(first: Column, last: Column, key: Column) -> Column:
        return F.struct(key.alias("key"), F.array(F.struct(F.xxhash64(key).alias("run"), first["line"].alias("first"), last["line"].alias("last"))).alias("runs"))

    def is_long(words: Column, chars: Column) -> Column:
        return (words > MANY_WORDS) | (chars >= MANY_CHARS)

    numbered = F.transform(
        F.filter(lines, lambda line: line["chars"] > 0), lambda line, i: F.struct(line["key"], i.alias("place"), line["line"], line["chars"], line["words"])
    )
    long_lines = F.transform(F.filter("lines", lambda line: is_long(line["words"], line["chars"])), lambda line: long_run(line, line, line["key"]))
    pairs = F.arrays_zip(F.slice("lines", 1, F.greatest(F.size("lines") - 1, F.lit(0))).alias("a"), F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))).alias("b"))
    long_pairs = F.transform(
        F.filter(pairs, lambda p: is_long(p["a"]["words"] + p["b"]["words"], p["a"]["chars"] + p["b"]["chars"])),
        lambda p: long_run(p["a"], p["b"], F.xxhash64(p["a"]["key"], p["b"]["key"])),
    )
    return (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", "row", numbered.alias("lines"))
        .withColumn("triples", F.arrays_zip(at(1).alias("a"), at(2).alias("b"), at(3).alias("c")))
        .withColumn("found", F.concat(F.transform(chosen, lambda p: F.struct(p["key"].alias("key"), around(p).alias("runs"))), long_lines, long_pairs))
        # The plain form would first filter on the size of the array, which computes it several times.
        .select("doc_id", "row", F.inline_outer("found"))
        .where(F.col("key").isNotNull())
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every later copy of a repeated passage cut from ``text``, and ``n_removed_lines``.

    Lines are compared without leading and trailing spaces. Blank lines don't
    count and go only with the run around them. NULL and empty texts stay as
    they are. Rows that are equal in ``doc_id`` and ``text`` count as one
    document. All columns pass through; one named ``n_removed_lines`` is
    replaced.
    """
    row = F.xxhash64("doc_id", "text")
    prints = written(_fingerprints(docs.select("doc_id", "text", row.alias("row"))).distinct(), "line-fingerprints")
    repeated = prints.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    runs = written(prints.join(repeated, "key").select("doc_id", "row", F.inline("runs")).distinct(), "line-runs")
    place = F.struct("doc_id", "row", "first")
    origin = runs.groupBy("run").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = runs.join(origin, "run").where(place > F.col("origin"))
    removed = written_for_join(
        later.groupBy(F.col("row").alias("__row")).agg(F.collect_set(F.struct("first", "last")).alias("__spans")), "line-removals"
    )
    numbers = F.array_distinct(F.flatten(F.transform("__spans", lambda s: F.sequence(s["first"], s["last"]))))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone"))
    others = [c for c in docs.columns if c not in ("text", "n_removed_lines")]
    return (
        docs.withColumn("__row", row)
        .join(removed, "__row", "left")
        .withColumn("__gone", numbers)
        .withColumn("__lines", F.when(F.col("__gone").isNotNull(), F.split("text", "\n")))
        .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n")))
        .select(*[c for c in docs.columns if c in others or c == "text"], F.coalesce(F.size("__gone"), F.lit(0)).alias("n_removed_lines"))
    )
