"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a condition over a document's text and words that rejects it.
The rules are tried out on a bounded sample first: how long each takes and how
many documents it rejects. The cascade then asks them in the order of
rejections per second, and a rule is only computed for documents that all
rules before it let pass. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import let, words_of, written

_WORDS = "__words"
_WINDOWS = "__windows"


@dataclass(frozen=True)
class Rule:
    """A named condition over text, words and window hashes that rejects a document."""

    name: str
    rejects: Callable[[Column, Column, Column], Column]


def count_symbols(text: Column) -> Column:
    """Characters that mark-up and menus are full of and prose is not."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def count_repeated_lines(text: Column) -> Column:
    """Lines with at least one word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def with_words(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its words and a hash of every three-word window, as two more columns."""

    def shifted(start: int) -> Column:
        return F.slice("__hashes", start, F.greatest(F.size("__hashes") - 2, F.lit(0)))

    pairs = F.zip_with(shifted(1), shifted(2), lambda a, b: F.xxhash64(a, b))
    return (
        docs.withColumn(_WORDS, words_of(F.col(text)))
        .withColumn("__hashes", F.transform(_WORDS, lambda w: F.xxhash64(w)))
        .withColumn(_WINDOWS, F.zip_with(pairs, shifted(3), lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 2)))
        .drop("__hashes")
    )


def count_repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Each window's hash is combined with its position in one number, so that
    sorting these numbers brings equal windows together. The lowest bits give
    way to the position, which leaves 62 bits less those of the text's length
    for the comparison.
    """
    n = F.size(windows).cast("long")

    def repeated(s: Column) -> Column:
        # Neighbours closer than n differ in their positions only.
        m = F.size(s) - 1
        equal = F.zip_with(F.slice(s, 1, m), F.slice(s, 2, m), lambda a, b: F.when(b - a < n, F.array(a % n, b % n)))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))

    def spans(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    keyed = F.sort_array(F.transform(windows, lambda h, i: h - h % n + i))
    distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(distinct, F.lit(0).cast("long")).otherwise(let(let(keyed, repeated), spans))


#: The rules every document must pass whatever else is asked of it.
BASE_RULES = (
    Rule("few words", lambda text, words, windows: F.size(words) < 50),
    Rule("repeated phrases", lambda text, words, windows: 100 * count_repeated_words(windows) > 50 * F.size(words)),
)

#: Signs of menus, mark-up, shouting and boilerplate.
STYLE_RULES = (
    Rule("symbols", lambda text, words, windows: 10 * count_symbols(text) > F.size(words)),
    Rule("repeated lines", lambda text, words, windows: 2 * count_repeated_lines(text) > F.size(F.split(text, "\n"))),
    Rule("capitals", lambda text, words, windows: 3 * F.regexp_count(text, F.lit(r"\p{Lu}{3,}+")) > F.size(words)),
    Rule("word length", lambda text, words, windows: F.length(text) > 25 * F.size(words)),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 256) -> list[Rule]:
    """``rules`` by rejections per second on a sample of ``sample_rows`` documents.

    Texts beyond 50,000 characters are left out of the sample, which bounds
    what reaches the driver; they are judged like all others. Without any
    document the rules keep their order.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).alias("text")).where(F.length("text") <= 50_000).limit(sample_rows).collect()
    if not rows:
        return list(rules)
    sample = written(with_words(spark.createDataFrame(rows, "text string"), "text"), "quality-sample")
    gains = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.select(F.count_if(rule.rejects(F.col("text"), F.col(_WORDS), F.col(_WINDOWS)))).head()[0]
        gains[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def cascade(rules: list[Rule], text: Column) -> Column:
    """True for documents that no rule rejects; a rule runs only if those before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(text, F.col(_WORDS), F.col(_WINDOWS)), F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + STYLE_RULES, text: str = "text") -> DataFrame:
    """``docs`` with a boolean column ``kept``, false where a rule rejects the document.

    NULL and empty texts have no words and are rejected by the rule on few
    words. Repeated rows get equal verdicts. A column that is already named
    ``kept`` is replaced; all others pass through.
    """
    verdict = cascade(order_rules(docs, rules, text), F.coalesce(F.col(text), F.lit("")))
    others = [c for c in docs.columns if c != "kept"]
    # As a generated column the verdict is computed once, also where a filter on it follows.
    return with_words(docs, text).select(*others, F.explode_outer(F.array(verdict)).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: the base measures, whether they fail, and the verdict of all rules.

    Reads ``doc_id`` and ``text``. Documents that fail the base rules are not
    asked the others.
    """
    text, words = F.coalesce(F.col("text"), F.lit("")), F.col(_WORDS)
    measured = with_words(docs.select("doc_id", "text"), "text").select(
        "doc_id",
        "text",
        _WORDS,
        _WINDOWS,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count_symbols(text).alias("n_symbols"),
        count_repeated_lines(text).alias("n_dup_lines"),
        count_repeated_words(F.col(_WINDOWS)).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rest = cascade(order_rules(docs, STYLE_RULES), text)
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.when(failed, False).otherwise(rest).alias("kept")
    )
