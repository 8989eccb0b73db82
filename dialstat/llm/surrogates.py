"""Replaces personal data by surrogates of the same kind.

Detected are e-mail addresses, IP addresses, phone and card numbers, access
keys, and names that follow a title. Each part of such a name is an entity of its
own and goes wherever else the document has it, with or without a title. Every entity of the corpus gets one
surrogate, derived from a secret key: letters stand for letters and digits for
digits, names keep their script and the gender of the title. The same entity
gets the same surrogate wherever and however it is written, so texts stay
coherent. Surrogates that two entities would share, or that are themselves
entities of the corpus, are drawn anew until all are distinct.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import let, written, written_for_join

_MEN = "Mr|Herr|Monsieur|Señor|Господин"
_WOMEN = "Mrs|Ms|Frau|Madame|Señora|Госпожа"

_PARTICLES = "von|van|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|zu|bin|al|el"
_NAME = r"\p{Lu}(?:['’-]?[\p{L}\p{M}]++)++"
#: Common groupings of national numbers: those with a leading zero, then those without.
_NATIONAL = "|".join(
    (
        r"(?=(?:[ .-]?\d){9})(?!\d\d[.-]\d\d[.-](?:\d\d){1,2}(?![.\d-]))0\d{1,4}(?:[ .-]\d{2,4}){2,4}",
        r"0\d{2,5}[ /-]\d{5,8}",
        r"(?:[178][ .-])?\d{3}[ .-]\d{3,4}[ .-](?:\d{4}|\d{2}[ .-]\d{2})",
        r"\d{3}[ -]\d{3}[ -]\d{3}",
        r"[6-9]\d{4}[ -]\d{5}",
        r"\d{2} 9\d{4}-\d{4}",
    )
)

#: What each kind looks like. A look-behind in front of each pattern lets it start at the edge of a word only.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)+\p{L}{2,}+",
    "ip": r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    rf"|(?<![\p{{L}}\p{{N}}+])(?<!\d[.,-])(?:{_NATIONAL})(?![\p{{L}}\p{{N}}])",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]{20,}+(?!\p{L})",
    "name": rf"(?<!\p{{L}})(?:{_MEN}|{_WOMEN})\.? (?:(?:\p{{Lu}}(?:\. ?| )|(?:{_PARTICLES}) |{_NAME} ){{0,5}}{_NAME}|\p{{Lu}}(?!\p{{L}}))",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _cores(kind: Column, value: Column) -> Column:
    """What tells entities from others: digits of numbers, lower case of the rest, of names each part with the gender of the title."""
    parts = F.regexp_extract_all(_untitled(value), F.lit(r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]*+"), F.lit(0))
    return F.when(kind == "name", F.transform(parts, lambda part: F.concat(_gender(value), F.lower(part)))).otherwise(
        F.array(F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value)))
    )


def _gender(name: Column) -> Column:
    return F.when(name.rlike(f"^(?:{_WOMEN})\\b"), F.lit("w ")).otherwise(F.lit("m "))


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, r"^\S+ ", "")


def _renamed(text: Column, names: Column, find: Callable[[Column, Column], Column], least: int) -> Column:
    """``text`` with surrogates for its capitalised words of ``least`` letters or more that ``find`` finds in ``names``."""

    def word(w: Column) -> Column:
        new = F.substring(find(names, F.lower(w)), 3, 100)
        written = F.when(F.length(w) == 1, F.upper(F.substring(new, 1, 1))).when(w == F.upper(w), F.upper(new)).otherwise(F.initcap(new))
        return F.when((F.length(w) >= least) & (w != F.lower(w)), F.coalesce(written, w)).otherwise(w)

    edges = r"(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])|(?<![\p{L}\p{M}])(?=[\p{L}\p{M}])"
    return F.array_join(F.transform(F.split(text, edges), word), "")


def _surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The replacement of a core, in the same form."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, core, attempt.cast("string")), 256)

    def drawn(alphabet: str, i: Column) -> Column:
        return F.substring(F.translate(digest, "0123456789abcdef", alphabet), i % 64 + 1, F.lit(1))

    def letter(i: Column) -> Column:
        return F.when(core.rlike(r"\p{IsCyrillic}"), drawn("бвгдежзиклмнопрс", i)).otherwise(drawn("abcdefghiklmnopr", i))

    hexadecimal = (kind == "secret") & core.rlike("^[0-9a-f]+$")
    last_dot = F.when(kind == "email", F.length(F.substring_index(core, ".", -1))).otherwise(0)
    copied = F.length(core) - last_dot
    mapped = F.transform(
        F.split(core, ""),
        lambda c, i: F.when((i >= copied) | ((i == 0) & kind.isin("phone", "card")), c)
        .when(c.rlike(r"\d"), drawn("0123456789012345", i))
        .when(c.rlike(r"\p{L}"), F.when(hexadecimal, drawn("abcdefabcdefabcd", i)).otherwise(letter(i)))
        .otherwise(c),
    )
    octets = F.transform(F.split(core, r"\."), lambda _, i: F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10))
    cyrillic = core.rlike(r"\p{IsCyrillic}")

    def syllables(first: str, second: str) -> Column:
        return F.concat(*[part for i in range(3) for part in (drawn(first, F.lit(2 * i)), drawn(second, F.lit(2 * i + 1)))])

    ending = F.when(cyrillic, F.when(core.startswith("w "), F.lit("ва")).otherwise(F.lit("в"))).otherwise(
        F.when(core.startswith("w "), F.lit("a")).otherwise(F.lit("n"))
    )
    name = F.concat(F.substring(core, 1, 2), F.when(cyrillic, syllables("бвгдзклмнпрстфхш", "аеиоуаеиоуаеиоуа")).otherwise(syllables("bdfghklmnprstvwz", "aeiouaeiouaeioua")), ending)
    return F.when(kind == "ip", F.array_join(octets, ".")).when(kind == "name", name).otherwise(F.array_join(mapped, ""))


def _in_form(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate written the way ``value`` is: its separators, its case. Names stay for later."""
    digits = F.transform(
        F.split(value, ""),
        lambda c, i: F.when(c.rlike(r"\d"), F.substring(surrogate, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c),
    )
    return (
        F.when(kind.isin("phone", "card"), F.array_join(digits, ""))
        .when(kind == "name", value)
        .when(value == F.upper(value), F.upper(surrogate))
        .otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for every distinct ``(kind, core)``; returns ``kind, core, surrogate``."""
    attempt = F.col("attempt")
    table = written(
        entities.select("kind", "core").distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(F.col("kind"), F.col("core"), attempt, key)),
        "surrogates",
    )
    while True:
        # The smallest core keeps a shared surrogate; an entity of the corpus is nobody's surrogate.
        owner = table.groupBy("kind", "surrogate").agg(F.min("core").alias("owner"))
        real = table.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("real"))
        again = F.coalesce(F.col("real"), F.lit(False)) | (F.col("owner") != F.col("core"))
        checked = written(table.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn("again", again).drop("owner", "real"), "surrogates")
        if not checked.where("again").head(1):
            return checked.select("kind", "core", "surrogate")
        retry = F.when(F.col("again"), attempt + 1).otherwise(attempt)
        table = written(
            checked.withColumn("attempt", retry)
            .withColumn("surrogate", F.when(F.col("again"), _surrogate(F.col("kind"), F.col("core"), attempt, key)).otherwise(F.col("surrogate")))
            .select("kind", "core", "attempt", "surrogate"),
            "surrogates",
        )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in place of the personal data in ``text``, and ``n_entities``.

    ``n_entities`` counts what was detected, not the further mentions of a name.
    Capitalised words right after a titled name count as parts of it.
    Texts without any, NULL and empty ones stay as they are. Equal rows get
    equal results. All columns pass through; one named ``n_entities`` is
    replaced. Whoever holds ``key`` can repeat the replacement.
    """
    row = F.xxhash64("doc_id", "text")
    found = written(
        docs.select(row.alias("row"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("values")).select("row", F.posexplode_outer("values").alias("at", "value")).where(F.col("value").isNotNull()).distinct(),
        "entities",
    )
    entities = found.withColumn("kind", _kind(F.col("value"))).withColumn("core", F.explode(_cores(F.col("kind"), F.col("value"))))
    is_name = F.col("kind") == "name"
    replaced = entities.join(assign_surrogates(entities, key), ["kind", "core"]).select(
        "row",
        F.struct("at", _in_form(F.col("kind"), F.col("value"), F.col("surrogate")).alias("new"), is_name.alias("is_name")).alias("new"),
        F.when(is_name, F.struct("core", "surrogate")).alias("name"),
    )
    per_row = written_for_join(
        replaced.groupBy(F.col("row").alias("__row")).agg(
            F.sort_array(F.collect_set("new")).alias("__new"), F.map_from_entries(F.collect_set("name")).alias("__names")
        ),
        "replacements",
    )
    names = F.col("__names")

    def mentions(piece: Column) -> Column:
        either = _renamed(piece, names, lambda known, w: F.coalesce(known[F.concat(F.lit("m "), w)], known[F.concat(F.lit("w "), w)]), 2)
        return F.when(F.size(names) > 0, either).otherwise(piece)

    def entity(found: Column) -> Column:
        value = found["new"]
        titled = _renamed(_untitled(value), names, lambda known, w: known[F.concat(_gender(value), w)], 1)
        return F.when(found["is_name"], F.concat(F.substring_index(value, " ", 1), F.lit(" "), titled)).otherwise(value)

    pieces = F.split("text", ANY)
    filled = let(pieces, lambda p: F.array_join(F.transform(p, lambda piece, i: F.concat(mentions(piece), F.coalesce(entity(F.get("__new", i)), F.lit("")))), ""))
    return (
        docs.withColumn("__row", row)
        .join(per_row, "__row", "left")
        .withColumn("text", F.when(F.col("__new").isNull(), F.col("text")).otherwise(filled))
        .select(*[c for c in docs.columns if c != "n_entities"], F.coalesce(F.size("__new"), F.lit(0)).alias("n_entities"))
    )
