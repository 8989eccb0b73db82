"""Turns conversations of any known layout into one training format.

Data sets store conversations in different shapes: one row per message, a list
of messages, an instruction with its answer. The nested field paths of a table
are hashed to a fingerprint, which selects a declarative mapping from that
layout to canonical turns (``conv_id, turn, role, text``). The turns are then
written into one text per conversation, with a mask over what the model is to
learn.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that this or another chat format reads as commands.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")

#: The first character of a control string, with any backslashes and the rest of the string after it.
_CONTROL_START = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaves, e.g. ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """A hash of the field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """Where the turns of a layout are.

    ``messages`` names a list of messages, and ``role`` and ``text`` their
    fields. Without it each row is one message. ``fixed`` instead lists columns
    that each hold one message of a known role.
    """

    paths: tuple[str, ...]
    role: str = ""
    text: str = ""
    messages: str = ""
    fixed: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "role", "text"),
    Layout(("conv_id", "messages[].role", "messages[].content"), "role", "content", "messages"),
    Layout(("conv_id", "conversations[].from", "conversations[].value"), "from", "value", "conversations"),
    Layout(("conv_id", "prompt", "completion"), fixed=(("prompt", "user"), ("completion", "assistant"))),
    Layout(("conv_id", "prompt", "response"), fixed=(("prompt", "user"), ("response", "assistant"))),
    Layout(("conv_id", "instruction", "output"), fixed=(("instruction", "user"), ("output", "assistant"))),
    Layout(("conv_id", "system", "instruction", "output"), fixed=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)
_BY_FINGERPRINT = {fingerprint(list(layout.paths)): layout for layout in LAYOUTS}

#: Names that some data sets use for the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def canonical_turns(table: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of a table in any known layout.

    Columns whose names start with an underscore are ignored. An unknown layout
    raises ``ValueError`` with its paths.
    """
    table = table.select([c for c in table.columns if not c.startswith("_")])
    paths = field_paths(table.schema)
    layout = _BY_FINGERPRINT.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no mapping for the fields {sorted(paths)}")
    if layout.messages:
        rows = table.select("conv_id", F.posexplode(layout.messages).alias("turn", "m"))
        turns = rows.select("conv_id", F.col("turn").cast("long"), F.col("m")[layout.role].alias("role"), F.col("m")[layout.text].alias("text"))
    elif layout.fixed:
        messages = F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("text")) for column, role in layout.fixed])
        turns = table.select("conv_id", F.posexplode(messages).alias("turn", "m")).select("conv_id", F.col("turn").cast("long"), "m.role", "m.text")
    else:
        turns = table.select("conv_id", F.col("turn").cast("long"), F.col(layout.role).alias("role"), F.col(layout.text).alias("text"))
    return turns.replace(ROLE_NAMES, subset=["role"]) if layout.messages else turns


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets a backslash after its first character."""
    return F.regexp_replace(text, f"({_CONTROL_START})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"({_CONTROL_START.replace('(?=', '(?=' + chr(92) * 2)})\\", "$1")


def format_conversations(table: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and its ``loss_spans``.

    A span (``start``, ``length``, in code points) covers the text of one
    assistant turn. Turns stand in the order of ``turn``; equal numbers are
    ordered by role and text, so repeated rows give repeated turns. NULL roles
    and texts count as empty. An empty table gives no rows.
    """
    turns = canonical_turns(table).select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")
        ),
    )
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        length = F.length(part["body"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"), F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return grouped.select("conv_id", parts.alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", begin, add)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) written in a formatted text."""
    blocks = F.filter(F.split(formatted, re.escape(END)), lambda b: b != "")
    inner = F.transform(blocks, lambda b: F.split(F.substring(b, F.lit(len(START) + 1), F.length(b)), re.escape(MIDDLE)))
    return F.transform(inner, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(table: DataFrame) -> DataFrame:
    """Formats ``table`` and reads the result back: counts and hashes to compare corpora by."""
    read = format_conversations(table).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
