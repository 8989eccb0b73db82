"""Removal of repeated word windows, against a plain version over all windows."""

from __future__ import annotations

import random

import numpy as np

from dialstat.llm import repeated_windows
from dialstat.llm.repeated_windows import remove_repeated_windows, window_hashes, word_hashes

COLUMNS = "doc_id long, text string, kept string, tag string, spans int"


def plain(texts, width):
    """What is left of each text, given as (id, text) in any order."""
    words = [(i, (t or "").encode().split()) for i, t in texts]
    first = {}
    for i, ws in sorted(words, key=lambda row: row[0]):
        for k in range(len(ws) - width + 1):
            first.setdefault(tuple(ws[k : k + width]), i)
    out = []
    for i, ws in words:
        gone = set()
        for k in range(len(ws) - width + 1):
            if first[tuple(ws[k : k + width])] < i:
                gone.update(range(k, k + width))
        kept = b" ".join(w for k, w in enumerate(ws) if k not in gone).decode()
        out.append((i, len(ws), len(gone), sum(k - 1 not in gone for k in gone), kept))
    return sorted(out)


def found(spark, texts, width, parts=3):
    table = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], COLUMNS).repartition(parts, "doc_id")
    rows = remove_repeated_windows(table, width)
    assert rows.columns == ["doc_id", "n_words", "n_removed", "n_spans", "kept"]
    return sorted(map(tuple, rows.collect()))


def made_up_texts():
    draw = random.Random(5)
    common = [" ".join(draw.choice("abcdefgh") * draw.randint(1, 12) for _ in range(draw.randint(3, 40))) for _ in range(6)]
    gaps = (" ", "\n", "  \t", "\x0b\r\n")
    texts = [(i - 40, draw.choice(gaps).join(draw.choice([*common, f"own{i}", "é ü 漢字" * 3]) for _ in range(draw.randint(0, 9)))) for i in range(90)]
    return [*texts, (200, None), (201, ""), (202, " \n "), (203, "word"), (204, texts[7][1]), (204, texts[7][1]), (205, common[0]), (205, f"x {common[0]}"), (206, "\xa0".join("abcdefghij"))]


def test_equals_plain_version(spark, monkeypatch):
    texts = made_up_texts()
    for chunk in (300, 8_000_000):
        monkeypatch.setattr(repeated_windows, "CHUNK", chunk)
        for width in (3, 13):
            assert found(spark, texts, width) == plain(texts, width)


def test_long_texts_and_passages_that_all_share(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    long = " ".join(f"w{k}" for k in range(70_000))
    texts = [(1, long), (2, f"start {long[-3000:]}"), *((i, f"{i} a{i} {passage} b{i}") for i in range(3, 300))]
    assert found(spark, texts, 13) == plain(texts, 13)


def test_empty_tables_and_missing_ids(spark):
    assert found(spark, [], 13) == []
    words = " ".join("abcdefghijklmnop")
    rows = remove_repeated_windows(spark.createDataFrame([(None, words), (3, words), (4, words)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {None: 0, 3: 0, 4: 16}


def test_hashes_tell_words_and_orders_apart():
    text = b"one two three two one  twotwo two a\x00 a"
    words, before = word_hashes(np.frombuffer(text, np.uint8), np.array([0, 9, 9, len(text)]))
    assert before.tolist() == [0, 3, 3, 11] or before.tolist() == [0, 3, 3, 10]
    whole, _ = word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    names = text.split()
    assert {(a == b) == (x == y) for a, x in zip(names, whole, strict=True) for b, y in zip(names, whole, strict=True)} == {True}
    pairs = window_hashes(whole, 2, 0x9E3779B97F4A7C15)
    assert len(set(pairs.tolist())) == len({*zip(names, names[1:], strict=False)})
