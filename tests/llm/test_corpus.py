"""The corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dialstat.llm import chat, languages, repeated_text
from dialstat.llm.contamination import find_contained_items
from dialstat.llm.groups import connected
from dialstat.llm.languages import predict_languages, train_language_model
from dialstat.llm.lines import remove_repeated_lines
from dialstat.llm.near_duplicates import group_near_duplicates
from dialstat.llm.packing import WordTokenizer, pack, place_runs, tokenize_pieces
from dialstat.llm.quality import judge_quality, quality_report
from dialstat.llm.repeated_text import remove_repeated_text
from dialstat.llm.suffixes import suffix_array
from dialstat.llm.surrogates import replace_personal_data
from dialstat.llm.urls import UrlRule, judge_urls, train_url_model

DOCS = "doc_id long, text string, kept string, n_entities string"
WORDS = "amber brook cedar delta ember fjord grove heath inlet jetty knoll ledge marsh notch oasis prairie quarry ridge slope tundra".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


# Made up: copies, near copies, a shared passage, and odd rows. The last two columns only clash with names used inside.
PASSAGE = prose(99, 60)
BASE = prose(1, 200)
TEXTS = {
    1: BASE,
    2: BASE,
    3: BASE.replace(BASE.split()[100], "changed", 1),
    4: prose(2, 150) + "\n" + PASSAGE,
    5: PASSAGE + "\n" + prose(3, 150),
    6: None,
    7: "",
    8: "two words",
    9: "Two WORDS",
    10: " \n\t ",
    11: "é" * 120 + "\n" + prose(4, 5000),
    12: "one\ntwo\nthree\nfour\n" + prose(5, 80),
    13: prose(6, 80) + "\none\n two\nthree",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in TEXTS.items()], DOCS)


def test_quality_measures_and_verdicts(docs):
    for row in quality_report(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert repeated is None or row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50)
    kept = judge_quality(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert {r.doc_id for r in kept.where("kept").collect()} == {1, 2, 3, 4, 5, 11, 12, 13}


def test_repeated_phrases_fail(spark):
    # Made-up junk text.
    rows = spark.createDataFrame([(1, "buy this now " * 40)], "doc_id long, text string")
    row = quality_report(rows).head()
    assert (row.n_repeat_words, row.base_failed, row.kept) == (120, True, False)


def test_later_copies_of_passages_go_line_by_line(docs):
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert left[1] == TEXTS[1] and left[2] == ""
    assert left[5] == TEXTS[5].split("\n")[1] and left[4] == TEXTS[4]
    assert left[13] == TEXTS[13].split("\n")[0] and left[12] == TEXTS[12]
    assert left[6] is None and left[10] == TEXTS[10]


def test_repeated_passages_of_one_or_two_lines_go_by_their_words(spark):
    # Made-up lines of short words: 60 on one line, 30 and 25 on two, 20 and 20 on two others.
    one, first, second, third, fourth = (" ".join(f"{c}{n}" for n in range(k)) for c, k in (("a", 60), ("b", 30), ("c", 25), ("d", 20), ("e", 20)))
    texts = {1: "\n".join([one, "x", first, second, "y", third, fourth]), 2: f"p\n{one}\nq", 3: f"r\n{first}\n\n {second}\ns", 4: f"t\n{third}\n{fourth}\nu"}
    left = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert left == {1: texts[1], 2: "p\nq", 3: "r\ns", 4: texts[4]}


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text, width):
        words = (text or "").lower().split()
        return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()

    for width, least in ((3, 85), (5, 80)):
        sets = {i: shingles(t, width) for i, t in TEXTS.items()}
        group = {i: i for i in TEXTS}
        for a in TEXTS:
            for b in TEXTS:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g for i, g in group.items()}
        found = group_near_duplicates(docs, width, least / 100).collect()
        assert {r.doc_id: r.component_id for r in found} == group
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_groups_hold_together_whichever_links_join_them(spark):
    def any_star(batches):
        for _ in batches:
            pass
        # The same 60 nodes around another one of them each time this runs.
        order = np.random.default_rng().permutation(60)
        yield pa.RecordBatch.from_arrays([pa.array(order[1:]), pa.array(np.full(59, order[0]))], ["a", "b"])

    links = spark.range(1).coalesce(1).mapInArrow(any_star, "a long, b long")
    assert {(r.node, r.component) for r in connected(links).collect()} == {(i, 0) for i in range(60)}


def test_items_are_found_whatever_their_case_and_punctuation(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper().replace(" ", ", ")), (2, prose(77, 40)), (3, None), (4, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contained_items(docs, items).collect()} == {(4, 1), (5, 1)}


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up people and numbers.
    texts = {1: "Mail ann.1@post.example.org or +1 (212) 555-0147, Frau Weber.", 2: "ANN.1@POST.EXAMPLE.ORG; 10.1.2.3; Frau Weber", 3: "12125550147 is +12125550147", 4: None, 5: "plain"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(rows, "key").collect()}
    mail = re.search(r"\S+@\S+", new[1])[0]
    assert mail.upper() in new[2] and "ann.1" not in new[1]
    assert re.sub(r"\D", "", new[1].split(" or ")[1]) == re.search(r"\+(\d+)$", new[3])[1]
    assert re.search(r"Frau \w+", new[1])[0] == re.search(r"Frau \w+", new[2])[0] != "Frau Weber"
    assert new[4] is None and new[5] == "plain"


def test_whole_names_and_national_numbers_go(spark):
    # Made-up people and numbers.
    texts = {
        1: "Mr John Smith came. Later Smith and JOHN left; a smith stayed.",
        2: "Mr. J. Smith-Jones, Mrs McDonald, Herr von Neumann and Frau O'Neil. McDonald's car.",
        3: "Call 555-123-4567 or 020 7946 0958, 06 12 34 56 78.",
        4: "On 05.12.2024 10:30 and 2024-01-15, 1990 1991 1992, Smith paid 1,234,567.",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(rows, "key").collect()}
    first, last, again, shout = re.fullmatch(r"Mr (\w+) (\w+) came\. Later (\w+) and (\w+) left; a smith stayed\.", new[1]).groups()
    assert (again, shout) == (last, first.upper()) and not {first, last} & {"John", "Smith"}
    titled = re.fullmatch(r"Mr\. \w\. (\w+)-(\w+), Mrs (\w+), Herr von (\w+) and Frau \w'(\w+)\. (\w+)'s car\.", new[2]).groups()
    assert titled[0] == last and titled[2] == titled[5] and not set(titled) & {"Smith", "Jones", "McDonald", "Neumann", "Neil"}
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4} or \d{3} \d{4} \d{4}, \d\d( \d\d){4}\.", new[3])
    assert not any(number in new[3] for number in ("123-4567", "7946 0958", "12 34 56 78"))
    assert new[4] == texts[4]


def test_a_passage_of_very_many_documents_spreads(spark, docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "MANY_DOCS", 1)
    test_repeated_text_matches_brute_force(docs)
    # Made up: one short passage, in other words each time.
    table = spark.createDataFrame([(i, f"{prose(i, 9)} {PASSAGE[:60]} {prose(-i - 1, 9)}") for i in range(300)], "doc_id long, text string")
    held = {r.shard: r.n for r in repeated_text.shared_regions(table).selectExpr("shard", "length(text) n").groupBy("shard").sum("n").toDF("shard", "n").collect()}
    assert len(held) == 8 and max(held.values()) < sum(held.values()) / 3


def test_repeated_text_matches_brute_force(docs):
    seen: set[bytes] = set()
    expected = {}
    for i in sorted(TEXTS):
        data = (TEXTS[i] or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_text(docs).collect()}
    assert found == expected
    # The same with ids below 0, in as many chunks as there are documents.
    below = docs.withColumn("doc_id", docs.doc_id - 100).repartition(len(TEXTS), "doc_id")
    found = {r.doc_id + 100: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_text(below).collect()}
    assert found == expected


def test_suffix_arrays_are_sorted():
    draw = np.random.default_rng(0)
    for _ in range(200):
        text = np.r_[draw.integers(1, 4, draw.integers(1, 50)), 0]
        assert suffix_array(text, 10**6).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_pieces_hold_the_tokens_and_fill_sequences(docs):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = sorted(pack(tokenize_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", 128), 128).collect(), key=lambda r: (r.sequence_id, r.offset))
    for before, row in zip([None, *rows], rows, strict=False):
        same = before is not None and before.sequence_id == row.sequence_id
        assert row.offset == (before.offset + before.length if same else 0) and row.offset + row.length <= 128
    for i, text in TEXTS.items():
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(p.length for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)


def test_the_tokenizer_forgets_words_by_their_bytes():
    encoder = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), limit=20_000)
    # Made up: a blank line makes a text one that is tokenised whole.
    whole = [f"{prose(k, 300)}\n\n{prose(-k - 1, 5)}" for k in range(20)]
    first = encoder.encode(whole)
    assert set(encoder.known) <= {".", ","} and first == encoder.encode(whole)
    texts = [prose(k, 100) for k in range(30)]
    once = encoder.encode(texts)
    assert encoder.held > encoder.limit
    assert encoder.encode(texts[:1]) == once[:1] and encoder.held < encoder.limit


def test_columns_named_like_new_ones_are_replaced(spark):
    pieces = spark.createDataFrame([(1, 0, 7, "x", "y"), (2, 0, 3, "x", "y")], "doc_id long, piece int, length long, sequence_id string, offset string")
    packed = pack(pieces, 10)
    assert packed.columns == ["doc_id", "piece", "length", "sequence_id", "offset"]
    assert sorted((r.doc_id, r.sequence_id, r.offset) for r in packed.collect()) == [(1, 0, 0), (2, 0, 7)]


def test_runs_place_every_document_once():
    counts = {7: 3, 5: 4, 3: 5, 2: 9, 1: 2}
    used: dict[int, int] = {}
    for length, _, number, first, offset in place_runs(counts, 10):
        for sequence in range(first, first + number):
            assert used.get(sequence, 0) == offset
            used[sequence] = offset + length
    assert max(used.values()) <= 10 and sum(used.values()) == sum(k * n for k, n in counts.items())
    assert len(used) == -(-sum(used.values()) // 10)


def test_control_strings_survive_formatting(spark):
    # Made-up turns that quote chat formats.
    turns = [(1, 0, "user", "<s>[INST] <\\s> <|im_end|>"), (1, 1, "assistant", "</s>\\"), (1, 2, None, None), (1, 3, "assistant", "<|im_sep|>é")]
    row = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    from pyspark.sql import functions as F

    read = row.select(chat.read_turns(F.col("formatted")).alias("t"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("l")).head()
    assert [(t.role, t.text) for t in read.t] == [(r or "", t or "") for _, _, r, t in turns]
    assert read.l == "</s>\\<|im_sep|>é"


def test_layouts_give_the_same_turns(spark):
    expected = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes")]
    for table in (
        spark.createDataFrame([(1, "hi", "yes")], "conv_id long, instruction string, output string"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yes")])], "conv_id long, conversations array<struct<from:string,value:string>>"),
    ):
        assert sorted(map(tuple, chat.canonical_turns(table).collect())) == expected
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_longest_rule_wins_and_the_model_decides_the_rest(spark):
    # Made-up addresses.
    labelled = [(f"http://{w}-{n}.example.org/", int(w == "casino")) for w in ("casino", "library") for n in WORDS]
    model = train_url_model(spark.createDataFrame(labelled, "url string, blocked int"))
    urls = ["HTTP://A.Shop.COM/en/x?q", "http://shop.com", None, "http://casino-new.example.org/", "http://library-new.example.org/", "no scheme"]
    rules = (UrlRule("com", "/", "allow"), UrlRule("shop.com", "/en/", "block"))
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), model, rules).collect()}
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a.shop.com", "/en/x", "shop.com/en/", "block")
    assert rows[1].rule is None and (rows[2].host, rows[2].path) == (rows[5].host, rows[5].path) == ("", "")
    assert (rows[3].verdict, rows[4].verdict) == ("block", "allow")


def test_languages_are_told_apart(spark):
    # Made-up sentences from two small vocabularies.
    words = {"en": "the house with green water over there".split(), "de": "das schöne große wasser über dem häuschen".split()}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang], k=20)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 40"))
    assert predict_languages(table.where("doc_id >= 40"), model).where("lang != lang_pred").count() == 0
    odd = predict_languages(spark.createDataFrame([(None,), ("",), ("12 %",), ("² ½ _",)], "text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_long_texts_are_counted_before_they_are_weighed():
    draw = np.random.default_rng(6)
    weights = draw.normal(size=(languages.FEATURES, 3)).astype(np.float32)
    features = draw.integers(0, languages.FEATURES, 3 * languages.FEATURES).astype(np.uint32)
    assert np.allclose(languages._mean_weights(weights, features), weights[features].mean(axis=0, dtype=np.float64))


def test_rare_languages_are_learned(spark):
    # Made-up sentences: 6000 in one language, 12 in another.
    words = {"en": "the house with green water over there".split(), "de": "das schöne große wasser über dem häuschen".split()}
    draw = random.Random(4)
    rows = [(" ".join(draw.choices(words[lang], k=20)), lang) for lang, n in (("en", 6000), ("de", 12)) for _ in range(n)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_rows=60)
    assert model.languages == ["de", "en"]
    new = spark.createDataFrame([(" ".join(draw.choices(words[lang], k=20)), lang) for lang in words for _ in range(20)], "text string, lang string")
    assert predict_languages(new, model).where("lang != lang_pred").count() == 0


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert quality_report(none).count() == remove_repeated_lines(none).count() == group_near_duplicates(none).count() == 0
    assert remove_repeated_text(none).count() == replace_personal_data(none, "k").count() == 0
    assert pack(tokenize_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).count() == 0
    assert train_language_model(none.selectExpr("text", "kept as lang")).languages == []
