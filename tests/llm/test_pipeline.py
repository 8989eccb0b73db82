"""What each stage of the corpus pipeline passes on, for documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 9))) for _ in range(300)]
    return "\n".join(" ".join(words[k : k + 12]) for k in range(0, 300, 12))


def test_one_of_each_group_stays_and_none_is_empty(spark):
    near = [prose(2).split() for _ in range(4)]
    for k, words in enumerate(near):
        words[50 * k + 20] = f"other{k}"
    item = " ".join(prose(9).split()[:30])
    texts = [prose(1), prose(1), *(" ".join(words) for words in near), f"{prose(3)}\n{item}", prose(4), None, "", "too short"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)

    class Tables:
        """Gives the benchmark table for its path."""

        read = type("Read", (), {"parquet": staticmethod(lambda path: spark.createDataFrame([(1, item)], "item_id long, text string"))})

    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(Tables, docs, "tables"), "stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert docs.where("text is null or trim(text) = ''").count() == 0
        kept.append({row.doc_id for row in docs.collect()})
    good, uncut, single, clean = kept
    assert good == {0, 1, 2, 3, 4, 5, 6, 7}
    assert uncut == good - {1} and single == {0, 2, 6, 7} and clean == {0, 2, 7}
    assert all(row.n_chars == len(row.text) for row in docs.collect())
