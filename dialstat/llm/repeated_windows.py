"""Removes passages of words that documents with smaller ids have as well.

Every window of 13 words gets a Rabin-Karp hash: a polynomial over the hashes
of its words, found for all windows of a text from running sums. Spark deals
the hashes to buckets, where equal ones meet and each is counted down to the
smallest document that has it. In all other documents the window goes, and
windows that touch or overlap merge into one removed interval.

Texts are hashed some megabytes at a time. Of a window that several texts there
have, only the first is sent, so a passage that a third of all documents share
reaches its bucket as one entry for every few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.groups import runs_of
from dialstat.llm.shared import written_for_join

#: Texts are hashed together up to this many bytes.
CHUNK = 8_000_000
#: Places are sent as a block number for many and 15 bits for each.
BLOCK_BITS = 15
# Odd numbers with mixed bits: bases of the two polynomials, and multipliers for mixing.
_BASE, _OTHER_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_B, _C = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def _text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts: the first one's row, their bytes, and where each starts in these."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK, side="right")) - 1)
        yield a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts in ``data``, and how many words come before each text."""
    solid = (data != 32) & ((data - np.uint8(9)) > 4)
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(first)
    size = np.flatnonzero(last) + 1 - start
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = _mixed((eight[start] & _LOW_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * _C)
    long, done = np.flatnonzero(size > 8), 8
    while len(long):
        out[long] = _mixed(out[long] * _B ^ (eight[start[long] + done] & _LOW_BYTES[np.minimum(size[long] - done, 8)]))
        done += 8
        long = long[size[long] > done]
    return out, np.searchsorted(start, edges)


def window_hashes(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """The polynomial hash of every ``width`` neighbouring words, modulo 2 to the 64th."""

    def powers(of: int) -> np.ndarray:
        out = np.full(len(words), of, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base), out=sums[1:])
    return (sums[width:] - sums[:-width]) * powers(pow(base, -1, 1 << 64))[: len(sums) - width]


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


_SENT = "bucket int, known boolean, ids array<long>, tags array<int>, blocks array<int>, sizes array<int>, places array<short>, hashes array<long>"


def _send(bucket: np.ndarray, known: bool, ids: np.ndarray, tags: np.ndarray, place: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket. Neighbouring windows of one text share its id and tag."""
    by = np.argsort(bucket, kind="stable")
    bucket, ids, tags, place = bucket[by], ids[by], tags[by], place[by]
    block = place >> BLOCK_BITS
    new_row = np.r_[True, bucket[1:] != bucket[:-1]]
    runs = np.flatnonzero(new_row | np.r_[True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]) | (block[1:] != block[:-1])])
    rows = np.flatnonzero(new_row)
    cuts = np.r_[rows, len(bucket)]
    run_cuts = np.r_[np.searchsorted(runs, rows), len(runs)]
    columns = [
        pa.array(bucket[rows].astype(np.int32)),
        pa.array(np.full(len(rows), known)),
        _lists(ids[runs], run_cuts, pa.int64()),
        _lists(tags[runs], run_cuts, pa.int32()),
        _lists(block[runs].astype(np.int32), run_cuts, pa.int32()),
        _lists(np.diff(np.r_[runs, len(bucket)]).astype(np.int32), run_cuts, pa.int32()),
        _lists((place & (1 << BLOCK_BITS) - 1).astype(np.int16), cuts, pa.int16()),
        _lists(np.zeros(0, np.int64), np.zeros_like(cuts), pa.int64()) if hashes is None else _lists(hashes[by].view(np.int64), cuts, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "known", "ids", "tags", "blocks", "sizes", "places", "hashes"])


def _by_text(ids: np.ndarray, buckets: int) -> np.ndarray:
    return ((_mixed(ids.view(np.uint64)) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _hash_windows(width: int, buckets: int):
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, data, edges in _text_chunks(batch.column(2)):
                words, before = word_hashes(data, edges)
                if len(words) < width:
                    continue
                text = np.repeat(np.arange(len(edges) - 1), np.diff(before))[: len(words) - width + 1]
                whole = np.arange(len(text)) + width <= before[text + 1]
                hashes = window_hashes(words, width, _BASE)[whole]
                bucket = ((window_hashes(words, width, _OTHER_BASE)[whole] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                place, text = (np.arange(len(text)) - before[text])[whole], row + text[whole]
                owner, tag = ids[text], tags[text]
                if not len(hashes):
                    continue
                # The texts come in order of their ids, so the first text that has a window has the smallest id here.
                order = np.argsort(hashes, kind="stable")
                starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
                later = np.zeros(len(hashes), bool)
                later[order] = owner[order] > np.repeat(owner[order[starts]], np.diff(np.r_[starts, len(order)]))
                yield _send(bucket[~later], False, owner[~later], tag[~later], place[~later], hashes[~later])
                if later.any():
                    # These go for certain. They need not meet others, so they are dealt by their texts.
                    yield _send(_by_text(owner[later], buckets), True, owner[later], tag[later], place[later])

    return hash_texts


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id, tag and place of every window that was sent in these rows."""
    sizes = _values(rows.column("sizes"))
    ids, tags, blocks = (np.repeat(_values(rows.column(c)), sizes) for c in ("ids", "tags", "blocks"))
    return ids, tags, blocks.astype(np.int64) << BLOCK_BITS | _values(rows.column("places"))


def _find_repeats(buckets: int):
    """The windows that a text with a smaller id has too, dealt by their texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, ["bucket", "known"]):
            ids, tags, place = _windows(rows)
            if not rows.column("known")[0].as_py():
                hashes = _values(rows.column("hashes"))
                order = np.argsort(hashes)
                starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
                least = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.r_[starts, len(order)]))
                gone = np.sort(order[ids[order] > least])
                ids, tags, place = ids[gone], tags[gone], place[gone]
            if len(ids):
                yield _send(_by_text(ids, buckets), True, ids, tags, place)

    return find


def _merge(width: int):
    """Windows that overlap or touch become one interval, as (first word, word after the last)."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, ["bucket"]):
            ids, tags, place = _windows(rows)
            order = np.lexsort((place, tags, ids))
            ids, tags, place = ids[order], tags[order], place[order]
            new_text = np.r_[True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])]
            first = np.flatnonzero(new_text | np.r_[True, place[1:] > place[:-1] + width])
            last = np.r_[first[1:], len(ids)] - 1
            texts = np.flatnonzero(new_text)
            spans = pa.StructArray.from_arrays([pa.array(place[first].astype(np.int32)), pa.array((place[last] + width).astype(np.int32))], ["first", "last"])
            cuts = pa.array(np.r_[np.searchsorted(first, texts), len(first)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ids[texts]), pa.array(tags[texts]), pa.ListArray.from_arrays(cuts, spans)], ["doc_id", "tag", "spans"])

    return merge


def _tagged(docs: DataFrame) -> DataFrame:
    """The texts with their ids and a tag that tells texts of one id apart."""
    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("tag"), "text")


def repeated_intervals(docs: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id``, ``tag`` (of the text) and ``spans``: the words of each document that go, as ``first`` (from 0) and ``last`` (exclusive).

    Documents that keep all words have no row.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = _tagged(docs).where("doc_id is not null and text is not null")
    # In a fixed order, so that a task that runs again sends the same windows.
    sent = texts.sortWithinPartitions("doc_id", "tag").mapInArrow(_hash_windows(width, parts), _SENT)
    gone = sent.repartition(parts, "bucket").sortWithinPartitions("bucket", "known").mapInArrow(_find_repeats(parts), _SENT)
    return gone.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_merge(width), "doc_id long, tag int, spans array<struct<first:int,last:int>>")


def remove_repeated_windows(docs: DataFrame, width: int = 13) -> DataFrame:
    """What is left of every document: ``doc_id, n_words, n_removed, n_spans, kept``.

    Reads ``doc_id`` and ``text``; other columns are ignored, whatever their
    names. Words are what stands between runs of ASCII white space. A word goes
    if any window of ``width`` words over it also starts in a document with a
    smaller id; windows are judged on the input. ``kept`` has the other words,
    joined by one space, and ``n_spans`` counts the removed intervals.

    NULL texts count as empty, and texts of fewer than ``width`` words stay
    whole. Documents without an id stay whole too and take nothing from others.
    Rows with one id take nothing from each other, whether their texts are equal
    or not. Windows count as equal if their hashes are: 64 bits, and as many more
    as tell the buckets apart.
    """
    spans = written_for_join(repeated_intervals(docs, width), "repeated-intervals")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, n_spans, kept = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(words))
                for span in reversed(found or ()):
                    del words[span["first"] : span["last"]]
                n_removed.append(n_words[-1] - len(words))
                n_spans.append(len(found or ()))
                kept.append(b" ".join(words))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (n_words, n_removed, n_spans)), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "n_spans", "kept"])

    joined = _tagged(docs).join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, n_spans long, kept string")
