"""Removes byte strings that documents with smaller ids have as well.

Every string of 50 bytes has a key: the smallest hash of the 16-byte strings in
it. Equal strings have equal keys, wherever they stand, and neighbouring
strings mostly share theirs. So the corpus is first reduced to its keys, of
which only those found in more than one document matter. The text around these
is dealt out by key and sorted with suffix arrays, one per shard. There, equal
strings are neighbours, and all but those of the smallest document go. Where very
many documents have a key, its strings are dealt out one by one, by a hash of the
whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.groups import runs_of
from dialstat.llm.shared import written_for_join
from dialstat.llm.suffixes import load_words, suffix_array

PART = 16
#: Documents are worked on together up to this many bytes.
CHUNK = 4_000_000
#: Shards are sorted up to about this many bytes at a time.
SHARD = 4_000_000
#: The strings of a key are dealt out one by one if more documents than this have it: their text would fill a shard.
MANY_DOCS = SHARD // 70
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of rows: the first row, the bytes of their texts, and where each text starts in them."""
    column = batch.column(1)
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK, side="right")) - 1)
        yield a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b


def _key_runs(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one key: their text's number, first start, number and key."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    words = load_words(data)
    hashes = (words[: len(data) - PART + 1] * _A) ^ ((words[8 : len(data) - PART + 9] + _C) * _B)
    hashes ^= hashes >> np.uint64(31)
    hashes *= _C
    width, reach = length - PART + 1, 1
    while reach * 2 <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    if width > reach:
        hashes = np.minimum(hashes[: reach - width], hashes[width - reach :])
    # A run ends where the key changes, where a text ends, and where no whole string fits any more.
    breaks = np.zeros(len(hashes) + 1, bool)
    breaks[1:-1] = hashes[1:] != hashes[:-1]
    last = np.maximum(edges[1:] - length + 1, edges[:-1])
    for cut in (edges[:-1], last):
        breaks[cut[cut < len(hashes)]] = True
    breaks[0] = breaks[-1] = True
    at = np.flatnonzero(breaks)
    start, number = at[:-1], np.diff(at)
    text = np.searchsorted(edges, start, side="right") - 1
    fits = start < last[text]
    return text[fits], start[fits], number[fits], hashes[start[fits]]


def _codes(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key in the upper half of a number, 32 bits of the key in the lower."""
    mixed = keys * _A
    return ((mixed >> np.uint64(33)) % np.uint64(buckets) << np.uint64(32) | (mixed ^ keys) & np.uint64(0xFFFFFFFF)).astype(np.int64)


_KEYS = "bucket int, known boolean, codes binary, ids binary, several binary"


def _collect_keys(length: int, buckets: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, edges in _chunks(batch):
                text, _, _, keys = _key_runs(data, edges, length)
                codes, docs = _distinct(_codes(keys, buckets), ids[first + text])
                starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)
                several = np.diff(np.r_[starts, len(codes)]) > 1
                # Keys that several of these documents have go out once, marked as such.
                single = docs[starts]
                rows = []
                into = codes[starts] >> 32
                cuts = np.flatnonzero(np.r_[True, into[1:] != into[:-1], True]) if len(into) else [0]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    rows.append((int(into[a]), False, codes[starts[a:b]].astype("<u4").tobytes(), single[a:b].tobytes(), several[a:b].tobytes()))
                inside = np.repeat(several, np.diff(np.r_[starts, len(codes)]))
                if inside.any():
                    rows.append((int(codes[0] + len(codes)) % buckets, True, codes[inside].tobytes(), docs[inside].tobytes(), b""))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.bool_(), *[pa.binary()] * 3), strict=True)], ["bucket", "known", "codes", "ids", "several"]
                    )

    return collect


def _distinct(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, codes))
    codes, docs = codes[order], docs[order]
    new = np.r_[True, (codes[1:] != codes[:-1]) | (docs[1:] != docs[:-1])][: len(codes)]
    return codes[new], docs[new]


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes that more than one document has, as (doc_id, code)."""
    for bucket in runs_of(batches, ["bucket"]):
        known = bucket.column("known").to_pylist()
        codes, ids = bucket.column("codes").to_pylist(), bucket.column("ids").to_pylist()
        upper = bucket.column("bucket")[0].as_py() << 32
        for found, docs in ((np.frombuffer(c, np.int64), np.frombuffer(i, np.int64)) for c, i, k in zip(codes, ids, known, strict=True) if k):
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(found)], ["doc_id", "code"])
        new = np.frombuffer(b"".join(c for c, k in zip(codes, known, strict=True) if not k), "<u4")
        docs = np.frombuffer(b"".join(i for i, k in zip(ids, known, strict=True) if not k), np.int64)
        several = np.frombuffer(b"".join(bucket.column("several").to_pylist()), bool)
        order = np.argsort(new)
        new, docs, several = new[order], docs[order], several[order]
        same = new[1:] == new[:-1]
        shared = (np.r_[False, same] | np.r_[same, False])[: len(new)] & ~several
        yield pa.RecordBatch.from_arrays([pa.array(docs[shared]), pa.array(new[shared].astype(np.int64) | upper)], ["doc_id", "code"])


_REGIONS = "shard int, known boolean, ids binary, starts binary, numbers binary, text binary"


def _have_smaller(bodies: list[bytes], docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document among these has the same bytes."""
    smallest: dict[bytes, int] = {}
    for body, doc in zip(bodies, docs.tolist(), strict=True):
        if smallest.get(body, doc) >= doc:
            smallest[body] = doc
    return np.array([smallest[body] != doc for body, doc in zip(bodies, docs.tolist(), strict=True)], bool)


def _string_hashes(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    words, out = load_words(data), np.zeros(len(start), np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ words[start + step]) * _B
        out ^= out >> np.uint64(29)
    return out


def _cut_regions(length: int, buckets: int, shards: int, common: np.ndarray):
    """The text around shared keys, by shard. Of equal regions only that of the smallest document is sorted.

    Regions whose key is among the codes ``common`` are cut into single strings.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lists = batch.column(2)
            marks, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for first, data, edges in _chunks(batch):
                text, start, number, keys = _key_runs(data, edges, length)
                codes = _codes(keys, buckets)
                own = marks[ends[first] : ends[first + len(edges) - 1]]
                row = np.repeat(np.arange(len(edges) - 1), np.diff(ends[first : first + len(edges)]))
                # Both sides are looked up as one number each: the text's number, mixed into the code.
                wanted = own.view(np.uint64) ^ (row.astype(np.uint64) * _A)
                shared = np.isin(codes.view(np.uint64) ^ (text.astype(np.uint64) * _A), wanted)
                text, start, number, keys, codes = text[shared], start[shared], number[shared], keys[shared], codes[shared]
                docs = ids[first + text]
                raw = data.tobytes()
                spelled = [raw[a : a + n + length - 1] for a, n in zip(start.tolist(), number.tolist(), strict=True)]
                later = _have_smaller(spelled, docs)
                into = ((keys * _B) >> np.uint64(35)).astype(np.int64) % shards
                split = np.isin(codes, common) & ~later
                if split.any():
                    n = number[split]
                    single = np.repeat(start[split] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    strings, owner = [raw[a : a + length] for a in single.tolist()], np.repeat(docs[split], n)
                    spelled = [body for body, out in zip(spelled, split.tolist(), strict=True) if not out] + strings
                    later = np.r_[later[~split], _have_smaller(strings, owner)]
                    into = np.r_[into[~split], (_string_hashes(data, single, length) >> np.uint64(35)).astype(np.int64) % shards]
                    text, start = np.r_[text[~split], np.repeat(text[split], n)], np.r_[start[~split], single]
                    number, docs = np.r_[number[~split], np.ones(len(single), np.int64)], np.r_[docs[~split], owner]
                within = start - edges[text]
                # What is known to go needs no sorting, so any shard can take it.
                into[later] = int(edges[-1] + first + ids[first]) % shards
                order = np.lexsort((into, later))
                cuts = np.flatnonzero(np.r_[True, (into[order][1:] != into[order][:-1]) | (later[order][1:] != later[order][:-1]), True]) if len(order) else [0]
                rows = []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    part = order[a:b]
                    gone = bool(later[part[0]])
                    body = b"" if gone else b"".join([spelled[k] for k in part.tolist()])
                    rows.append((int(into[part[0]]), gone, docs[part].tobytes(), within[part].tobytes(), number[part].tobytes(), body))
                if rows:
                    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "known", "ids", "starts", "numbers", "text"])

    return cut


def _later_strings(text: bytes, docs: np.ndarray, number: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each region's strings, whether a smaller document has them too: the region's number and the string's place."""
    size = number + length - 1
    data = np.frombuffer(text, np.uint8)
    region = np.repeat(np.arange(len(size)), size)
    begin = np.cumsum(size) - size
    # A mark between regions keeps them apart, and the only 0 ends the text.
    symbols = np.ones(len(data) + len(size) + 1, np.int16)
    at = np.arange(len(data)) + region
    symbols[at] = data.astype(np.int16) + 2
    symbols[-1] = 0
    order = suffix_array(symbols, length)
    back = np.full(len(symbols), -1, np.int64)
    whole = np.arange(len(data)) - begin[region] < number[region]
    back[at[whole]] = np.flatnonzero(whole)
    order = back[order]
    order = order[order >= 0]
    # The common prefix with the string before in the order: equal for the full length, or not.
    words = load_words(data)
    equal = np.ones(max(len(order) - 1, 0), bool)
    for step in [*range(0, length - 8, 8), length - 8]:
        left = np.flatnonzero(equal)
        equal[left] = words[order[left] + step] == words[order[left + 1] + step]
    groups = np.flatnonzero(np.r_[True, ~equal])[: len(order)]
    owner = docs[region[order]]
    least = np.repeat(np.minimum.reduceat(owner, groups), np.diff(np.r_[groups, len(order)]))
    found = np.sort(order[owner > least])
    return region[found], found - begin[region[found]]


def _sort_shards(length: int):
    """The removed parts of documents, as (doc_id, first, last)."""

    def as_spans(docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(first), pa.array(last)], ["doc_id", "first", "last"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs_of(batches, ["shard"]):
            for known in (True, False):
                rows = shard.filter(pc.equal(shard.column("known"), known))
                if not rows.num_rows:
                    continue
                docs, start, number = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64) for c in ("ids", "starts", "numbers"))
                if known:
                    yield as_spans(docs, start, start + number + length - 1)
                    continue
                text = b"".join(rows.column("text").to_pylist())
                ends = np.cumsum(number + length - 1)
                bodies = [text[a:b] for a, b in zip((ends - number - length + 1).tolist(), ends.tolist(), strict=True)]
                # Of regions that are equal as a whole, only that of the smallest document needs sorting.
                later = _have_smaller(bodies, docs)
                yield as_spans(docs[later], start[later], start[later] + number[later] + length - 1)
                text = b"".join([body for body, out in zip(bodies, later.tolist(), strict=True) if not out])
                docs, start, number = docs[~later], start[~later], number[~later]
                region, place = _later_strings(text, docs, number, length)
                if len(region):
                    cuts = np.flatnonzero(np.r_[True, (region[1:] != region[:-1]) | (place[1:] != place[:-1] + 1), True])
                    a, b = cuts[:-1], cuts[1:] - 1
                    yield as_spans(docs[region[a]], start[region[a]] + place[a], start[region[a]] + place[b] + length)

    return sort


def shared_regions(docs: DataFrame, length: int = 50) -> DataFrame:
    """The text that may repeat, dealt to shards so that equal strings meet."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.octet_length("text") >= length)
    keys = docs.mapInArrow(_collect_keys(length, parts), _KEYS).repartition(parts, "bucket").sortWithinPartitions("bucket")
    marks = keys.mapInArrow(_shared_keys, "doc_id long, code long").groupBy("doc_id").agg(F.collect_list("code").alias("codes"))
    marks = written_for_join(marks, "shared-keys")
    # The number of shards follows what there is to sort: a shared key stands for about 70 bytes.
    total = marks.select(F.sum(F.size("codes"))).head()[0] or 0
    shards = max(parts, total * 70 // SHARD)
    common = marks.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_DOCS)
    common = np.array([row["code"] for row in common.collect()], np.int64)
    return docs.join(marks, "doc_id").select("doc_id", "text", "codes").mapInArrow(_cut_regions(length, parts, shards, common), _REGIONS)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of a document that overlap or touch become one."""
    for batch in batches:
        lists = batch.column(1)
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        first, last = (part.to_numpy() for part in lists.flatten().flatten())
        order = np.lexsort((first, row))
        row, first, last = row[order], first[order], last[order]
        # Texts are shorter than 2 to the 32nd bytes, so those of later rows always come after.
        reached = np.maximum.accumulate(last + (row << 32))
        starts = np.flatnonzero(np.r_[True, first[1:] + (row[1:] << 32) > reached[:-1]]) if len(row) else np.zeros(0, np.int64)
        ends = reached[np.r_[starts[1:], len(row)] - 1] - (row[starts] << 32)
        cuts = pa.array(np.searchsorted(row[starts], np.arange(len(lists) + 1)), pa.int32())
        spans = pa.StructArray.from_arrays([pa.array(first[starts]), pa.array(ends)], ["first", "last"])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(cuts, spans)], ["doc_id", "spans"])


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id`` and ``spans``: the parts of each document, in bytes, that smaller documents have too.

    Documents without such a part have no row.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = shared_regions(docs, length).repartition(parts, "shard").sortWithinPartitions("shard").mapInArrow(_sort_shards(length), "doc_id long, first long, last long")
    collected = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return collected.mapInArrow(_merge_spans, "doc_id long, spans array<struct<first:long,last:long>>")


def remove_repeated_text(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document what is left: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary).

    Reads ``doc_id`` and ``text``. A byte goes if any string of ``length``
    bytes over it also starts in a document with a smaller id; strings are
    judged on the input. ``n_spans`` counts the removed parts. NULL texts count
    as empty. Rows with one ``doc_id`` count as one document.
    """
    spans = written_for_join(repeated_spans(docs, length), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept, end, n = [], 0, 0
                for span in found or ():
                    if span["first"] > end or not n:
                        kept.append(data[end : span["first"]])
                        n += 1
                    end = max(end, span["last"])
                left = b"".join([*kept, data[end:]])
                rows.append((doc, len(data), len(data) - len(left), n, left))
            kinds = (*[pa.int64()] * 4, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
