"""Packs tokenised documents into sequences of a fixed length, best fit first.

The largest documents are placed first, each into the open sequence that it
fills best. Lengths are whole numbers up to the capacity, so documents of one
length are interchangeable, and so are sequences with equal gaps. All documents
of a length are therefore placed in one step: they sweep over the gaps from the
smallest that fits upwards, the k-th document taking the k-th sequence. The gaps
are updated, and the next length follows. The steps work on runs of equal
documents and sequences, whose number depends on the capacity and not on the
size of the corpus. The documents, sorted by length across the cluster, then
look up their places by rank.
"""

from __future__ import annotations

import base64
import bisect
import re
import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: How byte-level vocabularies split a text before joining bytes to tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens may join neighbouring white space, so texts with such are tokenised whole.
_JOINED_SPACES = re.compile(r"\s\s")
#: What a dictionary needs for an entry, besides its key and value.
_ENTRY_BYTES = 50


class WordTokenizer:
    """Token ids of whole texts, each distinct word being tokenised once.

    For byte-level vocabularies whose tokens hold at most one space, in front,
    and never letters with punctuation.
    """

    def __init__(self, path: str, limit: int = 150_000_000) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode_whole = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}
        #: About how many bytes the known words take, and from which size on they are forgotten.
        self.held = 0
        self.limit = limit

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit numbers. Texts that are tokenised whole are not kept."""
        if self.held > self.limit:
            self.known.clear()
            self.held = 0
        split = [self._split(text) for text in texts]
        new = {word for words in split if words for word in words if word not in self.known}
        # A full stop or comma after a letter is a token of its own.
        ended = {word for word in new if len(word) > 2 and word[-1] in ".," and word[-2].isalpha()}
        for word in {*(new - ended), *(word[:-1] for word in ended), ".", ","} - self.known.keys():
            self._keep(word, self._ids(word))
        for word in ended:
            self._keep(word, self.known[word[:-1]] + self.known[word[-1]])
        return [self._ids(text) if words is None else b"".join(map(self.known.__getitem__, words)) for text, words in zip(texts, split, strict=True)]

    def _split(self, text: str) -> list[str] | None:
        if "\0" in text or _JOINED_SPACES.search(text):
            return None
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def _ids(self, text: str) -> bytes:
        ids = self.encode_whole(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _keep(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.held += sys.getsizeof(word) + sys.getsizeof(ids) + _ENTRY_BYTES


#: Kept between the tasks of a worker, as most words come again.
_tokenizers: dict[str, WordTokenizer] = {}


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and the ``separator``. Only documents longer
    than ``capacity`` are cut: all their pieces but the first are full. NULL
    texts count as empty. ``tokenizer`` is the path of a byte-level vocabulary in
    the form of ranks, which every executor must have.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        encoder = _tokenizers[tokenizer]
        end = np.array([separator], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids += end
                    size = len(ids) // 4
                    first = size % capacity or capacity
                    edges = [0, *range(first, size + 1, capacity)]
                    rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def place_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where documents go, by length: ``(length, first rank, number, first sequence, offset)``.

    ``counts`` has the number of documents of each length. The documents of a
    run take sequences with consecutive numbers, all at the same offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size, runs of sequences (first, number)
    sizes: list[int] = []  # the sizes with a sequence, in order
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                # Nothing fits: open as many sequences as these documents fill.
                number = -(-left // (capacity // length))
                gap, first = capacity, opened
                opened += number
            else:
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            used = min(number, left)
            places.append((length, rank, used, first, capacity - gap))
            for size, run in ((gap - length, (first, used)), (gap, (first + used, number - used))):
                if size and run[1]:
                    if size not in gaps:
                        bisect.insort(sizes, size)
                    gaps[size].append(run)
            left -= used
            rank += used
    return places


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is filled without gaps from 0.

    Reads ``length`` (1 to ``capacity``); all other columns pass through, but
    for ones that have the names of the two new ones: those are replaced.
    Repeated rows are packed each on their own. An empty table gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in ("length", "doc_id", "piece") if c in pieces.columns]
    # The number has the partition in its upper bits and counts up within it, so a length is one run per partition.
    ranged = written(pieces.repartitionByRange(parts, *order).sortWithinPartitions("length").withColumn("__at", F.monotonically_increasing_id()), "pieces-by-length")
    runs = ranged.groupBy("length", F.shiftright("__at", 33).alias("part")).agg(F.min("__at").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    counts: dict[int, int] = defaultdict(int)
    ranks = {}
    for run in sorted(runs, key=lambda r: (r["length"], r["part"])):
        ranks[run["length"], run["part"]] = counts[run["length"]] - run["first"]
        counts[run["length"]] += run["n"]
    places = np.array(place_runs(counts, capacity), dtype=np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast((ranks, places, places[:, 0] << 48 | places[:, 1]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, places, keys = shared.value
        for batch in batches:
            at, length = batch.column("__at").to_numpy(), batch.column("length").to_numpy().astype(np.int64)
            found, which = np.unique(np.stack([length, at >> 33]), axis=1, return_inverse=True)
            rank = at + np.array([ranks[int(a), int(b)] for a, b in found.T], dtype=np.int64)[which.ravel()]
            row = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            columns = [c for c in batch.schema.names if c != "__at"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])], [*columns, "sequence_id", "offset"]
            )

    schema = ranged.drop("__at").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranged.mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenises ``docs`` and packs them: one row per piece with its place."""
    return pack(written(tokenize_pieces(docs, tokenizer, capacity), "pieces"), capacity)
