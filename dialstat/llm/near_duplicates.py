"""Groups documents that share most of their word shingles.

Each document gets a MinHash signature: its shingle hashes are split into equal
ranges, and the smallest of each range is one coordinate. Documents are posted
under their first coordinates that have a value. Two that are similar enough
agree on at least one of these, but for a chance of one in a million. Among
documents posted together, the coordinates that agree are counted, and pairs
above a match threshold become candidates; pairs that differ too much in size,
or that are joined already, are skipped. Documents that are connected through
candidates are then compared on their full shingle sets.

Documents with equal shingle sets are treated as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.groups import Joined, block_pairs, connected, runs_of
from dialstat.llm.shared import written, written_for_join

COORDINATES = 256
#: A pair at a similarity of 0.8 or more misses all of these with a chance of 0.2 ** 9 at most.
POSTED = 9
#: Members of a block when signatures are compared, and shingles of a block when sets are.
BLOCK_ROWS = 2000
BLOCK_SHINGLES = 4_000_000

_BOUNDS = (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(56)).astype(np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; a shorter text is one shingle, no words give none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    mixed = np.full(len(h) - width + 1, len(words) if len(words) < width else 0, np.uint64)
    for k in range(width):
        mixed = (mixed ^ h[k : len(h) - width + 1 + k]) * _ODD[k % 3]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _ODD[0])


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures, posts = [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), width)
                at = np.searchsorted(found, _BOUNDS)
                filled = np.diff(np.r_[at, len(found)]) > 0
                values = found[at[filled]]
                signature = np.zeros(COORDINATES, np.uint8)
                signature[filled] = values % np.uint64(255) + np.uint64(1)
                sizes.append(len(found))
                sets.append(xxhash.xxh3_128_digest(found.tobytes()))
                signatures.append(signature.tobytes())
                posts.append(values[:POSTED].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(posts, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "signature", "posts"],
            )

    return sign


_LINKS = ["a", "b"]


def _as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], _LINKS)


def _candidates(similarity: float):
    """Links between the documents of a unit whose signatures agree enough; one per pair of joined sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for unit in runs_of(batches, ["key", "left", "right"]):
            if unit.num_rows < 2:
                continue
            order = np.argsort(unit.column("n_shingles").to_numpy(), kind="stable")
            node, size, block = (unit.column(c).to_numpy()[order] for c in ("node", "n_shingles", "block"))
            both = unit.column("left")[0].as_py() != unit.column("right")[0].as_py()
            marks = np.frombuffer(b"".join(unit.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)[order]
            ends = np.searchsorted(size, size / similarity, side="right")
            joined = Joined(len(node))
            for k in range(len(node) - 1):
                rest = np.arange(k + 1, ends[k])
                rest = rest[(joined.label[rest] != joined.label[k]) & ((block[rest] != block[k]) if both else True)]
                if not len(rest):
                    continue
                others = marks[rest]
                agree = ((others == marks[k]) & (others != 0)).sum(axis=1)
                filled = ((others | marks[k]) != 0).sum(axis=1)
                # Five standard deviations below what the wanted similarity gives.
                enough = agree >= similarity * filled - 5 * np.sqrt(similarity * (1 - similarity) * filled)
                found += [(int(node[k]), int(node[o])) for o in joined.join(k, rest[enough])]
            if len(found) > 10_000:
                yield _as_links(found)
                found = []
        yield _as_links(found)

    return compare


def _confirmed(width: int, similarity: float):
    """Links between the documents of a unit that are similar enough by their full sets."""
    per_cent = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for unit in runs_of(batches, ["key", "left", "right"]):
            if unit.num_rows < 2:
                continue
            node, block = unit.column("node").to_numpy(), unit.column("block").to_numpy()
            both = unit.column("left")[0].as_py() != unit.column("right")[0].as_py()
            sets = [shingle_set(text.as_py(), width) for text in unit.column("text")]
            size = np.array([len(s) for s in sets])
            starts = np.r_[0, np.cumsum(size)[:-1]]
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1].ravel()
            flags = np.zeros(codes.max() + 1, np.int32)
            joined = Joined(len(node))
            for k in range(len(node) - 1):
                rest = np.arange(k + 1, len(node))
                fits = (100 * np.minimum(size[rest], size[k]) >= per_cent * np.maximum(size[rest], size[k])) & (joined.label[rest] != joined.label[k])
                rest = rest[fits & (block[rest] != block[k])] if both else rest[fits]
                if not len(rest):
                    continue
                own = codes[starts[k] : starts[k] + size[k]]
                flags[own] = 1
                if len(rest) < 8:
                    shared = np.array([flags[codes[starts[r] : starts[r] + size[r]]].sum() for r in rest])
                else:
                    shared = np.add.reduceat(flags[codes], starts)[rest]
                flags[own] = 0
                linked = 100 * shared >= per_cent * (size[rest] + size[k] - shared)
                found += [(int(node[k]), int(node[o])) for o in joined.join(k, rest[linked])]
            if len(found) > 10_000:
                yield _as_links(found)
                found = []
        yield _as_links(found)

    return compare


def _by_unit(units: DataFrame) -> DataFrame:
    """One unit after the other, its rows in a fixed order: a task that runs again finds the same links."""
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(parts, "key", "left", "right").sortWithinPartitions("key", "left", "right", "node")


def group_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per document its group: ``doc_id, n_shingles, component_id, kept``.

    Reads ``doc_id`` and ``text``. Words are split at ASCII white space, with
    A-Z in lower case. Documents whose sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similarity`` (0.8 or more) are linked;
    ``component_id`` is the smallest ``doc_id`` reachable, and the document
    with that id is ``kept``. A text with fewer words is one shingle. Texts
    without words are linked with nothing. Rows with one ``doc_id`` count as
    one document.
    """
    signed = written(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _signatures(width), "doc_id long, n_shingles long, set_id binary, signature binary, posts array<long>"
        ),
        "signatures",
    )
    filled = signed.where("n_shingles > 0")
    first = written(filled.groupBy("set_id").agg(F.min("doc_id").alias("node")), "equal-sets")
    single = written(
        filled.join(first, (filled["set_id"] == first["set_id"]) & (filled["doc_id"] == first["node"]), "left_semi").select(
            F.col("doc_id").alias("node"), "n_shingles", "signature", "posts"
        ),
        "single-sets",
    )
    posts = single.select("node", F.explode("posts").alias("key"))
    shared = posts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = posts.join(shared, "key").join(single.drop("posts"), "node")
    units = block_pairs(members, F.ceil(F.col("n") / BLOCK_ROWS), F.col("node")).drop("n")
    links = _by_unit(units).mapInArrow(_candidates(similarity), "a long, b long")
    clusters = connected(links).withColumnRenamed("component", "key")
    sizes = clusters.join(single.select("node", "n_shingles"), "node").groupBy("key").agg(F.sum("n_shingles").alias("n"))
    placed = written_for_join(clusters.join(sizes, "key"), "clusters")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(placed, "node")
    units = block_pairs(texts, F.ceil(F.col("n") / BLOCK_SHINGLES), F.col("node")).drop("n")
    groups = connected(_by_unit(units).mapInArrow(_confirmed(width, similarity), "a long, b long"))
    named = written_for_join(first.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id")), "groups")
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
