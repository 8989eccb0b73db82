"""Compares the members of groups with each other, however large a group is, and joins what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import written


def block_pairs(members: DataFrame, n_blocks: Column, member: Column) -> DataFrame:
    """Deals each group's rows to blocks, and every two blocks to a unit of their own.

    Adds ``block``, and ``left`` and ``right``, the two blocks of a unit. Two
    members of different blocks meet in one unit, those of one block where
    ``left = right``. So a task never holds more than two blocks, and a group
    of any size is compared in full.
    """
    dealt = members.withColumn("__n", n_blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64(member), F.col("__n")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("__n") - 1))
    return (
        dealt.withColumn("__other", other)
        .withColumn("left", F.least("block", "__other"))
        .withColumn("right", F.greatest("block", "__other"))
        .drop("__n", "__other")
    )


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of a sorted partition, one table per value of ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            key = tuple(values[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, of links (``a``, ``b``).

    Every round, each node takes the smallest label among its own, its
    neighbours' and that of the node its label names. The rounds go on until no
    label changes; chains shorten by more than half in each. ``links`` is
    computed only once, so it may join its nodes by other links each time.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(links.select(F.inline(ways)).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        lowest = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        named = labels.select(F.col("node").alias("__via"), F.col("component").alias("__next"))
        jumped = lowest.join(named, F.col("component") == F.col("__via")).select("node", F.least("component", "__next").alias("component"))
        new = written(jumped, "labels")
        old = labels.withColumnRenamed("component", "before")
        if not new.join(old, "node").where("component != before").head(1):
            return new
        labels = new


class Joined:
    """Which of ``n`` members are joined so far, as labels that can be compared all at once."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> np.ndarray:
        """Join ``one`` with ``others``; returns a member for each set that this joins to it."""
        labels, first = np.unique(self.label[others], return_index=True)
        new = labels != self.label[one]
        if new.any():
            self.label[np.isin(self.label, labels)] = self.label[one]
        return others[first[new]]
