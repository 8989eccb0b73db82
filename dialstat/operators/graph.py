"""Connected groups of calling numbers linked through shared handsets.

The graph is bipartite: caller numbers on one side, IMEIs on the other, an
edge for every pair seen in a call. Components are found by alternating
minimum-label propagation: every IMEI takes the smallest label of its
callers, then every caller the smallest label of its IMEIs, with a pointer
jump after each round, until no label changes. Each round is two grouped
aggregations over the distinct edges and one join of the labels with
themselves, and the labels are checkpointed every round to the shared
checkpoint folder, so lineage stays short and a lost executor only costs
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.operators.calls import CALLER, IMEI
from dialstat.sources.workspace import shared_root


def connected_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` node of its component.

    ``edges`` holds distinct ``(left, right)`` pairs without NULLs. Returns
    ``(left, label)``. Each round spreads the smallest label across every
    edge twice (to the right nodes and back) and then jumps pointers: a node
    whose label is another node takes that node's label if smaller. The jump
    halves long chains each round, so a path-shaped component settles in a
    logarithmic rather than linear number of rounds. The rounds go on until no
    label changes.
    """
    shared_root(edges.sparkSession)
    labels = edges.select(left).distinct().select(F.col(left), F.col(left).alias("label")).checkpoint()
    while True:
        right_labels = edges.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        proposed = edges.join(right_labels, right).groupBy(left).agg(F.min("label").alias("_new"))
        spread = labels.join(proposed, left, "left").select(
            left, F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        # Pointer jumping: look up the label of the node named by the label.
        hop = spread.select(F.col(left).alias("_via"), F.col("label").alias("_hop"))
        updated = (
            spread.join(hop, spread["label"] == hop["_via"], "left")
            .select(left, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"), "_old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            return labels


def handset_linked_number_groups(clean: DataFrame) -> DataFrame:
    """Every caller with its group id (smallest number in the group) and size."""
    shared_root(clean.sparkSession)
    edges = (
        clean.where(F.col(CALLER).isNotNull() & F.col(IMEI).isNotNull())
        .select(CALLER, IMEI)
        .distinct()
        .checkpoint()
    )
    labels = connected_labels(edges, CALLER, IMEI)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(CALLER, F.col("label").alias("group_id"), "group_size")
