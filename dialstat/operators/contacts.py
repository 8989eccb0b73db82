"""The network of who calls whom: how much standing each number has in it.

A number's rank is the share of time that a walker would spend at it who follows
calls from number to number and now and then starts again anywhere. Numbers
that call nobody, such as hotlines, hand their rank to all others.

The rank is a sum of shares, one for each length of the walk before it. Every
round carries the last shares one call further. As a round only multiplies and adds, a share that shrank
by a factor between two values everywhere keeps shrinking between them, which
gives a lower and an upper bound for all that is still to come. The rounds end when the two are close.

How close a number's contacts are to one another is counted from triangles.
Each is found from its corner with the fewest contacts, so that no hotline ever
has its contacts compared with each other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.functions import normal_phone_number
from dialstat.operators.calls import CALLEE, CALLER
from dialstat.sources.partitions import PARQUET_COMPRESSION
from dialstat.sources.workspace import new_work_dir

#: The links of one caller are dealt to blocks of about this many.
BLOCK = 100_000
#: Callers with more than a block of links are broadcast if there can be no more than this.
BROADCAST_CALLERS = 100_000


def call_links(calls: DataFrame) -> DataFrame:
    """Every distinct pair of a caller and another number it called."""
    both = F.col(CALLER).isNotNull() & F.col(CALLEE).isNotNull() & (F.col(CALLER) != F.col(CALLEE))
    return calls.where(both).select(F.col(CALLER).alias("caller"), F.col(CALLEE).alias("callee")).distinct()


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", PARQUET_COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _meet(rows: DataFrame, key: str, spread: str, table: DataFrame, busy: DataFrame) -> DataFrame:
    """``rows`` joined with ``table`` (one row per ``node``) where ``key`` is the node.

    Rows of a busy node are dealt to its blocks by the column ``spread``, and each block gets a copy of the node's row.
    """
    dealt = rows.join(busy.withColumnRenamed("node", key), key, "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64(spread), "blocks").cast("int"), F.lit(0)))
    copies = table.join(busy, "node", "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    return dealt.drop("blocks").join(copies.drop("blocks").withColumnRenamed("node", key), [key, "block"]).drop("block")


def network_rank(links: DataFrame, follow: float = 0.85, tolerance: float = 2e-4, block: int = BLOCK) -> DataFrame:
    """``phone_number, links_in, links_out, rank`` for every number in ``links`` (``caller``, ``callee``, distinct).

    Ranks add up to 1 and each is within ``tolerance`` of its true value, as a
    share of it. ``follow`` is the chance that the walker goes on.

    Numbers that call nobody pass nothing on but to all others alike, so the rounds only need their sum. Each gets its own
    rank once, at the end, from those of its callers.

    Each round joins the links with their callers' shares. A caller with very many links has
    them dealt to blocks, each with a copy of its share, and a number that many
    call gets one partial sum from every task, so neither fills a task of its own. The links stay
    partitioned between rounds; only shares move.
    """
    links = _stored(links, "links")
    ends = F.array(
        F.struct(F.col("caller").alias("node"), F.lit(1).alias("out")),
        F.struct(F.col("callee").alias("node"), F.lit(0).alias("out")),
    )
    nodes = _stored(
        links.select(F.inline(ends)).groupBy("node").agg(F.sum(1 - F.col("out")).alias("links_in"), F.sum("out").alias("links_out")), "nodes"
    )
    total, dead_ends, n_links = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("links_out") == 0), F.sum("links_out")).head()
    if not total:
        return nodes.select(F.col("node").alias("phone_number"), "links_in", "links_out", F.lit(0.0).alias("rank"))
    blocks = F.ceil(F.col("links_out") / block).cast("int")
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = nodes.where(F.col("links_out") > block).select(F.col("node").alias("caller"), blocks.alias("blocks"))
    called = nodes.where(F.col("links_in") > block).select("node", F.ceil(F.col("links_in") / block).cast("int").alias("blocks"))
    # A share of the links bounds how many busy callers there can be. Beyond a few megabytes Spark shuffles instead.
    if n_links / block <= BROADCAST_CALLERS:
        busy, called = F.broadcast(busy), F.broadcast(called)
    dealt = (
        _meet(links, "callee", "caller", nodes.select("node", (F.col("links_out") > 0).alias("calls_on")), called)
        .join(busy, "caller", "left")
        .select("caller", F.coalesce(F.pmod(F.xxhash64("callee"), "blocks").cast("int"), F.lit(0)).alias("block"), "callee", "calls_on")
        .repartition(parts, "caller", "block")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def received(callers: DataFrame, value: str, calls_on: bool) -> DataFrame:
        """What callers hand to those they call, in equal parts: either to the numbers that call on or to the others."""
        each = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")
        handed = callers.select(F.col("node").alias("caller"), each, (F.col(value) / F.col("links_out")).alias("part"))
        to = dealt.where(F.col("calls_on") == calls_on)
        return to.join(handed, ["caller", "block"]).groupBy(F.col("callee").alias("node")).agg(F.sum("part").alias("got"))

    try:
        start = (1 - follow) / total
        ended = dealt.where("not calls_on").groupBy(F.col("caller").alias("node")).agg(F.count(F.lit(1)).alias("ended"))
        callers = nodes.where("links_out > 0").select("node", "links_out").join(ended, "node", "left").na.fill(0, ["ended"])
        ranks = _stored(callers.select("*", F.lit(start).alias("rank"), F.lit(start).alias("share")), "ranks")
        to_dead_ends = F.sum(F.col("share") * F.col("ended") / F.col("links_out")).alias("to_dead_ends")
        # The share and the rank of all dead ends together.
        lost = lost_rank = dead_ends * start
        given = ranks.agg(to_dead_ends).head()[0]
        while True:
            new = follow * (F.coalesce("got", F.lit(0.0)) + lost / total)
            ranks = _stored(
                ranks.join(received(ranks, "share", True), "node", "left").select(
                    "node", "links_out", "ended", (F.col("rank") + new).alias("rank"), new.alias("share"), (new / F.nullif("share", F.lit(0.0))).alias("shrank")
                ),
                "ranks",
            )
            before, lost = lost, follow * (given + dead_ends * lost / total)
            lost_rank += lost
            now = ranks.agg(
                to_dead_ends,
                F.sum("share").alias("left"),
                F.min("rank").alias("smallest"),
                F.max(F.col("share") / F.col("rank")).alias("largest_share"),
                F.min("shrank").alias("least"),
                F.max("shrank").alias("most"),
            ).head()
            given = now["to_dead_ends"]
            # The dead ends count as one more number.
            both = [(lost_rank, lost / lost_rank, lost / before)] if dead_ends else []
            smallest = min([now["smallest"], *(x[0] for x in both)])
            largest_share = max([now["largest_share"], *(x[1] for x in both)])
            shrank = [x for x in (now["least"], now["most"], *(x[2] for x in both)) if x is not None]
            # All that is still to come, in total, bounds what any one number gets.
            if (now["left"] + lost) * follow / (1 - follow) <= tolerance * smallest:
                to_come = 0.0
                break
            if max(shrank) < 1:
                low, high = (x / (1 - x) for x in (min(shrank), max(shrank)))
                if (high - low) / 2 * largest_share <= tolerance:
                    to_come = (low + high) / 2
                    break
        ranks = ranks.select("node", "links_out", (F.col("rank") + to_come * F.col("share")).alias("rank"))
        lost_rank += to_come * lost
        reached = _stored(received(ranks, "rank", False).select("node", (start + follow * (F.col("got") + lost_rank / total)).alias("rank")), "reached")
    finally:
        dealt.unpersist()
    return nodes.join(ranks.select("node", "rank").unionByName(reached), "node").select(F.col("node").alias("phone_number"), "links_in", "links_out", "rank")


def contact_network_rank(calls: DataFrame) -> DataFrame:
    """The rank of every number that calls another or is called by one, however often they call."""
    return network_rank(call_links(calls))


def circle_closeness(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """How many of each number's contacts are contacts of each other: ``phone_number, contacts, linked_pairs, closeness``.

    ``links`` holds every linked pair once (``one``, ``other``). Numbers with fewer than two contacts have no row.

    Numbers are put in order of their contacts. Each keeps a list of the
    contacts after it, which for n links is never longer than the root of 2n,
    however many contacts it has. Where two linked numbers have the same
    number in their lists, the three are a triangle. Lists hold short ids instead of phone numbers, as many copies of them are shuffled.
    """
    links = _stored(links, "links")
    counts = links.select(F.explode(F.array("one", "other")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("contacts"))
    # Ids stay the same once they are written.
    nodes = _stored(counts.withColumn("id", F.monotonically_increasing_id()), "nodes")
    blocks = F.ceil(F.col("contacts") / block).cast("int").alias("blocks")
    busy, busy_ids = (nodes.where(F.col("contacts") > block).select(F.col(c).alias("node"), blocks) for c in ("node", "id"))
    # The links bound how many busy numbers there can be. Beyond a few megabytes Spark shuffles instead.
    if 2 * links.count() / block <= BROADCAST_CALLERS:
        busy, busy_ids = F.broadcast(busy), F.broadcast(busy_ids)
    end = F.struct(F.col("contacts").alias("n"), F.col("id").alias("node"))
    counted = _meet(links, "one", "other", nodes.select("node", end.alias("end_one")), busy).drop("one")
    counted = _meet(counted, "other", "end_one", nodes.select("node", end.alias("end_other")), busy)
    ends = F.array_sort(F.array("end_one", "end_other"))
    later = _stored(
        counted.select(ends.alias("ends"))
        .groupBy(F.col("ends")[0]["node"].alias("node"))
        .agg(F.transform(F.array_sort(F.collect_list(F.col("ends")[1])), lambda end: end["node"]).alias("later")),
        "later-contacts",
    )
    rest = F.slice("later", F.col("at") + 2, F.size("later"))
    pairs = later.select("node", "later", F.posexplode("later").alias("at", "next")).where(F.col("at") + 1 < F.size("later")).select("node", "next", rest.alias("rest"))
    common = _meet(pairs, "next", "node", later, busy_ids).select("node", "next", F.array_intersect("rest", "later").alias("common")).where(F.size("common") > 0)
    found = F.size("common").cast("long").alias("n")
    corners = F.concat(
        F.array(F.struct(F.col("node"), found), F.struct(F.col("next").alias("node"), found)),
        F.transform("common", lambda third: F.struct(third.alias("node"), F.lit(1).cast("long").alias("n"))),
    )
    linked = common.select(F.inline(corners)).groupBy(F.col("node").alias("id")).agg(F.sum("n").alias("linked_pairs"))
    contacts, linked_pairs = F.col("contacts"), F.coalesce("linked_pairs", F.lit(0).cast("long"))
    return (
        nodes.where(contacts >= 2)
        .join(linked, "id", "left")
        .select(F.col("node").alias("phone_number"), "contacts", linked_pairs.alias("linked_pairs"), (linked_pairs / (contacts * (contacts - 1) / 2)).alias("closeness"))
    )


def contact_circle_closeness(calls: DataFrame) -> DataFrame:
    """The closeness of every number's contacts: those that it calls or is called by, all spellings of a number being one."""
    ends = calls.select(normal_phone_number(CALLER).alias("a"), normal_phone_number(CALLEE).alias("b")).where("a != b")
    return circle_closeness(ends.select(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).distinct())
