"""Graph algorithms as iterated joins and aggregations.

Connected components rewire links towards each component's smallest node until
nothing changes; PageRank multiplies ranks along weighted edges until they
settle. Every iteration is a join plus a partial aggregation, and the state
is written to the checkpoint folder each round so that lineage stays one
iteration long and a lost executor costs one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstream.session import cut_lineage

def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; null ends and
    self-links are ignored. Returns ``node, label``. Alternates the two "star"
    steps of Kiveris et al. (2014): each node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Paths shorten by a
    constant factor each time, so long chains settle in a logarithmic number
    of rounds, and the loop ends only when the edges no longer change.
    """
    links = cut_lineage(_ordered(edges.select("a", "b")))
    seen = _fingerprint(links)
    while True:
        links = cut_lineage(_small_star(_large_star(links)), instead_of=links)
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, as ``a > b``."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("_node")).agg(F.least(F.min("b"), F.first("a")).alias("_least"))
    moved = links.join(least, F.col("b") == F.col("_node")).select("a", F.col("_least").alias("b"))
    return _ordered(moved)


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    moved = links.join(least, F.col("a") == F.col("_node")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return _ordered(moved.unionAll(least.select(F.col("_node").alias("a"), F.col("_least").alias("b"))))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())


def weighted_pagerank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """PageRank of an undirected weighted graph: ``r(p) = (1-d)/N + d * sum r(q) w(q,p) / W(q)``.

    ``groups`` has ``group, node, weight``, with each node once in a group of at
    least two. All nodes of a group are linked with each other, and ``w(q,p)``
    is the summed weight of the groups that hold both; a single link is a group
    of two. The links are never listed: a group adds up what its nodes send, and
    each node takes that sum without its own part. So a round costs as much as
    ``groups`` has rows, where a group of k nodes has k(k-1)/2 links.

    Returns ``node, rank``; ranks sum to 1. Iterates until no rank moves by more
    than ``tolerance``, which the damping guarantees: the total movement shrinks
    by at least the factor ``damping`` each round.
    """
    members = cut_lineage(groups.select("group", "node", "weight"))
    others = members.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("_others"))
    # Per node: the weight of all its links, and of all its groups.
    nodes = cut_lineage(
        members.join(others, "group").groupBy("node").agg(
            F.sum(F.col("weight") * F.col("_others")).alias("_W"), F.sum("weight").alias("_own")
        )
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = cut_lineage(nodes.withColumns({"rank": F.lit(1.0 / n), "_old": F.lit(0.0)}), instead_of=nodes)
    teleport = (1.0 - damping) / n
    while True:
        sent = F.col("rank") / F.col("_W")
        sums = members.join(ranks.select("node", sent.alias("_sent")), "node").groupBy("group").agg(
            F.sum("_sent").alias("_sum")
        )
        flow = members.join(sums, "group").groupBy("node").agg(F.sum(F.col("weight") * F.col("_sum")).alias("_in"))
        rank = F.lit(teleport) + F.lit(damping) * (F.col("_in") - F.col("_own") * sent)
        updated = ranks.join(flow, "node").select("node", "_W", "_own", rank.alias("rank"), F.col("rank").alias("_old"))
        ranks = cut_lineage(updated, instead_of=ranks)
        if ranks.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0] <= tolerance:
            return ranks.select("node", "rank")
