"""Connected components of an edge list that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.folders import keep


def _hang(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the smallest id next to that node.

    `pairs` holds (node, other). The minimum is aggregated before the shuffle and
    joined back, so a node with very many neighbours never sits in one task.
    """
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low")) \
        .select("node", F.least("node", "low").alias("low"))
    return pairs.join(lowest, "node")


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component: the smallest id reachable.

    Alternates two star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond") until the edges no longer change; each round is written to the
    shared folder. Repeated edges, loops and either orientation are accepted;
    edges with a null end are ignored. Nodes without a real edge are not returned.
    """
    edges = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = _signature(edges)
    while before[0]:
        both = edges.selectExpr("a as node", "b as other").union(edges.selectExpr("b as node", "a as other"))
        large = _hang(both).where("other > node").selectExpr("other as node", "low as other") \
            .where("node <> other").distinct()
        small = _hang(large)
        edges = keep(small.selectExpr("other as a", "low as b").union(small.selectExpr("node as a", "low as b"))
                     .where("a <> b").distinct(), "edges")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.selectExpr("a as node", "b as component") \
        .union(edges.selectExpr("b as node", "b as component").distinct())
