"""Connected components of an undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.llm.common import hot_keys, split_join, stored


def _to_lowest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each edge (a, b) with the lowest b of its a; and that lowest b by a."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    joined = split_join(edges, lowest.drop("n"), "a", hot_keys(lowest, "a", "n"), "b", "inner")
    return joined, lowest


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for linked nodes.

    ``links`` has two long columns, a and b. Alternates two steps until
    nothing changes: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. Both keep the components; the edges
    end as stars around the smallest nodes after about log(nodes) turns. Links
    from a node to itself and null ends are ignored; no links give no rows.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    state = None
    edges = stored(edges.distinct(), "links")
    while True:
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        both = edges.union(edges.select("b", "a"))
        joined, _ = _to_lowest(both)
        # Larger neighbours of a node go to the smallest of its neighbours and itself.
        large = joined.where("b > a").select(
            F.col("b").alias("a"), F.least("low", "a").alias("b")
        )
        joined, lowest = _to_lowest(large.distinct())
        small = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
