"""Connected components of entities linked by shared attribute values.

Links are never materialised pairwise: every entity holding a value is linked to
the smallest entity holding that value (a star per value), so a value shared by
a million records adds a million edges, not a trillion.  Components
are then found by turning each one into a star around its smallest node, in rounds
of joins and grouped minimums with a checkpoint after each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsflow.session import checkpoint_root


def star_edges(memberships: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """``(node, value)`` rows -> undirected edges ``(src, dst)`` to each value's smallest node."""
    hub = memberships.groupBy(value).agg(F.min(node).alias("_hub"))
    edges = memberships.join(hub, value).select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    edges = edges.where(F.col("src") != F.col("dst"))
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node id of the component.

    ``edges`` has ``src`` and ``dst`` in either direction. Each round links all larger
    neighbours of a node to its smallest one, then all smaller neighbours to theirs,
    until every component is a star around its smallest node. The rounds grow with the
    logarithm of the longest chain, and each keeps at most one row per edge.
    """
    checkpoint_root(nodes.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
    links = links.where(F.col("node") != F.col("low")).distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("_least")).select("node", F.least("node", "_least").alias("_least"))
        larger = both.join(least, "node").where(F.col("low") > F.col("node"))
        links = larger.select(F.col("low").alias("node"), F.col("_least").alias("low")).distinct()

        least = links.groupBy("node").agg(F.min("low").alias("_least"))
        moved = links.join(least, "node").select(F.explode(F.array(F.struct(F.col("low").alias("node"), F.col("_least").alias("low")), F.struct("node", F.col("_least").alias("low")))).alias("_link"))
        links = moved.select("_link.*").where(F.col("node") != F.col("low")).distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return nodes.select("node").distinct().join(links, "node", "left").select("node", F.coalesce("low", "node").alias("component"))


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum that changes with any of them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
