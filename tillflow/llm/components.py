"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hot_keys import with_smallest
from tillflow.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour to the smallest node in reach."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = with_smallest(both, "u", "v", "m").where("v > u")
    return near.select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    near = with_smallest(links, "u", "v", "m")
    return near.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the
    smallest node reachable.

    Each pass contracts the graph by a large and a small star, so long chains
    take a logarithmic number of passes. Links with a NULL end and self-links
    are ignored; nodes without links do not appear."""
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    edges, before = staged(edges, "links"), None
    while True:
        # Sums of hashes tell whether a pass has changed the link set.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = staged(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
