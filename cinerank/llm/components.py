"""Connected components of a large link table by alternating star operations.

Both operations replace links by links to the smallest neighbour. Minima are
aggregated before they are shuffled and links are joined to them, so the neighbours
of a node with very many links are never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("hub").alias("id"), F.col("id").alias("hub")))
    least = both.groupBy("id").agg(F.least(F.col("id"), F.min("hub")).alias("least"))
    return both.join(least, "id").where("hub > id").select(F.col("hub").alias("id"), F.col("least").alias("hub")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("id").agg(F.min("hub").alias("least"))
    moved = links.join(least, "id").where("hub > least").select(F.col("hub").alias("id"), F.col("least").alias("hub"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (id, hub), hub < id, that is not its component's smallest node."""
    links, before = stored(links.select("id", "hub"), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "hub").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("id").alias("node"), F.col("hub").alias("component"))
        links, before = stored(_small_star(_large_star(links)), "links"), state
