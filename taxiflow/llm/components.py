"""Connected components of a link table, found by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.storage import merged, stored


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every vertex at the smallest vertex among them and itself.

    ``larger_only`` moves only the neighbours above the vertex; otherwise the
    neighbours below it and the vertex itself move.
    """
    if larger_only:
        sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        moved = merged(sides.filter("v > u"), stored(least, "least-neighbours"), "u").select(F.col("v").alias("u"), "m")
    else:
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        moved = merged(edges, least, "u").select(F.col("v").alias("u"), "m").unionByName(least)
    return moved.filter("u > m").select("u", F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest vertex reachable from every vertex of ``links(u, v)``, as ``(id, component_id)``.

    Vertices are integers; a link holds in both directions, and links of a vertex
    with itself, repeats and nulls change nothing. Vertices that are the smallest
    of their component, or have no link, are not listed. Each round turns the
    links of a vertex into a star around its smallest neighbour; the rounds end
    when all components are stars, after about the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u > v").distinct(), "links")
    state = None
    while True:
        # The second step reads its links twice.
        edges = stored(_toward_smallest(edges, True), "moved-links")
        edges = stored(_toward_smallest(edges, False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        state = now
