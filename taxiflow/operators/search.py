"""Batched label-correcting path search over DataFrames.

Many independent searches run at once: each is identified by key columns (a
source zone, a request, a spur of a request...). A label is
``struct(cost, hops, path, dist, dur)``: integer costs in hundredths (edge
attributes have two decimals, so sums are exact), the hop count, the vertex list
and the two carried totals. Labels compare by cost, then hops, then the vertex
list, which is the tie rule of every routing query.

Each round joins the labels that improved in the previous round (the frontier)
to the edges, keeps the best candidate per (search, vertex) and stores the
improvements in one job, so plans stay one round long. Spark picks the joins by the
size of the stored tables. The label table is bounded by searches x V. Candidates never
revisit a vertex of their own path, so every label is a simple path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.session import StoredTable, drop_tables, store_table

LABEL_FIELDS = ["cost", "hops", "path", "dist", "dur"]

# Rounds of improvements kept apart before they are merged into one best-label table.
COMPACT_EVERY = 8


def cents(c) -> Column:
    """A two-decimal attribute as an exact integer number of hundredths."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(100.0)).cast("long")


def search_edges(edges: DataFrame, weight: str, shift: Column | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., src, dst, w, wd, wt): cost by ``weight`` (plus an optional integer shift in
    hundredths) and the distance and duration carried along, all in hundredths.
    Self-loops can never be part of a simple path and are left out."""
    w = cents(weight)
    if shift is not None:
        w = w + shift
    return edges.where(F.col("src") != F.col("dst")).select(
        *keys, "src", "dst", w.alias("w"), cents("distance").alias("wd"), cents("duration").alias("wt"))


def label(cost, hops, path, dist, dur) -> Column:
    return F.struct(cost.alias("cost"), hops.alias("hops"), path.alias("path"), dist.alias("dist"), dur.alias("dur"))


def seed_labels(seeds: DataFrame, keys: list[str], vertex: str = "vertex") -> DataFrame:
    """Seeds (keys..., vertex[, cost, hops, path, dist, dur]) to label rows; a
    missing field starts at zero (the path at [vertex])."""
    cols = set(seeds.columns)
    z = F.lit(0).cast("long")
    lab = label(F.col("cost").cast("long") if "cost" in cols else z,
                F.col("hops").cast("int") if "hops" in cols else F.lit(0),
                F.col("path") if "path" in cols else F.array(F.col(vertex)),
                F.col("dist").cast("long") if "dist" in cols else z,
                F.col("dur").cast("long") if "dur" in cols else z)
    return seeds.select(*keys, F.col(vertex).cast("int").alias("vertex"), lab.alias("lab"))


def relax(seeds: DataFrame, edges: DataFrame, keys: list[str], max_rounds: int,
          banned_edges: DataFrame | None = None, max_cost: int | None = None,
          edge_keys: tuple[str, ...] = (), limits: DataFrame | None = None) -> DataFrame:
    """Best labels (keys..., vertex, lab) reachable from the seed labels.

    ``edges`` come from :func:`search_edges`; ``edge_keys`` names search keys the
    edge table also carries (several edge sets searched at once, such as one per
    weight). ``banned_edges`` (keys..., src, dst) removes edges from single
    searches. ``max_cost`` prunes labels above a bound (valid for non-negative
    costs). ``limits`` (some of the keys, vertex, most) does so per vertex, and prunes all
    labels at vertices that it does not list. Raises if labels still improve after
    ``max_rounds`` rounds, rather than return partial answers.

    Each round keeps only labels strictly better than every earlier one, so the
    best label of a (search, vertex) is the minimum over the seeds and all rounds'
    improvements. These tables are merged every ``COMPACT_EVERY`` rounds, so that a round
    never reads more than a few, and deleted once they are merged."""
    spark = seeds.sparkSession
    found = [store_table(seeds, "path-labels")]

    def merged() -> StoredTable:
        union = reduce(DataFrame.unionByName, [table.rows for table in found])
        best = store_table(union.groupBy(*keys, "vertex").agg(F.min("lab").alias("lab")), "path-labels")
        drop_tables(spark, found)
        return best

    frontier = found[0].rows
    for _ in range(max_rounds):
        cand = (frontier.withColumnRenamed("vertex", "src").join(edges, ["src", *edge_keys])
                .where(~F.array_contains("lab.path", F.col("dst"))))
        if banned_edges is not None:
            cand = cand.join(banned_edges, [*keys, "src", "dst"], "left_anti")
        new_lab = label(F.col("lab.cost") + F.col("w"), F.col("lab.hops") + 1,
                        F.concat(F.col("lab.path"), F.array(F.col("dst"))),
                        F.col("lab.dist") + F.col("wd"), F.col("lab.dur") + F.col("wt"))
        cand = cand.select(*keys, F.col("dst").alias("vertex"), new_lab.alias("lab"))
        if max_cost is not None:
            cand = cand.where(F.col("lab.cost") <= max_cost)
        if limits is not None:
            cand = within_limits(cand, limits)
        # Candidates and earlier labels meet in one aggregate: a candidate improves if it beats them all.
        old = reduce(DataFrame.unionByName, [table.rows for table in found])
        both = cand.select("*", F.lit(True).alias("new")).unionByName(old.select("*", F.lit(False).alias("new")))
        best = both.groupBy(*keys, "vertex").agg(F.min(F.when(F.col("new"), F.col("lab"))).alias("lab"),
                                                 F.min(F.when(~F.col("new"), F.col("lab"))).alias("__old"))
        improved = store_table(best.where(F.col("lab").isNotNull() & (F.col("__old").isNull() | (F.col("lab") < F.col("__old"))))
                               .drop("__old"), "path-labels")
        found.append(improved)
        if not improved.facts["rows"]:
            return merged().rows
        if len(found) > COMPACT_EVERY:
            # The frontier is read once more, so it outlives the merge.
            last = found.pop()
            found[:] = [merged(), last]
        frontier = improved.rows
    raise RuntimeError(f"path search did not settle within {max_rounds} rounds")


def within_limits(labels: DataFrame, limits: DataFrame) -> DataFrame:
    """Labels whose cost does not exceed ``most`` of their vertex."""
    on = [c for c in limits.columns if c != "most"]
    return labels.join(limits, on).where(F.col("lab.cost") <= F.col("most")).drop("most")


def violated_keys(best: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Searches whose labels break the triangle inequality on some edge.

    After the search settles this happens exactly when a negative cycle is
    reachable, since true shortest distances satisfy it on every edge."""
    e = edges
    lu = best.select(*keys, F.col("vertex").alias("src"), F.col("lab.cost").alias("cu"))
    lv = best.select(*keys, F.col("vertex").alias("dst"), F.col("lab.cost").alias("cv"))
    j = lu.join(e, "src").join(lv, [*keys, "dst"], "left")
    return j.where(F.col("cv").isNull() | (F.col("cu") + F.col("w") < F.col("cv"))).select(*keys).distinct()


def all_from_sources(sources: DataFrame, edges: DataFrame, n_vertices: int, max_cost: int | None = None) -> DataFrame:
    """Best labels from each distinct source (column ``source``) to every vertex."""
    seeds = seed_labels(sources.select("source").distinct().withColumn("vertex", F.col("source")), ["source"])
    return relax(seeds, edges, ["source"], max_rounds=max(n_vertices, 1) + 1, max_cost=max_cost)
