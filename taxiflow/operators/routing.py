"""Routing over the zone network for whole tables of requests.

Shortest paths are computed once per distinct source zone (at most V searches,
however many requests there are) with :mod:`taxiflow.operators.search`, then
joined to the requests. The V x V label table is the only state; requests are
never collected.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxiflow.functions.geo import haversine_km, round_half_away
from taxiflow.operators.search import all_from_sources, relax, search_edges, seed_labels, violated_keys, within_limits
from taxiflow.operators.zones import display_name, zone_dimension
from taxiflow.session import StoredTable, cut_lineage, store_table

WEIGHTS = ("distance", "duration")


def normalise_weight(c: Column) -> Column:
    """Trimmed, lower-cased weight name; null means 'distance'."""
    return F.coalesce(F.lower(F.trim(c)), F.lit("distance"))


def _vertex_ids(verts: DataFrame) -> DataFrame:
    return verts.select(F.col("zone_id").cast("int").alias("zone_id")).distinct()


def _count(df: DataFrame) -> int:
    return df.count()


def name_map(zones: DataFrame) -> DataFrame:
    """One row holding a map zone_id -> display name (a bounded dimension)."""
    dim = zone_dimension(zones)
    return dim.agg(F.map_from_entries(F.collect_list(F.struct(
        "zone_id", display_name(F.col("zone_id"), F.col("zone_name"))))).alias("__names"))


def with_path_names(df: DataFrame, zones: DataFrame, path_col: str = "path", out: str = "path_names") -> DataFrame:
    m = name_map(zones).withColumn("__k", F.lit(1))
    j = df.withColumn("__k", F.lit(1)).join(F.broadcast(m), "__k")
    names = F.transform(path_col, lambda z: F.coalesce(F.element_at(F.col("__names"), z),
                                                       F.concat(F.lit("Zone "), z.cast("string"))))
    return j.withColumn(out, names).drop("__k", "__names")


def source_labels(requests: DataFrame, edges: DataFrame, verts: DataFrame, weight: str,
                  max_cost: int | None = None, shift=None) -> DataFrame:
    """Labels (source, vertex, lab) from every distinct valid source of ``requests``."""
    vids = _vertex_ids(verts)
    sources = requests.select("source").where(F.col("source").isNotNull()).distinct().join(
        vids.withColumnRenamed("zone_id", "source"), "source", "left_semi")
    n = _count(vids)
    return all_from_sources(sources, search_edges(edges, weight, shift), n, max_cost=max_cost)


def weighted_source_labels(requests: DataFrame, edges: DataFrame, verts: DataFrame) -> DataFrame:
    """Labels (weight, source, vertex, lab) from every distinct valid (weight,
    source) of ``requests``, for both weights in one search: the edge table
    carries one edge set per weight and the search joins on it."""
    vids = _vertex_ids(verts)
    sources = (requests.select("weight", "source").where(F.col("source").isNotNull()
                                                          & F.col("weight").isin(*WEIGHTS)).distinct()
               .join(vids.withColumnRenamed("zone_id", "source"), "source", "left_semi"))
    keyed = None
    for wname in WEIGHTS:
        part = search_edges(edges, wname).withColumn("weight", F.lit(wname))
        keyed = part if keyed is None else keyed.unionByName(part)
    seeds = seed_labels(sources.withColumn("vertex", F.col("source")), ["weight", "source"])
    return relax(seeds, keyed, ["weight", "source"], max_rounds=max(_count(vids), 1) + 1, edge_keys=("weight",))


def shortest_paths(requests: DataFrame, edges: DataFrame, verts: DataFrame) -> DataFrame:
    """Cheapest path of each request by its weight ('distance' or 'duration').

    Output: request_id, weight, path, total_distance_km, total_duration_min, hops,
    success, message. Unknown or null vertices and unreachable targets fail."""
    req = requests.select("request_id", F.col("source").cast("int").alias("source"),
                          F.col("target").cast("int").alias("target"),
                          normalise_weight(F.col("weight")).alias("weight"))
    req = cut_lineage(req)
    vids = _vertex_ids(verts)
    labels = weighted_source_labels(req, edges, verts).select(
        "weight", "source", F.col("vertex").alias("target"), "lab")
    known_s = vids.select(F.col("zone_id").alias("source"), F.lit(True).alias("__ks"))
    known_t = vids.select(F.col("zone_id").alias("target"), F.lit(True).alias("__kt"))
    j = (req.join(known_s, "source", "left").join(known_t, "target", "left")
         .join(labels, ["source", "target", "weight"], "left"))
    ok = F.col("lab").isNotNull()
    msg = (F.when(F.col("source").isNull() | F.col("__ks").isNull(), F.lit("Unknown source zone"))
           .when(F.col("target").isNull(), F.lit("No target zone"))
           .when(F.col("__kt").isNull(), F.lit("Unknown target zone"))
           .when(~ok, F.lit("No path between source and target"))
           .otherwise(F.lit("Path found")))
    return j.select(
        "request_id", "weight",
        F.when(ok, F.col("lab.path")).otherwise(F.array().cast("array<int>")).alias("path"),
        F.when(ok, F.col("lab.dist") / F.lit(100.0)).alias("total_distance_km"),
        F.when(ok, F.col("lab.dur") / F.lit(100.0)).alias("total_duration_min"),
        F.when(ok, F.col("lab.hops")).cast("int").alias("hops"), ok.alias("success"), msg.alias("message"))


def hourly_durations(clean: DataFrame, edges: DataFrame, min_trips: int = 3) -> DataFrame:
    """``edges`` for each hour of the day, with ``hour`` and ``hour_duration``: the mean
    minutes of the trips picked up in that hour, or the edge's usual duration where fewer
    than ``min_trips`` were."""
    seen = (clean.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"),
                          F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("__n"), F.avg("trip_duration_min").alias("__t")).where(F.col("__n") >= min_trips))
    every = edges.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return every.join(seen, ["src", "dst", "hour"], "left").select(
        *edges.columns, "hour", F.coalesce(round_half_away("__t", 2), "duration").alias("hour_duration"))


def fastest_at_departure(requests: DataFrame, hourly: DataFrame, verts: DataFrame) -> DataFrame:
    """Fastest path of each request by the edge durations of the hour it departs in.

    ``hourly`` comes from :func:`hourly_durations`. One search runs per distinct hour and
    source. Unknown or null vertices, a null time and unreachable targets fail."""
    req = cut_lineage(requests.select("request_id", F.hour("requested_at").alias("hour"), "source", "target"))
    vids = _vertex_ids(verts)
    sources = req.select("hour", "source").dropna().distinct().join(
        vids.withColumnRenamed("zone_id", "source"), "source", "left_semi")
    seeds = seed_labels(sources.withColumn("vertex", F.col("source")), ["hour", "source"])
    best = relax(seeds, search_edges(hourly, "hour_duration", keys=("hour",)), ["hour", "source"],
                 max_rounds=vids.count() + 1, edge_keys=("hour",))
    j = req.join(best.withColumnRenamed("vertex", "target"), ["hour", "source", "target"], "left")
    lab, hundredths = F.col("lab"), F.lit(100.0)
    return j.select(
        "request_id", F.col("hour").alias("departure_hour"), F.coalesce(lab.path, F.array().cast("array<int>")).alias("path"),
        (lab.cost / hundredths).alias("total_duration_min"), (lab.dur / hundredths).alias("usual_duration_min"),
        (lab.dist / hundredths).alias("total_distance_km"), lab.hops.alias("hops"), lab.isNotNull().alias("success"))


def search_effort(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Vertices that searches from each source explore, most requested sources first.

    ``labels`` holds the cheapest paths from every valid source. A request explores the
    vertices that cost no more than its target, or all reachable ones if the target
    cannot be reached; an unknown source explores none. ``separate_explored`` counts one
    search per request and ``shared_explored`` one search that serves them all."""
    by_cost = Window.partitionBy("source").orderBy("lab.cost")
    reach = labels.select("source", F.col("vertex").alias("target"), F.count(F.lit(1)).over(by_cost).alias("near"))
    whole = reach.groupBy("source").agg(F.max("near").alias("all"))
    asked = requests.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    explored = F.coalesce("near", "all", F.lit(0))
    per = (asked.join(reach, ["source", "target"], "left").join(whole, "source", "left").withColumn("explored", explored)
           .groupBy("source").agg(F.sum("n").alias("requests"), F.count("target").alias("targets"),
                                  F.sum(F.col("n") * F.col("explored")).alias("separate_explored"),
                                  F.max("explored").alias("shared_explored")))
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc_nulls_last("source")))
    return per.select("source", rank.alias("popularity_rank"), "requests", "targets",
                      (F.col("separate_explored") / F.col("requests")).alias("mean_explored"),
                      "separate_explored", "shared_explored")


def potential(z: Column) -> Column:
    """Vertex potential of the signed-cost check, (7z mod 5) - 2."""
    return F.pmod(F.lit(7) * z, F.lit(5)) - F.lit(2)


def signed_shortest_paths(requests: DataFrame, edges: DataFrame, verts: DataFrame) -> DataFrame:
    """Least signed-cost paths where edge (u, v) costs distance + p(u) - p(v).

    Costs may be negative. Searches that reach a negative cycle fail instead of
    returning a wrong path."""
    req = cut_lineage(requests.select("request_id", F.col("source").cast("int").alias("source"),
                                      F.col("target").cast("int").alias("target")))
    vids = _vertex_ids(verts)
    shift = F.lit(100) * (potential(F.col("src")) - potential(F.col("dst")))
    sedges = search_edges(edges, "distance", shift)
    sources = req.select("source").where(F.col("source").isNotNull()).distinct().join(
        vids.withColumnRenamed("zone_id", "source"), "source", "left_semi")
    n = _count(vids)
    seeds = seed_labels(sources.withColumn("vertex", F.col("source")), ["source"])
    best = relax(seeds, sedges, ["source"], max_rounds=n + 1)
    bad = violated_keys(best, sedges, ["source"]).withColumn("__neg", F.lit(True))
    lab = best.select("source", F.col("vertex").alias("target"), "lab")
    j = req.join(lab, ["source", "target"], "left").join(bad, "source", "left")
    ok = F.col("lab").isNotNull() & F.col("__neg").isNull()
    return j.select("request_id", F.when(ok, F.col("lab.path")).otherwise(F.array().cast("array<int>")).alias("path"),
                    F.when(ok, F.col("lab.cost") / F.lit(100.0)).alias("signed_cost"),
                    F.when(ok, F.col("lab.dist") / F.lit(100.0)).alias("total_distance_km"), ok.alias("success"))


def reachable_zones(requests: DataFrame, edges: DataFrame, verts: DataFrame,
                    max_distance_km: float | None = 5.0, max_duration_min: float | None = 20.0) -> DataFrame:
    """Other zones whose shortest-distance path from each requested source is within
    the distance limit, with the duration along that same path within its limit."""
    max_cost = None if max_distance_km is None else int(round(max_distance_km * 100))
    labels = source_labels(requests, edges, verts, "distance", max_cost=max_cost)
    out = labels.where(F.col("vertex") != F.col("source"))
    if max_duration_min is not None:
        out = out.where(F.col("lab.dur") <= int(round(max_duration_min * 100)))
    return out.select("source", F.col("vertex").alias("zone_id"), (F.col("lab.dist") / F.lit(100.0)).alias("distance_km"),
                      (F.col("lab.dur") / F.lit(100.0)).alias("duration_min"), F.col("lab.hops").cast("int").alias("hops"))


def _both_ways(pairs: DataFrame, sedges: DataFrame, n_vertices: int) -> tuple[DataFrame, DataFrame]:
    """Best labels (s, vertex, lab) from every source and (t, vertex, rest) back from every target, in one search."""
    ends = lambda c, back: pairs.select(F.lit(back).alias("back"), F.col(c).alias("end")).distinct()
    seeds = ends("s", False).unionByName(ends("t", True)).withColumn("vertex", F.col("end"))
    back = sedges.select(F.lit(True).alias("back"), F.col("dst").alias("src"), F.col("src").alias("dst"), "w", "wd", "wt")
    labels = relax(seed_labels(seeds, ["back", "end"]), sedges.withColumn("back", F.lit(False)).unionByName(back), ["back", "end"],
                   max_rounds=n_vertices + 1, edge_keys=("back",))
    return (labels.where(~F.col("back")).select(F.col("end").alias("s"), "vertex", "lab"),
            labels.where("back").select(F.col("end").alias("t"), "vertex", F.col("lab").alias("rest")))


def _cost_limits(pairs: DataFrame, first: DataFrame, remaining: DataFrame, k: int) -> DataFrame:
    """(s, t, vertex, most): what a path of the pair may cost up to a vertex and still be among the k cheapest.

    The cheapest path to a vertex and the cheapest onward from it make a path of the pair,
    if no vertex repeats. The k-th cheapest of these different paths bounds all answers. A
    path that costs more than the bound less the exact remaining cost of its last vertex
    cannot be one. Pairs with fewer such paths are bounded by nothing but reach."""
    there = pairs.join(remaining, "t")
    via = there.join(first, ["s", "vertex"])
    path = F.concat("lab.path", F.slice(F.reverse("rest.path"), 2, F.size("rest.path")))
    via = (via.select("s", "t", path.alias("path"), (F.col("lab.cost") + F.col("rest.cost")).alias("cost"))
           .where(F.size(F.array_distinct("path")) == F.size("path")).distinct())
    place = F.row_number().over(Window.partitionBy("s", "t").orderBy("cost"))
    bound = via.withColumn("place", place).where(F.col("place") == k).select("s", "t", F.col("cost").alias("bound"))
    most = F.coalesce(F.col("bound") - F.col("rest.cost"), F.lit((1 << 62)))
    return there.join(bound, ["s", "t"], "left").select("s", "t", "vertex", most.alias("most")).where("most >= 0")


def _spurs(last: DataFrame, sedges: DataFrame) -> DataFrame:
    """(s, t, i, vertex, root...) for every place at which another path can leave the ``last`` one found.

    The totals up to the spur are summed over the edges of the path."""
    steps = last.select("s", "t", "lab.path", F.posexplode("lab.path").alias("i", "vertex"))
    before = F.when(F.col("i") > 0, F.element_at("path", F.when(F.col("i") > 0, F.col("i")).otherwise(1)))
    steps = steps.withColumn("src", before).join(sedges.withColumnRenamed("dst", "vertex"), ["src", "vertex"], "left")
    upto = Window.partitionBy("s", "t").orderBy("i")
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    return (steps.select("s", "t", "i", "vertex", total("w").alias("cost"), F.col("i").alias("hops"),
                         F.slice("path", 1, F.col("i") + 1).alias("path"), total("wd").alias("dist"), total("wt").alias("dur"))
            .where(F.col("vertex") != F.col("t")))


def k_shortest_paths(requests: DataFrame, edges: DataFrame, verts: DataFrame, k: int = 5,
                     weight: str = "distance") -> DataFrame:
    """Up to k cheapest loop-free paths by ``weight`` per request (Yen's algorithm).

    Runs once per distinct (source, target) pair. A backward search from every target
    first gives the exact remaining cost of each vertex, which prunes what follows. Each of
    the k - 1 rounds then runs every spur search of every pair as one batched search; the
    ban of the edges used by already found paths is a per-search anti-join."""
    vids = _vertex_ids(verts)
    n = _count(vids)
    req = requests.select("request_id", F.col("source").cast("int").alias("s"), F.col("target").cast("int").alias("t"))
    pairs = store_table(req.select("s", "t").where(F.col("s") != F.col("t")).distinct()
                        .join(vids.withColumnRenamed("zone_id", "s"), "s", "left_semi")
                        .join(vids.withColumnRenamed("zone_id", "t"), "t", "left_semi"), "path-pairs").rows
    sedges = store_table(search_edges(edges, weight), "path-edges").rows
    first, remaining = _both_ways(pairs, sedges, n)
    limits = store_table(_cost_limits(pairs, first, remaining, k), "path-limits").rows
    found = [store_table(pairs.join(first.withColumnRenamed("vertex", "t"), ["s", "t"]).select("s", "t", F.lit(1).alias("rank"), "lab"), "paths-found")]
    pool: StoredTable | None = None
    for rank in range(2, k + 1):
        earlier = reduce(DataFrame.unionByName, [table.rows for table in found])
        spurs = _spurs(found[-1].rows, sedges)
        seeds = store_table(within_limits(seed_labels(spurs, ["s", "t", "i"]), limits), "path-spurs").rows
        banned = (seeds.select("s", "t", "i", F.col("lab.path").alias("root")).join(earlier.select("s", "t", F.col("lab.path").alias("other")), ["s", "t"])
                  .where((F.size("other") > F.col("i") + 1) & (F.slice("other", 1, F.col("i") + 1) == F.col("root")))
                  .select("s", "t", "i", F.element_at("other", F.col("i") + 1).alias("src"),
                          F.element_at("other", F.col("i") + 2).alias("dst")).distinct())
        best = relax(seeds, sedges, ["s", "t", "i"], max_rounds=n + 1, limits=limits, banned_edges=store_table(banned, "path-bans").rows)
        new = best.where(F.col("vertex") == F.col("t")).select("s", "t", "lab")
        # The pool holds each candidate once, without the paths already found.
        candidates = new if pool is None else new.unionByName(pool.rows)
        pool = store_table(candidates.distinct().join(earlier.select("s", "t", "lab"), ["s", "t", "lab"], "left_anti"), "path-pool")
        found.append(store_table(pool.rows.groupBy("s", "t").agg(F.min("lab").alias("lab"))
                                 .select("s", "t", F.lit(rank).alias("rank"), "lab"), "paths-found"))
        if not found[-1].facts["rows"]:
            break
    paths = reduce(DataFrame.unionByName, [table.rows for table in found])
    return (req.join(paths, ["s", "t"]).select(
        "request_id", F.col("rank").cast("int"), F.col("lab.path").alias("path"),
        (F.col("lab.dist") / F.lit(100.0)).alias("total_distance_km"),
        (F.col("lab.dur") / F.lit(100.0)).alias("total_duration_min")))


# ---------------------------------------------------------------- tours

def valid_tour_stops(stops: DataFrame, verts: DataFrame) -> DataFrame:
    """Stops that are vertices, first occurrence (lowest position) of each zone per tour.

    An aggregate, not a window: a zone repeated many times in one tour costs one
    partial row per task before the shuffle. Rows equal in tour and position are
    copies, so the first occurrence is one well-defined row."""
    vids = _vertex_ids(verts)
    s = stops.join(vids, "zone_id", "left_semi")
    rest = [c for c in s.columns if c not in ("tour_id", "zone_id", "position")]
    first = s.groupBy("tour_id", "zone_id").agg(F.min(F.struct("position", *rest)).alias("__f"))
    return first.select(*[F.col(c) if c in ("tour_id", "zone_id") else F.col(f"__f.{c}").alias(c) for c in s.columns])


def tour_legs(stops: DataFrame, edges: DataFrame, verts: DataFrame, weight: str = "distance") -> DataFrame:
    """``tour_id, from_zone, to_zone, lab`` for each ordered pair of a tour's stops: the
    label of the cheapest path by ``weight``, null where there is none."""
    valid = valid_tour_stops(stops, verts).select("tour_id", "zone_id")
    labels = source_labels(valid.select(F.col("zone_id").alias("source")), edges, verts, weight)
    a = valid.select("tour_id", F.col("zone_id").alias("from_zone"))
    b = valid.select("tour_id", F.col("zone_id").alias("to_zone"))
    pairs = a.join(b, "tour_id").where(F.col("from_zone") != F.col("to_zone"))
    lab = labels.select(F.col("source").alias("from_zone"), F.col("vertex").alias("to_zone"), "lab")
    return pairs.join(lab, ["from_zone", "to_zone"], "left").select("tour_id", "from_zone", "to_zone", "lab")


def stop_cost_matrix(stops: DataFrame, edges: DataFrame, verts: DataFrame) -> DataFrame:
    """Shortest distance and path between each ordered pair of a tour's stops."""
    legs = tour_legs(stops, edges, verts)
    return legs.select("tour_id", "from_zone", "to_zone", (F.col("lab.cost") / F.lit(100.0)).alias("cost"),
                    F.coalesce(F.col("lab.path"), F.array().cast("array<int>")).alias("path"))


TOUR_SCHEMA = T.StructType([
    T.StructField("tour_id", T.LongType()), T.StructField("stop_order", T.ArrayType(T.IntegerType())),
    T.StructField("path", T.ArrayType(T.IntegerType())), T.StructField("total_distance_km", T.DoubleType()),
    T.StructField("total_duration_min", T.DoubleType()),
    T.StructField("success", T.BooleanType())])


def order_tour(stops: list[int], start: int, cost: dict, max_passes: int = 1000):
    """Nearest-neighbour order from ``start``, then 2-opt passes with both ends fixed.

    ``cost[(a, b)]`` is the leg cost in hundredths (absent when unreachable).
    Returns the order, or None when a leg is missing."""
    order = [start]
    left = sorted(z for z in stops if z != start)
    while left:
        cur = order[-1]
        reach = [(cost[(cur, z)], z) for z in left if (cur, z) in cost]
        if not reach:
            return None
        _, nxt = min(reach)
        order.append(nxt)
        left.remove(nxt)

    def leg(a, b):
        return cost.get((a, b), math.inf)

    for _ in range(max_passes):
        improved = False
        for i in range(1, len(order) - 1):
            ahead = back = 0  # cost of the stretch i..j-1 in its present order and reversed
            for j in range(i + 1, len(order)):
                if j > i + 1:
                    ahead += leg(order[j - 2], order[j - 1])
                    back += leg(order[j - 1], order[j - 2])
                before, first, last, after = order[i - 1], order[i], order[j - 1], order[j]
                if leg(before, last) + back + leg(first, after) < leg(before, first) + ahead + leg(last, after):
                    order[i:j] = order[i:j][::-1]
                    ahead, back, improved = back, ahead, True
        if not improved:
            break
    return order


def _plan_tour(key: tuple, tour: pd.DataFrame, legs: pd.DataFrame) -> pd.DataFrame:
    stops = [int(z) for z in tour["stops"].iloc[0]] if len(tour) else []
    ends = list(zip(legs["from_zone"].astype(int), legs["to_zone"].astype(int)))
    order = order_tour(stops, int(tour["start"].iloc[0]), dict(zip(ends, legs["cost"].astype(int)))) if len(stops) > 1 else None
    row = {"tour_id": key[0], "stop_order": order or [], "path": [], "total_distance_km": None,
           "total_duration_min": None, "success": order is not None}
    if order:
        found = dict(zip(ends, zip(legs["path"], legs["dist"].astype(int), legs["dur"].astype(int))))
        taken = [found[pair] for pair in zip(order, order[1:])]
        row["path"] = [order[0], *(int(z) for path, _, _ in taken for z in path[1:])]
        row["total_distance_km"] = sum(dist for _, dist, _ in taken) / 100.0
        row["total_duration_min"] = sum(dur for _, _, dur in taken) / 100.0
    return pd.DataFrame([row])


def plan_tours(stops: DataFrame, edges: DataFrame, verts: DataFrame, weight: str = "distance") -> DataFrame:
    """Open route per tour: nearest neighbour from the start, then 2-opt, legs joined.

    The legs of each tour are computed in Spark; the heuristic then sees one tour's
    stops and legs at a time. A tour with fewer than two valid stops or with a stop that
    cannot be reached fails."""
    first = lambda where: F.min(F.when(where, F.struct("position", "zone_id")))["zone_id"]
    info = valid_tour_stops(stops, verts).groupBy("tour_id").agg(
        F.coalesce(first(F.col("is_start")), first(F.lit(True))).alias("start"),
        F.sort_array(F.collect_list(F.struct("position", "zone_id")))["zone_id"].alias("stops"))
    tours = stops.select("tour_id").distinct().join(info, "tour_id", "left").select(
        "tour_id", "start", F.coalesce("stops", F.array().cast("array<int>")).alias("stops"))
    legs = tour_legs(stops, edges, verts, weight).where(F.col("lab").isNotNull()).select(
        F.col("tour_id").alias("tour"), "from_zone", "to_zone", "lab.cost", "lab.dist", "lab.dur", "lab.path")
    return tours.groupBy("tour_id").cogroup(legs.groupBy("tour")).applyInPandas(_plan_tour, TOUR_SCHEMA)


# ---------------------------------------------------------------- recorded routes

def path_metrics(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distance and duration summed along each successful recorded path; null when
    a consecutive pair is not an edge."""
    r = routes.where(F.col("success")).select("request_id", "method", "path")
    pairs = r.select("request_id", "method", F.explode_outer(F.arrays_zip(
        F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))).alias("src"),
        F.slice("path", 2, F.greatest(F.size("path") - 1, F.lit(0))).alias("dst"))).alias("__e"))
    e = edges.select("src", "dst", F.col("distance").alias("__d"), F.col("duration").alias("__t"))
    j = pairs.select("request_id", "method", F.col("__e.src").alias("src"), F.col("__e.dst").alias("dst")).join(
        e, ["src", "dst"], "left")
    agg = j.groupBy("request_id", "method").agg(
        F.sum("__d").alias("__sd"), F.sum("__t").alias("__st"),
        F.count_if(F.col("src").isNotNull() & F.col("__d").isNull()).alias("__miss"),
        F.count_if(F.col("src").isNotNull()).alias("__pairs"))
    out = r.join(agg, ["request_id", "method"])
    ok = F.col("__miss") == 0
    zero = F.col("__pairs") == 0
    return out.select("request_id", "method", F.size("path").cast("int").alias("num_stops"),
                      (F.size("path") - 1).cast("int").alias("hops"),
                      F.when(zero, F.lit(0.0)).when(ok, F.col("__sd")).alias("distance_km"),
                      F.when(zero, F.lit(0.0)).when(ok, F.col("__st")).alias("duration_min"))


def route_steps(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """One labelled row per vertex of every successful route."""
    r = routes.where(F.col("success")).select("request_id", "method", "path", F.posexplode("path").alias("position", "zone_id"))
    last = F.size("path") - 1
    lab = (F.when(F.col("position") == 0, F.lit("Start")).when(F.col("position") == last, F.lit("End"))
           .otherwise(F.concat(F.lit("Step "), F.col("position").cast("string"))))
    dim = zone_dimension(zones).select(F.col("zone_id").alias("__z"), F.col("zone_name").alias("__n"), "lat", "lon")
    j = r.join(dim, F.col("zone_id") == F.col("__z"), "left")
    return j.select("request_id", "method", F.col("position").cast("int"), F.col("zone_id").cast("int"),
                    lab.alias("label"), display_name(F.col("zone_id"), F.col("__n")).alias("zone_name"), "lat", "lon")


def sample_od_pairs(verts: DataFrame, n: int = 60, seed: int = 42) -> DataFrame:
    """n seeded draws of ordered pairs of different vertices (pairs may repeat)."""
    vids = _vertex_ids(verts)
    ranked = vids.withColumn("__r", (F.row_number().over(Window.orderBy("zone_id")) - 1).cast("long"))
    v = _count(vids)
    spark = verts.sparkSession
    if v < 2:
        return spark.createDataFrame([], "draw bigint, src int, dst int")
    d = spark.range(n).withColumnRenamed("id", "draw")
    r1 = F.pmod(F.xxhash64(F.lit(seed), F.col("draw"), F.lit(1)), F.lit(v))
    r2 = F.pmod(F.xxhash64(F.lit(seed), F.col("draw"), F.lit(2)), F.lit(v - 1))
    d = d.withColumn("__a", r1).withColumn("__b", F.when(r2 >= r1, r2 + 1).otherwise(r2))
    a = ranked.select(F.col("__r").alias("__a"), F.col("zone_id").alias("src"))
    b = ranked.select(F.col("__r").alias("__b"), F.col("zone_id").alias("dst"))
    return d.join(a, "__a").join(b, "__b").select("draw", "src", "dst")
