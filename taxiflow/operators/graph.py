"""The zone network: edges from trips or from centroid proximity, vertex and edge
attributes, statistics and weak components.

The network has one vertex per zone and at most one edge per ordered zone pair,
so it is bounded by the zone dimension (V and V^2 rows) however many trips feed
it. Building it is one aggregate over trips with map-side partial counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.functions.geo import haversine_km, round_half_away
from taxiflow.functions.measures import MILES_TO_KM
from taxiflow.operators.zones import zone_dimension
from taxiflow.session import drop_tables, store_table

EDGE_COLUMNS = ["src", "dst", "distance", "duration", "trip_count", "haversine_km", "weight"]


def vertices(zones: DataFrame) -> DataFrame:
    """Vertex table (zone_id, name, lat, lon): every zone is a vertex."""
    return zone_dimension(zones).select("zone_id", F.col("zone_name").alias("name"), "lat", "lon")


def _with_centroid_km(edges: DataFrame, zones: DataFrame) -> DataFrame:
    dim = zone_dimension(zones).select("zone_id", "lat", "lon")
    a = dim.select(F.col("zone_id").alias("src"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon"))
    b = dim.select(F.col("zone_id").alias("dst"), F.col("lat").alias("__dlat"), F.col("lon").alias("__dlon"))
    j = edges.join(a, "src").join(b, "dst")
    return j.withColumn("__hkm", haversine_km("__slat", "__slon", "__dlat", "__dlon")).drop(
        "__slat", "__slon", "__dlat", "__dlon")


def trip_edges(clean: DataFrame, zones: DataFrame, min_trips: int = 3, keep_extremes: bool = True) -> DataFrame:
    """Directed edges between pickup and dropoff zones with at least ``min_trips``
    trips: mean km, mean minutes, trip count and centroid km, rounded to 2 places.

    Self-loops stay; both ends must be known zones."""
    km = F.col("trip_distance") * F.lit(MILES_TO_KM)
    agg = (clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
           .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
           .agg(F.count("trip_distance").alias("trip_count"), F.avg(km).alias("__d"),
                F.avg("trip_duration_min").alias("__t"), F.min(km).alias("__mn"), F.max(km).alias("__mx"))
           .where(F.col("trip_count") >= min_trips))
    j = _with_centroid_km(agg, zones)
    out = j.select(F.col("src").cast("int"), F.col("dst").cast("int"),
                   round_half_away("__d", 2).alias("distance"), round_half_away("__t", 2).alias("duration"),
                   F.col("trip_count").cast("long"), round_half_away("__hkm", 2).alias("haversine_km"),
                   round_half_away("__d", 2).alias("weight"),
                   round_half_away("__mn", 2).alias("min_distance"), round_half_away("__mx", 2).alias("max_distance"))
    return out if keep_extremes else out.select(*EDGE_COLUMNS)


def proximity_edges(zones: DataFrame, max_km: float = 10.0, speed_kmh: float = 30.0) -> DataFrame:
    """Edges between distinct zones whose centroids are within ``max_km``.

    A grid join: zones fall into cells at least ``max_km`` wide, each zone meets
    the zones of its own and the eight neighbouring cells by equi-join, and the
    haversine filter is exact. No all-pairs product is formed."""
    dim = zone_dimension(zones).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    lat_deg = max_km / 111.0 * 1.01
    max_abs_lat = dim.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    cos_lat = max(math.cos(math.radians(min(float(max_abs_lat) + lat_deg, 89.0))), 1e-3)
    lon_deg = lat_deg / cos_lat
    cells = dim.withColumns({"__cy": F.floor(F.col("lat") / lat_deg), "__cx": F.floor(F.col("lon") / lon_deg)})
    offs = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probe = cells.select(F.col("zone_id").alias("src"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon"),
                         "__cy", "__cx", F.explode(offs).alias("__o")).select(
        "src", "__slat", "__slon", (F.col("__cy") + F.col("__o.dy")).alias("__cy"),
        (F.col("__cx") + F.col("__o.dx")).alias("__cx"))
    build = cells.select(F.col("zone_id").alias("dst"), F.col("lat").alias("__dlat"), F.col("lon").alias("__dlon"),
                         "__cy", "__cx")
    pairs = probe.join(build, ["__cy", "__cx"]).where(F.col("src") != F.col("dst"))
    km = haversine_km("__slat", "__slon", "__dlat", "__dlon")
    pairs = pairs.withColumn("__km", km).where(F.col("__km") <= max_km)
    d = round_half_away("__km", 2)
    return pairs.select(F.col("src").cast("int"), F.col("dst").cast("int"), d.alias("distance"),
                        round_half_away(F.col("__km") / F.lit(speed_kmh) * F.lit(60.0), 2).alias("duration"),
                        F.lit(0).cast("long").alias("trip_count"), d.alias("haversine_km"), d.alias("weight"))


def node_demand(zone_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Demand of every zone (0 if none) and its ratio to the busiest zone."""
    totals = zone_counts.groupBy(F.col("PULocationID").alias("zone_id")).agg(F.sum("demand").alias("demand"))
    v = zone_dimension(zones).select("zone_id")
    j = v.join(totals, "zone_id", "left").select("zone_id", F.coalesce("demand", F.lit(0)).cast("long").alias("demand"))
    mx = F.max("demand").over(Window.partitionBy())
    return j.withColumn("ratio", F.when(mx > 0, F.col("demand") / mx.cast("double")))


def connected_components(verts: DataFrame, edges: DataFrame) -> DataFrame:
    """Weak component of every vertex, labelled by its smallest vertex id.

    Links are contracted into stars. Every round ties the larger neighbours of each vertex,
    and then the smaller ones, to the smallest vertex around it, until each component is
    one star. This halves long chains, so rounds grow with the logarithm of the longest."""
    ends = F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    mark = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    links = store_table(edges.select(*ends).where("u > v").distinct(), "component-links", mark=mark)
    while True:
        both = links.rows.unionByName(links.rows.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = store_table(larger, "component-links")
        least = larger.rows.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.rows.join(least, "u").select(F.col("v").alias("u"), "m").unionByName(least)
        stars = store_table(smaller.where("u > m").select("u", F.col("m").alias("v")).distinct(), "component-links", mark=mark)
        drop_tables(edges.sparkSession, [links, larger])
        if stars.facts == links.facts:
            break
        links = stars
    found = stars.rows.select(F.col("u").alias("zone_id"), F.col("v").alias("component"))
    return verts.select("zone_id").join(found, "zone_id", "left").select("zone_id", F.coalesce("component", "zone_id").alias("component"))


def largest_component(components: DataFrame) -> DataFrame:
    """Vertices of the weak component with most vertices (ties: lowest id)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    best = sizes.orderBy(F.desc("size"), "component").limit(1).select("component")
    return components.join(F.broadcast(best), "component").select("zone_id")


def restrict_edges(edges: DataFrame, keep: DataFrame) -> DataFrame:
    """Edges with both ends among the ``keep`` vertices (two semi-joins)."""
    k = keep.select(F.col("zone_id"))
    return (edges.join(k.withColumnRenamed("zone_id", "src"), "src", "left_semi")
            .join(k.withColumnRenamed("zone_id", "dst"), "dst", "left_semi"))


def graph_stats(verts: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """One row: size, density, mean degree, weak connectivity and edge totals."""
    n = verts.agg(F.count(F.lit(1)).alias("vertices"))
    e = edges.agg(F.count(F.lit(1)).alias("edges"), F.avg("distance").alias("mean_distance"),
                  F.max("distance").alias("max_distance"), F.sum("distance").alias("total_distance"),
                  F.avg("duration").alias("mean_duration"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    c = sizes.agg(F.count(F.lit(1)).alias("components"), F.max("size").alias("largest_component"))
    one = n.withColumn("__k", F.lit(1)).join(e.withColumn("__k", F.lit(1)), "__k").join(
        c.withColumn("__k", F.lit(1)), "__k")
    return one.select(
        "vertices", "edges",
        F.try_divide(F.col("edges").cast("double"), (F.col("vertices") * (F.col("vertices") - 1)).cast("double")).alias("density"),
        F.try_divide(F.lit(2.0) * F.col("edges"), F.col("vertices").cast("double")).alias("mean_degree"),
        (F.col("components") == 1).alias("weakly_connected"), "components",
        F.col("largest_component").cast("long"), "mean_distance", "max_distance",
        F.coalesce("total_distance", F.lit(0.0)).alias("total_distance"), "mean_duration")


def node_info(zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: name as stored, centroid, in/out/total degree and successors."""
    out_d = edges.groupBy(F.col("src").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sort_array(F.collect_set("dst")).alias("successors"))
    in_d = edges.groupBy(F.col("dst").alias("zone_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    v = zone_dimension(zones)
    j = v.join(in_d, "zone_id", "left").join(out_d, "zone_id", "left")
    return j.select("zone_id", "zone_name", "lat", "lon",
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                    (F.coalesce("in_degree", F.lit(0)) + F.coalesce("out_degree", F.lit(0))).cast("long").alias("degree"),
                    F.coalesce("successors", F.array().cast("array<int>")).alias("successors"))


def edge_info(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """The edge (source -> target) of each request, when it exists."""
    r = requests.select("request_id", F.col("source").alias("src"), F.col("target").alias("dst")).where(
        F.col("dst").isNotNull())
    return r.join(edges.select("src", "dst", "distance", "duration", "trip_count"), ["src", "dst"]).select(
        "request_id", "src", "dst", "distance", "duration", "trip_count")
