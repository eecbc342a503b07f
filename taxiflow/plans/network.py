"""Queries over the trip-derived zone network and over recorded routes."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.operators import graph, routing
from taxiflow.operators import evaluation as ev
from taxiflow.plans import inputs
from taxiflow.plans.inputs import CLEAN_TRIPS_CTE as _CTE, rounded_sql as _r
from taxiflow.session import cut_lineage, new_output_dir, shared_dir
from taxiflow.sources import results


def network(spark: SparkSession, folder: str):
    """(vertices, edges) of the trip graph; the edges are materialised once."""
    z = inputs.zones(spark, folder)
    edges = graph.trip_edges(inputs.clean_processed(spark, folder), z, keep_extremes=False)
    return graph.vertices(z).withColumnRenamed("name", "zone_name"), cut_lineage(edges)


def trip_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.trip_edges(inputs.clean_processed(spark, folder), inputs.zones(spark, folder))


def proximity_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.proximity_edges(inputs.zones(spark, folder))


def graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    comps = graph.connected_components(v, e)
    return graph.graph_stats(v, e, comps)


def node_info(spark: SparkSession, folder: str) -> DataFrame:
    _, e = network(spark, folder)
    return graph.node_info(inputs.zones(spark, folder), e)


def edge_info(spark: SparkSession, folder: str) -> DataFrame:
    _, e = network(spark, folder)
    return graph.edge_info(inputs.table(spark, folder, "route_requests"), e)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    return graph.connected_components(v, e)


def largest_component(spark: SparkSession, folder: str) -> DataFrame:
    """Edges between the zones of the largest component; their vertex table is written beside."""
    v, e = network(spark, folder)
    keep = cut_lineage(graph.largest_component(graph.connected_components(v, e)))
    v.join(keep, "zone_id", "left_semi").write.parquet(os.path.join(new_output_dir(spark, "largest_component"), "vertices"))
    return graph.restrict_edges(e, keep).select(*graph.EDGE_COLUMNS)


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    sp = routing.shortest_paths(inputs.table(spark, folder, "route_requests"), e, v)
    return sp.select("request_id", "weight", "path", "total_distance_km", "total_duration_min", "hops", "success")


def signed_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    return routing.signed_shortest_paths(inputs.table(spark, folder, "route_requests"), e, v)


def reachable_zones(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    return routing.reachable_zones(inputs.table(spark, folder, "route_requests"), e, v, 5.0, 20.0)


def k_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    return routing.k_shortest_paths(inputs.table(spark, folder, "route_requests"), e, v, k=5).drop("total_duration_min")


def k_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five fastest loop-free paths for each route request."""
    v, e = network(spark, folder)
    found = routing.k_shortest_paths(inputs.table(spark, folder, "route_requests"), e, v, k=5, weight="duration")
    return found.select("request_id", "rank", "path", "total_duration_min", "total_distance_km")


def route_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Search cost of the route requests per weight and source, to size one shared search
    per source. The measured search time per weight is recorded as a run."""
    v, e = network(spark, folder)
    requests = inputs.table(spark, folder, "route_requests")
    by_duration = routing.normalise_weight(F.col("weight")) == "duration"
    reports, seconds = [], []
    for weight, asked in (("distance", requests.where(~by_duration)), ("duration", requests.where(by_duration))):
        start = time.time()
        labels = routing.source_labels(asked, e, v, weight)
        seconds.append((weight, time.time() - start))
        reports.append(routing.search_effort(asked, labels).select(F.lit(weight).alias("weight"), "*"))
    results.save_run(spark, os.path.join(shared_dir(spark), "results"), "route_request_latency",
                     sum(s for _, s in seconds), {}, spark.createDataFrame(seconds, "weight string, search_seconds double"))
    return reports[0].unionByName(reports[1])


def stop_cost_matrix(spark: SparkSession, folder: str) -> DataFrame:
    v, e = network(spark, folder)
    return routing.stop_cost_matrix(inputs.table(spark, folder, "tour_stops"), e, v)


def sample_od_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return routing.sample_od_pairs(graph.vertices(inputs.zones(spark, folder)), 60, 42)


def path_metrics(spark: SparkSession, folder: str) -> DataFrame:
    _, e = network(spark, folder)
    return routing.path_metrics(inputs.table(spark, folder, "route_results"), e)


def route_steps(spark: SparkSession, folder: str) -> DataFrame:
    return routing.route_steps(inputs.table(spark, folder, "route_results"), inputs.zones(spark, folder))


def path_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return ev.path_efficiency(inputs.table(spark, folder, "route_results"), inputs.zones(spark, folder))


def route_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return ev.route_comparison(inputs.table(spark, folder, "route_results"), inputs.zones(spark, folder))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.route_summary(route_comparison(spark, folder))


# ---------------------------------------------------------------- DuckDB check SQL


_EDGES_CTE = _CTE + f"""
, agg_ AS (SELECT PULocationID AS src, DOLocationID AS dst, count(trip_distance) AS trip_count,
                  avg(trip_distance * 1.60934) AS d, avg(trip_duration_min) AS t,
                  min(trip_distance * 1.60934) AS mn, max(trip_distance * 1.60934) AS mx
           FROM clean_ WHERE DOLocationID IS NOT NULL GROUP BY 1, 2 HAVING count(trip_distance) >= 3),
edges_ AS (
  SELECT a.src, a.dst, {_r('a.d', 2)} AS distance, {_r('a.t', 2)} AS duration, a.trip_count,
         {_r('2 * 6371 * asin(CASE WHEN sqrt(h) > 1 THEN 1 ELSE sqrt(h) END)', 2)} AS haversine_km,
         {_r('a.d', 2)} AS weight, {_r('a.mn', 2)} AS min_distance, {_r('a.mx', 2)} AS max_distance
  FROM (SELECT a.*, sin(radians(y.lat - x.lat) / 2) * sin(radians(y.lat - x.lat) / 2)
                    + cos(radians(x.lat)) * cos(radians(y.lat)) * sin(radians(y.lon - x.lon) / 2) * sin(radians(y.lon - x.lon) / 2) AS h
        FROM agg_ a JOIN zones_ x ON x.zone_id = a.src JOIN zones_ y ON y.zone_id = a.dst) a)
"""

TRIP_EDGES_SQL = _EDGES_CTE + "SELECT * FROM edges_"

NODE_INFO_SQL = _EDGES_CTE + """
SELECT z.zone_id, z.zone_name, z.lat, z.lon, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) + coalesce(o.n, 0) AS degree, coalesce(o.s, []) AS successors
FROM (SELECT CAST(zone_id AS INTEGER) AS zone_id, zone_name, lat, lon FROM taxi_zones) z
LEFT JOIN (SELECT dst AS zone_id, count(*) AS n FROM edges_ GROUP BY 1) i USING (zone_id)
LEFT JOIN (SELECT src AS zone_id, count(*) AS n, list_sort(list(DISTINCT dst)) AS s FROM edges_ GROUP BY 1) o USING (zone_id)"""

EDGE_INFO_SQL = _EDGES_CTE + """
SELECT r.request_id, e.src, e.dst, e.distance, e.duration, e.trip_count
FROM route_requests r JOIN edges_ e ON e.src = r.source AND e.dst = r.target"""

PROXIMITY_EDGES_SQL = f"""
WITH z AS (SELECT CAST(zone_id AS INTEGER) AS zone_id, lat, lon FROM taxi_zones WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT a.zone_id AS src, b.zone_id AS dst,
             2 * 6371 * asin(CASE WHEN sqrt(h) > 1 THEN 1 ELSE sqrt(h) END) AS km
      FROM (SELECT a.zone_id AS az, b.zone_id AS bz,
                   sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2)
                   + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2) AS h
            FROM z a, z b WHERE a.zone_id <> b.zone_id) q
      JOIN z a ON a.zone_id = q.az JOIN z b ON b.zone_id = q.bz)
SELECT src, dst, {_r('km', 2)} AS distance, {_r('km / 30 * 60', 2)} AS duration, CAST(0 AS BIGINT) AS trip_count,
       {_r('km', 2)} AS haversine_km, {_r('km', 2)} AS weight
FROM p WHERE km <= 10"""

_ROUTE_ENDS = """
WITH z AS (SELECT CAST(zone_id AS INTEGER) AS zone_id, lat, lon FROM taxi_zones),
r AS (SELECT rr.*, a.lat AS alat, a.lon AS alon, b.lat AS blat, b.lon AS blon
      FROM route_results rr LEFT JOIN z a ON a.zone_id = CASE WHEN len(rr.path) > 0 THEN rr.path[1] END
                            LEFT JOIN z b ON b.zone_id = CASE WHEN len(rr.path) > 0 THEN rr.path[-1] END),
e AS (SELECT *, CASE WHEN success AND len(path) > 1 AND total_distance_km IS NOT NULL AND total_distance_km <> 0
                          AND alat IS NOT NULL AND blat IS NOT NULL
                     THEN least(2 * 6371 * asin(CASE WHEN sqrt(h) > 1 THEN 1 ELSE sqrt(h) END) / total_distance_km, 1)
                     ELSE 0 END AS efficiency
      FROM (SELECT *, sin(radians(blat - alat) / 2) * sin(radians(blat - alat) / 2)
                      + cos(radians(alat)) * cos(radians(blat)) * sin(radians(blon - alon) / 2) * sin(radians(blon - alon) / 2) AS h
            FROM r))
"""

PATH_EFFICIENCY_SQL = _ROUTE_ENDS + "SELECT request_id, method, efficiency FROM e"

ROUTE_COMPARISON_SQL = _ROUTE_ENDS + f"""
SELECT request_id, method, distance, duration, hops, efficiency, is_optimal,
       row_number() OVER (PARTITION BY request_id ORDER BY distance NULLS LAST, method) = 1 AS is_best
FROM (SELECT request_id, method, {_r('total_distance_km', 3)} AS distance, {_r('total_duration_min', 2)} AS duration,
             CAST(len(path) - 1 AS INTEGER) AS hops, {_r('efficiency', 4)} AS efficiency, is_optimal
      FROM e WHERE success)"""

ROUTE_SUMMARY_SQL = """
WITH c AS (""" + ROUTE_COMPARISON_SQL + """)
SELECT method, avg(distance) AS mean_distance, avg(duration) AS mean_duration, avg(efficiency) AS mean_efficiency,
       stddev_pop(distance) AS std_distance, count(*) AS routes FROM c GROUP BY method"""

ROUTE_STEPS_SQL = """
SELECT r.request_id, r.method, CAST(p.pos - 1 AS INTEGER) AS position, p.zone_id,
       CASE WHEN p.pos = 1 THEN 'Start' WHEN p.pos = len(r.path) THEN 'End' ELSE 'Step ' || CAST(p.pos - 1 AS VARCHAR) END AS label,
       coalesce(z.zone_name, 'Zone ' || CAST(p.zone_id AS VARCHAR)) AS zone_name, z.lat, z.lon
FROM route_results r, LATERAL (SELECT unnest(r.path) AS zone_id, unnest(range(1, len(r.path) + 1)) AS pos) p
LEFT JOIN taxi_zones z ON z.zone_id = p.zone_id
WHERE r.success"""
