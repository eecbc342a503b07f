import itertools
import math
import random

from pyspark.sql import functions as F

from conftest import zones_df
from taxiflow.operators import graph, routing, search

# Six-vertex graph: (src, dst, km, minutes); vertex 6 is isolated.
SIX = [(1, 2, 1.00, 5), (1, 3, 2.00, 3), (1, 4, 4.00, 4), (2, 3, 1.50, 1), (2, 4, 2.00, 9),
       (3, 4, 1.00, 2), (4, 4, 0.30, 3), (4, 5, 1.00, 2)]


def edges_df(spark, rows):
    return spark.createDataFrame([(a, b, float(d), float(t), 3, float(d), float(d)) for a, b, d, t in rows],
                                 "src int, dst int, distance double, duration double, trip_count bigint, "
                                 "haversine_km double, weight double")


def verts_df(spark, ids):
    return spark.createDataFrame([(i, f"Z{i}", 40.0 + i / 100, -74.0) for i in ids],
                                 "zone_id int, zone_name string, lat double, lon double")


def requests_df(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, source int, target int, weight string")


def test_graph_stats_six(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    comps = graph.connected_components(v, e)
    s = graph.graph_stats(v, e, comps).first()
    assert s.vertices == 6 and s.edges == 8 and math.isclose(s.density, 8 / 30)
    assert math.isclose(s.mean_degree, 16 / 6) and s.components == 2 and s.largest_component == 5
    assert math.isclose(s.total_distance, 12.80) and not s.weakly_connected
    labels = dict(comps.collect())
    assert labels[6] == 6 and {labels[i] for i in range(1, 6)} == {1}


def test_shortest_paths_six(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    req = requests_df(spark, [(1, 1, 4, "distance"), (2, 1, 4, " Duration "), (3, 5, 1, None), (4, 1, 6, "distance"),
                              (5, 1, 99, "distance"), (6, 3, 3, "distance"), (7, 2, None, "distance")])
    out = {r.request_id: r for r in routing.shortest_paths(req, e, v).collect()}
    assert out[1].path == [1, 2, 4] and out[1].total_distance_km == 3.0 and out[1].total_duration_min == 14.0
    assert out[2].path == [1, 4] and out[2].total_distance_km == 4.0 and out[2].total_duration_min == 4.0
    for k in (3, 4, 5, 7):
        assert not out[k].success and out[k].path == [] and out[k].hops is None
    assert out[6].path == [3] and out[6].total_distance_km == 0.0


def test_reachable_duration_on_distance_path(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    req = requests_df(spark, [(1, 1, 2, "distance")])
    got = {r.zone_id for r in routing.reachable_zones(req, e, v, None, 10.0).collect()}
    assert got == {2, 3}


def test_k_shortest_six(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    req = requests_df(spark, [(1, 1, 4, "distance"), (2, 5, 1, "distance")])
    got = [(r.path, r.total_distance_km) for r in routing.k_shortest_paths(req, e, v, 5).orderBy("request_id", "rank").collect()]
    assert got == [([1, 2, 4], 3.0), ([1, 3, 4], 3.0), ([1, 2, 3, 4], 3.5), ([1, 4], 4.0)]


def test_negative_cycle_fails_only_affected_searches(spark):
    rows = [(a, b, int(round(d * 100))) for a, b, d, _ in SIX if a != b] + [(4, 1, -500)]
    e = spark.createDataFrame([(a, b, w, 0, 0) for a, b, w in rows], "src int, dst int, w long, wd long, wt long")
    seeds = search.seed_labels(spark.createDataFrame([(1, 1), (5, 5)], "source int, vertex int"), ["source"])
    best = search.relax(seeds, e, ["source"], max_rounds=8)
    bad = {r.source for r in search.violated_keys(best, e, ["source"]).collect()}
    assert bad == {1}


def _brute(edges, s, t, key="distance"):
    adj = {}
    for a, b, d, m in edges:
        if a != b:
            adj.setdefault(a, []).append((b, round(d * 100), round(m * 100)))
    found = []

    def walk(path, c, dd, tt):
        if path[-1] == t:
            found.append((c, len(path) - 1, path, dd, tt))
            return
        for b, d, m in adj.get(path[-1], []):
            if b not in path:
                w = d if key == "distance" else m
                walk(path + [b], c + w, dd + d, tt + m)
    walk([s], 0, 0, 0)
    return sorted(found)


def test_paths_match_brute_force(spark):
    rng = random.Random(7)
    nodes = list(range(1, 8))
    pairs = [(a, b) for a in nodes for b in nodes if a != b and rng.random() < 0.4]
    edges = [(a, b, rng.choice([1.0, 1.5, 2.0, 2.5]), rng.choice([2.0, 3.0, 5.0])) for a, b in pairs]
    v, e = verts_df(spark, nodes), edges_df(spark, edges)
    reqs = [(i, a, b, w) for i, (a, b, w) in enumerate(
        (a, b, w) for a in nodes for b in nodes if a != b for w in ("distance", "duration"))]
    out = {r.request_id: r for r in routing.shortest_paths(requests_df(spark, reqs), e, v).collect()}
    for rid, a, b, w in reqs:
        sols = _brute(edges, a, b, w)
        if not sols:
            assert not out[rid].success
        else:
            assert out[rid].path == sols[0][2], (a, b, w)
    kreq = [(i, a, b, "distance") for i, (a, b) in enumerate(itertools.islice(((a, b) for a in nodes for b in nodes if a != b), 12))]
    ks = routing.k_shortest_paths(requests_df(spark, kreq), e, v, 3).collect()
    for rid, a, b, _ in kreq:
        want = [s[2] for s in _brute(edges, a, b)][:3]
        got = [r.path for r in sorted((r for r in ks if r.request_id == rid), key=lambda r: r.rank)]
        assert got == want, (a, b)


def test_order_tour_two_opt():
    pos = {1: 0, 2: 1, 3: -2, 4: 5}
    cost = {(a, b): abs(pos[a] - pos[b]) for a in pos for b in pos if a != b}
    assert routing.order_tour([1, 2, 3, 4], 1, cost, max_passes=0) == [1, 2, 3, 4]
    assert routing.order_tour([1, 2, 3, 4], 1, cost) == [1, 3, 2, 4]


def test_plan_tours_end_to_end(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    stops = spark.createDataFrame([(1, 0, 4, False), (1, 1, 2, False), (1, 2, 1, True), (1, 3, 2, False),
                                   (2, 0, 1, True), (2, 1, 6, False), (3, 0, 2, True), (3, 1, 99, False)],
                                  "tour_id bigint, position int, zone_id int, is_start boolean")
    out = {r.tour_id: r for r in routing.plan_tours(stops, e, v).collect()}
    assert out[1].success and out[1].stop_order == [1, 2, 4] and out[1].path == [1, 2, 4]
    assert out[1].total_distance_km == 3.0
    assert not out[2].success and not out[3].success and out[3].path == []


def test_proximity_edges_match_all_pairs(spark):
    z = zones_df(spark, [(1, "A", 40.70, -74.00), (2, "B", 40.75, -74.00), (3, "C", 40.70, -73.90),
                         (4, "D", 40.95, -73.70), (5, "E", 40.70, -74.00)])
    got = {(r.src, r.dst) for r in graph.proximity_edges(z).collect()}
    from taxiflow.functions.geo import haversine_km
    pairs = (z.alias("a").join(z.alias("b"), F.col("a.zone_id") != F.col("b.zone_id"))
             .where(haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= 10)
             .select(F.col("a.zone_id"), F.col("b.zone_id")).collect())
    assert got == {(a, b) for a, b in pairs} and (1, 5) in got


def test_k_fastest_six(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    found = routing.k_shortest_paths(requests_df(spark, [(1, 1, 4, None)]), e, v, 5, "duration").orderBy("rank").collect()
    assert [(r.path, r.total_duration_min) for r in found] == [
        ([1, 4], 4.0), ([1, 3, 4], 5.0), ([1, 2, 3, 4], 8.0), ([1, 2, 4], 14.0)]


def test_fastest_path_depends_on_departure_hour(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    slow = spark.sql("SELECT 1 AS PULocationID, 4 AS DOLocationID, 10.0D AS trip_duration_min, "
                     "TIMESTAMP_NTZ '2016-03-01 08:10:00' AS pickup_datetime FROM range(3)")
    asked = spark.sql("SELECT * FROM VALUES (1L, 1, 4, TIMESTAMP_NTZ '2016-05-01 08:59:00'), (2L, 1, 4, TIMESTAMP_NTZ '2016-05-01 09:00:00'), "
                      "(3L, 1, 6, TIMESTAMP_NTZ '2016-05-01 09:00:00'), (4L, 2, 2, TIMESTAMP_NTZ '2016-05-01 09:00:00') "
                      "AS t(request_id, source, target, requested_at)")
    out = {r.request_id: r for r in routing.fastest_at_departure(asked, routing.hourly_durations(slow, e), v).collect()}
    assert out[1].path == [1, 3, 4] and out[1].total_duration_min == 5.0 and out[1].departure_hour == 8
    assert out[2].path == [1, 4] and out[2].total_duration_min == 4.0
    assert not out[3].success and out[3].path == [] and out[3].hops is None
    assert out[4].path == [2] and out[4].total_duration_min == 0.0


def test_search_effort_counts_vertices_up_to_the_target(spark):
    v, e = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    asked = requests_df(spark, [(1, 1, 3, None), (2, 1, 99, None), (3, 1, 1, None), (4, 99, 1, None)])
    out = {r.source: r for r in routing.search_effort(asked, routing.source_labels(asked, e, v, "distance")).collect()}
    assert (out[1].popularity_rank, out[1].requests, out[1].targets) == (1, 3, 3)
    assert (out[1].mean_explored, out[1].separate_explored, out[1].shared_explored) == (3.0, 9, 5)
    assert (out[99].popularity_rank, out[99].separate_explored) == (2, 0)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    n, rounds = 1000, []
    order = random.Random(2).sample(range(n), n)
    chain = [(a, b, 1, 1) for a, b in itertools.pairwise(order)] + [(5000, 5001, 1, 1), (5001, 5000, 1, 1), (5000, 5000, 1, 1)]
    monkeypatch.setattr(graph, "drop_tables", lambda spark, tables: rounds.append(len(tables)))
    found = graph.connected_components(verts_df(spark, [*range(n), 5000, 5001, 6000]), edges_df(spark, chain))
    assert dict(found.collect()) == dict.fromkeys(range(n), 0) | {5000: 5000, 5001: 5000, 6000: 6000}
    assert len(rounds) <= 12
