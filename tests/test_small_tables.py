"""Operators on small hand-made tables with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import trips_df
from taxiflow.operators import cleaning, evaluation, graph, profiling, routing
from taxiflow.sources import schema_check
from test_routing import SIX, edges_df, requests_df, verts_df

T = dt.datetime(2016, 1, 4, 8)


def test_schema_report_names_missing_columns(spark):
    whole, part = trips_df(spark, []), spark.createDataFrame([], "id string, vendor_id int")
    report = schema_check.schema_report(spark, {"whole": whole, "part": part}).collect()
    missing = {r.column_name for r in report if not r.present}
    assert all(r.present for r in report if r.table_name == "whole")
    assert missing == set(schema_check.SCORING_COLUMNS) - {"id", "vendor_id"}
    with pytest.raises(ValueError, match="pickup_datetime"):
        schema_check.require_columns(part)


def test_box_holds_both_ends(spark):
    inside, outside = (40.7, -74.0), (41.5, -74.0)
    rows = [("a", T, 1, *inside, *inside, 600), ("b", T, 1, *inside, *outside, 600), ("c", T, 1, *outside, *inside, 600),
            ("d", T, 1, None, -74.0, *inside, 600)]
    assert [r.id for r in cleaning.bbox_filter(trips_df(spark, rows)).collect()] == ["a"]


def test_residuals_and_overlay(spark):
    rows = [(1, "m", 7, T, 1, T, 10.0, 12.0), (1, "m", 7, T, 1, T, 10.0, 12.0), (2, "m", 7, T, 1, T, 10.0, 6.0),
            (1, "m", 7, T, 2, T, 10.0, 10.0), (1, "m", 7, T, 1, T, 10.0, None)]
    df = spark.createDataFrame(rows, "run_id bigint, model string, zone_id int, origin_ts timestamp_ntz, horizon_step int, "
                                     "target_ts timestamp_ntz, y_true double, y_pred double")
    assert sorted((r.residual, r.sign) for r in evaluation.residuals(df).collect()) == [(-4.0, -1), (0.0, 0), (2.0, 1)]
    overlay = evaluation.forecast_overlay(df).collect()
    assert [(r.actual, r.y_pred) for r in overlay] == [(10.0, 9.0)]


def test_correlation_of_linear_and_constant_columns(spark):
    df = spark.createDataFrame([(float(x), -2.0 * x, 5.0) for x in range(6)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9 and math.isclose(r["a", "b"], -1) and r["a", "b"] == r["b", "a"] and r["a", "a"] == 1
    assert all(r[k] is None for k in r if "c" in k)


def test_samples_are_repeatable_and_without_replacement(spark):
    df = spark.range(500)
    one = {r.id for r in profiling.sample_rows(df, 50).collect()}
    assert len(one) == 50 and one == {r.id for r in profiling.sample_rows(df.repartition(7), 50).collect()}
    assert one != {r.id for r in profiling.sample_rows(df, 50, seed=1).collect()}
    assert profiling.sample_rows(df, 1000).count() == 500


def test_sampled_pairs_join_different_vertices(spark):
    pairs = routing.sample_od_pairs(verts_df(spark, [3, 5, 9]), 40).collect()
    assert len(pairs) == 40 and all(p.src != p.dst for p in pairs)
    assert {(p.src, p.dst) for p in pairs} == {(a, b) for a in (3, 5, 9) for b in (3, 5, 9) if a != b}
    assert routing.sample_od_pairs(verts_df(spark, [3]), 40).isEmpty()


def test_node_demand_keeps_idle_zones(spark):
    counts = spark.createDataFrame([(1, 4), (1, 6), (2, 5)], "PULocationID int, demand bigint")
    out = {r.zone_id: (r.demand, r.ratio) for r in graph.node_demand(counts, verts_df(spark, [1, 2, 3])).collect()}
    assert out == {1: (10, 1.0), 2: (5, 0.5), 3: (0, 0.0)}


def test_largest_component_takes_the_lower_id_on_ties(spark):
    parts = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)], "zone_id int, component int")
    assert {r.zone_id for r in graph.largest_component(parts).collect()} == {1, 2}


def test_edge_info_and_path_metrics(spark):
    edges = edges_df(spark, SIX)
    found = graph.edge_info(requests_df(spark, [(1, 1, 3, None), (2, 3, 1, None), (3, 1, None, None)]), edges).collect()
    assert [(r.request_id, r.distance, r.duration) for r in found] == [(1, 2.0, 3.0)]
    routes = spark.createDataFrame([(1, "a", [1, 2, 4], True), (2, "a", [1, 5], True), (3, "a", [2], True), (4, "a", [], False)],
                                   "request_id bigint, method string, path array<int>, success boolean")
    out = {r.request_id: (r.num_stops, r.hops, r.distance_km, r.duration_min) for r in routing.path_metrics(routes, edges).collect()}
    assert out == {1: (3, 2, 3.0, 14.0), 2: (2, 1, None, None), 3: (1, 0, 0.0, 0.0)}


def test_signed_costs_differ_by_the_potentials_of_the_ends(spark):
    """Potentials cancel along a path, so the cheapest signed path is the shortest one."""
    verts, edges = verts_df(spark, range(1, 7)), edges_df(spark, SIX)
    requests = requests_df(spark, [(i, 1, t, "distance") for i, t in enumerate((2, 3, 4, 5))])
    shortest = {r.request_id: r.path for r in routing.shortest_paths(requests, edges, verts).collect()}
    ends = verts.select("zone_id", routing.potential(F.col("zone_id")).cast("double")).collect()
    height = {zone: p for zone, p in ends}
    assert len(set(height.values())) > 1
    for r in routing.signed_shortest_paths(requests, edges, verts).collect():
        assert r.success and r.path == shortest[r.request_id]
        assert math.isclose(r.signed_cost, r.total_distance_km + height[1] - height[r.path[-1]], abs_tol=1e-9)
