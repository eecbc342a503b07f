import datetime as dt

from pyspark.sql import functions as F

from conftest import trips_df, zones_df
from taxiflow.operators import cleaning, zones as zone_ops

T0 = dt.datetime(2016, 1, 4, 8, 30)
# Made-up trips near one zone; only the duration differs.
BASE = (T0, 1, 40.70, -73.95, 40.72, -73.93)


def test_clean_duration_bounds(spark):
    rows = [(f"id{i}", *BASE, s) for i, s in enumerate([59, 60, 10800, 10801, None])]
    z = zones_df(spark, [(1, "A", 40.70, -73.95), (2, "B", 40.72, -73.93)])
    kept = cleaning.clean_trips(trips_df(spark, rows), z).select("trip_duration").collect()
    assert sorted(r.trip_duration for r in kept) == [60, 10800]


def test_clean_keeps_repeats_and_rejects_nulls(spark):
    rows = [("a", *BASE, 600), ("a", *BASE, 600), ("b", T0, None, 40.70, -73.95, 40.72, -73.93, 600),
            ("c", T0, 1, None, -73.95, 40.72, -73.93, 600), ("d", None, 1, 40.70, -73.95, 40.72, -73.93, 600),
            ("e", T0, 1, 40.70, -73.95, 40.7001, -73.9501, 600), ("f", T0, 0, 40.70, -73.95, 40.72, -73.93, 600)]
    z = zones_df(spark, [(1, "A", 40.70, -73.95)])
    kept = cleaning.clean_trips(trips_df(spark, rows), z).select("id").collect()
    assert sorted(r.id for r in kept) == ["a", "a"]
    failed = cleaning.normalize_trips(trips_df(spark, rows), z)
    reasons = dict(failed.select("id", cleaning.first_failed_rule(failed).alias("r")).collect())
    assert reasons["b"] == "passengers" and reasons["e"] == "distance" and reasons["d"] == "pickup_time"


def test_duration_filter_bounds(spark):
    rows = [(f"id{i}", *BASE, s) for i, s in enumerate([29, 30, 7200, 7201, None])]
    kept = cleaning.duration_filter(trips_df(spark, rows)).collect()
    assert sorted(r.trip_duration for r in kept) == [30, 7200]


def test_nearest_zone_ties_and_degrees(spark):
    z = zones_df(spark, [(1, "A", 0.0, 0.0), (2, "B", 0.0, 2.0)])
    cents = zone_ops.zone_centroids(z)
    df = spark.createDataFrame([(0.0, 1.0), (None, 1.0)], "lat double, lon double")
    got = [r.z for r in df.select(zone_ops.nearest_zone_expr(cents, "lat", "lon").alias("z")).collect()]
    assert got == [1, None]
    z2 = zones_df(spark, [(1, "A", 61.0, 0.0), (2, "B", 60.0, 1.5)])
    one = spark.createDataFrame([(60.0, 0.0)], "lat double, lon double")
    assert one.select(zone_ops.nearest_zone_expr(zone_ops.zone_centroids(z2), "lat", "lon").alias("z")).first().z == 1


def test_zone_lookup_fallback(spark):
    zt = spark.createDataFrame([(1, 2), (3, None), (None, 1)], "PULocationID int, DOLocationID int")
    z = zones_df(spark, [(1, "A ", 0.0, 0.0), (2, None, 0.0, 1.0)])
    got = dict(zone_ops.zone_lookup(zt, z).collect())
    assert got == {1: "A ", 2: "Zone 2", 3: "Zone 3"}


def test_clean_plan_pushes_filters_to_scan(spark, sf_small):
    from taxiflow.plans import trips
    plan = trips.clean_trips(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trip_duration" in plan.split("PushedFilters")[1][:400]
