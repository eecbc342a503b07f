"""Zone assignment beyond a city's size, and results under other session time zones."""

import datetime as dt

import numpy as np

from conftest import trips_df, zones_df
from taxiflow.operators import cleaning, demand, zones

NOON = dt.datetime(2016, 3, 1, 12)


def test_nearest_of_five_thousand_zones(spark):
    grid = [(i, f"z{i}", 40.5 + i // 70 * 0.005, -74.2 + i % 70 * 0.005) for i in range(1, 5001)]
    points = np.random.default_rng(1).uniform((40.5, -74.2), (40.85, -73.86), (40, 2))
    trips = trips_df(spark, [(f"id{i}", NOON, 1, la, lo, la, lo, 600) for i, (la, lo) in enumerate(points.tolist())])
    got = {r.id: r.PULocationID for r in zones.assign_zones(trips, zones_df(spark, grid)).collect()}
    for i, (la, lo) in enumerate(points.tolist()):
        assert got[f"id{i}"] == min(grid, key=lambda z: ((la - z[2]) ** 2 + (lo - z[3]) ** 2, z[0]))[0]


def test_no_zone_keeps_no_trip(spark):
    trips = trips_df(spark, [("id1", NOON, 1, 40.75, -73.98, 40.76, -73.97, 600)])
    one = zones_df(spark, [(7, "a", 40.75, -73.98)])
    assert cleaning.clean_trips(trips, one).count() == 1
    assert cleaning.clean_trips(trips, one.where("false")).count() == 0
    assert cleaning.cleaning_report(trips, one.where("false")).first().rows_after == 0


def test_gap_fill_ignores_the_session_time_zone(spark):
    counts = spark.createDataFrame([(NOON, 1, 3), (NOON + dt.timedelta(hours=2), 2, 4)], "hour timestamp_ntz, PULocationID int, demand bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = demand.demand_gap_fill(counts).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(rows) == 6 and sum(r.demand for r in rows) == 7
    assert {r.hour for r in rows} == {NOON + dt.timedelta(hours=h) for h in range(3)}
