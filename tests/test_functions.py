import math

from pyspark.sql import functions as F

from taxiflow.functions.calendar import calendar_columns, day_period
from taxiflow.functions.geo import bearing_deg, haversine_km, round_half_away
from taxiflow.functions.measures import fare_amount


def test_haversine_and_bearing(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (5.0, 5.0, 5.0, 5.0),
                                (None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("km"), bearing_deg("a", "b", "c", "d").alias("deg")).collect()
    assert math.isclose(rows[0].km, 111.194927, abs_tol=1e-6) and math.isclose(rows[0].deg, 90.0)
    assert math.isclose(rows[1].km, 111.194927, abs_tol=1e-6) and math.isclose(rows[1].deg, 0.0)
    assert rows[2].km == 0.0 and rows[2].deg == 0.0
    assert rows[3].km is None and rows[3].deg is None


def test_haversine_symmetric(spark):
    df = spark.createDataFrame([(40.7, -74.0, 40.8, -73.9), (40.6, -73.8, 40.9, -74.2)], "a double, b double, c double, d double")
    r = df.select((haversine_km("a", "b", "c", "d") - haversine_km("c", "d", "a", "b")).alias("x")).collect()
    assert all(abs(x.x) < 1e-9 for x in r)


def test_fare_and_rounding(spark):
    r = spark.range(1).select(fare_amount(F.lit(2.0), F.lit(10.0)).alias("f"),
                              round_half_away(F.lit(2.675), 2).alias("a"), round_half_away(F.lit(-0.125), 2).alias("b"),
                              round_half_away(F.lit(1.005), 2).alias("c")).first()
    assert r.f == 12.5 and r.a == 2.68 and r.b == -0.13 and r.c == 1.01


def test_rush_hour_and_day_period(spark):
    hours = [6, 7, 9, 10, 12, 13, 18, 19, 20]
    df = spark.createDataFrame([(h,) for h in hours], "h int").select(
        F.make_timestamp_ntz(F.lit(2016), F.lit(1), F.lit(4), "h", F.lit(0), F.lit(0)).alias("ts"))
    cal = calendar_columns("ts", with_names=True)
    rows = df.select(cal["is_rush_hour"].alias("r"), day_period("ts").alias("p"), cal["day_of_week"].alias("d"),
                     cal["day_name"].alias("n")).collect()
    assert [x.r for x in rows] == [0, 1, 1, 0, 0, 0, 1, 1, 0]
    assert [x.p for x in rows] == [0, 1, 1, 1, 1, 2, 2, 3, 3]
    assert {x.d for x in rows} == {0} and {x.n for x in rows} == {"Monday"}
