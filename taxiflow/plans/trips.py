"""Queries over raw and clean trips: cleaning, measures, zones and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.functions.calendar import calendar_columns, cyclical_columns, day_period as day_period_col
from taxiflow.functions.geo import bearing_deg as bearing_col, haversine_km as haversine_col
from taxiflow.operators import cleaning, profiling, zones as zone_ops
from taxiflow.operators.features import trip_features as trip_feature_table
from taxiflow.plans import inputs
from taxiflow.plans.inputs import CLEAN_TRIPS_CTE as _CTE
from taxiflow.session import cut_lineage
from taxiflow.sources.schema_check import schema_report


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips that pass every validity rule, repeats kept."""
    return cleaning.clean_trips(inputs.trips(spark, folder), inputs.zones(spark, folder))


def duration_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips whose duration is within the duration model's 30-7200 s range."""
    return cleaning.duration_filter(inputs.trips(spark, folder))


def bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with both ends in the service box."""
    return cleaning.bbox_filter(inputs.trips(spark, folder))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after cleaning, in one scan."""
    return cleaning.cleaning_report(inputs.trips(spark, folder), inputs.zones(spark, folder))


def haversine_km(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.trips(spark, folder)
    return t.select("id", haversine_col("pickup_latitude", "pickup_longitude",
                                        "dropoff_latitude", "dropoff_longitude").alias("distance_km"))


def bearing_deg(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.trips(spark, folder)
    return t.select("id", bearing_col("pickup_latitude", "pickup_longitude",
                                      "dropoff_latitude", "dropoff_longitude").alias("bearing_deg"))


def trip_measures(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaning.with_measures(inputs.trips(spark, folder))
    return t.select("id", "trip_duration_min", "trip_distance", "fare_amount")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.trips(spark, folder)
    cols = calendar_columns("pickup_datetime", with_names=True)
    return t.select("id", *[c.alias(n) for n, c in cols.items()])


def day_period(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.trips(spark, folder)
    return t.select("id", day_period_col("pickup_datetime").alias("day_period"))


def cyclical_features(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.trips(spark, folder)
    return t.select("id", *[c.alias(n) for n, c in cyclical_columns("pickup_datetime").items()])


def normalize_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaning.normalize_trips(inputs.trips(spark, folder), inputs.zones(spark, folder))
    return t.select("id", "pickup_datetime", "trip_duration_min", "trip_distance",
                    "PULocationID", "DOLocationID", "fare_amount")


def nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_ops.assign_zones(inputs.trips(spark, folder), inputs.zones(spark, folder))
    return t.select("id", "PULocationID", "DOLocationID")


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return zone_ops.zone_lookup(inputs.table(spark, folder, "zone_trips"), inputs.zones(spark, folder))


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    return trip_feature_table(inputs.unlabelled(spark, folder))


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: inputs.table(spark, folder, name)
              for name in ("trip_records", "unlabelled_trips", "zone_trips")}
    return schema_report(spark, tables)


def trip_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.trip_overview(inputs.clean_processed(spark, folder))


def trips_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.trips_by_time(inputs.clean_processed(spark, folder))


def weekday_hour_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.weekday_hour_pivot(inputs.clean_processed(spark, folder))


def zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.zone_totals(inputs.clean_processed(spark, folder), inputs.zones(spark, folder))


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_zones(inputs.clean_processed(spark, folder), inputs.zones(spark, folder))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of clean-trip minutes; whole seconds are counted first, so trips are read once."""
    counts = profiling.value_counts(inputs.clean_processed(spark, folder), "trip_duration_min")
    return profiling.histogram(counts, "trip_duration_min", 80)


def measure_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of clean-trip distance and fare and of hourly city demand."""
    trips = profiling.measure_histograms(inputs.clean_processed(spark, folder), {"trip_distance": 80, "fare_amount": 80})
    city = cut_lineage(inputs.city_series(spark, folder).select("demand"))
    return trips.unionByName(profiling.measure_histograms(city, {"demand": 60}))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.box_stats(inputs.clean_processed(spark, folder), "passenger_count", "trip_duration_min")


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_box_stats(inputs.clean_processed(spark, folder), "passenger_count", "trip_duration_min")


def preview_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview(inputs.trips(spark, folder), 20)


def sample_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sample_rows(inputs.trips(spark, folder), 5000, seed=42)


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.prediction_summary(inputs.table(spark, folder, "duration_predictions"))


def prediction_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.prediction_breakdown(inputs.table(spark, folder, "duration_predictions"),
                                          inputs.unlabelled(spark, folder))




# ---------------------------------------------------------------- DuckDB check SQL


_RAW = ("id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude, "
        "dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration")

CLEAN_TRIPS_SQL = _CTE + f"SELECT {_RAW} FROM clean_"

DURATION_FILTER_SQL = f"SELECT {_RAW} FROM trip_records WHERE trip_duration BETWEEN 30 AND 7200"

BBOX_FILTER_SQL = (f"SELECT {_RAW} FROM trip_records WHERE pickup_latitude BETWEEN 40.5 AND 41.0 "
                   "AND pickup_longitude BETWEEN -74.3 AND -73.7 AND dropoff_latitude BETWEEN 40.5 AND 41.0 "
                   "AND dropoff_longitude BETWEEN -74.3 AND -73.7")

CLEANING_REPORT_SQL = _CTE + """
SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed,
       CASE WHEN b = 0 THEN NULL ELSE 100.0 * (b - a) / b END AS pct_removed
FROM (SELECT (SELECT count(*) FROM trip_records) AS b, (SELECT count(*) FROM clean_) AS a)"""

HAVERSINE_KM_SQL = _CTE + "SELECT id, km_ AS distance_km FROM hav_"

BEARING_DEG_SQL = """
SELECT id, CASE WHEN b >= 360 THEN 0 ELSE b END AS bearing_deg FROM (
  SELECT id, ((degrees(atan2(sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)),
      cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
      - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * cos(radians(dropoff_longitude - pickup_longitude))))
      + 360) % 360 + 360) % 360 AS b
  FROM trip_records)"""

TRIP_MEASURES_SQL = _CTE + "SELECT id, trip_duration_min, trip_distance, fare_amount FROM norm_"

CALENDAR_FEATURES_SQL = """
SELECT id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       CASE WHEN pickup_datetime IS NULL THEN NULL WHEN isodow(pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN pickup_datetime IS NULL THEN NULL WHEN hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
       dayname(pickup_datetime) AS day_name, CAST(pickup_datetime AS DATE) AS pickup_date
FROM trip_records"""

DAY_PERIOD_SQL = """
SELECT id, CASE WHEN hour(pickup_datetime) <= 6 THEN 0 WHEN hour(pickup_datetime) <= 12 THEN 1
                WHEN hour(pickup_datetime) <= 18 THEN 2 WHEN pickup_datetime IS NOT NULL THEN 3 END AS day_period
FROM trip_records"""

CYCLICAL_FEATURES_SQL = """
SELECT id, sin(2 * pi() * hour(pickup_datetime) / 24) AS hour_sin, cos(2 * pi() * hour(pickup_datetime) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(pickup_datetime) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(pickup_datetime) - 1) / 7) AS dow_cos,
       sin(2 * pi() * month(pickup_datetime) / 12) AS month_sin, cos(2 * pi() * month(pickup_datetime) / 12) AS month_cos
FROM trip_records"""

NORMALIZE_TRIPS_SQL = _CTE + """
SELECT id, pickup_datetime, trip_duration_min, trip_distance, PULocationID, DOLocationID, fare_amount FROM norm_"""

NEAREST_ZONE_SQL = _CTE + "SELECT id, PULocationID, DOLocationID FROM norm_"

ZONE_LOOKUP_SQL = """
SELECT i.zone_id, coalesce(z.zone_name, 'Zone ' || CAST(i.zone_id AS VARCHAR)) AS zone_name
FROM (SELECT PULocationID AS zone_id FROM zone_trips UNION SELECT DOLocationID FROM zone_trips) i
LEFT JOIN taxi_zones z ON z.zone_id = i.zone_id WHERE i.zone_id IS NOT NULL"""

TRIP_OVERVIEW_SQL = _CTE + """
SELECT count(*) AS trips, count(DISTINCT PULocationID) AS pickup_zones, avg(trip_distance) AS mean_distance,
       avg(trip_duration_min) AS mean_duration_min, avg(fare_amount) AS mean_fare FROM clean_"""

TRIPS_BY_TIME_SQL = _CTE + """
SELECT 'hour' AS dimension, CAST(hour(pickup_datetime) AS INTEGER) AS hour, NULL::INTEGER AS weekday,
       NULL::VARCHAR AS day_name, NULL::DATE AS date, count(*) AS trips FROM clean_ GROUP BY 2
UNION ALL
SELECT 'weekday', NULL, CAST(isodow(pickup_datetime) - 1 AS INTEGER), dayname(pickup_datetime), NULL, count(*)
FROM clean_ GROUP BY 3, 4
UNION ALL
SELECT 'date', NULL, NULL, NULL, CAST(pickup_datetime AS DATE), count(*) FROM clean_ GROUP BY 5"""

WEEKDAY_HOUR_PIVOT_SQL = _CTE + """
SELECT g.weekday, CASE g.weekday WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday'
         WHEN 3 THEN 'Thursday' WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' ELSE 'Sunday' END AS day_name,
       g.hour, coalesce(c.trips, 0) AS trips
FROM (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(7) r(w), range(24) s(h)) g
LEFT JOIN (SELECT isodow(pickup_datetime) - 1 AS weekday, hour(pickup_datetime) AS hour, count(*) AS trips
           FROM clean_ GROUP BY ALL) c USING (weekday, hour)"""

ZONE_TOTALS_SQL = _CTE + """
SELECT c.zone_id, coalesce(z.zone_name, 'Zone ' || CAST(c.zone_id AS VARCHAR)) AS zone_name, z.lat, z.lon, c.trips,
       c.trips / max(c.trips) OVER () AS ratio
FROM (SELECT PULocationID AS zone_id, count(*) AS trips FROM clean_ GROUP BY 1) c JOIN zones_ z USING (zone_id)"""

TOP_ZONES_SQL = _CTE + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, zone_id) AS INTEGER) AS rank, zone_id,
       coalesce(zone_name, 'Zone ' || CAST(zone_id AS VARCHAR)) AS zone_name, trips
FROM (SELECT PULocationID AS zone_id, count(*) AS trips FROM clean_ GROUP BY 1) c LEFT JOIN zones_ USING (zone_id)
QUALIFY rank <= 15"""

VALUE_HISTOGRAM_SQL = _CTE + """
, v_ AS (SELECT trip_duration_min AS v FROM clean_),
b_ AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 80 AS w FROM v_),
binned_ AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE least(greatest(
      CASE WHEN v < lo + (r - 1) * w THEN r - 1 WHEN v >= lo + r * w THEN r + 1 ELSE r END, 1), 80) END AS bin
  FROM (SELECT v, lo, w, CAST(floor((v - lo) / nullif(w, 0)) AS INTEGER) + 1 AS r FROM v_, b_))
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(1, 81)) g CROSS JOIN b_
LEFT JOIN (SELECT bin, count(*) AS n FROM binned_ GROUP BY 1) c ON c.bin = g.bin"""

BOX_STATS_SQL = _CTE + """
, q_ AS (SELECT passenger_count, count(*) AS n, quantile_cont(trip_duration_min, 0.25) AS q1,
               quantile_cont(trip_duration_min, 0.5) AS median, quantile_cont(trip_duration_min, 0.75) AS q3
        FROM clean_ GROUP BY 1)
SELECT q.passenger_count, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       count(*) FILTER (WHERE NOT v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM q_ q JOIN (SELECT passenger_count, trip_duration_min AS v FROM clean_) c USING (passenger_count)
GROUP BY ALL"""

PREVIEW_TRIPS_SQL = f"""
SELECT {_RAW} FROM trip_records ORDER BY pickup_datetime NULLS LAST, id NULLS LAST, vendor_id NULLS LAST,
  dropoff_datetime NULLS LAST, passenger_count NULLS LAST, pickup_longitude NULLS LAST, pickup_latitude NULLS LAST,
  dropoff_longitude NULLS LAST, dropoff_latitude NULLS LAST, store_and_fwd_flag NULLS LAST, trip_duration NULLS LAST
LIMIT 20"""

PREDICTION_SUMMARY_SQL = """
SELECT count(*) AS count, avg(trip_duration / 60.0) AS mean_min, min(trip_duration / 60.0) AS min_min,
       quantile_cont(trip_duration / 60.0, 0.95) AS p95_min, max(trip_duration / 60.0) AS max_min
FROM duration_predictions"""

PREDICTION_BREAKDOWN_SQL = """
WITH j AS (SELECT sign(p.trip_duration) * floor(abs(p.trip_duration / 60.0) * 100 + 0.5 + 1e-9) / 100 AS m,
                  hour(u.pickup_datetime) AS h, isodow(u.pickup_datetime) - 1 AS w,
                  CASE WHEN u.passenger_count BETWEEN 1 AND 6 THEN u.passenger_count END AS p
           FROM duration_predictions p JOIN unlabelled_trips u USING (id))
SELECT 'hour' AS dimension, CAST(h AS INTEGER) AS value, avg(m) AS mean_min, count(*) AS n FROM j WHERE h IS NOT NULL GROUP BY 2
UNION ALL SELECT 'weekday', CAST(w AS INTEGER), avg(m), count(*) FROM j WHERE w IS NOT NULL GROUP BY 2
UNION ALL SELECT 'passengers', CAST(p AS INTEGER), avg(m), count(*) FROM j WHERE p IS NOT NULL GROUP BY 2"""

TRIP_FEATURES_SQL = _CTE.split("pu_ AS")[0].rstrip().rstrip(",").replace("FROM trip_records", "FROM unlabelled_trips") + """
SELECT id, km_ AS distance_km,
  CASE WHEN b_ >= 360 THEN 0 ELSE b_ END AS bearing,
  CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pickup_dow,
  CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
  CASE WHEN hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
  CASE WHEN isodow(pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CAST(CASE WHEN passenger_count < 1 THEN 1 WHEN passenger_count > 9 THEN 9 ELSE passenger_count END AS INTEGER) AS passenger_count,
  vendor_id, (pickup_latitude + dropoff_latitude) / 2 AS center_lat, (pickup_longitude + dropoff_longitude) / 2 AS center_lon,
  dropoff_latitude - pickup_latitude AS delta_lat, dropoff_longitude - pickup_longitude AS delta_lon
FROM (SELECT *, ((degrees(atan2(sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)),
      cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
      - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * cos(radians(dropoff_longitude - pickup_longitude))))
      + 360) % 360 + 360) % 360 AS b_ FROM hav_)"""

MEASURE_HISTOGRAMS_SQL = _CTE + """
, v_ AS (SELECT 'trip_distance' AS measure, 80 AS bins, trip_distance AS v FROM clean_
         UNION ALL SELECT 'fare_amount', 80, fare_amount FROM clean_
         UNION ALL SELECT 'demand', 60, demand FROM city_),
b_ AS (SELECT measure, bins, min(v) AS lo, max(v) AS hi FROM v_ WHERE v IS NOT NULL GROUP BY 1, 2),
c_ AS (SELECT measure, CASE WHEN lo = hi THEN 1 ELSE least(1 + floor((v - lo) * b_.bins / (hi - lo)), b_.bins) END AS bin, count(*) AS n
       FROM v_ JOIN b_ USING (measure) WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT measure, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / bins AS lower, lo + g.bin * (hi - lo) / bins AS upper,
       coalesce(n, 0) AS count
FROM b_ JOIN (SELECT range AS bin FROM range(1, 81)) g ON g.bin <= bins LEFT JOIN c_ USING (measure, bin)"""
