"""Shared inputs of the queries: the tables of a folder and the derived clean
trips, zone demand and city series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxiflow.operators import cleaning, demand
from taxiflow.sources.schemas import TRIP_SCHEMA, UNLABELLED_SCHEMA
from taxiflow.sources.tables import read_table, read_trips, table_path


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, table_path(folder, "trip_records"), schema=TRIP_SCHEMA)


def unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, table_path(folder, "unlabelled_trips"), schema=UNLABELLED_SCHEMA)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def clean_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with measures and zones."""
    return cleaning.clean_processed(trips(spark, folder), zones(spark, folder))


def zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return demand.zone_demand(clean_processed(spark, folder))


def city_series(spark: SparkSession, folder: str) -> DataFrame:
    return demand.city_demand(zone_counts(spark, folder))


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB statements over the tables registered as views under their names. They
# state the same results with plain SQL (an all-zone ranking instead of the inline
# nearest-zone expression) and serve as independent checks of the queries.

CLEAN_TRIPS_CTE = """
WITH zones_ AS (
  SELECT CAST(zone_id AS INTEGER) AS zone_id, zone_name, lat, lon FROM taxi_zones
  WHERE zone_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
raw_ AS (SELECT *, row_number() OVER () AS rid_ FROM trip_records),
hav_ AS (
  SELECT *, 2 * 6371 * asin(CASE WHEN sqrt(a_) > 1 THEN 1 ELSE sqrt(a_) END) AS km_
  FROM (SELECT *,
          sin(radians(dropoff_latitude - pickup_latitude) / 2) * sin(radians(dropoff_latitude - pickup_latitude) / 2)
          + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
            * sin(radians(dropoff_longitude - pickup_longitude) / 2) * sin(radians(dropoff_longitude - pickup_longitude) / 2) AS a_
        FROM raw_)),
pu_ AS (
  SELECT r.rid_, z.zone_id FROM raw_ r, zones_ z
  WHERE r.pickup_latitude IS NOT NULL AND r.pickup_longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.rid_ ORDER BY
    (r.pickup_latitude - z.lat) * (r.pickup_latitude - z.lat) + (r.pickup_longitude - z.lon) * (r.pickup_longitude - z.lon),
    z.zone_id) = 1),
do_ AS (
  SELECT r.rid_, z.zone_id FROM raw_ r, zones_ z
  WHERE r.dropoff_latitude IS NOT NULL AND r.dropoff_longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.rid_ ORDER BY
    (r.dropoff_latitude - z.lat) * (r.dropoff_latitude - z.lat) + (r.dropoff_longitude - z.lon) * (r.dropoff_longitude - z.lon),
    z.zone_id) = 1),
norm_ AS (
  SELECT h.*, CAST(trip_duration AS DOUBLE) / 60 AS trip_duration_min, km_ * 0.621371 AS trip_distance,
         pu_.zone_id AS PULocationID, do_.zone_id AS DOLocationID,
         2.5 + 2.5 * (km_ * 0.621371) + 0.5 * (CAST(trip_duration AS DOUBLE) / 60) AS fare_amount
  FROM hav_ h LEFT JOIN pu_ USING (rid_) LEFT JOIN do_ USING (rid_)),
clean_ AS (
  SELECT * FROM norm_
  WHERE trip_duration BETWEEN 60 AND 10800 AND passenger_count BETWEEN 1 AND 9
    AND pickup_latitude BETWEEN 40.5 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.7
    AND dropoff_latitude BETWEEN 40.5 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.7
    AND trip_distance BETWEEN 0.1 AND 100 AND pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL),
zone_demand_ AS (
  SELECT date_trunc('hour', pickup_datetime) AS hour, PULocationID, count(*) AS demand FROM clean_ GROUP BY ALL),
city_ AS (
  SELECT timestamp, demand, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
         CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
         CASE WHEN isodow(timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
         CAST(month(timestamp) AS INTEGER) AS month,
         CASE WHEN hour(timestamp) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
         sin(2 * pi() * hour(timestamp) / 24) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24) AS hour_cos,
         sin(2 * pi() * (isodow(timestamp) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(timestamp) - 1) / 7) AS dow_cos,
         sin(2 * pi() * month(timestamp) / 12) AS month_sin, cos(2 * pi() * month(timestamp) / 12) AS month_cos
  FROM (SELECT hour AS timestamp, sum(demand) AS demand FROM zone_demand_ GROUP BY 1))
"""


def rounded_sql(expr: str, places: int) -> str:
    """Half-away-from-zero rounding in SQL, the same formula as the library's."""
    s = 10 ** places
    return f"(sign({expr}) * floor(abs({expr}) * {s} + 0.5 + 1e-9) / {s})"
