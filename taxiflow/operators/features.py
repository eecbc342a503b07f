"""Per-trip model features of the duration model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.calendar import calendar_columns
from taxiflow.functions.geo import bearing_deg, haversine_km

# Input features of the duration model, in model order.
DURATION_FEATURES = ["distance_km", "bearing", "pickup_hour", "pickup_dow", "pickup_month", "is_rush_hour",
                     "is_weekend", "passenger_count", "vendor_id", "center_lat", "center_lon",
                     "delta_lat", "delta_lon"]


def trip_features(trips: DataFrame, keep=("id",)) -> DataFrame:
    """The thirteen duration-model features of every trip; no row is removed."""
    cal = calendar_columns("pickup_datetime")
    pc = F.col("passenger_count")
    clipped = F.when(pc.isNull(), F.lit(None)).when(pc < 1, 1).when(pc > 9, 9).otherwise(pc).cast("int")
    return trips.select(
        *keep,
        haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude").alias("distance_km"),
        bearing_deg("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude").alias("bearing"),
        cal["hour_of_day"].alias("pickup_hour"), cal["day_of_week"].alias("pickup_dow"),
        cal["month"].alias("pickup_month"), cal["is_rush_hour"].alias("is_rush_hour"),
        cal["is_weekend"].alias("is_weekend"), clipped.alias("passenger_count"),
        F.col("vendor_id").cast("int").alias("vendor_id"),
        ((F.col("pickup_latitude") + F.col("dropoff_latitude")) / 2).alias("center_lat"),
        ((F.col("pickup_longitude") + F.col("dropoff_longitude")) / 2).alias("center_lon"),
        (F.col("dropoff_latitude") - F.col("pickup_latitude")).alias("delta_lat"),
        (F.col("dropoff_longitude") - F.col("pickup_longitude")).alias("delta_lon"))
