"""Explicit schemas of the tables the jobs read.

Timestamps are naive local wall-clock times (``timestamp_ntz``)."""

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
])

UNLABELLED_SCHEMA = T.StructType([f for f in TRIP_SCHEMA.fields
                                  if f.name not in ("dropoff_datetime", "trip_duration")])

ZONE_TRIP_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("trip_duration_min", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
])

RAW_TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
