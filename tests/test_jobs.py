import os

from pyspark.sql import functions as F

from taxiflow.plans import jobs, trips


def test_trip_preparation_writes_by_date(spark, sf_small):
    out = jobs.trip_preparation_job(spark, sf_small)
    assert out.count() == trips.clean_trips(spark, sf_small).count()
    assert {"day_period", "PULocationID", "fare_amount"} <= set(out.columns)


def test_prediction_export_roundtrip(spark, sf_small):
    full = jobs.prediction_export(spark, sf_small)
    src = spark.read.parquet(os.path.join(sf_small, "duration_predictions.parquet"))
    assert full.select("id", "trip_duration").exceptAll(src.select("id", "trip_duration")).count() == 0
    assert full.count() == src.count()


def test_zone_keyed_preparation_keeps_unknown_zones(spark, sf_small):
    found = jobs.zone_keyed_preparation_job(spark, sf_small).select("PULocationID").distinct()
    known = spark.read.parquet(os.path.join(sf_small, "taxi_zones.parquet")).select(F.col("zone_id").alias("PULocationID"))
    assert not found.join(known, "PULocationID", "left_anti").isEmpty()
