"""Streaming trip cleaning and hourly zone demand.

Both streams read trip files as they arrive and write through ``foreachBatch``
into folders keyed by the micro-batch id. Writing a batch overwrites exactly that
batch's folder, so a batch replayed after a failure replaces its own output and
is never counted twice; the checkpoint records which files were consumed, so a
restarted query resumes where it stopped.

Zone demand keeps no streaming state: each batch stores its partial counts per
(hour, zone), and the demand table is their sum. A row that arrives days late
simply adds to its hour, however late it is; nothing is dropped by a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.operators import cleaning, demand
from taxiflow.operators.zones import zone_centroids
from taxiflow.sources.schemas import TRIP_SCHEMA

FILES_PER_BATCH = 1000

PROCESSED_STREAM_COLUMNS = ["id", "pickup_datetime", "PULocationID", "DOLocationID",
                            "trip_duration_min", "trip_distance", "fare_amount"]


def trip_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Trip files under ``path`` as a stream. ``path`` may be a folder, a glob, or a
    single Parquet file (watched as a one-file glob). A backlog of more than
    ``files_per_batch`` files is read in several batches."""
    if path.endswith(".parquet") and not os.path.isdir(path):
        path = path[:-1] + "[t]"
    return spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _batch_dir(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id}")


def start_zone_demand(stream: DataFrame, zones: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True):
    """Start the demand stream; partial counts go to ``sink``/batch=<id>."""
    kept = cleaning.clean_processed(stream, zones)

    def write(batch: DataFrame, batch_id: int):
        demand.zone_demand(batch).write.mode("overwrite").parquet(_batch_dir(sink, batch_id))

    w = kept.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_zone_demand(spark: SparkSession, sink: str) -> DataFrame:
    """Current demand per (hour, zone): the sum of all batches' partial counts."""
    parts = spark.read.schema("hour timestamp_ntz, PULocationID int, demand bigint, batch bigint").parquet(sink)
    return parts.groupBy("hour", "PULocationID").agg(F.sum("demand").cast("long").alias("demand"))


def start_trip_cleaning(stream: DataFrame, zones: DataFrame, processed: str, quarantine: str,
                        checkpoint: str, available_now: bool = True):
    """Start the cleaning stream: kept rows to ``processed``, failing rows with the
    first rule they fail to ``quarantine``. Without any zone no trip can be placed, and all fail."""
    normalised = cleaning.normalize_trips(stream, zones)
    rule = cleaning.first_failed_rule(normalised)
    if not zone_centroids(zones):
        rule = F.coalesce(rule, F.lit("pickup_zone"))
    tagged = normalised.withColumn("failed_rule", rule)

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        batch.where(F.col("failed_rule").isNull()).select(*PROCESSED_STREAM_COLUMNS).write.mode(
            "overwrite").parquet(_batch_dir(processed, batch_id))
        batch.where(F.col("failed_rule").isNotNull()).select(
            *TRIP_SCHEMA.fieldNames(), "failed_rule").write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id))
        batch.unpersist()

    w = tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")
