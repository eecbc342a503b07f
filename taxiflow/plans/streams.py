"""Streaming queries run to completion over a table folder (``availableNow``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from taxiflow.plans import inputs
from taxiflow.session import new_output_dir
from taxiflow.sources.tables import table_path
from taxiflow.streaming import trips as st


def streaming_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly pickups per zone maintained from the trip stream, late rows included."""
    out = new_output_dir(spark, "streaming_zone_demand")
    q = st.start_zone_demand(st.trip_stream(spark, table_path(folder, "trip_records")), inputs.zones(spark, folder),
                             os.path.join(out, "demand"), os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return st.read_zone_demand(spark, os.path.join(out, "demand"))


def streaming_trip_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips from the stream; failing rows go to a quarantine folder."""
    out = new_output_dir(spark, "streaming_trip_cleaning")
    q = st.start_trip_cleaning(st.trip_stream(spark, table_path(folder, "trip_records")), inputs.zones(spark, folder),
                               os.path.join(out, "processed"), os.path.join(out, "quarantine"),
                               os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return st.read_sink(spark, os.path.join(out, "processed")).select(*st.PROCESSED_STREAM_COLUMNS)
