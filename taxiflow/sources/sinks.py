"""Headered CSV sinks for processed trips, demand tables and predictions.

Timestamps are written with microseconds in the same pattern the trip reader
parses, doubles in their shortest exact form, and strings untrimmed (flag values
with stray spaces are data), so a table written here and read back with its
schema is the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Pattern of naive timestamps in CSV files written and read by the library.
CSV_TIMESTAMP_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_TIMESTAMP_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as headered CSV, one file per task
    (optionally ``gzip``-compressed)."""
    w = (df.write.mode("overwrite").option("header", True)
         .option("timestampNTZFormat", CSV_TIMESTAMP_WRITE).option("timestampFormat", CSV_TIMESTAMP_WRITE)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
