"""Readers for the project's tables, by folder and table name, or by file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taxiflow.sources.schemas import TRIP_SCHEMA
from taxiflow.sources.sinks import CSV_TIMESTAMP_READ


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; pushdown and pruning happen at the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType = TRIP_SCHEMA, columns: list[str] | None = None,
               limit: int | None = None) -> DataFrame:
    """Read trip records with an explicit schema from Parquet or headered CSV.

    CSV files may be plain or compressed (gzip and others are recognised by
    extension). CSV columns bind by position, so the header is read first and
    the schema is reordered to match it; columns absent from the file are absent
    from the result.
    ``columns`` projects early; ``limit`` is only for previews.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        by_name = {f.name: f for f in schema.fields}
        fields = [by_name.get(c, T.StructField(c, T.StringType())) for c in header]
        df = (spark.read.option("header", True)
              .option("timestampNTZFormat", CSV_TIMESTAMP_READ)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .schema(T.StructType(fields)).csv(path))
    elif fmt == "parquet":
        present = set(spark.read.parquet(path).columns)
        df = spark.read.schema(T.StructType([f for f in schema.fields if f.name in present])).parquet(path)
    else:
        raise ValueError(f"unsupported trip format {fmt!r}")
    if columns:
        df = df.select(*[c for c in columns if c in df.columns])
    if limit is not None:
        df = df.limit(limit)
    return df
