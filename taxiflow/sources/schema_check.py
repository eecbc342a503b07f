"""Recognise the kind of a trip table from its schema and check scoring columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns the duration model reads when scoring a trip table.
SCORING_COLUMNS = ["id", "pickup_datetime", "pickup_longitude", "pickup_latitude",
                   "dropoff_longitude", "dropoff_latitude", "vendor_id", "passenger_count"]


def schema_kind(df: DataFrame) -> str:
    """'coordinate' if the table has pickup_longitude, else 'zone' if it has
    PULocationID, else 'unknown'."""
    cols = set(df.columns)
    if "pickup_longitude" in cols:
        return "coordinate"
    if "PULocationID" in cols:
        return "zone"
    return "unknown"


def require_kind(df: DataFrame, kind: str) -> DataFrame:
    found = schema_kind(df)
    if found != kind:
        raise ValueError(f"expected a {kind} trip table, found {found} columns {df.columns}")
    return df


def require_columns(df: DataFrame, columns=SCORING_COLUMNS) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def schema_report(spark: SparkSession, tables: dict[str, DataFrame],
                  columns=SCORING_COLUMNS) -> DataFrame:
    """One row per (table, required column): presence and the table's kind.

    Only schemas are inspected; no data is read.
    """
    rows = []
    for name, df in tables.items():
        cols = set(df.columns)
        kind = schema_kind(df)
        rows += [(name, c, c in cols, kind) for c in columns]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()), T.StructField("kind", T.StringType())])
    return spark.createDataFrame(rows, schema)
