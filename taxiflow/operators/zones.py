"""Zone dimension: nearest-centroid assignment and name lookup.

The zone table is a dimension with one row per zone. Its centroids are shipped with
the assignment function, so assignment is a narrow, per-row projection: trips are
never shuffled to meet their zone. Centroids are compared block by block, so memory
per batch of trips stays the same however many zones there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Centroids compared with a batch of trips at once.
ZONE_BLOCK = 512


def zone_dimension(zones: DataFrame) -> DataFrame:
    """zone_id, zone_name, lat, lon of a zone table."""
    return zones.select(F.col("zone_id").cast("int").alias("zone_id"), "zone_name",
                        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))


def zone_centroids(zones: DataFrame) -> list[tuple[int, float, float]]:
    """The (zone_id, lat, lon) rows of all zones with a centroid, in id order."""
    dim = zone_dimension(zones).select("zone_id", "lat", "lon").where(
        F.col("zone_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return sorted((int(r.zone_id), float(r.lat), float(r.lon)) for r in dim.collect())


def nearest_zone_expr(centroids: list[tuple[int, float, float]], lat, lon) -> Column:
    """Zone id of the centroid nearest to (lat, lon) by squared degree distance.

    Ties go to the lowest zone id; null or NaN coordinates give null. No distance
    cutoff applies.

    One arithmetic expression per centroid, for both ends of a trip, exceeds the
    JVM's 64 KB method limit at a city's zone count, and Spark then falls back to
    interpreting it row by row. So the distances are computed with numpy per Arrow
    batch instead, ``ZONE_BLOCK`` centroids at a time, keeping the best so far.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    if not centroids:
        return F.lit(None).cast("int")
    ordered = sorted(centroids)
    ids = np.array([c[0] for c in ordered], dtype=np.int32)
    zlat = np.array([c[1] for c in ordered], dtype=np.float64)
    zlon = np.array([c[2] for c in ordered], dtype=np.float64)

    @pandas_udf("int")
    def nearest(la: pd.Series, lo: pd.Series) -> pd.Series:
        a = la.to_numpy(dtype=np.float64, na_value=np.nan)
        o = lo.to_numpy(dtype=np.float64, na_value=np.nan)
        missing = np.isnan(a) | np.isnan(o)
        a, o = np.where(missing, 0.0, a), np.where(missing, 0.0, o)
        least, place = np.full(len(a), np.inf), np.zeros(len(a), dtype=np.int64)
        for first in range(0, len(ids), ZONE_BLOCK):
            block = slice(first, first + ZONE_BLOCK)
            d2, north = o[:, None] - zlon[block], a[:, None] - zlat[block]
            np.square(d2, out=d2)
            d2 += np.square(north, out=north)
            near = d2.argmin(axis=1)
            found = d2[np.arange(len(a)), near]
            closer = found < least
            least[closer], place[closer] = found[closer], first + near[closer]
        return pd.Series(pd.arrays.IntegerArray(ids[place], missing))

    return nearest(lat.cast("double"), lon.cast("double"))


def assign_zones(trips: DataFrame, zones: DataFrame,
                 pickup_col: str = "PULocationID", dropoff_col: str | None = "DOLocationID") -> DataFrame:
    """Add pickup (and dropoff) zone ids to coordinate trips."""
    cents = zone_centroids(zones)
    cols = {pickup_col: nearest_zone_expr(cents, "pickup_latitude", "pickup_longitude")}
    if dropoff_col:
        cols[dropoff_col] = nearest_zone_expr(cents, "dropoff_latitude", "dropoff_longitude")
    return trips.withColumns(cols)


def display_name(zone_id: Column, zone_name: Column) -> Column:
    """The stored name, or 'Zone <id>' when the zone is unknown or unnamed."""
    return F.coalesce(zone_name, F.concat(F.lit("Zone "), zone_id.cast("string")))


def with_zone_names(df: DataFrame, zones: DataFrame, id_col: str = "zone_id",
                    name_col: str = "zone_name", coords: bool = False, fallback: bool = True) -> DataFrame:
    """Left-join zone names (and optionally centroids) onto ``df`` by ``id_col``.

    The zone side is a small dimension table, so the planner broadcasts it by its
    file-size statistics and the (possibly large) left side is not shuffled; an
    oversized zone table would get a shuffle join instead.
    """
    dim = zone_dimension(zones).withColumnRenamed("zone_id", "__zid").withColumnRenamed("zone_name", "__zname")
    keep = ["__zid", "__zname"] + (["lat", "lon"] if coords else [])
    out = df.join(dim.select(*keep), F.col(id_col) == F.col("__zid"), "left")
    name = display_name(F.col(id_col), F.col("__zname")) if fallback else F.col("__zname")
    return out.withColumn(name_col, name).drop("__zid", "__zname")


def zone_lookup(zone_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Name of every distinct zone id used as pickup or dropoff of zone-keyed trips."""
    ids = (zone_trips.select(F.col("PULocationID").alias("zone_id"))
           .unionByName(zone_trips.select(F.col("DOLocationID").alias("zone_id")))
           .where(F.col("zone_id").isNotNull()).distinct())
    return with_zone_names(ids, zones).select(F.col("zone_id").cast("int"), "zone_name")
