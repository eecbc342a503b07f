"""Trip normalisation and the validity rules of the pipeline.

Rules on raw columns (duration, passengers, bounding box) are plain comparisons,
so Catalyst pushes them into the Parquet scan; only the distance rule needs the
computed measure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.geo import haversine_km
from taxiflow.functions.measures import KM_TO_MILES, fare_amount
from taxiflow.operators.zones import assign_zones, zone_centroids
from taxiflow.sources.schemas import RAW_TRIP_COLUMNS


@dataclass(frozen=True)
class BoundingBox:
    """Service area, inclusive bounds in degrees."""
    lat_min: float = 40.5
    lat_max: float = 41.0
    lon_min: float = -74.3
    lon_max: float = -73.7

    def contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds a clean trip must satisfy; a null value fails its rule."""
    min_minutes: float = 1.0
    max_minutes: float = 180.0
    min_miles: float = 0.1
    max_miles: float = 100.0
    min_passengers: int = 1
    max_passengers: int = 9
    box: BoundingBox = BoundingBox()


DEFAULT_RULES = CleaningRules()


def trip_distance_miles() -> Column:
    km = haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    return km * F.lit(KM_TO_MILES)


def with_measures(trips: DataFrame) -> DataFrame:
    """Add trip_duration_min, trip_distance (miles) and fare_amount to coordinate trips."""
    return (trips.withColumn("trip_duration_min", F.col("trip_duration") / F.lit(60.0))
            .withColumn("trip_distance", trip_distance_miles())
            .withColumn("fare_amount", fare_amount("trip_distance", "trip_duration_min")))


def normalize_trips(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Give trips the standard columns.

    Coordinate input gains minutes, miles, pickup and dropoff zones and fare; no
    row is removed. Zone-keyed input (PULocationID present, no coordinates) passes
    through unchanged.
    """
    if "pickup_longitude" not in trips.columns:
        if "PULocationID" in trips.columns:
            return trips
        raise ValueError(f"unrecognised trip schema: {trips.columns}")
    if zones is None:
        raise ValueError("coordinate trips need a zone table")
    return assign_zones(with_measures(trips), zones)


def rule_predicates(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """(rule name, predicate) for every rule whose columns exist in ``df``.

    Coordinates inside the box always have a nearest zone, so the zone itself is
    tested only where trips come with a zone id instead of coordinates. That keeps
    the zone assignment out of the filters, and it runs once per kept trip."""
    cols = set(df.columns)
    preds: list[tuple[str, Column]] = []
    if "trip_duration" in cols:
        preds.append(("duration", F.col("trip_duration").between(
            int(rules.min_minutes * 60), int(rules.max_minutes * 60))))
    elif "trip_duration_min" in cols:
        preds.append(("duration", F.col("trip_duration_min").between(rules.min_minutes, rules.max_minutes)))
    if "passenger_count" in cols:
        preds.append(("passengers", F.col("passenger_count").between(rules.min_passengers, rules.max_passengers)))
    if {"pickup_latitude", "pickup_longitude"} <= cols:
        preds.append(("pickup_box", rules.box.contains(F.col("pickup_latitude"), F.col("pickup_longitude"))))
    if {"dropoff_latitude", "dropoff_longitude"} <= cols:
        preds.append(("dropoff_box", rules.box.contains(F.col("dropoff_latitude"), F.col("dropoff_longitude"))))
    if "trip_distance" in cols:
        preds.append(("distance", F.col("trip_distance").between(rules.min_miles, rules.max_miles)))
    if "pickup_datetime" in cols:
        preds.append(("pickup_time", F.col("pickup_datetime").isNotNull()))
    if "PULocationID" in cols and "pickup_latitude" not in cols:
        preds.append(("pickup_zone", F.col("PULocationID").isNotNull()))
    return preds


def validity(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True exactly when every applicable rule holds (null counts as failure)."""
    cond = F.lit(True)
    for _, pred in rule_predicates(df, rules):
        cond = cond & F.coalesce(pred, F.lit(False))
    return cond


def first_failed_rule(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a row fails, or null when it passes them all."""
    expr = None
    for name, pred in rule_predicates(df, rules):
        failed = ~F.coalesce(pred, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return F.lit(None).cast("string") if expr is None else expr


def clean(normalized: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep normalised trips that pass every rule; repeats are kept."""
    out = normalized
    for _, pred in rule_predicates(normalized, rules):
        out = out.where(pred)
    return out


def clean_processed(trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Normalise then clean raw coordinate trips (raw columns plus measures and zones).

    Without any zone no trip can be placed, and none is kept."""
    kept = clean(normalize_trips(trips, zones), rules)
    return kept if zone_centroids(zones) else kept.where(F.lit(False))


def clean_trips(trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw columns of the trips that pass the validity rules."""
    return clean_processed(trips, zones, rules).select(*[c for c in RAW_TRIP_COLUMNS if c in trips.columns])


def duration_filter(trips: DataFrame, lo: int = 30, hi: int = 7200) -> DataFrame:
    """Trips whose recorded duration lies in [lo, hi] seconds; nulls dropped."""
    return trips.where(F.col("trip_duration").between(lo, hi))


def bbox_filter(trips: DataFrame, box: BoundingBox = BoundingBox()) -> DataFrame:
    """Trips with both ends inside the box; a null coordinate fails."""
    return trips.where(box.contains(F.col("pickup_latitude"), F.col("pickup_longitude"))
                       & box.contains(F.col("dropoff_latitude"), F.col("dropoff_longitude")))


def cleaning_report(trips: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows before and after cleaning, removed and percent removed, in one scan."""
    norm = normalize_trips(trips, zones)
    agg = norm.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(validity(norm, rules) & F.lit(bool(zone_centroids(zones)))).alias("rows_after"))
    return agg.select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        F.try_divide(F.lit(100.0) * (F.col("rows_before") - F.col("rows_after")),
                     F.col("rows_before").cast("double")).alias("pct_removed"))
