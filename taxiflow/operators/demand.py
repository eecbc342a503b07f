"""Demand counting: trips per hour and zone, the city series, and resampling.

Counting is a two-level aggregate: per (hour, zone) with map-side partial counts
(a hot zone costs one row per task, not one per trip), then per hour over the
small zone-hour table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.functions.calendar import calendar_columns, cyclical_columns, floor_hour
from taxiflow.session import cut_lineage

CITY_FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "month", "is_rush_hour",
                 "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"]


def zone_demand(clean: DataFrame, ts_col: str = "pickup_datetime", zone_col: str = "PULocationID") -> DataFrame:
    """(hour, PULocationID, demand) for every bucket with at least one trip."""
    return (clean.groupBy(floor_hour(ts_col).alias("hour"), F.col(zone_col).alias("PULocationID"))
            .agg(F.count(F.lit(1)).alias("demand")))


def with_time_features(series: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    return series.withColumns(calendar_columns(ts_col)).withColumns(cyclical_columns(ts_col))


def city_demand(zone_counts: DataFrame) -> DataFrame:
    """Hourly city series (timestamp, demand) with calendar and cyclical columns.

    Hours without trips have no row, so positions count rows, not hours.
    """
    series = (zone_counts.groupBy(F.col("hour").alias("timestamp"))
              .agg(F.sum("demand").cast("long").alias("demand")))
    return with_time_features(series).select("timestamp", "demand", *CITY_FEATURES)


def demand_summary(zone_counts: DataFrame, city: DataFrame) -> DataFrame:
    """One row per level ('zone', 'city'): size, time range, zones and demand statistics."""
    zones_seen = zone_counts.agg(F.count_distinct("PULocationID").alias("zones"))

    def stats(df: DataFrame, level: str) -> DataFrame:
        ts = "hour" if "hour" in df.columns else "timestamp"
        return df.agg(F.lit(level).alias("level"), F.count(F.lit(1)).alias("rows"),
                      F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                      F.avg("demand").alias("mean"), F.min("demand").cast("long").alias("min"),
                      F.max("demand").cast("long").alias("max"), F.stddev_samp("demand").alias("std"))

    both = stats(zone_counts, "zone").unionByName(stats(city, "city"))
    # zones_seen is a single-row aggregate; join on a constant key, not a cross join.
    both = both.withColumn("__k", F.lit(1)).join(zones_seen.withColumn("__k", F.lit(1)), "__k").drop("__k")
    return both.select("level", "rows", "first_ts", "last_ts", "zones", "mean", "min", "max", "std")


def demand_resample(city: DataFrame) -> DataFrame:
    """Daily and weekly sums of city demand; weeks run Monday-Sunday and carry the
    Sunday's date; empty periods inside the range are 0.

    The daily sums are stored once, and weeks and ranges are derived from them."""
    daily = cut_lineage(city.groupBy(F.to_date("timestamp").alias("period")).agg(F.sum("demand").alias("demand")))
    weekly = (daily.groupBy(F.next_day(F.date_sub("period", 1), "Sun").alias("period"))
              .agg(F.sum("demand").alias("demand")))

    def filled(sums: DataFrame, freq: str, days: int) -> DataFrame:
        # Without demand the range is null, and exploding it gives no rows.
        grid = sums.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).select(
            F.explode(F.sequence("lo", "hi", F.expr(f"interval {days} days"))).alias("period"))
        return grid.join(sums, "period", "left").select(
            F.lit(freq).alias("freq"), "period", F.coalesce("demand", F.lit(0)).cast("long").alias("demand"))

    return filled(daily, "D", 1).unionByName(filled(weekly, "W", 7))


def zone_flow_balance(clean: DataFrame) -> DataFrame:
    """Departures and arrivals per hour and zone, their difference and its running sum.

    A trip departs in the hour of its pickup and arrives in the hour of the pickup plus
    its duration. Both ends are counted in one scan, combined before the shuffle; the
    running sum orders only the hours of one zone."""
    arrival = F.timestamp_add("SECOND", F.col("trip_duration").cast("int"), F.col("pickup_datetime"))
    end = lambda ts, zone, out, into: F.struct(floor_hour(ts).alias("hour"), F.col(zone).cast("int").alias("zone_id"),
                                               F.lit(out).alias("out"), F.lit(into).alias("into"))
    ends = clean.withColumn("__arrival", arrival).select(F.inline(F.array(
        end("pickup_datetime", "PULocationID", 1, 0), end("__arrival", "DOLocationID", 0, 1))))
    flows = ends.groupBy("hour", "zone_id").agg(F.sum("out").alias("departures"), F.sum("into").alias("arrivals"))
    net = F.col("arrivals") - F.col("departures")
    running = Window.partitionBy("zone_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return flows.withColumn("net", net).withColumn("balance", F.sum("net").over(running))


def demand_gap_fill(zone_counts: DataFrame) -> DataFrame:
    """Every zone with a pickup x every hour from the first to the last pickup hour.

    Each zone row generates its own hour sequence between the bounds, a one-row
    aggregate that never leaves Spark, so the session time zone cannot shift it. The
    counts are then attached by an equi-join on (hour, zone). The counts are stored
    once, because bounds, zones and hours all come from them.
    """
    zone_counts = cut_lineage(zone_counts)
    bounds = zone_counts.agg(F.min("hour").cast("timestamp_ntz").alias("lo"), F.max("hour").cast("timestamp_ntz").alias("hi"))
    zones = zone_counts.select(F.col("PULocationID").alias("zone_id")).distinct()
    grid = (zones.join(F.broadcast(bounds)).where(F.col("lo").isNotNull())
            .select("zone_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hour")))
    counts = zone_counts.select("hour", F.col("PULocationID").alias("zone_id"), "demand")
    return (grid.join(counts, ["hour", "zone_id"], "left")
            .select("hour", "zone_id", F.coalesce("demand", F.lit(0)).cast("long").alias("demand")))


def node_totals(zone_counts: DataFrame) -> DataFrame:
    """Total demand per pickup zone."""
    return zone_counts.groupBy(F.col("PULocationID").alias("zone_id")).agg(F.sum("demand").cast("long").alias("demand"))


def ratio_to_max(df: DataFrame, value_col: str, out_col: str = "ratio") -> DataFrame:
    """value / max(value) over a small (per-zone) table; null when the max is 0."""
    w = Window.partitionBy()
    return df.withColumn(out_col, F.try_divide(F.col(value_col).cast("double"),
                                               F.max(value_col).over(w).cast("double")))
