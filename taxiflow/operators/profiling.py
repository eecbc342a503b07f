"""Profiles of clean trips and predictions: counts by time, grids, histograms,
box statistics, top zones, previews, samples and correlations.

Exact quantiles use Spark's ``percentile``, whose state is a map of distinct
values to counts with map-side partial aggregation; trip minutes and predicted
seconds have a bounded set of distinct values, so a hot group stays small.
``approx_box_stats`` uses ``percentile_approx`` for unbounded domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.functions.calendar import calendar_columns
from taxiflow.functions.geo import round_half_away
from taxiflow.operators.demand import ratio_to_max
from taxiflow.operators.zones import with_zone_names
from taxiflow.session import cut_lineage
from taxiflow.sources.schemas import RAW_TRIP_COLUMNS

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(weekday_col) -> F.Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_col + 1)


def trip_overview(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("trips"),
                     F.count_distinct("PULocationID").alias("pickup_zones"),
                     F.avg("trip_distance").alias("mean_distance"),
                     F.avg("trip_duration_min").alias("mean_duration_min"),
                     F.avg("fare_amount").alias("mean_fare"))


def trips_by_time(clean: DataFrame) -> DataFrame:
    """Counts by hour, by weekday and by date in one scan (grouping sets)."""
    cal = calendar_columns("pickup_datetime", with_names=True)
    base = clean.select(cal["hour_of_day"].alias("hour"), cal["day_of_week"].alias("weekday"),
                        cal["day_name"].alias("day_name"), cal["pickup_date"].alias("date"))
    g = base.groupingSets([["hour"], ["weekday", "day_name"], ["date"]], "hour", "weekday", "day_name", "date")
    out = g.agg(F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("gid"))
    dim = (F.when(F.col("hour").isNotNull(), "hour").when(F.col("weekday").isNotNull(), "weekday")
           .otherwise("date"))
    return out.select(dim.alias("dimension"), "hour", "weekday", "day_name", "date", "trips")


def weekday_hour_pivot(clean: DataFrame) -> DataFrame:
    """All 7 x 24 weekday-hour cells with trip counts (0 when empty)."""
    counts = clean.groupBy(F.weekday("pickup_datetime").alias("weekday"),
                           F.hour("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    grid = clean.sparkSession.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                                   (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(counts, ["weekday", "hour"], "left")
            .select("weekday", weekday_name(F.col("weekday")).alias("day_name"), "hour",
                    F.coalesce("trips", F.lit(0)).cast("long").alias("trips")))


def zone_trip_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("PULocationID").alias("zone_id")).agg(F.count(F.lit(1)).alias("trips"))


def zone_totals(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone with name, centroid and ratio to the busiest zone."""
    counts = zone_trip_counts(clean)
    named = with_zone_names(counts, zones, coords=True)
    known = named.where(F.col("lat").isNotNull())
    return ratio_to_max(known, "trips").select("zone_id", "zone_name", "lat", "lon", "trips", "ratio")


def top_zones(clean: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    """The k busiest pickup zones, ties to the lower id (a top-k, not a full sort)."""
    top = zone_trip_counts(clean).orderBy(F.desc("trips"), "zone_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("trips"), "zone_id")).cast("int"))
    return with_zone_names(ranked, zones).select("rank", "zone_id", "zone_name", "trips")


def value_counts(df: DataFrame, value_col: str, keys=()) -> DataFrame:
    """Rows per distinct value (and key), stored: later steps read this table, not ``df``.

    Worth it for measures with few distinct values, such as whole seconds."""
    return cut_lineage(df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("rows")))


def histogram(counts: DataFrame, value_col: str, bins: int = 80) -> DataFrame:
    """Equal-width histogram of :func:`value_counts` between the minimum and the maximum;
    the maximum joins the last bin; empty bins are returned with count 0."""
    bounds = counts.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    spark = counts.sparkSession
    if bounds.lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(bounds.lo), float(bounds.hi)
    width = (hi - lo) / bins
    v = F.col(value_col).cast("double")
    if width == 0:
        b = F.lit(1)
    else:
        raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
        # Correct float error so that lower <= v < upper holds with the published edges.
        adj = (F.when(v < F.lit(lo) + (raw - 1) * F.lit(width), raw - 1)
               .when(v >= F.lit(lo) + raw * F.lit(width), raw + 1).otherwise(raw))
        b = F.least(F.greatest(adj, F.lit(1)), F.lit(bins))
    per_bin = counts.groupBy(b.alias("bin")).agg(F.sum("rows").alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(per_bin, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def measure_histograms(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of several continuous columns: ``measure, bin, lower, upper, count``.

    One pass finds all bounds and one counts all bins. Empty bins have count 0; if all
    values of a measure are equal they lie in bin 1; a measure without values has no rows."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(n).alias("bins"),
                                                   F.col(m).cast("double").alias("v")) for m, n in bins.items()])))
    values = values.where(F.col("v").isNotNull())
    bounds = cut_lineage(values.groupBy("measure", "bins").agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    place = F.floor((F.col("v") - F.col("lo")) * F.col("bins") / (F.col("hi") - F.col("lo"))) + 1
    place = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.least(place, F.col("bins")))
    # One row per measure, so the bounds are always small enough to send to every task.
    counts = (values.drop("bins").join(F.broadcast(bounds), "measure")
              .groupBy("measure", place.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("bins"))))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _whiskers(counts: DataFrame, group_col: str, value_col: str, quart: DataFrame) -> DataFrame:
    """Attach whiskers and outlier counts, from the rows per distinct value of each group."""
    q = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "__lo": F.col("q1") - 1.5 * F.col("iqr"), "__hi": F.col("q3") + 1.5 * F.col("iqr")})
    v = F.col(value_col)
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    w = (counts.join(q.select(group_col, "__lo", "__hi"), group_col)
         .groupBy(group_col).agg(F.min(F.when(inside, v)).alias("lower_whisker"),
                                 F.max(F.when(inside, v)).alias("upper_whisker"),
                                 F.sum(F.when(inside, 0).otherwise(F.col("rows"))).alias("outliers")))
    return q.drop("__lo", "__hi").join(w, group_col)


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """n, exact quartiles (linear interpolation), IQR, whiskers and outlier count per group.

    Reads ``df`` once: everything is derived from the rows per distinct value."""
    counts = value_counts(df, value_col, [group_col])
    quart = (counts.groupBy(group_col)
             .agg(F.sum("rows").alias("n"),
                  F.percentile(value_col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("rows")).alias("__q"))
             .select(group_col, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                     F.col("__q")[2].alias("q3")))
    out = _whiskers(counts, group_col, value_col, quart)
    return out.select(group_col, "n", "q1", "median", "q3", "iqr",
                      F.col("lower_whisker").cast("double").alias("lower_whisker"),
                      F.col("upper_whisker").cast("double").alias("upper_whisker"), "outliers")


def approx_box_stats(df: DataFrame, group_col: str, value_col: str, accuracy: int = 10000) -> DataFrame:
    """Box statistics from ``percentile_approx`` (bounded sketch per group and task).

    The whiskers come from distinct values, which are combined before the shuffle, so
    that a hot group never sends all its rows to one task."""
    present = df.where(F.col(value_col).isNotNull())
    quart = (present.groupBy(group_col)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(value_col, [0.25, 0.5, 0.75], accuracy).alias("__q"))
             .select(group_col, "n", F.col("__q")[0].cast("double").alias("q1"),
                     F.col("__q")[1].cast("double").alias("median"), F.col("__q")[2].cast("double").alias("q3")))
    counts = present.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("rows"))
    return _whiskers(counts, group_col, value_col, quart).select(
        group_col, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def preview(trips: DataFrame, n: int = 20) -> DataFrame:
    """First n trips by pickup time (nulls last), then id, then the other columns."""
    cols = [c for c in RAW_TRIP_COLUMNS if c in trips.columns]
    rest = [c for c in cols if c not in ("pickup_datetime", "id")]
    order = [F.col("pickup_datetime").asc_nulls_last(), F.col("id").asc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in rest]
    return trips.select(*cols).orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for a seed.

    Rows are ranked by a seeded hash of all their columns and the n smallest kept
    (a distributed top-k: each task keeps n candidates)."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("__k", key).orderBy("__k").limit(n).drop("__k")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns from one aggregate, unpivoted.

    A constant column (min = max) gives null, instead of dividing by zero."""
    aggs = []
    for c in columns:
        aggs += [F.stddev_samp(c).alias(f"s__{c}"), (F.min(c) == F.max(c)).alias(f"k__{c}")]
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"c__{a}__{b}"))
    one = df.agg(*aggs)
    structs = []
    for a in columns:
        for b in columns:
            const = F.col(f"k__{a}") | F.col(f"k__{b}")
            if a == b:
                r = F.when(const, F.lit(None).cast("double")).otherwise(F.lit(1.0))
            else:
                cov = F.col(f"c__{a}__{b}") if f"c__{a}__{b}" in one.columns else F.col(f"c__{b}__{a}")
                r = F.when(const, F.lit(None).cast("double")).otherwise(
                    F.try_divide(cov, F.col(f"s__{a}") * F.col(f"s__{b}")))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return one.select(F.inline(F.array(*structs)))


def prediction_summary(predictions: DataFrame) -> DataFrame:
    m = F.col("trip_duration") / F.lit(60.0)
    return predictions.agg(F.count(F.lit(1)).alias("count"), F.avg(m).alias("mean_min"),
                           F.min(m).alias("min_min"), F.percentile(m, 0.95).alias("p95_min"),
                           F.max(m).alias("max_min"))


def prediction_breakdown(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean predicted minutes (rounded to 2 places) by hour, weekday and passengers 1-6."""
    t = trips.select("id", "pickup_datetime", "passenger_count")
    j = predictions.join(t, "id").select(
        round_half_away(F.col("trip_duration") / F.lit(60.0), 2).alias("minutes"),
        F.hour("pickup_datetime").alias("hour"), F.weekday("pickup_datetime").alias("weekday"),
        F.when(F.col("passenger_count").between(1, 6), F.col("passenger_count")).alias("passengers"))
    g = j.groupingSets([["hour"], ["weekday"], ["passengers"]], "hour", "weekday", "passengers").agg(
        F.avg("minutes").alias("mean_min"), F.count(F.lit(1)).alias("n"),
        F.grouping("hour").alias("gh"), F.grouping("weekday").alias("gw"))
    dim = F.when(F.col("gh") == 0, "hour").when(F.col("gw") == 0, "weekday").otherwise("passengers")
    val = F.coalesce("hour", "weekday", "passengers").cast("int")
    return g.select(dim.alias("dimension"), val.alias("value"), "mean_min", "n").where(F.col("value").isNotNull())
