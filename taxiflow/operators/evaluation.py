"""Scoring of forecasts, duration predictions, loss histories and routes.

Every metric is one aggregate over a table of predictions, so any number of runs,
steps or models is scored in a single job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.functions.geo import haversine_km, round_half_away
from taxiflow.operators.zones import zone_dimension

MAPE_EPS = 1e-8


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Exact repeated rows count once; rows without a prediction are ignored."""
    return forecasts.where(F.col("y_pred").isNotNull()).dropDuplicates()


def metric_aggs(y: str = "y_true", p: str = "y_pred") -> list[Column]:
    e = F.col(p) - F.col(y)
    return [F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
            F.avg(F.abs(e) / (F.abs(F.col(y)) + F.lit(MAPE_EPS))).alias("__ape"),
            F.sum(e * e).alias("__sse"), (F.var_pop(y) * F.count(F.lit(1))).alias("__sst")]


def finish_metrics(df: DataFrame) -> DataFrame:
    """rmse, mape (percent) and R^2 (0 when the targets do not vary)."""
    r2 = F.when(F.col("__sst") > 0, F.lit(1.0) - F.col("__sse") / F.col("__sst")).otherwise(F.lit(0.0))
    return (df.withColumn("rmse", F.sqrt("mse")).withColumn("mape", F.lit(100.0) * F.col("__ape"))
            .withColumn("r2", r2).drop("__ape", "__sse", "__sst"))


def forecast_metrics(forecasts: DataFrame, by=("run_id", "model")) -> DataFrame:
    f = clean_forecasts(forecasts)
    return finish_metrics(f.groupBy(*by).agg(*metric_aggs())).select(
        *by, "n", "mae", "mse", "rmse", "mape", "r2")


def horizon_metrics(forecasts: DataFrame, by=("run_id", "model")) -> DataFrame:
    """Metrics per horizon step, plus a row per run (step null) with the total n
    and the unweighted mean of the per-step metrics."""
    per = forecast_metrics(forecasts, by=(*by, "horizon_step"))
    mean = per.groupBy(*by).agg(F.lit(None).cast("int").alias("horizon_step"), F.sum("n").alias("n"),
                                *[F.avg(m).alias(m) for m in ("mae", "mse", "rmse", "mape", "r2")])
    cols = [*by, "horizon_step", "n", "mae", "mse", "rmse", "mape", "r2"]
    return per.select(*cols).unionByName(mean.select(*cols))


def residuals(forecasts: DataFrame) -> DataFrame:
    f = clean_forecasts(forecasts)
    r = F.col("y_pred") - F.col("y_true")
    return f.select("run_id", "model", "zone_id", "origin_ts", "horizon_step", "target_ts",
                    r.alias("residual"), F.signum(r).cast("int").alias("sign"))


def model_comparison(forecasts: DataFrame) -> DataFrame:
    """Step-1 metrics per (zone scope, model) on the target hours every model of
    the scope forecast; rank by MAE, then RMSE, then name."""
    f = clean_forecasts(forecasts).where(F.col("horizon_step") == 1)
    models = f.groupBy("zone_id").agg(F.count_distinct("model").alias("__m"))
    # zone_id may be null (city-wide): join null-safely.
    shared = (f.groupBy("zone_id", "target_ts").agg(F.count_distinct("model").alias("__c")).alias("s")
              .join(models.alias("m"), F.col("s.zone_id").eqNullSafe(F.col("m.zone_id")))
              .where(F.col("__c") == F.col("__m")).select(F.col("s.zone_id").alias("zone_id"), "target_ts"))
    kept = f.alias("f").join(shared.alias("k"), F.col("f.zone_id").eqNullSafe(F.col("k.zone_id"))
                             & (F.col("f.target_ts") == F.col("k.target_ts")), "left_semi")
    e = F.col("y_pred") - F.col("y_true")
    per = kept.groupBy("zone_id", "model").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                               F.sqrt(F.avg(e * e)).alias("rmse"))
    w = Window.partitionBy("zone_id").orderBy("mae", "rmse", "model")
    ranked = per.withColumn("rank", F.rank().over(w).cast("int"))
    best = F.min(F.when(F.col("rank") == 1, F.col("mae"))).over(Window.partitionBy("zone_id"))
    ranked = ranked.withColumn("is_winner", F.col("rank") == 1).withColumn("mae_gap", F.col("mae") - best)
    gap_pct = F.when(F.col("is_winner") | (F.col("mae") == 0), F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("mae_gap") / F.col("mae"))
    return ranked.withColumn("gap_pct", gap_pct).select(
        "zone_id", "model", "n", "mae", "rmse", "rank", "is_winner", "mae_gap", "gap_pct")


def forecast_overlay(forecasts: DataFrame) -> DataFrame:
    """Actual demand beside each model's mean step-1 prediction per target hour."""
    f = clean_forecasts(forecasts).where(F.col("horizon_step") == 1)
    return f.groupBy("zone_id", "target_ts", "model").agg(F.first("y_true").alias("actual"),
                                                          F.avg("y_pred").alias("y_pred"))


def training_summary(history: DataFrame, by=("run_id", "model")) -> DataFrame:
    """Iterations, first best validation loss, final losses and total time per run."""
    return history.groupBy(*by).agg(
        F.count_distinct("iteration").alias("iterations"),
        F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "iteration"))).alias("__b"),
        F.max_by("train_loss", "iteration").alias("final_train_loss"),
        F.max_by("val_loss", "iteration").alias("final_val_loss"),
        F.sum("seconds").alias("total_seconds")).select(
        *by, "iterations", F.col("__b.iteration").cast("int").alias("best_iteration"),
        F.col("__b.val_loss").alias("best_val_loss"), "final_train_loss", "final_val_loss", "total_seconds")


def sample_intervals(series: DataFrame, sample_lags: list[int], keys=(), z: float = 1.96) -> DataFrame:
    """Mean, population deviation and mean +/- z*deviation of lagged sample values."""
    w = Window.partitionBy(*keys).orderBy("timestamp")
    samples = F.array(*[F.lag("demand", k).over(w).cast("double") for k in sample_lags])
    s = series.select(*keys, "timestamp", samples.alias("__s")).where(
        F.size(F.filter("__s", lambda x: x.isNull())) == 0)
    n = float(len(sample_lags))
    mean = F.aggregate("__s", F.lit(0.0), lambda acc, x: acc + x) / F.lit(n)
    out = s.withColumn("mean", mean)
    var = F.aggregate("__s", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) * (x - F.col("mean"))) / F.lit(n)
    out = out.withColumn("std", F.sqrt(var))
    return out.select(*keys, "timestamp", "mean", "std", (F.col("mean") - z * F.col("std")).alias("lower"),
                      (F.col("mean") + z * F.col("std")).alias("upper"))


def duration_metrics(scored: DataFrame, y: str = "trip_duration", p: str = "prediction") -> DataFrame:
    """RMSLE, MAE in minutes, MAPE with denominator y + 1, and R^2 of log durations."""
    ly, lp = F.log1p(F.col(y)), F.log1p(F.col(p))
    d = lp - ly
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(d * d)).alias("rmsle"),
                     (F.avg(F.abs(F.col(p) - F.col(y))) / F.lit(60.0)).alias("mae_min"),
                     (F.lit(100.0) * F.avg(F.abs(F.col(p) - F.col(y)) / (F.col(y) + F.lit(1.0)))).alias("mape"),
                     F.sum(d * d).alias("__sse"), (F.var_pop(ly) * F.count(F.lit(1))).alias("__sst"))
    r2 = F.when(F.col("__sst") > 0, F.lit(1.0) - F.col("__sse") / F.col("__sst")).otherwise(F.lit(0.0))
    return agg.select("rows", "rmsle", "mae_min", "mape", r2.alias("r2_log"))


# ---------------------------------------------------------------- routes

def _ends(routes: DataFrame, zones: DataFrame) -> DataFrame:
    dim = zone_dimension(zones).select("zone_id", "lat", "lon")
    a = dim.select(F.col("zone_id").alias("__a"), F.col("lat").alias("__alat"), F.col("lon").alias("__alon"))
    b = dim.select(F.col("zone_id").alias("__b"), F.col("lat").alias("__blat"), F.col("lon").alias("__blon"))
    r = routes.withColumn("__a", F.when(F.size("path") > 0, F.element_at("path", 1))) \
              .withColumn("__b", F.when(F.size("path") > 0, F.element_at("path", -1)))
    return r.join(a, "__a", "left").join(b, "__b", "left")


def efficiency_col() -> Column:
    straight = haversine_km("__alat", "__alon", "__blat", "__blon")
    total = F.col("total_distance_km")
    ok = (F.col("success") & (F.size("path") > 1) & total.isNotNull() & (total != 0)
          & F.col("__alat").isNotNull() & F.col("__blat").isNotNull())
    return F.when(ok, F.least(straight / total, F.lit(1.0))).otherwise(F.lit(0.0))


def path_efficiency(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Straight-line km between the ends / route km, capped at 1; 0 when undefined."""
    return _ends(routes, zones).select("request_id", "method", efficiency_col().alias("efficiency"))


def route_comparison(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Successful routes per request and method, rounded, with the shortest marked."""
    r = _ends(routes.where(F.col("success")), zones)
    out = r.select("request_id", "method", round_half_away("total_distance_km", 3).alias("distance"),
                   round_half_away("total_duration_min", 2).alias("duration"),
                   (F.size("path") - 1).cast("int").alias("hops"),
                   round_half_away(efficiency_col(), 4).alias("efficiency"), "is_optimal")
    w = Window.partitionBy("request_id").orderBy(F.col("distance").asc_nulls_last(), "method")
    return out.withColumn("is_best", F.row_number().over(w) == 1)


def route_summary(comparison: DataFrame) -> DataFrame:
    return comparison.groupBy("method").agg(
        F.avg("distance").alias("mean_distance"), F.avg("duration").alias("mean_duration"),
        F.avg("efficiency").alias("mean_efficiency"), F.stddev_pop("distance").alias("std_distance"),
        F.count(F.lit(1)).alias("routes"))


def route_time_errors(tested: DataFrame, drives: DataFrame) -> DataFrame:
    """Estimate and error, in minutes, of every tested trip; both are null without a path.

    ``drives(source, target, minutes)`` holds the fastest route's duration per pair of zones."""
    known = drives.select(F.col("source").alias("PULocationID"), F.col("target").alias("DOLocationID"),
                          F.col("minutes").alias("estimate_min"))
    return tested.join(known, ["PULocationID", "DOLocationID"], "left").withColumn(
        "error_min", F.col("estimate_min") - F.col("trip_duration_min"))


def route_time_accuracy(errors: DataFrame) -> DataFrame:
    """Accuracy of the estimated durations per pickup hour of day, and over all in a row without an hour."""
    return (errors.withColumn("hour_of_day", F.hour("pickup_datetime")).rollup("hour_of_day")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("error_min").alias("routed"),
                 F.avg(F.abs("error_min")).alias("mae_min"), F.avg("error_min").alias("bias_min"))
            .where("trips > 0"))
