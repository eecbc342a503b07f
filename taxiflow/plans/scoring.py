"""Queries that score stored forecasts, loss histories and duration stand-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxiflow.functions.geo import haversine_km
from taxiflow.operators import cleaning
from taxiflow.operators import evaluation as ev
from taxiflow.plans import inputs
from taxiflow.session import new_output_dir
from taxiflow.sources import results

# Columns of a run's loss summary and their types.
_LOSSES = {"iterations": "bigint", "best_val_loss": "double", "final_train_loss": "double", "final_val_loss": "double"}


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    return ev.residuals(inputs.table(spark, folder, "demand_forecasts"))


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.forecast_metrics(inputs.table(spark, folder, "demand_forecasts"))


def horizon_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.horizon_metrics(inputs.table(spark, folder, "demand_forecasts"))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return ev.model_comparison(inputs.table(spark, folder, "demand_forecasts"))


def forecast_overlay(spark: SparkSession, folder: str) -> DataFrame:
    return ev.forecast_overlay(inputs.table(spark, folder, "demand_forecasts"))


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.training_summary(inputs.table(spark, folder, "training_history"))


def distance_stand_in(trips: DataFrame) -> DataFrame:
    """A deterministic duration predictor, floor(120 + 300 s per km), used to check
    the scoring path without a trained model."""
    km = haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    return trips.withColumn("__km", km).where(F.col("__km").isNotNull()).withColumn(
        "prediction", F.floor(F.lit(120.0) + F.lit(300.0) * F.col("__km"))).drop("__km")


def duration_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaning.duration_filter(inputs.trips(spark, folder))
    return ev.duration_metrics(distance_stand_in(t))


def latest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Record every stored forecast run with its metrics, loss summary and first 20
    forecasts; then report the run of the highest id from the stored records.

    Metrics are per horizon step, plus a row without a step for all forecasts."""
    forecasts = ev.clean_forecasts(inputs.table(spark, folder, "demand_forecasts"))
    scored = ev.finish_metrics(forecasts.groupingSets([["run_id", "horizon_step"], ["run_id"]], "run_id", "horizon_step")
                               .agg(*ev.metric_aggs(), F.max("model").alias("model")))
    per_run = scored.groupBy("run_id").agg(
        F.max("model").alias("model"),
        F.collect_list(F.struct("horizon_step", "n", "mae", "rmse", "mape", "r2")).alias("metrics"))
    order = Window.partitionBy("run_id").orderBy("origin_ts", "horizon_step", "zone_id", "target_ts", "y_pred")
    kept = (forecasts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 20).groupBy("run_id")
            .agg(F.sort_array(F.collect_list(F.struct("place", "zone_id", "origin_ts", "horizon_step", "target_ts",
                                                      "y_true", "y_pred"))).alias("forecasts")))
    losses = ev.training_summary(inputs.table(spark, folder, "training_history"), by=("run_id",))
    config = F.map_from_arrays(F.array(*map(F.lit, ["model", *_LOSSES])),
                               F.array("model", *[F.col(c).cast("string") for c in _LOSSES]))
    runs = per_run.join(kept, "run_id").join(losses, "run_id", "left")
    path = new_output_dir(spark, "forecast_runs")
    results.save_runs(runs.select("run_id", F.col("total_seconds").alias("seconds"), config.alias("config"), "metrics",
                                  "forecasts"), path, "stored_forecasts")
    stored = spark.read.schema(results.RESULT_SCHEMA).json(path)
    latest = stored.agg(F.max_by(F.struct("run_id", "config", "metrics"), F.col("run_id").cast("bigint")).alias("r")).select("r.*")
    steps = F.from_json("metrics", "array<struct<horizon_step:int,n:bigint,mae:double,rmse:double,mape:double,r2:double>>")
    return latest.select(F.col("run_id").cast("bigint").alias("run_id"), F.col("config")["model"].alias("model"), F.inline(steps),
                         *[F.col("config")[c].cast(t).alias(c) for c, t in _LOSSES.items()])


# ---------------------------------------------------------------- DuckDB check SQL

_FORECASTS = "(SELECT DISTINCT * FROM demand_forecasts WHERE y_pred IS NOT NULL)"

_METRICS = """count(*) AS n, avg(abs(y_pred - y_true)) AS mae, avg((y_pred - y_true) * (y_pred - y_true)) AS mse,
  sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse,
  100 * avg(abs(y_pred - y_true) / (abs(y_true) + 1e-8)) AS mape,
  CASE WHEN var_pop(y_true) * count(*) > 0
       THEN 1 - sum((y_pred - y_true) * (y_pred - y_true)) / (var_pop(y_true) * count(*)) ELSE 0 END AS r2"""

RESIDUALS_SQL = f"""
SELECT run_id, model, zone_id, origin_ts, horizon_step, target_ts, y_pred - y_true AS residual,
       CAST(sign(y_pred - y_true) AS INTEGER) AS sign FROM {_FORECASTS}"""

FORECAST_METRICS_SQL = f"SELECT run_id, model, {_METRICS} FROM {_FORECASTS} GROUP BY run_id, model"

HORIZON_METRICS_SQL = f"""
WITH s AS (SELECT run_id, model, horizon_step, {_METRICS} FROM {_FORECASTS} GROUP BY ALL)
SELECT * FROM s
UNION ALL
SELECT run_id, model, NULL, sum(n), avg(mae), avg(mse), avg(rmse), avg(mape), avg(r2) FROM s GROUP BY run_id, model"""

MODEL_COMPARISON_SQL = f"""
WITH f AS (SELECT * FROM {_FORECASTS} WHERE horizon_step = 1),
m AS (SELECT zone_id, count(DISTINCT model) AS k FROM f GROUP BY zone_id),
t AS (SELECT zone_id, target_ts FROM f GROUP BY zone_id, target_ts
      HAVING count(DISTINCT model) = (SELECT k FROM m WHERE m.zone_id IS NOT DISTINCT FROM f.zone_id)),
p AS (SELECT f.zone_id, model, count(*) AS n, avg(abs(y_pred - y_true)) AS mae,
             sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse
      FROM f SEMI JOIN t ON t.zone_id IS NOT DISTINCT FROM f.zone_id AND t.target_ts = f.target_ts GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY zone_id ORDER BY mae, rmse, model) AS INTEGER) AS rank FROM p)
SELECT zone_id, model, n, mae, rmse, rank, rank = 1 AS is_winner,
       mae - min(CASE WHEN rank = 1 THEN mae END) OVER (PARTITION BY zone_id) AS mae_gap,
       CASE WHEN rank = 1 OR mae = 0 THEN 0
            ELSE 100 * (mae - min(CASE WHEN rank = 1 THEN mae END) OVER (PARTITION BY zone_id)) / mae END AS gap_pct
FROM r"""

FORECAST_OVERLAY_SQL = f"""
SELECT zone_id, target_ts, model, first(y_true) AS actual, avg(y_pred) AS y_pred
FROM {_FORECASTS} WHERE horizon_step = 1 GROUP BY ALL"""

TRAINING_SUMMARY_SQL = """
SELECT run_id, model, count(DISTINCT iteration) AS iterations,
       CAST(arg_min(iteration, (val_loss, iteration)) FILTER (WHERE val_loss IS NOT NULL) AS INTEGER) AS best_iteration,
       min(val_loss) AS best_val_loss, arg_max(train_loss, iteration) AS final_train_loss,
       arg_max(val_loss, iteration) AS final_val_loss, sum(seconds) AS total_seconds
FROM training_history GROUP BY run_id, model"""

DURATION_METRICS_SQL = """
WITH t AS (
  SELECT trip_duration AS y, floor(120 + 300 * km) AS p FROM (
    SELECT trip_duration, 2 * 6371 * asin(CASE WHEN sqrt(a) > 1 THEN 1 ELSE sqrt(a) END) AS km FROM (
      SELECT trip_duration,
        sin(radians(dropoff_latitude - pickup_latitude) / 2) * sin(radians(dropoff_latitude - pickup_latitude) / 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
          * sin(radians(dropoff_longitude - pickup_longitude) / 2) * sin(radians(dropoff_longitude - pickup_longitude) / 2) AS a
      FROM trip_records WHERE trip_duration BETWEEN 30 AND 7200))
  WHERE km IS NOT NULL)
SELECT count(*) AS rows, sqrt(avg((ln(1 + p) - ln(1 + y)) * (ln(1 + p) - ln(1 + y)))) AS rmsle,
       avg(abs(p - y)) / 60 AS mae_min, 100 * avg(abs(p - y) / (y + 1)) AS mape,
       CASE WHEN var_pop(ln(1 + y)) * count(*) > 0
            THEN 1 - sum((ln(1 + p) - ln(1 + y)) * (ln(1 + p) - ln(1 + y))) / (var_pop(ln(1 + y)) * count(*)) ELSE 0 END AS r2_log
FROM t"""

LATEST_RUN_REPORT_SQL = """
WITH f_ AS (SELECT DISTINCT * FROM demand_forecasts WHERE y_pred IS NOT NULL),
l_ AS (SELECT *, y_pred - y_true AS e FROM f_ WHERE run_id = (SELECT max(run_id) FROM f_)),
m_ AS (SELECT run_id, max(model) AS model, horizon_step, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
              100 * avg(abs(e) / (abs(y_true) + 1e-8)) AS mape,
              CASE WHEN var_pop(y_true) > 0 THEN 1 - sum(e * e) / (var_pop(y_true) * count(*)) ELSE 0 END AS r2
       FROM l_ GROUP BY GROUPING SETS ((run_id, horizon_step), (run_id))),
h_ AS (SELECT run_id, count(DISTINCT iteration) AS iterations, min(val_loss) AS best_val_loss,
              arg_max(train_loss, iteration) AS final_train_loss, arg_max(val_loss, iteration) AS final_val_loss
       FROM training_history GROUP BY 1)
SELECT m_.*, iterations, best_val_loss, final_train_loss, final_val_loss FROM m_ LEFT JOIN h_ USING (run_id)"""
