"""Model queries and jobs: training, scoring, importance, learning curve and
persistence of the demand and duration models.

Training jobs always train. Queries that only need a model reuse the last one of the
application as long as the files of the trips table are the same."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxiflow.functions.geo import round_half_away
from taxiflow.ml import duration as dm, ensemble, forecaster as fc, sequence as sq, store
from taxiflow.operators import demand, series as S
from taxiflow.operators.evaluation import finish_metrics, metric_aggs
from taxiflow.plans import inputs
from taxiflow.session import cut_lineage, new_output_dir, shared_dir
from taxiflow.sources import results
from taxiflow.sources.schema_check import SCORING_COLUMNS, require_columns
from taxiflow.sources.sinks import write_csv

_MODELS: dict = {}


def _input_state(spark: SparkSession, folder: str) -> tuple:
    """Changes whenever a file of the trips or zones table is added, removed or rewritten."""
    state = []
    for df in (inputs.trips(spark, folder), inputs.zones(spark, folder)):
        file = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        state += file.agg(F.count("*"), F.sum(F.xxhash64(*file.columns).cast("decimal(38,0)"))).first()
    return tuple(state)


def _current(spark: SparkSession, folder: str, kind: str, build, train: bool):
    key, state = (id(spark.sparkContext), folder, kind), _input_state(spark, folder)
    if train or key not in _MODELS or _MODELS[key][0] != state:
        _MODELS[key] = (state, build())
    return _MODELS[key][1]


def demand_model(spark: SparkSession, folder: str, train: bool = False, city: DataFrame | None = None) -> fc.DemandForecaster:
    """The demand forecaster of the trips in ``folder``; ``city`` is their series where the caller has it."""
    return _current(spark, folder, "demand",
                    lambda: fc.fit_demand_forecaster(inputs.city_series(spark, folder) if city is None else city), train)


def city_series(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly city series, computed once: forecasts read it many times, and it takes a pass over all trips."""
    return cut_lineage(inputs.city_series(spark, folder))


def duration_model(spark: SparkSession, folder: str, train: bool = False):
    return _current(spark, folder, "duration", lambda: dm.fit_duration_model(inputs.trips(spark, folder)), train)


def demand_forecaster_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the six step models, save them with scaler, features, parameters and
    history, record the run, and report validation accuracy per step."""
    city = city_series(spark, folder)
    model = demand_model(spark, folder, train=True, city=city)
    report = fc.validation_report(model, city).cache()
    out = new_output_dir(spark, "demand_forecaster")
    store.save_forecaster(model, os.path.join(out, "model"))
    results.save_run(spark, os.path.join(shared_dir(spark), "results"), "demand_forecaster", model.seconds,
                     fc.params_dict(model.params), report)
    return report


def zone_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the step models on the hourly series of all pickup zones and forecast each
    zone from every hour after its training rows.

    Writes the models with each zone's scaler, the forecasts, and mae and rmse per zone and step."""
    filled = demand.demand_gap_fill(inputs.zone_counts(spark, folder)).withColumnRenamed("hour", "timestamp")
    series, keys = cut_lineage(demand.with_time_features(filled)), ("zone_id",)
    out = new_output_dir(spark, "zone_demand_forecast")
    forecasts = os.path.join(out, "forecasts")
    schema = "zone_id int, origin_ts timestamp_ntz, horizon_step int, target_ts timestamp_ntz, y_true double, y_pred double"
    # With the rows of all zones the validation loss is smooth, so that a short patience is enough.
    params = fc.ForecasterParams(early_stopping_rounds=15)
    if fc.training_part(series, params, keys).isEmpty():
        return spark.createDataFrame([], schema)
    model = fc.fit_demand_forecaster(series, params, keys)
    store.save_forecaster(model, os.path.join(out, "model"))
    fc.predict_demand(model, series, keys, unseen=True).write.parquet(forecasts)
    found = spark.read.schema(schema).parquet(forecasts)
    errors = found.where(F.col("y_true").isNotNull())
    finish_metrics(errors.groupBy("zone_id", "horizon_step").agg(*metric_aggs())).select(
        "zone_id", "horizon_step", "n", "mae", "rmse").write.parquet(os.path.join(out, "metrics"))
    results.save_run(spark, os.path.join(shared_dir(spark), "results"), "zone_demand_forecast", model.seconds, fc.params_dict(model.params),
                     finish_metrics(errors.groupBy("horizon_step").agg(*metric_aggs())).select("horizon_step", "n", "mae", "rmse"))
    return found


def forecast_uncertainty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast city demand with an ensemble and bound each forecast by the spread of its members.

    Writes the ensembles and forecasts, and records for each step how many known outcomes lie inside the bounds."""
    t0 = time.time()
    series = cut_lineage(inputs.city_series(spark, folder))
    model = ensemble.fit_demand_ensemble(series)
    schema = """origin_ts timestamp_ntz, horizon_step int, target_ts timestamp_ntz, y_true double, mean double, std double,
        lower double, upper double, samples array<double>"""
    if model is None:
        return spark.createDataFrame([], schema)
    out = new_output_dir(spark, "forecast_uncertainty")
    store.save_ensemble(model, os.path.join(out, "model"))
    ensemble.forecast_with_spread(model, series).write.parquet(os.path.join(out, "forecasts"))
    found = spark.read.schema(schema).parquet(os.path.join(out, "forecasts"))
    inside = F.col("y_true").between(F.col("lower"), F.col("upper")).cast("double")
    coverage = found.where(F.col("y_true").isNotNull()).groupBy("horizon_step").agg(F.count("*").alias("n"), F.avg(inside).alias("inside"))
    results.save_run(spark, os.path.join(shared_dir(spark), "results"), "forecast_uncertainty", time.time() - t0, model.params.__dict__, coverage)
    return found


def predict_demand(spark: SparkSession, folder: str) -> DataFrame:
    city = city_series(spark, folder)
    return fc.predict_demand(demand_model(spark, folder, city=city), city)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, fc.feature_importance(demand_model(spark, folder)))


def duration_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each feature in the total gain of the duration model's trees."""
    model, _ = duration_model(spark, folder)
    return _ranked(spark, list(zip(dm.DURATION_FEATURES, model.stages[-1].featureImportances.toArray().tolist())))


def _ranked(spark: SparkSession, importances: list[tuple[str, float]]) -> DataFrame:
    df = spark.createDataFrame(importances, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))


def learning_curve(spark: SparkSession, folder: str, sizes=(0.10, 0.25, 0.50, 0.75, 1.00)) -> DataFrame:
    """Step-1 holdout MAE of a 100-tree, depth-5 model on growing training prefixes."""
    params = fc.ForecasterParams(n_estimators=100, max_depth=5)
    city = inputs.city_series(spark, folder).cache()
    cutoff = fc.training_cutoff(city, params)
    scaler = S.fit_zscore(city.where(F.col("timestamp") <= cutoff), ["demand"]).cache()
    table = fc.build_table(city, scaler, params)
    w = Window.orderBy("timestamp")
    table = table.withColumn("__i", F.row_number().over(w) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy()))
    table = fc.assemble(table, fc.S.feature_names(params.lags)).select(
        "features", F.col("target_1h").cast("double").alias("label"), "__i", "__n").coalesce(1).cache()
    n = table.count()
    n_train = n - int(0.2 * n)
    holdout = table.where(F.col("__i") >= n_train)
    val_rows = holdout.count()

    def run(frac):
        s = int(frac * n_train)
        m = fc._gbt(params, "label", params.n_estimators).fit(table.where(F.col("__i") < s))
        mae = m.transform(holdout).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
        return (s, val_rows, float(mae))

    with ThreadPoolExecutor(max_workers=len(sizes)) as pool:
        rows = list(pool.map(run, sizes))
    return spark.createDataFrame(rows, "train_rows bigint, val_rows bigint, mae double")


def forecast_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the train split (validation for early stopping), score every test row,
    report per-step and pooled metrics in trips per hour and record the run."""
    t0 = time.time()
    params = fc.ForecasterParams()
    city = inputs.city_series(spark, folder).cache()
    split = S.temporal_split(city).select("timestamp", "split")
    scaler = S.fit_zscore(city.join(split.where(F.col("split") == "train"), "timestamp"), ["demand"]).cache()
    table = fc.build_table(city, scaler, params).join(split, "timestamp")
    # Drop the last H rows of each split so that no target crosses into the next split.
    w = Window.partitionBy("split").orderBy(F.desc("timestamp"))
    idx = S.temporal_split(city).select("timestamp", "split", F.row_number().over(w).alias("__back"))
    table = table.join(idx.select("timestamp", "__back"), "timestamp").where(F.col("__back") > params.horizon)
    train_val = table.where(F.col("split").isin("train", "val")).withColumn("__is_val", F.col("split") == "val")
    models, history = fc.fit_steps(train_val, params, fc.S.feature_names(params.lags))
    model = fc.DemandForecaster(params, scaler, fc.S.feature_names(params.lags), models, history, time.time() - t0)
    test = table.where(F.col("split") == "test")
    preds = fc.step_predictions(model, test)
    truth = test.select("timestamp", F.posexplode(F.array(*[F.col(f"target_{h}h").cast("double")
                                                             for h in range(1, params.horizon + 1)])).alias("__p", "y_z"))
    truth = truth.withColumn("horizon_step", F.col("__p") + 1).drop("__p")
    j = preds.join(truth, ["timestamp", "horizon_step"])
    j = S.inverse_zscore(j, scaler, {"z_pred": "y_pred", "y_z": "y_true"}).cache()
    per = finish_metrics(j.groupBy("horizon_step").agg(*metric_aggs()))
    pooled = finish_metrics(j.agg(*metric_aggs())).withColumn("horizon_step", F.lit(None).cast("int"))
    cols = ["horizon_step", "n", "mae", "rmse", "mape", "r2"]
    report = per.select(*cols).unionByName(pooled.select(*cols)).cache()
    forecasts = j.orderBy("timestamp", "horizon_step").select(
        F.col("timestamp").alias("origin_ts"), "horizon_step", "y_true", "y_pred")
    results.save_run(spark, os.path.join(shared_dir(spark), "results"), "forecast_experiment",
                     time.time() - t0, fc.params_dict(params), report, forecasts, keep_forecasts=20)
    return report


def sequence_forecaster_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear sequence model, write its loss history, save it, and score
    the test windows per step and pooled (z units)."""
    city = inputs.city_series(spark, folder).cache()
    model, w = sq.fit_sequence_forecaster(city)
    out = new_output_dir(spark, "sequence_forecaster")
    spark.createDataFrame(model.history).write.mode("overwrite").parquet(os.path.join(out, "loss_history"))
    for h, m in model.models.items():
        m.write().overwrite().save(os.path.join(out, "model", f"step_{h}"))
    model.scaler.write.mode("overwrite").parquet(os.path.join(out, "model", "scaler"))
    scored = sq.score_windows(model, w.where(F.col("split") == "test")).cache()
    per = finish_metrics(scored.groupBy("horizon_step").agg(*metric_aggs()))
    pooled = finish_metrics(scored.agg(*metric_aggs())).withColumn("horizon_step", F.lit(None).cast("int"))
    cols = ["horizon_step", "n", "mae", "rmse", "r2"]
    return per.select(F.col("horizon_step").cast("int"), *cols[1:]).unionByName(pooled.select(*cols))


def duration_model_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the duration model, save it with features and parameters, and report
    accuracy on the training and validation splits."""
    model, rows = duration_model(spark, folder, train=True)
    out = new_output_dir(spark, "duration_model")
    store.save_pipeline(model, out, {"kind": "duration_model", "features": dm.DURATION_FEATURES,
                                     "params": dm.DurationParams().__dict__})
    return dm.accuracy_by_split(model, rows).select("split", "rows", "rmsle", "mae_min")


def duration_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every unlabelled trip and export (id, trip_duration) and the full form
    with minutes as headered CSV; the result is read back from the export."""
    trips = require_columns(inputs.unlabelled(spark, folder), SCORING_COLUMNS)
    model, _ = duration_model(spark, folder)
    pred = dm.predict_duration(model, trips)
    return export_predictions(spark, pred, new_output_dir(spark, "duration_scoring"))


def export_predictions(spark: SparkSession, pred: DataFrame, out: str) -> DataFrame:
    full = pred.select("id", "trip_duration",
                       round_half_away(F.col("trip_duration") / F.lit(60.0), 2).alias("trip_duration_min"))
    write_csv(pred.select("id", "trip_duration"), os.path.join(out, "short"))
    write_csv(full, os.path.join(out, "full"))
    return spark.read.option("header", True).schema(
        "id string, trip_duration bigint, trip_duration_min double").csv(os.path.join(out, "full"))


def model_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save both trained models and load them back; report what was stored and
    whether the loaded models predict exactly as the originals."""
    out = new_output_dir(spark, "model_store")
    city = city_series(spark, folder)
    demand = demand_model(spark, folder, city=city)
    fpath = store.save_forecaster(demand, os.path.join(out, "demand"))
    loaded = store.load_forecaster(spark, fpath)
    a = fc.predict_demand(demand, city).select("origin_ts", "horizon_step", F.col("y_pred").alias("a"))
    b = fc.predict_demand(loaded, city).select("origin_ts", "horizon_step", F.col("y_pred").alias("b"))
    d_same = a.join(b, ["origin_ts", "horizon_step"], "full").where(
        ~F.col("a").eqNullSafe(F.col("b"))).limit(1).count() == 0
    dur, _ = duration_model(spark, folder)
    dpath = store.save_pipeline(dur, os.path.join(out, "duration"), {
        "kind": "duration_model", "features": dm.DURATION_FEATURES, "params": dm.DurationParams().__dict__})
    dur2, meta = store.load_pipeline(spark, dpath)
    # Both models score the same row, so one scan without a shuffle compares them.
    first = dur.transform(dm.feature_rows(inputs.trips(spark, folder))).select(
        *dm.DURATION_FEATURES, F.col("prediction").alias("original"))
    t_same = dur2.transform(first).where(~F.col("prediction").eqNullSafe(F.col("original"))).isEmpty()
    rows = [("demand_forecaster", fpath, len(demand.features), sum(demand.trees(h) for h in demand.models),
             len(demand.history), d_same),
            ("duration_model", dpath, len(meta["features"]), len(dur.stages[-1].trees), 0, t_same)]
    return spark.createDataFrame(rows, "model string, path string, features int, trees int, "
                                       "history_rows int, predictions_match boolean")
