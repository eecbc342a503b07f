import datetime as dt
import math
import random

from conftest import trips_df
from pyspark.sql import functions as F

from taxiflow.ml import duration as dm, forecaster as fc, sequence as sq
from taxiflow.ml.rows import partitions_for
from taxiflow.operators import demand


def seasonal(spark, hours=1440, seed=1):
    rng = random.Random(seed)
    start = dt.datetime(2016, 1, 1)
    rows = [(start + dt.timedelta(hours=t),
             int(round(100 + 40 * math.sin(2 * math.pi * t / 24) + 15 * math.sin(2 * math.pi * t / 168) + rng.gauss(0, 3))))
            for t in range(hours)]
    df = spark.createDataFrame(rows, "hour timestamp_ntz, demand bigint").withColumn("PULocationID", F.lit(1))
    return demand.city_demand(df).cache()


def test_sequence_model_beats_mean(spark):
    city = seasonal(spark)
    model, w = sq.fit_sequence_forecaster(city, sq.SequenceParams(reg_params=[0.0, 0.1]))
    test = sq.score_windows(model, w.where(F.col("split") == "test"))
    mae = test.agg(F.avg(F.abs(F.col("y_pred") - F.col("y_true")))).first()[0]
    train_mean = w.where(F.col("split") == "train").agg(F.avg("y_1")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("y_true") - F.lit(train_mean)))).first()[0]
    assert mae < base and len(model.history) == 2


def test_forecaster_beats_mean_and_predicts_every_origin(spark):
    city = seasonal(spark, hours=900)
    params = fc.ForecasterParams(n_estimators=20, horizon=2)
    model = fc.fit_demand_forecaster(city, params)
    rep = {r.horizon_step: r for r in fc.validation_report(model, city).collect()}
    assert set(rep) == {1, 2} and all(r.rmse >= r.mae >= 0 for r in rep.values())
    table = fc.build_table(city, model.scaler, params)
    base = table.where(F.col("timestamp") > fc.training_cutoff(city, params)).agg(
        F.avg(F.abs(F.col("target_1h")))).first()[0]
    assert rep[1].mae < base
    pred = fc.predict_demand(model, city)
    per_origin = pred.groupBy("origin_ts").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_origin) == (2, 2)
    assert pred.where(F.col("y_pred").isNull() | F.isnan("y_pred")).count() == 0
    imp = fc.feature_importance(model)
    assert len(imp) == 39 and abs(sum(v for _, v in imp) - 1) < 1e-6


def test_duration_model_range_and_ids(spark, sf_small):
    from taxiflow.plans import inputs
    trips = inputs.trips(spark, sf_small)
    model, rows = dm.fit_duration_model(trips, dm.DurationParams(n_estimators=10))
    acc = {r.split: r for r in dm.accuracy_by_split(model, rows).collect()}
    assert acc["train"].rows + acc["validate"].rows == trips.where(F.col("trip_duration").between(30, 7200)).count()
    un = inputs.unlabelled(spark, sf_small)
    pred = dm.predict_duration(model, un)
    assert pred.count() == un.count()
    assert pred.where(~F.col("trip_duration").between(1, 86400)).count() == 0
    assert {r.id for r in pred.select("id").collect()} == {r.id for r in un.select("id").collect()}


def test_model_store_roundtrip_predicts_the_same(spark, sf_small):
    from taxiflow.plans import models
    rows = {r.model: r for r in models.model_store_roundtrip(spark, sf_small).collect()}
    assert set(rows) == {"demand_forecaster", "duration_model"}
    assert all(r.predictions_match for r in rows.values())
    assert rows["demand_forecaster"].features == 39 and rows["duration_model"].trees > 0


def test_patience_stop_is_round_based_early_stopping():
    from taxiflow.ml.forecaster import patience_stop
    assert patience_stop([5, 4, 3, 3, 3, 3], 2) == 3
    assert patience_stop([5, 4, 4, 4, 1], 2) == 2  # the late improvement comes after stopping
    assert patience_stop([5, 4, 3, 2, 1], 2) == 5
    assert patience_stop([3, 3, 3], 5) == 1  # equal losses are no improvement
    assert patience_stop([2.0], 50) == 1


def test_first_trees_equal_a_shorter_fit(spark):
    city = seasonal(spark, hours=400)
    params = fc.ForecasterParams()
    scaler = fc.S.fit_zscore(city, ["demand"])
    rows = fc.assemble(fc.build_table(city, scaler, params), fc.S.feature_names(params.lags)).coalesce(1).cache()
    cut = fc.first_trees(fc._gbt(params, "target_1h", 6).fit(rows), 4)
    short = fc._gbt(params, "target_1h", 4).fit(rows)
    assert len(cut.trees) == 4
    assert cut.transform(rows).select("prediction").exceptAll(short.transform(rows).select("prediction")).isEmpty()


def test_duration_model_trains_on_few_even_partitions(spark):
    start = dt.datetime(2016, 3, 1)
    trips = trips_df(spark, [(f"id{i}", start + dt.timedelta(minutes=i), 1, 40.7, -74.0, 40.7 + i % 9 / 100, -73.9, 300 + 60 * (i % 9))
                             for i in range(200)]).repartition(60)
    _, rows = dm.fit_duration_model(trips, dm.DurationParams(n_estimators=1))
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 200


def test_large_training_tables_have_a_partition_per_core():
    assert [partitions_for(n, 12) for n in (0, 50_000, 150_000, 1_500_000, 90_000_000)] == [1, 1, 3, 12, 90]


def test_forecast_takes_one_pass_over_the_trips(spark, sf_small, monkeypatch):
    from taxiflow.plans import inputs, models
    series, fit, passes = inputs.city_series, fc.fit_demand_forecaster, []
    monkeypatch.setattr(inputs, "city_series", lambda *args: passes.append(args) or series(*args))
    monkeypatch.setattr(fc, "fit_demand_forecaster", lambda city: fit(city, fc.ForecasterParams(n_estimators=1)))
    monkeypatch.setattr(models, "_MODELS", {})
    found = models.predict_demand(spark, sf_small)
    assert found.where(F.col("y_pred").isNull()).isEmpty() and len(passes) == 1
    assert "trip_records" not in "".join(found.inputFiles())
