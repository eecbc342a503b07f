import datetime as dt
import math

from taxiflow.operators import evaluation as ev, profiling

T = dt.datetime(2016, 1, 1)


def test_forecast_metrics_example(spark):
    rows = [(1, "m", None, T, 1, T + dt.timedelta(hours=i), float(y), float(p))
            for i, (y, p) in enumerate([(1, 1), (2, 3), (3, 2), (4, 6)])]
    rows.append(rows[0])  # an exact repeat counts once
    rows.append((1, "m", None, T, 1, T, 9.0, None))  # no prediction: ignored
    df = spark.createDataFrame(rows, "run_id bigint, model string, zone_id int, origin_ts timestamp_ntz, "
                                     "horizon_step int, target_ts timestamp_ntz, y_true double, y_pred double")
    m = ev.forecast_metrics(df).first()
    assert m.n == 4 and math.isclose(m.mae, 1.0) and math.isclose(m.rmse, 1.224745, abs_tol=1e-6)
    assert math.isclose(m.mape, 33.333333, abs_tol=1e-5) and math.isclose(m.r2, -0.2)


def test_prediction_percentile_and_box(spark):
    p = spark.createDataFrame([("a", 60), ("b", 120), ("c", 180), ("d", 240)], "id string, trip_duration bigint")
    assert math.isclose(profiling.prediction_summary(p).first().p95_min, 3.85)
    v = spark.createDataFrame([(1, float(x)) for x in (1, 2, 3, 4)], "g int, v double")
    b = profiling.box_stats(v, "g", "v").first()
    assert b.median == 2.5 and b.outliers == 0 and b.lower_whisker == 1.0


def test_histogram_edges(spark):
    v = spark.createDataFrame([(float(x),) for x in range(0, 81)], "v double")
    h = {r["bin"]: r["count"] for r in profiling.histogram(profiling.value_counts(v, "v"), "v", 80).collect()}
    assert len(h) == 80 and sum(h.values()) == 81 and h[80] == 2


def test_training_summary(spark):
    rows = [(1, "m", 1, 1.0, 0.5, 1.0), (1, "m", 2, 0.8, 0.4, 1.0), (1, "m", 3, 0.7, 0.4, 1.0), (1, "m", 4, 0.6, 0.45, 2.0)]
    df = spark.createDataFrame(rows, "run_id bigint, model string, iteration int, train_loss double, val_loss double, seconds double")
    s = ev.training_summary(df).first()
    assert (s.iterations, s.best_iteration, s.best_val_loss, s.final_train_loss, s.total_seconds) == (4, 2, 0.4, 0.6, 5.0)
