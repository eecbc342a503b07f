"""Demand forecasts of several zones with shared models, and forecasts with an ensemble's spread."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from taxiflow.ml import ensemble, forecaster as fc
from taxiflow.operators import demand

HOURS = 420
START = dt.datetime(2016, 1, 1)


def zone_series(spark, levels):
    """Made-up hourly demand with a daily cycle; each zone has its own level."""
    draw = random.Random(5)
    rows = [(zone, START + dt.timedelta(hours=t), round(level * (1 + 0.5 * math.sin(2 * math.pi * t / 24)) + draw.gauss(0, level / 20)))
            for zone, level in levels.items() for t in range(HOURS)]
    return demand.with_time_features(spark.createDataFrame(rows, "zone_id int, timestamp timestamp_ntz, demand bigint"))


def test_each_zone_is_scaled_and_split_by_its_own_rows(spark):
    series = zone_series(spark, {1: 10, 2: 1000}).unionByName(zone_series(spark, {3: 50}).where(F.col("timestamp") < F.lit(START + dt.timedelta(hours=170))))
    params = fc.ForecasterParams(n_estimators=5, horizon=2)
    model = fc.fit_demand_forecaster(series, params, keys=("zone_id",))
    trained = 168 + int(0.8 * (HOURS - 168 - 2))
    known = {zone: [r.demand for r in series.where(F.col("zone_id") == zone).orderBy("timestamp").collect()] for zone in (1, 2)}
    scalers = {r.zone_id: (r.mean, r.std) for r in model.scaler.collect()}
    assert scalers.keys() == {1, 2}  # zone 3 has no hour with a week before and two hours after it
    for zone, values in known.items():
        assert math.isclose(scalers[zone][0], statistics.mean(values[:trained])) and math.isclose(scalers[zone][1], statistics.stdev(values[:trained]))
    rows = fc.predict_demand(model, series, ("zone_id",), unseen=True).collect()
    assert len(rows) == 2 * 2 * (HOURS - trained) == len({(r.zone_id, r.origin_ts, r.horizon_step) for r in rows})
    for r in rows:
        at = int((r.origin_ts - START).total_seconds()) // 3600 + r.horizon_step
        assert r.y_true == (known[r.zone_id][at] if at < HOURS else None)
    for zone, level in ((1, 10), (2, 1000)):
        errors = [abs(r.y_pred - r.y_true) for r in rows if r.zone_id == zone and r.y_true is not None]
        assert statistics.mean(errors) < 0.25 * level


def test_ensemble_bounds_follow_from_its_members(spark):
    series = zone_series(spark, {1: 100}).drop("zone_id")
    model = ensemble.fit_demand_ensemble(series, ensemble.EnsembleParams(members=6, max_depth=4))
    rows = ensemble.forecast_with_spread(model, series).collect()
    trained = 168 + int(0.8 * (HOURS - 174))
    assert len(rows) == 6 * (HOURS - trained) and {r.horizon_step for r in rows} == set(range(1, 7))
    for r in rows:
        mean, std = statistics.mean(r.samples), statistics.pstdev(r.samples)
        assert len(r.samples) == 6 and math.isclose(r.mean, mean) and math.isclose(r.std, std, abs_tol=1e-9)
        assert math.isclose(r.lower, mean - 1.96 * std) and math.isclose(r.upper, mean + 1.96 * std)
    assert statistics.mean(abs(r.mean - r.y_true) for r in rows if r.y_true is not None) < 20
    assert sum(r.std > 0 for r in rows) > len(rows) / 2
    assert ensemble.fit_demand_ensemble(series.where(F.col("timestamp") < F.lit(START + dt.timedelta(hours=174)))) is None
