"""Sequence forecaster: the last L hours of scaled demand features map linearly to
the next H hours of demand (a direct multi-output linear model, one ridge
``LinearRegression`` per step over the flattened window).

Windows are built inside each temporal split, so none crosses a split. The
regularisation strength is chosen on the validation loss; each candidate is one
row of the loss history."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.operators import series as S

# Scaled inputs of each window row, in order.
SEQUENCE_FEATURES = ["demand", "hour_of_day", "day_of_week", "is_weekend", "is_rush_hour"] + S.CYCLICAL


@dataclass
class SequenceParams:
    lookback: int = 24
    horizon: int = S.HORIZON
    reg_params: list = field(default_factory=lambda: [0.0, 0.001, 0.01, 0.1, 1.0])
    elastic_net: float = 0.0


@dataclass
class SequenceForecaster:
    params: SequenceParams
    scaler: DataFrame
    reg_param: float
    models: dict[int, LinearRegressionModel]
    history: list[dict]


def windows(series: DataFrame, params: SequenceParams, scaler: DataFrame | None = None):
    """Scaled, split windows with a flat feature vector; returns (windows, scaler)."""
    split = S.temporal_split(series)
    if scaler is None:
        scaler = S.fit_zscore(split.where(F.col("split") == "train"), SEQUENCE_FEATURES).cache()
    scaled = S.apply_zscore(split, scaler, SEQUENCE_FEATURES)
    w = S.sequence_windows(scaled, SEQUENCE_FEATURES, lookback=params.lookback, horizon=params.horizon)
    w = w.withColumn("features", array_to_vector(F.flatten("inputs")))
    for h in range(params.horizon):
        w = w.withColumn(f"y_{h + 1}", F.col("targets")[h])
    return w, scaler


def fit_sequence_forecaster(series: DataFrame, params: SequenceParams | None = None) -> tuple[SequenceForecaster, DataFrame]:
    params = params or SequenceParams()
    w, scaler = windows(series, params)
    w = w.select("split", "window_start", "features", *[f"y_{h}" for h in range(1, params.horizon + 1)]).cache()
    train, val = w.where(F.col("split") == "train"), w.where(F.col("split") == "val")
    best = None
    history = []
    for i, reg in enumerate(params.reg_params, start=1):
        t0 = time.time()
        models, tr_loss, va_loss = {}, 0.0, 0.0
        for h in range(1, params.horizon + 1):
            lr = LinearRegression(featuresCol="features", labelCol=f"y_{h}", regParam=reg,
                                  elasticNetParam=params.elastic_net, solver="normal", standardization=False)
            m = lr.fit(train)
            models[h] = m
            tr_loss += m.summary.meanSquaredError / params.horizon
            va_loss += m.evaluate(val).meanSquaredError / params.horizon
        history.append({"iteration": i, "reg_param": reg, "train_loss": tr_loss, "val_loss": va_loss,
                        "seconds": time.time() - t0})
        if best is None or va_loss < best[0]:
            best = (va_loss, reg, models)
    return SequenceForecaster(params, scaler, best[1], best[2], history), w


def score_windows(model: SequenceForecaster, w: DataFrame) -> DataFrame:
    """Long table (split, window_start, horizon_step, y_true, y_pred) in z units."""
    parts = []
    for h, m in sorted(model.models.items()):
        parts.append(m.transform(w.withColumn("label", F.col(f"y_{h}"))).select(
            "split", "window_start", F.lit(h).alias("horizon_step"), F.col(f"y_{h}").alias("y_true"),
            F.col("prediction").alias("y_pred")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
