"""Demand forecasts with bounds from the spread of an ensemble.

One random forest per horizon step is fitted on the supervised table. Its trees differ
through the rows and features that each was given, so every tree is a member with a
forecast of its own. The bounds show how far the members disagree, not how often the
outcome lies between them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.ml import forecaster as fc
from taxiflow.operators import series as S
from taxiflow.session import cut_lineage


@dataclass
class EnsembleParams:
    members: int = 30
    max_depth: int = 10
    min_rows_per_leaf: int = 5
    subsample: float = 0.8
    feature_fraction: float = 0.4
    seed: int = 42


@dataclass
class DemandEnsemble:
    params: EnsembleParams
    scaler: DataFrame
    features: list[str]
    models: dict[int, RandomForestRegressionModel]


def fit_demand_ensemble(series: DataFrame, params: EnsembleParams | None = None) -> DemandEnsemble | None:
    """Fit a forest per horizon step on the training rows of ``series``; None if it has none."""
    params, table_params = params or EnsembleParams(), fc.ForecasterParams()
    known = cut_lineage(fc.training_part(series, table_params))
    if known.isEmpty():
        return None
    scaler = cut_lineage(S.fit_zscore(known, ["demand"]))
    features = S.feature_names(table_params.lags)
    # Targets may lie after the last training origin, so they come from the whole series.
    table = fc.build_table(series, scaler, table_params).join(known.select("timestamp"), "timestamp")
    data = cut_lineage(fc.assemble(table, features).select("features", *S.target_names()))

    def fit(step: int) -> tuple[int, RandomForestRegressionModel]:
        forest = RandomForestRegressor(
            featuresCol="features", labelCol=f"target_{step}h", numTrees=params.members, maxDepth=params.max_depth,
            minInstancesPerNode=params.min_rows_per_leaf, subsamplingRate=params.subsample,
            featureSubsetStrategy=str(params.feature_fraction), seed=params.seed + step)
        return step, forest.fit(data)

    with ThreadPoolExecutor(max_workers=S.HORIZON) as pool:
        return DemandEnsemble(params, scaler, features, dict(pool.map(fit, range(1, S.HORIZON + 1))))


def member_forecasts(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``samples``: the forecast of every tree of the forest for each row."""
    names = [f"__member_{i}" for i in range(len(model.trees))]
    for name, tree in zip(names, model.trees):
        rows = tree.setPredictionCol(name).transform(rows)
    return rows.withColumn("samples", F.array(*names)).drop(*names)


def spread(samples: Column) -> dict[str, Column]:
    """Mean, population deviation and bounds of 1.96 deviations over an array of forecasts."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    mean = total(samples) / F.size(samples)
    std = F.sqrt(total(F.transform(samples, lambda x: (x - mean) * (x - mean))) / F.size(samples))
    return {"mean": mean, "std": std, "lower": mean - 1.96 * std, "upper": mean + 1.96 * std}


def forecast_with_spread(model: DemandEnsemble, series: DataFrame) -> DataFrame:
    """Forecasts in trips per hour for every row of ``series`` after the training rows."""
    params = fc.ForecasterParams()
    later = fc.training_part(series, params, later=True).select("timestamp")
    rows = fc.assemble(fc.build_table(series, model.scaler, params, with_targets=False).join(later, "timestamp"), model.features)
    rows = cut_lineage(rows.select("timestamp", "features"))
    steps = [member_forecasts(forest, rows).select("timestamp", F.lit(step).alias("horizon_step"), "samples")
             for step, forest in sorted(model.models.items())]
    scale = model.scaler.select(F.col("mean").alias("__m"), F.col("std").alias("__s"))
    found = (reduce(DataFrame.unionByName, steps).join(F.broadcast(scale))
             .withColumn("samples", F.transform("samples", lambda z: z * F.col("__s") + F.col("__m"))))
    known = fc.with_outcomes(found, series, columns=["samples"])
    return known.withColumns(spread(F.col("samples"))).select(
        "origin_ts", "horizon_step", "target_ts", "y_true", "mean", "std", "lower", "upper", "samples")
