"""Boosted-tree demand forecaster: one GBT regressor per horizon step.

The series is z-scored with statistics of its training rows, turned into the
supervised table (lags, rolling statistics, calendar terms, targets 1..H rows
ahead) and split by time. Each step's model is a ``GBTRegressor`` whose number of
trees is chosen by the validation loss. All steps share the features, so that their trees
grow side by side (``taxiflow.ml.boosting``).
"""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass, field

from pyspark import SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.ml.boosting import fit_boosted, patience_stop
from taxiflow.ml.rows import ROWS_IN_ONE_TASK, training_cache
from taxiflow.operators import series as S
from taxiflow.session import cut_lineage


@dataclass
class ForecasterParams:
    """Defaults follow the published configuration of the forecaster."""
    n_estimators: int = 500
    learning_rate: float = 0.05
    max_depth: int = 6
    min_rows_per_leaf: int = 20
    subsample: float = 0.8
    feature_fraction: float = 0.8
    seed: int = 42
    early_stopping_rounds: int = 50
    horizon: int = S.HORIZON
    lags: list = field(default_factory=lambda: list(S.DEFAULT_LAGS))
    train_fraction: float = 0.8


@dataclass
class DemandForecaster:
    params: ForecasterParams
    scaler: DataFrame
    features: list[str]
    models: dict[int, GBTRegressionModel]
    history: list[dict]
    seconds: float

    def trees(self, step: int) -> int:
        return len(self.models[step].trees)


def scale_series(series: DataFrame, scaler: DataFrame, keys=()) -> DataFrame:
    return S.apply_zscore(series, scaler, ["demand"], suffix="_z", keys=keys)


def training_part(series: DataFrame, params: ForecasterParams, keys=(), later: bool = False) -> DataFrame:
    """Rows of each series up to its last training origin, or the ``later`` ones.

    The origins usable for training are the rows with all lags before and all targets
    after them; the first ``train_fraction`` of them train. A series without any has
    neither part.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("timestamp")) - 1
    usable = F.col("__n") - max(params.lags) - params.horizon
    trained = F.floor(F.lit(params.train_fraction) * usable)
    last = max(params.lags) + trained - 1
    placed = series.withColumns({"__i": place, "__n": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
    return (placed.where(trained > 0).where(F.col("__i") > last if later else F.col("__i") <= last).drop("__i", "__n"))


def training_cutoff(series: DataFrame, params: ForecasterParams, keys=()) -> Column:
    """Timestamp of the last training origin (first floor(f*rows) supervised rows).

    It travels as text, so that the session time zone cannot shift it."""
    sup = S.supervised_table(series, "demand", keys, params.lags, params.horizon)
    ranked = _rank(sup, keys, params.train_fraction)
    last = ranked.where(F.col("__split") == "train").agg(F.max("timestamp").cast("string")).first()[0]
    return F.lit(last).cast(series.schema["timestamp"].dataType)


def _rank(sup: DataFrame, keys=(), fraction: float = 0.8) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("timestamp")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    idx = F.row_number().over(w) - 1
    return sup.withColumn("__split", F.when(idx < F.floor(F.lit(fraction) * n), "train").otherwise("validate"))


def build_table(series: DataFrame, scaler: DataFrame, params: ForecasterParams, keys=(),
                with_targets: bool = True) -> DataFrame:
    z = scale_series(series, scaler, keys)
    return S.supervised_table(z, "demand_z", keys, params.lags, params.horizon, with_targets=with_targets)


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)


def _gbt(params: ForecasterParams, label: str, n_trees: int) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                        maxIter=n_trees, stepSize=params.learning_rate, maxDepth=params.max_depth,
                        minInstancesPerNode=params.min_rows_per_leaf, subsamplingRate=params.subsample,
                        featureSubsetStrategy=str(params.feature_fraction), seed=params.seed)


def first_trees(model: GBTRegressionModel, count: int) -> GBTRegressionModel:
    """The boosted model made of the first ``count`` trees of ``model``."""
    if count >= len(model.trees):
        return model
    java, jvm = model._java_obj, SparkContext._active_spark_context._jvm
    kind = jvm.org.apache.spark.ml.regression
    trees = SparkContext._active_spark_context._gateway.new_array(kind.DecisionTreeRegressionModel, count)
    weights = SparkContext._active_spark_context._gateway.new_array(jvm.double, count)
    for i, (tree, weight) in enumerate(zip(java.trees()[:count], model.treeWeights)):
        trees[i], weights[i] = tree, weight
    cut = kind.GBTRegressionModel(java.uid(), trees, weights, model.numFeatures)
    java.copyValues(cut, java.extractParamMap())
    return GBTRegressionModel(cut)


def fit_steps(train_val: DataFrame, params: ForecasterParams, features: list[str],
              val_col: str = "__is_val", steps=None) -> tuple[dict[int, GBTRegressionModel], list[dict]]:
    """Fit one GBT per horizon step; rows flagged by ``val_col`` only steer early
    stopping. The trees of all steps grow side by side, until each step has gone through
    the patience; its model keeps the trees up to the best round."""
    steps = steps or list(range(1, params.horizon + 1))
    targets = [f"target_{h}h" for h in steps]
    data = training_cache(train_val.select(*features, *targets, val_col))
    fitted = fit_boosted(data, features, targets, _gbt(params, targets[0], params.n_estimators),
                         held_out=val_col, patience=params.early_stopping_rounds, together=ROWS_IN_ONE_TASK)
    data.unpersist()
    models, history = {}, []
    for h, (model, losses) in zip(steps, fitted):
        best = patience_stop(losses, params.early_stopping_rounds)
        models[h] = first_trees(model, best)
        history += [{"step": h, "iteration": i + 1, "val_loss": v}
                    for i, v in enumerate(losses[:best + params.early_stopping_rounds])]
    return models, history


def fit_demand_forecaster(series: DataFrame, params: ForecasterParams | None = None, keys=()) -> DemandForecaster:
    """Scale, build the supervised table, split by time and fit the step models.

    With ``keys`` every series is scaled and split by its own rows, and all series share
    the step models: each adds its scaled rows to one training table.
    """
    params = params or ForecasterParams()
    t0 = time.time()
    series = cut_lineage(series)
    scaler = cut_lineage(S.fit_zscore(training_part(series, params, keys), ["demand"], keys=keys))
    table = _rank(build_table(series, scaler, params, keys), keys, params.train_fraction)
    table = table.withColumn("__is_val", F.col("__split") == "validate")
    features = S.feature_names(params.lags)
    models, history = fit_steps(table, params, features)
    seconds = time.time() - t0
    return DemandForecaster(params, scaler, features, models, history, seconds)


def step_predictions(model: DemandForecaster, table: DataFrame, keys=()) -> DataFrame:
    """Long table (keys..., timestamp, horizon_step, z prediction) of every row."""
    data = assemble(table, model.features)
    parts = []
    for h, m in sorted(model.models.items()):
        parts.append(m.transform(data).select(*keys, "timestamp", F.lit(h).alias("horizon_step"),
                                              F.col("prediction").alias("z_pred")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(model: DemandForecaster, series: DataFrame, keys=()) -> DataFrame:
    """Per step: validation rows, MAE and RMSE in z units, and trees used."""
    table = _rank(build_table(series, model.scaler, model.params, keys), keys, model.params.train_fraction)
    val = table.where(F.col("__split") == "validate")
    preds = step_predictions(model, val, keys)
    truth = val.select(*keys, "timestamp", F.posexplode(F.array(*[F.col(f"target_{h}h").cast("double")
                                                                  for h in range(1, model.params.horizon + 1)])).alias("__p", "y"))
    truth = truth.withColumn("horizon_step", F.col("__p") + 1).drop("__p")
    j = preds.join(truth, [*keys, "timestamp", "horizon_step"])
    e = F.col("z_pred") - F.col("y")
    spark = series.sparkSession
    trees = spark.createDataFrame([(h, model.trees(h)) for h in model.models], "horizon_step int, trees int")
    return (j.groupBy("horizon_step").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                          F.sqrt(F.avg(e * e)).alias("rmse"))
            .join(trees, "horizon_step").select(F.col("horizon_step").cast("int"), "n", "mae", "rmse", "trees"))


def predict_demand(model: DemandForecaster, series: DataFrame, keys=(), unseen: bool = False) -> DataFrame:
    """Score every feature-complete row (also the last ones without targets) for
    all steps; predictions are mapped back to trips per hour. ``unseen`` keeps only
    origins after the training rows."""
    table = build_table(series, model.scaler, model.params, keys, with_targets=False)
    if unseen:
        table = table.join(training_part(series, model.params, keys, later=True).select(*keys, "timestamp"), [*keys, "timestamp"])
    preds = step_predictions(model, table, keys)
    return with_outcomes(S.inverse_zscore(preds, model.scaler, {"z_pred": "y_pred"}, keys=keys), series, keys, ["y_pred"])


def with_outcomes(forecasts: DataFrame, series: DataFrame, keys=(), columns=()) -> DataFrame:
    """Add to ``forecasts(keys..., timestamp, horizon_step, ...)`` the time and demand that each is about,
    null beyond the end of the series."""
    w = Window.partitionBy(*keys).orderBy("timestamp")
    idx = series.select(*keys, "timestamp", "demand", (F.row_number().over(w) - 1).alias("__i"))
    origin = idx.select(*keys, F.col("timestamp").alias("origin_ts"), F.col("__i").alias("__oi"))
    target = idx.select(*keys, F.col("timestamp").alias("target_ts"), F.col("demand").cast("double").alias("y_true"),
                        F.col("__i").alias("__ti"))
    j = forecasts.withColumnRenamed("timestamp", "origin_ts").join(origin, [*keys, "origin_ts"])
    j = j.withColumn("__ti", F.col("__oi") + F.col("horizon_step")).join(target, [*keys, "__ti"], "left")
    return j.select(*keys, "origin_ts", F.col("horizon_step").cast("int"), "target_ts", "y_true", *columns)


def feature_importance(model: DemandForecaster) -> list[tuple[str, float]]:
    """Normalised gain per feature averaged over the step models."""
    k = len(model.models)
    totals = [0.0] * len(model.features)
    for m in model.models.values():
        imp = m.featureImportances.toArray()
        for i, v in enumerate(imp):
            totals[i] += float(v) / k
    return list(zip(model.features, totals))


def params_dict(params: ForecasterParams) -> dict:
    return asdict(params)
