"""Trip-duration model: boosted trees on log(1 + seconds) over per-trip features.

Training keeps trips of 30-7200 s (the model's only cleaning) and splits them by
pickup time; scoring keeps every row and returns whole seconds clipped to
1-86400. The pipeline (assembler + GBT) is a Spark ML ``PipelineModel``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.ml.boosting import fit_boosted
from taxiflow.ml.rows import ROWS_IN_ONE_TASK, training_cache
from taxiflow.operators.cleaning import duration_filter
from taxiflow.operators.features import DURATION_FEATURES, trip_features
from taxiflow.operators.series import holdout_split


@dataclass
class DurationParams:
    """Defaults follow the published configuration of the duration model."""
    n_estimators: int = 200
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 0.8
    min_rows_per_leaf: int = 10
    seed: int = 42
    min_seconds: int = 30
    max_seconds: int = 7200
    train_fraction: float = 0.8


def feature_rows(trips: DataFrame, keep=("id",)) -> DataFrame:
    """Features with nulls filled by 0 so that every row can be scored."""
    f = trip_features(trips, keep=keep)
    return f.fillna(0, subset=DURATION_FEATURES)


def training_rows(trips: DataFrame, params: DurationParams) -> DataFrame:
    kept = duration_filter(trips, params.min_seconds, params.max_seconds)
    split = holdout_split(kept, params.train_fraction)
    return feature_rows(split, keep=("id", "split", "trip_duration")).withColumn(
        "label", F.log1p(F.col("trip_duration").cast("double")))


def fit_duration_model(trips: DataFrame, params: DurationParams | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; returns the model and the cached labelled rows."""
    params = params or DurationParams()
    rows = training_cache(training_rows(trips, params))
    trees = GBTRegressor(featuresCol="features", labelCol="label", maxIter=params.n_estimators,
                         maxDepth=params.max_depth, stepSize=params.learning_rate,
                         subsamplingRate=params.subsample, minInstancesPerNode=params.min_rows_per_leaf,
                         seed=params.seed)
    [(fitted, _)] = fit_boosted(rows.where(F.col("split") == "train"), DURATION_FEATURES, ["label"], trees, together=ROWS_IN_ONE_TASK)
    model = PipelineModel([VectorAssembler(inputCols=DURATION_FEATURES, outputCol="features", handleInvalid="keep"), fitted])
    return model, rows


def accuracy_by_split(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """rows, RMSLE and MAE in minutes per split."""
    p = model.transform(rows)
    secs = F.expm1("prediction")
    d = F.col("prediction") - F.col("label")
    return p.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(d * d)).alias("rmsle"),
                                  (F.avg(F.abs(secs - F.col("trip_duration"))) / 60.0).alias("mae_min"))


def predict_duration(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """(id, trip_duration) for every input row: e^pred - 1, clipped to 1-86400,
    truncated to whole seconds."""
    p = model.transform(feature_rows(trips))
    secs = F.expm1("prediction")
    clipped = F.when(secs < 1, 1.0).when(secs > 86400, 86400.0).otherwise(secs)
    return p.select("id", F.floor(clipped).cast("long").alias("trip_duration"))
