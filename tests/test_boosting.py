"""Boosted trees grown side by side, compared with those of Spark ML."""

import datetime as dt
import math
import random

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from conftest import trips_df
from taxiflow.ml import duration as dm, forecaster as fc
from taxiflow.ml.boosting import fit_boosted
from test_models import seasonal


def jobs_so_far(spark):
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0)


def table(spark, partitions):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        a, b = draw.randrange(12), draw.randrange(9)
        rows.append((float(a), float(b), a * b + draw.gauss(0, 1), a - 3 * b + draw.gauss(0, 1), i % 5 == 0))
    found = spark.createDataFrame(rows, "a double, b double, y double, z double, apart boolean").repartition(partitions).cache()
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(found)


def test_trees_equal_those_of_spark_for_one_block_and_for_several(spark):
    for partitions in (1, 3):
        rows = table(spark, partitions)
        settings = GBTRegressor(labelCol="y", maxIter=4, maxDepth=3, minInstancesPerNode=5, seed=1)
        fitted = fit_boosted(rows, ["a", "b"], ["y", "z"], settings, held_out="apart")
        for target, (model, losses) in zip(("y", "z"), fitted):
            plain = settings.copy({settings.labelCol: target}).fit(rows.where("not apart"))
            both = plain.transform(rows).withColumnRenamed("prediction", "plain")
            assert model.transform(both).where(F.abs(F.col("prediction") - F.col("plain")) > 1e-9).isEmpty()
            assert all(math.isclose(x, y) for x, y in zip(plain.featureImportances, model.featureImportances))
            known = plain.evaluateEachIteration(rows.where("apart").withColumn("y", F.col(target)).withColumn("z", F.col(target)), "squared")
            assert len(losses) == 4 and all(math.isclose(x, y) for x, y in zip(losses, known))


def test_forecaster_takes_one_job_for_the_next_trees_of_all_steps(spark):
    city = seasonal(spark, hours=400)
    few, more = (fc.ForecasterParams(n_estimators=n) for n in (2, 12))
    counts = []
    for params in (few, more):
        start = jobs_so_far(spark)
        fc.fit_demand_forecaster(city, params)
        counts.append(jobs_so_far(spark) - start)
    assert counts[1] - counts[0] <= 20


def test_duration_model_takes_no_jobs_for_more_trees(spark):
    start, counts = dt.datetime(2016, 3, 1), []
    trips = trips_df(spark, [(f"id{i}", start + dt.timedelta(minutes=i), 1, 40.7, -74.0, 40.7 + i % 9 / 100, -73.9, 300 + 60 * (i % 9))
                             for i in range(200)])
    for trees in (2, 12):
        before = jobs_so_far(spark)
        model, _ = dm.fit_duration_model(trips, dm.DurationParams(n_estimators=trees))
        counts.append(jobs_so_far(spark) - before)
        assert len(model.stages[-1].trees) == trees
    assert counts[1] - counts[0] <= 5
