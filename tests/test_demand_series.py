import datetime as dt
import math

from pyspark.sql import functions as F

from taxiflow.operators import demand, series


def hourly(spark, values, start=dt.datetime(2016, 1, 1)):
    rows = [(start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "hour timestamp_ntz, demand bigint").withColumn("PULocationID", F.lit(1))
    return demand.city_demand(df)


def test_supervised_table_example(spark):
    sup = series.supervised_table(hourly(spark, list(range(200)))).orderBy("timestamp").collect()
    assert len(sup) == 26
    first = sup[0]
    assert first.lag_1h == 167 and first.lag_168h == 0
    assert (first.mean_3h, first.mean_6h, first.mean_24h) == (166.0, 164.5, 155.5)
    assert math.isclose(first.std_24h, 7.071068, abs_tol=1e-6)
    assert [first[f"target_{h}h"] for h in range(1, 7)] == list(range(169, 175))
    assert len(series.feature_names()) == 39


def test_sequence_windows_unsplit(spark):
    s = hourly(spark, list(range(200))).withColumn("split", F.lit("all"))
    w = series.sequence_windows(s).orderBy("window_start").collect()
    assert len(w) == 171
    assert w[0].inputs == [float(x) for x in range(24)] and w[0].targets == [float(x) for x in range(24, 30)]


def test_temporal_split_counts(spark):
    s = series.temporal_split(hourly(spark, [1] * 720))
    counts = dict(s.groupBy("split").count().collect())
    assert counts == {"train": 503, "val": 108, "test": 109}
    big = series.temporal_split(hourly(spark, [1] * 4358))
    assert dict(big.groupBy("split").count().collect()) == {"train": 3050, "val": 653, "test": 655}


def test_zscore_roundtrip_and_constant(spark):
    city = hourly(spark, [3, 5, 7, 9, 11])
    stats = series.fit_zscore(city, ["demand", "month"])
    got = {r.feature: (r.mean, r.std) for r in stats.collect()}
    assert got["month"][1] == 1.0 and got["demand"][0] == 7.0
    z = series.apply_zscore(city, stats, ["demand"], suffix="_z")
    back = series.inverse_zscore(z, stats, {"demand_z": "b"}).collect()
    assert all(math.isclose(r.b, r.demand) for r in back)


def test_resample_weeks_and_gaps(spark):
    rows = [(dt.datetime(2016, 1, 3, 10), 2), (dt.datetime(2016, 1, 4, 9), 3), (dt.datetime(2016, 1, 7, 9), 1)]
    df = spark.createDataFrame(rows, "hour timestamp_ntz, demand bigint").withColumn("PULocationID", F.lit(1))
    out = {(r.freq, str(r.period)): r.demand for r in demand.demand_resample(demand.city_demand(df)).collect()}
    assert out[("W", "2016-01-03")] == 2 and out[("W", "2016-01-10")] == 4
    assert out[("D", "2016-01-05")] == 0 and len([k for k in out if k[0] == "D"]) == 5


def test_gap_fill_law(spark):
    rows = [(dt.datetime(2016, 1, 1, 0), 1, 2), (dt.datetime(2016, 1, 1, 3), 2, 5)]
    zc = spark.createDataFrame(rows, "hour timestamp_ntz, PULocationID int, demand bigint")
    g = demand.demand_gap_fill(zc)
    assert g.count() == 2 * 4 and g.agg(F.sum("demand")).first()[0] == 7


def test_holdout_split_with_odd_rows(spark):
    t = [(f"id{i % 7}", dt.datetime(2016, 1, 1 + i % 3, i % 24) if i % 11 else None) for i in range(100)]
    t += t[:5]  # repeated rows
    df = spark.createDataFrame(t, "id string, pickup_datetime timestamp_ntz")
    out = series.holdout_split(df).collect()
    train = [r for r in out if r.split == "train"]
    val = [r for r in out if r.split == "validate"]
    assert len(out) == 105 and len(train) == int(0.8 * 105)
    key = lambda r: (r.pickup_datetime is None, r.pickup_datetime or dt.datetime.min, r.id)
    assert max(key(r) for r in train) <= min(key(r) for r in val)


def test_holdout_split_hot_cut_hour_matches_brute_force(spark):
    # Most rows share one hour, which holds the cut; ids repeat and some times are null.
    base = dt.datetime(2016, 2, 1, 10)
    t = [(f"id{(i * 37) % 211}", base + dt.timedelta(seconds=i % 900)) for i in range(1200)]
    t += [(f"id{i}", dt.datetime(2016, 2, 1, 9, i % 60)) for i in range(150)]
    t += [(f"id{i}", None) for i in range(40)]
    t += t[:30]
    df = spark.createDataFrame(t, "id string, pickup_datetime timestamp_ntz").repartition(6)
    out = series.holdout_split(df).collect()
    key = lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0])
    cut = int(0.8 * len(t))
    want_train = sorted(sorted(t, key=key)[:cut], key=key)
    got_train = sorted([(r.id, r.pickup_datetime) for r in out if r.split == "train"], key=key)
    assert len(out) == len(t)
    assert got_train == want_train
