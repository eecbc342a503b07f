"""Time-series operators over demand series: scaling, lags, rolling statistics,
horizon targets, supervised tables, sequence windows and temporal splits.

Every operator takes optional ``keys`` (for per-zone series). Windows are
partitioned by those keys; the unkeyed city series is one row per hour, a few
thousand rows a year, so one ordered partition is cheap there. Trip-level
splitting (``holdout_split``) never orders all trips in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.functions.calendar import floor_hour
from taxiflow.session import cut_lineage

# Lags of the forecaster, in rows: the previous day hour by hour, then 2, 3 and 7 days.
DEFAULT_LAGS = list(range(1, 25)) + [48, 72, 168]
ROLLING_MEANS = [3, 6, 24]
HORIZON = 6
CYCLICAL = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"]
SCALED_COLUMNS = ["demand", "hour_of_day", "day_of_week", "is_weekend", "is_rush_hour"] + CYCLICAL


def _w(keys, ts):
    return Window.partitionBy(*keys).orderBy(ts)


# ---------------------------------------------------------------- scaling

def fit_zscore(df: DataFrame, columns: list[str] = SCALED_COLUMNS, ddof: int = 1, eps: float = 0.0, keys=()) -> DataFrame:
    """(keys..., feature, mean, std) per present column, from one aggregate.

    With ``keys``, each series has statistics of its own. ``ddof`` 1 gives the sample deviation, 0 the population one; a zero or
    undefined deviation (constant column, min = max) becomes 1, then ``eps`` is added.
    """
    cols = [c for c in columns if c in df.columns]
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m__{c}"), dev(c).alias(f"s__{c}"), (F.min(c) == F.max(c)).alias(f"k__{c}")]
    one = df.groupBy(*keys).agg(*aggs)
    structs = []
    for c in cols:
        s = F.col(f"s__{c}")
        std = F.when(s.isNull() | (s == 0) | F.coalesce(F.col(f"k__{c}"), F.lit(True)), F.lit(1.0)).otherwise(s)
        structs.append(F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("mean"),
                                (std + F.lit(eps)).alias("std")))
    return one.select(*keys, F.inline(F.array(*structs)))


def _with_stats(df: DataFrame, stats: DataFrame, columns: list[str], keys=()) -> DataFrame:
    """Add ``m__<column>`` and ``s__<column>``. Without keys the statistics are one row, which is
    broadcast; with keys they have one row per series and are joined by them."""
    aggs = []
    for c in columns:
        aggs += [F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"m__{c}"),
                 F.max(F.when(F.col("feature") == c, F.col("std"))).alias(f"s__{c}")]
    rows = stats.groupBy(*keys).agg(*aggs)
    if keys:
        return df.join(rows, list(keys))
    return df.withColumn("__k", F.lit(1)).join(F.broadcast(rows.withColumn("__k", F.lit(1))), "__k").drop("__k")


def apply_zscore(df: DataFrame, stats: DataFrame, columns: list[str], suffix: str = "", keys=()) -> DataFrame:
    """(x - mean) / std for each column, into ``column + suffix``."""
    cols = [c for c in columns if c in df.columns]
    out = _with_stats(df, stats, cols, keys).withColumns({c + suffix: (F.col(c) - F.col(f"m__{c}")) / F.col(f"s__{c}") for c in cols})
    return out.drop(*[f"m__{c}" for c in cols], *[f"s__{c}" for c in cols])


def inverse_zscore(df: DataFrame, stats: DataFrame, mapping: dict[str, str], feature: str = "demand", keys=()) -> DataFrame:
    """z * std + mean of ``feature`` for each (input column -> output column)."""
    out = _with_stats(df, stats, [feature], keys).withColumns({dst: F.col(src) * F.col(f"s__{feature}") + F.col(f"m__{feature}")
                                                               for src, dst in mapping.items()})
    return out.drop(f"m__{feature}", f"s__{feature}")


# ---------------------------------------------------------------- features

def lag_columns(value: str = "demand", lags=DEFAULT_LAGS, keys=(), ts: str = "timestamp") -> dict[str, Column]:
    w = _w(keys, ts)
    out = {}
    for k in lags:
        out.setdefault(f"lag_{k}h", F.lag(value, k).over(w))
    return out


def rolling_columns(value: str = "demand", keys=(), ts: str = "timestamp",
                    means=ROLLING_MEANS, std_window: int = 24) -> dict[str, Column]:
    w = _w(keys, ts)
    out = {f"mean_{k}h": F.avg(value).over(w.rowsBetween(-k, -1)) for k in means}
    out[f"std_{std_window}h"] = F.coalesce(F.stddev_samp(value).over(w.rowsBetween(-std_window, -1)), F.lit(0.0))
    return out


def target_columns(value: str = "demand", horizon: int = HORIZON, keys=(), ts: str = "timestamp") -> dict[str, Column]:
    w = _w(keys, ts)
    return {f"target_{h}h": F.lead(value, h).over(w) for h in range(1, horizon + 1)}


def lag_features(series: DataFrame, keys=(), lags=DEFAULT_LAGS) -> DataFrame:
    return series.select(*keys, "timestamp", "demand", *[c.alias(n) for n, c in lag_columns(lags=lags, keys=keys).items()])


def rolling_features(series: DataFrame, keys=()) -> DataFrame:
    return series.select(*keys, "timestamp", "demand", *[c.alias(n) for n, c in rolling_columns(keys=keys).items()])


def horizon_targets(series: DataFrame, horizon: int = HORIZON, keys=()) -> DataFrame:
    w = _w(keys, "timestamp")
    cols = [c.alias(n) for n, c in target_columns(horizon=horizon, keys=keys).items()]
    return series.select(*keys, "timestamp", *cols, F.lead("timestamp", horizon).over(w).alias(f"target_ts_{horizon}"))


def feature_names(lags=DEFAULT_LAGS) -> list[str]:
    names = list(dict.fromkeys(f"lag_{k}h" for k in lags))
    return names + [f"mean_{k}h" for k in ROLLING_MEANS] + ["std_24h"] + CYCLICAL + ["is_weekend", "is_rush_hour"]


def target_names(horizon: int = HORIZON) -> list[str]:
    return [f"target_{h}h" for h in range(1, horizon + 1)]


def supervised_table(series: DataFrame, value: str = "demand", keys=(), lags=DEFAULT_LAGS,
                     horizon: int = HORIZON, with_targets: bool = True, keep_value: bool = False) -> DataFrame:
    """Lags, rolling statistics, cyclical terms and flags, plus targets 1..H rows ahead.

    All windows share one specification, so Catalyst evaluates them in one
    sorted pass. With ``with_targets`` rows lacking a target are dropped (a
    backtest table); without, every row with complete features is kept (scoring).
    """
    feats = {**lag_columns(value, lags, keys), **rolling_columns(value, keys)}
    targets = target_columns(value, horizon, keys) if with_targets else {}
    extra = [value] if keep_value else []
    out = series.select(*keys, "timestamp", *extra, *[c.alias(n) for n, c in feats.items()],
                        *CYCLICAL, "is_weekend", "is_rush_hour", *[c.alias(n) for n, c in targets.items()])
    needed = feature_names(lags) + list(targets)
    return out.dropna(subset=needed)


def temporal_split(series: DataFrame, keys=(), train: float = 0.70, val: float = 0.15) -> DataFrame:
    """Label rows train / val / test by position: floor(train*n), floor(val*n), rest.

    Products are taken in binary floating point, as the row counts are."""
    w = _w(keys, "timestamp")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    idx = (F.row_number().over(w) - 1).cast("long")
    n_train = F.floor(F.lit(train) * n)
    n_val = F.floor(F.lit(val) * n)
    return (series.withColumn("row_index", idx).withColumn("__n", n)
            .withColumn("split", F.when(F.col("row_index") < F.floor(F.lit(train) * F.col("__n")), "train")
                        .when(F.col("row_index") < F.floor(F.lit(train) * F.col("__n")) + F.floor(F.lit(val) * F.col("__n")), "val")
                        .otherwise("test")).drop("__n"))


def sequence_windows(split_series: DataFrame, columns: list[str] | None = None, keys=(),
                     lookback: int = 24, horizon: int = HORIZON, value: str = "demand") -> DataFrame:
    """Stride-one windows inside each split: ``lookback`` input rows, then the next
    ``horizon`` values. With several ``columns`` the inputs are an array of rows."""
    w = Window.partitionBy(*keys, "split").orderBy("timestamp")
    if columns is None or columns == [value]:
        inputs = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(0, lookback - 1))
    else:
        inputs = F.collect_list(F.array(*[F.col(c).cast("double") for c in columns])).over(w.rowsBetween(0, lookback - 1))
    targets = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(lookback, lookback + horizon - 1))
    out = split_series.select(*keys, "split", F.col("timestamp").alias("window_start"),
                              inputs.alias("inputs"), targets.alias("targets"))
    return out.where((F.size("inputs") == lookback) & (F.size("targets") == horizon))


def holdout_split(trips: DataFrame, train: float = 0.8, ts: str = "pickup_datetime", key: str = "id") -> DataFrame:
    """Label trips 'train' (first floor(train*n) by time, then id, nulls last) or 'validate'.

    Counts per hour tell which hour holds the cut. All other trips are labelled by
    comparing their time with that hour. Only the hour itself is ranked row by row: its
    rows are range-sorted (a hot hour is split over many tasks), stored, and ranked as
    the partition's offset plus the row's place in its partition. Rows equal in time
    and id may take either order; a hash of the whole row spreads such ties over
    partitions where the rows differ."""
    hours = trips.groupBy(floor_hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    so_far = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumns({"upto": F.sum("rows").over(so_far), "n": F.sum("rows").over(Window.partitionBy())})
    # The hour travels as text, so that the session time zone cannot shift it.
    found = (hours.where(F.col("upto") > F.floor(F.lit(train) * F.col("n"))).orderBy("upto").limit(1)
             .select(F.col("hour").cast("string").alias("hour"), (F.floor(F.lit(train) * F.col("n")) - F.col("upto")
                                                                 + F.col("rows")).alias("train_rows")).first())
    if found is None:
        return trips.withColumn("split", F.lit("train"))
    time = F.col(ts)
    if found.hour is None:
        earlier, inside = time.isNotNull(), time.isNull()
    else:
        start = F.lit(found.hour).cast(trips.schema[ts].dataType)
        earlier = F.coalesce(time < start, F.lit(False))
        inside = F.coalesce((time >= start) & (time < start + F.expr("interval 1 hour")), F.lit(False))
    by_time = F.when(earlier, "train").otherwise("validate")
    if not found.train_rows:
        return trips.withColumn("split", by_time)
    tie = F.xxhash64(*[F.col(c) for c in trips.columns])
    ordered = cut_lineage(trips.where(inside).orderBy(time.asc_nulls_last(), F.col(key).asc_nulls_last(), tie))
    placed = ordered.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    sizes = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__pc"))
    before_part = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__pc").over(before_part), F.lit(0)).alias("__off"))
    rank = F.col("__off") + F.col("__mid") - F.col("__pid").cast("long") * F.lit(1 << 33)
    # At most one row per partition, so the offsets are always small.
    ranked = placed.join(F.broadcast(offsets), "__pid").withColumn(
        "split", F.when(rank < found.train_rows, "train").otherwise("validate")).drop("__pid", "__mid", "__off")
    return trips.where(~inside).withColumn("split", by_time).unionByName(ranked)
