"""Queries over demand: zone and city series, summaries, scaling and series features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.operators import demand as demand_ops, profiling, series, graph as graph_ops
from taxiflow.operators.demand import CITY_FEATURES
from taxiflow.plans import inputs
from taxiflow.plans.inputs import CLEAN_TRIPS_CTE as _CTE


def zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.zone_counts(spark, folder)


def city_demand(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.city_series(spark, folder)


def demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    zc = inputs.zone_counts(spark, folder).cache()
    return demand_ops.demand_summary(zc, demand_ops.city_demand(zc))


def demand_resample(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_resample(inputs.city_series(spark, folder))


def demand_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_gap_fill(inputs.zone_counts(spark, folder))


def zone_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per hour and zone, and where vehicles pile up or run short."""
    return demand_ops.zone_flow_balance(inputs.clean_processed(spark, folder))


def demand_box_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of hourly city demand for each hour of the day."""
    return profiling.box_stats(inputs.city_series(spark, folder), "hour_of_day", "demand")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(inputs.city_series(spark, folder), ["demand"] + CITY_FEATURES)


def zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Scaling statistics of the city series' model columns."""
    return series.fit_zscore(inputs.city_series(spark, folder), series.SCALED_COLUMNS)


def inverse_zscore(spark: SparkSession, folder: str) -> DataFrame:
    city = inputs.city_series(spark, folder).select("timestamp", "demand").cache()
    stats = series.fit_zscore(city, ["demand"])
    z = series.apply_zscore(city, stats, ["demand"], suffix="_z")
    back = series.inverse_zscore(z, stats, {"demand_z": "demand_back"})
    return back.select("timestamp", "demand", "demand_z", "demand_back")


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.lag_features(inputs.city_series(spark, folder))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return series.rolling_features(inputs.city_series(spark, folder))


def horizon_targets(spark: SparkSession, folder: str) -> DataFrame:
    return series.horizon_targets(inputs.city_series(spark, folder))


def supervised_table(spark: SparkSession, folder: str) -> DataFrame:
    return series.supervised_table(inputs.city_series(spark, folder))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    s = series.temporal_split(inputs.city_series(spark, folder))
    return s.select("timestamp", "demand", "row_index", "split")


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    s = series.temporal_split(inputs.city_series(spark, folder))
    return series.sequence_windows(s)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return series.holdout_split(inputs.trips(spark, folder)).select("id", "pickup_datetime", "split")


def node_demand(spark: SparkSession, folder: str) -> DataFrame:
    return graph_ops.node_demand(inputs.zone_counts(spark, folder), inputs.zones(spark, folder))


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-sample intervals: demand 24, 48, ... 168 rows earlier as samples."""
    from taxiflow.operators.evaluation import sample_intervals
    return sample_intervals(inputs.city_series(spark, folder), [24 * k for k in range(1, 8)])


# ---------------------------------------------------------------- DuckDB check SQL


ZONE_DEMAND_SQL = _CTE + "SELECT hour, PULocationID, demand FROM zone_demand_"

CITY_DEMAND_SQL = _CTE + "SELECT * FROM city_"

DEMAND_SUMMARY_SQL = _CTE + """
, zs_ AS (SELECT count(DISTINCT PULocationID) AS zones FROM zone_demand_)
SELECT 'zone' AS level, count(*) AS rows, min(hour) AS first_ts, max(hour) AS last_ts, (SELECT zones FROM zs_) AS zones,
       avg(demand) AS mean, min(demand) AS min, max(demand) AS max, stddev_samp(demand) AS std FROM zone_demand_
UNION ALL
SELECT 'city', count(*), min(timestamp), max(timestamp), (SELECT zones FROM zs_), avg(demand), min(demand), max(demand),
       stddev_samp(demand) FROM city_"""

DEMAND_RESAMPLE_SQL = _CTE + """
, d_ AS (SELECT CAST(timestamp AS DATE) AS d, demand FROM city_),
day_ AS (SELECT d AS period, sum(demand) AS demand FROM d_ GROUP BY 1),
week_ AS (SELECT CAST(d + ((7 - (isodow(d) % 7)) % 7) * INTERVAL 1 DAY AS DATE) AS period, sum(demand) AS demand
          FROM d_ GROUP BY 1)
SELECT 'D' AS freq, CAST(g.period AS DATE) AS period, coalesce(day_.demand, 0) AS demand
FROM (SELECT unnest(generate_series((SELECT min(period) FROM day_), (SELECT max(period) FROM day_), INTERVAL 1 DAY)) AS period) g
LEFT JOIN day_ ON day_.period = CAST(g.period AS DATE)
UNION ALL
SELECT 'W', CAST(g.period AS DATE), coalesce(week_.demand, 0)
FROM (SELECT unnest(generate_series((SELECT min(period) FROM week_), (SELECT max(period) FROM week_), INTERVAL 7 DAY)) AS period) g
LEFT JOIN week_ ON week_.period = CAST(g.period AS DATE)"""

DEMAND_GAP_FILL_SQL = _CTE + """
SELECT g.hour, z.zone_id, coalesce(d.demand, 0) AS demand
FROM (SELECT unnest(generate_series((SELECT min(hour) FROM zone_demand_), (SELECT max(hour) FROM zone_demand_),
                                    INTERVAL 1 HOUR)) AS hour) g
CROSS JOIN (SELECT DISTINCT PULocationID AS zone_id FROM zone_demand_) z
LEFT JOIN zone_demand_ d ON d.hour = g.hour AND d.PULocationID = z.zone_id"""

NODE_DEMAND_SQL = _CTE + """
SELECT z.zone_id, coalesce(t.demand, 0) AS demand,
       CASE WHEN max(coalesce(t.demand, 0)) OVER () > 0 THEN coalesce(t.demand, 0) / max(coalesce(t.demand, 0)) OVER () END AS ratio
FROM (SELECT CAST(zone_id AS INTEGER) AS zone_id FROM taxi_zones) z
LEFT JOIN (SELECT PULocationID AS zone_id, sum(demand) AS demand FROM zone_demand_ GROUP BY 1) t USING (zone_id)"""

ZSCORE_SQL = _CTE + """
SELECT feature, mean, CASE WHEN std IS NULL OR std = 0 OR mn = mx THEN 1.0 ELSE std END AS std FROM (
  UNPIVOT (SELECT
    avg(demand) AS demand_m, stddev_samp(demand) AS demand_s, min(demand) AS demand_mn, max(demand) AS demand_mx,
    avg(hour_of_day) AS hour_of_day_m, stddev_samp(hour_of_day) AS hour_of_day_s, min(hour_of_day) AS hour_of_day_mn, max(hour_of_day) AS hour_of_day_mx,
    avg(day_of_week) AS day_of_week_m, stddev_samp(day_of_week) AS day_of_week_s, min(day_of_week) AS day_of_week_mn, max(day_of_week) AS day_of_week_mx,
    avg(is_weekend) AS is_weekend_m, stddev_samp(is_weekend) AS is_weekend_s, min(is_weekend) AS is_weekend_mn, max(is_weekend) AS is_weekend_mx,
    avg(is_rush_hour) AS is_rush_hour_m, stddev_samp(is_rush_hour) AS is_rush_hour_s, min(is_rush_hour) AS is_rush_hour_mn, max(is_rush_hour) AS is_rush_hour_mx,
    avg(hour_sin) AS hour_sin_m, stddev_samp(hour_sin) AS hour_sin_s, min(hour_sin) AS hour_sin_mn, max(hour_sin) AS hour_sin_mx,
    avg(hour_cos) AS hour_cos_m, stddev_samp(hour_cos) AS hour_cos_s, min(hour_cos) AS hour_cos_mn, max(hour_cos) AS hour_cos_mx,
    avg(dow_sin) AS dow_sin_m, stddev_samp(dow_sin) AS dow_sin_s, min(dow_sin) AS dow_sin_mn, max(dow_sin) AS dow_sin_mx,
    avg(dow_cos) AS dow_cos_m, stddev_samp(dow_cos) AS dow_cos_s, min(dow_cos) AS dow_cos_mn, max(dow_cos) AS dow_cos_mx,
    avg(month_sin) AS month_sin_m, stddev_samp(month_sin) AS month_sin_s, min(month_sin) AS month_sin_mn, max(month_sin) AS month_sin_mx,
    avg(month_cos) AS month_cos_m, stddev_samp(month_cos) AS month_cos_s, min(month_cos) AS month_cos_mn, max(month_cos) AS month_cos_mx
    FROM city_)
  ON (demand_m, demand_s, demand_mn, demand_mx) AS demand,
     (hour_of_day_m, hour_of_day_s, hour_of_day_mn, hour_of_day_mx) AS hour_of_day,
     (day_of_week_m, day_of_week_s, day_of_week_mn, day_of_week_mx) AS day_of_week,
     (is_weekend_m, is_weekend_s, is_weekend_mn, is_weekend_mx) AS is_weekend,
     (is_rush_hour_m, is_rush_hour_s, is_rush_hour_mn, is_rush_hour_mx) AS is_rush_hour,
     (hour_sin_m, hour_sin_s, hour_sin_mn, hour_sin_mx) AS hour_sin,
     (hour_cos_m, hour_cos_s, hour_cos_mn, hour_cos_mx) AS hour_cos,
     (dow_sin_m, dow_sin_s, dow_sin_mn, dow_sin_mx) AS dow_sin,
     (dow_cos_m, dow_cos_s, dow_cos_mn, dow_cos_mx) AS dow_cos,
     (month_sin_m, month_sin_s, month_sin_mn, month_sin_mx) AS month_sin,
     (month_cos_m, month_cos_s, month_cos_mn, month_cos_mx) AS month_cos
  INTO NAME feature VALUE mean, std, mn, mx)"""

INVERSE_ZSCORE_SQL = _CTE + """
, s_ AS (SELECT avg(demand) AS m, CASE WHEN stddev_samp(demand) IS NULL OR stddev_samp(demand) = 0
                                        OR min(demand) = max(demand) THEN 1.0 ELSE stddev_samp(demand) END AS s FROM city_)
SELECT timestamp, demand, (demand - m) / s AS demand_z, ((demand - m) / s) * s + m AS demand_back FROM city_, s_"""

_LAGS = list(range(1, 25)) + [48, 72, 168]

LAG_FEATURES_SQL = _CTE + "SELECT timestamp, demand, " + ", ".join(
    f"lag(demand, {k}) OVER (ORDER BY timestamp) AS lag_{k}h" for k in _LAGS) + " FROM city_"

ROLLING_FEATURES_SQL = _CTE + """
SELECT timestamp, demand,
  avg(demand) OVER (ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3h,
  avg(demand) OVER (ORDER BY timestamp ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS mean_6h,
  avg(demand) OVER (ORDER BY timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24h,
  coalesce(stddev_samp(demand) OVER (ORDER BY timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS std_24h
FROM city_"""

HORIZON_TARGETS_SQL = _CTE + "SELECT timestamp, " + ", ".join(
    f"lead(demand, {h}) OVER (ORDER BY timestamp) AS target_{h}h" for h in range(1, 7)) + \
    ", lead(timestamp, 6) OVER (ORDER BY timestamp) AS target_ts_6 FROM city_"

TEMPORAL_SPLIT_SQL = _CTE + """
SELECT timestamp, demand, row_index,
       CASE WHEN row_index < floor(0.7e0 * n) THEN 'train'
            WHEN row_index < floor(0.7e0 * n) + floor(0.15e0 * n) THEN 'val' ELSE 'test' END AS split
FROM (SELECT timestamp, demand, row_number() OVER (ORDER BY timestamp) - 1 AS row_index, count(*) OVER () AS n FROM city_)"""

FORECAST_INTERVALS_SQL = _CTE + """
, s_ AS (SELECT timestamp, [""" + ", ".join(f"lag(demand, {24 * k}) OVER (ORDER BY timestamp)" for k in range(1, 8)) + """] AS v
         FROM city_)
SELECT timestamp, m AS mean, sd AS std, m - 1.96 * sd AS lower, m + 1.96 * sd AS upper FROM (
  SELECT timestamp, list_avg(v) AS m, sqrt(list_aggregate(v, 'var_pop')) AS sd FROM s_
  WHERE list_count(v) = 7)"""

ZONE_FLOW_BALANCE_SQL = _CTE + """
, f_ AS (SELECT date_trunc('hour', pickup_datetime) AS hour, PULocationID AS zone_id, 1 AS o, 0 AS i FROM clean_
         UNION ALL
         SELECT date_trunc('hour', pickup_datetime + to_seconds(trip_duration)), DOLocationID, 0, 1 FROM clean_),
g_ AS (SELECT hour, zone_id, sum(o) AS departures, sum(i) AS arrivals, sum(i) - sum(o) AS net FROM f_ GROUP BY 1, 2)
SELECT *, sum(net) OVER (PARTITION BY zone_id ORDER BY hour) AS balance FROM g_"""

DEMAND_BOX_BY_HOUR_SQL = _CTE + """
, q_ AS (SELECT hour_of_day, count(*) AS n, quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.5) AS median,
                quantile_cont(demand, 0.75) AS q3 FROM city_ GROUP BY 1)
SELECT hour_of_day, n, q1, median, q3, q3 - q1 AS iqr,
       min(demand) FILTER (WHERE demand >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(demand) FILTER (WHERE demand <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM q_ JOIN city_ USING (hour_of_day) GROUP BY ALL"""
