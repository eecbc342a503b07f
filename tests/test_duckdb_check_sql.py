"""Each query with DuckDB check SQL must agree with DuckDB on the smallest tables."""

import os

import pytest

from compare import compare
from taxiflow.plans import demand, network, scoring, trips

CASES = {
    "clean_trips": (trips.clean_trips, trips.CLEAN_TRIPS_SQL),
    "cleaning_report": (trips.cleaning_report, trips.CLEANING_REPORT_SQL),
    "haversine_km": (trips.haversine_km, trips.HAVERSINE_KM_SQL),
    "bearing_deg": (trips.bearing_deg, trips.BEARING_DEG_SQL),
    "trip_measures": (trips.trip_measures, trips.TRIP_MEASURES_SQL),
    "calendar_features": (trips.calendar_features, trips.CALENDAR_FEATURES_SQL),
    "normalize_trips": (trips.normalize_trips, trips.NORMALIZE_TRIPS_SQL),
    "zone_lookup": (trips.zone_lookup, trips.ZONE_LOOKUP_SQL),
    "trip_features": (trips.trip_features, trips.TRIP_FEATURES_SQL),
    "trips_by_time": (trips.trips_by_time, trips.TRIPS_BY_TIME_SQL),
    "weekday_hour_pivot": (trips.weekday_hour_pivot, trips.WEEKDAY_HOUR_PIVOT_SQL),
    "top_zones": (trips.top_zones, trips.TOP_ZONES_SQL),
    "value_histogram": (trips.value_histogram, trips.VALUE_HISTOGRAM_SQL),
    "measure_histograms": (trips.measure_histograms, trips.MEASURE_HISTOGRAMS_SQL),
    "box_stats": (trips.box_stats, trips.BOX_STATS_SQL),
    "preview_trips": (trips.preview_trips, trips.PREVIEW_TRIPS_SQL),
    "prediction_breakdown": (trips.prediction_breakdown, trips.PREDICTION_BREAKDOWN_SQL),
    "zone_demand": (demand.zone_demand, demand.ZONE_DEMAND_SQL),
    "city_demand": (demand.city_demand, demand.CITY_DEMAND_SQL),
    "demand_summary": (demand.demand_summary, demand.DEMAND_SUMMARY_SQL),
    "demand_resample": (demand.demand_resample, demand.DEMAND_RESAMPLE_SQL),
    "demand_gap_fill": (demand.demand_gap_fill, demand.DEMAND_GAP_FILL_SQL),
    "zone_flow_balance": (demand.zone_flow_balance, demand.ZONE_FLOW_BALANCE_SQL),
    "demand_box_by_hour": (demand.demand_box_by_hour, demand.DEMAND_BOX_BY_HOUR_SQL),
    "trip_overview": (trips.trip_overview, trips.TRIP_OVERVIEW_SQL),
    "zone_totals": (trips.zone_totals, trips.ZONE_TOTALS_SQL),
    "zscore": (demand.zscore, demand.ZSCORE_SQL),
    "rolling_features": (demand.rolling_features, demand.ROLLING_FEATURES_SQL),
    "temporal_split": (demand.temporal_split, demand.TEMPORAL_SPLIT_SQL),
    "forecast_intervals": (demand.forecast_intervals, demand.FORECAST_INTERVALS_SQL),
    "horizon_metrics": (scoring.horizon_metrics, scoring.HORIZON_METRICS_SQL),
    "model_comparison": (scoring.model_comparison, scoring.MODEL_COMPARISON_SQL),
    "training_summary": (scoring.training_summary, scoring.TRAINING_SUMMARY_SQL),
    "latest_run_report": (scoring.latest_run_report, scoring.LATEST_RUN_REPORT_SQL),
    "duration_metrics": (scoring.duration_metrics, scoring.DURATION_METRICS_SQL),
    "trip_edges": (network.trip_edges, network.TRIP_EDGES_SQL),
    "node_info": (network.node_info, network.NODE_INFO_SQL),
    "proximity_edges": (network.proximity_edges, network.PROXIMITY_EDGES_SQL),
    "route_comparison": (network.route_comparison, network.ROUTE_COMPARISON_SQL),
    "route_summary": (network.route_summary, network.ROUTE_SUMMARY_SQL),
    "route_steps": (network.route_steps, network.ROUTE_STEPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_check_sql(spark, data_root, name):
    fn, sql = CASES[name]
    for sub in ("sf0.001", "odd"):
        folder = os.path.join(data_root, sub)
        if not os.path.isdir(folder):
            continue
        problems = compare(fn(spark, folder), folder, sql)
        assert not problems, (sub, problems)
