"""Batch jobs that read the tables, do their work and store their outputs in a
fresh folder under the shared folder. Each returns its main table read back
from storage, so what is returned is what was written."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxiflow.functions.calendar import calendar_columns, day_period
from taxiflow.operators import cleaning, demand as demand_ops, fleet, graph, routing, series as S
from taxiflow.operators import evaluation as ev
from taxiflow.plans import inputs
from taxiflow.plans.models import export_predictions
from taxiflow.plans.network import network
from taxiflow.session import cut_lineage, new_output_dir, shared_dir
from taxiflow.sources import results
from taxiflow.sources.schema_check import require_kind
from taxiflow.sources.schemas import TRIP_SCHEMA
from taxiflow.sources.sinks import write_csv
from taxiflow.sources.tables import read_trips, table_path

PROCESSED_COLUMNS = ["trip_duration_min", "trip_distance", "PULocationID", "DOLocationID", "fare_amount",
                     "hour_of_day", "day_of_week", "month", "is_weekend", "is_rush_hour", "day_period"]


def process_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with measures, zones and calendar features of the pickup."""
    kept = cleaning.clean_processed(raw, zones)
    cal = calendar_columns("pickup_datetime")
    cal["day_period"] = day_period("pickup_datetime")
    raw_cols = [c for c in TRIP_SCHEMA.fieldNames() if c in raw.columns]
    return kept.withColumns(cal).select(*raw_cols, *PROCESSED_COLUMNS)


def store_processed(df: DataFrame, path: str) -> DataFrame:
    """Write processed trips by pickup date and return them read back from storage.

    Rows are rebalanced by date first: small dates share a task and large ones are
    split, so the number of files follows the data, not tasks times dates."""
    (df.withColumn("pickup_date", F.to_date("pickup_datetime")).hint("rebalance", "pickup_date")
     .write.mode("overwrite").partitionBy("pickup_date").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("pickup_date")


def trip_preparation_job(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read raw trips with an explicit schema, check their kind, clean and enrich
    them, store them by pickup date and store the cleaning report."""
    raw = require_kind(read_trips(spark, table_path(folder, "trip_records"), fmt=fmt), "coordinate")
    zones = inputs.zones(spark, folder)
    out = new_output_dir(spark, "trip_preparation")
    processed = store_processed(process_trips(raw, zones), os.path.join(out, "processed_trips"))
    before = raw.count()
    after = processed.count()
    spark.createDataFrame([(before, after, before - after)], "rows_before bigint, rows_after bigint, rows_removed bigint") \
        .write.mode("overwrite").parquet(os.path.join(out, "cleaning_report"))
    return processed.select(*[c for c in TRIP_SCHEMA.fieldNames()], *PROCESSED_COLUMNS)


def processed_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export processed trips, hourly zone demand and the city series as headered
    CSV for tools that do not read Parquet, and return the processed trips read
    back from their CSV files with the trip reader.

    Processed trips are computed once and stored as Parquet first, so the three
    exports do not each repeat the cleaning and zone assignment."""
    raw = require_kind(inputs.trips(spark, folder), "coordinate")
    out = new_output_dir(spark, "processed_csv")
    processed = store_processed(process_trips(raw, inputs.zones(spark, folder)), os.path.join(out, "processed_parquet"))
    write_csv(processed, os.path.join(out, "processed_trips"))
    zone = demand_ops.zone_demand(processed)
    write_csv(zone, os.path.join(out, "zone_demand"))
    write_csv(demand_ops.city_demand(zone), os.path.join(out, "city_demand"))
    schema = processed.select(*TRIP_SCHEMA.fieldNames(), *PROCESSED_COLUMNS).schema
    return read_trips(spark, os.path.join(out, "processed_trips"), fmt="csv", schema=schema)


def demand_preparation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Processed trips -> zone demand -> city series with features, scaled demand
    and a temporal split; every table is stored, plus the scaler statistics."""
    raw = require_kind(inputs.trips(spark, folder), "coordinate")
    out = new_output_dir(spark, "demand_preparation")
    p = lambda name: os.path.join(out, name)
    processed = store_processed(process_trips(raw, inputs.zones(spark, folder)), p("processed_trips"))
    demand_ops.zone_demand(processed).write.mode("overwrite").parquet(p("zone_demand"))
    zone = spark.read.parquet(p("zone_demand"))
    demand_ops.city_demand(zone).write.mode("overwrite").parquet(p("city_demand"))
    city = spark.read.parquet(p("city_demand"))
    scaler = S.fit_zscore(city, S.SCALED_COLUMNS)
    scaler.write.mode("overwrite").parquet(p("scaler"))
    scaler = spark.read.parquet(p("scaler"))
    scaled = S.apply_zscore(city, scaler, ["demand"], suffix="_z")
    labelled = S.temporal_split(scaled).drop("row_index")
    labelled.write.mode("overwrite").parquet(p("city_series"))
    series = spark.read.parquet(p("city_series"))
    for part in ("train", "val", "test"):
        series.where(F.col("split") == part).write.mode("overwrite").parquet(p(f"split_{part}"))
    return series


def zone_keyed_preparation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips that already carry zone ids and count hourly demand per zone;
    store zone and city demand."""
    trips = require_kind(inputs.table(spark, folder, "zone_trips"), "zone")
    kept = cleaning.clean(cleaning.normalize_trips(trips))
    out = new_output_dir(spark, "zone_keyed_preparation")
    demand_ops.zone_demand(kept).write.mode("overwrite").parquet(os.path.join(out, "zone_demand"))
    zone = spark.read.parquet(os.path.join(out, "zone_demand"))
    demand_ops.city_demand(zone).write.mode("overwrite").parquet(os.path.join(out, "city_demand"))
    return zone


def zone_graph_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip network, store statistics before restriction, and store the
    vertex and edge tables of its largest weak component."""
    zones = inputs.zones(spark, folder)
    out = new_output_dir(spark, "zone_graph")
    graph.trip_edges(inputs.clean_processed(spark, folder), zones, keep_extremes=False).write.mode(
        "overwrite").parquet(os.path.join(out, "all_edges"))
    edges = spark.read.parquet(os.path.join(out, "all_edges"))
    verts = graph.vertices(zones)
    comps = graph.connected_components(verts, edges).cache()
    graph.graph_stats(verts, edges, comps).write.mode("overwrite").parquet(os.path.join(out, "graph_stats"))
    keep = graph.largest_component(comps)
    verts.join(keep, "zone_id", "left_semi").write.mode("overwrite").parquet(os.path.join(out, "vertices"))
    graph.restrict_edges(edges, keep).write.mode("overwrite").parquet(os.path.join(out, "edges"))
    return spark.read.parquet(os.path.join(out, "edges")).select(*graph.EDGE_COLUMNS)


def batch_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route every request by its weight over the trip network and store the routes."""
    verts, edges = network(spark, folder)
    routes = routing.shortest_paths(inputs.table(spark, folder, "route_requests"), edges, verts)
    routes = routing.with_path_names(routes, inputs.zones(spark, folder))
    out = os.path.join(new_output_dir(spark, "batch_routing"), "routes")
    routes.select("request_id", "path", "path_names", "total_distance_km", "total_duration_min", "hops",
                  "success", "message").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fleet_tour_planning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a short open route for every tour and store the planned tours."""
    return _planned_tours(spark, folder, "distance").drop("total_duration_min")


def fastest_tour_planning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan an open route of short driving time for every tour and store the planned tours."""
    return _planned_tours(spark, folder, "duration").select(
        "tour_id", "stop_order", "path", "total_duration_min", "total_distance_km", "success")


def _planned_tours(spark: SparkSession, folder: str, weight: str) -> DataFrame:
    verts, edges = network(spark, folder)
    tours = routing.plan_tours(inputs.table(spark, folder, "tour_stops"), edges, verts, weight)
    out = os.path.join(new_output_dir(spark, "tour_planning"), "tours")
    tours.write.parquet(out)
    return spark.read.parquet(out)


def departure_time_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route every request by the edge durations usual at its hour of departure; store
    those durations and the routes."""
    verts, edges = network(spark, folder)
    out = new_output_dir(spark, "departure_time_routing")
    routing.hourly_durations(inputs.clean_processed(spark, folder), edges).write.parquet(os.path.join(out, "hourly_edges"))
    hourly = spark.read.parquet(os.path.join(out, "hourly_edges"))
    routes = routing.fastest_at_departure(inputs.table(spark, folder, "route_requests"), hourly, verts)
    routes.write.parquet(os.path.join(out, "routes"))
    return spark.read.parquet(os.path.join(out, "routes"))


def _fastest_drives(edges: DataFrame, verts: DataFrame) -> DataFrame:
    """Least total duration between all zones that ``edges`` connect, in hundredths of a minute."""
    labels = routing.source_labels(verts.select(F.col("zone_id").alias("source")), edges, verts, "duration")
    return labels.select("source", F.col("vertex").alias("target"), F.col("lab.dur").alias("hundredths"))


def route_time_backtest_job(spark: SparkSession, folder: str, history: float = 0.8) -> DataFrame:
    """Build the zone network from the first ``history`` of the clean trips and test how well
    its fastest routes predict the durations of the later trips between different zones.

    Trips at the very time of the cut are all tested, none is learned from. The estimate and
    the error of every tested trip are stored."""
    out = new_output_dir(spark, "route_time_backtest")
    zones = inputs.zones(spark, folder)
    inputs.clean_processed(spark, folder).select(
        "id", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "trip_duration_min").write.parquet(
        os.path.join(out, "clean_trips"))
    clean = spark.read.parquet(os.path.join(out, "clean_trips"))
    cut = (S.holdout_split(clean.select("id", "pickup_datetime"), history).where("split = 'validate'")
           .agg(F.min("pickup_datetime").alias("cut")))
    trips = clean.join(F.broadcast(cut))
    edges = cut_lineage(graph.trip_edges(trips.where("pickup_datetime < cut"), zones, keep_extremes=False))
    drives = _fastest_drives(edges, graph.vertices(zones)).withColumn("minutes", F.col("hundredths") / 100)
    tested = trips.where("pickup_datetime >= cut AND PULocationID <> DOLocationID").drop("cut")
    ev.route_time_errors(tested, drives).write.parquet(os.path.join(out, "estimates"))
    return ev.route_time_accuracy(spark.read.parquet(os.path.join(out, "estimates")))


def taxi_repositioning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan for every hour which spare taxis drive to the zones running short: as many as
    possible, with the least total driving time. The moves are stored as a table."""
    verts, edges = network(spark, folder)
    out = new_output_dir(spark, "taxi_repositioning")
    demand_ops.zone_flow_balance(inputs.clean_processed(spark, folder)).select("hour", "zone_id", "net").write.parquet(
        os.path.join(out, "balance"))
    balance = spark.read.parquet(os.path.join(out, "balance"))
    drives = _fastest_drives(edges, verts).select(F.col("source").alias("from_zone"), F.col("target").alias("to_zone"),
                                                  F.col("hundredths").alias("cost"))
    fleet.repositioning_moves(balance, drives).write.parquet(os.path.join(out, "moves"))
    return fleet.repositioning_summary(balance, spark.read.parquet(os.path.join(out, "moves")))


def route_experiment_job(spark: SparkSession, folder: str, n_pairs: int = 20, seed: int = 42) -> DataFrame:
    """Draw up to 3n origin-destination pairs, keep the first n that can be routed, route
    them by each method, compare and summarise the methods, and record the run.

    The methods are the shortest route, the fastest one and the one with the fewest
    hops. A route counts as optimal if no method found a shorter one."""
    t0 = time.time()
    verts, edges = network(spark, folder)
    pairs = routing.sample_od_pairs(verts, 3 * n_pairs, seed)
    methods = {"shortest": "distance", "fastest": "duration", "fewest_hops": "hop"}
    edges = edges.withColumn("hop", F.lit(1.0))
    asked = cut_lineage(pairs.select(F.col("draw").alias("request_id"), F.col("src").alias("source"), F.col("dst").alias("target")))
    routes = None
    for method, weight in methods.items():
        labels = routing.source_labels(asked, edges, verts, weight).withColumnRenamed("vertex", "target")
        found = asked.join(labels, ["source", "target"]).select(
            "request_id", F.lit(method).alias("method"), "lab.path", (F.col("lab.dist") / 100.0).alias("total_distance_km"),
            (F.col("lab.dur") / 100.0).alias("total_duration_min"), F.lit(True).alias("success"))
        routes = found if routes is None else routes.unionByName(found)
    # Whether a pair can be routed does not depend on the method.
    chosen = routes.select("request_id").distinct().orderBy("request_id").limit(n_pairs)
    shortest = F.min("total_distance_km").over(Window.partitionBy("request_id"))
    routes = routes.join(chosen, "request_id", "left_semi").withColumn("is_optimal", F.col("total_distance_km") == shortest)
    out = os.path.join(new_output_dir(spark, "route_experiment"), "comparison")
    ev.route_comparison(routes, inputs.zones(spark, folder)).write.parquet(out)
    summary = cut_lineage(ev.route_summary(spark.read.parquet(out)))
    results.save_run(spark, os.path.join(shared_dir(spark), "results"), "route_experiment", time.time() - t0,
                     {"num_pairs": n_pairs, "seed": seed}, summary)
    return summary


def prediction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export stored predictions in short and full CSV forms and read the full form back."""
    pred = inputs.table(spark, folder, "duration_predictions").select("id", "trip_duration")
    out = new_output_dir(spark, "prediction_export")
    full = export_predictions(spark, pred, out)
    short = spark.read.option("header", True).schema("id string, trip_duration bigint").csv(os.path.join(out, "short"))
    for name, read in (("short", short), ("full", full.select("id", "trip_duration"))):
        if not (read.exceptAll(pred).isEmpty() and pred.exceptAll(read).isEmpty()):
            raise RuntimeError(f"the {name} form read back differs from the predictions")
    return full
