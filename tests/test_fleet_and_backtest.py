"""Taxi repositioning and the backtest of route times, against brute-force versions."""

import itertools

import numpy as np

from taxiflow.operators import graph
from taxiflow.operators.fleet import cheapest_transport, repositioning_moves, repositioning_summary
from taxiflow.plans import demand, inputs, jobs


def _best_plan(cost, spare, lacking):
    """(moved, total cost) of the best plan, by trying every one."""
    best = (0, 0)
    for flat in itertools.product(*[range(min(a, b) + 1) for a in spare for b in lacking]):
        plan = np.array(flat).reshape(cost.shape)
        if (plan.sum(axis=1) <= spare).all() and (plan.sum(axis=0) <= lacking).all() and not (plan[np.isinf(cost)]).any():
            best = max(best, (int(plan.sum()), -int((plan * np.where(np.isinf(cost), 0, cost)).sum())))
    return best[0], -best[1]


def test_cheapest_transport_matches_every_plan_tried():
    draw = np.random.default_rng(4)
    for _ in range(60):
        shape = draw.integers(1, 4), draw.integers(1, 3)
        cost = np.where(draw.random(shape) < 0.25, np.inf, draw.integers(0, 5, shape).astype(float))
        spare, lacking = draw.integers(1, 4, shape[0]), draw.integers(1, 4, shape[1])
        plan = cheapest_transport(cost, spare, lacking)
        assert (plan >= 0).all() and (plan.sum(axis=1) <= spare).all() and (plan.sum(axis=0) <= lacking).all()
        assert (plan.sum(), plan[plan > 0] @ cost[plan > 0]) == _best_plan(cost, spare, lacking)


def test_repositioning_by_hand(spark):
    balance = spark.sql("""SELECT CAST(h AS TIMESTAMP_NTZ) AS hour, z AS zone_id, CAST(n AS BIGINT) AS net FROM VALUES
        ('2016-01-01 08:00', 1, 2), ('2016-01-01 08:00', 2, -1), ('2016-01-01 08:00', 3, -2),
        ('2016-01-01 09:00', 3, 4), ('2016-01-01 09:00', 1, -1), ('2016-01-01 10:00', 1, 0) AS t(h, z, n)""")
    drives = spark.createDataFrame([(1, 2, 500), (1, 3, 700)], "from_zone int, to_zone int, cost bigint")
    rows = repositioning_summary(balance, repositioning_moves(balance, drives)).orderBy("hour").collect()
    assert [(r.spare, r.short, r.moved, r.total_duration_min) for r in rows] == [(2, 3, 2, 12.0), (4, 1, 0, 0.0), (0, 0, 0, 0.0)]
    assert [tuple(m) for m in rows[0].moves] == [(1, 2, 1, 5.0), (1, 3, 1, 7.0)] and rows[1].moves == []


def test_taxi_repositioning_job(spark, sf_small):
    rows = jobs.taxi_repositioning_job(spark, sf_small).collect()
    net = {(r.hour, r.zone_id): r.net for r in demand.zone_flow_balance(spark, sf_small).collect()}
    assert {r.hour for r in rows} == {hour for hour, _ in net} and any(r.moved for r in rows)
    for r in rows:
        assert r.moved == sum(m.vehicles for m in r.moves) <= min(r.spare, r.short)
        for m in r.moves:
            sent = sum(o.vehicles for o in r.moves if o.from_zone == m.from_zone)
            got = sum(o.vehicles for o in r.moves if o.to_zone == m.to_zone)
            assert sent <= net[r.hour, m.from_zone] and got <= -net[r.hour, m.to_zone]


def test_route_time_backtest_matches_all_pairs_search(spark, sf_small):
    got = {r.hour_of_day: r for r in jobs.route_time_backtest_job(spark, sf_small).collect()}
    clean = inputs.clean_processed(spark, sf_small)
    trips = clean.select("pickup_datetime", "PULocationID", "DOLocationID", "trip_duration_min").toPandas()
    cut = trips["pickup_datetime"].sort_values().iloc[int(np.floor(0.8 * len(trips)))]
    edges = graph.trip_edges(clean.where(clean.pickup_datetime < cut), inputs.zones(spark, sf_small)).collect()
    n = int(trips[["PULocationID", "DOLocationID"]].max().max()) + 1
    least = np.full((n, n), np.inf)
    for e in edges:
        least[e.src, e.dst] = e.duration
    for k in range(n):
        least = np.minimum(least, least[:, [k]] + least[[k], :])
    late = trips[(trips["pickup_datetime"] >= cut) & (trips["PULocationID"] != trips["DOLocationID"])]
    error = least[late["PULocationID"], late["DOLocationID"]] - late["trip_duration_min"]
    hours = late["pickup_datetime"].dt.hour
    assert set(got) == {None, *hours}
    for hour, row in got.items():
        own = error if hour is None else error[hours == hour]
        found = own[np.isfinite(own)]
        assert (row.trips, row.routed) == (len(own), len(found))
        if len(found):
            np.testing.assert_allclose([row.mae_min, row.bias_min], [found.abs().mean(), found.mean()], atol=1e-9)
