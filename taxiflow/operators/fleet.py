"""Moving empty taxis from zones where they pile up to zones that run short."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVES = "hour timestamp_ntz, from_zone int, to_zone int, vehicles bigint, cost bigint"


def cheapest_transport(cost: np.ndarray, spare: np.ndarray, lacking: np.ndarray) -> np.ndarray:
    """Vehicles to send from each spare row to each short column: as many as possible, and
    among such plans one of least total cost. An infinite cost means that none can go.

    Each step sends vehicles along the cheapest way that is left, which may take back
    earlier moves. Costs must be whole numbers, so that equal ways compare as equal."""
    moved = np.zeros(cost.shape, np.int64)
    spare, lacking = spare.copy(), lacking.copy()
    while True:
        back = np.where(moved > 0, -cost, np.inf)
        out, into = np.where(spare > 0, 0.0, np.inf), np.full(lacking.size, np.inf)
        taken_from, giver = np.full(spare.size, -1), np.full(lacking.size, -1)
        while True:
            ways = out[:, None] + cost
            better = ways.min(axis=0) < into
            if not better.any():
                break
            giver[better], into[better] = ways.argmin(axis=0)[better], ways.min(axis=0)[better]
            ways = into[None, :] + back
            better = ways.min(axis=1) < out
            taken_from[better], out[better] = ways.argmin(axis=1)[better], ways.min(axis=1)[better]
        open_ends = np.where(lacking > 0, into, np.inf)
        end = int(open_ends.argmin())
        if open_ends[end] == np.inf:
            return moved
        start, sent, undone = giver[end], [(giver[end], end)], []
        while taken_from[start] >= 0:
            undone.append((start, taken_from[start]))
            start = giver[taken_from[start]]
            sent.append((start, undone[-1][1]))
        vehicles = min([spare[start], lacking[end], *(moved[pair] for pair in undone)])
        for pair in sent:
            moved[pair] += vehicles
        for pair in undone:
            moved[pair] -= vehicles
        spare[start] -= vehicles
        lacking[end] -= vehicles


def _hour_plan(pairs: pd.DataFrame) -> pd.DataFrame:
    """The moves of one hour from its rows (hour, from_zone, spare, to_zone, lacking, cost)."""
    givers, row = np.unique(pairs["from_zone"], return_inverse=True)
    takers, column = np.unique(pairs["to_zone"], return_inverse=True)
    cost = np.full((givers.size, takers.size), np.inf)
    spare, lacking = np.zeros(givers.size, np.int64), np.zeros(takers.size, np.int64)
    cost[row, column], spare[row], lacking[column] = pairs["cost"], pairs["spare"], pairs["lacking"]
    moved = cheapest_transport(cost, spare, lacking)
    i, j = np.nonzero(moved)
    return pd.DataFrame({"hour": pairs["hour"].iloc[0], "from_zone": givers[i], "to_zone": takers[j],
                         "vehicles": moved[i, j], "cost": cost[i, j].astype(np.int64)})


def repositioning_moves(balance: DataFrame, drives: DataFrame) -> DataFrame:
    """Moves of spare taxis for every hour of ``balance(hour, zone_id, net)``.

    ``drives(from_zone, to_zone, cost)`` holds the cost of driving between zones, in whole
    numbers; zones without a row cannot be reached. Hours are planned apart from each other.
    A task holds one hour at a time, at most a row per pair of zones."""
    spare = balance.where("net > 0").select("hour", F.col("zone_id").alias("from_zone"), F.col("net").alias("spare"))
    short = balance.where("net < 0").select("hour", F.col("zone_id").alias("to_zone"), (-F.col("net")).alias("lacking"))
    pairs = spare.join(short, "hour").join(drives, ["from_zone", "to_zone"])
    return (pairs.select("hour", "from_zone", "spare", "to_zone", "lacking", "cost")
            .groupBy("hour").applyInPandas(_hour_plan, MOVES))


def repositioning_summary(balance: DataFrame, moves: DataFrame) -> DataFrame:
    """A row per hour: spare and lacking taxis, how many move, their driving minutes and the moves.

    The cost of ``moves`` is in hundredths of a minute."""
    hours = balance.groupBy("hour").agg(F.sum(F.greatest("net", F.lit(0))).alias("spare"),
                                        F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("short"))
    move = F.struct("from_zone", "to_zone", "vehicles", (F.col("cost") / 100).alias("duration_min"))
    plans = moves.groupBy("hour").agg(F.sum("vehicles").alias("moved"), F.sum(F.col("vehicles") * F.col("cost")).alias("cost"),
                                      F.sort_array(F.collect_list(move)).alias("moves"))
    none = F.array().cast("array<struct<from_zone:int,to_zone:int,vehicles:bigint,duration_min:double>>")
    return hours.join(plans, "hour", "left").select(
        "hour", "spare", "short", F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"),
        (F.coalesce("cost", F.lit(0)) / 100).alias("total_duration_min"), F.coalesce("moves", none).alias("moves"))
