"""Calendar and cyclical features of a naive local timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours: morning 7-9 and evening 17-19, inclusive, on every day of the week.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def is_weekend(ts) -> Column:
    return (day_of_week(ts) >= 5).cast("int")


def is_rush_hour(ts) -> Column:
    return hour_of_day(ts).isin(*RUSH_HOURS).cast("int")


def day_period(ts) -> Column:
    """Right-closed bins of the hour: 0-6 -> 0, 7-12 -> 1, 13-18 -> 2, 19-23 -> 3."""
    h = hour_of_day(ts)
    return (F.when(h <= 6, 0).when(h <= 12, 1).when(h <= 18, 2).when(h.isNotNull(), 3)).cast("int")


def calendar_columns(ts, with_names: bool = False) -> dict[str, Column]:
    """hour_of_day, day_of_week, month, is_weekend, is_rush_hour (+ day_name, pickup_date)."""
    cols = {
        "hour_of_day": hour_of_day(ts),
        "day_of_week": day_of_week(ts),
        "month": F.month(_col(ts)).cast("int"),
        "is_weekend": is_weekend(ts),
        "is_rush_hour": is_rush_hour(ts),
    }
    if with_names:
        cols["day_name"] = F.date_format(_col(ts), "EEEE")
        cols["pickup_date"] = F.to_date(_col(ts))
    return cols


def cyclical_columns(ts) -> dict[str, Column]:
    """Sine and cosine of hour/24, weekday/7 (Monday 0) and month/12."""
    h = F.hour(_col(ts)).cast("double")
    d = F.weekday(_col(ts)).cast("double")
    m = F.month(_col(ts)).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(F.lit(two_pi) * h / 24.0),
        "hour_cos": F.cos(F.lit(two_pi) * h / 24.0),
        "dow_sin": F.sin(F.lit(two_pi) * d / 7.0),
        "dow_cos": F.cos(F.lit(two_pi) * d / 7.0),
        "month_sin": F.sin(F.lit(two_pi) * m / 12.0),
        "month_cos": F.cos(F.lit(two_pi) * m / 12.0),
    }


def floor_hour(ts) -> Column:
    """Floor a timestamp_ntz to its hour, keeping the naive type (null stays null).

    Built from the wall-clock fields, so no session time zone is involved.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
