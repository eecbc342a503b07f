"""Trip measures: unit conversions and the metered tariff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit conversions used throughout: km to statute miles and back.
KM_TO_MILES = 0.621371
MILES_TO_KM = 1.60934

# Metered tariff: flag drop, per mile and per minute, in currency units.
FARE_BASE = 2.50
FARE_PER_MILE = 2.50
FARE_PER_MINUTE = 0.50


def fare_amount(miles, minutes) -> Column:
    """Unrounded tariff fare for a trip of ``miles`` and ``minutes``."""
    miles = F.col(miles) if isinstance(miles, str) else miles
    minutes = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.lit(FARE_BASE) + F.lit(FARE_PER_MILE) * miles + F.lit(FARE_PER_MINUTE) * minutes
