"""Column expressions shared by the operators."""

from taxiflow.functions.geo import bearing_deg, haversine_km, round_half_away
from taxiflow.functions.calendar import calendar_columns, cyclical_columns, day_period
from taxiflow.functions.measures import fare_amount, KM_TO_MILES, MILES_TO_KM

__all__ = [
    "bearing_deg", "haversine_km", "round_half_away", "calendar_columns",
    "cyclical_columns", "day_period", "fare_amount", "KM_TO_MILES", "MILES_TO_KM",
]
