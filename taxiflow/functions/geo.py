"""Great-circle geometry as Spark column expressions (JVM side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km with radius 6371 km.

    ``sqrt(a)`` is clamped to [0, 1] so rounding never pushes ``asin`` out of its
    domain. Any null coordinate gives null.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.sin(dphi / 2) * F.sin(dphi / 2) + F.cos(phi1) * F.cos(phi2) * F.sin(dlmb / 2) * F.sin(dlmb / 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).when(root < 0.0, F.lit(0.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(clamped)


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass bearing in degrees, in [0, 360)."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dlmb = F.radians(lon2 - lon1)
    y = F.sin(dlmb) * F.cos(phi2)
    x = F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(dlmb)
    deg = F.pmod(F.degrees(F.atan2(y, x)) + F.lit(360.0), F.lit(360.0))
    # pmod can return 360.0 itself when the sum rounds up; fold it to 0.
    return F.when(deg >= 360.0, F.lit(0.0)).otherwise(deg)


def round_half_away(c, places: int) -> Column:
    """Round half away from zero on the decimal reading of a double.

    A tiny nudge makes values such as 2.675 (stored as 2.67499...) round up, as
    they read; the same formula is used in the SQL oracles.
    """
    c = _col(c)
    scale = float(10 ** places)
    mag = F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)
    return F.when(c < 0, -mag).otherwise(mag)
