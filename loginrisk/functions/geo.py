"""Great-circle distance and travel speed expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginrisk.settings import DEFAULT_SETTINGS, ScoringSettings

EARTH_RADIUS_KM = 6371


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` in degrees.

    The result is null if any coordinate is null.
    """
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    lat_haversine = _haversine(end["latitude"] - start["latitude"])
    lon_haversine = _haversine(end["longitude"] - start["longitude"])
    half_angle = F.asin(F.sqrt(lat_haversine + cos_lat_product * lon_haversine))
    # For antipodal points, floating-point error can push the sine above 1, where asin returns NaN.
    return F.nanvl(half_angle, F.pi() / 2) * (2 * EARTH_RADIUS_KM)


def speed_kmh(km: Column, hours: Column) -> Column:
    """Return the implied speed, or null if the elapsed time is zero."""
    return F.try_divide(km, hours)


def is_impossible_travel(
    km: Column, hours: Column, settings: ScoringSettings = DEFAULT_SETTINGS
) -> Column:
    """Return true if both distance and speed exceed their thresholds, otherwise false (never null)."""
    exceeds_max_speed = speed_kmh(km, hours) > settings.travel_kmh
    return F.coalesce((km > settings.travel_km) & exceeds_max_speed, F.lit(False))
