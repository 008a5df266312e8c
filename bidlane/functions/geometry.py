"""Postal zones and map coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    atanh,
    lit,
    lpad,
    radians,
    right,
    rint,
    sin,
    trim,
    when,
)

# The WGS 84 ellipsoid: equatorial radius in metres, and eccentricity.
EARTH_RADIUS = 6378137.0
EARTH_ECCENTRICITY = 0.0818191908426


def mercator_x(longitude: Column) -> Column:
    """Project a longitude in degrees to a World Mercator (EPSG:3395) easting in metres."""
    return EARTH_RADIUS * radians(longitude)


def mercator_y(latitude: Column) -> Column:
    """Project degrees latitude to a World Mercator (EPSG:3395) northing in metres (Snyder, Map Projections, 1987)."""
    sin_lat = sin(radians(latitude))
    return EARTH_RADIUS * (
        atanh(sin_lat) - EARTH_ECCENTRICITY * atanh(EARTH_ECCENTRICITY * sin_lat)
    )


def zone_code(prefix: Column) -> Column:
    """Normalize a postal prefix to a three-digit zone code, trimming spaces and restoring leading zeros."""
    digits = trim(prefix)
    return when(digits.rlike(r"\A\d{1,3}\z"), lpad(digits, 3, "0"))


def zone_prefix_variants(zone: Column) -> Column:
    """Return all trimmed prefixes that `zone_code` maps to this zone, with and without leading zeros."""
    suffixes = array_distinct(
        array(*(right(zone, lit(length)) for length in (1, 2, 3)))
    )
    return F.filter(suffixes, lambda suffix: zone_code(suffix) == zone)


def is_us_prefix(prefix: Column) -> Column:
    """Check for an all-digit US postal prefix. Canadian prefixes contain letters."""
    return prefix.rlike(r"\A\d+\z")


def round_coordinate(metres: Column) -> Column:
    """Round to one decimal place, half to even."""
    return rint(metres * 10) / 10


def lane_code(
    origin_cluster: Column, destination_cluster: Column, num_clusters: int
) -> Column:
    """Encode an origin-destination cluster pair as one integer. With up to ten clusters, each digit is a cluster id."""
    return origin_cluster * max(10, num_clusters) + destination_cluster
