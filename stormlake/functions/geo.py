"""Coordinates and distances on a spherical Earth. Angles are in degrees, distances in kilometres."""

import math

from stormlake.functions.text import matches

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KM_PER_NAUTICAL_MILE = 1.852

# Up to three digits, one decimal place and a hemisphere letter; at most 90.0 and 180.0 respectively.
_LATITUDE_PATTERN = r"^(0?[0-8]?[0-9]\.[0-9]|0?90\.0)[NS]\z"
_LONGITUDE_PATTERN = r"^((0?[0-9]?|1[0-7])[0-9]\.[0-9]|180\.0)[EW]\z"


def parse_latitude(text: str) -> str:
    """Parse a latitude such as ``28.0N`` to signed degrees; null if malformed or out of range."""
    return _parse_signed_degrees(text, _LATITUDE_PATTERN, "S")


def parse_longitude(text: str) -> str:
    """Parse a longitude such as ``94.8W`` to signed degrees, mapping ``180.0E`` to -180; null if invalid."""
    return f"if({text} = '180.0E', -180D, {_parse_signed_degrees(text, _LONGITUDE_PATTERN, 'W')})"


def wrap_longitude(degrees: str) -> str:
    """Normalize a longitude or longitude difference to [-180, 180), rounded to six decimal places.

    Using whole microdegrees avoids floating-point error at the 180-degree boundary.
    """
    return f"((pmod(rint(({degrees}) * 1e6) + 180e6, 360e6) - 180e6) / 1e6)"


def floor_to_grid(degrees: str, cell_size: int) -> str:
    """Round degrees down to a multiple of ``cell_size``."""
    return f"int(floor({degrees} / {cell_size}) * {cell_size})"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle distance between two points; exactly 0 if they are identical."""
    haversine = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) "
        f"* cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    # For antipodal points, rounding can push the haversine just above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def initial_bearing_degrees(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the initial bearing from one point to another, clockwise from north, in [0, 360).

    The result is null where the bearing is undefined: at a pole, or between identical or antipodal points.
    """
    delta_lon = wrap_longitude(f"{lon2} - {lon1}")
    east = (
        f"if({delta_lon} = -180, 0D, sin(radians({delta_lon})) * cos(radians({lat2})))"
    )
    north = (
        f"cos(radians({lat1})) * sin(radians({lat2})) "
        f"- sin(radians({lat1})) * cos(radians({lat2})) * cos(radians({delta_lon}))"
    )
    is_undefined = (
        f"abs({lat1}) = 90 OR abs({lat2}) = 90 "
        f"OR ({delta_lon} = 0 AND {lat1} = {lat2}) OR ({delta_lon} = -180 AND {lat1} = -{lat2})"
    )
    return f"if({is_undefined}, NULL, (degrees(atan2({east}, {north})) + 360) % 360)"


def unit_vector(lat: str, lon: str) -> tuple[str, str, str]:
    """Return the Cartesian x, y and z coordinates of a point on the unit sphere."""
    return (
        f"(cos(radians({lat})) * cos(radians({lon})))",
        f"(cos(radians({lat})) * sin(radians({lon})))",
        f"sin(radians({lat}))",
    )


def _parse_signed_degrees(text: str, pattern: str, negative_suffix: str) -> str:
    tenths = f"try_cast(replace(substr({text}, 1, length({text}) - 1), '.') AS INT)"
    signed_degrees = (
        f"if(endswith({text}, '{negative_suffix}'), -1, 1) * {tenths} / 10D"
    )
    return f"if({matches(text, pattern)}, {signed_degrees}, NULL)"
