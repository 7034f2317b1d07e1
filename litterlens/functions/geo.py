"""Geographic column expressions: Web Mercator cells, haversine, DMS angles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
MAX_MERCATOR_LAT = 85.0511  # Web Mercator latitude limit, degrees


def mercator_xy(lat: Column, lng: Column, zoom: int) -> tuple[Column, Column]:
    """World pixel coordinates at ``zoom`` (tile size 256), latitude clamped."""
    world = 256.0 * (2 ** zoom)
    phi = F.radians(F.least(F.greatest(lat, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT)))
    x = F.lit(world) * (lng + F.lit(180.0)) / F.lit(360.0)
    y = F.lit(world) * (F.lit(0.5) - F.log(F.tan(F.lit(math.pi / 4) + phi / F.lit(2.0)))
                        / F.lit(2 * math.pi))
    return x, y


def mercator_cell(lat: Column, lng: Column, zoom: int, cell_px: float) -> tuple[Column, Column]:
    """Fixed world cell (cx, cy) of ``cell_px`` pixels at ``zoom``."""
    x, y = mercator_xy(lat, lng, zoom)
    return (F.floor(x / F.lit(float(cell_px))).cast("long"),
            F.floor(y / F.lit(float(cell_px))).cast("long"))


def dms_to_degrees(dms: Column, ref: Column, negative_ref: str) -> Column:
    """Degrees from an EXIF (degrees, minutes, seconds) array and hemisphere tag.

    NULL when the array or its tag is missing; negated only for exactly 'S' or
    'W'. The caller decides what a malformed array means."""
    value = dms[0] + dms[1] / F.lit(60.0) + dms[2] / F.lit(3600.0)
    signed = F.when(ref == F.lit(negative_ref), -value).otherwise(value)
    return F.when(dms.isNotNull() & ref.isNotNull(), signed)


def dms_malformed(dms: Column, ref: Column) -> Column:
    """True when a present array with its tag is not three non-NULL numbers."""
    bad_shape = (F.size(dms) != 3) | F.exists(dms, lambda v: v.isNull())
    return dms.isNotNull() & ref.isNotNull() & bad_shape
