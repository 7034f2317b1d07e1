"""Short collection rounds past all places with a dirty bin.

Stops are put in the order in which a Hilbert curve passes them, which keeps
neighbours together, and the order is cut into districts of bounded size. Within a
district, series of stops are reversed for as long as that shortens the way, so that it
goes from town to town only once; then it is cut into rounds of equal size. The first
part is a distributed sort; the second plans all districts in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.geo import EARTH_RADIUS_M
from litterlens.functions.ordering import with_global_rank

MAX_STOPS = 40
CURVE_BITS = 20  # cells of about 40 m
DISTRICT_STOPS = 1000
LEAST_GAIN_M = 0.5


def usable_position() -> Column:
    """Whether a crew can be sent there: on the globe, and not the 0, 0 of a failed fix."""
    lat, lng = F.col("latitude"), F.col("longitude")
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ~((lat == 0) & (lng == 0)), F.lit(False))


def dirty_places(bins: DataFrame, current: DataFrame) -> DataFrame:
    """``address`` and ``last_id`` of the full bins with the position of their last
    report, and whether it is ``usable``."""
    where = current.select(F.col("id").alias("last_id"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lng"), usable_position().alias("usable"))
    return bins.select("address", "last_id").join(where, "last_id")


def curve_place(lat: Column, lng: Column) -> Column:
    """How far along a Hilbert curve over the world map a position lies."""
    last = (1 << CURVE_BITS) - 1

    def cell(share: Column) -> Column:
        return F.least(F.floor(share * (last + 1)), F.lit(last)).cast("long")

    def step(at: Column, bit: Column) -> Column:
        east, north = at["x"].bitwiseAND(bit) > 0, at["y"].bitwiseAND(bit) > 0
        x, y = (F.when(east & ~north, last - at[c]).otherwise(at[c]) for c in "xy")
        quarter = F.when(east, F.when(north, 2).otherwise(3)).otherwise(F.when(north, 1).otherwise(0))
        return F.struct(F.when(north, x).otherwise(y).alias("x"), F.when(north, y).otherwise(x).alias("y"),
                        (at["place"] * 4 + quarter).alias("place"))

    start = F.struct(cell((lng + 180) / 360).alias("x"), cell((lat + 90) / 180).alias("y"),
                     F.lit(0).cast("long").alias("place"))
    bits = F.array(*[F.lit(1 << b).cast("long") for b in reversed(range(CURVE_BITS))])
    return F.aggregate(bits, start, step, lambda at: at["place"])


def distances_m(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Great-circle distance between all stops of one round."""
    phi, lam = np.radians(lat), np.radians(lng)
    h = (np.sin((phi[:, None] - phi) / 2) ** 2
         + np.cos(phi)[:, None] * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def shorten(way: np.ndarray) -> np.ndarray:
    """An order of the stops, given their distances, that no reversal of successive stops
    makes shorter by more than ``LEAST_GAIN_M``. The way starts and ends anywhere."""
    n = len(way)
    way = np.pad(way, (0, 1))  # a free stop before the first and after the last one
    path = np.concatenate([[n], np.arange(n), [n]])
    while n > 1:
        leg = way[path[:-1], path[1:]]
        gain = np.triu(leg[:-1, None] + leg[1:] - way[np.ix_(path[:-2], path[1:-1])]
                       - way[np.ix_(path[1:-1], path[2:])], 1)
        best, last = gain.max(axis=1), gain.argmax(axis=1)
        free = np.ones(n + 1, bool)  # legs that no reversal of this turn has touched
        for first in np.argsort(-best):
            if best[first] <= LEAST_GAIN_M:
                break
            stop = last[first] + 1
            if free[first:stop + 1].all():
                free[first:stop + 1] = False
                path[first + 1:stop + 1] = path[first + 1:stop + 1][::-1]
        if free.all():
            break
    return path[1:-1]


def _shortened(stops: pd.DataFrame) -> pd.DataFrame:
    return stops.iloc[shorten(distances_m(stops.lat.to_numpy(), stops.lng.to_numpy()))]


def _plan_district(stops: pd.DataFrame) -> pd.DataFrame:
    """One short way through the whole district, cut into its rounds, each shortened again
    because it may start and end anywhere."""
    stops = stops.sort_values("rank")
    numbers = stops["round"].to_numpy()
    rounds = [_shortened(r) for _, r in _shortened(stops).assign(round=numbers).groupby("round")]
    return pd.concat([r.assign(stop=np.arange(1, len(r) + 1, dtype=np.int32)) for r in rounds])[
        ["address", "last_id", "lat", "lng", "round", "stop"]]


def collection_rounds(places: DataFrame, max_stops: int = MAX_STOPS) -> DataFrame:
    """``places`` with a usable position, dealt to as few rounds of at most ``max_stops`` as
    possible: ``address``, ``last_id``, ``lat``, ``lng``, ``round`` and ``stop``, both from 1."""
    stops = places.where("usable").select("address", "last_id", "lat", "lng")
    ranked = with_global_rank(stops, [curve_place(F.col("lat"), F.col("lng")), F.col("address")],
                              as_type="long")
    total = ranked.count()
    rounds = math.ceil(total / max_stops)
    number = F.expr(f"(rank - 1) * {rounds}L div {max(total, 1)}L")
    district = F.floor((F.col("round") - 1) / max(DISTRICT_STOPS // max_stops, 1)).alias("district")
    return ranked.withColumn("round", (number + 1).cast("int")).groupBy(district).applyInPandas(
        _plan_district, "address string, last_id long, lat double, lng double, round int, stop int")
