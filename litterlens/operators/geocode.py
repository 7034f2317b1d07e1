"""Reverse geocoding against a gazetteer table, cell by cell of a grid.

Each report looks for the nearest gazetteer place within ``radius_m``. A report lies in
one cell, at least ``radius_m`` wide; a place is copied to its own cell and the eight around
it, so that every place within the radius meets the report there. Latitude bands get wider
longitude cells towards the poles so that this rule still holds; cells wrap at the
antimeridian. Coordinates outside the valid range are mapped to the point they denote on
the sphere for cell assignment only; distances use the values as given.

A cell with a large part of all reports, such as a busy square, is split: its reports are
dealt to several tasks, each with a copy of its places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.functions.geo import EARTH_RADIUS_M
from litterlens.functions.text import format_address
from litterlens.operators.display import FORMAT_ADDRESS_SQL

DEFAULT_RADIUS_M = 250.0
SHARES = 200  # a cell with more than this part of all reports is split
POLAR_LAT = 89.0  # beyond this latitude a band is one longitude cell


def _canonical(lat: Column, lng: Column) -> tuple[Column, Column]:
    """The (lat in [-90, 90], lng in [-180, 180)) of the point a pair denotes."""
    phi, lam = F.radians(lat), F.radians(lng)
    x = F.cos(phi) * F.cos(lam)
    y = F.cos(phi) * F.sin(lam)
    z = F.sin(phi)
    clat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    clng = F.degrees(F.atan2(y, x))
    return clat, F.when(clng >= 180.0, clng - 360.0).otherwise(clng)


def _cells(lat: Column, lng: Column, radius_m: float):
    """(band, lng cell, cells in band) for a canonical point, and the band
    height in degrees."""
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.001
    band = F.floor((lat + F.lit(90.0)) / F.lit(dlat)).cast("long")
    return band, dlat


def _cells_in_band(band: Column, dlat: float, radius_m: float) -> Column:
    """Longitude cells in a band, chosen so one cell is at least the radius wide
    for any latitude of the band or its two neighbours."""
    top = F.greatest(F.abs((band - 1).cast("double") * dlat - 90.0),
                     F.abs((band + 2).cast("double") * dlat - 90.0))
    top = F.least(top, F.lit(90.0))
    ang = math.degrees(radius_m / EARTH_RADIUS_M) * 1.001
    need = F.lit(ang) / F.cos(F.radians(top))
    n = F.floor(F.lit(360.0) / need)
    return F.when((top >= POLAR_LAT) | (n < 3), F.lit(1)).otherwise(n).cast("long")


def _lng_cell(lng: Column, n: Column) -> Column:
    width = F.lit(360.0) / n.cast("double")
    return F.least(F.floor((lng + F.lit(180.0)) / width).cast("long"), n - 1)


def _copied_places(places: DataFrame, radius_m: float) -> DataFrame:
    """Every place in the nine cells around it."""
    lat, lng = _canonical(F.col("latitude"), F.col("longitude"))
    own, dlat = _cells(lat, lng, radius_m)
    rows = places.filter(~F.isnan(lat) & ~F.isnan(lng)).select(
        "*", F.explode(F.sequence(own - 1, own + 1)).alias("band"), lng.alias("_lng"))
    rows = rows.withColumn("_n", _cells_in_band(F.col("band"), dlat, radius_m))
    rows = rows.withColumn("_c", _lng_cell(F.col("_lng"), F.col("_n")))
    return rows.select(*places.columns, "band", F.explode(F.array_distinct(F.array(
        F.pmod(F.col("_c") - 1, F.col("_n")), F.col("_c"), F.pmod(F.col("_c") + 1, F.col("_n")))))
        .alias("cell"))


def _nearest_rows(cell: np.ndarray, lat: np.ndarray, lng: np.ndarray, place_id: np.ndarray,
                  is_place: np.ndarray, radius_m: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row that is a point, in order, the row of the nearest place of its cell (-1
    without one) and its distance. From a point's latitude the search goes south, then north,
    and ends where the latitude alone is further away than the nearest place so far."""
    phi, lam = np.radians(lat), np.radians(lng)
    level = np.arctan2(np.sin(phi), np.abs(np.cos(phi)))
    order = np.lexsort((level, cell))
    placed = is_place[order]
    spots, points = order[placed], order[~placed]
    north = np.cumsum(placed)[~placed]
    first, last = (np.searchsorted(cell[spots], cell[points], side) for side in ("left", "right"))
    best, found = np.full(len(lat), float(radius_m)), np.full(len(lat), -1)
    for at, step in ((north - 1, -1), (north, 1)):
        rows = points
        low, high = first, last
        while len(rows):
            inside = np.flatnonzero((at >= low) & (at < high))
            spot = spots[at[inside]]
            near = EARTH_RADIUS_M * np.abs(level[spot] - level[rows[inside]]) <= best[rows[inside]] + 1e-3
            inside, spot = inside[near], spot[near]
            rows, at, low, high = rows[inside], at[inside] + step, low[inside], high[inside]
            h = (np.sin((phi[spot] - phi[rows]) / 2) ** 2
                 + np.cos(phi[rows]) * np.cos(phi[spot]) * np.sin((lam[spot] - lam[rows]) / 2) ** 2)
            distance = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0, 1)))
            closer = (distance < best[rows]) | ((distance == best[rows]) & (
                (found[rows] < 0) | (place_id[spot] < place_id[found[rows]])))
            best[rows[closer]], found[rows[closer]] = distance[closer], spot[closer]
    return found[~is_place], best[~is_place]


def _search(radius_m: float, kept: list[str]):
    """Task that reads places and points by cell, the places of a cell first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = None  # those of the last cell, which may go on in the next batch
        for batch in large_batches(batches):
            rows = pa.Table.from_batches([batch] if places is None else [places, batch]).combine_chunks()
            cell = rows["near"].to_numpy()
            is_place = rows["place_id"].is_valid().to_numpy()
            found, distance = _nearest_rows(
                cell, rows["latitude"].to_numpy(), rows["longitude"].to_numpy(),
                rows["place_id"].fill_null(0).to_numpy(), is_place, radius_m)
            none = found < 0
            chosen = rows.select(kept).take(pa.array(found, mask=none))
            yield from pa.table([rows["id"].filter(pa.array(~is_place)), pa.array(distance, mask=none),
                                 *chosen.columns], ["id", "distance_m", *kept]).to_batches()
            last = rows.filter(pa.array(is_place & (cell == cell[-1]))).combine_chunks().to_batches()
            places = last[0] if last else None
    return run


def _match(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """``id`` of every point with ``distance_m`` and the columns of the nearest place within
    ``radius_m``, NULL when there is none. Points are shuffled once, and no pair of a point and
    a place leaves its task."""
    lat, lng = _canonical(F.col("latitude"), F.col("longitude"))
    band, dlat = _cells(lat, lng, radius_m)
    placed = points.select("id", "latitude", "longitude", band.alias("band"), lng.alias("_lng"))
    placed = placed.select("id", "latitude", "longitude", "band", _lng_cell(
        F.col("_lng"), _cells_in_band(F.col("band"), dlat, radius_m)).alias("cell"))
    # At most ``SHARES`` cells can each hold more than that part of all reports, so the
    # list of them is always small.
    total = placed.count()
    crowded = (placed.groupBy("band", "cell").agg((F.count(F.lit(1)) * SHARES).alias("_n"))
               .filter(F.col("_n") > total)
               .select("band", "cell", F.ceil(F.col("_n") / max(total, 1)).alias("parts")))
    crowded = F.broadcast(points.sparkSession.createDataFrame(crowded.collect(), crowded.schema))
    parts = F.coalesce("parts", F.lit(1))
    placed = placed.join(crowded, ["band", "cell"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    # Of places at the same spot only the lowest id can be chosen.
    lowest = places.groupBy("latitude", "longitude").agg(F.min("place_id").alias("place_id"))
    spots = places.join(lowest.select("place_id"), "place_id", "left_semi")
    copies = _copied_places(spots, radius_m).join(crowded, ["band", "cell"], "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    # Cells that share a hash only see more places than they need.
    near = F.xxhash64("band", "cell", "part").alias("near")
    kept = [name for name in places.columns if name not in ("latitude", "longitude")]
    at = [F.col(name).cast("double").alias(name) for name in ("latitude", "longitude")]
    rows = (copies.select(near, *at, *kept)
            .unionByName(placed.select(near, "id", *at), allowMissingColumns=True))
    schema = rows.withColumn("distance_m", F.lit(0.0)).select("id", "distance_m", *kept).schema
    for field in schema:
        field.nullable = True
    return (rows.repartition("near").sortWithinPartitions("near", F.col("place_id").isNull())
            .mapInArrow(_search(float(radius_m), kept), schema))


def _nearest(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """``_match`` for the points that have a place within ``radius_m``."""
    return _match(points, places, radius_m).filter(F.col("place_id").isNotNull())


def _with_address(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select("place_id", "latitude", "longitude", format_address(
        "house_number", "road", "suburb", "city", "town", "village", "postcode",
        "display_name").alias("address"))


def reverse_geocode(points: DataFrame, gazetteer: DataFrame,
                    radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """For each point (id, latitude, longitude) the nearest place within
    ``radius_m`` (ties by lower place_id): place_id, distance_m and its
    formatted address, NULL when none qualifies."""
    return _match(points, _with_address(gazetteer), radius_m).select("id", "place_id", "distance_m", "address")


def fill_addresses(images: DataFrame, gazetteer: DataFrame,
                   radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Replace addresses by the nearest gazetteer address when one is found."""
    located = images.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    found = _nearest(located.select("id", "latitude", "longitude"), _with_address(gazetteer), radius_m)
    joined = images.select("id", "location_address").join(
        found.select("id", F.col("address").alias("_found")), "id", "left")
    use = F.col("_found").isNotNull()
    return joined.select("id", F.when(use, F.col("_found")).otherwise(F.col("location_address"))
                         .alias("location_address"), use.alias("geocoded"))


# DuckDB statement of the expected result: every place compared with every
# located report (a brute-force check for small tables, not a plan for scale).
REVERSE_GEOCODE_SQL = f"""
WITH pts AS (SELECT id, latitude AS la, longitude AS lo FROM images
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT p.id, g.place_id,
    2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(g.latitude - p.la) / 2), 2)
      + cos(radians(p.la)) * cos(radians(g.latitude))
        * pow(sin(radians(g.longitude - p.lo) / 2), 2)))) AS d
  FROM pts p, gazetteer g),
best AS (SELECT id, arg_min(place_id, (d, place_id)) AS place_id, min(d) AS distance_m
         FROM pairs WHERE d <= 250 GROUP BY id)
SELECT pts.id, best.place_id, best.distance_m, a.address
FROM pts LEFT JOIN best ON pts.id = best.id
LEFT JOIN ({FORMAT_ADDRESS_SQL}) a ON a.place_id = best.place_id"""
