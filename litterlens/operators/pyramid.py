"""Map cells for every zoom level from one scan of the reports.

Cells of fixed size nest: doubling the world's pixels turns a cell into four, so the
cell numbers one zoom up are these numbers halved. Reports are therefore grouped once,
at the deepest zoom, and all other zooms are sums over cells. A written group of levels
is the input of the next one, so no step handles more than ``STEP`` copies of the cells
below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.geo import mercator_cell
from litterlens.operators.maps import CLUSTER_PX
from litterlens.session import checkpointed

DEEPEST_ZOOM = 19
STEP = 5
COLUMNS = ["zoom", "cx", "cy", "size", "n_dirty", "n_clean", "class", "lat", "lng", "north", "south",
           "east", "west"]


def _summed(cells: DataFrame) -> DataFrame:
    """Cells of the same number put together."""
    return cells.groupBy("zoom", "cx", "cy").agg(
        *[F.sum(n).alias(n) for n in ("size", "n_dirty", "n_clean", "lat_sum", "lng_sum")],
        F.max("north").alias("north"), F.min("south").alias("south"),
        F.max("east").alias("east"), F.min("west").alias("west"))


def _above(cells: DataFrame, first: int, last: int) -> DataFrame:
    """The cells of the zooms from ``first`` to ``last``, summed from those of a deeper one."""
    zooms = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("up")
    raised = cells.select("*", zooms)
    return _summed(raised.select(*[
        {"zoom": F.col("up").alias("zoom"), "cx": F.expr("shiftright(cx, zoom - up)").alias("cx"),
         "cy": F.expr("shiftright(cy, zoom - up)").alias("cy")}.get(name, F.col(name))
        for name in cells.columns]))


def marker_pyramid(markers: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """The clusters of ``markers`` (``lat``, ``lng``, ``label``) at every zoom up to
    ``deepest``: as ``marker_clusters`` gives them there, with the bounds of each cell's
    markers."""
    cx, cy = mercator_cell(F.col("lat"), F.col("lng"), deepest, CLUSTER_PX)
    one = markers.select(
        F.lit(deepest).alias("zoom"), cx.alias("cx"), cy.alias("cy"), F.lit(1).cast("long").alias("size"),
        (F.col("label") == "dirty").cast("long").alias("n_dirty"),
        (F.col("label") == "clean").cast("long").alias("n_clean"),
        F.col("lat").alias("lat_sum"), F.col("lng").alias("lng_sum"), F.col("lat").alias("north"),
        F.col("lat").alias("south"), F.col("lng").alias("east"), F.col("lng").alias("west"))
    levels = [checkpointed(_summed(one))]
    lowest = deepest
    while lowest > 0:
        first = max(0, lowest - STEP)
        levels.append(checkpointed(_above(levels[-1].filter(F.col("zoom") == lowest), first, lowest - 1)))
        lowest = first
    majority = (F.when(F.col("n_dirty") > F.col("n_clean"), F.lit("dirty"))
                .when(F.col("n_clean") > F.col("n_dirty"), F.lit("clean")).otherwise(F.lit("mixed")))
    return (reduce(DataFrame.union, levels)
            .withColumn("class", majority).withColumn("lat", F.col("lat_sum") / F.col("size"))
            .withColumn("lng", F.col("lng_sum") / F.col("size")).select(*COLUMNS))


def within(pyramid: DataFrame, zoom: int, north: float, south: float, east: float, west: float) -> DataFrame:
    """The clusters of one map view. On a written pyramid the zoom names its folder, and
    the cell bounds skip the files and row groups of other parts of the world."""
    def bound(lat: float, lng: float) -> tuple[Column, Column]:
        return mercator_cell(F.lit(float(lat)), F.lit(float(lng)), zoom, CLUSTER_PX)

    (left, top), (right, bottom) = bound(north, west), bound(south, east)
    return pyramid.filter((F.col("zoom") == zoom) & F.col("cx").between(left, right)
                          & F.col("cy").between(top, bottom))


def coarse_cells(reports: DataFrame, k: int = 10, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """The deepest cells that hold at least ``k`` reports each, for publication.

    A cell that holds ``k`` reports is published; the reports of all others count for the
    cell above. What is left at zoom 0 is withheld. ``reports`` has ``latitude``,
    ``longitude`` and ``state``; those without two finite coordinates are left out."""
    finite = reduce(lambda a, b: a & b, [F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False))
                                         for c in ("latitude", "longitude")])
    cx, cy = mercator_cell(F.col("latitude"), F.col("longitude"), deepest, CLUSTER_PX)
    rest = (reports.filter(finite).select(cx.alias("cx"), cy.alias("cy"), "state").groupBy("cx", "cy")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("state") == "dirty").alias("n_dirty"),
                 F.count_if(F.col("state") == "clean").alias("n_clean")))
    published = []
    for zoom in range(deepest, -1, -1):
        rest = checkpointed(rest)
        published.append(rest.filter(F.col("reports") >= k).select(F.lit(zoom).alias("zoom"), "*"))
        rest = (rest.filter(F.col("reports") < k)
                .groupBy(F.shiftright("cx", 1).alias("cx"), F.shiftright("cy", 1).alias("cy"))
                .agg(*[F.sum(n).alias(n) for n in ("reports", "n_dirty", "n_clean")]))
    return reduce(DataFrame.union, published)


# DuckDB statements of the expected results at the default parameters.
_CELLS = """CAST(floor(256 * pow(2, zoom) * (lng + 180) / 360 / 50) AS BIGINT) AS cx,
  CAST(floor(256 * pow(2, zoom) * (0.5 - ln(tan(pi() / 4
    + radians(least(greatest(lat, -85.0511), 85.0511)) / 2)) / (2 * pi())) / 50) AS BIGINT) AS cy"""

MAP_PYRAMID_SQL = f"""
SELECT *, CASE WHEN n_dirty > n_clean THEN 'dirty' WHEN n_clean > n_dirty THEN 'clean' ELSE 'mixed' END AS class
FROM (SELECT zoom, cx, cy, count(*) AS size, count(*) FILTER (WHERE manual_label = 'dirty') AS n_dirty,
        count(*) FILTER (WHERE manual_label = 'clean') AS n_clean, avg(lat) AS lat, avg(lng) AS lng,
        max(lat) AS north, min(lat) AS south, max(lng) AS east, min(lng) AS west
      FROM (SELECT *, {_CELLS}
            FROM (SELECT manual_label, latitude AS lat, longitude AS lng FROM images
                  WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
                 (SELECT CAST(range AS INT) AS zoom FROM range(20)))
      GROUP BY zoom, cx, cy)"""
