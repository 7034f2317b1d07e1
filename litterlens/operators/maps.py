"""Map layers: markers, bounds, clusters, heat points and heat grids.

Clusters and heat are computed on fixed Web Mercator cells anchored to the
world, so they are independent of insertion order and parallel: a narrow
projection, a partial aggregate per cell on each partition, one shuffle of
cell partials, then a final aggregate. Hot spots (many reports in one city)
only make one cell's partial larger, never one task's input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.geo import mercator_cell, mercator_xy
from litterlens.functions.ordering import top_k_ranked, with_global_rank
from litterlens.functions.time import utc_text
from litterlens.operators.classify import RULE_LABEL_SQL, automatic_label
from litterlens.operators.filters import (UNLABELLED, filter_geolocated, filter_label_map,
                                          filter_period)

DEFAULT_ZOOM = 6
CLUSTER_PX = 50
HEAT_PX = 20          # (radius 25 + blur 15) / 2 pixels
HEAT_FULL_ZOOM = 17   # zoom at which one point has full intensity
HEAT_CORE_PX, HEAT_REACH_PX = 10.0, 40.0  # radius 25 less and plus blur 15
LEAST_HEAT = 0.01


def map_markers(images: DataFrame, as_of: datetime, label: str | None = "all",
                period: str | None = "all", ranked: bool = True, dated: bool = False) -> DataFrame:
    """Markers for geolocated reports after the label and period filters,
    ranked newest first (ties by higher id). Unranked ones can keep their
    ``upload_date`` (``dated``)."""
    kept = filter_period(filter_label_map(filter_geolocated(images), label), as_of, period)
    markers = kept.select(
        "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
        F.coalesce(F.col("manual_label"), F.lit(UNLABELLED)).alias("label"),
        automatic_label().alias("auto_label"),
        F.col("location_address").alias("address"),
        utc_text("upload_date", "yyyy-MM-dd").alias("date"),
        F.concat(F.lit("/"), F.col("filepath")).alias("thumbnail"),
        "upload_date")
    if not ranked:
        return markers if dated else markers.drop("upload_date")
    return with_global_rank(markers, [F.col("upload_date").desc(), F.col("id").desc()]
                            ).drop("upload_date")


def marker_bounds(images: DataFrame, as_of: datetime, label: str | None = "all",
                  period: str | None = "all") -> DataFrame:
    """Marker count and north/south/east/west extremes; NULL bounds when empty."""
    markers = map_markers(images, as_of, label, period, ranked=False)
    return markers.agg(F.count(F.lit(1)).cast("long").alias("count"),
                       F.max("lat").alias("north"), F.min("lat").alias("south"),
                       F.max("lng").alias("east"), F.min("lng").alias("west"))


def marker_clusters(images: DataFrame, as_of: datetime, label: str | None = "all",
                    period: str | None = "all", zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Markers grouped in fixed 50-pixel cells with size, manual-label votes and
    a majority class ('mixed' on any tie, 0–0 included)."""
    markers = map_markers(images, as_of, label, period, ranked=False)
    cx, cy = mercator_cell(F.col("lat"), F.col("lng"), zoom, CLUSTER_PX)
    cells = (markers.select(cx.alias("cx"), cy.alias("cy"), "lat", "lng", "label")
             .groupBy("cx", "cy")
             .agg(F.count(F.lit(1)).cast("long").alias("size"),
                  F.count_if(F.col("label") == "dirty").cast("long").alias("n_dirty"),
                  F.count_if(F.col("label") == "clean").cast("long").alias("n_clean"),
                  F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))
    cls = (F.when(F.col("n_dirty") > F.col("n_clean"), F.lit("dirty"))
           .when(F.col("n_clean") > F.col("n_dirty"), F.lit("clean"))
           .otherwise(F.lit("mixed")))
    return cells.select(F.lit(zoom).cast("int").alias("zoom"), "cx", "cy", "size", "n_dirty",
                        "n_clean", cls.alias("class"), "lat", "lng")


def cluster_drilldown(images: DataFrame, as_of: datetime, label: str | None = "all",
                      period: str | None = "all", cell: tuple[int, int] | None = None,
                      zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """The markers of one cluster cell, by default the fullest one (ties by lower
    cx, then lower cy)."""
    markers = map_markers(images, as_of, label, period, ranked=False)
    cx, cy = mercator_cell(F.col("lat"), F.col("lng"), zoom, CLUSTER_PX)
    placed = markers.select(cx.alias("cx"), cy.alias("cy"), *markers.columns)
    if cell is not None:
        return placed.filter((F.col("cx") == cell[0]) & (F.col("cy") == cell[1]))
    fullest = (placed.groupBy("cx", "cy").count()
               .orderBy(F.col("count").desc(), "cx", "cy").limit(1).select("cx", "cy"))
    return placed.join(F.broadcast(fullest), ["cx", "cy"])


def dirty_condition():
    """Dirty by hand, or unlabelled and dirty by rule. Written as an OR so the
    manual-label half can reach the Parquet reader as a pushed filter."""
    manual = F.col("manual_label")
    return (manual == "dirty") | (manual.isNull() & (automatic_label() == "dirty"))


def heatmap_points(images: DataFrame, as_of: datetime, period: str | None = "all") -> DataFrame:
    """Geolocated dirty reports within the period as weight-1 points."""
    kept = filter_period(filter_geolocated(images), as_of, period).filter(dirty_condition())
    return kept.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                       F.lit(1.0).alias("weight"))


def _heat_cells_by(points: DataFrame, zoom: int, keys: list[str]) -> DataFrame:
    cx, cy = mercator_cell(F.col("lat"), F.col("lng"), zoom, HEAT_PX)
    scale = 2.0 ** (-min(max(HEAT_FULL_ZOOM - zoom, 0), 12))
    cells = (points.select(*keys, cx.alias("cx"), cy.alias("cy"), "lat", "lng", "weight")
             .groupBy(*keys, "cx", "cy")
             .agg(F.sum("weight").alias("weight"), F.avg("lat").alias("lat"),
                  F.avg("lng").alias("lng")))
    return cells.select(*keys, F.lit(zoom).cast("int").alias("zoom"), "cx", "cy", "weight",
                        F.least(F.lit(1.0), F.col("weight") * F.lit(scale)).alias("intensity"),
                        "lat", "lng")


def _heat_cells(points: DataFrame, zoom: int) -> DataFrame:
    return _heat_cells_by(points, zoom, [])


def heat_order():
    return [F.col("weight").desc(), F.col("cx").asc(), F.col("cy").asc()]


def heat_grid(images: DataFrame, as_of: datetime, period: str | None = "all",
              zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Heat-point density per fixed 20-pixel world cell, hottest first."""
    cells = _heat_cells(heatmap_points(images, as_of, period), zoom)
    return with_global_rank(cells, heat_order())


def weekly_dirty_hotspots(images: DataFrame, as_of: datetime, k: int = 10,
                          zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Where were the dirty bins this week: the ``k`` hottest zoom-6 heat cells
    of the last seven days."""
    cells = _heat_cells(heatmap_points(images, as_of, "week"), zoom)
    return top_k_ranked(cells, heat_order(), k)


def heat_surface(images: DataFrame, as_of: datetime, period: str | None = "all",
                 zoom: int = 15) -> DataFrame:
    """The blurred heat map: every point heats the cells around it, fully up to 10 pixels
    from their centre and less and less up to 40.

    A point reaches at most two cells in each direction. The points of a cell are first
    summed up to one row with a weight for each of these neighbours, so that a crowded
    place costs one partial row per task, and only these sums are spread."""
    points = heatmap_points(images, as_of, period)
    x, y = mercator_xy(F.col("lat"), F.col("lng"), zoom)
    cx, cy = mercator_cell(F.col("lat"), F.col("lng"), zoom, HEAT_PX)
    placed = points.select(cx.alias("cx"), cy.alias("cy"), (x - cx * HEAT_PX).alias("x"),
                           (y - cy * HEAT_PX).alias("y"), "weight")
    reach = range(-2, 3)

    def heat(i: int, j: int):
        away = F.sqrt(F.pow(F.col("x") - (i + 0.5) * HEAT_PX, F.lit(2.0))
                      + F.pow(F.col("y") - (j + 0.5) * HEAT_PX, F.lit(2.0)))
        share = (F.lit(HEAT_REACH_PX) - away) / (HEAT_REACH_PX - HEAT_CORE_PX)
        return F.sum(F.col("weight") * F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))

    sums = placed.groupBy("cx", "cy").agg(*[heat(i, j).alias(f"to_{i + 2}_{j + 2}")
                                            for i in reach for j in reach])
    spread = sums.select(F.explode(F.array(*[
        F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy"),
                 F.col(f"to_{i + 2}_{j + 2}").alias("heat")) for i in reach for j in reach])).alias("to"))
    return (spread.filter(F.col("to.heat") > 0).groupBy("to.cx", "to.cy").agg(F.sum("to.heat").alias("heat"))
            .filter(F.col("heat") >= LEAST_HEAT)
            .select(F.lit(zoom).cast("int").alias("zoom"), "cx", "cy", "heat"))


# DuckDB statements of the expected results (as_of 2025-09-28 12:00:00 UTC, filters
# at their defaults). The Web Mercator cell is restated in SQL.
def _cell_sql(px: int, zoom: int = DEFAULT_ZOOM) -> str:
    w = 256 * 2 ** zoom
    phi = "radians(least(greatest(lat, -85.0511), 85.0511))"
    x = f"({w} * (lng + 180) / 360)"
    y = f"({w} * (0.5 - ln(tan(pi() / 4 + {phi} / 2)) / (2 * pi())))"
    return f"CAST(floor({x} / {px}) AS BIGINT) AS cx, CAST(floor({y} / {px}) AS BIGINT) AS cy"


def _auto_sql() -> str:
    return RULE_LABEL_SQL


MAP_MARKERS_SQL = f"""
SELECT id, latitude AS lat, longitude AS lng, coalesce(manual_label, 'non_annotee') AS label,
  {_auto_sql()} AS auto_label, location_address AS address,
  strftime(timezone('UTC', upload_date), '%Y-%m-%d') AS date, '/' || filepath AS thumbnail,
  CAST(row_number() OVER (ORDER BY upload_date DESC, id DESC) AS INT) AS rank
FROM images WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

MARKER_BOUNDS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count, max(latitude) AS north, min(latitude) AS south,
       max(longitude) AS east, min(longitude) AS west
FROM images WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

MARKER_CLUSTERS_SQL = f"""
SELECT 6 AS zoom, cx, cy, CAST(count(*) AS BIGINT) AS size,
  CAST(count(*) FILTER (WHERE manual_label = 'dirty') AS BIGINT) AS n_dirty,
  CAST(count(*) FILTER (WHERE manual_label = 'clean') AS BIGINT) AS n_clean,
  CASE WHEN count(*) FILTER (WHERE manual_label = 'dirty')
            > count(*) FILTER (WHERE manual_label = 'clean') THEN 'dirty'
       WHEN count(*) FILTER (WHERE manual_label = 'clean')
            > count(*) FILTER (WHERE manual_label = 'dirty') THEN 'clean'
       ELSE 'mixed' END AS class,
  avg(lat) AS lat, avg(lng) AS lng
FROM (SELECT *, {_cell_sql(CLUSTER_PX)} FROM (
        SELECT manual_label, latitude AS lat, longitude AS lng FROM images
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL))
GROUP BY cx, cy"""

_HEAT_POINTS = f"""
SELECT id, latitude AS lat, longitude AS lng, 1.0::DOUBLE AS weight, upload_date FROM images
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (manual_label = 'dirty' OR (manual_label IS NULL AND {_auto_sql()} = 'dirty'))"""

HEATMAP_POINTS_SQL = f"SELECT id, lat, lng, weight FROM ({_HEAT_POINTS})"


def _heat_grid_sql(where: str, limit: str) -> str:
    return f"""
SELECT * FROM (
  SELECT 6 AS zoom, cx, cy, weight, least(1.0::DOUBLE, weight * {2.0 ** -11}) AS intensity, lat, lng,
         CAST(row_number() OVER (ORDER BY weight DESC, cx, cy) AS INT) AS rank
  FROM (SELECT cx, cy, sum(weight) AS weight, avg(lat) AS lat, avg(lng) AS lng
        FROM (SELECT *, {_cell_sql(HEAT_PX)} FROM ({_HEAT_POINTS}) {where})
        GROUP BY cx, cy))
{limit}"""


HEAT_GRID_SQL = _heat_grid_sql("", "")
WEEKLY_DIRTY_HOTSPOTS_SQL = _heat_grid_sql(
    "WHERE upload_date >= TIMESTAMPTZ '2025-09-21 12:00:00+00'", "WHERE rank <= 10")

HEAT_SURFACE_SQL = f"""
WITH placed AS (
  SELECT {256 * 2 ** 15} * (lng + 180) / 360 AS x,
    {256 * 2 ** 15} * (0.5 - ln(tan(pi() / 4
      + radians(least(greatest(lat, -85.0511), 85.0511)) / 2)) / (2 * pi())) AS y
  FROM ({_HEAT_POINTS})),
steps AS (SELECT range AS d FROM range(-3, 4)),
heated AS (SELECT CAST(floor(x / 20) AS BIGINT) + i.d AS cx, CAST(floor(y / 20) AS BIGINT) + j.d AS cy, x, y
           FROM placed, steps i, steps j)
SELECT 15 AS zoom, cx, cy, sum(greatest(0, least(1, (40 - sqrt(pow(x - 20 * cx - 10, 2)
         + pow(y - 20 * cy - 10, 2))) / 30))) AS heat
FROM heated GROUP BY cx, cy HAVING heat >= 0.01"""
