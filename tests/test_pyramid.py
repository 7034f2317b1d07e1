"""The cell pyramid, the blurred heat map and the open-data cells against plain counts."""

import math
import random
from collections import Counter

from helpers import image_row, images_df
from litterlens.operators import maps, pyramid
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from test_maps import AS_OF


def scattered(n, seed=1):
    """Made-up places: half of them in one town, some at the same point or off the map."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lat, lng = ((48.85 + rng.gauss(0, 0.01), 2.35 + rng.gauss(0, 0.01)) if i % 2
                    else (rng.uniform(-95, 95), rng.uniform(-185, 185)))
        if i % 10 == 0:
            lat, lng = 48.85, 2.35
        rows.append(image_row(i, latitude=lat, longitude=lng, manual_label=rng.choice(["dirty", "clean", None])))
    return rows + [image_row(n, latitude=1.0), image_row(n + 1, longitude=1.0)]


def test_every_zoom_equals_its_clusters(spark, scratch):
    images = images_df(spark, scattered(300))
    store = ReportStore(spark, scratch)
    cells = batch.map_pyramid(images, store, AS_OF)
    rows = {(r.zoom, r.cx, r.cy): r for r in cells.collect()}
    for zoom in (0, 1, 6, 13, 18, 19):
        want = maps.marker_clusters(images, AS_OF, zoom=zoom).collect()
        assert len(want) == sum(key[0] == zoom for key in rows)
        for cell in want:
            got = rows[zoom, cell.cx, cell.cy]
            assert [got[c] for c in ("size", "n_dirty", "n_clean", "class")] == [
                cell[c] for c in ("size", "n_dirty", "n_clean", "class")]
            assert math.isclose(got.lat, cell.lat) and math.isclose(got.lng, cell.lng)
            assert got.south <= cell.lat + 1e-9 and cell.lng <= got.east + 1e-9
    view = pyramid.within(cells, 13, 48.9, 48.8, 2.4, 2.3)
    assert 0 < view.count() < sum(key[0] == 13 for key in rows)
    assert "PartitionFilters: [isnotnull(zoom" in view._jdf.queryExecution().toString()
    assert batch.map_pyramid(images.limit(0), store, AS_OF).count() == 0


def test_heat_surface_equals_the_sum_over_points(spark):
    rows = [r for r in scattered(200, 2) if r["latitude"] is not None and r["longitude"] is not None]
    want = Counter()
    for r in rows:
        if r["manual_label"] != "dirty":
            continue
        phi = math.radians(max(-85.0511, min(85.0511, r["latitude"])))
        x = 256 * 2 ** 15 * (r["longitude"] + 180) / 360
        y = 256 * 2 ** 15 * (0.5 - math.log(math.tan(math.pi / 4 + phi / 2)) / (2 * math.pi))
        for cx in range(int(x // 20) - 4, int(x // 20) + 5):
            for cy in range(int(y // 20) - 4, int(y // 20) + 5):
                away = math.hypot(x - 20 * cx - 10, y - 20 * cy - 10)
                want[cx, cy] += max(0.0, min(1.0, (40 - away) / 30))
    got = {(r.cx, r.cy): r.heat for r in maps.heat_surface(images_df(spark, rows), AS_OF).collect()}
    assert got.keys() == {k for k, v in want.items() if v >= 0.01}
    assert all(math.isclose(v, want[k], rel_tol=1e-6) for k, v in got.items())


def test_published_cells_hide_single_reports(spark, scratch):
    rows = scattered(400, 3) + [image_row(900 + i, latitude=v, longitude=1.0)
                                for i, v in enumerate([float("nan"), float("inf")])]
    images = images_df(spark, rows)
    left = Counter()
    for zoom in range(19, -1, -1):
        if zoom == 19:
            cells = maps.marker_clusters(images.filter("latitude < double('inf')"), AS_OF, zoom=19).collect()
            left = Counter({(c.cx, c.cy): c.size for c in cells})
            want = {}
        want |= {(zoom, *cell): n for cell, n in left.items() if n >= 7}
        above = Counter()
        for (cx, cy), n in left.items():
            above[cx // 2, cy // 2] += n if n < 7 else 0
        left = above
    store = ReportStore(spark, scratch)
    found = batch.open_data_export(images.withColumn("automatic_label", maps.automatic_label()), store, 7)
    assert {(r.zoom, r.cx, r.cy): r.reports for r in found.collect()} == want
    assert found.columns == ["zoom", "cx", "cy", "reports", "n_dirty", "n_clean"]
    counts = spark.read.parquet(store.latest_snapshot("open_data_counts")).first()
    assert counts.published == sum(want.values()) and counts.published + counts.withheld == 400
