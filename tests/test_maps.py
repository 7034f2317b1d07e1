"""Map layers: filters, clusters, bounds and heat."""

from datetime import datetime, timezone

from helpers import image_row, images_df
from litterlens.operators import filters, maps

AS_OF = datetime(2025, 9, 28, 12, 0, 0, tzinfo=timezone.utc)


def test_label_filters_differ_between_map_and_gallery(spark):
    df = images_df(spark, [image_row(i, manual_label=m)
                           for i, m in enumerate(["clean", None, "dirty"])])
    assert filters.filter_label_map(df, "all").count() == 3
    assert filters.filter_label_map(df, "Dirty").count() == 3
    assert filters.filter_label_map(df, "non_annotee").count() == 1


def test_cluster_votes(spark):
    def at(i, label, lat, lng):
        return image_row(i, manual_label=label, latitude=lat, longitude=lng)
    rows = [at(0, "dirty", 10.0, 10.0)] + [at(i, None, 10.0, 10.0) for i in range(1, 6)]
    rows += [at(6, "dirty", -30.0, 100.0), at(7, "clean", -30.0, 100.0)]
    rows += [at(8, None, 60.0, -50.0), at(9, None, 60.0, -50.0)]
    cells = maps.marker_clusters(images_df(spark, rows), AS_OF).collect()
    got = sorted((c.size, c["class"]) for c in cells)
    assert got == [(2, "mixed"), (2, "mixed"), (6, "dirty")]
    assert sum(c.size for c in cells) == 10


def test_bounds_empty_and_heat_dirty_rule(spark):
    empty = images_df(spark, [])
    b = maps.marker_bounds(empty, AS_OF).collect()[0]
    assert (b["count"], b.north, b.south, b.east, b.west) == (0, None, None, None, None)
    dirty = dict(brightness=50.0, contrast=80.0, edge_score=30.0)
    clean = dict(brightness=150.0, contrast=20.0, edge_score=5.0)
    rows = [image_row(0, manual_label="dirty", latitude=1.0, longitude=1.0, **clean),
            image_row(1, manual_label=None, latitude=1.0, longitude=1.0, **dirty),
            image_row(2, manual_label="clean", latitude=1.0, longitude=1.0, **dirty),
            image_row(3, manual_label=None, latitude=1.0, longitude=1.0,
                      brightness=100.0, contrast=60.0, edge_score=5.0),
            image_row(4, manual_label="dirty", latitude=None, longitude=1.0)]
    pts = maps.heatmap_points(images_df(spark, rows), AS_OF)
    assert sorted(r.id for r in pts.collect()) == [0, 1]
    grid = maps.heat_grid(images_df(spark, rows), AS_OF).collect()
    assert len(grid) == 1 and grid[0].weight == 2.0 and grid[0].intensity == 2.0 / 2 ** 11
