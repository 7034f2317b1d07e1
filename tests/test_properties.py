"""Properties that hold on any data: totals add up, partitioning changes nothing."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from litterlens.operators import dashboard, evaluation, maps
from litterlens.sources.tables import Tables

AS_OF = datetime(2025, 9, 28, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def images(spark, small_dir):
    return Tables(spark, small_dir).images()


def test_totals_add_up(images):
    total = images.count()
    assert sum(r["count"] for r in dashboard.file_size_histogram(images).collect()) == total
    assert sum(r["count"] for r in dashboard.manual_label_counts(images).collect()) == total
    assert sum(r["count"] for r in dashboard.automatic_label_counts(images).collect()) == total
    matrix = evaluation.confusion_matrix(images).collect()
    assert sum(r.predicted_clean + r.predicted_dirty + r.predicted_unknown for r in matrix) == total
    labelled = images.filter(F.col("manual_label").isNotNull()).count()
    for r in evaluation.confusion_counts(images).collect():
        assert r.tp + r.fp + r.fn + r.tn == labelled
    for label in ("all", "clean", "dirty", "non_annotee"):
        for period in ("24h", "week", "all"):
            markers = maps.map_markers(images, AS_OF, label, period, ranked=False).count()
            sizes = maps.marker_clusters(images, AS_OF, label, period).agg(F.sum("size")).first()[0]
            assert (sizes or 0) == markers
            bounds = maps.marker_bounds(images, AS_OF, label, period).first()
            assert bounds["count"] == markers
    points = maps.heatmap_points(images, AS_OF).count()
    assert maps.heat_grid(images, AS_OF).agg(F.sum("weight")).first()[0] == points


@pytest.mark.parametrize("parts", [1, 13])
def test_partitioning_changes_nothing(spark, images, parts):
    spread = images.repartition(parts)
    for build in (lambda df: dashboard.dashboard_kpis(df, AS_OF),
                  lambda df: dashboard.top_locations(df),
                  lambda df: maps.heat_grid(df, AS_OF, "month"),
                  lambda df: dashboard.daily_timeline(df),
                  lambda df: maps.map_markers(df, AS_OF, "dirty", "all").select("id", "rank")):
        want = sorted(map(tuple, build(images).collect()), key=repr)
        got = sorted(map(tuple, build(spread).collect()), key=repr)
        assert len(got) == len(want)
        for a, b in zip(got, want):
            assert a == pytest.approx(b) if any(isinstance(v, float) for v in a) else a == b
