"""Row filters used by the gallery, the map and the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.time import period_cutoff, ts_lit

UNLABELLED = "non_annotee"
CLASSES = ("clean", "dirty")


def filter_geolocated(images: DataFrame) -> DataFrame:
    """Rows with both coordinates; values are not range-checked and 0.0 counts."""
    return images.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def filter_label_map(images: DataFrame, label: str | None = "all") -> DataFrame:
    """The map's manual-label filter: 'clean' / 'dirty' match exactly,
    'non_annotee' keeps unlabelled rows, anything else keeps every row."""
    if label in CLASSES:
        return images.filter(F.col("manual_label") == label)
    if label == UNLABELLED:
        return images.filter(F.col("manual_label").isNull())
    return images


def filter_label_gallery(images: DataFrame, label: str | None = None) -> DataFrame:
    """The gallery's filter: no value keeps all, 'non_annotee' keeps unlabelled
    rows and any other value must equal the manual label exactly (so 'all' or a
    typo returns nothing)."""
    if label is None or label == "":
        return images
    if label == UNLABELLED:
        return images.filter(F.col("manual_label").isNull())
    return images.filter(F.col("manual_label") == F.lit(label))


DAY_COLUMN = "upload_day"  # UTC date of upload_date, the partition column of snapshots


def filter_period(images: DataFrame, as_of: datetime, period: str | None = "week") -> DataFrame:
    """Rows uploaded at or after ``as_of`` minus 24 hours, 7 or 30 days. There is
    no upper bound, so future-dated rows are kept; other periods keep all.
    On a store partitioned by ``upload_day`` the same bound is also stated on
    the day, so whole day folders before the cut-off are never listed."""
    cutoff = period_cutoff(as_of, period)
    if cutoff is None:
        return images
    kept = images.filter(F.col("upload_date") >= ts_lit(cutoff))
    if DAY_COLUMN in images.columns:
        kept = kept.filter(F.col(DAY_COLUMN) >= F.lit(cutoff.date()))
    return kept


# DuckDB statements of the expected results at the default parameters.
FILTER_GEOLOCATED_SQL = """
SELECT id, latitude, longitude FROM images WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

FILTER_LABEL_MAP_SQL = "SELECT id, manual_label FROM images"

FILTER_PERIOD_SQL = """
SELECT id, upload_date FROM images WHERE upload_date >= TIMESTAMPTZ '2025-09-21 12:00:00+00'"""
