"""Conformity checks of stored rows against the report table's domains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.time import ts_lit

SOURCES = ("upload", "dataset_clean", "dataset_dirty", "dataset_no_label", "dataset_test")


def _outside(col, lo, hi):
    return (F.col(col) < lo) | (F.col(col) > hi)


def audit_checks(as_of: datetime) -> dict:
    lat, lng = F.col("latitude"), F.col("longitude")
    colour = None
    for c in ("avg_red", "avg_green", "avg_blue", "brightness", "edge_score"):
        cond = _outside(c, 0, 255)
        colour = cond if colour is None else (colour | cond)
    dark, bright = F.col("dark_ratio"), F.col("bright_ratio")
    return {
        "source_domain": ~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False)),
        "label_domain": F.col("manual_label").isNotNull()
        & ~F.col("manual_label").isin("clean", "dirty"),
        "half_location": lat.isNull() != lng.isNull(),
        "lat_range": F.abs(lat) > 90,
        "lng_range": F.abs(lng) > 180,
        "zero_point": (lat == 0) & (lng == 0),
        "colour_range": colour,
        "contrast_range": _outside("contrast", 0, 127.5),
        "ratio_range": _outside("dark_ratio", 0, 100) | _outside("bright_ratio", 0, 100)
        | ((dark + bright) > 100),
        "missing_ratios": dark.isNull() | bright.isNull(),
        "bad_size": (F.col("file_size") <= 0) | (F.col("width") <= 0) | (F.col("height") <= 0),
        "future_date": F.col("upload_date") > ts_lit(as_of),
    }


def audit_records(images: DataFrame, as_of: datetime) -> DataFrame:
    """One row per check: rows failing it and the row count. Row checks are
    conditional counts in one aggregate; duplicate file paths need a count per
    path, which aggregates partially before its shuffle."""
    checks = audit_checks(as_of)
    wide = images.agg(F.count(F.lit(1)).cast("long").alias("_total"), *[
        F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(name)
        for name, cond in checks.items()])
    dup = (images.groupBy("filepath").agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long")
                                        .alias("dup_filepath")))
    names = list(checks) + ["dup_filepath"]
    both = wide.withColumn("dup_filepath", dup.scalar())
    rows = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("failing"),
                              F.col("_total").alias("total")) for n in names])
    return both.select(F.explode(rows).alias("r")).select("r.*")


# DuckDB statement of the expected result (as_of 2025-09-28 12:00:00 UTC).
_AUDIT_CHECKS_SQL = {
    "source_domain": "source IS NULL OR source NOT IN ('upload', 'dataset_clean', "
                     "'dataset_dirty', 'dataset_no_label', 'dataset_test')",
    "label_domain": "manual_label IS NOT NULL AND manual_label NOT IN ('clean', 'dirty')",
    "half_location": "(latitude IS NULL) <> (longitude IS NULL)",
    "lat_range": "abs(latitude) > 90",
    "lng_range": "abs(longitude) > 180",
    "zero_point": "latitude = 0 AND longitude = 0",
    "colour_range": " OR ".join(f"{c} < 0 OR {c} > 255" for c in (
        "avg_red", "avg_green", "avg_blue", "brightness", "edge_score")),
    "contrast_range": "contrast < 0 OR contrast > 127.5",
    "ratio_range": "dark_ratio < 0 OR dark_ratio > 100 OR bright_ratio < 0 OR bright_ratio > 100"
                   " OR dark_ratio + bright_ratio > 100",
    "missing_ratios": "dark_ratio IS NULL OR bright_ratio IS NULL",
    "bad_size": "file_size <= 0 OR width <= 0 OR height <= 0",
    "future_date": "upload_date > TIMESTAMPTZ '2025-09-28 12:00:00+00'",
}

AUDIT_RECORDS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS check, CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT)"
     f" AS failing, CAST(count(*) AS BIGINT) AS total FROM images"
     for name, cond in _AUDIT_CHECKS_SQL.items()]
    + ["SELECT 'dup_filepath', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM "
       "images GROUP BY filepath HAVING count(*) > 1)), 0) AS BIGINT), "
       "CAST((SELECT count(*) FROM images) AS BIGINT)"])
