"""Builders of small report tables for tests."""

from datetime import datetime, timedelta, timezone

from litterlens.sources.tables import IMAGES_SCHEMA

BASE = datetime(2025, 9, 1, 8, 0, 0, tzinfo=timezone.utc)


def image_row(i, **over):
    row = {"id": i, "filename": f"f{i}.jpg", "original_filename": f"o{i}.jpg",
           "filepath": f"uploads/f{i}.jpg", "source": "upload",
           "upload_date": BASE + timedelta(hours=i), "location_address": None,
           "latitude": None, "longitude": None, "location_accuracy": None,
           "manual_label": None, "file_size": 1000, "width": 10, "height": 10,
           "avg_red": 100.0, "avg_green": 100.0, "avg_blue": 100.0, "brightness": 150.0,
           "contrast": 20.0, "edge_score": 5.0, "dark_ratio": 10.0, "bright_ratio": 10.0}
    row.update(over)
    return row


def images_df(spark, rows):
    names = [f.name for f in IMAGES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], IMAGES_SCHEMA)
