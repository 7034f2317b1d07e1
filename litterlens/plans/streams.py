"""Streaming jobs as ``job(spark, tables_dir)``: each watches the files of its
input table, processes what is there and returns the resulting table."""

from __future__ import annotations

from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables
from litterlens.streaming import jobs as streaming
from litterlens.streaming.runner import stream_source


def stream_daily_counts(spark, tables_dir, store_root=None):
    """Reports per UTC day, kept current as report files land."""
    return streaming.daily_counts(spark, stream_source(tables_dir, "images"),
                                  ReportStore(spark, store_root))


def stream_label_counts(spark, tables_dir, store_root=None):
    """Running report counts per manual and per rule label."""
    return streaming.label_counts(spark, stream_source(tables_dir, "images"),
                                  ReportStore(spark, store_root))


def stream_daily_heat_cells(spark, tables_dir, store_root=None):
    """Dirty heat points per UTC day and zoom-6 cell, kept current."""
    return streaming.daily_heat_cells(spark, stream_source(tables_dir, "images"),
                                      ReportStore(spark, store_root))


def stream_apply_annotations(spark, tables_dir, store_root=None):
    """Label corrections upserted into the store as they arrive."""
    return streaming.apply_annotations_stream(
        spark, stream_source(tables_dir, "annotation_edits"), Tables(spark, tables_dir),
        ReportStore(spark, store_root))


def stream_ingest(spark, tables_dir, store_root=None):
    """Upload posts ingested continuously, restart-safe."""
    return streaming.ingest_stream(spark, stream_source(tables_dir, "submissions"),
                                   Tables(spark, tables_dir), ReportStore(spark, store_root))


def stream_import_files(spark, tables_dir, store_root=None, as_of=None):
    """Corpus files imported continuously as they land, restart-safe."""
    return streaming.import_stream(spark, stream_source(tables_dir, "photo_files"),
                                   Tables(spark, tables_dir), ReportStore(spark, store_root),
                                   as_of)
