"""Dashboard figures from partial counts instead of reports.

All scalar figures depend on four things about a report: the minute of its upload, its
two labels and whether it has coordinates. Reports are therefore kept as counts per
combination. Counts of different batches simply add up, and a correction takes the
report out of its old combination (a count of -1) and puts it into its new one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.time import period_cutoff, ts_lit, utc_day_bounds
from litterlens.operators import dashboard

KEYS = ["upload_date", "manual_label", "automatic_label", "located"]


def report_states(reports: DataFrame) -> DataFrame:
    """What the figures need to know of each report, with its id."""
    return reports.select(
        "id", F.date_trunc("minute", "upload_date").alias("upload_date"), "manual_label",
        "automatic_label", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"))


def partial_counts(states: DataFrame, sign: int = 1) -> DataFrame:
    """Reports per combination; negative for states that no longer hold."""
    return states.groupBy(*KEYS).agg((F.count(F.lit(1)) * sign).alias("n"))


def _count(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")


def dashboard_kpis(counts: DataFrame, as_of: datetime) -> DataFrame:
    """``dashboard.dashboard_kpis`` from partial counts. ``as_of`` counts in whole minutes."""
    return dashboard.kpis_of(counts, as_of, _count)


def stats_summary(counts: DataFrame) -> DataFrame:
    """``dashboard.stats_summary`` from partial counts."""
    return dashboard.stats_of(counts, _count)


def live_figures(counts: DataFrame, as_of: datetime) -> DataFrame:
    """The counts behind dashboard and map in one row. ``as_of`` counts in whole minutes."""
    manual, auto, moment = F.col("manual_label"), F.col("automatic_label"), F.col("upload_date")
    dirty = (manual == "dirty") | (manual.isNull() & (auto == "dirty"))
    start, end = utc_day_bounds(as_of)
    return counts.agg(
        _count(F.lit(True)).alias("total"), _count(manual == "clean").alias("n_clean"),
        _count(manual == "dirty").alias("n_dirty"), _count(manual.isNull()).alias("n_unlabelled"),
        _count(manual == auto).alias("agree"), _count(F.col("located")).alias("geolocated"),
        _count(F.col("located") & dirty).alias("heat_points"),
        _count(moment >= ts_lit(period_cutoff(as_of, "week"))).alias("week_count"),
        _count((moment >= ts_lit(start)) & (moment < ts_lit(end))).alias("today_count"))
