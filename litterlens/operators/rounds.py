"""Planning collection rounds: which bins are full now, and where they will be."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litterlens.functions.geo import mercator_cell
from litterlens.functions.time import ts_lit, utc_date
from litterlens.operators.filters import filter_geolocated
from litterlens.operators.maps import DEFAULT_ZOOM, HEAT_PX, dirty_condition

FORECAST_DAYS = 7
HALF_LIFE_DAYS = 14.0


def _place_reports(current: DataFrame) -> DataFrame:
    """``address``, ``moment`` (upload time, then id) and ``state`` of the reports with an
    address. The human label counts, else the rule label."""
    return current.filter(F.col("location_address").isNotNull()).select(
        F.col("location_address").alias("address"), F.struct("upload_date", "id").alias("moment"),
        F.coalesce("manual_label", "automatic_label").alias("state"))


def bins_to_empty(current: DataFrame) -> DataFrame:
    """Addresses whose latest report shows a dirty bin, and since when.

    Reports that are neither 'clean' nor 'dirty' are left out. A place's series of dirty reports starts after its last
    clean one. ``current`` is read twice, so pass a written table: both passes
    aggregate before they shuffle, and a place with very many reports is never
    sorted in one task."""
    reports = _place_reports(current)
    last_clean = (reports.filter(F.col("state") == "clean")
                  .groupBy("address").agg(F.max("moment").alias("cleaned")))
    since = (reports.filter(F.col("state") == "dirty").join(last_clean, "address", "left")
             .filter(F.col("cleaned").isNull() | (F.col("moment") > F.col("cleaned"))))
    return (since.groupBy("address")
            .agg(F.min("moment").alias("first"), F.count(F.lit(1)).alias("dirty_reports"),
                 F.max("moment").alias("last"))
            .select("address", F.col("first.upload_date").alias("dirty_since"), "dirty_reports",
                    F.col("last.upload_date").alias("last_report"),
                    F.col("last.id").alias("last_id")))


def _closed_series(rows: DataFrame, *key: str) -> DataFrame:
    """Cut the rows of each ``key``, ordered by ``moment``, after every row that has an
    ``until``, and give each piece its first ``since``, its ``until`` and its number."""
    before = Window.partitionBy(*key).orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("piece", F.count("until").over(before)).groupBy(*key, "piece")
            .agg(F.min("moment").alias("moment"), F.min("since").alias("since"),
                 F.max("until").alias("until")))


def dirty_spells(current: DataFrame) -> DataFrame:
    """Every time that a place was dirty and then cleaned: ``address``, ``since`` (first dirty
    report) and ``until`` (the clean report after the last one).

    Series are first closed within each day of a place. What a day leaves open, and the
    days' first clean reports, are joined up afterwards: at most two rows a day, also for
    a place with a large part of all reports."""
    moment = F.col("moment.upload_date")
    reports = _place_reports(current).filter(F.col("state").isin("clean", "dirty")).select(
        "address", "moment", utc_date(moment).alias("day"),
        F.when(F.col("state") == "dirty", moment).alias("since"),
        F.when(F.col("state") == "clean", moment).alias("until"))
    daily = _closed_series(reports, "address", "day")
    inside = (F.col("piece") > 0) & F.col("until").isNotNull()
    across = _closed_series(daily.filter(~inside).drop("piece"), "address")
    spells = daily.filter(inside).select("address", "since", "until").union(
        across.select("address", "since", "until"))
    return spells.filter(F.col("since").isNotNull() & F.col("until").isNotNull())


def cleanup_times(spells: DataFrame) -> DataFrame:
    """Per UTC week (its Monday) the dirty spells that ended in it and their median length in hours.

    The median is exact: spells are counted by length in minutes, and only those of the
    minutes in the middle are sorted. ``spells`` is read twice, so pass a written table."""
    length = F.unix_micros("until") - F.unix_micros("since")
    ended = spells.select(F.trunc(utc_date("until"), "week").alias("week"), length.alias("length"),
                          F.expr("(unix_micros(until) - unix_micros(since)) div 60000000").alias("minute"))
    by_length = Window.partitionBy("week").orderBy("minute")
    counts = (ended.groupBy("week", "minute").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("shorter", F.sum("n").over(by_length) - F.col("n"))
              .withColumn("spells", F.sum("n").over(Window.partitionBy("week"))))
    low, high = F.expr("(spells - 1) div 2"), F.expr("spells div 2")
    middle = counts.filter((F.col("shorter") <= high) & (F.col("shorter") + F.col("n") > low)).drop("n")
    place = F.row_number().over(Window.partitionBy("week", "minute").orderBy("length")) - 1 + F.col("shorter")
    return (ended.join(middle, ["week", "minute"]).withColumn("place", place)
            .filter(F.col("place").between(low, high)).groupBy("week", "spells")
            .agg((F.avg("length") / 3.6e9).alias("median_hours")))


def _trend(per_age: DataFrame, keep: float) -> DataFrame:
    """One row (total, mean, slope, centre): a weighted straight line through the
    daily counts. ``per_age`` counts reports by their age in days; days without any
    count as zero. A day weighs ``keep`` to the power of its age."""
    ages = per_age.agg(F.max("age").alias("oldest")).select(
        F.explode(F.sequence(F.lit(1), "oldest")).alias("age"))
    daily = (ages.join(per_age.groupBy("age").agg(F.sum("count").alias("n")), "age", "left")
             .select((-F.col("age")).alias("x"), F.coalesce("n", F.lit(0)).alias("n"),
                     F.pow(F.lit(keep), F.col("age")).alias("w")))
    w, x, n = F.col("w"), F.col("x"), F.col("n")
    sums = daily.agg(F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * n).alias("wn"),
                     F.sum(w * x * x).alias("wxx"), F.sum(w * x * n).alias("wxn"))
    spread = F.col("wxx") * F.col("w") - F.col("wx") * F.col("wx")
    slope = (F.col("wxn") * F.col("w") - F.col("wx") * F.col("wn")) / spread
    return sums.select(F.col("wn").alias("total"), (F.col("wn") / F.col("w")).alias("mean"),
                       F.when(spread > 1e-9, slope).otherwise(F.lit(0.0)).alias("slope"),
                       (F.col("wx") / F.col("w")).alias("centre"))


def overflow_forecast(images: DataFrame, start: date, zoom: int = DEFAULT_ZOOM,
                      half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Expected dirty reports per heat cell for each of the seven days from ``start``.

    The daily count of all cells follows its recent straight-line trend, and each cell
    gets its recent share of it. In both, a day counts half as much as one
    ``half_life`` days later."""
    midnight = datetime(start.year, start.month, start.day, tzinfo=timezone.utc)
    past = (filter_geolocated(images).filter(F.col("upload_date") < ts_lit(midnight))
            .filter(dirty_condition()))
    cx, cy = mercator_cell(F.col("latitude"), F.col("longitude"), zoom, HEAT_PX)
    age = F.date_diff(F.lit(start), utc_date("upload_date"))
    per_age = past.groupBy(cx.alias("cx"), cy.alias("cy"), age.alias("age")).count()
    keep = 0.5 ** (1.0 / half_life)
    trend = _trend(per_age, keep).select(F.struct("*")).scalar()
    cells = per_age.groupBy("cx", "cy").agg(
        F.sum(F.col("count") * F.pow(F.lit(keep), F.col("age"))).alias("recent"))
    ahead = F.explode(F.array(*[F.struct(F.lit(d).alias("x"),
                                         F.lit(start + timedelta(days=d)).alias("day"))
                                for d in range(FORECAST_DAYS)]))
    level = F.greatest(F.lit(0.0), F.col("trend.mean") + F.col("trend.slope")
                       * (F.col("ahead.x") - F.col("trend.centre")))
    return (cells.select("cx", "cy", "recent", trend.alias("trend"), ahead.alias("ahead"))
            .select("cx", "cy", "ahead.day",
                    (F.col("recent") / F.col("trend.total") * level).alias("expected")))
