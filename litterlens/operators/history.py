"""The dashboard as it stood at the end of each past day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterlens.functions.text import parse_number
from litterlens.functions.time import utc_date
from litterlens.operators.classify import automatic_label
from litterlens.operators.edits import valid_label_edit

COUNTS = ("total", "n_clean", "n_dirty", "n_unlabelled", "agree", "geolocated")


def _replaced(reports: DataFrame, edits: DataFrame, stored: Column) -> DataFrame:
    """The days on which an edit changed what a report holds: ``day``, ``automatic``,
    ``old`` and ``new``. ``edits`` has ``id``, ``seq``, ``edited_on`` and ``value``.

    An edit counts from its day on, at the earliest from the report's upload, unless one
    with a higher ``seq`` counts already. Edits are reduced to one per id and day before
    reports are joined, so an id edited a million times stays a few rows."""
    latest = edits.groupBy("id", "edited_on").agg(F.max(F.struct("seq", "value")).alias("edit"))
    days = (latest.join(reports.select("id", "uploaded_on", "automatic", stored.alias("stored")), "id")
            .groupBy("id", F.greatest("edited_on", "uploaded_on").alias("day"))
            .agg(F.max("edit").alias("edit"), F.first("automatic").alias("automatic"),
                 F.first("stored").alias("stored")))
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before")
    return (days.withColumn("before", F.max("edit").over(earlier))
            .where(before.isNull() | (F.col("edit.seq") > F.col("before.seq")))
            .select("day", "automatic", F.when(before.isNull(), F.col("stored"))
                    .otherwise(F.col("before.value")).alias("old"), F.col("edit.value").alias("new")))


def _changes(rows: DataFrame, **counts: Column) -> DataFrame:
    """Sum of each change per day; counts that are not named stay as they are."""
    return rows.groupBy("day").agg(*[F.sum(counts.get(name, F.lit(0)).cast("long")).alias(name)
                                     for name in COUNTS])


def _label_counts(label: Column) -> dict[str, Column]:
    return {"n_clean": label.eqNullSafe("clean").cast("long"),
            "n_dirty": label.eqNullSafe("dirty").cast("long"),
            "n_unlabelled": label.isNull().cast("long"),
            "agree": label.eqNullSafe(F.col("automatic")).cast("long")}


def dashboard_history(store: DataFrame, annotation_edits: DataFrame, location_edits: DataFrame,
                      until: date) -> DataFrame:
    """One row per UTC date from the first upload to ``until``: reports, their labels,
    agreement with the rules and how many are on the map, as known at the end of that day.

    Each report adds to the counts of its upload day and each edit moves counts on its own
    day; running totals over the days give the history, so no report is counted again for
    every day that it existed."""
    reports = store.select(
        "id", utc_date("upload_date").alias("uploaded_on"), automatic_label().alias("automatic"),
        "manual_label", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"))
    edited_on = utc_date("edited_at").alias("edited_on")
    label = F.col("manual_label")
    labels = _replaced(reports, annotation_edits.where(valid_label_edit()).select(
        "id", "seq", edited_on, F.when(label != "unknown", label).alias("value")), label)
    on_map = (parse_number(F.col("latitude")).isNotNull() & parse_number(F.col("longitude")).isNotNull())
    places = _replaced(reports, location_edits.select("id", "seq", edited_on, on_map.alias("value")),
                       F.col("located"))
    old, new = _label_counts(F.col("old")), _label_counts(F.col("new"))
    changes = (_changes(reports.withColumnRenamed("uploaded_on", "day"), total=F.lit(1),
                        geolocated=F.col("located"), **_label_counts(label))
               .union(_changes(labels, **{name: new[name] - old[name] for name in new}))
               .union(_changes(places, geolocated=F.col("new").cast("long") - F.col("old").cast("long")))
               .where(F.col("day") <= F.lit(until)))
    # One row per day is left from here on.
    daily = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in COUNTS])
    days = daily.agg(F.min("day").alias("first")).select(
        F.explode(F.sequence("first", F.lit(until))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, "day", "left").select(
        F.col("day").alias("date"),
        *[F.sum(F.coalesce(F.col(name), F.lit(0))).over(so_far).alias(name) for name in COUNTS])
