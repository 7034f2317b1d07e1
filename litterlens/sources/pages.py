"""Sorted results that clients read page by page.

A result is sorted once and written as files that follow each other, with an index of the
ranks each file holds. A page then costs one or two files, however long the result is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterlens.sources.store import ReportStore

PAGE_ROWS = 50


def write_ranked(df: DataFrame, order: list[Column], store: ReportStore, name: str) -> str:
    """Write ``df`` in ``order`` (a total one) as the new result ``name``. It shows once its
    index is written, after all rows."""
    path = store.new_snapshot(name)
    df.sort(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{path}_files/rows")
    files = (store.spark.read.parquet(f"{path}_files/rows").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min("_place").alias("place"), F.count(F.lit(1)).alias("rows")))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    index = files.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    return store.write_snapshot(name, index.coalesce(1), path=path)


def read_page(store: ReportStore, name: str, page: int = 1, rows: int = PAGE_ROWS) -> DataFrame:
    """Page ``page`` (from 1) of the newest result ``name``, with each row's ``rank`` in the
    whole result. Pages beyond the end are empty."""
    spark, path, first = store.spark, store.latest_snapshot(name), (page - 1) * rows
    holding = spark.read.parquet(path).filter(
        (F.col("start") < first + rows) & (F.col("start") + F.col("rows") > first)).orderBy("place").collect()
    found = spark.read.parquet(*([f.file for f in holding] or [f"{path}_files/rows"]))
    start = F.lit(None)
    for f in holding:
        start = F.when(F.col("_place") >= f.place, f.start - f.place).otherwise(start)
    ranked = found.withColumn("rank", (F.col("_place") + start + 1).cast("int"))
    wanted = F.lit(False) if not holding else F.col("rank").between(first + 1, first + rows)
    return ranked.filter(wanted).drop("_place").orderBy("rank")
