"""Display texts of the gallery and detail pages, as columns per report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.rounding import fixed_text
from litterlens.functions.text import format_address as address_text
from litterlens.functions.text import format_size as size_text
from litterlens.functions.time import utc_date, utc_text

NO_ADDRESS = "non renseignee"  # shown when a report has no address
NO_GPS = "non renseigne"       # shown when a report lacks a coordinate
TIMES = "×"               # multiplication sign between width and height


def format_size(images: DataFrame) -> DataFrame:
    return images.select("id", size_text("file_size").alias("size_text"))


def format_dates(images: DataFrame) -> DataFrame:
    second = utc_text("upload_date", "yyyy-MM-dd HH:mm:ss")
    return images.select("id", second.alias("second_text"),
                         F.substring(second, 1, 16).alias("minute_text"),
                         F.substring(second, 1, 10).alias("day_text"),
                         utc_date("upload_date").alias("day"))


def format_details(images: DataFrame) -> DataFrame:
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    gps = F.when(both, F.concat(fixed_text(F.col("latitude"), 4), F.lit(", "),
                                fixed_text(F.col("longitude"), 4))).otherwise(F.lit(NO_GPS))
    return images.select(
        "id", F.coalesce(F.col("location_address"), F.lit(NO_ADDRESS)).alias("address_text"),
        gps.alias("gps_text"),
        F.rint(F.col("location_accuracy")).try_cast("long").alias("accuracy_m"),
        F.concat(F.col("width").cast("string"), F.lit(f" {TIMES} "), F.col("height").cast("string"),
                 F.lit(" px")).alias("dims_text"),
        size_text("file_size").alias("size_text"))


def format_address(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select("place_id", address_text(
        "house_number", "road", "suburb", "city", "town", "village", "postcode",
        "display_name").alias("address"))


# DuckDB statements of the expected results.
FORMAT_SIZE_SQL = """
SELECT id, CASE WHEN file_size >= 1048576 THEN printf('%.2f', file_size / 1048576) || ' Mo'
                ELSE printf('%.1f', file_size / 1024) || ' Ko' END AS size_text
FROM images"""

FORMAT_DATES_SQL = """
SELECT id, strftime(timezone('UTC', upload_date), '%Y-%m-%d %H:%M:%S') AS second_text,
       strftime(timezone('UTC', upload_date), '%Y-%m-%d %H:%M') AS minute_text,
       strftime(timezone('UTC', upload_date), '%Y-%m-%d') AS day_text,
       CAST(timezone('UTC', upload_date) AS DATE) AS day
FROM images"""

FORMAT_DETAILS_SQL = """
SELECT id, coalesce(location_address, 'non renseignee') AS address_text,
  CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
       THEN printf('%.4f', latitude) || ', ' || printf('%.4f', longitude)
       ELSE 'non renseigne' END AS gps_text,
  CAST(round_even(location_accuracy, 0) AS BIGINT) AS accuracy_m,
  CAST(width AS VARCHAR) || ' × ' || CAST(height AS VARCHAR) || ' px' AS dims_text,
  CASE WHEN file_size >= 1048576 THEN printf('%.2f', file_size / 1048576) || ' Mo'
       ELSE printf('%.1f', file_size / 1024) || ' Ko' END AS size_text
FROM images"""

FORMAT_ADDRESS_SQL = """
WITH g AS (
  SELECT place_id, display_name,
    nullif(house_number, '') AS hn, nullif(road, '') AS rd, nullif(suburb, '') AS sb,
    coalesce(nullif(city, ''), nullif(town, ''), nullif(village, '')) AS loc,
    nullif(postcode, '') AS pc FROM gazetteer),
h AS (SELECT *, coalesce(hn || ' ', '') || coalesce(rd, '') AS head FROM g),
s AS (SELECT *, head || CASE WHEN sb IS NULL THEN '' WHEN head <> '' THEN ', ' || sb ELSE sb END
                  AS s1 FROM h),
t AS (SELECT *, s1 || CASE WHEN loc IS NULL THEN '' WHEN s1 <> '' THEN ', ' || loc ELSE loc END
                  || CASE WHEN pc IS NULL THEN '' ELSE ' ' || pc END AS s2 FROM s)
SELECT place_id, CASE WHEN s2 <> '' THEN s2 ELSE display_name END AS address FROM t"""
