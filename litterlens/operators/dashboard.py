"""Dashboard indicators: counts, rates, activity, histogram, top lists.

Scalar indicators are conditional counts folded into a single aggregate, so the
store is scanned once with a map-side partial aggregate and a one-row final
merge. Grouped outputs aggregate before the shuffle; ranked outputs use a
bounded top-k or a distributed global rank (never a single-task window over
all rows).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterlens.functions.ordering import top_k_ranked, with_global_rank
from litterlens.functions.rounding import percent, rate, round_half_even
from litterlens.functions.time import period_cutoff, ts_lit, utc_date, utc_day_bounds
from litterlens.operators.classify import (LABELS, RULE_LABEL_SQL, automatic_label, label_from_score,
                                           rule_score)
from litterlens.operators.evaluation import class_counts, unrounded_metrics
from litterlens.operators.filters import UNLABELLED, filter_label_gallery
from litterlens.sources.tables import IMAGE_FIELDS

MANUAL_DOMAIN = ("clean", "dirty", UNLABELLED)
UNLOCATED = "Non localisé"
MIB = 1024 * 1024


def _count_if(cond):
    return F.count_if(cond).cast("long")


def _labelled_counts(df: DataFrame, domain: tuple[str, ...], key) -> DataFrame:
    """Counts for every label of a fixed domain, 0 when absent, from a single
    aggregate (one column per label) unpivoted to rows."""
    wide = df.agg(*[_count_if(key == F.lit(v)).alias(f"c{i}") for i, v in enumerate(domain)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("label"), F.col(f"c{i}").alias("count"))
        for i, v in enumerate(domain)])).alias("r")).select("r.label", "r.count")


def total_count(images: DataFrame) -> DataFrame:
    return images.agg(F.count(F.lit(1)).cast("long").alias("total"))


def manual_label_counts(images: DataFrame) -> DataFrame:
    """Count per manual label with NULL as 'non_annotee'; all three labels present."""
    key = F.coalesce(F.col("manual_label"), F.lit(UNLABELLED))
    return _labelled_counts(images, MANUAL_DOMAIN, key)


def automatic_label_counts(images: DataFrame) -> DataFrame:
    """Count per rule label, only labels that occur."""
    return (images.select(automatic_label().alias("label")).groupBy("label")
            .agg(F.count(F.lit(1)).cast("long").alias("count")))


def source_counts(images: DataFrame) -> DataFrame:
    return images.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("count"))


def _geolocated():
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def geolocation_rate(images: DataFrame) -> DataFrame:
    agg = images.agg(_count_if(_geolocated()).alias("geolocated"),
                     F.count(F.lit(1)).cast("long").alias("total"))
    return agg.withColumn("rate", rate(F.col("geolocated"), F.col("total")))


def annotation_rate(images: DataFrame) -> DataFrame:
    agg = images.agg(F.count("manual_label").cast("long").alias("labelled"),
                     F.count(F.lit(1)).cast("long").alias("total"))
    return agg.withColumn("rate", rate(F.col("labelled"), F.col("total")))


def accuracy(images: DataFrame) -> DataFrame:
    """Agreement of rule and human labels over labelled rows."""
    agg = images.agg(
        F.count("manual_label").cast("long").alias("labelled"),
        _count_if(F.col("manual_label") == automatic_label()).alias("agree"))
    return agg.withColumn("accuracy", percent(F.col("agree"), F.col("labelled")))


def week_activity(images: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of the last 7 × 24 hours (no upper bound) and their daily mean."""
    cutoff = period_cutoff(as_of, "week")
    agg = images.agg(_count_if(F.col("upload_date") >= ts_lit(cutoff)).alias("week_count"))
    return agg.withColumn("per_day", round_half_even(F.col("week_count") / F.lit(7.0), 1))


def today_count(images: DataFrame, as_of: datetime) -> DataFrame:
    start, end = utc_day_bounds(as_of)
    today = (F.col("upload_date") >= ts_lit(start)) & (F.col("upload_date") < ts_lit(end))
    return images.agg(_count_if(today).alias("today"))


def stats_summary(images: DataFrame) -> DataFrame:
    """Total and both label-count maps in one aggregate; labels with no rows are
    omitted and empty input gives total 0 with empty maps."""
    return stats_of(images.select("manual_label", automatic_label().alias("automatic_label")),
                    _count_if)


def stats_of(reports: DataFrame, count: Callable[[Column], Column]) -> DataFrame:
    """``stats_summary`` of rows with ``manual_label`` and ``automatic_label``. ``count`` makes
    the aggregate that counts the reports meeting a condition."""
    manual = F.coalesce(F.col("manual_label"), F.lit(UNLABELLED))
    auto = F.col("automatic_label")
    aggs = [count(F.lit(True)).alias("total")]
    aggs += [count(manual == F.lit(v)).alias(f"m_{v}") for v in MANUAL_DOMAIN]
    aggs += [count(auto == F.lit(v)).alias(f"a_{v}") for v in LABELS]
    wide = reports.agg(*aggs)

    def as_map(prefix, domain):
        entries = F.array(*[F.struct(F.lit(v).alias("key"), F.col(f"{prefix}{v}").alias("value"))
                            for v in domain])
        kept = F.filter(entries, lambda e: e["value"] > 0)
        return F.map_from_entries(kept)

    return wide.select("total", as_map("m_", MANUAL_DOMAIN).alias("manual"),
                       as_map("a_", LABELS).alias("automatic"))


def dashboard_kpis(images: DataFrame, as_of: datetime) -> DataFrame:
    """Every scalar dashboard indicator in one row, from one aggregate."""
    return kpis_of(images.select("manual_label", automatic_label().alias("automatic_label"),
                                 _geolocated().alias("located"), "upload_date"), as_of, _count_if)


def kpis_of(reports: DataFrame, as_of: datetime, count: Callable[[Column], Column]) -> DataFrame:
    """``dashboard_kpis`` of rows with ``manual_label``, ``automatic_label``, ``located`` and
    ``upload_date``. ``count`` makes the aggregate that counts the reports meeting a
    condition."""
    manual, auto, moment = F.col("manual_label"), F.col("automatic_label"), F.col("upload_date")
    week_cut = period_cutoff(as_of, "week")
    start, end = utc_day_bounds(as_of)
    wide = reports.agg(
        count(F.lit(True)).alias("total"), count(manual == "clean").alias("n_clean"),
        count(manual == "dirty").alias("n_dirty"), count(manual.isNull()).alias("n_unlabelled"),
        count(F.col("located")).alias("_geo"), count(manual == auto).alias("_agree"),
        count(moment >= ts_lit(week_cut)).alias("week_count"),
        count((moment >= ts_lit(start)) & (moment < ts_lit(end))).alias("today_count"),
        *class_counts(manual, auto, count))
    labelled = F.col("n_clean") + F.col("n_dirty")
    ratios = {
        "geolocation_rate": F.try_divide(F.lit(100.0) * F.col("_geo"), F.col("total")),
        "annotation_rate": F.try_divide(F.lit(100.0) * labelled, F.col("total")),
        "accuracy": F.try_divide(F.lit(100.0) * F.col("_agree"), labelled),
        "week_per_day": F.col("week_count") / F.lit(7.0),
    }
    for c in ("clean", "dirty"):
        for k, v in unrounded_metrics(c).items():
            ratios[f"{c}_{k}"] = v * F.lit(100.0)
    raw = wide.select("*", *[F.coalesce(v, F.lit(0.0)).alias(f"_r_{k}") for k, v in ratios.items()])
    order = ["total", "n_clean", "n_dirty", "n_unlabelled", "geolocation_rate", "annotation_rate",
             "accuracy", "week_count", "week_per_day", "today_count"] + [
        f"{c}_{m}" for c in ("clean", "dirty") for m in ("precision", "recall", "f1")]
    return raw.select(*[round_half_even(F.col(f"_r_{k}"), 1).alias(k) if k in ratios else k
                        for k in order])


def file_size_histogram(images: DataFrame, n: int = 15) -> DataFrame:
    """Equal-width histogram of file sizes in MiB between the smallest and the
    largest file; bins are half-open except the last, empty bins are kept and
    empty input gives no rows. Two passes: a min/max aggregate used as scalar
    subqueries, then a partial-aggregated count per bin."""
    sizes = images.select((F.col("file_size") / F.lit(float(MIB))).alias("s"))
    bounds = sizes.agg(F.min("s").alias("mn"), F.max("s").alias("mx"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    edges = (bounds.filter(F.col("mn").isNotNull())
             .select(lo.alias("lo"), ((hi - lo) / F.lit(float(n))).alias("w")))
    lo_s = edges.select("lo").scalar()
    w_s = edges.select("w").scalar()

    staged = sizes.select("s", lo_s.alias("lo"), w_s.alias("w"))
    s, lo, w = F.col("s"), F.col("lo"), F.col("w")

    def edge(k):
        return lo + k.cast("double") * w

    staged = staged.withColumn(
        "g", F.least(F.greatest(F.floor((s - lo) / w), F.lit(0)), F.lit(n - 1)).cast("int"))
    g = F.col("g")
    for _ in range(2):  # correct the float guess down, then up, against the exact edges
        staged = staged.withColumn("g", F.when((g >= 1) & (edge(g) > s), g - 1).otherwise(g))
    for _ in range(2):
        staged = staged.withColumn(
            "g", F.when((g + 1 <= n - 1) & (edge(g + 1) <= s), g + 1).otherwise(g))
    counts = (staged.select(F.col("g").alias("bin")).groupBy("bin")
              .agg(F.count(F.lit(1)).alias("count")))
    spark = images.sparkSession
    bins = (spark.range(n).select(F.col("id").cast("int").alias("bin"), lo_s.alias("lo"),
                                  w_s.alias("w"))
            .filter(F.col("lo").isNotNull()))
    lo_mb = F.col("lo") + F.col("bin").cast("double") * F.col("w")
    hi_mb = F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("w")
    return (bins.join(counts, "bin", "left")
            .select("bin", lo_mb.alias("lo_mb"), hi_mb.alias("hi_mb"),
                    F.concat_ws("-", F.format_string("%.1f", round_half_even(lo_mb, 1)),
                                F.format_string("%.1f", round_half_even(hi_mb, 1))).alias("label"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def daily_timeline(images: DataFrame, days: int = 30) -> DataFrame:
    """Counts for the latest ``days`` UTC dates that have rows, oldest first
    (``pos`` 1). No cut-off against the clock and no gap filling."""
    per_day = images.groupBy(utc_date("upload_date").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("count"))
    latest = per_day.orderBy(F.col("date").desc()).limit(days)
    return latest.withColumn("pos", F.row_number().over(Window.orderBy("date")).cast("int"))


def top_locations(images: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent addresses as stored; unlocated rows compete as
    'Non localisé'. Ties by address in binary order."""
    key = F.coalesce(F.col("location_address"), F.lit(UNLOCATED)).alias("address")
    counts = images.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("count"))
    return top_k_ranked(counts, [F.col("count").desc(), F.col("address").asc()], k)


def brightness_series(images: DataFrame, k: int = 100) -> DataFrame:
    """Brightness of the ``k`` highest ids, numbered from 1 for the newest."""
    rows = images.filter(F.col("brightness").isNotNull()).select("id", "brightness")
    top = top_k_ranked(rows, [F.col("id").desc()], k, name="n")
    return top.select("n", "id", "brightness")


def recent_images(images: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` highest ids whatever their dates, all columns plus rank."""
    return top_k_ranked(images.select(*IMAGE_FIELDS), [F.col("id").desc()], k)


def gallery(images: DataFrame, label: str | None = None) -> DataFrame:
    """All reports passing the gallery filter, ranked by id descending, no limit."""
    kept = filter_label_gallery(images.select(*IMAGE_FIELDS), label)
    return with_global_rank(kept, [F.col("id").desc()])


def lookup_image(images: DataFrame, ids: list[int]) -> DataFrame:
    """Stored rows for a list of ids; unknown ids give nothing and repeats once.
    The id list is a request parameter, so it is a small literal IN filter that
    reaches the Parquet reader."""
    wanted = sorted({int(i) for i in ids})
    return images.select(*IMAGE_FIELDS).filter(F.col("id").isin(wanted))


def lookup_images(images: DataFrame, ids: DataFrame) -> DataFrame:
    """The set form of ``lookup_image`` for an id table of any size: a left semi join."""
    return images.select(*IMAGE_FIELDS).join(ids.select("id").distinct(), "id", "left_semi")


def daily_label_trend(images: DataFrame) -> DataFrame:
    """Per UTC date: totals by manual and rule label and the dirty share
    (manual dirty, or unlabelled and dirty by rule)."""
    manual = F.col("manual_label")
    auto = F.col("_auto")
    dirty = (manual == "dirty") | (manual.isNull() & (auto == "dirty"))
    per_day = (images.select(utc_date("upload_date").alias("date"), "manual_label",
                             automatic_label().alias("_auto"))
               .groupBy("date")
               .agg(F.count(F.lit(1)).cast("long").alias("total"),
                    _count_if(manual == "clean").alias("manual_clean"),
                    _count_if(manual == "dirty").alias("manual_dirty"),
                    _count_if(manual.isNull()).alias("unlabelled"),
                    _count_if(auto == "clean").alias("auto_clean"),
                    _count_if(auto == "dirty").alias("auto_dirty"),
                    _count_if(auto == "unknown").alias("auto_unknown"),
                    _count_if(dirty).alias("_dirty")))
    return per_day.withColumn("dirty_pct", percent(F.col("_dirty"), F.col("total"))).drop("_dirty")


def stale_unlabelled(images: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Review queue for annotators: reports without a human label uploaded
    before ``as_of`` minus ``days`` days, most suspicious first (highest rule
    score), then oldest first, then by id."""
    cutoff = as_of - timedelta(days=days)
    score = rule_score()
    queue = (images.filter(F.col("manual_label").isNull()
                           & (F.col("upload_date") < ts_lit(cutoff)))
             .select("id", "upload_date", score.alias("score"),
                     label_from_score(score).alias("automatic_label"),
                     F.col("location_address").alias("address")))
    return with_global_rank(queue, [F.col("score").desc(), F.col("upload_date").asc(),
                                    F.col("id").asc()])


def risk_zones(images: DataFrame, k: int = 10) -> DataFrame:
    """Addresses ranked by report count with their share of dirty reports."""
    manual = F.col("manual_label")
    dirty = (manual == "dirty") | (manual.isNull() & (automatic_label() == "dirty"))
    per_place = (images.filter(F.col("location_address").isNotNull())
                 .groupBy(F.col("location_address").alias("address"))
                 .agg(F.count(F.lit(1)).cast("long").alias("reports"),
                      _count_if(dirty).alias("dirty_reports")))
    top = top_k_ranked(per_place, [F.col("reports").desc(), F.col("address").asc()], k)
    return top.select("address", "reports", "dirty_reports",
                      percent(F.col("dirty_reports"), F.col("reports")).alias("dirty_pct"), "rank")


# DuckDB statements of the expected results (as_of 2025-09-28 12:00:00 UTC).
# Percentages round like Python through printf on the exact binary value.
def _pct_sql(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} > 0 THEN CAST(printf('%.1f', 100 * ({part}) / ({whole})) "
            f"AS DOUBLE) ELSE 0.0 END")


def _rate_sql(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} > 0 THEN CAST(printf('%.1f', {part} / {whole} * 100) "
            f"AS DOUBLE) ELSE 0.0 END")


def _auto() -> str:
    return RULE_LABEL_SQL


TOTAL_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total FROM images"

MANUAL_LABEL_COUNTS_SQL = """
SELECT d.label, CAST(count(i.id) AS BIGINT) AS count
FROM (VALUES ('clean'), ('dirty'), ('non_annotee')) AS d(label)
LEFT JOIN images i ON coalesce(i.manual_label, 'non_annotee') = d.label
GROUP BY d.label"""

AUTOMATIC_LABEL_COUNTS_SQL = f"""
SELECT {_auto()} AS label, CAST(count(*) AS BIGINT) AS count FROM images GROUP BY 1"""

SOURCE_COUNTS_SQL = "SELECT source, CAST(count(*) AS BIGINT) AS count FROM images GROUP BY source"

GEOLOCATION_RATE_SQL = f"""
SELECT geolocated, total, {_rate_sql('geolocated', 'total')} AS rate FROM (
  SELECT CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT)
         AS geolocated, CAST(count(*) AS BIGINT) AS total FROM images)"""

ANNOTATION_RATE_SQL = f"""
SELECT labelled, total, {_rate_sql('labelled', 'total')} AS rate FROM (
  SELECT CAST(count(manual_label) AS BIGINT) AS labelled, CAST(count(*) AS BIGINT) AS total
  FROM images)"""

ACCURACY_SQL = f"""
SELECT labelled, agree, {_pct_sql('agree', 'labelled')} AS accuracy FROM (
  SELECT CAST(count(manual_label) AS BIGINT) AS labelled,
         CAST(count(*) FILTER (WHERE manual_label = {_auto()}) AS BIGINT) AS agree
  FROM images)"""

WEEK_ACTIVITY_SQL = """
SELECT week_count, CAST(printf('%.1f', week_count / 7) AS DOUBLE) AS per_day FROM (
  SELECT CAST(count(*) FILTER (WHERE upload_date >= TIMESTAMPTZ '2025-09-21 12:00:00+00')
         AS BIGINT) AS week_count FROM images)"""

TODAY_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE upload_date >= TIMESTAMPTZ '2025-09-28 00:00:00+00'
                             AND upload_date < TIMESTAMPTZ '2025-09-29 00:00:00+00') AS BIGINT)
       AS today FROM images"""

DAILY_TIMELINE_SQL = """
SELECT date, count, CAST(row_number() OVER (ORDER BY date) AS INT) AS pos FROM (
  SELECT CAST(timezone('UTC', upload_date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS count
  FROM images GROUP BY 1 ORDER BY 1 DESC LIMIT 30)"""

TOP_LOCATIONS_SQL = """
SELECT address, count, CAST(rank AS INT) AS rank FROM (
  SELECT address, count, row_number() OVER (ORDER BY count DESC, address COLLATE "C") AS rank
  FROM (SELECT coalesce(location_address, 'Non localisé') AS address,
               CAST(count(*) AS BIGINT) AS count FROM images GROUP BY 1))
WHERE rank <= 10"""

BRIGHTNESS_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INT) AS n, id, brightness
FROM images WHERE brightness IS NOT NULL ORDER BY id DESC LIMIT 100"""

RECENT_IMAGES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY id DESC) AS INT) AS rank
FROM images ORDER BY id DESC LIMIT 6"""

GALLERY_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY id DESC) AS INT) AS rank FROM images"""

LOOKUP_IMAGE_SQL = "SELECT * FROM images WHERE id = (SELECT min(id) FROM images)"

DAILY_LABEL_TREND_SQL = f"""
SELECT date, total, manual_clean, manual_dirty, unlabelled, auto_clean, auto_dirty, auto_unknown,
       {_pct_sql('dirty', 'total')} AS dirty_pct FROM (
  SELECT CAST(timezone('UTC', upload_date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE manual_label = 'clean') AS BIGINT) AS manual_clean,
    CAST(count(*) FILTER (WHERE manual_label = 'dirty') AS BIGINT) AS manual_dirty,
    CAST(count(*) FILTER (WHERE manual_label IS NULL) AS BIGINT) AS unlabelled,
    CAST(count(*) FILTER (WHERE auto = 'clean') AS BIGINT) AS auto_clean,
    CAST(count(*) FILTER (WHERE auto = 'dirty') AS BIGINT) AS auto_dirty,
    CAST(count(*) FILTER (WHERE auto = 'unknown') AS BIGINT) AS auto_unknown,
    CAST(count(*) FILTER (WHERE manual_label = 'dirty'
                          OR (manual_label IS NULL AND auto = 'dirty')) AS BIGINT) AS dirty
  FROM (SELECT *, {_auto()} AS auto FROM images) GROUP BY 1)"""

RISK_ZONES_SQL = f"""
SELECT address, reports, dirty_reports, {_pct_sql('dirty_reports', 'reports')} AS dirty_pct,
       CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY reports DESC, address COLLATE "C") AS rank FROM (
    SELECT location_address AS address, CAST(count(*) AS BIGINT) AS reports,
      CAST(count(*) FILTER (WHERE manual_label = 'dirty'
                            OR (manual_label IS NULL AND auto = 'dirty')) AS BIGINT)
        AS dirty_reports
    FROM (SELECT *, {_auto()} AS auto FROM images)
    WHERE location_address IS NOT NULL GROUP BY 1))
WHERE rank <= 10"""

FILE_SIZE_HISTOGRAM_SQL = """
WITH s AS (SELECT file_size / 1048576 AS s FROM images),
b AS (SELECT CASE WHEN min(s) = max(s) THEN min(s) - 0.5 ELSE min(s) END AS lo,
             CASE WHEN min(s) = max(s) THEN max(s) + 0.5 ELSE max(s) END AS hi FROM s),
e AS (SELECT lo, (hi - lo) / 15 AS w FROM b WHERE lo IS NOT NULL),
k AS (SELECT range AS k FROM range(1, 15)),
binned AS (
  SELECT (SELECT count(*) FROM k, e WHERE e.lo + k.k * e.w <= s.s) AS bin FROM s),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(r.range AS INT) AS bin, e.lo + r.range * e.w AS lo_mb,
       e.lo + (r.range + 1) * e.w AS hi_mb,
       printf('%.1f', e.lo + r.range * e.w) || '-' || printf('%.1f', e.lo + (r.range + 1) * e.w)
         AS label,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM e, range(0, 15) r LEFT JOIN counts c ON c.bin = r.range"""

SCAN_IMAGES_SQL = """
SELECT * FROM images
UNION ALL
SELECT id, filename, original_filename, filepath, source, upload_date,
       NULL::VARCHAR AS location_address, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude,
       NULL::DOUBLE AS location_accuracy, manual_label, file_size, width, height, avg_red,
       avg_green, avg_blue, brightness, contrast, edge_score, NULL::DOUBLE AS dark_ratio,
       NULL::DOUBLE AS bright_ratio
FROM images_legacy"""


def _metric_sql(c: str) -> str:
    """Precision, recall and F1 of class ``c`` from columns c_tp, c_fp, c_fn."""
    p = f"(CASE WHEN {c}_tp + {c}_fp > 0 THEN {c}_tp / ({c}_tp + {c}_fp) ELSE 0 END)"
    r = f"(CASE WHEN {c}_tp + {c}_fn > 0 THEN {c}_tp / ({c}_tp + {c}_fn) ELSE 0 END)"
    f1 = f"(CASE WHEN {p} + {r} > 0 THEN 2 * {p} * {r} / ({p} + {r}) ELSE 0 END)"
    return ", ".join(f"CAST(printf('%.1f', {v} * 100) AS DOUBLE) AS {c}_{name}"
                     for name, v in (("precision", p), ("recall", r), ("f1", f1)))


def _counts_sql(c: str) -> str:
    other = "dirty" if c == "clean" else "clean"
    return (f"count(*) FILTER (WHERE manual_label = '{c}' AND auto = '{c}') AS {c}_tp, "
            f"count(*) FILTER (WHERE manual_label = '{other}' AND auto = '{c}') AS {c}_fp, "
            f"count(*) FILTER (WHERE manual_label = '{c}' AND auto <> '{c}') AS {c}_fn")


DASHBOARD_KPIS_SQL = f"""
SELECT total, n_clean, n_dirty, n_unlabelled,
  {_pct_sql('geo', 'total')} AS geolocation_rate,
  {_pct_sql('n_clean + n_dirty', 'total')} AS annotation_rate,
  {_pct_sql('agree', 'n_clean + n_dirty')} AS accuracy,
  week_count, CAST(printf('%.1f', week_count / 7) AS DOUBLE) AS week_per_day, today_count,
  {_metric_sql('clean')}, {_metric_sql('dirty')}
FROM (
  SELECT CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE manual_label = 'clean') AS BIGINT) AS n_clean,
    CAST(count(*) FILTER (WHERE manual_label = 'dirty') AS BIGINT) AS n_dirty,
    CAST(count(*) FILTER (WHERE manual_label IS NULL) AS BIGINT) AS n_unlabelled,
    count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS geo,
    count(*) FILTER (WHERE manual_label = auto) AS agree,
    CAST(count(*) FILTER (WHERE upload_date >= TIMESTAMPTZ '2025-09-21 12:00:00+00') AS BIGINT)
      AS week_count,
    CAST(count(*) FILTER (WHERE upload_date >= TIMESTAMPTZ '2025-09-28 00:00:00+00'
                          AND upload_date < TIMESTAMPTZ '2025-09-29 00:00:00+00') AS BIGINT)
      AS today_count,
    {_counts_sql('clean')}, {_counts_sql('dirty')}
  FROM (SELECT *, {RULE_LABEL_SQL} AS auto FROM images))"""

STALE_UNLABELLED_SQL = f"""
SELECT id, upload_date, score, automatic_label, address,
       CAST(row_number() OVER (ORDER BY score DESC, upload_date, id) AS INT) AS rank
FROM (SELECT id, upload_date, location_address AS address,
        CAST(CAST(brightness < 105 AS INT) + CAST(contrast > 55 AS INT)
             + CAST(edge_score > 18 AS INT) + CAST(file_size > 750000 AS INT) AS INT) AS score,
        {RULE_LABEL_SQL} AS automatic_label
      FROM images
      WHERE manual_label IS NULL AND upload_date < TIMESTAMPTZ '2025-09-21 12:00:00+00')"""
