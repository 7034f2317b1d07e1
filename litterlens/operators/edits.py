"""Human corrections: label and location edit logs merged into the store.

Edits are append-only logs with a write sequence ``seq``. Per image id the
latest applicable edit wins, and a NULL it carries is a real new value (never a
fallback to the stored one). The latest edit per id is found with ``max_by``,
which aggregates partially on every partition before the shuffle, so an id
edited millions of times costs one partial row per partition, not one task.
The resolved edits (one row per edited id) are then joined to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.text import normalize_address, parse_number
from litterlens.sources.tables import IMAGE_FIELDS

LABEL_EDIT_VALUES = ("clean", "dirty", "unknown")


def valid_label_edit():
    return F.coalesce(F.col("manual_label").isin(*LABEL_EDIT_VALUES), F.lit(False))


def latest_label_edits(annotation_edits: DataFrame) -> DataFrame:
    """One row per id: the label set by its valid edit with the highest seq
    ('unknown' clears it to NULL)."""
    valid = annotation_edits.filter(valid_label_edit())
    latest = valid.groupBy("id").agg(F.max_by("manual_label", "seq").alias("_value"))
    return latest.select("id", F.when(F.col("_value") != "unknown", F.col("_value"))
                         .alias("_new_label"), F.lit(True).alias("_label_edited"))


def latest_location_edits(location_edits: DataFrame) -> DataFrame:
    """One row per id: the parsed location of its edit with the highest seq."""
    latest = location_edits.groupBy("id").agg(
        F.max_by(F.struct("latitude", "longitude", "location_address"), "seq").alias("_e"))
    return latest.select(
        "id",
        parse_number(F.col("_e.latitude")).alias("_new_lat"),
        parse_number(F.col("_e.longitude")).alias("_new_lng"),
        normalize_address(F.col("_e.location_address")).alias("_new_address"),
        F.lit(True).alias("_location_edited"))


def apply_annotations(store: DataFrame, annotation_edits: DataFrame) -> DataFrame:
    """Per stored id, the resulting manual label and whether an edit applied."""
    merged = store.select("id", "manual_label").join(
        latest_label_edits(annotation_edits), "id", "left")
    edited = F.coalesce(F.col("_label_edited"), F.lit(False))
    return merged.select("id", F.when(edited, F.col("_new_label"))
                         .otherwise(F.col("manual_label")).alias("manual_label"),
                         edited.alias("edited"))


def apply_locations(store: DataFrame, location_edits: DataFrame) -> DataFrame:
    """Per stored id, the resulting latitude, longitude and address (replaced
    together, NULLs included), the untouched accuracy, and whether edited."""
    merged = store.select("id", "latitude", "longitude", "location_address",
                          "location_accuracy").join(latest_location_edits(location_edits), "id",
                                                    "left")
    edited = F.coalesce(F.col("_location_edited"), F.lit(False))
    return merged.select(
        "id",
        F.when(edited, F.col("_new_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(edited, F.col("_new_lng")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(edited, F.col("_new_address")).otherwise(F.col("location_address"))
        .alias("location_address"),
        "location_accuracy", edited.alias("edited"))


def current_state(store: DataFrame, annotation_edits: DataFrame,
                  location_edits: DataFrame) -> DataFrame:
    """Every stored row with both edit logs applied (all stored columns).
    Both resolved-edit tables join the store on id in the same plan."""
    merged = (store.select(*IMAGE_FIELDS)
              .join(latest_label_edits(annotation_edits), "id", "left")
              .join(latest_location_edits(location_edits), "id", "left"))
    label_edited = F.coalesce(F.col("_label_edited"), F.lit(False))
    loc_edited = F.coalesce(F.col("_location_edited"), F.lit(False))
    replaced = {
        "manual_label": F.when(label_edited, F.col("_new_label")).otherwise(F.col("manual_label")),
        "latitude": F.when(loc_edited, F.col("_new_lat")).otherwise(F.col("latitude")),
        "longitude": F.when(loc_edited, F.col("_new_lng")).otherwise(F.col("longitude")),
        "location_address": F.when(loc_edited, F.col("_new_address"))
        .otherwise(F.col("location_address")),
    }
    return merged.select(*[replaced[n].alias(n) if n in replaced else F.col(n)
                           for n in IMAGE_FIELDS])


def invalid_edits(store: DataFrame, annotation_edits: DataFrame,
                  location_edits: DataFrame) -> DataFrame:
    """Edits that cannot apply, with the first failing reason: 'unknown_id'
    (id not stored) or 'bad_label' (label edit outside clean/dirty/unknown)."""
    known = store.select("id", F.lit(True).alias("_known"))
    labels = (annotation_edits.dropDuplicates(["seq"])
              .select(F.lit("annotation").alias("log"), "seq", "id",
                      (~valid_label_edit()).alias("_bad_label")))
    places = (location_edits.dropDuplicates(["seq"])
              .select(F.lit("location").alias("log"), "seq", "id",
                      F.lit(False).alias("_bad_label")))
    both = labels.unionByName(places).join(known, "id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_id"))
              .when(F.col("_bad_label"), F.lit("bad_label")))
    return (both.select("log", "seq", "id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# DuckDB statements of the expected results.
_STORE_SQL = """(SELECT id, manual_label, latitude, longitude, location_address, location_accuracy
  FROM images
  UNION ALL
  SELECT id, manual_label, NULL, NULL, NULL, NULL FROM images_legacy)"""

# Number parsing as Python's float(): strip white space, accept decimal forms
# with single underscores between digits, inf/infinity/nan; NaN becomes NULL.
SPACE_SQL = ("[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
             "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{SPACE_SQL}+|{SPACE_SQL}+$', '', 'g')"


def number_sql(col: str) -> str:
    t = strip_sql(col)
    digits = "[0-9](_?[0-9])*"
    pattern = (f"^[+-]?({digits}(\\.({digits})?)?|\\.{digits})([eE][+-]?{digits})?$")
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL "
            f"WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
            f"THEN CASE WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END "
            f"ELSE NULL END")


APPLY_ANNOTATIONS_SQL = f"""
WITH e AS (SELECT DISTINCT seq, id, manual_label FROM annotation_edits
           WHERE manual_label IN ('clean', 'dirty', 'unknown')),
latest AS (SELECT id, arg_max(manual_label, seq) AS v FROM e GROUP BY id)
SELECT s.id, CASE WHEN l.id IS NULL THEN s.manual_label
                  WHEN l.v = 'unknown' THEN NULL ELSE l.v END AS manual_label,
       l.id IS NOT NULL AS edited
FROM {_STORE_SQL} s LEFT JOIN latest l ON s.id = l.id"""

APPLY_LOCATIONS_SQL = f"""
WITH picked AS (SELECT id, arg_max({{'la': latitude, 'lo': longitude, 'ad': location_address}},
                                   seq) AS e
                FROM (SELECT DISTINCT seq, id, latitude, longitude, location_address
                      FROM location_edits) GROUP BY id),
latest AS (SELECT id, e.la AS la, e.lo AS lo, e.ad AS ad FROM picked),
parsed AS (SELECT id, {number_sql('la')} AS lat, {number_sql('lo')} AS lng,
                  nullif({strip_sql('ad')}, '') AS addr FROM latest)
SELECT s.id,
  CASE WHEN p.id IS NULL THEN s.latitude ELSE p.lat END AS latitude,
  CASE WHEN p.id IS NULL THEN s.longitude ELSE p.lng END AS longitude,
  CASE WHEN p.id IS NULL THEN s.location_address ELSE p.addr END AS location_address,
  s.location_accuracy, p.id IS NOT NULL AS edited
FROM {_STORE_SQL} s LEFT JOIN parsed p ON s.id = p.id"""

INVALID_EDITS_SQL = f"""
WITH ids AS (SELECT id FROM {_STORE_SQL}),
a AS (SELECT DISTINCT 'annotation' AS log, seq, id, manual_label FROM annotation_edits),
l AS (SELECT DISTINCT 'location' AS log, seq, id FROM location_edits)
SELECT log, seq, id, 'unknown_id' AS reason FROM a WHERE id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT log, seq, id, 'bad_label' FROM a
WHERE id IN (SELECT id FROM ids)
  AND (manual_label IS NULL OR manual_label NOT IN ('clean', 'dirty', 'unknown'))
UNION ALL
SELECT log, seq, id, 'unknown_id' FROM l WHERE id NOT IN (SELECT id FROM ids)"""
