"""From raw upload posts and corpus folders to stored report rows.

Validation and parsing are Column expressions. Photos are decoded once per
distinct file, and only for rows that passed every metadata check: the file
table is semi-joined to the wanted paths first (Spark broadcasts the path set
only when its runtime size is under the broadcast threshold, and shuffles
otherwise), so the bytes of unrelated files are never decoded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.ordering import with_global_rank
from litterlens.functions.rounding import round_half_even
from litterlens.functions.text import (base_name, blank_to_null, has_image_extension,
                                       last_extension, name_suffix, normalize_address,
                                       parent_dir, parse_number, sanitize_filename)
from litterlens.functions.time import ts_lit, utc_date
from litterlens.operators.classify import automatic_label
from litterlens.operators.edits import number_sql as _number_sql
from litterlens.operators.edits import strip_sql as _strip_sql
from litterlens.operators.features import STAT_FIELDS, exif_gps, measure_files
from litterlens.sources.tables import IMAGE_FIELDS

UPLOAD_SOURCE = "upload"
UPLOAD_DIR = "uploads"
DATASET_DIR = "uploads/dataset"
ACCEPTED = "accepted"


def unique_submissions(submissions: DataFrame) -> DataFrame:
    """Exact repeated posts count once; copies share their submission_id."""
    return submissions.dropDuplicates(["submission_id"])


def metadata_reject_reason(files_known: Column | None = None) -> Column:
    """First failing metadata check of a post: 'no_file', 'bad_extension',
    'bad_label'; NULL when all pass. ``files_known`` adds 'path not stored'
    to 'no_file'."""
    no_file = (F.col("path").isNull() | F.col("filename").isNull()
               | (F.col("filename") == F.lit("")))
    if files_known is not None:
        no_file = no_file | ~F.coalesce(files_known, F.lit(False))
    label_ok = F.col("manual_label").isNull() | F.col("manual_label").isin("", "clean", "dirty")
    return (F.when(no_file, F.lit("no_file"))
            .when(~has_image_extension(F.col("filename")), F.lit("bad_extension"))
            .when(~label_ok, F.lit("bad_label")))


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """First reason a post must be rejected (NULL when accepted) and the label
    an accepted post stores ('' becomes NULL)."""
    subs = unique_submissions(submissions).withColumn("reject_reason", metadata_reject_reason())
    return subs.select("submission_id", "reject_reason",
                       F.when(F.col("reject_reason").isNull(), blank_to_null("manual_label"))
                       .alias("manual_label"))


def normalize_text(submissions: DataFrame) -> DataFrame:
    """Cleaned address (stripped, empty to NULL) and label ('' to NULL)."""
    return unique_submissions(submissions).select(
        "submission_id", normalize_address("location_address").alias("location_address"),
        blank_to_null("manual_label").alias("manual_label"))


def parse_coordinates(submissions: DataFrame) -> DataFrame:
    return unique_submissions(submissions).select(
        "submission_id", parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        parse_number("location_accuracy").alias("location_accuracy"))


def sanitize_filenames(submissions: DataFrame) -> DataFrame:
    subs = unique_submissions(submissions).filter(F.col("filename").isNotNull())
    return subs.select("submission_id", "filename",
                       sanitize_filename("filename").alias("safe_name"))


def token(*parts: Column) -> Column:
    """32-character hex storage token: a hash of the row key, so reruns and
    task retries give the same name."""
    return F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))


def upload_storage(safe_name: Column, submission_id: Column) -> dict[str, Column]:
    suffix = name_suffix(safe_name)
    filename = F.concat(token(F.lit("upload"), submission_id), suffix)
    filepath = F.concat(F.lit(UPLOAD_DIR + "/"), filename)
    return {"suffix": suffix, "filename": filename, "filepath": filepath,
            "thumbnail": F.concat(F.lit("/"), filepath)}


def corpus_storage(name: Column, source: Column, path: Column) -> dict[str, Column]:
    """Storage of an imported corpus file: 'uploads/dataset/<source>_<token>_<safe
    name>', with '<token><suffix>' standing in for a name with nothing left."""
    tok = token(F.lit("corpus"), source, path)
    safe = sanitize_filename(name)
    safe = F.when(safe != F.lit(""), safe).otherwise(F.concat(tok, name_suffix(name)))
    filename = F.concat(source, F.lit("_"), tok, F.lit("_"), safe)
    return {"filename": filename, "filepath": F.concat(F.lit(DATASET_DIR + "/"), filename)}


def storage_paths(submissions: DataFrame) -> DataFrame:
    """Storage name, path, thumbnail and suffix of every post that passes the
    metadata checks."""
    subs = (unique_submissions(submissions).withColumn("_reason", metadata_reject_reason())
            .filter(F.col("_reason").isNull())
            .withColumn("_safe", sanitize_filename("filename")))
    s = upload_storage(F.col("_safe"), F.col("submission_id"))
    return subs.select("submission_id", s["filename"].alias("filename"),
                       s["filepath"].alias("filepath"), s["thumbnail"].alias("thumbnail"),
                       s["suffix"].alias("suffix"))


def resolve_coordinates(submissions: DataFrame, exif_tags: DataFrame) -> DataFrame:
    """Submitted coordinates beat EXIF ones, separately for each axis."""
    subs = unique_submissions(submissions).select(
        "submission_id", "path", parse_number("latitude").alias("_lat"),
        parse_number("longitude").alias("_lng"))
    gps = exif_gps(exif_tags).select("path", F.col("latitude").alias("_elat"),
                                     F.col("longitude").alias("_elng"))
    joined = subs.join(gps, "path", "left")
    return joined.select("submission_id", F.coalesce("_lat", "_elat").alias("latitude"),
                         F.coalesce("_lng", "_elng").alias("longitude"))


# Wanted-path lists up to this size are written into the file scan as a literal
# IN filter, which the Parquet reader uses to skip row groups and pages.
INLINE_PATHS_MAX = 2_000
# Most paths a wanted-file list may hold to be broadcast to the file scan
# (about 100 MB of path text); larger lists are joined with a shuffle.
BROADCAST_PATHS_MAX = 1_000_000


class WantedPaths:
    """A list of file paths to read, measured once and then used to restrict
    the file table with the plan that suits its size: a literal IN filter
    pushed to the Parquet reader for a few thousand paths, a broadcast
    semi-join up to ``BROADCAST_PATHS_MAX``, a shuffled semi-join beyond.
    Photo bytes are only shuffled in the last case. The list is computed once
    and kept (persisted) for the count and the join; it is a pure function of
    its inputs, so a lost executor simply recomputes the same list."""

    def __init__(self, paths: DataFrame, materialised: bool = False):
        distinct = paths.select("path").filter(F.col("path").isNotNull()).distinct()
        self.paths = distinct if materialised else distinct.persist(StorageLevel.MEMORY_AND_DISK)
        self.count = self.paths.count()
        self.inline = ([r.path for r in self.paths.collect()]
                       if self.count <= INLINE_PATHS_MAX else None)

    def restrict(self, files: DataFrame,
                 columns: tuple[str, ...] = ("path", "content", "length")) -> DataFrame:
        source = files.select(*columns)
        if self.inline is not None:
            return source.filter(F.col("path").isin(self.inline))
        if self.count <= BROADCAST_PATHS_MAX:
            return source.join(F.broadcast(self.paths), "path", "left_semi")
        return source.join(self.paths, "path", "left_semi")


def restrict_files(files: DataFrame, wanted_paths: DataFrame,
                   columns: tuple[str, ...] = ("path", "content", "length")) -> DataFrame:
    """Rows of the file table whose path is in ``wanted_paths``."""
    return WantedPaths(wanted_paths).restrict(files, columns)


def _spread(chosen: DataFrame, files: DataFrame) -> DataFrame:
    """Spread a small selection evenly over the cores when the file scan has
    fewer partitions than the cluster has cores, so decoding uses all of them."""
    cores = chosen.sparkSession.sparkContext.defaultParallelism
    if files.select("path").rdd.getNumPartitions() < cores:
        return chosen.repartition(cores, "path")
    return chosen


def measure_wanted(files: DataFrame, wanted_paths: DataFrame) -> DataFrame:
    """Decode only the files whose path is wanted, each once."""
    return measure_files(_spread(restrict_files(files, wanted_paths), files))


def copy_media(files: DataFrame, targets: DataFrame) -> DataFrame:
    """(filepath, content, length) for each (path, filepath) target of a written
    table: the photo bytes under their storage path. Only the targets' files
    are read; the target list is broadcast to them when it holds at most
    ``BROADCAST_PATHS_MAX`` rows, else joined with a shuffle."""
    wanted = WantedPaths(targets, materialised=True)
    side = F.broadcast(targets) if targets.count() <= BROADCAST_PATHS_MAX else targets
    return wanted.restrict(files).join(side, "path").select("filepath", "content", "length")


def rounded_features() -> list[Column]:
    return [round_half_even(F.col(n), 2).alias(n) for n in STAT_FIELDS]


def assess_submissions(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Every unique post with its outcome ('accepted' or the first failing
    reason among no_file, bad_extension, bad_label, corrupt) and, when the photo
    decoded, its unrounded pixel statistics."""
    subs = unique_submissions(submissions)
    # Existence needs only the path column of the file table (a pruned scan);
    # photo bytes are read only for the posts that pass every metadata check.
    known = files.select("path", F.lit(True).alias("_known"))
    checked = (subs.join(known, "path", "left")
               .withColumn("_reason", metadata_reject_reason(F.col("_known"))).drop("_known"))
    passed = checked.filter(F.col("_reason").isNull()).select("path")
    measured = measure_wanted(files, passed)
    joined = checked.join(measured, "path", "left")
    outcome = F.coalesce(F.col("_reason"),
                         F.when(F.coalesce(F.col("error"), F.lit(True)), F.lit("corrupt")),
                         F.lit(ACCEPTED))
    return joined.withColumn("outcome", outcome).drop("_reason")


def submission_outcomes_daily(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC day of receipt and outcome, the number of unique posts."""
    assessed = assess_submissions(submissions, files)
    return (assessed.groupBy(utc_date("received_at").alias("date"), "outcome")
            .agg(F.count(F.lit(1)).cast("long").alias("count")))


def accepted_rows(assessed: DataFrame, exif_tags: DataFrame) -> DataFrame:
    """Stored-row columns (without id) for the accepted posts."""
    acc = assessed.filter(F.col("outcome") == ACCEPTED)
    gps = exif_gps(exif_tags).select("path", F.col("latitude").alias("_elat"),
                                     F.col("longitude").alias("_elng"))
    acc = acc.join(gps, "path", "left").withColumn("_safe", sanitize_filename("filename"))
    store = upload_storage(F.col("_safe"), F.col("submission_id"))
    rows = acc.select(
        "submission_id", store["filename"].alias("filename"),
        F.col("_safe").alias("original_filename"), store["filepath"].alias("filepath"),
        F.lit(UPLOAD_SOURCE).alias("source"), F.col("received_at").alias("upload_date"),
        normalize_address("location_address").alias("location_address"),
        F.coalesce(parse_number("latitude"), F.col("_elat")).alias("latitude"),
        F.coalesce(parse_number("longitude"), F.col("_elng")).alias("longitude"),
        parse_number("location_accuracy").alias("location_accuracy"),
        blank_to_null("manual_label").alias("manual_label"),
        "file_size", "width", "height", *rounded_features(), "path")
    return rows.withColumn("automatic_label", automatic_label())


def with_new_ids(rows: DataFrame, store: DataFrame | int, order: list[Column]) -> DataFrame:
    """Ids continuing the stored maximum, in ``order`` (a total order), assigned
    by a distributed sort and per-partition offsets, never a global window.
    ``store`` is the stored table (its maximum is a scalar subquery) or the
    maximum itself when the caller already knows it."""
    if isinstance(store, int):
        base = F.lit(store)
    else:
        base = F.coalesce(store.agg(F.max("id")).scalar(), F.lit(0))
    ranked = with_global_rank(rows, order, name="_seq", as_type="long")
    return ranked.withColumn("id", (base + F.col("_seq")).cast("long")).drop("_seq")


INGEST_COLUMNS = ["submission_id"] + IMAGE_FIELDS + ["automatic_label"]


# Corpus folders -----------------------------------------------------------------------

def list_corpus_files(folders: DataFrame, files: DataFrame) -> DataFrame:
    """Files directly inside a corpus folder (not in sub-folders), tagged with
    the folder's source and label. Every name is listed, hidden or not."""
    listed = files.select("path", parent_dir("path").alias("folder"),
                          base_name("path").alias("name"))
    return listed.join(folders.select("folder", "source", "manual_label"), "folder").select(
        "path", "name", "folder", "source", "manual_label")


def filter_image_files(files: DataFrame) -> DataFrame:
    """Files whose last name extension, lower-cased, is jpg, jpeg or png."""
    name = base_name("path")
    return files.filter(has_image_extension(name)).select("path", last_extension(name).alias("ext"))


def stored_names(store: DataFrame) -> DataFrame:
    """Distinct (source, original_filename) pairs of the store; the distinct
    aggregates map-side so a name repeated millions of times shuffles once per
    partition."""
    return store.select("source", F.col("original_filename").alias("name")).distinct()


def skip_imported(folders: DataFrame, files: DataFrame, store: DataFrame) -> DataFrame:
    """Corpus image files whose (source, name) is not already stored."""
    corpus = list_corpus_files(folders, files.select("path")).filter(has_image_extension("name"))
    return corpus.join(stored_names(store), ["source", "name"], "left_anti").select(
        "path", "name", "source")


def assess_corpus(folders: DataFrame, files: DataFrame, store: DataFrame,
                  names: DataFrame | None = None) -> DataFrame:
    """Every corpus image file with its status ('skipped' when its (source,
    name) is stored, else 'error' when it does not decode, else 'imported')
    and, for files that were decoded, their unrounded pixel statistics.
    ``names`` may hold the stored (source, name) pairs already computed."""
    seen = stored_names(store) if names is None else names
    corpus = (list_corpus_files(folders, files.select("path")).filter(has_image_extension("name"))
              .join(seen.withColumn("_stored", F.lit(True)), ["source", "name"], "left"))
    fresh = corpus.filter(F.col("_stored").isNull())
    measured = measure_wanted(files, fresh)
    assessed = corpus.join(measured, "path", "left")
    status = (F.when(F.col("_stored"), F.lit("skipped"))
              .when(F.coalesce(F.col("error"), F.lit(True)), F.lit("error"))
              .otherwise(F.lit("imported")))
    return assessed.withColumn("status", status).drop("_stored", "min_rgb", "max_rgb")


def import_status(assessed: DataFrame) -> DataFrame:
    return assessed.select("path", "source", F.col("name").alias("original_filename"), "status")


def corpus_rows(assessed: DataFrame, exif_tags: DataFrame, store: DataFrame | int,
                as_of: datetime) -> DataFrame:
    """New store rows for the imported files of an assessment, with ids above
    the stored maximum (in path order)."""
    gps = exif_gps(exif_tags).select("path", F.col("latitude").alias("_elat"),
                                     F.col("longitude").alias("_elng"))
    imported = assessed.filter(F.col("status") == "imported").join(gps, "path", "left")
    st = corpus_storage(F.col("name"), F.col("source"), F.col("path"))
    rows = imported.select(
        st["filename"].alias("filename"), F.col("name").alias("original_filename"),
        st["filepath"].alias("filepath"), "source", ts_lit(as_of).alias("upload_date"),
        F.lit(None).cast("string").alias("location_address"),
        F.col("_elat").alias("latitude"), F.col("_elng").alias("longitude"),
        F.lit(None).cast("double").alias("location_accuracy"), "manual_label",
        "file_size", "width", "height", *rounded_features(), "path")
    rows = rows.withColumn("automatic_label", automatic_label())
    rows = with_new_ids(rows, store, [F.col("path").asc()])
    return rows.select(*IMAGE_FIELDS, "automatic_label", "path")


def orphan_media(files: DataFrame, store: DataFrame) -> DataFrame:
    """Stored media files (under 'uploads/') that no report row refers to.
    Listed only; nothing is deleted."""
    media = files.filter(F.col("path").startswith(UPLOAD_DIR + "/")).select(
        "path", "length", "modificationTime")
    referenced = store.select(F.col("filepath").alias("path"))
    return media.join(referenced, "path", "left_anti")


# DuckDB statements of the expected results.

_UNIQUE_SUBS = "(SELECT DISTINCT * FROM submissions)"
_EXT_OK = ("(position('.' IN {c}) > 0 AND lower(regexp_extract({c}, '[^.]*$')) "
           "IN ('jpg', 'jpeg', 'png'))")

VALIDATE_SUBMISSIONS_SQL = f"""
SELECT submission_id, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN nullif(manual_label, '') END AS manual_label
FROM (SELECT *, CASE
        WHEN path IS NULL OR filename IS NULL OR filename = '' THEN 'no_file'
        WHEN NOT {_EXT_OK.format(c='filename')} THEN 'bad_extension'
        WHEN manual_label IS NOT NULL AND manual_label NOT IN ('', 'clean', 'dirty')
          THEN 'bad_label' END AS reason
      FROM {_UNIQUE_SUBS})"""

NORMALIZE_TEXT_SQL = f"""
SELECT submission_id, nullif({_strip_sql('location_address')}, '') AS location_address,
       nullif(manual_label, '') AS manual_label
FROM {_UNIQUE_SUBS}"""

PARSE_COORDINATES_SQL = f"""
SELECT submission_id, {_number_sql('latitude')} AS latitude,
       {_number_sql('longitude')} AS longitude,
       {_number_sql('location_accuracy')} AS location_accuracy
FROM {_UNIQUE_SUBS}"""

FILTER_IMAGE_FILES_SQL = f"""
SELECT path, lower(regexp_extract(name, '[^.]*$')) AS ext
FROM (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM photo_files)
WHERE {_EXT_OK.format(c='name')}"""

_CORPUS = """(
SELECT p.path, regexp_extract(p.path, '[^/]*$') AS name, f.folder, f.source, f.manual_label
FROM photo_files p JOIN folders f
  ON CASE WHEN position('/' IN p.path) > 0 THEN regexp_extract(p.path, '^(.*)/[^/]*$', 1)
          ELSE '' END = f.folder)"""

LIST_CORPUS_FILES_SQL = f"SELECT * FROM {_CORPUS}"

SKIP_IMPORTED_SQL = f"""
SELECT c.path, c.name, c.source FROM {_CORPUS} c
WHERE {_EXT_OK.format(c='c.name')}
  AND NOT EXISTS (SELECT 1 FROM (SELECT source, original_filename FROM images
                                 UNION ALL SELECT source, original_filename FROM images_legacy) s
                  WHERE s.source = c.source AND s.original_filename = c.name)"""

ORPHAN_MEDIA_SQL = """
SELECT path, length, modificationTime FROM photo_files
WHERE starts_with(path, 'uploads/')
  AND path NOT IN (SELECT filepath FROM images UNION ALL SELECT filepath FROM images_legacy)"""
