"""Jobs that write: snapshots, ingests, refreshes and exports.

Outputs go below a store folder on shared storage (by default a new folder
under ``spark.checkpoint.dir``). Each job materialises an expensive
intermediate once (decoded photo statistics, the classified snapshot) and
derives its outputs from that written copy, which also cuts the lineage: a lost
executor re-reads the copy instead of decoding photos again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litterlens.functions.geo import mercator_cell
from litterlens.functions.ordering import with_global_rank
from litterlens.functions.time import period_cutoff, ts_lit, utc_date
from litterlens.operators import dashboard, edits, ingest, maps, pyramid
from litterlens.operators.classify import automatic_label
from litterlens.operators.filters import DAY_COLUMN, filter_geolocated
from litterlens.sources.store import ReportStore, new_batch_id
from litterlens.sources.tables import IMAGE_FIELDS, IMAGES_SCHEMA, Tables, scan_store

CURRENT_COLUMNS = IMAGE_FIELDS + ["automatic_label"]


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def write_all(spark: SparkSession, outputs: dict[str, tuple[DataFrame, str, list[str] | None]]
              ) -> dict[str, int]:
    """Write independent outputs as concurrent Spark jobs (one driver thread
    each) and return their row counts. The outputs only read an already
    materialised snapshot, so running them together changes no result; the
    scheduler interleaves their tasks on free cores."""
    def one(item):
        name, (df, path, partition_by) = item
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return name, _count(spark, path)

    with ThreadPoolExecutor(max_workers=max(1, min(len(outputs), 16))) as pool:
        return dict(pool.map(one, outputs.items()))


# Edits ------------------------------------------------------------------------------

def apply_annotations(tables: Tables, store: ReportStore) -> DataFrame:
    result = edits.apply_annotations(scan_store(tables), tables.read("annotation_edits"))
    return tables.spark.read.parquet(store.write_snapshot("manual_labels", result))


def apply_locations(tables: Tables, store: ReportStore) -> DataFrame:
    result = edits.apply_locations(scan_store(tables), tables.read("location_edits"))
    return tables.spark.read.parquet(store.write_snapshot("locations", result))


def invalid_edits(tables: Tables, store: ReportStore) -> DataFrame:
    result = edits.invalid_edits(scan_store(tables), tables.read("annotation_edits"),
                                 tables.read("location_edits"))
    return tables.spark.read.parquet(store.write_snapshot("invalid_edits", result))


def current_images(tables: Tables, store: ReportStore) -> DataFrame:
    """Compaction: both edit logs applied to every stored row plus the rule
    label, written as a new snapshot partitioned by UTC upload day (so period
    filters prune whole days) and sorted by upload time inside each file (so
    Parquet statistics skip row groups within a day)."""
    return _write_current(edits.current_state(
        scan_store(tables), tables.read("annotation_edits"), tables.read("location_edits")), store)


def _write_current(state: DataFrame, store: ReportStore) -> DataFrame:
    # Range partitioning on (day, time) gives each task a narrow slice of time,
    # so a task writes few day folders and a busy day is split across tasks.
    result = (state.withColumn("automatic_label", automatic_label())
              .withColumn(DAY_COLUMN, utc_date("upload_date"))
              .repartitionByRange(F.col(DAY_COLUMN), F.col("upload_date"))
              .sortWithinPartitions(DAY_COLUMN, "upload_date"))
    path = store.write_snapshot("current_images", result.select(*CURRENT_COLUMNS, DAY_COLUMN),
                                partition_by=[DAY_COLUMN])
    return store.spark.read.parquet(path).select(*CURRENT_COLUMNS)


def read_current(store: ReportStore) -> DataFrame | None:
    """The newest compacted snapshot with its ``upload_day`` partition column."""
    path = store.latest_snapshot("current_images")
    return None if path is None else store.spark.read.parquet(path)


def _day_folders(store: ReportStore) -> dict[str, str]:
    """Where each day of the current state lies: the newest list of days, or the newest
    compaction if that is younger."""
    full, listed = store.latest_snapshot("current_images"), store.latest_snapshot("current_days")
    if listed and listed.rsplit("/", 1)[1] > full.rsplit("/", 1)[1]:
        return {r.day: r.folder for r in store.spark.read.parquet(listed).collect()}
    return {name.split("=", 1)[1]: f"{full}/{name}" for name in store.names(full)
            if name.startswith(f"{DAY_COLUMN}=")}


def read_days(store: ReportStore, days: set[str] | None = None) -> DataFrame | None:
    """The current state after the latest ``correct_days``, all of it or only some days."""
    folders = [path for day, path in _day_folders(store).items() if days is None or day in days]
    return store.spark.read.parquet(*folders).select(*CURRENT_COLUMNS) if folders else None


def correct_days(store: ReportStore, label_edits: DataFrame, place_edits: DataFrame,
                 edited: DataFrame) -> set[str]:
    """Bring the compacted state up to date with new edits, and return the days rewritten.

    ``edited`` holds the ids with new edits; the two logs are complete, so that an older
    edit that comes late changes nothing. Only days with an edited report are written
    again. The new state is a list of day folders, old and new; earlier ones stay
    readable."""
    folders = _day_folders(store)
    touched = (read_days(store).select("id", utc_date("upload_date").cast("string").alias("day"))
               .join(edited.select("id").distinct(), "id", "left_semi"))
    days = {r.day for r in touched.select("day").distinct().collect()}
    if days:
        rows = edits.current_state(read_days(store, days), label_edits, place_edits).withColumn(
            "automatic_label", automatic_label()).withColumn(DAY_COLUMN, utc_date("upload_date"))
        path = store.write_snapshot("corrected_days", rows.repartitionByRange(DAY_COLUMN, "upload_date")
                                    .sortWithinPartitions(DAY_COLUMN, "upload_date"), [DAY_COLUMN])
        folders |= {day: f"{path}/{DAY_COLUMN}={day}" for day in days}
        store.write_snapshot("current_days", store.spark.createDataFrame(
            list(folders.items()), "day string, folder string").coalesce(1))
    return days


# Ingest --------------------------------------------------------------------------------

def stored_rows(tables: Tables, store: ReportStore, but: str | None = None) -> DataFrame:
    """The whole store: the input tables plus every batch appended to ``store``
    by ingests and imports, except those whose name starts with ``but``."""
    base = scan_store(tables)
    appended = store.read_table("images")
    if appended is not None:
        if but:
            appended = appended.filter(~F.col("_batch").startswith(but))
        base = base.unionByName(appended.select(*IMAGE_FIELDS))
    return base


def highest_id_before(store: ReportStore, batch_id: int | str, floor: int) -> int:
    """Highest id assigned by all other batches (read from the one-row-per-batch
    ``id_max`` table), or ``floor`` when higher. A replayed batch leaves out its
    own earlier attempt and so assigns the same ids again."""
    marks = store.read_table("id_max")
    if marks is None:
        return floor
    top = marks.filter(F.col("_batch") != F.lit(str(batch_id))).agg(F.max("max_id")).first()[0]
    return max(floor, top or 0)


def _record_max_id(store: ReportStore, rows: DataFrame, batch_id) -> None:
    store.write_batch("id_max", rows.agg(F.max("id").alias("max_id")), batch_id)


def ingest_submissions(tables: Tables, store: ReportStore, submissions: DataFrame | None = None,
                       batch_id: int | str | None = None, prior: DataFrame | None = None,
                       id_base: int | None = None) -> DataFrame:
    """Validate, decode, classify and append one batch of upload posts.

    Writes the assessment once (photos decoded a single time), then derives the
    appended rows (ids above the stored maximum), the quarantine of rejected
    posts with their reason, and the media copies keyed by storage path. Every
    output is a new attempt of this batch and readers keep the newest, so a
    replayed batch adds nothing twice. Without a ``batch_id`` the run is a batch of
    its own and leaves all earlier ones in place."""
    spark = tables.spark
    batch_id = new_batch_id("ingest") if batch_id is None else batch_id
    subs = tables.read("submissions") if submissions is None else submissions
    files = tables.read("photo_files")
    stored = (stored_rows(tables, store) if prior is None else prior) if id_base is None else None
    assessed = ingest.assess_submissions(subs, files).drop("min_rgb", "max_rgb")
    assessed = spark.read.parquet(store.write_batch("assessed", assessed, batch_id))
    rows = ingest.accepted_rows(assessed, tables.read("exif_tags"))
    rows = ingest.with_new_ids(rows, stored if id_base is None else id_base,
                               [F.col("submission_id").asc()])
    ingested = spark.read.parquet(store.write_batch(
        "ingested", rows.select(*ingest.INGEST_COLUMNS, "path"), batch_id))
    _record_max_id(store, ingested, batch_id)
    store.append_images(ingested.select(*CURRENT_COLUMNS), batch_id)
    store.quarantine(assessed.filter(F.col("outcome") != ingest.ACCEPTED).select(
        "submission_id", "received_at", "path", "filename",
        F.col("outcome").alias("reason")), batch_id)
    store.store_media(ingest.copy_media(files, ingested.select("path", "filepath")), batch_id)
    return ingested.select(*ingest.INGEST_COLUMNS)


def ingest_result_schema() -> T.StructType:
    """Schema of ingested rows: the submission id, the stored columns, the rule label."""
    fields = [T.StructField("submission_id", T.LongType())] + list(IMAGES_SCHEMA.fields) + [
        T.StructField("automatic_label", T.StringType())]
    return T.StructType(fields)


def archive_media(tables: Tables, store: ReportStore) -> DataFrame:
    """The stored photo bytes of a new ingest, keyed by storage path."""
    batch_id = new_batch_id("ingest")
    ingest_submissions(tables, store, batch_id=batch_id)
    return store.read_table("media").filter(F.col("_batch") == batch_id).select(
        "filepath", "content", "length")


def import_dataset(tables: Tables, store: ReportStore, as_of: datetime,
                   files: DataFrame | None = None, batch_id: int | str | None = None,
                   prior: DataFrame | None = None, skip_against: DataFrame | None = None,
                   id_base: int | None = None, names: DataFrame | None = None
                   ) -> DataFrame:
    """One incremental corpus import: per-file status, appended rows and the
    imported bytes. One bad file only yields an 'error' status. Without a
    ``batch_id`` the run is a batch of its own."""
    spark = tables.spark
    batch_id = new_batch_id("import") if batch_id is None else batch_id
    files = tables.read("photo_files") if files is None else files
    stored = stored_rows(tables, store) if prior is None else prior
    assessed = ingest.assess_corpus(tables.read("folders"), files,
                                    stored if skip_against is None else skip_against, names)
    # Materialise the assessment once: photos are decoded a single time and the
    # status table, the appended rows and their ids all read this copy.
    assessed = spark.read.parquet(store.write_batch("import_assessed", assessed, batch_id))
    status_path = store.write_batch("import_status", ingest.import_status(assessed), batch_id)
    rows = ingest.corpus_rows(assessed, tables.read("exif_tags"),
                              stored if id_base is None else id_base, as_of)
    staged = spark.read.parquet(store.write_batch("import_staged", rows, batch_id))
    _record_max_id(store, staged, batch_id)
    store.append_images(staged.select(*CURRENT_COLUMNS), batch_id)
    store.store_media(ingest.copy_media(files, staged.select("path", "filepath")), batch_id)
    return spark.read.parquet(status_path)


def import_counts(status: DataFrame) -> DataFrame:
    """Imported, skipped and error counts of an import."""
    return status.agg(*[F.count_if(F.col("status") == s).cast("long").alias(s)
                        for s in ("imported", "skipped", "error")])


def _edits_in_time(log: DataFrame, store: ReportStore, mark: str) -> DataFrame:
    """The edits of a log without those written before the report they name was
    appended: their id meant no report then. ``edit_marks`` holds the last edit that
    each nightly batch found."""
    appended, marks = store.read_table("images"), store.read_table("edit_marks")
    if appended is None or marks is None:
        return log
    since = appended.select("id", "_batch").join(F.broadcast(marks), "_batch").select("id", mark)
    return (log.join(since, "id", "left")
            .filter(F.col(mark).isNull() | (F.col("seq") > F.col(mark))).select(*log.columns))


def nightly_run(tables: Tables, store: ReportStore, as_of: datetime) -> DataFrame:
    """Import the corpus, ingest uploads, apply the human corrections, then publish
    the dashboard and map tables from the resulting store.

    Returns one row per source with its reports before and after. The import's counts
    are kept in ``import_counts``, rejected posts in ``quarantine``. Corrections change
    the reports that were stored when they were written, so a later run also applies
    those made to today's new reports."""
    start = stored_rows(tables, store)
    labels, places = tables.read("annotation_edits"), tables.read("location_edits")
    marks = labels.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("label_seq")).join(
        places.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("place_seq")), F.lit(True))
    imports, uploads = new_batch_id("import"), new_batch_id("ingest")
    # Marks come first: rows of a run that fails half-way must not take old edits either.
    for batch_id in (imports, uploads):
        store.write_batch("edit_marks", marks, batch_id)
    status = import_dataset(tables, store, as_of, batch_id=imports)
    store.write_batch("import_counts", import_counts(status), imports)
    ingest_submissions(tables, store, batch_id=uploads)
    current = _write_current(edits.current_state(
        stored_rows(tables, store), _edits_in_time(labels, store, "label_seq"),
        _edits_in_time(places, store, "place_seq")), store)
    dashboard_refresh(current, store, as_of, snapshot=True)
    map_refresh(current, store, as_of, snapshot=True)
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    manual = F.col("manual_label")
    after = current.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(manual == "clean").alias("n_clean"),
        F.count_if(manual == "dirty").alias("n_dirty"),
        F.count_if(manual.isNull()).alias("n_unlabelled"), F.count_if(located).alias("markers"),
        F.count_if(located & maps.dirty_condition()).alias("heat_points"))
    before = start.groupBy("source").agg(F.count(F.lit(1)).alias("before"))
    return (after.join(before, "source", "left").fillna(0, ["before"])
            .select("source", "before", (F.col("total") - F.col("before")).alias("added"), "total",
                    "n_clean", "n_dirty", "n_unlabelled", "markers", "heat_points"))


# Dashboard and map refreshes -------------------------------------------------------------

def _classified_snapshot(images: DataFrame, store: ReportStore, name: str) -> DataFrame:
    """Write the store with its rule label once; every output of a refresh is
    computed from this one copy."""
    path = store.write_snapshot(name, images.select(*IMAGE_FIELDS).withColumn(
        "automatic_label", automatic_label()))
    return images.sparkSession.read.parquet(path)


def dashboard_refresh(images: DataFrame, store: ReportStore, as_of: datetime,
                      snapshot: bool = False) -> DataFrame:
    """Every dashboard dataset from one snapshot, each written as its own table
    inside one refresh folder; the manifest is written last, so a refresh is
    visible only once complete and replaces the previous one as a whole.
    ``snapshot`` tells that ``images`` is a written snapshot with its rule label."""
    spark = images.sparkSession
    snap = images if snapshot else _classified_snapshot(images, store, "dashboard_input")
    outputs = {
        "dashboard_kpis": dashboard.dashboard_kpis(snap, as_of),
        "stats_summary": dashboard.stats_summary(snap),
        "manual_label_counts": dashboard.manual_label_counts(snap),
        "automatic_label_counts": dashboard.automatic_label_counts(snap),
        "daily_timeline": dashboard.daily_timeline(snap),
        "top_locations": dashboard.top_locations(snap),
        "file_size_histogram": dashboard.file_size_histogram(snap, 15),
        "brightness_series": dashboard.brightness_series(snap),
        "recent_images": dashboard.recent_images(snap),
    }
    stamp_root = store.new_snapshot("dashboard_marker")
    written = write_all(spark, {name: (df, f"{stamp_root}_tables/{name}", None)
                                for name, df in outputs.items()})
    counts = [(name, written[name]) for name in outputs]
    manifest = spark.createDataFrame(counts, "output string, rows long")
    return spark.read.parquet(store.write_snapshot("dashboard_marker", manifest.coalesce(1), path=stamp_root))


MAP_PERIODS = ("24h", "week", "month", "all")
MAP_LABELS = ("all", "clean", "dirty", "non_annotee")


def _period_tags(as_of: datetime):
    """Array of the periods a row falls in (every row is in 'all')."""
    tags = []
    for p in MAP_PERIODS:
        cut = period_cutoff(as_of, p)
        tags.append(F.when(F.col("upload_date") >= ts_lit(cut), F.lit(p)) if cut else F.lit(p))
    return F.filter(F.array(*tags), lambda t: t.isNotNull())


def _label_tags():
    manual = F.col("manual_label")
    own = (F.when(manual == "clean", F.lit("clean")).when(manual == "dirty", F.lit("dirty"))
           .when(manual.isNull(), F.lit("non_annotee")))
    return F.filter(F.array(F.lit("all"), own), lambda t: t.isNotNull())


def map_layers(images: DataFrame, as_of: datetime, zoom: int = maps.DEFAULT_ZOOM):
    """Bounds, clusters and heat cells for every period and label filter in one
    pass each: a row is tagged with the (at most 4 x 2) filters it passes and
    each layer groups by (tags, cell), so the 16 filters cost one shuffle, not
    sixteen scans."""
    markers = filter_geolocated(images).select(
        "upload_date", "manual_label", F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"),
        F.coalesce(F.col("manual_label"), F.lit("non_annotee")).alias("label"))
    tagged = (markers.select("*", F.explode(_period_tags(as_of)).alias("period"))
              .select("*", F.explode(_label_tags()).alias("flt")))
    domain = images.sparkSession.createDataFrame(
        [(p, l) for p in MAP_PERIODS for l in MAP_LABELS], "period string, flt string")
    bounds = domain.join(tagged.groupBy("period", "flt").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.max("lat").alias("north"),
        F.min("lat").alias("south"), F.max("lng").alias("east"), F.min("lng").alias("west")),
        ["period", "flt"], "left").select(
        "period", F.col("flt").alias("label"), F.coalesce("count", F.lit(0)).alias("count"),
        "north", "south", "east", "west")
    cx, cy = mercator_cell(F.col("lat"), F.col("lng"), zoom, maps.CLUSTER_PX)
    clusters = (tagged.select("period", "flt", cx.alias("cx"), cy.alias("cy"), "lat", "lng",
                              "label")
                .groupBy("period", "flt", "cx", "cy")
                .agg(F.count(F.lit(1)).cast("long").alias("size"),
                     F.count_if(F.col("label") == "dirty").cast("long").alias("n_dirty"),
                     F.count_if(F.col("label") == "clean").cast("long").alias("n_clean"),
                     F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))
    cls = (F.when(F.col("n_dirty") > F.col("n_clean"), F.lit("dirty"))
           .when(F.col("n_clean") > F.col("n_dirty"), F.lit("clean")).otherwise(F.lit("mixed")))
    clusters = clusters.select("period", F.col("flt").alias("label"),
                               F.lit(zoom).cast("int").alias("zoom"), "cx", "cy", "size",
                               "n_dirty", "n_clean", cls.alias("class"), "lat", "lng")
    points = filter_geolocated(images).filter(maps.dirty_condition()).select(
        "upload_date", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
        F.lit(1.0).alias("weight"))
    heat = maps._heat_cells_by(points.select("*", F.explode(_period_tags(as_of)).alias("period")),
                               zoom, ["period"])
    ranked = with_global_rank(heat, [F.col("period")] + maps.heat_order(), name="_g")
    first = ranked.groupBy("period").agg(F.min("_g").alias("_first"))
    heat = (ranked.join(first, "period")
            .withColumn("rank", (F.col("_g") - F.col("_first") + 1).cast("int"))
            .select("period", F.lit("all").alias("label"), "zoom", "cx", "cy", "weight",
                    "intensity", "lat", "lng", "rank"))
    return bounds, clusters, heat


def map_refresh(images: DataFrame, store: ReportStore, as_of: datetime, snapshot: bool = False) -> DataFrame:
    """Every map layer from one snapshot; ``snapshot`` as in ``dashboard_refresh``."""
    spark = images.sparkSession
    snap = images if snapshot else _classified_snapshot(images, store, "map_input")
    bounds, clusters, heat = map_layers(snap, as_of)
    stamp_root = store.new_snapshot("map_marker")
    layers = {"marker_bounds": bounds, "marker_clusters": clusters, "heat_grid": heat}
    # A layer holds at most one row per world cell and filter, so each
    # (period, label) slice is written by one task as one file.
    write_all(spark, {name: (df.repartition("period", "label"), f"{stamp_root}_tables/{name}",
                             ["period", "label"]) for name, df in layers.items()})
    manifest_parts = []
    for name in layers:
        written = spark.read.parquet(f"{stamp_root}_tables/{name}")
        labels = ("all",) if name == "heat_grid" else MAP_LABELS
        domain = spark.createDataFrame([(p, l) for p in MAP_PERIODS for l in labels],
                                       "period string, label string")
        per = written.groupBy("period", "label").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        manifest_parts.append(domain.join(per, ["period", "label"], "left").select(
            F.lit(name).alias("output"), "period", "label",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    manifest = manifest_parts[0].unionByName(manifest_parts[1]).unionByName(manifest_parts[2])
    return spark.read.parquet(store.write_snapshot("map_marker", manifest.coalesce(1), path=stamp_root))


def map_pyramid(images: DataFrame, store: ReportStore, as_of: datetime, label: str | None = "all",
                period: str | None = "all") -> DataFrame:
    """The clusters of all zooms as one table with a folder per zoom, sorted by cell so
    that a map view reads only its part (see ``pyramid.within``)."""
    markers = maps.map_markers(images, as_of, label, period, ranked=False)
    cells = pyramid.marker_pyramid(markers).repartitionByRange("zoom", "cx", "cy").sortWithinPartitions(
        "zoom", "cx", "cy")
    path = store.write_snapshot("map_pyramid", cells, partition_by=["zoom"])
    return store.spark.read.schema(cells.schema).parquet(path).select(*pyramid.COLUMNS)


def open_data_export(current: DataFrame, store: ReportStore, k: int = 10) -> DataFrame:
    """Dirty and clean reports per cell of at least ``k`` reports, written as open data.
    The number of reports published and withheld is kept beside it."""
    state = F.coalesce("manual_label", "automatic_label").alias("state")
    reports = current.select("latitude", "longitude", state)
    path = store.write_snapshot("open_data", pyramid.coarse_cells(reports, k))
    cells = store.spark.read.parquet(path)
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    counts = reports.agg(F.count_if(finite).alias("reports")).join(
        cells.agg(F.coalesce(F.sum("reports"), F.lit(0)).alias("published")), F.lit(True))
    store.write_snapshot("open_data_counts", counts.select(
        "published", (F.col("reports") - F.col("published")).alias("withheld")))
    return cells


# JSON export ------------------------------------------------------------------------------

_JSON_OPTS = {"ignoreNullFields": "false"}


def export_payloads(images: DataFrame, store: ReportStore, as_of: datetime,
                    label: str = "all", period: str = "all") -> DataFrame:
    """Stats object, one JSON line per marker and one [lat, lng, 1.0] line per
    heat point, written as JSON text files (NULL fields written as null)."""
    spark = images.sparkSession
    stats = dashboard.stats_summary(images).select(
        F.lit("stats").alias("kind"),
        F.to_json(F.struct("total", "manual", "automatic"), _JSON_OPTS).alias("doc"))
    markers = maps.map_markers(images, as_of, label, period, ranked=False).select(
        F.lit("marker").alias("kind"),
        F.to_json(F.struct("id", "lat", "lng", "label", "auto_label", "address", "date",
                           "thumbnail"), _JSON_OPTS).alias("doc"))
    heat = maps.heatmap_points(images, as_of, period).select(
        F.lit("heat").alias("kind"),
        F.to_json(F.array("lat", "lng", "weight"), _JSON_OPTS).alias("doc"))
    marker = store.new_snapshot("export_marker")
    root = marker + "_json"
    for kind, df in (("stats", stats), ("markers", markers), ("heat", heat)):
        df.select("doc").write.mode("errorifexists").text(f"{root}/{kind}")
    store.write_snapshot("export_marker", spark.range(0), path=marker)
    kinds = {"stats": "stats", "markers": "marker", "heat": "heat"}
    parts = [spark.read.text(f"{root}/{k}").select(F.lit(v).alias("kind"),
                                                  F.col("value").alias("doc"))
             for k, v in kinds.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
