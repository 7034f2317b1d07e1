"""One runnable job per report: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the store and its inputs as ``<name>.parquet``. Jobs that
depend on the clock use ``as_of`` (default below); jobs that take a filter use
the documented default. Every job reads whole tables and returns a lazy
DataFrame; jobs that also write (snapshots, refreshes, ingests) write below the
session's shared checkpoint folder unless given a location.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterlens import DEFAULT_AS_OF
from litterlens.functions.text import strip_space
from litterlens.functions.time import as_utc
from litterlens.operators import (addresses, audit, classify, dashboard, display, edits, evaluation,
                                  features, filters, geocode, history, ingest, learned, maps,
                                  photos, resample, rounds, routes)
from litterlens.plans import batch
from litterlens.sources import pages
from litterlens.sources.tables import Tables, scan_store


def _as_of(as_of=None):
    return as_utc(as_of, DEFAULT_AS_OF)


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).images()


# Store scans -----------------------------------------------------------------

def scan_images(spark, tables_dir):
    """The store as one table: current and legacy files, full column set."""
    return scan_store(Tables(spark, tables_dir))


# Classification ---------------------------------------------------------------

def classify_rules(spark, tables_dir):
    """Rule score and clean / dirty / unknown label of every stored report."""
    return classify.classify_rules(_images(spark, tables_dir))


def classify_cascade(spark, tables_dir):
    """Two-class label from the documented first-match cascade (an alternative to the rules)."""
    return classify.classify_cascade(_images(spark, tables_dir))


def classify_configurable(spark, tables_dir, rule_set="default"):
    """Label reports with a weighted rule set from the rules table (default set by default)."""
    t = Tables(spark, tables_dir)
    return classify.classify_configurable(t.images(), t.read("rules"), rule_set)


# Dashboard --------------------------------------------------------------------

def total_count(spark, tables_dir):
    """Number of stored reports."""
    return dashboard.total_count(_images(spark, tables_dir))


def manual_label_counts(spark, tables_dir):
    """Reports per manual label, unlabelled as 'non_annotee', all three labels present."""
    return dashboard.manual_label_counts(_images(spark, tables_dir))


def automatic_label_counts(spark, tables_dir):
    """Reports per rule label that occurs."""
    return dashboard.automatic_label_counts(_images(spark, tables_dir))


def source_counts(spark, tables_dir):
    """Reports per ingest source."""
    return dashboard.source_counts(_images(spark, tables_dir))


def geolocation_rate(spark, tables_dir):
    """Share of reports carrying both coordinates, in percent."""
    return dashboard.geolocation_rate(_images(spark, tables_dir))


def annotation_rate(spark, tables_dir):
    """Share of reports with a human label, in percent."""
    return dashboard.annotation_rate(_images(spark, tables_dir))


def accuracy(spark, tables_dir):
    """Agreement of rule and human labels over the labelled reports."""
    return dashboard.accuracy(_images(spark, tables_dir))


def week_activity(spark, tables_dir, as_of=None):
    """Reports of the last seven days and their daily mean."""
    return dashboard.week_activity(_images(spark, tables_dir), _as_of(as_of))


def today_count(spark, tables_dir, as_of=None):
    """Reports dated on the UTC calendar day of as_of."""
    return dashboard.today_count(_images(spark, tables_dir), _as_of(as_of))


def stats_summary(spark, tables_dir):
    """Total and both label-count maps, as served to API clients."""
    return dashboard.stats_summary(_images(spark, tables_dir))


def dashboard_kpis(spark, tables_dir, as_of=None):
    """Every scalar dashboard indicator in one row."""
    return dashboard.dashboard_kpis(_images(spark, tables_dir), _as_of(as_of))


def file_size_histogram(spark, tables_dir, n=15):
    """Equal-width histogram of file sizes in MiB, empty bins included."""
    return dashboard.file_size_histogram(_images(spark, tables_dir), n)


def daily_timeline(spark, tables_dir):
    """Report counts of the latest 30 dates that have reports, oldest first."""
    return dashboard.daily_timeline(_images(spark, tables_dir))


def top_locations(spark, tables_dir):
    """The ten most frequent addresses, unlocated reports competing as one place."""
    return dashboard.top_locations(_images(spark, tables_dir))


def brightness_series(spark, tables_dir):
    """Brightness of the 100 most recently inserted reports."""
    return dashboard.brightness_series(_images(spark, tables_dir))


def recent_images(spark, tables_dir):
    """The six most recently inserted reports."""
    return dashboard.recent_images(_images(spark, tables_dir))


def gallery(spark, tables_dir, label=None):
    """All reports passing the gallery's label filter, newest id first."""
    return dashboard.gallery(_images(spark, tables_dir), label)


def lookup_image(spark, tables_dir, ids=None):
    """Stored reports for a list of ids (by default the smallest stored id)."""
    images = _images(spark, tables_dir)
    if ids is None:
        # Default request: the smallest stored id, found by a scalar subquery.
        smallest = images.agg(F.min("id")).scalar()
        return images.filter(F.col("id") == smallest)
    return dashboard.lookup_image(images, ids)


def daily_label_trend(spark, tables_dir):
    """Per UTC day, reports by manual and rule label and the dirty share."""
    return dashboard.daily_label_trend(_images(spark, tables_dir))


def stale_unlabelled(spark, tables_dir, days=7, as_of=None):
    """Unlabelled reports older than a week, most suspicious first: a review queue."""
    return dashboard.stale_unlabelled(_images(spark, tables_dir), _as_of(as_of), days)


def risk_zones(spark, tables_dir, k=10):
    """Addresses ranked by report count with their dirty share."""
    return dashboard.risk_zones(_images(spark, tables_dir), k)


# Classifier quality -------------------------------------------------------------

def confusion_counts(spark, tables_dir):
    """One-against-rest TP, FP, FN, TN of the rules for clean and dirty."""
    return evaluation.confusion_counts(_images(spark, tables_dir))


def class_metrics(spark, tables_dir):
    """Precision, recall and F1 of the rules per class, in percent."""
    return evaluation.class_metrics(_images(spark, tables_dir))


def confusion_matrix(spark, tables_dir):
    """Manual label against rule label counts."""
    return evaluation.confusion_matrix(_images(spark, tables_dir))


def accuracy_by_source(spark, tables_dir):
    """Rule quality per ingest source (corpus against field uploads)."""
    return evaluation.accuracy_by_source(_images(spark, tables_dir))


def label_agreement_by_week(spark, tables_dir):
    """Weekly rule agreement and F1 against human labels, to watch drift."""
    return evaluation.label_agreement_by_week(_images(spark, tables_dir))


def threshold_sweep(spark, tables_dir):
    """Rule quality for every tested brightness and contrast cut-off."""
    return evaluation.threshold_sweep(_images(spark, tables_dir))


def tune_thresholds(spark, tables_dir):
    """The tested cut-off pair that best agrees with human labels."""
    return evaluation.tune_thresholds(_images(spark, tables_dir))


# Filters --------------------------------------------------------------------------

def filter_geolocated(spark, tables_dir):
    """Reports that carry both coordinates."""
    return filters.filter_geolocated(_images(spark, tables_dir)).select(
        "id", "latitude", "longitude")


def filter_label_map(spark, tables_dir, label="all"):
    """Reports kept by the map's manual-label filter."""
    return filters.filter_label_map(_images(spark, tables_dir), label).select("id", "manual_label")


def filter_period(spark, tables_dir, period="week", as_of=None):
    """Reports uploaded within the chosen recent period (future rows included)."""
    return filters.filter_period(_images(spark, tables_dir), _as_of(as_of), period).select(
        "id", "upload_date")


# Map ---------------------------------------------------------------------------------

def map_markers(spark, tables_dir, label="all", period="all", as_of=None):
    """Map markers after the label and period filters, newest first."""
    return maps.map_markers(_images(spark, tables_dir), _as_of(as_of), label, period)


def marker_bounds(spark, tables_dir, label="all", period="all", as_of=None):
    """Marker count and north / south / east / west extremes."""
    return maps.marker_bounds(_images(spark, tables_dir), _as_of(as_of), label, period)


def marker_clusters(spark, tables_dir, label="all", period="all", zoom=6, as_of=None):
    """Markers grouped in fixed 50-pixel cells with a majority class."""
    return maps.marker_clusters(_images(spark, tables_dir), _as_of(as_of), label, period, zoom)


def cluster_drilldown(spark, tables_dir, cx=None, cy=None, label="all", period="all", as_of=None):
    """The markers inside one zoom-6 cluster, by default the fullest."""
    cell = None if cx is None or cy is None else (cx, cy)
    return maps.cluster_drilldown(_images(spark, tables_dir), _as_of(as_of), label, period, cell)


def heatmap_points(spark, tables_dir, period="all", as_of=None):
    """Geolocated dirty reports as weight-1 heat points."""
    return maps.heatmap_points(_images(spark, tables_dir), _as_of(as_of), period)


def heat_grid(spark, tables_dir, period="all", zoom=6, as_of=None):
    """Heat-point density per fixed 20-pixel world cell, hottest first."""
    return maps.heat_grid(_images(spark, tables_dir), _as_of(as_of), period, zoom)


def heat_surface(spark, tables_dir, period="all", zoom=15, as_of=None):
    """The blurred heat map of dirty reports, also where a hot spot straddles cells."""
    return maps.heat_surface(_images(spark, tables_dir), _as_of(as_of), period, zoom)


def weekly_dirty_hotspots(spark, tables_dir, as_of=None):
    """Where the dirty bins were this week: the ten hottest zoom-6 cells."""
    return maps.weekly_dirty_hotspots(_images(spark, tables_dir), _as_of(as_of))


def overflow_forecast(spark, tables_dir, start=date(2025, 9, 22)):
    """Dirty reports expected per map cell on each of the seven days from start."""
    return rounds.overflow_forecast(_images(spark, tables_dir), start)


# Human corrections -----------------------------------------------------------------

def _edit_inputs(spark, tables_dir):
    """The store and both edit logs."""
    t = Tables(spark, tables_dir)
    return scan_store(t), t.read("annotation_edits"), t.read("location_edits")


def kpis_after_edits(spark, tables_dir, as_of=None):
    """Dashboard indicators over the current store (legacy rows and both edit
    logs included)."""
    store, labels, places = _edit_inputs(spark, tables_dir)
    return dashboard.dashboard_kpis(edits.current_state(store, labels, places), _as_of(as_of))


def dashboard_history(spark, tables_dir, as_of=None):
    """How the dashboard stood at the end of each day, with the corrections known by then."""
    return history.dashboard_history(*_edit_inputs(spark, tables_dir), _as_of(as_of).date())


# Image features ---------------------------------------------------------------------

def extract_features(spark, tables_dir):
    """Decode every listed image once: size, dimensions, statistics, EXIF coordinates."""
    t = Tables(spark, tables_dir)
    return features.extract_features(t.read("photo_files"), t.read("exif_tags"))


def exif_gps(spark, tables_dir):
    """Decimal coordinates from raw EXIF degree / minute / second tags."""
    return features.exif_gps(Tables(spark, tables_dir).read("exif_tags"))


def rgb_histogram(spark, tables_dir):
    """Per decodable image, the 256-count histograms of red, green and blue."""
    return features.rgb_histogram(Tables(spark, tables_dir).read("photo_files"))


def luminance_histogram(spark, tables_dir):
    """Per decodable image, the 256-count histogram of luminance."""
    return features.luminance_histogram(Tables(spark, tables_dir).read("photo_files"))


def range_features(spark, tables_dir):
    """The documented alternative brightness and contrast per image."""
    return features.range_features(Tables(spark, tables_dir).read("photo_files"))


def duplicate_photos(spark, tables_dir):
    """Reports whose stored photos are byte for byte the same."""
    t = Tables(spark, tables_dir)
    return photos.duplicate_photos(scan_store(t), t.read("photo_files"),
                                   t.read_optional("camera_photos"))


# Submissions --------------------------------------------------------------------------

def validate_submissions(spark, tables_dir):
    """First reason an upload post must be rejected, or none."""
    return ingest.validate_submissions(Tables(spark, tables_dir).read("submissions"))


def normalize_text(spark, tables_dir):
    """Cleaned address and label fields of each upload post."""
    return ingest.normalize_text(Tables(spark, tables_dir).read("submissions"))


def parse_coordinates(spark, tables_dir):
    """Numeric latitude, longitude and accuracy of each upload post."""
    return ingest.parse_coordinates(Tables(spark, tables_dir).read("submissions"))


def sanitize_filenames(spark, tables_dir):
    """Safe ASCII storage names of the client file names."""
    return ingest.sanitize_filenames(Tables(spark, tables_dir).read("submissions"))


def storage_paths(spark, tables_dir):
    """Storage name, path, thumbnail and suffix of each acceptable post."""
    return ingest.storage_paths(Tables(spark, tables_dir).read("submissions"))


def resolve_coordinates(spark, tables_dir):
    """Final coordinates of each post: submitted values beat EXIF, per axis."""
    t = Tables(spark, tables_dir)
    return ingest.resolve_coordinates(t.read("submissions"), t.read("exif_tags"))


def submission_outcomes_daily(spark, tables_dir):
    """Upload posts per day and outcome, to watch ingest health."""
    t = Tables(spark, tables_dir)
    return ingest.submission_outcomes_daily(t.read("submissions"), t.read("photo_files"))


# Corpus files ---------------------------------------------------------------------------

def list_corpus_files(spark, tables_dir):
    """Files directly inside each labelled corpus folder, with its tags."""
    t = Tables(spark, tables_dir)
    return ingest.list_corpus_files(t.read("folders"), t.read("photo_files").select("path"))


def filter_image_files(spark, tables_dir):
    """Files whose name has an accepted image extension."""
    return ingest.filter_image_files(Tables(spark, tables_dir).read("photo_files").select("path"))


def skip_imported(spark, tables_dir):
    """Corpus image files not already stored under their source and name."""
    t = Tables(spark, tables_dir)
    return ingest.skip_imported(t.read("folders"), t.read("photo_files"), scan_store(t))


def orphan_media(spark, tables_dir):
    """Stored media files that no report refers to (listed, never deleted)."""
    t = Tables(spark, tables_dir)
    return ingest.orphan_media(t.read("photo_files"), scan_store(t))


# Display texts ------------------------------------------------------------------------------

def format_size(spark, tables_dir):
    """File size text in Ko or Mo for every report."""
    return display.format_size(_images(spark, tables_dir))


def format_dates(spark, tables_dir):
    """Upload time as text to the second, the minute and the day."""
    return display.format_dates(_images(spark, tables_dir))


def format_details(spark, tables_dir):
    """Detail-page texts of every report, with placeholders when missing."""
    return display.format_details(_images(spark, tables_dir))


def format_address(spark, tables_dir):
    """One-line postal address of every gazetteer place."""
    return display.format_address(Tables(spark, tables_dir).read("gazetteer"))


# Geocoding -------------------------------------------------------------------------------------

def reverse_geocode(spark, tables_dir, radius_m=geocode.DEFAULT_RADIUS_M):
    """Nearest gazetteer place within the radius of every located report."""
    t = Tables(spark, tables_dir)
    points = filters.filter_geolocated(t.images()).select("id", "latitude", "longitude")
    return geocode.reverse_geocode(points, t.read("gazetteer"), radius_m)


def fill_addresses(spark, tables_dir, radius_m=geocode.DEFAULT_RADIUS_M):
    """Addresses replaced by the nearest gazetteer address when one is found."""
    t = Tables(spark, tables_dir)
    return geocode.fill_addresses(t.images(), t.read("gazetteer"), radius_m)


# Data quality and demo data ----------------------------------------------------------------------

def audit_records(spark, tables_dir, as_of=None):
    """Rows breaking each domain rule of the report table."""
    return audit.audit_records(_images(spark, tables_dir), _as_of(as_of))


def resample_timestamps(spark, tables_dir, seed=0, as_of=None):
    """Seeded redraw of upload times over the 30 days before as_of."""
    return resample.resample_timestamps(_images(spark, tables_dir), _as_of(as_of), seed)


# Jobs that write -------------------------------------------------------------------------------

def _store(spark, store_root=None):
    return batch.ReportStore(spark, store_root)


def apply_annotations(spark, tables_dir, store_root=None):
    """Label edits merged into the store, written as a new snapshot."""
    return batch.apply_annotations(Tables(spark, tables_dir), _store(spark, store_root))


def apply_locations(spark, tables_dir, store_root=None):
    """Location edits merged into the store, written as a new snapshot."""
    return batch.apply_locations(Tables(spark, tables_dir), _store(spark, store_root))


def invalid_edits(spark, tables_dir, store_root=None):
    """Edits that cannot apply, written to their own quarantine table."""
    return batch.invalid_edits(Tables(spark, tables_dir), _store(spark, store_root))


def current_images(spark, tables_dir, store_root=None):
    """Compacted current store (both edit logs, rule label) as a new snapshot."""
    return batch.current_images(Tables(spark, tables_dir), _store(spark, store_root))


def bins_to_empty(spark, tables_dir, store_root=None):
    """Places whose latest report shows a dirty bin, from a new compacted snapshot."""
    return rounds.bins_to_empty(current_images(spark, tables_dir, store_root))


def cleanup_times(spark, tables_dir, store_root=None):
    """Week by week, how long dirty bins stayed dirty; the single spells are kept in the store."""
    store = _store(spark, store_root)
    spells = rounds.dirty_spells(batch.current_images(Tables(spark, tables_dir), store))
    return rounds.cleanup_times(spark.read.parquet(store.write_snapshot("dirty_spells", spells)))


def collection_rounds(spark, tables_dir, store_root=None, max_stops=routes.MAX_STOPS):
    """Short rounds past all places with a dirty bin. Places that no crew can be sent to, for
    want of a usable position, are listed in the store as ``unlocated_places``."""
    store = _store(spark, store_root)
    current = batch.current_images(Tables(spark, tables_dir), store)
    places = spark.read.parquet(store.write_snapshot(
        "dirty_places", routes.dirty_places(rounds.bins_to_empty(current), current)))
    store.write_snapshot("unlocated_places", places.where("not usable").drop("usable"))
    return routes.collection_rounds(places, max_stops)


def unify_addresses(spark, tables_dir, store_root=None):
    """One spelling for every place. The corrected reports are a new snapshot,
    ``unified_images``, which keeps the address as reported beside the common one."""
    store = _store(spark, store_root)
    unified = addresses.unify_addresses(batch.current_images(Tables(spark, tables_dir), store))
    written = spark.read.parquet(store.write_snapshot("unified_images", unified))
    return written.where(strip_space("reported_address") != "").select(
        "id", F.col("reported_address").alias("location_address"), F.col("location_address").alias("address"))


def nightly_run(spark, tables_dir, store_root=None, as_of=None):
    """Import, ingest, corrections, dashboard and map in one run; counts per source."""
    return batch.nightly_run(Tables(spark, tables_dir), _store(spark, store_root), _as_of(as_of))


def learned_labels(spark, tables_dir, store_root=None, seed=0):
    """Clean or dirty for every report, learned from the human labels. The model and
    its agreement with them, beside that of the rules, are kept in the store."""
    store, images = _store(spark, store_root), _images(spark, tables_dir)
    labels, model = learned.learned_labels(images, seed)
    path = store.write_snapshot("learned_labels", labels)
    labels = spark.read.parquet(path)
    if model is not None:
        model.save(f"{path}_model")
    store.write_snapshot("learned_agreement", learned.agreement(images, labels))
    return labels


def refresh_features(spark, tables_dir, store_root=None):
    """Photo statistics measured again from the stored photos, as a new snapshot."""
    t = Tables(spark, tables_dir)
    refreshed = photos.refresh_features(scan_store(t), t.read("photo_files"),
                                        t.read_optional("camera_photos"))
    path = _store(spark, store_root).write_snapshot("refreshed", refreshed)
    return spark.read.parquet(path).select(
        "id", "status", "file_size", "width", "height", *features.STAT_FIELDS, "automatic_label")


def ingest_submissions(spark, tables_dir, store_root=None):
    """Upload posts to appended report rows, with quarantine and media copies."""
    return batch.ingest_submissions(Tables(spark, tables_dir), _store(spark, store_root))


def archive_media(spark, tables_dir, store_root=None):
    """Original bytes of every accepted upload under its unique storage path."""
    return batch.archive_media(Tables(spark, tables_dir), _store(spark, store_root))


def import_dataset(spark, tables_dir, store_root=None, as_of=None):
    """Incremental load of the labelled corpus folders; per-file status."""
    return batch.import_dataset(Tables(spark, tables_dir), _store(spark, store_root),
                                _as_of(as_of))


def dashboard_refresh(spark, tables_dir, store_root=None, as_of=None):
    """Every dashboard dataset from one snapshot, written as tables."""
    return batch.dashboard_refresh(_images(spark, tables_dir), _store(spark, store_root),
                                   _as_of(as_of))


def map_refresh(spark, tables_dir, store_root=None, as_of=None):
    """Bounds, clusters and heat layers for every map filter, written as tables."""
    return batch.map_refresh(_images(spark, tables_dir), _store(spark, store_root),
                             _as_of(as_of))


def map_pyramid(spark, tables_dir, store_root=None, label="all", period="all", as_of=None):
    """Map clusters for every zoom level, written as one table."""
    return batch.map_pyramid(_images(spark, tables_dir), _store(spark, store_root), _as_of(as_of),
                             label, period)


def open_data_export(spark, tables_dir, store_root=None, k=10):
    """Where bins are dirty, in cells of at least k reports, written for the public."""
    store = _store(spark, store_root)
    return batch.open_data_export(batch.current_images(Tables(spark, tables_dir), store), store, k)


def gallery_page(spark, tables_dir, store_root=None, label=None, page=1, rows=pages.PAGE_ROWS):
    """One page of the gallery. The gallery is sorted on the first call for a label in a
    store; later pages read one or two files of it."""
    store, name = _store(spark, store_root), f"gallery_{label or 'all'}"
    if store.latest_snapshot(name) is None:
        kept = filters.filter_label_gallery(_images(spark, tables_dir), label)
        pages.write_ranked(kept, [F.col("id").desc()], store, name)
    return pages.read_page(store, name, page, rows)


def markers_page(spark, tables_dir, store_root=None, label="all", period="all", page=1,
                 rows=pages.PAGE_ROWS, as_of=None):
    """One page of the map markers, newest first, read like ``gallery_page``."""
    store, when = _store(spark, store_root), _as_of(as_of)
    name = f"markers_{label}_{period}_{when:%Y%m%d%H%M%S}"
    if store.latest_snapshot(name) is None:
        moment = F.col("upload_date").desc()
        markers = maps.map_markers(_images(spark, tables_dir), when, label, period, ranked=False, dated=True)
        pages.write_ranked(markers, [moment, F.col("id").desc()], store, name)
    return pages.read_page(store, name, page, rows).drop("upload_date")


def export_payloads(spark, tables_dir, store_root=None, label="all", period="all", as_of=None):
    """Statistics, marker and heat-point payloads written as JSON lines."""
    return batch.export_payloads(_images(spark, tables_dir), _store(spark, store_root),
                                 _as_of(as_of), label, period)
