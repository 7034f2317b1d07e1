"""Typed access to the report store and the raw input tables.

All tables are Parquet. ``Tables(spark, root)`` reads ``<root>/<name>.parquet``
with an explicit schema so a scan never infers types, and so that column pruning
and predicate pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_COLUMNS = [
    ("id", T.LongType()), ("filename", T.StringType()), ("original_filename", T.StringType()),
    ("filepath", T.StringType()), ("source", T.StringType()), ("upload_date", T.TimestampType()),
    ("location_address", T.StringType()), ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()), ("location_accuracy", T.DoubleType()),
    ("manual_label", T.StringType()), ("file_size", T.LongType()), ("width", T.IntegerType()),
    ("height", T.IntegerType()), ("avg_red", T.DoubleType()), ("avg_green", T.DoubleType()),
    ("avg_blue", T.DoubleType()), ("brightness", T.DoubleType()), ("contrast", T.DoubleType()),
    ("edge_score", T.DoubleType()), ("dark_ratio", T.DoubleType()), ("bright_ratio", T.DoubleType()),
]
IMAGE_FIELDS = [name for name, _ in IMAGE_COLUMNS]
IMAGES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in IMAGE_COLUMNS])

# Columns added to the store after its first version; older files lack them.
LATER_COLUMNS = ["location_address", "latitude", "longitude", "location_accuracy",
                 "dark_ratio", "bright_ratio"]
LEGACY_SCHEMA = T.StructType([f for f in IMAGES_SCHEMA.fields if f.name not in LATER_COLUMNS])

SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("path", T.StringType()), T.StructField("filename", T.StringType()),
    T.StructField("manual_label", T.StringType()), T.StructField("location_address", T.StringType()),
    T.StructField("latitude", T.StringType()), T.StructField("longitude", T.StringType()),
    T.StructField("location_accuracy", T.StringType()),
])
FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])
EXIF_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("lat_dms", T.ArrayType(T.DoubleType())), T.StructField("lat_ref", T.StringType()),
    T.StructField("lng_dms", T.ArrayType(T.DoubleType())), T.StructField("lng_ref", T.StringType()),
])
ANNOTATION_EDITS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("manual_label", T.StringType()), T.StructField("edited_at", T.TimestampType()),
])
LOCATION_EDITS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("latitude", T.StringType()), T.StructField("longitude", T.StringType()),
    T.StructField("location_address", T.StringType()), T.StructField("edited_at", T.TimestampType()),
])
GAZETTEER_SCHEMA = T.StructType(
    [T.StructField("place_id", T.LongType()), T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType())]
    + [T.StructField(n, T.StringType()) for n in
       ("house_number", "road", "suburb", "city", "town", "village", "postcode", "display_name")])
FOLDERS_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("manual_label", T.StringType()),
    T.StructField("source", T.StringType()),
])
RULES_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("weight", T.IntegerType()),
])

SCHEMAS = {
    "images": IMAGES_SCHEMA, "images_legacy": LEGACY_SCHEMA, "submissions": SUBMISSIONS_SCHEMA,
    "photo_files": FILES_SCHEMA, "camera_photos": FILES_SCHEMA, "exif_tags": EXIF_SCHEMA,
    "annotation_edits": ANNOTATION_EDITS_SCHEMA, "location_edits": LOCATION_EDITS_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA, "folders": FOLDERS_SCHEMA, "rules": RULES_SCHEMA,
}


class Tables:
    """The tables of one store, each at ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def images(self) -> DataFrame:
        return self.read("images").select(*IMAGE_FIELDS)

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read_optional(self, name: str) -> DataFrame | None:
        """The table, or None when the store has no such files."""
        return self.read(name) if self.exists(name) else None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def align_to_images(df: DataFrame) -> DataFrame:
    """Give any store file the full current column set, NULL where a column is missing."""
    present = set(df.columns)
    return df.select(*[
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in IMAGE_COLUMNS])


def scan_images(images: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """The whole store as one table: current files plus files written before the
    six location and tone columns existed. Ids never collide, so a plain union."""
    current = align_to_images(images)
    if legacy is None:
        return current
    return current.unionByName(align_to_images(legacy))


def scan_store(tables: Tables) -> DataFrame:
    """The store's current files plus its legacy files, when there are any."""
    return scan_images(tables.images(), tables.read_optional("images_legacy"))
