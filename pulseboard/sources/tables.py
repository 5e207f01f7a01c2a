"""Declared schemas of the platform exports and readers for a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
The schemas below are what the platform delivers: every column is text except
the post's ``content_length`` and the landing and snapshot times (zone-less,
meaning UTC), because dirty numbers and
dates only become typed after cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


POSTS_SCHEMA = T.StructType(
    _text("post_id", "user_id", "category", "post_type")
    + [T.StructField("content_length", T.IntegerType(), True)]
    + _text("created_at", "region", "title"))

ENGAGEMENT_SCHEMA = T.StructType(_text(
    "engagement_id", "post_id", "engagement_type", "engagement_value", "user_id", "timestamp"))

USERS_SCHEMA = T.StructType(_text(
    "user_id", "username", "country", "account_type", "followers_count", "join_date"))

ENGAGEMENT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

PROFILE_UPDATES_SCHEMA = T.StructType(
    USERS_SCHEMA.fields + [T.StructField("updated_at", T.TimestampNTZType(), True)])

COMMENT_REPLIES_SCHEMA = T.StructType(
    [T.StructField("reply_id", T.LongType(), True)] + _text("comment_id", "user_id", "replied_at"))

FILE_MANIFESTS_SCHEMA = T.StructType(
    _text("file_name", "exporter") + [T.StructField("line_count", T.LongType(), True)])

EXPORT_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "engagement": ENGAGEMENT_SCHEMA,
    "users": USERS_SCHEMA,
    "engagement_files": ENGAGEMENT_FILES_SCHEMA,
    "profile_updates": PROFILE_UPDATES_SCHEMA,
    "comment_replies": COMMENT_REPLIES_SCHEMA,
    "file_manifests": FILE_MANIFESTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder.

    Known exports are read with their declared schema, so no schema
    inference pass runs and a drifted file fails loudly instead of silently
    changing types.
    """
    reader = spark.read
    schema = EXPORT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_exports(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw exports: posts, engagement, users."""
    return tuple(read_table(spark, base_dir, n) for n in ("posts", "engagement", "users"))


# What a micro-batch reads at most (single files stay whole), so a large backlog needs no more memory than a small one.
MAX_BYTES_PER_TRIGGER = 256 * 1024 * 1024


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of the folder as a file stream with its declared schema.

    The file source watches a folder or a glob; a one-character class turns
    the table's own path into a glob that matches only itself, whether the
    table is a single Parquet file or a folder of parts.  A backlog is read in
    micro-batches of bounded size, or of ``max_files_per_trigger`` files.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(EXPORT_SCHEMAS[name]).option("basePath", base_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
