"""Structured Streaming over the reaction export.

Reactions are read as a file stream, cleaned row by row exactly like the
batch ``clean_engagement`` (lenient value cast, required fields, normalised
and weighted type) and deduplicated by reaction id in the stream's state, so
a copy arriving in a later micro-batch is dropped.  Progress and state live
in a checkpoint folder: a stopped query restarted on the same folder neither
loses nor repeats rows.

Running totals equal the batch reports in whatever order copies of a reaction
arrive.  Per reaction id the state holds the copy that batch cleaning would
keep of all copies so far, and the one it kept when the id first came.  Each
micro-batch adds the sums of its new reactions to a log, and a correction for
each reaction whose kept copy has changed (``changes/_epoch=<n>``, overwritten
if that batch is replayed).  ``current_totals`` adds them up.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.numbers import parse_int
from pulseboard.functions.text import normalize_label
from pulseboard.functions.times import parse_event_time, utc_trunc
from pulseboard.operators.cleaning import (ENGAGEMENT_COLUMNS, ENGAGEMENT_REQUIRED,
                                           drop_incomplete, score_engagement)
from pulseboard.operators.dedup import nulls_last
from pulseboard.operators.joins import look_up_spread
from pulseboard.operators.sketches import heavy_hitters
from pulseboard.session import stored
from pulseboard.sources.tables import read_table, stream_table
from pulseboard.streaming.copies import complete_reactions
from pulseboard.streaming.state import start

CLEAN_ENGAGEMENT_DDL = ("engagement_id string, post_id string, engagement_type string, "
                        "engagement_value int, user_id string, timestamp string, engagement_score int")


def clean_rows(stream: DataFrame) -> DataFrame:
    """The per-row part of reaction cleaning (no deduplication)."""
    df = stream.select(*ENGAGEMENT_COLUMNS).withColumn(
        "engagement_value", parse_int("engagement_value"))
    df = drop_incomplete(df, ENGAGEMENT_REQUIRED)
    df = df.withColumn("engagement_type", normalize_label("engagement_type"))
    return df.withColumn("engagement_score", score_engagement("engagement_type"))


def start_clean_engagement(spark: SparkSession, base_dir: str, sink: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream clean, deduplicated reactions into a Parquet folder (exactly once)."""
    stream = stream_table(spark, base_dir, "engagement", max_files_per_trigger)
    clean = clean_rows(stream).dropDuplicates(["engagement_id"])
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return start(spark, writer, available_now)


def _with_category(spark: SparkSession, base_dir: str, posts: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """The stream of complete reactions with their post's category, null if the post is unknown.

    The categories are stored once instead of being cleaned again in every
    micro-batch.  Posts that have a large share of the reactions by now are
    found first, so that a viral post's reactions don't meet in one task.
    """
    categories = stored(posts.select("post_id", "category"), "post-categories")
    viral = stored(heavy_hitters(read_table(spark, base_dir, "engagement"), "post_id").select("post_id"), "viral-posts")
    return look_up_spread(complete_reactions(spark, base_dir, max_files_per_trigger), categories, "post_id", viral, "engagement_id")


def _start_totals(rows: DataFrame, keys: dict[str, Column], changes: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Log the reactions and score of a stream of complete rows by ``keys``, expressions over its columns.

    ``current_timestamp()`` is the same for all rows of a micro-batch, also
    when it is replayed, so it tells an id's first batch from later ones.  The
    clock must not go back between batches.
    """
    score = score_engagement(normalize_label("engagement_type"))
    counts = reduce(and_, [key.isNotNull() for key in keys.values()], score > 0)
    copy = F.struct(*nulls_last(ENGAGEMENT_COLUMNS[1:]), *[F.when(counts, key).alias(name) for name, key in keys.items()],
                    F.when(counts, score).otherwise(0).alias("score"))
    copies = rows.select("engagement_id", copy.alias("copy"), F.current_timestamp().alias("batch"))
    kept = copies.groupBy("engagement_id").agg(F.min("copy").alias("kept"), F.min(F.struct("batch", "copy")).alias("first"))
    changed = kept.select("engagement_id", "kept", F.col("first.copy").alias("first"),
                          (F.col("first.batch") == F.current_timestamp()).alias("new"))

    def write(df: DataFrame, epoch: int) -> None:
        signed = F.when(F.col("new"), F.array(F.struct(F.lit(1).alias("sign"), F.col("kept").alias("copy")))).otherwise(
            F.array(F.struct(F.lit(1).alias("sign"), F.col("kept").alias("copy")),
                    F.struct(F.lit(-1).alias("sign"), F.col("first").alias("copy"))))
        parts = df.where(F.col("new") | (F.col("kept") != F.col("first"))).select(
            F.when(~F.col("new"), F.col("engagement_id")).alias("corrected_id"), F.inline(signed))
        sums = parts.groupBy("corrected_id", *[F.col(f"copy.{name}").alias(name) for name in keys]).agg(
            F.sum(F.when(F.col("copy.score") > 0, F.col("sign")).otherwise(0)).alias("events"),
            F.sum(F.col("sign") * F.col("copy.score")).alias("total_engagement_score"))
        sums.write.mode("overwrite").parquet(f"{changes}/_epoch={epoch}")

    return start(rows.sparkSession, changed.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint), available_now)


def current_totals(spark: SparkSession, changes: str, keys: list[str]) -> DataFrame:
    """The running result: ``events`` and ``total_engagement_score`` per ``keys``.

    Of the corrections of one reaction only the latest counts.
    """
    log = spark.read.parquet(changes)
    corrections = log.where("corrected_id IS NOT NULL")
    latest = corrections.groupBy("corrected_id").agg(F.max("_epoch").alias("_epoch"))
    counted = log.where("corrected_id IS NULL").unionByName(corrections.join(latest, ["corrected_id", "_epoch"], "left_semi"))
    return counted.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.sum("events").alias("events"), F.sum("total_engagement_score").alias("total_engagement_score")).where("events > 0")


def start_category_totals(spark: SparkSession, base_dir: str, posts: DataFrame, changes: str,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running score per category: the reaction stream joined to clean posts (a static table)."""
    rows = _with_category(spark, base_dir, posts, max_files_per_trigger)
    return _start_totals(rows, {"category": F.col("category")}, changes, checkpoint, available_now)


def start_hourly_category_windows(spark: SparkSession, base_dir: str, posts: DataFrame,
                                  changes: str, checkpoint: str, available_now: bool = True,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Reactions and score per category in hourly UTC event-time windows.

    Every reaction counts in its window however late it arrives, so there is
    no watermark: one wrong date in the future would move it and drop valid
    rows.  The state keeps an entry for each reaction id, none for windows.
    """
    rows = _with_category(spark, base_dir, posts, max_files_per_trigger)
    keys = {"window_start": utc_trunc(parse_event_time("timestamp"), "hour"), "category": F.col("category")}
    return _start_totals(rows, keys, changes, checkpoint, available_now)
