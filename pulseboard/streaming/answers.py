"""Comments and their replies, matched while both arrive.

Each of the two exports is a stream with a log of its own (``copies``), so
neither waits for the other: a comment may come before or after its replies.
``comment_answers`` matches the latest copies in both logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.text import normalize_label
from pulseboard.functions.times import parse_event_time
from pulseboard.operators.cleaning import ENGAGEMENT_COLUMNS, drop_incomplete
from pulseboard.sources.tables import stream_table
from pulseboard.streaming.copies import complete_reactions, latest_copies, start_log

REPLY_COLUMNS = ["reply_id", "comment_id", "user_id", "replied_at"]
ANSWER_HOURS = 7 * 24


def start_comments(spark: SparkSession, base_dir: str, log: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log the comments among the reactions; ``commented_at`` is null if the kept copy is no comment with a time."""
    is_comment = normalize_label("engagement_type") == "COMMENT"
    values = {"post_id": F.col("post_id"), "commented_at": F.when(is_comment, parse_event_time("timestamp"))}
    return start_log(complete_reactions(spark, base_dir, max_files_per_trigger), ENGAGEMENT_COLUMNS, values, is_comment,
                     log, checkpoint, available_now)


def start_replies(spark: SparkSession, base_dir: str, log: str, checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log the replies with their comment and parsed time."""
    rows = stream_table(spark, base_dir, "comment_replies", max_files_per_trigger).select(*REPLY_COLUMNS)
    values = {"comment_id": F.col("comment_id"), "replied_at": parse_event_time("replied_at")}
    return start_log(drop_incomplete(rows, REPLY_COLUMNS[:3]), REPLY_COLUMNS, values, F.lit(True), log, checkpoint, available_now)


def comment_answers(comments: DataFrame, replies: DataFrame, within_hours: int = ANSWER_HOURS) -> DataFrame:
    """Every comment logged so far, with its first reply's time and its replies within ``within_hours``."""
    comments = latest_copies(comments, "engagement_id").where("commented_at IS NOT NULL").withColumnRenamed(
        "engagement_id", "comment_id")
    replies = latest_copies(replies, "reply_id").select(F.col("comment_id").alias("_answers"), "replied_at")
    last = F.col("commented_at") + F.make_dt_interval(hours=F.lit(within_hours))
    matched = comments.join(replies, (F.col("comment_id") == F.col("_answers")) & F.col("replied_at").between(
        F.col("commented_at"), last), "left")
    return matched.groupBy("comment_id", "post_id", "commented_at").agg(
        F.min("replied_at").alias("first_reply_at"), F.count("replied_at").alias("replies"))
