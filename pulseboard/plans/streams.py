"""Streaming jobs over one table folder: run the stream to the end of its input, return the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.plans.behaviour import REACTOR_SESSIONS_SQL
from pulseboard.plans.exports import Exports, with_clean_tables
from pulseboard.plans.quality import event_time_duckdb
from pulseboard.plans.replies import CLEAN_REPLIES_DUCKDB
from pulseboard.session import work_dir
from pulseboard.streaming import answers, engagement as stream, sessions


def stream_clean_engagement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean reactions kept once per id in a Parquet sink that survives restarts."""
    out = out_dir or work_dir(spark, "stream_clean_engagement")
    stream.start_clean_engagement(spark, base_dir, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(stream.CLEAN_ENGAGEMENT_DDL).parquet(f"{out}/sink")


def stream_category_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running engagement score per category over the reaction stream."""
    out = out_dir or work_dir(spark, "stream_category_totals")
    posts = Exports(spark, base_dir).clean_posts
    stream.start_category_totals(spark, base_dir, posts, f"{out}/changes",
                                 f"{out}/checkpoint").awaitTermination()
    return stream.current_totals(spark, f"{out}/changes", ["category"]).select("category", "total_engagement_score")


def stream_hourly_category_windows(spark: SparkSession, base_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Reactions and score per category in hourly event-time windows over the reaction stream."""
    out = out_dir or work_dir(spark, "stream_hourly_windows")
    posts = Exports(spark, base_dir).clean_posts
    stream.start_hourly_category_windows(spark, base_dir, posts, f"{out}/changes",
                                         f"{out}/checkpoint").awaitTermination()
    return stream.current_totals(spark, f"{out}/changes", ["window_start", "category"]).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "category", "events",
        "total_engagement_score")


def stream_comment_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments with their replies of the next seven days, so that unanswered ones stand out."""
    out = out_dir or work_dir(spark, "stream_comment_answers")
    running = [answers.start_comments(spark, base_dir, f"{out}/comments", f"{out}/comments_checkpoint"),
               answers.start_replies(spark, base_dir, f"{out}/replies", f"{out}/replies_checkpoint")]
    for query in running:
        query.awaitTermination()
    return answers.comment_answers(spark.read.parquet(f"{out}/comments"), spark.read.parquet(f"{out}/replies"))


def stream_live_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of reacting users from the reaction stream, ended ones told from those still live."""
    out = out_dir or work_dir(spark, "stream_live_sessions")
    sessions.start_reactions(spark, base_dir, f"{out}/reactions", f"{out}/checkpoint").awaitTermination()
    return sessions.live_sessions(spark.read.parquet(f"{out}/reactions"))


STREAM_CATEGORY_TOTALS_SQL = with_clean_tables("""
SELECT category, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY category""")

STREAM_HOURLY_CATEGORY_WINDOWS_SQL = with_clean_tables(f"""
, ev AS (SELECT category, engagement_score, {event_time_duckdb('"timestamp"')} AS ts FROM activity)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       category, CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2, 3""")


STREAM_COMMENT_ANSWERS_SQL = with_clean_tables(CLEAN_REPLIES_DUCKDB + f"""
, comments AS (SELECT engagement_id AS comment_id, post_id, {event_time_duckdb('"timestamp"')} AS commented_at
               FROM clean_engagement WHERE engagement_type = 'COMMENT')
SELECT c.comment_id, c.post_id, c.commented_at, MIN(r.replied_at) AS first_reply_at,
       CAST(COUNT(r.replied_at) AS BIGINT) AS replies
FROM comments c LEFT JOIN clean_comment_replies r
  ON r.comment_id = c.comment_id AND r.replied_at BETWEEN c.commented_at AND c.commented_at + INTERVAL 7 DAYS
WHERE c.commented_at IS NOT NULL GROUP BY 1, 2, 3""")


STREAM_LIVE_SESSIONS_SQL = f"""
WITH sessions AS ({REACTOR_SESSIONS_SQL}),
latest AS ({with_clean_tables(f"""SELECT MAX({event_time_duckdb('"timestamp"')}) AS now FROM clean_engagement""")})
SELECT user_id, session_start, session_end, reactions, session_end > now AS live FROM sessions, latest"""
