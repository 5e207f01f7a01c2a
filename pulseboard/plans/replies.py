"""Reports that bring in the replies to comments, each beside its expected-result SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import replies as R
from pulseboard.plans.exports import Exports, with_clean_tables
from pulseboard.plans.quality import event_time_duckdb
from pulseboard.session import work_dir
from pulseboard.sinks.tables import store_in_buckets


def clean_comment_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean replies with their post, by SQL that calls the cleaning rules as functions."""
    exports = Exports(spark, base_dir)
    return R.clean_comment_replies(exports.raw("comment_replies"), exports.clean_engagement, exports.clean_posts)


CLEAN_REPLIES_DUCKDB = f"""
, reply_copies AS (
  SELECT *, row_number() OVER (PARTITION BY reply_id ORDER BY comment_id, user_id, replied_at NULLS LAST) AS rn
  FROM comment_replies WHERE reply_id IS NOT NULL AND comment_id IS NOT NULL AND user_id IS NOT NULL),
clean_comment_replies AS (
  SELECT r.reply_id, r.comment_id, r.user_id, {event_time_duckdb('r.replied_at')} AS replied_at,
         e.post_id, r.user_id = p.user_id AS by_author
  FROM reply_copies r
  LEFT JOIN clean_engagement e ON e.engagement_id = r.comment_id AND e.engagement_type = 'COMMENT'
  LEFT JOIN clean_posts p ON p.post_id = e.post_id
  WHERE r.rn = 1)"""

CLEAN_COMMENT_REPLIES_SQL = with_clean_tables(CLEAN_REPLIES_DUCKDB + """
SELECT * FROM clean_comment_replies""")


def post_scorecard(spark: SparkSession, base_dir: str, out_dir: str | None = None, prefix: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Store clean posts, reactions and replies in buckets by post, and report what each post received.

    The tables are named ``<prefix>_posts``, ``_reactions`` and ``_replies``
    (without ``prefix``, a new name for each run) and lie below ``out_dir``.
    There are as many buckets as shuffle partitions unless ``buckets`` says
    otherwise.  Replies are cleaned from the stored posts and reactions.
    """
    out = out_dir or work_dir(spark, "post_scorecard")
    prefix = prefix or f"by_post_{uuid.uuid4().hex[:12]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(df: DataFrame, name: str) -> DataFrame:
        return store_in_buckets(df, f"{prefix}_{name}", "post_id", f"{out}/{name}", buckets)

    exports = Exports(spark, base_dir)
    posts = store(exports.clean_posts, "posts")
    reactions = store(exports.clean_engagement, "reactions")
    replies = store(R.clean_comment_replies(exports.raw("comment_replies"), reactions, posts), "replies")
    return R.post_scorecard(posts, reactions, replies)


POST_SCORECARD_SQL = with_clean_tables(CLEAN_REPLIES_DUCKDB + """
, received AS (
  SELECT post_id, COUNT(*) FILTER (WHERE engagement_type = 'LIKE') AS likes,
         COUNT(*) FILTER (WHERE engagement_type = 'COMMENT') AS comments,
         COUNT(*) FILTER (WHERE engagement_type = 'SHARE') AS shares,
         SUM(engagement_score) AS post_score, COUNT(DISTINCT user_id) AS reactors
  FROM clean_engagement WHERE engagement_score > 0 GROUP BY 1),
answers AS (
  SELECT post_id, COUNT(*) AS replies, COUNT(DISTINCT comment_id) FILTER (WHERE by_author) AS answered_comments
  FROM clean_comment_replies GROUP BY 1)
SELECT p.post_id, p.category, CAST(COALESCE(likes, 0) AS BIGINT) AS likes,
       CAST(COALESCE(comments, 0) AS BIGINT) AS comments, CAST(COALESCE(shares, 0) AS BIGINT) AS shares,
       CAST(COALESCE(post_score, 0) AS BIGINT) AS post_score, CAST(COALESCE(reactors, 0) AS BIGINT) AS reactors,
       CAST(COALESCE(replies, 0) AS BIGINT) AS replies,
       CAST(COALESCE(answered_comments, 0) AS BIGINT) AS answered_comments
FROM clean_posts p LEFT JOIN received USING (post_id) LEFT JOIN answers USING (post_id)""")
