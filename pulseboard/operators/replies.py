"""Replies to comments: cleaned in SQL, with the comment's post and whether the post's author replied."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pulseboard.functions import sql
from pulseboard.operators.joins import splittable

CLEAN_REPLIES = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reply_id ORDER BY comment_id, user_id, replied_at NULLS LAST) AS copy
  FROM {replies}
  WHERE reply_id IS NOT NULL AND comment_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT r.reply_id, r.comment_id, r.user_id, clean_time(r.replied_at) AS replied_at,
       c.post_id, r.user_id = c.author_id AS by_author
FROM ranked r LEFT JOIN {comments} c ON r.comment_id = c.engagement_id
WHERE r.copy = 1
"""

COMMENTS = """
SELECT e.engagement_id, e.post_id, p.user_id AS author_id
FROM {engagement} e LEFT JOIN {posts} p ON e.post_id = p.post_id
WHERE clean_label(e.engagement_type) = 'COMMENT'
"""


def clean_comment_replies(replies: DataFrame, engagement: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per reply id, with its parsed time, the post of its comment and ``by_author``.

    Replies without id, comment or user are dropped, and the first copy of
    each id is kept.  ``post_id`` is null unless the comment is a clean
    reaction of type COMMENT; ``by_author`` is null unless that post is clean.
    """
    spark = replies.sparkSession
    sql.register(spark)
    comments = spark.sql(COMMENTS, engagement=engagement, posts=splittable(posts.select("post_id", "user_id"), "post_id"))
    return spark.sql(CLEAN_REPLIES, replies=replies, comments=comments)


def post_scorecard(posts: DataFrame, reactions: DataFrame, replies: DataFrame) -> DataFrame:
    """Everything each clean post received: reactions by type, score, reactors, replies, answered comments.

    All three tables are grouped and joined by ``post_id`` alone, so tables
    stored in buckets by post need no shuffle.  A comment is answered if the
    post's author replied to it.  Silent posts have 0 everywhere.
    """
    kind = F.col("engagement_type")
    received = reactions.where(F.col("engagement_score") > 0).groupBy("post_id").agg(
        F.count_if(kind == "LIKE").alias("likes"), F.count_if(kind == "COMMENT").alias("comments"),
        F.count_if(kind == "SHARE").alias("shares"), F.sum("engagement_score").alias("post_score"),
        F.countDistinct("user_id").alias("reactors"))
    answers = replies.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.countDistinct(F.when(F.col("by_author"), F.col("comment_id"))).alias("answered_comments"))
    counts = ["likes", "comments", "shares", "post_score", "reactors", "replies", "answered_comments"]
    return (posts.select("post_id", "category").join(received, "post_id", "left").join(answers, "post_id", "left")
            .select("post_id", "category", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
