"""The activity table: one wide row per scored reaction on a clean post."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pulseboard.operators.cleaning import POST_COLUMNS, USER_COLUMNS
from pulseboard.operators.joins import balanced_join, join_with_hot_keys
from pulseboard.operators.sketches import heavy_hitters

ACTIVITY_COLUMNS = POST_COLUMNS + [
    "engagement_id", "engagement_type", "engagement_value", "timestamp", "engagement_score",
] + USER_COLUMNS


def build_activity(posts: DataFrame, engagement: DataFrame, users: DataFrame,
                   hot_post_fraction: float | None = None) -> DataFrame:
    """Join clean posts, clean reactions and clean profiles; keep scored rows.

    Posts and reactions are inner-joined on post_id (the reacting user's id is
    dropped, so ``user_id`` is the post's author); the author's profile is
    left-joined on ``user_id = creator_user_id`` and is null when the author
    has no clean profile.

    Profiles are unique per id, so joining them to posts first gives the same
    rows as joining them to the joined table, while only the (much smaller)
    posts table is shuffled by author; the reactions are shuffled once, by
    post.  Neither join forces a strategy: adaptive execution picks broadcast
    or sort-merge from runtime sizes and splits skewed partitions (a viral
    post) across tasks.  The score filter is pushed below the join.

    With ``hot_post_fraction`` the posts holding at least that share of the
    reactions are found first with a bounded sketch, and their reactions join
    a broadcast copy of just those posts instead of being shuffled to one
    task each - an explicit split that does not depend on runtime skew
    detection, at the cost of one extra pass over the reactions.
    """
    events = engagement.drop("user_id").where(F.col("engagement_score") > 0)
    authored = posts.join(users, posts["user_id"] == users["creator_user_id"], "left")
    if hot_post_fraction is None:
        return balanced_join(events, authored, "post_id").select(*ACTIVITY_COLUMNS)
    hot = heavy_hitters(events, "post_id", threshold=hot_post_fraction)
    return join_with_hot_keys(events, authored, "post_id", hot, "inner").select(*ACTIVITY_COLUMNS)


def scored_reactions(posts: DataFrame, engagement: DataFrame) -> DataFrame:
    """Clean reactions on clean posts, with the reactor and the post's author.

    Columns: engagement_id, post_id, reactor_id, author_id, category,
    engagement_type, engagement_score, timestamp.  Rows with score 0 are kept;
    callers filter as they need.
    """
    p = posts.select("post_id", F.col("user_id").alias("author_id"), "category")
    e = engagement.select("engagement_id", "post_id", F.col("user_id").alias("reactor_id"),
                          "engagement_type", "engagement_score", "timestamp")
    return balanced_join(e, p, "post_id")


def post_totals(posts: DataFrame, engagement: DataFrame) -> DataFrame:
    """Every clean post with ``post_score``, the summed score of its activity rows (0 if none).

    A post's activity rows are exactly its scored clean reactions (the
    profile join never adds or removes rows), so reactions are summed per
    post first - the viral post collapses map-side into one partial sum - and
    joined to the posts once, without building the wide activity table.
    """
    scores = engagement.where(F.col("engagement_score") > 0).groupBy("post_id").agg(
        F.sum("engagement_score").alias("post_score"))
    return (posts.join(scores, "post_id", "left")
            .withColumn("post_score", F.coalesce("post_score", F.lit(0)).cast("bigint")))
