"""Cleaning the three exports.

Each export is cleaned in a fixed order: cast, drop incomplete rows,
deduplicate by key, normalise labels, score.  The order matters: an
incomplete copy of a row never beats a complete one, and a category made only
of spaces survives as ''.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from pulseboard.functions.numbers import parse_int
from pulseboard.functions.text import normalize_label
from pulseboard.operators.dedup import first_by_key

# Weight of each normalised reaction type; any other type scores 0.
ENGAGEMENT_WEIGHTS = {"LIKE": 1, "COMMENT": 2, "SHARE": 3}

POST_COLUMNS = ["post_id", "user_id", "category", "post_type", "content_length",
                "created_at", "region"]
POST_REQUIRED = ["post_id", "user_id", "category"]
POST_LABELS = ["category", "post_type", "region"]

ENGAGEMENT_COLUMNS = ["engagement_id", "post_id", "engagement_type", "engagement_value",
                      "user_id", "timestamp"]
ENGAGEMENT_REQUIRED = ["engagement_id", "post_id", "engagement_type"]

USER_COLUMNS = ["creator_user_id", "username", "country", "account_type",
                "followers_count", "join_date"]
USER_REQUIRED = ["creator_user_id", "username"]


def drop_incomplete(df: DataFrame, required) -> DataFrame:
    """Drop rows where any required column is null."""
    return df.na.drop("any", subset=list(required))


def score_engagement(type_col, weights: Mapping[str, int] = ENGAGEMENT_WEIGHTS) -> Column:
    """Integer weight of a normalised reaction type, 0 for anything else."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = None
    for label, weight in weights.items():
        expr = (F.when(t == label, F.lit(weight)) if expr is None
                else expr.when(t == label, F.lit(weight)))
    return expr.otherwise(F.lit(0)).cast("int")


def left_out_rows(raw: DataFrame, required, order) -> DataFrame:
    """The raw rows that cleaning leaves out, as delivered, with their outcome.

    A row is 'incomplete' if a column of ``required`` is null; its first one
    is the key.  Of a key's complete rows the first by ``order`` is kept, and
    every other is 'repeated'.  Exact copies are counted before the shuffle.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    complete = drop_incomplete(copies, required)
    incomplete = copies.where(reduce(or_, [F.col(c).isNull() for c in required]))
    window = Window.partitionBy(required[0]).orderBy(*[F.asc_nulls_last(c) if isinstance(c, str) else c.asc_nulls_last()
                                                       for c in [*order, *raw.columns]])
    kept = (F.row_number().over(window) == 1).cast("int")
    left = (complete.withColumn("_copies", F.col("_copies") - kept).where("_copies > 0").withColumn("outcome", F.lit("repeated"))
            .unionByName(incomplete.withColumn("outcome", F.lit("incomplete"))))
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per post id with required fields present and labels normalised.

    Drops ``title``; requires post_id, user_id and category; keeps the first
    copy of each post id by the remaining columns; then trims ASCII spaces
    from category, post_type and region and upper-cases them.
    """
    df = drop_incomplete(posts.select(*POST_COLUMNS), POST_REQUIRED)
    df = first_by_key(df, ["post_id"], POST_COLUMNS[1:])
    return df.withColumns({c: normalize_label(c) for c in POST_LABELS})


def clean_posts_with_title(posts: DataFrame) -> DataFrame:
    """Clean posts that keep the raw title of the surviving copy."""
    df = drop_incomplete(posts.select(*POST_COLUMNS, "title"), POST_REQUIRED)
    df = first_by_key(df, ["post_id"], POST_COLUMNS[1:])
    return df.withColumns({c: normalize_label(c) for c in POST_LABELS})


def clean_engagement(engagement: DataFrame,
                     weights: Mapping[str, int] = ENGAGEMENT_WEIGHTS) -> DataFrame:
    """One scored row per reaction id.

    ``engagement_value`` becomes a lenient int; rows without id, post or type
    are dropped; the first copy of each id is kept; the type is normalised and
    weighted.  The value never affects the score.
    """
    df = engagement.select(*ENGAGEMENT_COLUMNS).withColumn(
        "engagement_value", parse_int("engagement_value"))
    df = drop_incomplete(df, ENGAGEMENT_REQUIRED)
    df = first_by_key(df, ["engagement_id"], ENGAGEMENT_COLUMNS[1:])
    df = df.withColumn("engagement_type", normalize_label("engagement_type"))
    return df.withColumn("engagement_score", score_engagement("engagement_type", weights))


def clean_users(users: DataFrame, keep=()) -> DataFrame:
    """One profile per id, keyed ``creator_user_id``, with a required username.

    ``followers_count`` becomes a lenient int ('-1' stays -1).  Country,
    account type and join date are left as delivered.  Columns named in
    ``keep`` ride along from the surviving row.
    """
    df = users.select(
        F.col("user_id").alias("creator_user_id"), "username", "country", "account_type",
        parse_int("followers_count").alias("followers_count"), "join_date", *keep)
    df = drop_incomplete(df, USER_REQUIRED)
    # Profiles dedup as an aggregate so the optimizer knows ids are unique and
    # drops the profile join from reports that read no profile column.
    return first_by_key(df, ["creator_user_id"], USER_COLUMNS[1:], as_aggregate=True)
