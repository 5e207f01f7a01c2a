"""Time-based behaviour of reactions: sessions, bursts, hourly trends, first responses.

Times are the parsed UTC event times (``parse_event_time``); rows whose text
does not parse are left out.  Every report is a grouped aggregate (with a
map-side partial step) or a per-group top-k, so a viral post or a bursting
account is reduced before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pulseboard.functions.times import parse_event_time, utc_date, utc_field, utc_trunc
from pulseboard.session import materialize

SESSION_GAP_MINUTES = 30
BURST_THRESHOLD = 10


def with_event_time(df: DataFrame, text: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the parsed event time and keep only rows where it parses."""
    return df.withColumn(out, parse_event_time(text)).where(F.col(out).isNotNull())


def reactor_sessions(reactions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per reacting user: runs of reactions whose gaps are all under ``gap_minutes``.

    A gap of exactly ``gap_minutes`` starts a new session; ``session_end`` is
    the last reaction plus the gap.

    Time is cut into buckets one gap wide, so all of a user's reactions in one
    bucket belong to the same session.  Reactions are summed per user, bucket
    and post before any shuffle; sessions are found over one row per active
    bucket, however many reactions an account fires.

    Reactions without a ``post_id`` column give sessions without
    ``distinct_posts``: they are summed per user and bucket, and no post is
    joined back to its session.
    """
    gap = gap_minutes * 60_000_000
    df = with_event_time(reactions.where(F.col("user_id").isNotNull())).withColumn("_t", F.unix_micros("event_time"))
    df = df.withColumn("_b", F.floor(F.col("_t") / F.lit(gap)))
    sums = [F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last")]
    counts = [F.sum("_n").alias("reactions")]
    if "post_id" in reactions.columns:
        visits = materialize(df.groupBy("user_id", "_b", "post_id").agg(*sums))
        buckets = visits.groupBy("user_id", "_b").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        rows = visits.join(_bucket_sessions(buckets, gap).select("user_id", "_b", "_session"), ["user_id", "_b"])
        counts.append(F.countDistinct("post_id").alias("distinct_posts"))
    else:
        rows = _bucket_sessions(df.groupBy("user_id", "_b").agg(*sums), gap)
    sessions = rows.groupBy("user_id", "_session").agg(F.max("_last").alias("_last"), *counts)
    return sessions.select(
        "user_id", F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"), *sessions.columns[3:])


def _bucket_sessions(buckets: DataFrame, gap: int) -> DataFrame:
    """Add ``_session``, the first reaction of the session that each of a user's active buckets belongs to."""
    by_user = Window.partitionBy("user_id").orderBy("_b")
    buckets = buckets.withColumn("_before", F.lag("_last").over(by_user))
    starts = F.when(F.col("_before").isNull() | (F.col("_first") - F.col("_before") >= gap), F.col("_first"))
    return buckets.withColumn("_session", F.max(starts).over(by_user))


def burst_reactors(reactions: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Accounts with ``threshold`` or more reactions inside one UTC minute.

    Counts per (user, minute) first; the per-user report then reads only
    those counts, so the user's total comes from the same aggregate.
    """
    df = with_event_time(reactions.where(F.col("user_id").isNotNull()))
    per_minute = df.groupBy("user_id", utc_trunc("event_time", "minute").alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n"))
    burst = F.col("_n") >= threshold
    return (per_minute.groupBy("user_id").agg(
        F.count_if(burst).cast("bigint").alias("burst_minutes"),
        F.max(F.when(burst, F.col("_n"))).cast("bigint").alias("max_per_minute"),
        F.sum("_n").cast("bigint").alias("reactions"))
        .where(F.col("burst_minutes") > 0))


def hour_of_day_activity(activity: DataFrame) -> DataFrame:
    """Scored reactions and score by UTC weekday (1 = Monday) and hour."""
    df = with_event_time(activity)
    return df.groupBy(
        (utc_field("event_time", "weekday") + 1).cast("int").alias("weekday"),
        utc_field("event_time", "hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("engagement_score").cast("bigint").alias("total_engagement_score"))


def trending_posts_hourly(activity: DataFrame, k: int = 5) -> DataFrame:
    """The k posts with the most scored reactions in each UTC hour, ties by post id."""
    counts = with_event_time(activity).groupBy(
        utc_trunc("event_time", "hour").alias("window_start"), "post_id").agg(
        F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("window_start").orderBy(F.desc("events"), F.asc("post_id"))
    return (counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("window_start", "position", "post_id", "events"))


def post_first_response(activity: DataFrame) -> DataFrame:
    """Per post with a parsable creation time: first reaction, minutes to it, first-day reactions."""
    df = activity.withColumn("created", parse_event_time("created_at")) \
        .where(F.col("created").isNotNull()) \
        .withColumn("_t", parse_event_time("timestamp"))
    first_day = (F.col("_t") >= F.col("created")) & \
                (F.col("_t") < F.col("created") + F.expr("INTERVAL 24 HOURS"))
    out = df.groupBy("post_id", "created").agg(
        F.min("_t").alias("first_reaction_at"),
        F.count_if(first_day).cast("bigint").alias("first_day_reactions"))
    minutes = F.floor((F.unix_micros("first_reaction_at") - F.unix_micros("created"))
                      / F.lit(60_000_000)).cast("bigint")
    return out.select("post_id", "created", "first_reaction_at",
                      minutes.alias("minutes_to_first"), "first_day_reactions")


def daily_category_engagement(activity: DataFrame) -> DataFrame:
    """Reactions and score per (UTC event date, category); unparsed times form the null date."""
    return activity.groupBy(
        utc_date(parse_event_time("timestamp")).alias("event_date"), "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("engagement_score").cast("bigint").alias("total_engagement_score"))


def rolling_category_score(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per category, every date from its first to its last day with the day's and the trailing ``days`` score.

    The calendar is generated per category from its own first and last date
    (``sequence``), so the window runs over consecutive rows and missing days
    count as 0.
    """
    known = materialize(daily.where(F.col("event_date").isNotNull()).groupBy("category", "event_date").agg(
        F.sum("total_engagement_score").alias("daily_score")))
    bounds = known.groupBy("category").agg(F.min("event_date").alias("_lo"),
                                           F.max("event_date").alias("_hi"))
    calendar = bounds.select("category", F.explode(F.sequence("_lo", "_hi")).alias("event_date"))
    filled = calendar.join(known, ["category", "event_date"], "left").withColumn(
        "daily_score", F.coalesce("daily_score", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("category").orderBy("event_date").rowsBetween(-(days - 1), 0)
    return filled.withColumn("score_7d", F.sum("daily_score").over(w).cast("bigint")).select(
        "category", "event_date", "daily_score", "score_7d")


def creator_weekly_trend(activity: DataFrame) -> DataFrame:
    """Per matched creator and UTC week (Monday start): scored reactions, score, and the change
    against the creator's score in the calendar week before (0 when it had none).

    The previous week comes from a keyed self-join of the weekly totals, so a
    creator with a long history never needs a window over all its weeks.
    """
    df = with_event_time(activity.where(F.col("creator_user_id").isNotNull()))
    weekly = materialize(df.groupBy(
        "creator_user_id", utc_date(utc_trunc("event_time", "week")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("engagement_score").cast("bigint").alias("score")))
    before = weekly.select("creator_user_id", F.date_add("week_start", 7).alias("week_start"),
                           F.col("score").alias("prev_week_score"))
    return (weekly.join(before, ["creator_user_id", "week_start"], "left")
            .withColumn("prev_week_score", F.coalesce("prev_week_score", F.lit(0)).cast("bigint"))
            .withColumn("change", F.col("score") - F.col("prev_week_score"))
            .select("creator_user_id", "week_start", "events", "score", "prev_week_score", "change"))


def post_decay_curve(activity: DataFrame, posts: DataFrame) -> DataFrame:
    """How fast posts go stale: scored reactions per whole hour since creation, per category.

    Only reactions at or after their post's parsed creation time count.
    ``posts`` is the number of clean posts of the category with a parsable
    creation time, and ``per_post`` the reactions per such post.
    """
    df = activity.withColumn("_created", parse_event_time("created_at")) \
        .withColumn("_t", parse_event_time("timestamp")) \
        .where(F.col("_created").isNotNull() & (F.col("_t") >= F.col("_created")))
    hours = F.floor((F.unix_micros("_t") - F.unix_micros("_created")) / F.lit(3_600_000_000)).cast("int")
    curve = df.groupBy("category", hours.alias("hours_since")).agg(F.count(F.lit(1)).alias("events"))
    base = posts.where(parse_event_time("created_at").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("posts"))
    return curve.join(base, "category", "inner").select(
        "category", "hours_since", "events", "posts",
        (F.col("events") / F.col("posts")).alias("per_post"))


def region_category_mix(activity: DataFrame) -> DataFrame:
    """Month-over-month mix of each region's score across categories.

    For each (region, UTC month, category): the score, its share of the
    region's score that month, and the share in the month before (0 when the
    category had none then), so shifts in what a region engages with stand
    out.  Shares come from a keyed join to the (region, month) totals and the
    previous month from a keyed self-join; no window spans a whole region.
    """
    df = with_event_time(activity).withColumn("month", F.trunc(utc_date("event_time"), "month"))
    cells = materialize(df.groupBy("region", "month", "category").agg(
        F.sum("engagement_score").cast("bigint").alias("score")))
    totals = cells.groupBy("region", "month").agg(F.sum("score").alias("_region_score"))
    totals = totals.select(F.col("region").alias("_r"), F.col("month").alias("_m"), "_region_score")
    shares = cells.join(totals, F.col("region").eqNullSafe(F.col("_r")) & (F.col("month") == F.col("_m")),
                        "inner").withColumn("share", F.col("score") / F.col("_region_score"))
    previous = shares.select(F.col("region").alias("_pr"), F.add_months("month", 1).alias("_pm"),
                             F.col("category").alias("_pc"), F.col("share").alias("prev_share"))
    same = (F.col("region").eqNullSafe(F.col("_pr")) & (F.col("month") == F.col("_pm"))
            & (F.col("category") == F.col("_pc")))
    return (shares.join(previous, same, "left")
            .withColumn("prev_share", F.coalesce("prev_share", F.lit(0.0)))
            .select("region", "month", "category", "score", "share", "prev_share",
                    (F.col("share") - F.col("prev_share")).alias("share_change")))


def reaction_latency(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How soon each kind of reaction arrives: minutes from post creation per category and type.

    Reactions at or after their post's parsed creation time count.  Per
    (category, engagement_type): reactions, and the approximate median and
    90th percentile of whole minutes since creation (rank error at most
    reactions / ``accuracy``), from mergeable percentile summaries.
    """
    df = activity.withColumn("_created", parse_event_time("created_at")) \
        .withColumn("_t", parse_event_time("timestamp")) \
        .where(F.col("_created").isNotNull() & (F.col("_t") >= F.col("_created")))
    minutes = F.floor((F.unix_micros("_t") - F.unix_micros("_created")) / F.lit(60_000_000))
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    out = df.groupBy("category", "engagement_type").agg(
        F.count(F.lit(1)).alias("reactions"), q.alias("_q"))
    return out.select("category", "engagement_type", "reactions",
                      F.col("_q")[0].cast("bigint").alias("median_minutes"),
                      F.col("_q")[1].cast("bigint").alias("p90_minutes"))
