"""Score summaries and business reports over activity and post totals.

All aggregates here are plain ``groupBy`` aggregations, which Spark runs as a
partial (map-side) and a final step: a hot category, region or viral post is
reduced to one partial row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pulseboard.functions.text import normalize_label
from pulseboard.functions.tiers import creator_size
from pulseboard.functions.times import parse_join_date
from pulseboard.session import materialize

SCORE = "engagement_score"


def _total(alias: str = "total_engagement_score"):
    return F.sum(SCORE).cast("bigint").alias(alias)


# -- the three published summaries --------------------------------------------------

def category_summary(activity: DataFrame) -> DataFrame:
    """Total engagement score per post category."""
    return activity.groupBy("category").agg(_total())


def creator_summary(activity: DataFrame) -> DataFrame:
    """Total score per matched author profile.

    Grouped on the profile side of the join, so every author without a clean
    profile falls into one row whose id and username are both null.  That
    keeps the three summaries' totals equal.
    """
    return activity.groupBy("creator_user_id", "username").agg(
        _total("creator_total_engagement"))


def region_summary(activity: DataFrame) -> DataFrame:
    """Total score per post region, null region as its own group."""
    return activity.groupBy("region").agg(_total("region_total_engagement"))


# -- SQL over the activity view -------------------------------------------------------

TOP_CATEGORIES_QUERY = """
SELECT category,
       SUM(engagement_score) AS total_engagement_score,
       COUNT(DISTINCT post_id) AS total_posts
FROM {view}
GROUP BY category
ORDER BY total_engagement_score DESC, category ASC
"""


def top_categories_sql(spark: SparkSession, activity: DataFrame,
                       view: str = "activity") -> DataFrame:
    """Register activity as a temporary view and answer the category ranking in SQL."""
    activity.createOrReplaceTempView(view)
    return spark.sql(TOP_CATEGORIES_QUERY.format(view=view))


# -- the creator reporting table --------------------------------------------------------

def creator_report(creator_summary_df: DataFrame) -> DataFrame:
    """The three columns meant for the reporting table (still holding the null row)."""
    return creator_summary_df.select("creator_user_id", "username", "creator_total_engagement")


def reporting_rows(report: DataFrame) -> DataFrame:
    """Rows that satisfy the table's rules: a non-null key and username."""
    return report.where(F.col("creator_user_id").isNotNull() & F.col("username").isNotNull())


def creator_average(table: DataFrame) -> DataFrame:
    """Mean creator total; null when the table is empty."""
    return table.agg(F.avg("creator_total_engagement").cast("double").alias("avg_engagement"))


def creator_count(table: DataFrame) -> DataFrame:
    """Number of creators in the table."""
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("total_creators"))


def top_creators(table: DataFrame, k: int = 10) -> DataFrame:
    """The k creators with the highest totals, ties by id (a top-k, not a full sort)."""
    return (table.orderBy(F.desc("creator_total_engagement"), F.asc("creator_user_id"))
            .limit(k).select("creator_user_id", "username", "creator_total_engagement"))


def creator_ranking(table: DataFrame) -> DataFrame:
    """Rank by total, equal totals sharing a rank, gaps after ties.

    rank = 1 + number of creators with a strictly higher total.  Rather than a
    window over every creator (which moves the whole table into one task),
    the running count runs over the distinct totals only, whose number grows
    at most with the square root of the summed score, and is joined back.
    """
    return with_rank(materialize(table), "creator_total_engagement", "rank").select(
        "creator_user_id", "username", "creator_total_engagement", "rank")


def with_rank(table: DataFrame, total: str, rank: str) -> DataFrame:
    """Add the rank by ``total``, as ``creator_ranking`` does; ``table`` is read twice."""
    counts = table.groupBy(total).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc(total)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(total, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank))
    return table.join(ranks, total, "inner")


# -- activity breakdowns ---------------------------------------------------------------------

def category_type_breakdown(activity: DataFrame) -> DataFrame:
    """Likes, comments and shares per category."""
    t = F.col("engagement_type")
    return activity.groupBy("category").agg(
        F.count_if(t == "LIKE").cast("bigint").alias("likes"),
        F.count_if(t == "COMMENT").cast("bigint").alias("comments"),
        F.count_if(t == "SHARE").cast("bigint").alias("shares"))


def category_share(activity: DataFrame) -> DataFrame:
    """Each category's share of all engagement score (shares sum to 1).

    The grand total is a window over the summary itself (one row per
    category label), so activity is aggregated once.
    """
    summary = category_summary(activity)
    grand = F.sum("total_engagement_score").over(Window.partitionBy())
    return summary.withColumn(
        "share", F.try_divide(F.col("total_engagement_score").cast("double"), grand))


def region_activity(activity: DataFrame) -> DataFrame:
    """Scored reactions, exact distinct posts and distinct authors per region."""
    return activity.groupBy("region").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("post_id").alias("posts"),
        F.countDistinct("user_id").alias("authors"))


def _cells(activity: DataFrame, *keys: str) -> DataFrame:
    return activity.groupBy(*keys).agg(_total(), F.count(F.lit(1)).alias("events"))


def _cell_sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("total_engagement_score", "events")]


def category_region_matrix(activity: DataFrame) -> DataFrame:
    """Score for every category and region pair with subtotals and a grand total.

    Reactions are summed per cell, and the cube adds up the cells.  ``level``
    says which columns are rolled up, so a real null region is never confused
    with a subtotal.
    """
    cube = _cells(activity, "category", "region").cube("category", "region").agg(
        F.grouping_id().alias("_g"), *_cell_sums())
    level = (F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "category")
             .when(F.col("_g") == 2, "region").otherwise("all"))
    return cube.select(level.alias("level"), "category", "region",
                       "total_engagement_score", "events")


def engagement_cube(activity: DataFrame) -> DataFrame:
    """Score and reactions for all eight grouping sets of category, region, post type.

    ``grouping_id`` has bit 2 set when category is rolled up, bit 1 for region
    and bit 0 for post type.  The cube copies sums per cell, not reactions.
    """
    keys = ["category", "region", "post_type"]
    return _cells(activity, *keys).cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"), *_cell_sums()).select(
        "grouping_id", "category", "region", "post_type", "total_engagement_score", "events")


def _profile_key_summary(activity: DataFrame, column: str, key: str) -> DataFrame:
    return activity.groupBy(normalize_label(column).alias(key)).agg(
        F.countDistinct("creator_user_id").alias("creators"),
        F.count(F.lit(1)).alias("events"), _total())


def country_engagement(activity: DataFrame) -> DataFrame:
    """Score by creator country, ignoring case and padding; unmatched authors form the null group."""
    return _profile_key_summary(activity, "country", "country_key")


def account_type_engagement(activity: DataFrame) -> DataFrame:
    """Score by creator account type, ignoring case and padding."""
    return _profile_key_summary(activity, "account_type", "type_key")


def creator_cohorts(activity: DataFrame) -> DataFrame:
    """Engagement of creators grouped by the year they joined (null when unknown)."""
    year = F.year(parse_join_date("join_date")).alias("join_year")
    return activity.groupBy(year).agg(
        F.countDistinct("creator_user_id").alias("creators"),
        F.count(F.lit(1)).alias("events"), _total())


def creator_size_activity(activity: DataFrame) -> DataFrame:
    """Activity rows labelled with the author's size tier."""
    return activity.select("engagement_id", "creator_user_id", "followers_count",
                           creator_size("followers_count").alias("creator_size"))


def creator_tier_summary(activity: DataFrame) -> DataFrame:
    """Score, reactions and distinct creators per size tier.

    The tier is a native expression over the same rows, so labelling and
    summing happen in one pass without a self-join.
    """
    return activity.groupBy(creator_size("followers_count").alias("creator_size")).agg(
        _total(), F.count(F.lit(1)).alias("events"),
        F.countDistinct("creator_user_id").alias("creators"))


# -- post-level reports (every clean post, silent ones at 0) ----------------------------------

def post_type_performance(totals: DataFrame) -> DataFrame:
    """Posts, total score and mean score per post by post type."""
    return totals.groupBy("post_type").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("post_score").cast("bigint").alias("total_score"),
        F.avg("post_score").alias("avg_score_per_post"))


def creator_avg_per_post(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Posts and mean score per post for every matched creator with a clean post."""
    joined = totals.join(users, totals["user_id"] == users["creator_user_id"], "inner")
    return joined.groupBy("creator_user_id", "username").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("post_score").cast("bigint").alias("total_score"),
        F.avg("post_score").alias("avg_score_per_post"))


def top_posts(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring clean posts, ties by post id."""
    return (totals.orderBy(F.desc("post_score"), F.asc("post_id")).limit(k)
            .select("post_id", "user_id", "category", "post_score"))


def top_posts_per_category(totals: DataFrame, k: int = 3) -> DataFrame:
    """The k best posts of each category with their position.

    The ``row_number() <= k`` filter lets Spark keep only k rows per category
    in each task before the shuffle.
    """
    w = Window.partitionBy("category").orderBy(F.desc("post_score"), F.asc("post_id"))
    return (totals.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("category", "position", "post_id", "post_score"))


def underperforming_posts(totals: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Posts scoring strictly under ``fraction`` of their category's mean post score.

    The post totals are written once and read twice (category means, then the
    comparison), rather than a window over each whole category.
    """
    totals = materialize(totals)
    means = totals.groupBy("category").agg(F.avg("post_score").alias("category_mean"))
    return (totals.join(means, "category", "inner")
            .where(F.col("post_score") < F.lit(fraction) * F.col("category_mean"))
            .select("post_id", "category", "post_score", "category_mean"))


# Content length bands: (upper bound exclusive, label); null length is 'unknown'.
LENGTH_BANDS = ((280, "0-279"), (1000, "280-999"), (3000, "1000-2999"))
TOP_LENGTH_BAND = "3000+"


def content_length_bands(totals: DataFrame) -> DataFrame:
    """Posts, total and mean score per post by content length band."""
    length = F.col("content_length")
    band = F.when(length.isNull(), F.lit("unknown"))
    for bound, label in LENGTH_BANDS:
        band = band.when(length < bound, F.lit(label))
    band = band.otherwise(F.lit(TOP_LENGTH_BAND))
    return totals.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("post_score").cast("bigint").alias("total_score"),
        F.avg("post_score").alias("avg_score_per_post"))


def dormant_creators(users: DataFrame, posts: DataFrame, activity: DataFrame) -> DataFrame:
    """Clean profiles with clean posts but no scored reaction on any of them."""
    authored = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    active = activity.select(F.col("user_id").alias("_author")).distinct()
    return (users.join(authored, users["creator_user_id"] == authored["user_id"], "inner")
            .join(active, F.col("creator_user_id") == F.col("_author"), "left_anti")
            .select("creator_user_id", "username", "posts"))


def creator_scorecard(users: DataFrame, posts: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per matched creator with a clean post: posts, reactions, score, mean per post,
    size tier and rank.

    Everything per creator comes from one aggregate over activity (reactions
    and score - a creator's score is the sum of its posts' scores), written
    once because the ranking reads it twice; posts are counted per author.
    """
    per_creator = materialize(activity.where(F.col("creator_user_id").isNotNull()).groupBy(
        "creator_user_id", "username").agg(F.count(F.lit(1)).alias("events"),
                                           F.sum(SCORE).cast("bigint").alias("creator_total_engagement")))
    ranks = creator_ranking(per_creator.select("creator_user_id", "username",
                                               "creator_total_engagement")).select("creator_user_id", "rank")
    authored = posts.groupBy(F.col("user_id").alias("creator_user_id")).agg(
        F.count(F.lit(1)).alias("posts"))
    profile = users.select("creator_user_id", "username", creator_size("followers_count").alias("creator_size"))
    return (profile.join(authored, "creator_user_id", "inner")
            .join(per_creator.drop("username"), "creator_user_id", "left")
            .join(ranks, "creator_user_id", "left")
            .select("creator_user_id", "username", "posts",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("creator_total_engagement", F.lit(0)).cast("bigint").alias("total_score"),
                    (F.coalesce("creator_total_engagement", F.lit(0)) / F.col("posts")).alias("avg_score_per_post"),
                    "creator_size", "rank"))


def post_type_mix_by_tier(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Which formats each creator size tier uses: posts and score by post type within each tier.

    Every clean post counts (silent ones at 0); authors without a clean
    profile form the UNKNOWN tier.  Cells and tier totals come from one
    aggregate over two grouping sets, so the posts are read once.
    """
    df = totals.join(users.select("creator_user_id", "followers_count"),
                     totals["user_id"] == users["creator_user_id"], "left").select(
        creator_size("followers_count").alias("creator_size"), "post_type", "post_score")
    sets = df.groupingSets([["creator_size", "post_type"], ["creator_size"]],
                           "creator_size", "post_type").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("posts"),
        F.sum("post_score").cast("bigint").alias("score"))
    cells = sets.where(F.col("_g") == 0).drop("_g")
    tiers = sets.where(F.col("_g") == 1).select(
        F.col("creator_size").alias("_tier"), F.col("posts").alias("_tier_posts"),
        F.col("score").alias("_tier_score"))
    return (cells.join(tiers, F.col("creator_size") == F.col("_tier"), "inner")
            .select("creator_size", "post_type", "posts", "score",
                    (F.col("posts") / F.col("_tier_posts")).alias("post_share"),
                    F.try_divide(F.col("score").cast("double"), F.col("_tier_score")).alias("score_share")))
