"""Report jobs over one table folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

Each report sits beside its expected-result SQL (DuckDB dialect, over the raw
tables as views), which the tests use to check the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import summaries as S
from pulseboard.plans.exports import Exports, clean_table_sql, with_clean_tables


def clean_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean posts: required fields present, one row per post id, labels trimmed and upper-cased."""
    return Exports(spark, base_dir).clean_posts


def clean_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reactions: required fields present, one row per reaction id, type normalised and weighted."""
    return Exports(spark, base_dir).clean_engagement


def clean_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean profiles keyed by creator_user_id, follower count as int, username required."""
    return Exports(spark, base_dir).clean_users


def activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per scored reaction on a clean post, with the author's profile when it has one."""
    return Exports(spark, base_dir).activity


CLEAN_POSTS_SQL = clean_table_sql("clean_posts")
CLEAN_ENGAGEMENT_SQL = clean_table_sql("clean_engagement")
CLEAN_USERS_SQL = clean_table_sql("clean_users")
ACTIVITY_SQL = clean_table_sql("activity")


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total engagement score per post category."""
    return S.category_summary(Exports(spark, base_dir).activity)


CATEGORY_SUMMARY_SQL = with_clean_tables("""
SELECT category, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY category""")


def creator_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total engagement score per matched author profile, plus one row for authors without one."""
    return S.creator_summary(Exports(spark, base_dir).activity)


CREATOR_SUMMARY_SQL = with_clean_tables("SELECT * FROM creator_summary")


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total engagement score per post region, null region as its own group."""
    return S.region_summary(Exports(spark, base_dir).activity)


REGION_SUMMARY_SQL = with_clean_tables("""
SELECT region, CAST(SUM(engagement_score) AS BIGINT) AS region_total_engagement
FROM activity GROUP BY region""")


def top_categories_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and distinct scored posts per category, highest first, answered in SQL over a view."""
    return S.top_categories_sql(spark, Exports(spark, base_dir).activity)


TOP_CATEGORIES_SQL = with_clean_tables("""
SELECT category, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score,
       CAST(COUNT(DISTINCT post_id) AS BIGINT) AS total_posts
FROM activity GROUP BY category ORDER BY total_engagement_score DESC, category ASC""")


def _reporting_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = Exports(spark, base_dir)
    return S.reporting_rows(S.creator_report(S.creator_summary(ex.activity)))


def creator_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean creator total over the reporting table."""
    return S.creator_average(_reporting_rows(spark, base_dir))


CREATOR_AVERAGE_SQL = with_clean_tables("""
SELECT CAST(AVG(creator_total_engagement) AS DOUBLE) AS avg_engagement FROM reporting_table""")


def creator_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of creators in the reporting table."""
    return S.creator_count(_reporting_rows(spark, base_dir))


CREATOR_COUNT_SQL = with_clean_tables("""
SELECT CAST(COUNT(*) AS BIGINT) AS total_creators FROM reporting_table""")


def top_creators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten creators with the highest total engagement."""
    return S.top_creators(_reporting_rows(spark, base_dir), k=10)


TOP_CREATORS_SQL = with_clean_tables("""
SELECT creator_user_id, username, creator_total_engagement FROM reporting_table
ORDER BY creator_total_engagement DESC, creator_user_id ASC LIMIT 10""")


def creator_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creators ranked by total, equal totals sharing a rank."""
    return S.creator_ranking(_reporting_rows(spark, base_dir))


CREATOR_RANKING_SQL = with_clean_tables("""
SELECT creator_user_id, username, creator_total_engagement,
       CAST(RANK() OVER (ORDER BY creator_total_engagement DESC) AS INTEGER) AS rank
FROM reporting_table""")


def category_type_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likes, comments and shares per category."""
    return S.category_type_breakdown(Exports(spark, base_dir).activity)


CATEGORY_TYPE_BREAKDOWN_SQL = with_clean_tables("""
SELECT category,
       CAST(COUNT(*) FILTER (WHERE engagement_type = 'LIKE') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE engagement_type = 'COMMENT') AS BIGINT) AS comments,
       CAST(COUNT(*) FILTER (WHERE engagement_type = 'SHARE') AS BIGINT) AS shares
FROM activity GROUP BY category""")


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of all engagement score."""
    return S.category_share(Exports(spark, base_dir).activity)


CATEGORY_SHARE_SQL = with_clean_tables("""
SELECT category, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score,
       CAST(SUM(engagement_score) AS DOUBLE) / (SELECT SUM(engagement_score) FROM activity) AS share
FROM activity GROUP BY category""")


def region_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored reactions, distinct posts and distinct authors per region."""
    return S.region_activity(Exports(spark, base_dir).activity)


REGION_ACTIVITY_SQL = with_clean_tables("""
SELECT region, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS authors
FROM activity GROUP BY region""")


def category_region_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score for every category and region pair, with subtotals and a grand total."""
    return S.category_region_matrix(Exports(spark, base_dir).activity)


CATEGORY_REGION_MATRIX_SQL = with_clean_tables("""
SELECT CASE GROUPING(category, region) WHEN 0 THEN 'cell' WHEN 1 THEN 'category'
            WHEN 2 THEN 'region' ELSE 'all' END AS level,
       category, region, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score,
       CAST(COUNT(*) AS BIGINT) AS events
FROM activity GROUP BY CUBE (category, region)""")


def engagement_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and reactions for every combination of category, region and post type."""
    return S.engagement_cube(Exports(spark, base_dir).activity)


ENGAGEMENT_CUBE_SQL = with_clean_tables("""
SELECT CAST(GROUPING(category, region, post_type) AS INTEGER) AS grouping_id,
       category, region, post_type, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score,
       CAST(COUNT(*) AS BIGINT) AS events
FROM activity GROUP BY CUBE (category, region, post_type)""")


def country_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score by creator country, case and padding ignored."""
    return S.country_engagement(Exports(spark, base_dir).activity)


COUNTRY_ENGAGEMENT_SQL = with_clean_tables("""
SELECT upper(trim(country, ' ')) AS country_key, CAST(COUNT(DISTINCT creator_user_id) AS BIGINT) AS creators,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY 1""")


def account_type_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score by creator account type, case and padding ignored."""
    return S.account_type_engagement(Exports(spark, base_dir).activity)


ACCOUNT_TYPE_ENGAGEMENT_SQL = with_clean_tables("""
SELECT upper(trim(account_type, ' ')) AS type_key, CAST(COUNT(DISTINCT creator_user_id) AS BIGINT) AS creators,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY 1""")


def creator_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement of creators grouped by the year they joined."""
    return S.creator_cohorts(Exports(spark, base_dir).activity)


# DuckDB's strptime accepts one-digit fields, so the text shape is checked first.
JOIN_DATE_DUCKDB = """COALESCE(
  CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(join_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(join_date, '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(join_date, '%d/%m/%Y') AS DATE) END)"""

CREATOR_COHORTS_SQL = with_clean_tables(f"""
SELECT CAST(year({JOIN_DATE_DUCKDB}) AS INTEGER) AS join_year,
       CAST(COUNT(DISTINCT creator_user_id) AS BIGINT) AS creators, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY 1""")


def creator_size_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows labelled with the author's size tier by follower count."""
    return S.creator_size_activity(Exports(spark, base_dir).activity)


SIZE_TIER_DUCKDB = """CASE WHEN followers_count IS NULL THEN 'UNKNOWN' WHEN followers_count < 1000 THEN 'SMALL'
  WHEN followers_count < 10000 THEN 'MEDIUM' ELSE 'LARGE' END"""

CREATOR_SIZE_ACTIVITY_SQL = with_clean_tables(f"""
SELECT engagement_id, creator_user_id, followers_count, {SIZE_TIER_DUCKDB} AS creator_size FROM activity""")


def creator_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, reactions and distinct creators per creator size tier."""
    return S.creator_tier_summary(Exports(spark, base_dir).activity)


CREATOR_TIER_SUMMARY_SQL = with_clean_tables(f"""
SELECT {SIZE_TIER_DUCKDB} AS creator_size, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT creator_user_id) AS BIGINT) AS creators
FROM activity GROUP BY 1""")


def post_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, total score and mean score per post by post type, silent posts counted."""
    return S.post_type_performance(Exports(spark, base_dir).post_totals)


POST_TYPE_PERFORMANCE_SQL = with_clean_tables("""
SELECT post_type, CAST(COUNT(*) AS BIGINT) AS posts, CAST(SUM(post_score) AS BIGINT) AS total_score,
       CAST(SUM(post_score) AS DOUBLE) / COUNT(*) AS avg_score_per_post
FROM post_totals GROUP BY post_type""")


def creator_avg_per_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and mean score per post for each matched creator."""
    ex = Exports(spark, base_dir)
    return S.creator_avg_per_post(ex.post_totals, ex.clean_users)


CREATOR_AVG_PER_POST_SQL = with_clean_tables("""
SELECT u.creator_user_id, u.username, CAST(COUNT(*) AS BIGINT) AS posts,
       CAST(SUM(t.post_score) AS BIGINT) AS total_score,
       CAST(SUM(t.post_score) AS DOUBLE) / COUNT(*) AS avg_score_per_post
FROM post_totals t JOIN clean_users u ON t.user_id = u.creator_user_id
GROUP BY u.creator_user_id, u.username""")


def top_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-scoring clean posts."""
    return S.top_posts(Exports(spark, base_dir).post_totals, k=10)


TOP_POSTS_SQL = with_clean_tables("""
SELECT post_id, user_id, category, post_score FROM post_totals
ORDER BY post_score DESC, post_id ASC LIMIT 10""")


def top_posts_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest-scoring clean posts in each category."""
    return S.top_posts_per_category(Exports(spark, base_dir).post_totals, k=3)


TOP_POSTS_PER_CATEGORY_SQL = with_clean_tables("""
SELECT category, position, post_id, post_score FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY post_score DESC, post_id ASC) AS INTEGER)
         AS position, post_id, post_score FROM post_totals)
WHERE position <= 3""")


def underperforming_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean posts scoring under half their category's mean post score."""
    return S.underperforming_posts(Exports(spark, base_dir).post_totals, fraction=0.5)


UNDERPERFORMING_POSTS_SQL = with_clean_tables("""
SELECT post_id, category, post_score, category_mean FROM (
  SELECT post_id, category, post_score, AVG(post_score) OVER (PARTITION BY category) AS category_mean
  FROM post_totals)
WHERE post_score < 0.5 * category_mean""")


def content_length_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and mean score per post by content length band."""
    return S.content_length_bands(Exports(spark, base_dir).post_totals)


CONTENT_LENGTH_BANDS_SQL = with_clean_tables("""
SELECT CASE WHEN content_length IS NULL THEN 'unknown' WHEN content_length < 280 THEN '0-279'
            WHEN content_length < 1000 THEN '280-999' WHEN content_length < 3000 THEN '1000-2999'
            ELSE '3000+' END AS band,
       CAST(COUNT(*) AS BIGINT) AS posts, CAST(SUM(post_score) AS BIGINT) AS total_score,
       CAST(SUM(post_score) AS DOUBLE) / COUNT(*) AS avg_score_per_post
FROM post_totals GROUP BY 1""")


def dormant_creators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean profiles with clean posts but no scored reaction."""
    ex = Exports(spark, base_dir)
    return S.dormant_creators(ex.clean_users, ex.clean_posts, ex.activity)


DORMANT_CREATORS_SQL = with_clean_tables("""
SELECT u.creator_user_id, u.username, CAST(COUNT(*) AS BIGINT) AS posts
FROM clean_users u JOIN clean_posts p ON p.user_id = u.creator_user_id
WHERE u.creator_user_id NOT IN (SELECT user_id FROM activity)
GROUP BY u.creator_user_id, u.username""")


def creator_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per matched creator: posts, reactions, score, mean per post, size tier and rank."""
    ex = Exports(spark, base_dir)
    return S.creator_scorecard(ex.clean_users, ex.clean_posts, ex.activity)


CREATOR_SCORECARD_SQL = with_clean_tables(f"""
SELECT u.creator_user_id, u.username, CAST(COUNT(*) AS BIGINT) AS posts,
       CAST(COALESCE(MAX(ev.events), 0) AS BIGINT) AS events,
       CAST(SUM(t.post_score) AS BIGINT) AS total_score,
       CAST(SUM(t.post_score) AS DOUBLE) / COUNT(*) AS avg_score_per_post,
       MAX(CASE WHEN u.followers_count IS NULL THEN 'UNKNOWN' WHEN u.followers_count < 1000 THEN 'SMALL'
           WHEN u.followers_count < 10000 THEN 'MEDIUM' ELSE 'LARGE' END) AS creator_size,
       MAX(r.rank) AS rank
FROM post_totals t JOIN clean_users u ON t.user_id = u.creator_user_id
LEFT JOIN (SELECT creator_user_id, COUNT(*) AS events FROM activity GROUP BY 1) ev
  ON ev.creator_user_id = u.creator_user_id
LEFT JOIN (SELECT creator_user_id,
                  CAST(RANK() OVER (ORDER BY creator_total_engagement DESC) AS INTEGER) AS rank
           FROM reporting_table) r ON r.creator_user_id = u.creator_user_id
GROUP BY u.creator_user_id, u.username""")


def post_type_mix_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and score by post type within each creator size tier, with shares of the tier."""
    ex = Exports(spark, base_dir)
    return S.post_type_mix_by_tier(ex.post_totals, ex.clean_users)


POST_TYPE_MIX_BY_TIER_SQL = with_clean_tables(f"""
, t AS (SELECT {SIZE_TIER_DUCKDB.replace('followers_count', 'u.followers_count')} AS creator_size, p.post_type, p.post_score
        FROM post_totals p LEFT JOIN clean_users u ON p.user_id = u.creator_user_id),
c AS (SELECT creator_size, post_type, COUNT(*) AS posts, SUM(post_score) AS score FROM t GROUP BY 1, 2)
SELECT creator_size, post_type, CAST(posts AS BIGINT) AS posts, CAST(score AS BIGINT) AS score,
       CAST(posts AS DOUBLE) / SUM(posts) OVER (PARTITION BY creator_size) AS post_share,
       CASE WHEN SUM(score) OVER (PARTITION BY creator_size) = 0 THEN NULL
            ELSE CAST(score AS DOUBLE) / SUM(score) OVER (PARTITION BY creator_size) END AS score_share
FROM c""")
