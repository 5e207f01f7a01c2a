"""The cleaned exports of one table folder, built lazily and shared by the reports.

``Exports(spark, base_dir)`` reads the raw tables with their declared schemas
and exposes the clean tables, activity and post totals as lazy DataFrames.
Nothing runs until a report is written or collected, so each report's plan
keeps full column pruning and predicate pushdown down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import activity as act
from pulseboard.operators import cleaning
from pulseboard.sources.tables import read_table


class Exports:
    """Lazily built clean tables of one table folder.

    ``hot_post_fraction`` (for example 0.01) makes the activity join send the
    reactions of posts above that share of all reactions through a broadcast
    join of just those posts; by default adaptive execution splits skewed
    join partitions at runtime instead.
    """

    def __init__(self, spark: SparkSession, base_dir: str, hot_post_fraction: float | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.hot_post_fraction = hot_post_fraction

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def posts(self) -> DataFrame:
        return self.raw("posts")

    @cached_property
    def engagement(self) -> DataFrame:
        return self.raw("engagement")

    @cached_property
    def users(self) -> DataFrame:
        return self.raw("users")

    @cached_property
    def clean_posts(self) -> DataFrame:
        return cleaning.clean_posts(self.posts)

    @cached_property
    def clean_engagement(self) -> DataFrame:
        return cleaning.clean_engagement(self.engagement)

    @cached_property
    def clean_users(self) -> DataFrame:
        return cleaning.clean_users(self.users)

    @cached_property
    def activity(self) -> DataFrame:
        return act.build_activity(self.clean_posts, self.clean_engagement, self.clean_users,
                                  hot_post_fraction=self.hot_post_fraction)

    @cached_property
    def post_totals(self) -> DataFrame:
        return act.post_totals(self.clean_posts, self.clean_engagement)

    @cached_property
    def scored_reactions(self) -> DataFrame:
        return act.scored_reactions(self.clean_posts, self.clean_engagement)


# Expected-result SQL (DuckDB dialect) for the clean tables, activity and post
# totals, over the raw tables registered as views ``posts``, ``engagement``
# and ``users``.  Report checks prepend it as common table expressions.
CLEAN_TABLES_SQL = """
clean_posts AS (
  SELECT post_id, user_id, upper(trim(category, ' ')) AS category,
         upper(trim(post_type, ' ')) AS post_type, content_length, created_at,
         upper(trim(region, ' ')) AS region
  FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY
        user_id ASC NULLS LAST, category ASC NULLS LAST, post_type ASC NULLS LAST,
        content_length ASC NULLS LAST, created_at ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM posts
    WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND category IS NOT NULL)
  WHERE rn = 1
),
engagement_typed AS (
  SELECT engagement_id, post_id, engagement_type,
         CASE WHEN regexp_full_match(trim(engagement_value, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(engagement_value, ' ') AS INTEGER) END AS engagement_value,
         user_id, "timestamp"
  FROM engagement
  WHERE engagement_id IS NOT NULL AND post_id IS NOT NULL AND engagement_type IS NOT NULL
),
clean_engagement AS (
  SELECT engagement_id, post_id, upper(trim(engagement_type, ' ')) AS engagement_type,
         engagement_value, user_id, "timestamp",
         CAST(CASE upper(trim(engagement_type, ' ')) WHEN 'LIKE' THEN 1 WHEN 'COMMENT' THEN 2
              WHEN 'SHARE' THEN 3 ELSE 0 END AS INTEGER) AS engagement_score
  FROM (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY
        post_id ASC NULLS LAST, engagement_type ASC NULLS LAST, engagement_value ASC NULLS LAST,
        user_id ASC NULLS LAST, "timestamp" ASC NULLS LAST) AS rn
    FROM engagement_typed)
  WHERE rn = 1
),
users_typed AS (
  SELECT user_id AS creator_user_id, username, country, account_type,
         CASE WHEN regexp_full_match(trim(followers_count, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(followers_count, ' ') AS INTEGER) END AS followers_count,
         join_date
  FROM users
  WHERE user_id IS NOT NULL AND username IS NOT NULL
),
clean_users AS (
  SELECT creator_user_id, username, country, account_type, followers_count, join_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY creator_user_id ORDER BY
        username ASC NULLS LAST, country ASC NULLS LAST, account_type ASC NULLS LAST,
        followers_count ASC NULLS LAST, join_date ASC NULLS LAST) AS rn
    FROM users_typed)
  WHERE rn = 1
),
activity AS (
  SELECT p.post_id, p.user_id, p.category, p.post_type, p.content_length, p.created_at, p.region,
         e.engagement_id, e.engagement_type, e.engagement_value, e."timestamp", e.engagement_score,
         u.creator_user_id, u.username, u.country, u.account_type, u.followers_count, u.join_date
  FROM clean_posts p
  JOIN clean_engagement e ON p.post_id = e.post_id
  LEFT JOIN clean_users u ON p.user_id = u.creator_user_id
  WHERE e.engagement_score > 0
),
post_totals AS (
  SELECT p.*, CAST(COALESCE(s.post_score, 0) AS BIGINT) AS post_score
  FROM clean_posts p
  LEFT JOIN (SELECT post_id, SUM(engagement_score) AS post_score
             FROM activity GROUP BY post_id) s ON p.post_id = s.post_id
),
creator_summary AS (
  SELECT creator_user_id, username, CAST(SUM(engagement_score) AS BIGINT) AS creator_total_engagement
  FROM activity GROUP BY creator_user_id, username
),
reporting_table AS (
  SELECT * FROM creator_summary WHERE creator_user_id IS NOT NULL AND username IS NOT NULL
)
"""


def with_clean_tables(body: str) -> str:
    """Prefix a DuckDB query with the clean-table expressions above.

    A body starting with ``,`` continues the list of table expressions.
    """
    return "WITH " + CLEAN_TABLES_SQL.strip() + "\n" + body.strip()


def clean_table_sql(name: str, columns: str = "*") -> str:
    return with_clean_tables(f"SELECT {columns} FROM {name}")
