"""Data-quality and inspection jobs over one table folder, each beside its expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.functions.times import parse_event_time
from pulseboard.operators import quality as Q
from pulseboard.operators import summaries as S
from pulseboard.operators.cleaning import ENGAGEMENT_REQUIRED, POST_REQUIRED
from pulseboard.plans.exports import Exports, with_clean_tables

# DuckDB forms of the two accepted event-time texts (its strptime accepts
# one-digit fields, so the exact shape is checked first).
EVENT_TIME_DUCKDB = """COALESCE(
  CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({c}, '%d/%m/%Y %H:%M') END)"""


def event_time_duckdb(column: str) -> str:
    return EVENT_TIME_DUCKDB.format(c=column)


def raw_inspection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the three raw exports: position, stored type, rows and nulls."""
    posts, engagement, users = (Q.schema_profile(spark.read.parquet(f"{base_dir}/{name}.parquet"), name)
                                for name in ("posts", "engagement", "users"))
    return posts.unionByName(engagement).unionByName(users)


def _inspection_sql() -> str:
    parts = []
    tables = {
        "posts": [("post_id", "string"), ("user_id", "string"), ("category", "string"),
                  ("post_type", "string"), ("content_length", "int"), ("created_at", "string"),
                  ("region", "string"), ("title", "string")],
        "engagement": [(c, "string") for c in ("engagement_id", "post_id", "engagement_type",
                                              "engagement_value", "user_id", "timestamp")],
        "users": [(c, "string") for c in ("user_id", "username", "country", "account_type",
                                         "followers_count", "join_date")],
    }
    for table, cols in tables.items():
        for i, (c, t) in enumerate(cols):
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS column_position, "
                f"'{t}' AS data_type, CAST(COUNT(*) AS BIGINT) AS row_count, "
                f"CAST(COUNT(*) - COUNT(\"{c}\") AS BIGINT) AS null_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


RAW_INSPECTION_SQL = _inspection_sql()


def raw_category_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posts whose category is exactly 'Technology', with the raw category's length."""
    posts = Exports(spark, base_dir).posts
    return Q.filter_exact(posts, "category", "Technology").select(
        "post_id", "user_id", "category", "post_type", "created_at", "region",
        F.length("category").alias("category_name_length"))


RAW_CATEGORY_FILTER_SQL = """
SELECT post_id, user_id, category, post_type, created_at, region,
       CAST(length(category) AS INTEGER) AS category_name_length
FROM posts WHERE category = 'Technology'"""


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 raw posts by all columns, nulls first."""
    return Q.preview_rows(Exports(spark, base_dir).posts, n=20)


PREVIEW_ROWS_SQL = """
SELECT * FROM posts ORDER BY post_id ASC NULLS FIRST, user_id ASC NULLS FIRST, category ASC NULLS FIRST,
  post_type ASC NULLS FIRST, content_length ASC NULLS FIRST, created_at ASC NULLS FIRST,
  region ASC NULLS FIRST, title ASC NULLS FIRST
LIMIT 20"""


def normalize_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile export with null tokens and blank text turned into nulls."""
    return Q.normalize_nulls(Exports(spark, base_dir).users)


def _null_token_duckdb(c: str) -> str:
    return (f"CASE WHEN upper(trim({c}, ' ')) IN ('NULL', 'N/A', 'NA', 'NONE', '') "
            f"THEN NULL ELSE {c} END AS {c}")


NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(_null_token_duckdb(c) for c in (
    "user_id", "username", "country", "account_type", "followers_count", "join_date")) + " FROM users"


def parse_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed creation times of clean posts and event times of clean reactions."""
    ex = Exports(spark, base_dir)
    posts = ex.clean_posts.select(F.lit("post").alias("kind"), F.col("post_id").alias("id"),
                                  F.col("created_at").alias("raw"))
    events = ex.clean_engagement.select(F.lit("engagement").alias("kind"),
                                        F.col("engagement_id").alias("id"),
                                        F.col("timestamp").alias("raw"))
    return posts.unionByName(events).withColumn("parsed", parse_event_time("raw"))


PARSE_TIMES_SQL = with_clean_tables(f"""
SELECT 'post' AS kind, post_id AS id, created_at AS raw, {event_time_duckdb('created_at')} AS parsed
FROM clean_posts
UNION ALL
SELECT 'engagement', engagement_id, "timestamp", {event_time_duckdb('"timestamp"')}
FROM clean_engagement""")


def invalid_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per typed column of the raw exports, values present and values that fail the type."""
    ex = Exports(spark, base_dir)
    return Q.invalid_values([
        ("engagement", "engagement_value", ex.engagement, "int"),
        ("engagement", "timestamp", ex.engagement, "timestamp"),
        ("users", "followers_count", ex.users, "int"),
        ("users", "join_date", ex.users, "date"),
        ("posts", "created_at", ex.posts, "timestamp"),
    ])


_INT_OK = "regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim({c}, ' ') AS INTEGER) IS NOT NULL"
_DATE_OK = """COALESCE(
  CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(join_date, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(join_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(join_date, '%Y/%m/%d') END,
  CASE WHEN regexp_full_match(join_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(join_date, '%d/%m/%Y') END)
  IS NOT NULL"""

INVALID_VALUES_SQL = f"""
SELECT 'engagement' AS table_name, 'engagement_value' AS column_name,
       CAST(COUNT(engagement_value) AS BIGINT) AS present,
       CAST(COUNT(*) FILTER (WHERE engagement_value IS NOT NULL AND NOT ({_INT_OK.format(c='engagement_value')})) AS BIGINT) AS invalid
FROM engagement
UNION ALL
SELECT 'engagement', 'timestamp', COUNT("timestamp"),
       COUNT(*) FILTER (WHERE "timestamp" IS NOT NULL AND {event_time_duckdb('"timestamp"')} IS NULL)
FROM engagement
UNION ALL
SELECT 'users', 'followers_count', COUNT(followers_count),
       COUNT(*) FILTER (WHERE followers_count IS NOT NULL AND NOT ({_INT_OK.format(c='followers_count')}))
FROM users
UNION ALL
SELECT 'users', 'join_date', COUNT(join_date),
       COUNT(*) FILTER (WHERE join_date IS NOT NULL AND NOT ({_DATE_OK}))
FROM users
UNION ALL
SELECT 'posts', 'created_at', COUNT(created_at),
       COUNT(*) FILTER (WHERE created_at IS NOT NULL AND {event_time_duckdb('created_at')} IS NULL)
FROM posts"""


def label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings behind each normalised label of posts and reactions."""
    ex = Exports(spark, base_dir)
    return Q.label_variants([(ex.posts, ["category", "post_type", "region"]),
                             (ex.engagement, ["engagement_type"])])


LABEL_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, upper(trim({c}, ' ')) AS normalised, {c} AS raw, "
    f"CAST(COUNT(*) AS BIGINT) AS rows FROM {t} WHERE {c} IS NOT NULL GROUP BY 2, 3"
    for c, t in (("category", "posts"), ("post_type", "posts"), ("region", "posts"),
                 ("engagement_type", "engagement")))


def duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys of the three exports, their copies and whether the copies disagree."""
    ex = Exports(spark, base_dir)
    return (Q.duplicate_audit(ex.posts, "post_id", "posts")
            .unionByName(Q.duplicate_audit(ex.engagement, "engagement_id", "engagement"))
            .unionByName(Q.duplicate_audit(ex.users, "user_id", "users")))


DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, {k} AS key_value, CAST(SUM(n) AS BIGINT) AS copies,
       CAST(COUNT(*) AS BIGINT) AS distinct_versions, COUNT(*) > 1 AS conflicting
FROM (SELECT {k}, COUNT(*) AS n FROM {t} GROUP BY ALL_COLUMNS) GROUP BY {k} HAVING SUM(n) > 1"""
    .replace("GROUP BY ALL_COLUMNS", "GROUP BY " + cols)
    for t, k, cols in (
        ("posts", "post_id", "post_id, user_id, category, post_type, content_length, created_at, region, title"),
        ("engagement", "engagement_id",
         "engagement_id, post_id, engagement_type, engagement_value, user_id, \"timestamp\""),
        ("users", "user_id", "user_id, username, country, account_type, followers_count, join_date")))


def unmatched_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reactions without a clean post, and clean posts without a clean profile."""
    ex = Exports(spark, base_dir)
    return (Q.unmatched(ex.clean_engagement, ex.clean_posts, "post_id", "post_id",
                        "engagement_id", "engagement_without_post")
            .unionByName(Q.unmatched(ex.clean_posts, ex.clean_users, "user_id", "creator_user_id",
                                     "post_id", "post_without_profile")))


UNMATCHED_REFERENCES_SQL = with_clean_tables("""
SELECT 'engagement_without_post' AS kind, engagement_id AS child_id, post_id AS parent_id
FROM clean_engagement e WHERE NOT EXISTS (SELECT 1 FROM clean_posts p WHERE p.post_id = e.post_id)
UNION ALL
SELECT 'post_without_profile', post_id, user_id
FROM clean_posts p WHERE NOT EXISTS (SELECT 1 FROM clean_users u WHERE u.creator_user_id = p.user_id)""")


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counts across the three exports, one row per table and check."""
    ex = Exports(spark, base_dir)
    return (Q.defect_counts(ex.posts, "posts", "post_id", POST_REQUIRED,
                            ("user_id", ex.users, "user_id"))
            .unionByName(Q.defect_counts(ex.engagement, "engagement", "engagement_id",
                                         ENGAGEMENT_REQUIRED, ("post_id", ex.posts, "post_id")))
            .unionByName(Q.defect_counts(ex.users, "users", "user_id", ["user_id", "username"])))


def _defects_sql(t: str, k: str, cols: str, required: list[str], orphan: str | None) -> str:
    miss = " OR ".join(f"{c} IS NULL" for c in required)
    out = f"""
SELECT '{t}' AS table_name, 'missing_required' AS "check", CAST(COUNT(*) FILTER (WHERE {miss}) AS BIGINT) AS rows FROM {t}
UNION ALL
SELECT '{t}', 'repeated_key', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT {k}, COUNT(*) AS n FROM {t} GROUP BY {k} HAVING COUNT(*) > 1)
UNION ALL
SELECT '{t}', 'exact_copy', CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS BIGINT)"""
    if orphan:
        out += f"\nUNION ALL\n{orphan}"
    return out


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _defects_sql("posts", "post_id",
                 "post_id, user_id, category, post_type, content_length, created_at, region, title",
                 POST_REQUIRED,
                 "SELECT 'posts', 'orphan', CAST(COUNT(*) AS BIGINT) FROM posts p WHERE p.user_id IS NOT NULL "
                 "AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)"),
    _defects_sql("engagement", "engagement_id",
                 "engagement_id, post_id, engagement_type, engagement_value, user_id, \"timestamp\"",
                 ENGAGEMENT_REQUIRED,
                 "SELECT 'engagement', 'orphan', CAST(COUNT(*) AS BIGINT) FROM engagement e WHERE e.post_id IS NOT NULL "
                 "AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = e.post_id)"),
    _defects_sql("users", "user_id", "user_id, username, country, account_type, followers_count, join_date",
                 ["user_id", "username"], None),
])


def _creator_report(spark: SparkSession, base_dir: str) -> tuple[Exports, DataFrame]:
    ex = Exports(spark, base_dir)
    return ex, S.creator_report(S.creator_summary(ex.activity))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the reporting table's rules in the creator report, before loading."""
    _, report = _creator_report(spark, base_dir)
    return Q.constraint_violations(report, "creator_user_id", ["username"])


CONSTRAINT_VIOLATIONS_SQL = with_clean_tables("""
SELECT 'key_not_null' AS rule, CAST(COUNT(*) FILTER (WHERE creator_user_id IS NULL) AS BIGINT) AS violations
FROM creator_summary
UNION ALL
SELECT 'key_unique', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (
  SELECT creator_user_id, COUNT(*) AS n FROM creator_summary WHERE creator_user_id IS NOT NULL
  GROUP BY creator_user_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'username_not_null', CAST(COUNT(*) FILTER (WHERE username IS NULL) AS BIGINT) FROM creator_summary""")


def summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity and the three summaries must carry the same total score."""
    return Q.reconcile_totals(Exports(spark, base_dir).activity, {
        "category": ["category"], "creator": ["creator_user_id", "username"], "region": ["region"]})


SUMMARY_RECONCILIATION_SQL = with_clean_tables("""
SELECT source, total, rows, total IS NOT DISTINCT FROM (SELECT CAST(SUM(engagement_score) AS BIGINT) FROM activity) AS matches
FROM (
  SELECT 'activity' AS source, CAST(SUM(engagement_score) AS BIGINT) AS total, CAST(COUNT(*) AS BIGINT) AS rows FROM activity
  UNION ALL
  SELECT 'category', CAST(SUM(t) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM (SELECT SUM(engagement_score) AS t FROM activity GROUP BY category)
  UNION ALL
  SELECT 'creator', CAST(SUM(t) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM (SELECT SUM(engagement_score) AS t FROM activity GROUP BY creator_user_id, username)
  UNION ALL
  SELECT 'region', CAST(SUM(t) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM (SELECT SUM(engagement_score) AS t FROM activity GROUP BY region))""")
