"""Jobs over dropped engagement files and profile snapshots, each beside its expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.functions.times import parse_event_time
from pulseboard.operators import ingest, profiles
from pulseboard.plans.exports import Exports
from pulseboard.plans.quality import event_time_duckdb
from pulseboard.session import work_dir
from pulseboard.sources import dropped_csv

LATE_AFTER_DAYS = 7


def csv_scan_declared(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted lines of the dropped engagement files, parsed against the declared schema.

    Rejected lines are written to ``quarantine`` in the job's output folder,
    with their file, line number and raw text.
    """
    lines = Exports(spark, base_dir).raw("engagement_files")
    out = out_dir or work_dir(spark, "csv_scan")
    dropped_csv.rejected_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return dropped_csv.accepted_lines(lines)


def file_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dropped file, header, blank, accepted and rejected line counts."""
    return dropped_csv.file_load_audit(Exports(spark, base_dir).raw("engagement_files"))


def exporter_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exporter, the engagement files it announced against what landed."""
    ex = Exports(spark, base_dir)
    return dropped_csv.delivery_report(ex.raw("engagement_files"), ex.raw("file_manifests"))


def late_engagement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, accepted rows landing more than seven days after their event time."""
    files = Exports(spark, base_dir).raw("engagement_files")
    lines = dropped_csv.accepted_lines(files).withColumn("_t", parse_event_time("timestamp"))
    delay_hours = F.floor((F.unix_micros("landed_at") - F.unix_micros("_t")) / F.lit(3_600_000_000))
    late = F.col("_t") < F.col("landed_at") - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("_t").isNull()).cast("bigint").alias("unparsed"),
        F.count_if(late).cast("bigint").alias("late"),
        F.max(delay_hours).cast("bigint").alias("max_delay_hours"))


def upsert_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw engagement with ids from the dropped files replaced by their latest line."""
    ex = Exports(spark, base_dir)
    return ingest.upsert_engagement(ex.engagement, dropped_csv.accepted_lines(ex.raw("engagement_files")))


def merge_profile_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current clean profiles after applying the latest snapshot per id."""
    ex = Exports(spark, base_dir)
    return profiles.merge_profile_updates(ex.users, ex.raw("profile_updates"))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned profile history with validity intervals."""
    return profiles.profile_history(Exports(spark, base_dir).raw("profile_updates"))


# -- expected-result SQL (DuckDB) ------------------------------------------------------------

_FIELD_RE = '("(?:[^"]|"")*"|[^,"]*)'
_LINE_RE = ",".join([_FIELD_RE] * 6)
_HEADER = dropped_csv.HEADER


def _field_sql(i: int) -> str:
    f = f"regexp_extract(t, '^{_LINE_RE}$', {i})"
    return (f"CASE WHEN {f} LIKE '\"%' THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') "
            f"WHEN {f} = '' THEN NULL ELSE {f} END")


DROPPED_LINES_SQL = f"""
lines AS (
  SELECT file_name, landed_at, line_no, line,
         regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), '') AS t
  FROM engagement_files
),
kinds AS (
  SELECT *, CASE WHEN t = '' THEN 'blank' WHEN t = '{_HEADER}' THEN 'header'
                 WHEN regexp_full_match(t, '{_LINE_RE}') THEN 'accepted' ELSE 'rejected' END AS line_kind
  FROM lines
),
accepted AS (
  SELECT file_name, line_no, landed_at,
         {_field_sql(1)} AS engagement_id, {_field_sql(2)} AS post_id,
         {_field_sql(3)} AS engagement_type, {_field_sql(4)} AS engagement_value,
         {_field_sql(5)} AS user_id, {_field_sql(6)} AS "timestamp"
  FROM kinds WHERE line_kind = 'accepted'
)"""

CSV_SCAN_DECLARED_SQL = f"WITH {DROPPED_LINES_SQL.strip()}\nSELECT * FROM accepted"

FILE_LOAD_AUDIT_SQL = f"""WITH {DROPPED_LINES_SQL.strip()}
SELECT file_name, MAX(landed_at) AS landed_at, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE line_kind = 'header') AS BIGINT) AS header_lines,
       CAST(COUNT(*) FILTER (WHERE line_kind = 'blank') AS BIGINT) AS blank_lines,
       CAST(COUNT(*) FILTER (WHERE line_kind = 'accepted') AS BIGINT) AS accepted,
       CAST(COUNT(*) FILTER (WHERE line_kind = 'rejected') AS BIGINT) AS rejected
FROM kinds GROUP BY file_name"""

EXPORTER_DELIVERY_REPORT_SQL = f"""WITH audit AS ({FILE_LOAD_AUDIT_SQL})
SELECT upper(trim(exporter, ' ')) AS exporter, CAST(COUNT(m.file_name) AS BIGINT) AS announced,
       CAST(COUNT(*) FILTER (WHERE a.file_name IS NULL) AS BIGINT) AS missing,
       CAST(COUNT(a.file_name) AS BIGINT) AS landed,
       CAST(COUNT(*) FILTER (WHERE m.file_name IS NULL) AS BIGINT) AS unannounced,
       CAST(COUNT(*) FILTER (WHERE lines - header_lines < line_count) AS BIGINT) AS short,
       CAST(COALESCE(SUM(accepted), 0) AS BIGINT) AS accepted, CAST(COALESCE(SUM(rejected), 0) AS BIGINT) AS rejected
FROM file_manifests m FULL JOIN audit a ON m.file_name = a.file_name GROUP BY 1"""

LATE_ENGAGEMENT_AUDIT_SQL = f"""WITH {DROPPED_LINES_SQL.strip()},
parsed AS (SELECT *, {event_time_duckdb('"timestamp"')} AS ts FROM accepted)
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS accepted,
       CAST(COUNT(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS unparsed,
       CAST(COUNT(*) FILTER (WHERE ts < landed_at - INTERVAL 7 DAYS) AS BIGINT) AS late,
       CAST(MAX(floor((epoch_us(landed_at) - epoch_us(ts)) / 3600000000.0)) AS BIGINT) AS max_delay_hours
FROM parsed GROUP BY file_name"""

UPSERT_ENGAGEMENT_SQL = f"""WITH {DROPPED_LINES_SQL.strip()},
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY engagement_id
                                 ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM accepted WHERE engagement_id IS NOT NULL)
  WHERE rn = 1
)
SELECT engagement_id, post_id, engagement_type, engagement_value, user_id, "timestamp" FROM engagement
WHERE engagement_id NOT IN (SELECT engagement_id FROM winners)
UNION ALL
SELECT engagement_id, post_id, engagement_type, engagement_value, user_id, "timestamp" FROM winners"""

_PROFILE_ORDER = ("username ASC NULLS LAST, country ASC NULLS LAST, account_type ASC NULLS LAST, "
                  "followers_count ASC NULLS LAST, join_date ASC NULLS LAST")

MERGE_PROFILE_UPDATES_SQL = f"""
WITH winners AS (
  SELECT user_id, username, country, account_type, followers_count, join_date, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, {_PROFILE_ORDER}) AS rn
    FROM profile_updates)
  WHERE rn = 1
),
merged AS (
  SELECT user_id, username, country, account_type, followers_count, join_date,
         CAST(NULL AS TIMESTAMP) AS last_updated_at
  FROM users WHERE user_id NOT IN (SELECT user_id FROM winners)
  UNION ALL
  SELECT user_id, username, country, account_type, followers_count, join_date, updated_at FROM winners
),
typed AS (
  SELECT user_id AS creator_user_id, username, country, account_type,
         CASE WHEN regexp_full_match(trim(followers_count, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(followers_count, ' ') AS INTEGER) END AS followers_count,
         join_date, last_updated_at
  FROM merged WHERE user_id IS NOT NULL AND username IS NOT NULL
)
SELECT creator_user_id, username, country, account_type, followers_count, join_date, last_updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY creator_user_id ORDER BY {_PROFILE_ORDER},
                               last_updated_at ASC NULLS LAST) AS rn
  FROM typed)
WHERE rn = 1"""

PROFILE_HISTORY_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY {_PROFILE_ORDER}) AS rn
    FROM (SELECT DISTINCT * FROM profile_updates))
  WHERE rn = 1
)
SELECT user_id, username, country, account_type, followers_count, join_date,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current
FROM kept"""
