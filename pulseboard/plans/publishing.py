"""Publishing jobs: summaries written as CSV and Parquet, Parquet conversion, partitioned
daily output and the creator reporting table.

Each job takes ``(spark, base_dir, out_dir=None)``; without ``out_dir`` it writes
below a fresh folder under the cluster's checkpoint folder.  Jobs return what
they read back from their outputs, so the returned rows prove the write.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from pulseboard.functions.numbers import parse_int
from pulseboard.operators import cleaning, quality, summaries as S
from pulseboard.operators.timeline import daily_category_engagement
from pulseboard.plans.exports import Exports, with_clean_tables
from pulseboard.plans.quality import event_time_duckdb
from pulseboard.session import materialize, work_dir
from pulseboard.sinks import files, tables
from pulseboard.sources.raw_csv import csv_export
from pulseboard.sources.tables import EXPORT_SCHEMAS, table_path

CATEGORY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("total_engagement_score", T.LongType())])
CREATOR_SUMMARY_SCHEMA = T.StructType([
    T.StructField("creator_user_id", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("creator_total_engagement", T.LongType())])
REGION_SUMMARY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("region_total_engagement", T.LongType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("events", T.LongType()),
    T.StructField("total_engagement_score", T.LongType()), T.StructField("event_date", T.DateType())])

REPORTING_TABLE = "pulseboard_creator_report"


def three_summaries(activity: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Category, creator and region summaries from a single pass over activity.

    Reactions are summed per post's category, creator and region, and one
    aggregate over three grouping sets adds up those sums.  The small result is
    kept (memory and disk) and split by grouping id, so writing the three
    outputs never recomputes activity and nothing large is cached.
    Returns the three summaries and the kept result, to ``unpersist`` when done.
    """
    cells = activity.groupBy("category", "creator_user_id", "username", "region").agg(
        F.sum("engagement_score").alias("engagement_score"))
    sets = cells.groupingSets(
        [["category"], ["creator_user_id", "username"], ["region"]],
        "category", "creator_user_id", "username", "region").agg(
        F.grouping_id().alias("_g"), F.sum("engagement_score").cast("bigint").alias("_total"))
    sets = sets.persist(StorageLevel.MEMORY_AND_DISK)
    # grouping_id bits, most significant first: category, creator_user_id, username, region
    category = sets.where(F.col("_g") == 0b0111).select(
        "category", F.col("_total").alias("total_engagement_score"))
    creator = sets.where(F.col("_g") == 0b1001).select(
        "creator_user_id", "username", F.col("_total").alias("creator_total_engagement"))
    region = sets.where(F.col("_g") == 0b1110).select(
        "region", F.col("_total").alias("region_total_engagement"))
    return category, creator, region, sets


def engagement_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the exports, build activity and write the three score summaries as CSV.

    Returns the category summary as read back from its CSV output.
    """
    out = out_dir or work_dir(spark, "engagement_summaries")
    category, creator, region, kept = three_summaries(Exports(spark, base_dir).activity)
    files.write_csv(category, f"{out}/category_engagement_summary")
    files.write_csv(creator, f"{out}/creator_engagement_summary")
    files.write_csv(region, f"{out}/region_engagement_summary")
    kept.unpersist()
    return files.read_csv(spark, f"{out}/category_engagement_summary", CATEGORY_SUMMARY_SCHEMA)


def optimized_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      csv_files=(1, 2, 1), parquet_files=(2, 2, 2)) -> DataFrame:
    """Publish the three summaries as CSV and Parquet from one computation of activity.

    File counts per output are parameters (defaults: CSV 1, 2 and 1 files for
    category, creator and region; Parquet 2 each).  Rows are
    spread evenly over them after the summary is computed in parallel.  The Parquet
    region summary is read back and checked against what was written (rows
    and schema); the creator report is returned from its Parquet output.
    """
    out = out_dir or work_dir(spark, "optimized_outputs")
    *parts, kept = three_summaries(Exports(spark, base_dir).activity)
    summaries = dict(zip(("category", "creator", "region"), parts))
    for (name, df), n_csv, n_parquet in zip(summaries.items(), csv_files, parquet_files):
        files.write_csv(df, f"{out}/csv/{name}", files=n_csv, shuffle=True)
        files.write_parquet(df, f"{out}/parquet/{name}", files=n_parquet, shuffle=True)
    region = summaries["region"]
    back = spark.read.parquet(f"{out}/parquet/region")
    written = [(f.name, f.dataType) for f in region.schema.fields]
    if [(f.name, f.dataType) for f in back.schema.fields] != written:
        raise ValueError(f"region summary read back with schema {back.schema.simpleString()}")
    check = files.compare_tables("region", region, back).first()
    if not check["matches"]:
        raise ValueError(f"region summary read back differs: {check}")
    kept.unpersist()
    return S.creator_report(spark.read.parquet(f"{out}/parquet/creator"))


def partition_profile(spark: SparkSession, base_dir: str, csv_files=(1, 2, 1), parquet_files=(2, 2, 2)) -> DataFrame:
    """How activity and the three summaries lie in partitions, as computed and as laid out for each output.

    Shows skew (the fullest partition against the mean) and needless files.
    """
    activity = Exports(spark, base_dir).activity
    *parts, kept = three_summaries(activity)
    layouts = [("activity", "computed", activity)]
    for name, df, n_csv, n_parquet in zip(("category", "creator", "region"), parts, csv_files, parquet_files):
        layouts += [(f"{name}_summary", "computed", df), (f"{name}_summary", "csv", files.layout(df, n_csv, True)),
                    (f"{name}_summary", "parquet", files.layout(df, n_parquet, True))]
    profiles = [quality.partition_profile(df).agg(
        F.count(F.lit(1)).cast("int").alias("partitions"), F.sum("rows").alias("rows"),
        F.max("rows").alias("largest_partition_rows")).select(F.lit(name).alias("dataset"), F.lit(layout).alias("layout"), "*")
        for name, layout, df in layouts]
    found = materialize(reduce(DataFrame.union, profiles))
    kept.unpersist()
    return found


def publish_clean_datasets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish clean posts, engagement and users as Parquet, and account for every raw row.

    Rows left out are written as delivered below ``left_out``, by outcome.
    Fails unless kept, incomplete and repeated rows add up to the raw ones.
    """
    out = out_dir or work_dir(spark, "clean_datasets")
    ex = Exports(spark, base_dir)
    value, followers = parse_int("engagement_value"), parse_int("followers_count")
    tables = {
        "posts": (ex.clean_posts, cleaning.POST_REQUIRED, cleaning.POST_COLUMNS[1:]),
        "engagement": (ex.clean_engagement, cleaning.ENGAGEMENT_REQUIRED, ["post_id", "engagement_type", value, "user_id", "timestamp"]),
        "users": (ex.clean_users, ["user_id", "username"], ["username", "country", "account_type", followers, "join_date"])}
    results = []
    for name, (clean, required, order) in tables.items():
        raw = ex.raw(name)
        files.write_parquet(clean, f"{out}/{name}")
        files.write_parquet(cleaning.left_out_rows(raw, required, order), f"{out}/left_out/{name}")
        left = spark.read.schema("outcome string").parquet(f"{out}/left_out/{name}").groupBy("outcome").count()
        counts = {"incomplete": 0, "repeated": 0, **dict(map(tuple, left.collect())),
                  "kept": spark.read.schema(clean.schema).parquet(f"{out}/{name}").count()}
        if sum(counts.values()) != raw.count():
            raise ValueError(f"{name}: {counts} do not add up to the raw rows")
        results += [(name, outcome, n) for outcome, n in counts.items()]
    return spark.createDataFrame(results, "table_name string, outcome string, rows bigint")


def import_csv_exports(spark: SparkSession, csv_dir: str, table_dir: str) -> None:
    """Turn folders of CSV exports (posts, engagement, users) into a table folder that every report reads.

    Malformed records go to ``<table_dir>/malformed/<table>`` with their file name and text.
    """
    for name in ("posts", "engagement", "users"):
        records, malformed = csv_export(spark, f"{csv_dir}/{name}", EXPORT_SCHEMAS[name])
        files.write_parquet(records, table_path(table_dir, name))
        files.write_parquet(malformed, f"{table_dir}/malformed/{name}")


def reports_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The category, creator and region summaries of folders of CSV exports, written as CSV and returned in one table."""
    out = out_dir or work_dir(spark, "reports_from_csv")
    import_csv_exports(spark, csv_dir, f"{out}/tables")
    *parts, kept = three_summaries(Exports(spark, f"{out}/tables").activity)
    none = F.lit(None).cast("string")
    found = []
    for name, df in zip(("category", "creator", "region"), parts):
        files.write_csv(df, f"{out}/{name}")
        key, total = df.columns[0], df.columns[-1]
        found.append(df.select(F.lit(name).alias("report"), F.col(key).alias("group_key"),
                               (F.col("username") if name == "creator" else none).alias("username"),
                               F.col(total).alias("total_engagement_score")))
    result = materialize(reduce(DataFrame.union, found))
    kept.unpersist()
    return result


def csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three summaries as CSV with a header and confirm they read back identically."""
    out = out_dir or work_dir(spark, "csv_round_trip")
    schemas = {"category": CATEGORY_SUMMARY_SCHEMA, "creator": CREATOR_SUMMARY_SCHEMA,
               "region": REGION_SUMMARY_SCHEMA}
    *parts, kept = three_summaries(Exports(spark, base_dir).activity)
    results = []
    for (name, schema), df in zip(schemas.items(), parts):
        files.write_csv(df, f"{out}/{name}")
        back = files.read_csv(spark, f"{out}/{name}", schema)
        results.append(tuple(files.compare_tables(name, df, back).first()))
    kept.unpersist()
    return spark.createDataFrame(
        results, "summary string, rows_written bigint, rows_read bigint, matches boolean")


def raw_to_parquet_conversion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the three raw exports to Parquet with their declared schema, unchanged.

    Each table is read back and compared with its source as a multiset by an
    order-free fingerprint (row count and two row-hash sums: one scan per
    side, no shuffle); a mismatch fails the job.  Returns rows written and read.
    """
    out = out_dir or work_dir(spark, "raw_to_parquet")
    ex = Exports(spark, base_dir)
    results = []
    for name in ("posts", "engagement", "users"):
        declared = EXPORT_SCHEMAS[name]
        src = ex.raw(name).select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
        files.write_parquet(src, f"{out}/{name}")
        back = spark.read.schema(declared).parquet(f"{out}/{name}")
        check = files.compare_tables(name, src, back, exact=False, label="table_name").first()
        if not check["matches"]:
            raise ValueError(f"{name} read back differs from its source: {check}")
        results.append((name, check["rows_written"], check["rows_read"]))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_read bigint")


def daily_engagement_partitions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily engagement per category, written partitioned by event date.

    A full run replaces the whole output; ``rebuild_day`` replaces a single
    date.  Returns the rows read back from the output.
    """
    out = out_dir or work_dir(spark, "daily_engagement")
    daily = daily_category_engagement(Exports(spark, base_dir).activity)
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(out))
    return read_daily(spark, out)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(
        "event_date", "category", "events", "total_engagement_score")


def rebuild_day(activity: DataFrame, path: str, day: str) -> None:
    """Recompute and replace one event date of the partitioned daily output.

    The date's own folder is overwritten, so a date without rows ends up empty.
    """
    daily = daily_category_engagement(activity).where(F.col("event_date") == F.lit(day).cast("date"))
    files.write_parquet(daily.drop("event_date"), f"{path}/event_date={day}")


def creator_reporting_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the creator reporting table and return it.

    Rows without a creator id or username are rejected.  The key and not-null
    rules are checked on the loaded table, and a violation fails the job.  The
    rejected rows and the top ten, mean and count reports are written beside
    the table.
    """
    out = out_dir or work_dir(spark, "creator_reporting_table")
    report = S.creator_report(S.creator_summary(Exports(spark, base_dir).activity))
    loaded = tables.load_reporting_table(spark, report, REPORTING_TABLE, f"{out}/table")
    broken = loaded.violations.where("violations > 0").collect()  # one row for each rule
    if broken:
        raise ValueError(f"{REPORTING_TABLE} breaks its rules: {broken}")
    for name in ("rejected", "top_ten", "average", "count"):
        files.write_parquet(getattr(loaded, name), f"{out}/{name}")
    return loaded.table


# -- expected-result SQL (DuckDB) -------------------------------------------------------------

PUBLISH_CLEAN_DATASETS_SQL = with_clean_tables("""
, counts AS (
  SELECT 'posts' AS table_name, count(*) AS raw, count(*) FILTER (post_id IS NULL OR user_id IS NULL OR category IS NULL) AS incomplete,
         (SELECT count(*) FROM clean_posts) AS kept FROM posts
  UNION ALL
  SELECT 'engagement', count(*), count(*) FILTER (engagement_id IS NULL OR post_id IS NULL OR engagement_type IS NULL),
         (SELECT count(*) FROM clean_engagement) FROM engagement
  UNION ALL
  SELECT 'users', count(*), count(*) FILTER (user_id IS NULL OR username IS NULL), (SELECT count(*) FROM clean_users) FROM users)
SELECT table_name, 'kept' AS outcome, kept AS rows FROM counts
UNION ALL SELECT table_name, 'incomplete', incomplete FROM counts
UNION ALL SELECT table_name, 'repeated', raw - incomplete - kept FROM counts""")

ENGAGEMENT_SUMMARIES_SQL = with_clean_tables("""
SELECT category, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY category""")

OPTIMIZED_OUTPUTS_SQL = with_clean_tables("SELECT * FROM creator_summary")

CREATOR_REPORTING_TABLE_SQL = with_clean_tables("SELECT * FROM reporting_table")

DAILY_ENGAGEMENT_PARTITIONS_SQL = with_clean_tables(f"""
SELECT CAST({event_time_duckdb('"timestamp"')} AS DATE) AS event_date, category,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM activity GROUP BY 1, 2""")

CSV_ROUND_TRIP_SQL = with_clean_tables("""
SELECT 'category' AS summary, CAST(COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows_written,
       CAST(COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows_read, TRUE AS matches FROM activity
UNION ALL
SELECT 'creator', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT), TRUE FROM creator_summary
UNION ALL
SELECT 'region', CAST(COUNT(*) AS BIGINT), CAST(COUNT(*) AS BIGINT), TRUE FROM (SELECT region FROM activity GROUP BY region)""")

RAW_TO_PARQUET_CONVERSION_SQL = """
SELECT 'posts' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(COUNT(*) AS BIGINT) AS rows_read FROM posts
UNION ALL SELECT 'engagement', COUNT(*), COUNT(*) FROM engagement
UNION ALL SELECT 'users', COUNT(*), COUNT(*) FROM users"""
