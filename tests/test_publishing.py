import glob
import os

from pyspark.sql import functions as F

from pulseboard.plans import publishing
from pulseboard.plans.exports import Exports
from pulseboard.sinks import files, tables


def test_csv_round_trip_keeps_empty_text_nulls_and_padding(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), (" pad ", 3), ('a"b,c', 4), ("x\ny", 5)],
                               "s string, n bigint")
    files.write_csv(df, str(tmp_path / "out"))
    back = files.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
    check = files.compare_tables("t", df, back).first()
    assert check.matches and check.rows_written == check.rows_read == 5


def test_fingerprint_compare_detects_a_changed_row(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "s string, n int")
    b = spark.createDataFrame([("x", 1), ("y", 2), ("y", 2)], "s string, n int")
    assert files.compare_tables("t", a, a.repartition(3), exact=False).first().matches
    assert not files.compare_tables("t", a, b, exact=False).first().matches
    assert not files.compare_tables("t", a, b, exact=True).first().matches


def test_difference_counts_copies_and_tells_null_from_empty_text(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("x", 1), (None, 2), ("y", None)], "s string, n int")
    b = spark.createDataFrame([("x", 1), ("", 2), ("", 2), ("y", None)], "s string, n int")
    assert tuple(files.compare_tables("t", a, b).first()) == ("t", 5, 4, False)
    assert tuple(files.compare_tables("t", a, a.repartition(3)).first()) == ("t", 5, 5, True)
    assert tuple(files.compare_tables("t", a.limit(0), b.limit(0)).first()) == ("t", 0, 0, True)


def test_kept_summaries_are_compared_without_computing_activity_again(spark, sf001):
    *parts, kept = publishing.three_summaries(Exports(spark, sf001).activity)
    for df in parts:
        check = files.compare_tables("t", df, spark.createDataFrame(df.collect(), df.schema))
        plan = check._jdf.queryExecution().withCachedData()
        queries = plan.subqueriesAll()
        leaves = [p.collectLeaves() for p in [plan, *map(queries.apply, range(queries.size()))]]
        assert "LogicalRelation" not in {x.apply(i).nodeName() for x in leaves for i in range(x.size())}
        assert check.first().matches
    kept.unpersist()


def test_optimized_outputs_file_counts_and_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "pub")
    first = publishing.optimized_outputs(spark, sf001, out).collect()
    counts = {p: len(glob.glob(f"{out}/{p}/part-*")) for p in
              ("csv/category", "csv/creator", "csv/region", "parquet/category", "parquet/creator",
               "parquet/region")}
    assert counts == {"csv/category": 1, "csv/creator": 2, "csv/region": 1, "parquet/category": 2,
                      "parquet/creator": 2, "parquet/region": 2}
    again = publishing.optimized_outputs(spark, sf001, out).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert sum(1 for r in first if r.creator_user_id is None) == 1


def test_rebuilding_one_day_replaces_only_that_partition(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    before = publishing.daily_engagement_partitions(spark, sf001, out)
    before_rows = before.count()
    day = before.where(F.col("event_date").isNotNull()).orderBy("event_date").first().event_date
    dirs_before = sorted(os.listdir(out))
    other = sorted(publishing.read_daily(spark, out).where(F.col("event_date") != day).collect(), key=str)
    from pulseboard.plans.exports import Exports
    publishing.rebuild_day(Exports(spark, sf001).activity, out, str(day))
    after = publishing.read_daily(spark, out)
    assert sorted(os.listdir(out)) == dirs_before
    assert sorted(after.where(F.col("event_date") != day).collect(), key=str) == other
    assert after.count() == before_rows


def test_replacing_the_reporting_table_twice_gives_the_same_table(spark, tmp_path):
    report = spark.createDataFrame([("C1", "a", 5), (None, None, 7), ("C2", None, 1)],
                                   "creator_user_id string, username string, creator_total_engagement bigint")
    one = tables.load_reporting_table(spark, report, "test_report", str(tmp_path / "t1"))
    rows1 = one.table.collect()
    two = tables.load_reporting_table(spark, report, "test_report", str(tmp_path / "t2"))
    assert two.table.collect() == rows1 == [("C1", "a", 5)]
    assert one.rejected.count() == 2
    assert {r.rule: r.violations for r in two.violations.collect()} == {
        "key_not_null": 0, "key_unique": 0, "username_not_null": 0}


def test_raw_to_parquet_round_trip(spark, sf001, tmp_path):
    rows = publishing.raw_to_parquet_conversion(spark, sf001, str(tmp_path / "raw")).collect()
    assert {r.table_name for r in rows} == {"posts", "engagement", "users"}
    assert all(r.rows_written == r.rows_read > 0 for r in rows)


def test_jdbc_table_definition_declares_rules():
    from pyspark.sql import types as T
    from pulseboard.sinks.jdbc import create_table_ddl
    schema = T.StructType([T.StructField("creator_user_id", T.StringType()),
                           T.StructField("username", T.StringType()),
                           T.StructField("creator_total_engagement", T.LongType())])
    ddl = create_table_ddl("creator_report", schema, "creator_user_id", ["username"])
    assert ddl == ("CREATE TABLE IF NOT EXISTS creator_report (creator_user_id VARCHAR(255) NOT NULL, "
                   "username TEXT NOT NULL, creator_total_engagement BIGINT, "
                   "PRIMARY KEY (creator_user_id))")
