import pytest
from pyspark.sql import functions as F

from pulseboard.functions import sql
from pulseboard.functions.numbers import parse_int
from pulseboard.functions.text import normalize_label
from pulseboard.functions.times import parse_event_time
from pulseboard.plans import replies

TEXTS = [None, "", " ", "7", " 7 ", "+7", "-1", "1.2K", "12,500", "99999999999", "7\n", " music ", "straße",
         "2029-01-02 03:04:05", "-2029-01-02 03:04:05", "2029-02-30 00:00:00", "02/01/2029 03:04", "12029-01-02 03:04:05",
         "2029-01-02 03:04:05\n", "yesterday", "\\", "'"]


def test_sql_functions_follow_the_cleaning_rules(spark):
    sql.register(spark)
    texts = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rules = texts.select("t", parse_int("t"), parse_event_time("t"), normalize_label("t"))
    called = spark.sql("SELECT t, clean_number(t), clean_time(t), clean_label(t) FROM {texts}", texts=texts)
    assert called.collect() == rules.collect()


def test_scorecard_joins_stored_tables_without_a_shuffle(spark, sf001, tmp_path):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        card = replies.post_scorecard(spark, sf001, out_dir=str(tmp_path), prefix="scorecard_test", buckets=4)
        assert "Exchange" not in card._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert card.where((F.col("post_score") != F.expr("likes + 2 * comments + 3 * shares"))
                      | (F.col("answered_comments") > F.least("comments", "replies"))).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        replies.post_scorecard(spark, sf001, out_dir=str(tmp_path), prefix="scorecard_test", buckets=4)
