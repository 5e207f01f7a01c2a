import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import (creator_size, normalize_label, null_if_token, parse_event_time,
                                  parse_int, parse_join_date)
from pulseboard.functions.times import utc_field, utc_trunc
from pulseboard.functions.tiers import creator_size_python
from pulseboard.operators.cleaning import score_engagement


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1", 1), (" 1", 1), ("2 ", 2), ("-1", -1), ("+7", 7), ("007", 7), ("", None), ("N/A", None),
    ("n/a", None), ("one", None), ("null", None), ("1.2K", None), ("12,500", None), ("1.5", None),
    ("2147483647", 2147483647), ("2147483648", None), ("\t5", None), (None, None)])
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" music ", "MUSIC"), ("Music", "MUSIC"), ("   ", ""), (None, None), ("\tx", "\tX"),
    (" nORTH aMERICA ", "NORTH AMERICA")])
def test_normalize_label(spark, text, expected):
    assert one(spark, normalize_label, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("N/A", None), (" null ", None), ("", None), ("  ", None), ("none", None), ("NA", None),
    (" Peru ", " Peru "), ("n/a x", "n/a x")])
def test_null_tokens(spark, text, expected):
    assert one(spark, null_if_token, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2029-01-02 03:04:05", dt.datetime(2029, 1, 2, 3, 4, 5)),
    ("02/01/2029 03:04", dt.datetime(2029, 1, 2, 3, 4)),      # day first
    ("13/01/2029 10:30", dt.datetime(2029, 1, 13, 10, 30)),
    ("2029-13-45 25:61:00", None), ("31/02/2029 10:30", None), ("yesterday", None),
    ("2029-1-02 03:04:05", None), ("2029-01-02 03:04:05 ", None), (None, None),
    ("-2020-01-01 10:00:00", None), ("12029-01-01 10:00:00", None), ("02/01/-2029 03:04", None), ("2029-01-02 03:04:05\n", None)])
def test_parse_event_time(spark, text, expected):
    assert one(spark, parse_event_time, text) == expected


def test_parse_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2029-01-02 03:04:05",)], "v string")
        epoch = df.select(F.unix_seconds(parse_event_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2029, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("text,expected", [
    ("2030-01-02", dt.date(2030, 1, 2)), ("2030/02/03", dt.date(2030, 2, 3)),
    ("04/05/2030", dt.date(2030, 5, 4)), ("31/02/2030", None), ("2028-02-29", dt.date(2028, 2, 29)),
    ("-2028-02-29", None), ("12028-02-29", None), ("04/05/-2030", None), ("", None), (None, None)])
def test_parse_join_date(spark, text, expected):
    assert one(spark, parse_join_date, text) == expected


@pytest.mark.parametrize("followers", [None, -1, 0, 999, 1000, 9999, 10000, 48210977])
def test_creator_size_matches_python_rule(spark, followers):
    assert one(spark, creator_size, followers, "v int") == creator_size_python(followers)
    assert creator_size_python(999) == "SMALL" and creator_size_python(1000) == "MEDIUM"
    assert creator_size_python(9999) == "MEDIUM" and creator_size_python(10000) == "LARGE"


def test_creator_size_udf_cross_check(spark):
    udf = F.udf(creator_size_python, "string")
    df = spark.createDataFrame([(v,) for v in [None, -5, 0, 999, 1000, 9999, 10000, 10**7]], "v int")
    rows = df.select(creator_size("v").alias("a"), udf("v").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


@pytest.mark.parametrize("text,score", [("LIKE", 1), ("COMMENT", 2), ("SHARE", 3), ("SAVE", 0),
                                        ("like", 0), (None, 0)])
def test_score(spark, text, score):
    assert one(spark, lambda c: score_engagement(c), text) == score


def test_text_after_a_number_or_before_a_time_is_rejected(spark):
    assert one(spark, parse_int, "12\n") is None
    assert one(spark, parse_event_time, "+12029-01-01 10:00:00") is None


def test_dates_and_hours_in_zones_with_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, parse_join_date, "2020-01-01") == dt.date(2020, 1, 1)
        for text in ("2029-03-11 02:30:00", "2029-11-04 05:30:00", "2029-11-04 06:30:00"):
            row = spark.createDataFrame([(text,)], "v string").select(
                utc_field(parse_event_time("v"), "hour").alias("h"),
                F.unix_seconds(utc_trunc(parse_event_time("v"), "hour")).alias("t")).first()
            assert row.h == int(text[11:13]) and row.t % 3600 == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
