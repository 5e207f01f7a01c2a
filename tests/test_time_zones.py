"""Time-based reports must not depend on the session time zone: text times are UTC."""

import os

import pytest

from datadirs import data_root
from pulseboard.plans import behaviour, files, quality


@pytest.mark.parametrize("fn", [
    behaviour.hour_of_day_activity, behaviour.trending_posts_hourly, behaviour.post_first_response,
    behaviour.creator_weekly_trend, behaviour.category_retention, behaviour.rolling_category_score,
    behaviour.reactor_sessions, behaviour.burst_reactors, files.late_engagement_audit,
    files.profile_history, quality.parse_times], ids=lambda f: f.__name__)
def test_same_result_in_another_session_zone(spark, fn):
    base = os.path.join(data_root(), "sf0.001")

    def rows():
        df = fn(spark, base)
        # Compare instants as epoch microseconds so Python's own zone plays no part.
        cols = [f"unix_micros({c})" if t == "timestamp" else f"cast({c} as string)" if t == "date" else c
                for c, t in df.dtypes]
        return sorted(map(tuple, df.selectExpr(*cols).collect()), key=str)

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        other = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
