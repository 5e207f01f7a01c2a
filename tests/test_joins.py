import os

import pytest

from datadirs import data_root
from pulseboard.operators import audience, timeline
from pulseboard.operators.activity import build_activity, scored_reactions
from pulseboard.operators.joins import join_with_hot_keys, look_up_spread
from pulseboard.plans.exports import Exports


def test_hot_key_join_equals_plain_join(spark):
    # Made-up rows: one key holds a third of the big side; keys missing on either side.
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(600)]
                                + [("nomatch", 1), (None, 2)], "key string, v int")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"S{i}") for i in range(40)] + [("lonely", "L")],
                                  "key string, label string")
    hot = spark.createDataFrame([("hot",), ("k1",), ("absent",)], "key string")
    for how in ("inner", "left"):
        got = join_with_hot_keys(big, small, "key", hot, how)
        want = big.join(small, "key", how)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_activity_with_hot_post_split_is_unchanged(spark):
    ex = Exports(spark, os.path.join(data_root(), "odd"))
    plain = ex.activity
    split = build_activity(ex.clean_posts, ex.clean_engagement, ex.clean_users, hot_post_fraction=0.01)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


@pytest.fixture
def viral(spark):
    """Made-up posts, of which one has half of all reactions, while even small partitions may be split."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    reactions = spark.range(0, 20_000, 1, 8).selectExpr(
        "concat('E', id) AS engagement_id", "if(id % 2 = 0, 'viral', concat('P', id % 500)) AS post_id", "'LIKE' AS engagement_type",
        "1 AS engagement_value", "concat('U', id % 70) AS user_id", "'2031-01-01 10:00:00' AS timestamp", "1 AS engagement_score")
    posts = reactions.select("post_id").distinct().selectExpr(
        "post_id", "'A' AS user_id", "'MUSIC' AS category", "'TEXT' AS post_type", "1 AS content_length", "'2031-01-01' AS created_at", "'EUROPE' AS region")
    users = spark.createDataFrame([("A", "a", None, None, 1, None)],
                                  "creator_user_id string, username string, country string, account_type string, followers_count int, join_date string")
    yield posts, reactions, users
    for key in conf:
        spark.conf.unset(key)


def is_split(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_viral_post_is_split_where_fans_are_counted_per_post(viral):
    posts, reactions, _ = viral
    assert is_split(audience.loyal_fans(scored_reactions(posts, reactions)))


def test_viral_post_is_split_where_posts_are_counted_per_hour(viral):
    assert is_split(timeline.trending_posts_hourly(build_activity(*viral)))


def test_look_up_spreads_a_hot_key_and_equals_plain_join(spark):
    # Made-up rows: one key has half of them; a spread value and a hot key that has no match look like other keys.
    big = spark.createDataFrame([("hot", f"k{i}") for i in range(300)] + [(f"k{i % 50}", f"r{i}") for i in range(300)]
                                + [("absent", "k1"), (None, "k2")], "key string, id string")
    small = spark.createDataFrame([("hot", "H", None)] + [(f"k{i}", f"S{i}", i) for i in range(40)], "key string, label string, n int")
    hot = spark.createDataFrame([("hot",), ("absent",)], "key string")
    got, want = look_up_spread(big, small, "key", hot, "id"), big.join(small, "key", "left")
    assert got.columns == want.columns and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
