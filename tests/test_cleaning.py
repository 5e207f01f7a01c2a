from pyspark.sql import functions as F

from fixture_rows import frames
from pulseboard.operators import activity as act
from pulseboard.operators import cleaning, summaries
from pulseboard.operators.dedup import first_by_key


def build(spark):
    posts, engagement, users = frames(spark)
    p, e, u = cleaning.clean_posts(posts), cleaning.clean_engagement(engagement), cleaning.clean_users(users)
    return p, e, u, act.build_activity(p, e, u)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_posts_rules(spark):
    p, _, _, _ = build(spark)
    rows = as_dict(p, "post_id", "category")
    assert set(rows) == {"B1", "B2", "B3", "B4", "B5", "B6", "B7", "B9"}   # B8 has no author
    assert rows["B2"] == "MUSIC" and rows["B9"] == ""                      # padding, all spaces
    assert as_dict(p, "post_id", "region")["B3"] is None


def test_clean_engagement_rules(spark):
    _, e, _, _ = build(spark)
    rows = {r.engagement_id: r for r in e.collect()}
    assert "E11" not in rows                                   # no post id
    assert rows["E4"].engagement_type == "SHARE"               # the incomplete copy never wins
    assert rows["E12"].engagement_type == "COMMENT"            # first complete copy by raw text
    assert rows["E2"].engagement_type == "COMMENT" and rows["E2"].engagement_score == 2
    assert rows["E3"].engagement_value is None and rows["E3"].engagement_score == 3
    assert rows["E5"].engagement_score == 0
    assert rows["E6"].engagement_value == 1


def test_clean_users_rules(spark):
    _, _, u, _ = build(spark)
    rows = {r.creator_user_id: r for r in u.collect()}
    assert set(rows) == {"A1", "A2", "A3", "A4", "A5"}         # A6 has no username
    assert rows["A2"].country == "KENYA"                       # first copy by code point
    assert rows["A2"].followers_count == 1000 and rows["A5"].followers_count is None
    assert rows["A3"].account_type == " media "                # text left as delivered


def test_activity_and_summaries(spark):
    _, _, _, a = build(spark)
    assert a.count() == 9
    assert as_dict(summaries.category_summary(a), "category", "total_engagement_score") == {
        "MUSIC": 7, "FOOD": 7, "GAMES": 3, "": 1}
    creators = {(r.creator_user_id, r.username): r.creator_total_engagement
                for r in summaries.creator_summary(a).collect()}
    assert creators == {("A1", "ash"): 2, ("A2", "birch"): 4, ("A3", "cedar"): 6, ("A5", "elm"): 1,
                        (None, None): 5}
    assert as_dict(summaries.region_summary(a), "region", "region_total_engagement") == {
        "NORTH": 9, None: 6, "SOUTH": 3}


def test_left_join_keeps_every_scored_reaction(spark):
    p, e, u, a = build(spark)
    inner = p.join(e.drop("user_id"), "post_id").where(F.col("engagement_score") > 0)
    assert a.count() == inner.count()
    assert a.select("engagement_id").distinct().count() == a.count()


def test_repeated_input_changes_nothing(spark):
    posts, engagement, users = frames(spark)
    once = act.build_activity(cleaning.clean_posts(posts), cleaning.clean_engagement(engagement),
                              cleaning.clean_users(users))
    twice = act.build_activity(cleaning.clean_posts(posts.union(posts)),
                               cleaning.clean_engagement(engagement.union(engagement).repartition(3)),
                               cleaning.clean_users(users.union(users)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_first_by_key_nulls_last(spark):
    df = spark.createDataFrame([("k", None, "z"), ("k", "b", "y"), ("k", "a", None), ("j", None, None)],
                               "k string, a string, b string")
    rows = {r.k: (r.a, r.b) for r in first_by_key(df, ["k"], ["a", "b"]).collect()}
    assert rows == {"k": ("a", None), "j": (None, None)}


def test_ranking_ties_share_a_rank(spark):
    table = spark.createDataFrame(
        [("C1", "a", 10), ("C2", "b", 16), ("C3", "c", 16), ("C4", "d", 3), ("C5", "e", 10)],
        "creator_user_id string, username string, creator_total_engagement bigint")
    ranks = as_dict(summaries.creator_ranking(table), "creator_user_id", "rank")
    assert ranks == {"C2": 1, "C3": 1, "C1": 3, "C5": 3, "C4": 5}
    top = [r.creator_user_id for r in summaries.top_creators(table, 3).collect()]
    assert top == ["C2", "C3", "C1"]


def test_reporting_rows_drop_the_null_group(spark):
    _, _, _, a = build(spark)
    report = summaries.creator_report(summaries.creator_summary(a))
    rows = summaries.reporting_rows(report)
    assert rows.count() == 4
    assert summaries.creator_count(rows).first()[0] == 4
    assert summaries.creator_average(rows).first()[0] == 13 / 4
    empty = rows.where("false")
    assert summaries.creator_average(empty).first()[0] is None
    assert summaries.creator_count(empty).first()[0] == 0


def test_post_totals_keep_silent_posts(spark):
    p, e, _, a = build(spark)
    totals = as_dict(act.post_totals(p, e), "post_id", "post_score")
    assert totals["B4"] == 0 and totals["B3"] == 6 and len(totals) == 8
