import os
from collections import Counter

from pyspark.sql import functions as F

from datadirs import data_root
from pulseboard.operators import learning
from pulseboard.plans import models


def test_category_from_title_beats_the_majority_share(spark):
    rows = models.category_from_title(spark, os.path.join(data_root(), "sf0.01")).collect()
    accuracy = sum(r.category == r.predicted_category for r in rows) / len(rows)
    majority = Counter(r.category for r in rows).most_common(1)[0][1] / len(rows)
    assert accuracy >= majority + 0.2


def test_title_case_and_padding_do_not_change_predictions(spark):
    base = os.path.join(data_root(), "sf0.01")
    from pulseboard.operators.cleaning import clean_posts_with_title
    from pulseboard.plans.exports import Exports
    posts = clean_posts_with_title(Exports(spark, base).posts)
    plain = learning.category_from_title(posts)
    shouted = learning.category_from_title(posts.withColumn(
        "title", F.when(learning.is_held_out(), F.concat(F.lit("  "), F.upper("title"), F.lit(" ")))
        .otherwise(F.col("title"))))
    a = {r.post_id: r.predicted_category for r in plain.collect()}
    b = {r.post_id: r.predicted_category for r in shouted.collect()}
    assert a == b


def test_post_score_model_beats_category_means(spark):
    base = os.path.join(data_root(), "sf0.01")
    from pulseboard.plans.exports import Exports
    totals = Exports(spark, base).post_totals
    train_means = totals.where(~learning.is_held_out()).groupBy("category").agg(
        F.avg("post_score").alias("m"))
    test = totals.where(learning.is_held_out()).join(train_means, "category", "left")
    baseline = test.agg(F.avg(F.abs(F.col("post_score") - F.coalesce("m", F.lit(0.0))))).first()[0]
    rows = models.post_score_model(spark, base).collect()
    mae = sum(abs(r.post_score - r.predicted_score) for r in rows) / len(rows)
    assert len(rows) == test.count()
    assert mae <= baseline


def test_creator_segments(spark):
    rows = models.creator_segments(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    assert len({r.creator_user_id for r in rows}) == len(rows)


def test_segments_recover_well_separated_groups(spark):
    # Made-up creators in four clearly different groups of audience and engagement,
    # plus odd rows: unknown followers, negative followers, a silent creator.
    groups = {"tiny": (10, 1, 1), "mid": (5_000, 50, 5), "big": (200_000, 5_000, 40),
              "huge": (20_000_000, 400_000, 300)}
    rows = []
    for name, (followers, score, posts) in groups.items():
        for i in range(12):
            rows.append((f"{name}{i}", name, followers + i, posts, score + i))
    rows += [("odd1", "tiny", None, 1, 1), ("odd2", "tiny", -1, 1, 0)]
    df = spark.createDataFrame(rows, "creator_user_id string, username string, followers_count int, "
                                     "posts bigint, total_score bigint")
    out = learning.creator_segments(df, k=4).collect()
    assert len(out) == len(rows)
    by_group = {}
    for r in out:
        if not r.creator_user_id.startswith("odd"):
            by_group.setdefault(r.username, set()).add(r.segment)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 4


def test_segments_sum_the_creators_once(spark):
    scores = spark.range(400).selectExpr("concat('U', id % 40) AS creator_user_id", "id % 7 AS score")
    creators = scores.groupBy("creator_user_id").agg(F.sum("score").alias("total_score"), F.count("*").alias("posts")).selectExpr(
        "*", "creator_user_id AS username", "CAST(total_score AS int) AS followers_count")
    segments = learning.creator_segments(creators)
    assert segments.count() == 40
    assert "Aggregate" not in segments._jdf.queryExecution().optimizedPlan().toString()
