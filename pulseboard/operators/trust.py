"""How much of a creator's engagement comes from reactions that can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pulseboard.functions.times import parse_event_time, utc_trunc
from pulseboard.operators.joins import splittable
from pulseboard.operators.summaries import with_rank
from pulseboard.operators.timeline import BURST_THRESHOLD
from pulseboard.session import materialize

# Why a reaction is doubtful, in the order in which reasons apply; the rest is trusted.
REASONS = ("own", "unknown", "early", "burst", "trusted")


def trusted_creators(posts: DataFrame, reactions: DataFrame, profiles: DataFrame, users: DataFrame,
                     burst: int = BURST_THRESHOLD) -> DataFrame:
    """Per matched creator, the score by reason, and the ranks by all and by trusted score.

    A reaction is 'own' if the author reacts to their own post, 'unknown' if
    no row of ``users`` (the raw profiles) has the reacting user, 'early' if it
    is older than the post, and 'burst' if its user fires ``burst`` or more
    clean reactions in that UTC minute.

    Reactions are summed per author, user and minute once they have met their posts;
    only those sums are joined to users and bursts, which are unique by their keys.
    """
    timed = reactions.select("post_id", F.col("user_id").alias("reactor_id"), "engagement_score",
                             parse_event_time("timestamp").alias("at")).withColumn("minute", utc_trunc("at", "minute"))
    bursts = timed.where("reactor_id IS NOT NULL AND minute IS NOT NULL").groupBy("reactor_id", "minute").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= burst).select("reactor_id", "minute", F.lit(True).alias("in_burst"))
    authored = posts.select("post_id", F.col("user_id").alias("author_id"), parse_event_time("created_at").alias("created"))
    sums = timed.where("engagement_score > 0").join(splittable(authored, "post_id"), "post_id").groupBy(
        "author_id", "reactor_id", "minute", F.coalesce(F.col("at") < F.col("created"), F.lit(False)).alias("early")).agg(
        F.sum("engagement_score").alias("score"))
    known = users.select(F.col("user_id").alias("reactor_id")).distinct().withColumn("known", F.lit(True))
    judged = sums.join(bursts, ["reactor_id", "minute"], "left").join(known, "reactor_id", "left")
    reason = (F.when(F.col("reactor_id") == F.col("author_id"), "own").when(F.col("known").isNull(), "unknown")
              .when(F.col("early"), "early").when(F.col("in_burst"), "burst").otherwise("trusted"))
    per_author = judged.withColumn("reason", reason).groupBy("author_id").agg(
        F.sum("score").alias("total_score"),
        *[F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("score"))), F.lit(0)).alias(f"{r}_score") for r in REASONS])
    creators = materialize(profiles.select("creator_user_id", "username").join(
        per_author, F.col("creator_user_id") == F.col("author_id")).drop("author_id"))
    ranked = with_rank(with_rank(creators, "total_score", "published_rank"), "trusted_score", "trusted_rank")
    return ranked.select("creator_user_id", "username", "total_score", *[f"{r}_score" for r in REASONS],
                         "published_rank", "trusted_rank")
