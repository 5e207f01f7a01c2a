"""Approximate, graph and learned reports over one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.operators import audience, graph, learning, sketches
from pulseboard.operators import summaries as S
from pulseboard.operators.cleaning import clean_posts_with_title
from pulseboard.plans.exports import Exports


def approx_distinct_reactors_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reacting users per category (scored reactions on clean posts)."""
    rx = Exports(spark, base_dir).scored_reactions.where(F.col("engagement_score") > 0)
    return sketches.approx_distinct_by(rx, "category", "reactor_id", "approx_reactors")


def approx_distinct_posts_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct posts reached by scored reactions per region."""
    act = Exports(spark, base_dir).activity
    return act.groupBy("region").agg(sketches.approx_distinct("post_id").alias("approx_posts"))


def approx_post_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of post score per category, silent posts included."""
    return sketches.approx_quantiles_by(Exports(spark, base_dir).post_totals, "category", "post_score")


def heavy_hitter_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts holding at least one percent of all clean reactions."""
    eng = Exports(spark, base_dir).clean_engagement
    return sketches.heavy_hitters(eng, "post_id", threshold=0.01, k=1000)


def stratified_engagement_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible ten-percent sample of clean reactions within each engagement type."""
    eng = Exports(spark, base_dir).clean_engagement
    return sketches.stratified_sample(eng, "engagement_type", "engagement_id", fraction=0.1, seed=42)


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.interaction_edges(Exports(spark, base_dir).scored_reactions)


def creator_influence_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of users over the graph of who reacts to whose posts."""
    ranks = graph.pagerank(_edges(spark, base_dir), damping=0.85, tol=1e-9)
    return ranks.select(F.col("node").alias("user_id"), F.col("rank").alias("pagerank"))


def interaction_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of users linked by reactions to each other's posts."""
    cc = graph.connected_components(_edges(spark, base_dir))
    return cc.select(F.col("node").alias("user_id"), "component", "size")


def category_from_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict held-out posts' categories from their titles."""
    posts = clean_posts_with_title(Exports(spark, base_dir).posts)
    return learning.category_from_title(posts)


def post_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict held-out posts' total score from attributes and author profile."""
    ex = Exports(spark, base_dir)
    return learning.post_score_model(ex.post_totals, ex.clean_users)


def creator_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means segments of matched creators by followers, posts and score."""
    ex = Exports(spark, base_dir)
    per_creator = S.creator_avg_per_post(ex.post_totals, ex.clean_users).join(
        ex.clean_users.select("creator_user_id", "followers_count"), "creator_user_id")
    return learning.creator_segments(per_creator, k=4)
