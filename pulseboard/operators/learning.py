"""Learned models: category from title, post score, creator segments.

Training and scoring are distributed Spark jobs (Spark ML tokenising,
hashing, Naive Bayes and k-means; grouped percentiles for the score model);
nothing is pulled to the driver.  Held-out posts are those whose id ends in 0 or 1, a split that
is stable across runs and cluster layouts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.sql import Column, DataFrame, functions as F

from pulseboard.functions.tiers import creator_size
from pulseboard.session import stored


def is_held_out(post_id: str = "post_id") -> Column:
    """Test-set membership: the id's last character is 0 or 1."""
    return F.substring(F.col(post_id), -1, 1).isin("0", "1")


def _level(c) -> Column:
    """A categorical value as a non-empty level name (null and '' get their own levels)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit("(null)")).when(col == "", F.lit("(blank)")).otherwise(col)


def category_from_title(posts: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Train a Naive Bayes text classifier on titles; label the held-out posts.

    ``posts`` holds post_id, title and the clean category.  Titles are
    lower-cased and split on characters that are no letters or digits of any script, so case and padding never
    change a prediction.  Returns (post_id, category, predicted_category).
    """
    data = posts.where(F.col("title").isNotNull() & (F.col("category") != "")) \
        .select("post_id", "title", "category")
    train = data.where(~is_held_out())
    test = data.where(is_held_out())
    labels = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="title", outputCol="words", pattern="[^\\p{L}\\p{N}_]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    model = Pipeline(stages=[labels, tokens, tf, idf, nb]).fit(train)
    names = IndexToString(inputCol="prediction", outputCol="predicted_category",
                          labels=model.stages[0].labels)
    return names.transform(model.transform(test)).select("post_id", "category", "predicted_category")


def post_score_model(totals: DataFrame, users: DataFrame,
                     cells=(("category",), ("category", "creator_size")),
                     prior_posts: float = 20.0) -> DataFrame:
    """Predict a post's total score from its attributes and its author's profile.

    Absolute error is minimised by the conditional median, and post scores
    are heavy-tailed, so the model learns median scores of attribute cells
    on the training posts: all posts, category, and category with the author's
    size tier by followers.  Each level's median is averaged with the level
    above it, which weighs as much as ``prior_posts`` posts, so a cell with few
    posts says little.  Every level is one grouped
    approximate-percentile aggregate, so training is a few distributed passes
    and the learned table has one row per cell.  Returns (post_id,
    post_score, predicted_score) for the held-out posts.
    """
    df = totals.join(users.select("creator_user_id", "followers_count"),
                     totals["user_id"] == users["creator_user_id"], "left").select(
        "post_id", "post_score", _level("category").alias("category"),
        creator_size("followers_count").alias("creator_size"))
    train, test = df.where(~is_held_out()), df.where(is_held_out())
    median = F.percentile_approx("post_score", 0.5, 10_000)
    overall = train.select(median.cast("double")).scalar()
    test = test.withColumn("predicted_score", overall)
    for keys in cells:
        table = train.groupBy(*keys).agg(median.cast("double").alias("_median"), F.count(F.lit(1)).alias("_n"))
        blend = (F.col("_median") * F.col("_n") + F.col("predicted_score") * prior_posts) / (F.col("_n") + prior_posts)
        test = test.join(table, list(keys), "left").withColumn(
            "predicted_score", F.coalesce(blend, "predicted_score")).drop("_median", "_n")
    return test.select("post_id", "post_score", "predicted_score")


def creator_segments(per_creator: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Group creators into ``k`` segments by audience size and engagement with k-means.

    ``per_creator`` holds creator_user_id, username, followers_count, posts and
    total_score.  Features are log-scaled and standardised.  Returns the input
    columns plus ``segment`` (0..k-1).

    Scaling, k-means and the result each read the creators, so these are stored
    once instead of being summed from the reactions anew every time.
    """
    df = stored(per_creator.select(
        "creator_user_id", "username", "followers_count", "posts", "total_score",
        F.log1p(F.greatest(F.coalesce("followers_count", F.lit(0)), F.lit(0))).alias("_f"),
        F.log1p("total_score").alias("_s"), F.log1p("posts").alias("_p")), "creators")
    assembler = VectorAssembler(inputCols=["_f", "_s", "_p"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(df)
    return model.transform(df).select("creator_user_id", "username", "followers_count", "posts",
                                      "total_score", F.col("segment").cast("int"))
