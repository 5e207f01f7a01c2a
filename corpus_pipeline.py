"""Prepare a training corpus: filter, deduplicate, mix and tokenise a table of documents.

Each stage takes (spark, docs, table_folder) and works on all documents that
the stage before it kept.  ``run`` writes every stage's result to the cluster's
checkpoint folder and reads it as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.llm import byte_bpe, mixture, near_duplicates, quality, repeats
from pulseboard.llm.queries import rank_file
from pulseboard.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return quality.classify_quality(docs, labels, F.col("source"), F.col("lang")).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of over 50 words or at least 400 bytes that the corpus repeats out of its texts.

    The bytes count for writing without spaces, where a long passage can be one word.
    """
    cut = repeats.texts_without_repeats(docs, repeats.BYTES, repeats.WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_source_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the corpus's words."""
    return mixture.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text and decode it again; ids and whether they give back the text stand beside the document."""
    tokens = byte_bpe.decode(byte_bpe.encode(docs, rank_file()), rank_file())
    text = F.coalesce("text", F.lit("")).cast("binary")
    return tokens.withColumn("decodes_to_text", F.col("bytes") == text).drop("bytes")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_to_source_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
