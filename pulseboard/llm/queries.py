"""The operators applied to a folder of tables: each takes (spark, table_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.llm import (alignment, byte_bpe, html_text, lm_scoring, mixture, near_duplicates, quality, repeats, token_files,
                            vector_duplicates, vector_search, warc)
from pulseboard.session import delete_at_end, work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    """The multilingual rank file."""
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def document_backoff_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each document fits a word-pair model of the whole corpus."""
    return lm_scoring.backoff_scores(_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and the one to keep."""
    return near_duplicates.near_duplicate_classes(_table(spark, base_dir, "documents"))


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return byte_bpe.token_digests(_table(spark, base_dir, "documents"), rank_file())


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in the corpus, with a checksum, as read from token files."""
    folder = work_dir(spark, "token-files")
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    delete_at_end(spark, folder)
    return token_files.token_checksums(token_files.read_token_files(spark, folder))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are."""
    return alignment.align_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    return mixture.mix_sources(_table(spark, base_dir, "documents"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(_table(spark, base_dir, "pages"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record after a round trip through WARC archives."""
    return warc.archive_round_trip(_table(spark, base_dir, "pages"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_inner_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate links and component of every vector."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the long passages that the corpus repeats, as a digest."""
    cut = repeats.remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "repeated_words")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are good enough to train on; sources are the hosts, their languages the sections."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.classify_quality(docs, _table(spark, base_dir, "labels"), F.col("source"), F.col("lang"))
    return judged.select("doc_id", "source", "lang", "text_quality", "quality", "kept")
