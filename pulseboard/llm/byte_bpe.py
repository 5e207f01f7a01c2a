"""Byte-level BPE encoding of whole texts, and decoding of the ids.

A long text is cut into chunks.  The text around each cut is pre-tokenised
twice, once from before the cut and once from the cut itself; from the first
boundary that both find, their pre-tokens are the same, so the text is stitched
there and its pieces are encoded one by one.  Memory stays close to a chunk's.
Decoding joins the ids' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructType

#: Splits a text into the pre-tokens that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: A pre-token never goes on after these, wherever its text began: the end of a run of letters or digits.
RUN_END = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)")
_TOKENS = regex.compile(SPLIT)
#: The splitter cannot match longer runs of white space in one piece.
_LONG_SPACE = regex.compile(r"\s{100000,}")


def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its id on every line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _boundaries(text: str, start: int, end: int) -> set[int]:
    return {m.end() for m in _TOKENS.finditer(text, start, end)}


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Cut ``text`` at pre-token boundaries into pieces of about ``chunk`` characters."""
    at = 0
    while len(text) - at > chunk + overlap:
        nominal, reach, cut = at + chunk, overlap, None
        while cut is None:
            end = min(len(text), nominal + reach)
            both = _boundaries(text, max(at, nominal - reach), end) & _boundaries(text, nominal, end)
            cut = min((b for b in both if b < end and RUN_END.match(text, b)), default=None)
            if cut is None and end == len(text):
                cut = end
            reach *= 4
        yield text[at:cut]
        at = cut
    if at < len(text):
        yield text[at:]


def encode_text(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    ids = []
    for piece in pieces(text):
        at = 0
        for run in _LONG_SPACE.finditer(piece):
            # A run's last character belongs to what follows it, if anything does.
            last = run.end() if run.end() == len(piece) else run.end() - 1
            ids.append(encoding.encode_to_numpy(piece[at:run.start()], disallowed_special=()))
            ids.append(np.array(encoding._encode_single_piece(piece[run.start():last]), np.uint32))
            at = last
        ids.append(encoding.encode_to_numpy(piece[at:], disallowed_special=()))
    return np.concatenate(ids) if ids else np.zeros(0, np.uint32)


def _shared_file(df: DataFrame, path: str) -> str:
    """Hand the rank file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def with_column(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructType().add(name, kind)[0]])


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with the column ids (array of int): the tokens of the whole text, null read as empty.

    A column that is already named ids is replaced.
    """
    name = _shared_file(docs, rank_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(SparkFiles.get(name))
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 500):
                ids = [encode_text(t.as_py() or "", encoding) for t in texts.slice(at, 500)]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                column = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 500).columns, column],
                                                 [*batch.schema.names, "ids"])

    rest = docs.drop("ids")
    return rest.mapInArrow(encoded, with_column(rest, "ids", ArrayType(IntegerType())))


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` with the column bytes (binary): what its ids stand for, joined; null ids read as none.

    A column that is already named bytes is replaced.
    """
    name = _shared_file(tokens, rank_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(SparkFiles.get(name))
        for batch in batches:
            found = [encoding.decode_bytes(ids.as_py() or [])
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             [*batch.schema.names, "bytes"])

    rest = tokens.drop("bytes")
    return rest.mapInArrow(decoded, with_column(rest, "bytes", BinaryType()))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text, for comparing corpora: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are over the decimal ids joined by commas and over the decoded bytes.
    """
    both = decode(encode(docs.select("doc_id", "text"), rank_file).drop("text"), rank_file)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
