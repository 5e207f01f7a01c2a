"""Store token ids in Parquet files from which single documents, or only their metadata, can be read.

A file holds one range of the documents, in order, one list of ids to a row.
Ids are dictionary-encoded, so each takes as many bits as the vocabulary in use
needs; document numbers and counts are stored as differences.  Row groups and
pages are small, and the page index says which documents a page holds: a reader
that filters by document skips the rest, and one that wants no ids reads none.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from pulseboard.llm.known_words import EncodedWords
from pulseboard.llm.textbytes import text_bytes, text_slices

FORMAT = {
    "parquet.block.size": 16 << 20,  # a row group
    "parquet.page.size": 64 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.writer.version": "v2",  # columns without a dictionary are stored as differences
    **{f"parquet.enable.dictionary#{column}": "false" for column in ("doc_id", "shard", "first", "n_tokens")},
    "compression": "zstd",
}
ADDED = "shard int, first long, n_tokens long, ids array<int>"


def _encoded(name: str, end: int, columns: list[str]):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first, shard = EncodedWords(SparkFiles.get(name)), 0, TaskContext.get().partitionId()
        for batch in text_slices(batches):
            ids, bounds = words.encode(*text_bytes(batch.column("text")))
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
            added = (np.full(len(batch), shard, np.int32), first + bounds[:-1], np.diff(bounds))
            first += int(bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *map(pa.array, added), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)],
                [*columns, "shard", "first", "n_tokens", "ids"])
    return encoded


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end: int = 2) -> None:
    """Encode the column text of all documents and write the ids to a new ``folder``, in ascending order of doc_id.

    ``tokenizer_file`` is a byte-level tokenizer of the tokenizers library
    (JSON).  Strings of special tokens are ordinary text; ``end`` follows each
    document's ids.  Null texts count as empty.  Documents without doc_id come
    first; those with equal ones are in a fixed order that depends on their texts.

    All columns but text are kept as metadata; columns named shard, first,
    n_tokens or ids are replaced.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    added = StructType.fromDDL(ADDED)
    docs = docs.drop(*added.names)
    order = F.col("doc_id"), F.xxhash64("text")
    kept = [c for c in docs.columns if c != "text"]
    schema = StructType([*docs.select(kept).schema.fields, *added.fields])
    (docs.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_encoded(os.path.basename(tokenizer_file), end, kept), schema).write.options(**FORMAT).parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: metadata, start (ids of all documents before), n_tokens and ids.

    Filters on doc_id reach the files, and columns that aren't used are not read.
    """
    files = spark.read.parquet(folder)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    kept = [c for c in files.columns if c not in ("shard", "first", "n_tokens", "ids")]
    return files.join(F.broadcast(before), "shard").select(*kept, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit numbers."""
    found = tokens.select("doc_id", "start", "n_tokens", "ids")
    return found.mapInArrow(_checksums, StructType([*found.schema.fields[:-1], *StructType.fromDDL("ids_crc32 long").fields]))
