"""Stupid-backoff language-model scores of documents from the corpus's own word pairs.

A word after another scores ``count(pair) / count(first word)`` when the pair
occurs at least ``min_count`` times in the corpus, else ``backoff * count(word)
/ total``; a text's first word scores ``count(word) / total``.  Every word and
every pair counts under its own hash, however rare it is.

Texts are stored in slices of about 2 MB, as numbers into the list of the
slice's words.  Each slice sends its distinct words and pairs with their counts
to tables partitioned by hash.  These add up the counts and send every slice
its words' and pairs' totals back, so a very frequent word or pair costs one
entry for each slice, and no table has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pulseboard.session import stored
from pulseboard.llm.textbytes import shingle_hashes, text_slices, word_hashes

LEAST_SHARDS, WORDS_PER_SHARD = 64, 2_000_000
SLICES = "slice long, n long, docs array<long>, sizes array<long>, words binary, ids binary"


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: the first bytes of all, then the second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8) + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8])
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def packed_hashes(ordered: np.ndarray) -> bytes:
    """Hashes in rising order; their differences are shorter."""
    return packed(np.diff(ordered, prepend=np.uint64(0)))


def unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for i, batch in enumerate(text_slices(batches)):
        hashes, bounds = word_hashes(batch.column("text"))
        sizes = np.diff(bounds)
        if len(hashes):
            words, ids = np.unique(hashes, return_inverse=True)
            docs = batch.column("doc_id").filter(pa.array(sizes > 0)).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + i]), pa.array([len(ids)]), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([sizes[sizes > 0]], pa.list_(pa.int64())), pa.array([packed_hashes(words)]),
                 pa.array([packed(ids)])],
                [x.split()[0] for x in SLICES.split(", ")])


def _read(row: dict) -> tuple[np.ndarray, ...]:
    """A slice's words, where its texts start, which words follow another, and the hashes of these pairs."""
    words, sizes = unpacked_hashes(row["words"])[unpacked(row["ids"])], np.array(row["sizes"])
    starts = np.cumsum(sizes) - sizes
    follows = np.ones(len(words), bool)
    follows[starts] = False
    return words, starts, follows, shingle_hashes(words, 2)[follows[1:]]


def _requests(shards: int):
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, _, _, pairs = _read(row)
                keys, n = np.unique(np.concatenate((words, pairs)), return_counts=True)
                cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), row["slice"])),
                     pa.array([packed_hashes(keys[cuts[s]:cuts[s + 1]]) for s in used]),
                     pa.array([packed(n[cuts[s]:cuts[s + 1]]) for s in used])], ["shard", "slice", "keys", "counts"])
    return requests


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def answers(shard: int, rows: list[tuple]) -> pa.RecordBatch:
        slices, keys, counts = zip(*rows)
        keys = [unpacked_hashes(x) for x in keys]
        at = np.unique(np.concatenate(keys), return_inverse=True)[1]
        totals = np.bincount(at, np.concatenate([unpacked(x) for x in counts])).astype(np.int64)[at]
        return pa.RecordBatch.from_arrays(
            [pa.array(slices), pa.array([shard] * len(slices), pa.int32()),
             pa.array([packed(x) for x in np.split(totals, np.cumsum([len(x) for x in keys])[:-1])])], ["slice", "shard", "totals"])

    shard, rows = None, []
    for batch in batches:
        for s, *row in zip(*(batch.column(c).to_pylist() for c in ("shard", "slice", "keys", "counts"))):
            if rows and s != shard:
                yield answers(shard, rows)
                rows = []
            shard = s
            rows.append(row)
    if rows:
        yield answers(shard, rows)


def _scores(total: int, backoff: float, min_count: int):
    def scored(row: dict, totals: list[bytes]) -> pa.RecordBatch:
        words, starts, follows, pairs = _read(row)
        keys, totals = np.unique(np.concatenate((words, pairs))), np.concatenate([unpacked(x) for x in totals])
        one, two = (totals[np.searchsorted(keys, x)] for x in (words, pairs))
        value = np.log(one) - log(total)
        value[follows] = np.where(two >= min_count, np.log(two) - np.log(one[:-1][follows[1:]]),
                                  log(backoff) + value[follows])
        return pa.RecordBatch.from_arrays(
            [pa.array(row["docs"], pa.int64()), pa.array(np.add.reduceat(value, starts)), pa.array(row["sizes"], pa.int64())],
            ["doc_id", "log_score", "words"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, totals = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] >= 0:
                    totals.append(row["totals"])
                    continue
                if texts:
                    yield scored(texts, totals)
                texts, totals = row, []
        if texts:
            yield scored(texts, totals)
    return score


def backoff_scores(docs: DataFrame, backoff: float = 0.4, min_count: int = 2) -> DataFrame:
    """The log score of every text under the word-pair model of all ``docs``.

    Takes doc_id and text, and ignores further columns.  Returns doc_id,
    words, log_score (sum of natural logs) and mean_log_score.  Words are runs
    without ASCII white space, in lower case.  A text without words (null,
    empty) has 0 words, log_score 0 and no mean.  Rows that repeat a doc_id
    are scored as one text of all their words.
    """
    slices = stored(docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(_slices, SLICES), "word-slices")
    total = slices.agg(F.sum("n")).first()[0] or 0
    shards = max(LEAST_SHARDS, ceil(total / WORDS_PER_SHARD))
    totals = (slices.mapInArrow(_requests(shards), "shard int, slice long, keys binary, counts binary")
              .repartition("shard").sortWithinPartitions("shard")
              .mapInArrow(_totals, "slice long, shard int, totals binary"))
    # Each slice comes before its totals, and these in the order of their hashes.
    scored = (slices.withColumn("shard", F.lit(-1)).unionByName(totals, allowMissingColumns=True)
              .repartition("slice").sortWithinPartitions("slice", "shard")
              .mapInArrow(_scores(max(1, total), backoff, min_count), "doc_id long, log_score double, words long")
              .where("doc_id IS NOT NULL"))
    blank = docs.select("doc_id", F.lit(0.0).alias("log_score"), F.lit(0).cast("long").alias("words"))
    return (scored.union(blank).groupBy("doc_id")
            .agg(F.sum("words").alias("words"), F.sum("log_score").alias("log_score"))
            .withColumn("mean_log_score", F.try_divide("log_score", "words")))
