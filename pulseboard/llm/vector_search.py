"""Exact search for the vectors with the highest integer inner products.

Vectors lie in blocks of neighbouring ids, each with the highest and lowest
value of every component.  Summed over a query's components these bound what
any vector of the block can score.  A query visits blocks in the order of their
bounds and stops where a bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pulseboard.session import stored

BLOCK, GROUP, QUERIES = 256, 8192, 1024


def usable(vector: str) -> Column:
    """Not null or empty, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _packed(size: int):
    """Groups of up to ``size`` vectors, each a row with its ids and its matrix; short vectors end in zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            matrix = np.zeros((len(ids), int(lengths.max(initial=1))), np.int64)
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = \
                batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            cuts = range(0, len(ids), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i:i + size].tobytes() for i in cuts], pa.binary()) for x in (ids, matrix)],
                ["ids", "vectors"])
    return pack


def top_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (row of query, id, score) of each query among ``vectors``; equal scores: smaller ids."""
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype))
    for turn in range(len(starts)):
        block = order[:, turn]
        going = np.flatnonzero(bounds[np.arange(len(queries)), block] >= kth)
        if not len(going):
            break  # later bounds are lower still
        found = [best]
        for b in np.unique(block[going]):
            mine = going[block[going] == b]
            part = slice(starts[b], starts[b] + BLOCK)
            scores = queries[mine] @ vectors[part].T
            row, column = np.nonzero((scores >= kth[mine, None]) & (ids[part] != query_ids[mine, None]))
            found.append((mine[row], ids[part][column], scores[row, column]))
        row, vec, score = (np.concatenate(x) for x in zip(*found))
        sort = np.lexsort((vec, -score, row))
        row, vec, score = row[sort], vec[sort], score[sort]
        first = np.searchsorted(row, np.arange(len(queries)))
        top = np.arange(len(row)) - first[row] < k
        last = np.arange(len(row)) - first[row] == k - 1
        kth[row[last]] = score[last]
        best = (row[top], vec[top], score[top])
    return best


def _searched(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                query_ids, queries, ids, vectors = (np.frombuffer(c[r].as_py(), np.int64) for c in batch.columns)
                queries, vectors = queries.reshape(len(query_ids), -1), vectors.reshape(len(ids), -1)
                width = min(queries.shape[1], vectors.shape[1])  # beyond it, one side has only zeros
                queries, vectors = queries[:, :width], vectors[:, :width]
                largest = width * int(abs(queries).max()) * int(abs(vectors).max())
                # The narrowest type in which every sum is exact.
                kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
                row, vec, score = top_in_blocks(query_ids, queries.astype(kind), ids, vectors.astype(kind), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(vec),
                                                  pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])
    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best other vectors of every query row: query_id, rank (from 1), vec_id and score.

    Takes vec_id and embedding, and ignores further columns.  A component x
    counts as ``floor(scale * x)``; the score is the inner product.  Equal
    scores rank by smaller vec_id.  Vectors that are null, empty or hold null
    or non-finite components take no part; components that a shorter vector
    lacks count as 0.  A query with fewer than k other vectors gets them all.
    Rows that repeat a vec_id are candidates one by one, never for a query of
    their own id; queries that share an id get the k best results of all of them.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
                  .select("vec_id", whole.alias("vector"), is_query.alias("is_query")), "whole-vectors")
    packed = "ids binary, vectors binary"
    groups = stored(rows.select("vec_id", "vector").repartitionByRange("vec_id").sortWithinPartitions("vec_id")
                    .mapInArrow(_packed(GROUP), packed), "vector-groups")
    queries = stored(rows.where("is_query").select("vec_id", "vector").mapInArrow(_packed(QUERIES), packed),
                     "query-groups")
    # Every group of queries meets every group of vectors; both hold thousands of rows packed in one.
    found = (queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).crossJoin(groups)
             .mapInArrow(_searched(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
