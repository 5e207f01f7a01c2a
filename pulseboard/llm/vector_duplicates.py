"""Near-duplicate vectors of equal label, by p-stable hashing and exact cosines.

Unit vectors are projected on random Gaussian directions; the quantised
projections of several directions make a bucket, and several such tables make
sure that close vectors meet somewhere.  Vectors of one bucket are compared
exactly, and a pair is counted in the first table where it meets.  Equal vectors
are compared once, and a bucket larger than ``PART`` is compared part by part in
tasks of its own, so no task holds more than two parts.

A pair with cosine 0.98 misses all tables with a probability of about one in a
million; closer pairs, less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pulseboard.session import stored
from pulseboard.llm.textbytes import BASE, mixed
from pulseboard.llm.vector_search import usable
from pulseboard.operators.graph import component_labels

TABLES, DIRECTIONS, WIDTH = 45, 16, 2.0
PART = 1500


def bucket_keys(units: np.ndarray, seed: int = 0) -> np.ndarray:
    """The bucket of every unit vector in each table."""
    random = np.random.default_rng([seed, units.shape[1]])
    directions = random.standard_normal((units.shape[1], TABLES * DIRECTIONS))
    cells = np.floor((units @ directions + random.uniform(0, WIDTH, TABLES * DIRECTIONS)) / WIDTH).astype(np.int64)
    cells = cells.view(np.uint64).reshape(len(units), TABLES, DIRECTIONS)
    keys = np.zeros((len(units), TABLES), np.uint64)
    for i in range(DIRECTIONS):
        keys = mixed(keys * np.uint64(BASE) + cells[:, :, i])
    return keys.view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = pa.array(np.flatnonzero(lengths == length))
            units = vectors.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            units = units / np.abs(units).max(axis=1, keepdims=True)
            units /= np.sqrt((units * units).sum(axis=1, keepdims=True))
            keys = bucket_keys(units)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(rows), batch.column("family").take(rows),
                 batch.column("copies").take(rows), pa.array([x.tobytes() for x in units], pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), TABLES).cast(pa.list_(pa.int64()))],
                ["vec_id", "family", "copies", "unit", "keys"])


def bucket_links(ids, copies, units, keys, table: int, first: np.ndarray, second: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows ``first`` and ``second`` of a bucket.

    Returns, for each row, the copies it newly links to, and the smallest id
    that its links reach within the bucket.
    """
    near = np.zeros((len(ids), len(ids)), bool)
    near[np.ix_(first, second)] = units[first] @ units[second].T >= threshold
    near |= near.T
    np.fill_diagonal(near, False)
    reach, last = ids.copy(), None
    while last is None or (reach != last).any():
        last = reach
        reach = np.minimum(reach, np.where(near, reach, np.iinfo(np.int64).max).min(axis=1))
    for earlier in range(table if near.any() else 0):
        near &= keys[:, earlier, None] != keys[None, :, earlier]
    return near @ copies, reach


def _compared(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bucket(rows: list[dict]) -> list[tuple[int, int, int]]:
            if len(rows) < 2:
                return []
            ids, copies = (np.array([r[c] for r in rows], np.int64) for c in ("vec_id", "copies"))
            units = np.array([np.frombuffer(r["unit"]) for r in rows])
            part = np.array([r["part"] for r in rows])
            first, second = np.flatnonzero(part == rows[0]["low"]), np.flatnonzero(part == rows[0]["high"])
            n, reach = bucket_links(ids, copies, units, np.array([r["keys"] for r in rows]), rows[0]["table"],
                                    first, second, threshold)
            return [(int(i), int(x), int(r)) for i, x, r in zip(ids, n, reach) if x or r != i]

        key, rows = None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                own = (row["table"], row["key"], row["family"], row["low"], row["high"])
                if own != key:
                    out += bucket(rows)
                    key, rows = own, []
                rows.append(row)
            yield _links(out)
        yield _links(bucket(rows))
    return compare


def _links(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([],) * 3
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["vec_id", "links", "reach"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id and kept.

    Takes vec_id, embedding and label, and ignores further columns.  Two
    vectors link if their labels are equal and not null and their cosine is at
    least ``threshold``.  n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable by links, and kept tells
    whether that is the vector itself.  Vectors that are null, empty or zero,
    hold null or non-finite components, or differ in length link with nothing.
    """
    double = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    fit = usable("embedding") & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    # Two 64-bit hashes stand for a vector and its label.
    rows = stored(vectors.where(fit).select("vec_id", F.struct("label", F.size("embedding")).alias("family"),
                                            double.alias("vector"))
                  .withColumn("family", F.xxhash64("family"))
                  .withColumn("same", F.struct(F.xxhash64("family", "vector"), F.xxhash64("vector", "family"))),
                  "usable-vectors")
    distinct = rows.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    hashed = stored(rows.drop("same").join(distinct, "vec_id")
                    .select("vec_id", "family", "copies", "vector")
                    .mapInArrow(_hashed, "vec_id long, family long, copies long, unit binary, keys array<long>"),
                    "hashed-vectors")
    entries = hashed.select("vec_id", "family", F.posexplode("keys").alias("table", "key"))
    buckets = stored(entries.groupBy("family", "table", "key").agg(F.count("*").alias("n")).where("n > 1")
                     .select("family", "table", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "buckets")
    members = entries.join(buckets, ["family", "table", "key"]) \
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "vec_id", "table", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    task = ["table", "key", "family", "low", "high"]
    links = stored(members.join(hashed, "vec_id").repartition(*task).sortWithinPartitions(*task)
                   .select(*task, "part", "vec_id", "copies", "unit", "keys")
                   .mapInArrow(_compared(threshold), "vec_id long, links long, reach long"), "vector-links")
    labels = component_labels(links.select(F.col("vec_id").alias("src"), F.col("reach").alias("dst")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (distinct.join(counts, "vec_id", "left").join(labels, F.col("vec_id") == F.col("node"), "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (vectors.select("vec_id").join(rows.select("vec_id", "same").join(stored(found, "linked-vectors"), "same"),
                                          "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
