"""Near-duplicate documents by DartMinHash signatures, banding and exact similarity.

A text is the set of its runs of five words, each weighted by how often it
occurs.  Every unit of weight is a region of its own that throws hashed darts
(a Poisson number per time step) at the signature's coordinates, and each
coordinate keeps its earliest dart, so two texts agree in a coordinate with the
probability of their weighted Jaccard similarity (smaller weights over larger
ones) while the work stays close to one dart per region.  Texts that agree in a
whole band meet in a bucket.

Each is compared exactly with its bucket's leader first, which settles most
buckets.  Where a bucket still holds several classes (an original among copies
that differ more from each other than from it), all of its members of different
classes are compared too, in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pulseboard.session import stored
from pulseboard.llm.textbytes import BASE, mixed, shingle_hashes, text_slices, word_hashes
from pulseboard.operators.graph import component_labels

SHINGLE, BANDS, ROWS = 5, 20, 4
#: Share of elements that throw at most 0, 1, 2, ... darts in one time step.
POISSON = np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])
GROUP = 500
#: Elements of one part of a bucket; a task compares two parts.
PART = 500_000


def text_elements(words: np.ndarray) -> np.ndarray:
    """Hashes of the unit regions of a text's weighted shingles; fewer words than a shingle count as one.

    A shingle weighs as much as it occurs: its n-th occurrence is its n-th region.
    """
    found = np.sort(shingle_hashes(words, min(SHINGLE, len(words)))) if len(words) else words
    first = np.flatnonzero(np.diff(found, prepend=found[:1] + np.uint64(1)))
    repeat = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    return np.sort(mixed(found + repeat.astype(np.uint64) * np.uint64(BASE)))


def dart_signatures(elements: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set of elements."""
    counts = np.array([len(x) for x in elements])
    flat, owner = np.concatenate(elements), np.repeat(np.arange(len(elements)), counts)
    out = np.full(len(elements) * size, np.uint64(2**64 - 1))
    empty, step = np.ones(len(out), bool), 0
    while len(flat):
        thrown = mixed(flat + np.uint64((step * 0xD1342543DE82EF95 + 1) % 2**64))
        n = np.searchsorted(POISSON, (thrown >> np.uint64(11)) * 2.0**-53)
        index = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        darts = mixed(np.repeat(thrown, n) + (index.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
        where = np.repeat(owner, n) * size + (mixed(darts) % np.uint64(size)).astype(np.int64)
        fresh = empty[where]
        np.minimum.at(out, where[fresh], darts[fresh])
        empty[where] = False
        open_rows = empty.reshape(-1, size).any(axis=1)
        going = open_rows[owner]
        flat, owner, step = flat[going], owner[going], step + 1
    return out.reshape(-1, size)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, bounds = word_hashes(batch.column("text"))
        rows = np.flatnonzero(np.diff(bounds))
        for at in range(0, len(rows), 250):
            part = rows[at:at + 250]
            sets = [text_elements(words[bounds[r]:bounds[r + 1]]) for r in part]
            bands = dart_signatures(sets, BANDS * ROWS).reshape(-1, ROWS)
            keys = np.zeros(len(bands), np.uint64)
            for i in range(ROWS):
                keys = mixed(keys * np.uint64(BASE) + bands[:, i])
            whole = np.array([np.bitwise_xor.reduce(mixed(s)) ^ np.uint64(len(s)) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(part)), pa.array(whole.view(np.int64)),
                 pa.array([len(x) for x in sets], pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64)), BANDS)
                 .cast(pa.list_(pa.int64()))], ["doc_id", "content", "size", "bands"])


def _compared(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, leader = None, None
        for batch in text_slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            heads, salts, ids = (batch.column(c).to_pylist() for c in ("leader", "salt", "doc_id"))
            links = []
            for i, key in enumerate(zip(heads, salts)):
                own = text_elements(words[bounds[i]:bounds[i + 1]])
                if key != group:  # the leader's own row comes first
                    group, leader = key, own
                elif ids[i] != key[0]:
                    shared = len(np.intersect1d(leader, own, assume_unique=True))
                    if shared >= threshold * (len(leader) + len(own) - shared) - 1e-9:
                        links.append((key[0], ids[i]))
            yield _link_batch(links)
    return compare


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*links) if links else ([], []))],
                                      ["src", "dst"])


def links_between_classes(ids: list[int], classes: list[int], elements: list[np.ndarray],
                          threshold: float) -> list[tuple[int, int]]:
    """Links that join all classes with a pair of texts of similarity at least ``threshold``."""
    label = np.unique(classes, return_inverse=True)[1]
    if not label.any():
        return []
    sizes = np.array([len(x) for x in elements])
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(np.concatenate(elements), return_inverse=True)
    own, links = np.zeros(len(names), np.int32), []
    for i in np.flatnonzero(label != np.bincount(label).argmax()):  # of each pair, one is outside the largest class
        mine = flat[starts[i]:starts[i] + sizes[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[flat], starts)
        own[mine] = 0
        near = np.flatnonzero((label != label[i]) & (shared >= threshold * (sizes + sizes[i] - shared) - 1e-9))
        for j in near[np.unique(label[near], return_index=True)[1]]:
            links.append((ids[i], ids[j]))
            label[label == label[j]] = label[i]
    return links


def _crossed(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []
        for batch in text_slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            links = []
            for i, (*own, doc, component) in enumerate(zip(*(batch.column(c).to_pylist() for c in (*MEETING, "doc_id", "class")))):
                if own != task:
                    links += links_between_classes(*zip(*rows), threshold) if rows else []
                    task, rows = own, []
                rows.append((doc, component, text_elements(words[bounds[i]:bounds[i + 1]])))
            yield _link_batch(links)
        yield _link_batch(links_between_classes(*zip(*rows), threshold) if rows else [])
    return compare


MEETING = ["band", "key", "low", "high"]


def _links_in_mixed_buckets(texts: DataFrame, buckets: DataFrame, leaders: DataFrame, labels: DataFrame,
                            threshold: float) -> DataFrame:
    """Links between texts that share a bucket but, so far, no class.

    Members of the leader's class meet only the others, so a large class with
    few strangers in its bucket costs no more than its size.
    """
    own = F.coalesce("component", "leader").alias("own")
    crowded = leaders.where("n > 2").join(labels, F.col("leader") == F.col("node"), "left").select("band", "key", own)
    members = stored(buckets.join(crowded, ["band", "key"]).join(labels, F.col("doc_id") == F.col("node"), "left")
                     .select("band", "key", "doc_id", "size", F.coalesce("component", "doc_id").alias("class"), "own"),
                     "bucket-members")
    main = F.col("class") == F.col("own")
    sizes = members.groupBy("band", "key").agg(F.sum(F.when(main, F.col("size"))).alias("main"),
                                               F.sum(F.when(~main, F.col("size"))).alias("rest")).where("rest > 0")
    parts = stored(sizes.select("band", "key", F.when(F.col("main") + F.col("rest") <= PART, 0)
                                .otherwise(F.ceil(F.col("main") / PART)).cast("int").alias("first"),
                                F.ceil(F.col("rest") / PART).cast("int").alias("more")), "mixed-buckets")
    apart = main & (F.col("first") > 0)
    place = F.xxhash64("doc_id")
    part = F.when(apart, F.pmod(place, F.greatest("first", F.lit(1)))).otherwise(F.col("first") + F.pmod(place, "more"))
    other = F.sequence(F.when(apart, F.col("first")).otherwise(0), F.col("first") + F.col("more") - 1)
    meetings = (members.join(parts, ["band", "key"]).withColumn("part", part.cast("int")).withColumn("other", F.explode(other))
                .select("doc_id", "class", "band", "key", F.least("part", "other").alias("low"),
                        F.greatest("part", "other").alias("high")))
    return (texts.join(meetings, "doc_id").repartition(*MEETING).sortWithinPartitions(*MEETING)
            .select(*MEETING, "doc_id", "class", "text").mapInArrow(_crossed(threshold), "src long, dst long"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate class of every document.

    Takes doc_id and text, and ignores further columns.  Returns doc_id,
    class_id (the smallest doc_id reachable over links of weighted similarity at
    least ``threshold``) and kept (true for that document).  Texts without words
    (null, empty) are each alone in their class.  Rows that repeat a doc_id
    with different texts join their classes.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.lower("text").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, content long, size long, bands array<long>"),
                    "signatures")
    # Equal sets of elements are settled here; one document of each goes on.
    copies = stored(signed.groupBy("content").agg(F.min(F.struct("doc_id", "size", "bands")).alias("one"))
                    .select("content", "one.*"), "distinct-texts")
    buckets = copies.select("doc_id", "size", F.posexplode("bands").alias("band", "key"))
    # Each bucket's leader is its smallest member in an order of the band's own.
    place = F.struct(F.xxhash64("band", "doc_id").alias("at"), F.col("doc_id").alias("leader"))
    leaders = stored(buckets.groupBy("band", "key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("band", "key", "first.leader", "n"), "leaders")
    pairs = stored(buckets.join(leaders, ["band", "key"]).where("doc_id != leader")
                   .select("doc_id", "leader").distinct(), "candidates")
    # A leader with many candidates meets them in several groups of bounded size.
    groups = stored(pairs.groupBy("leader").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("groups")),
                    "leader-groups")
    members = pairs.join(groups, "leader").select(
        "doc_id", "leader", F.pmod(F.xxhash64("doc_id"), F.col("groups")).cast("int").alias("salt"))
    heads = groups.select(F.col("leader").alias("doc_id"), "leader",
                          F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("salt"))
    links = (texts.join(members.union(heads), "doc_id")
             .repartition("leader", "salt")
             .sortWithinPartitions("leader", "salt", F.col("doc_id") != F.col("leader"))
             .select("leader", "salt", "doc_id", "text")
             .mapInArrow(_compared(threshold), "src long, dst long"))
    same = signed.join(copies.select("content", F.col("doc_id").alias("one")), "content") \
        .where("doc_id != one").select(F.col("one").alias("src"), F.col("doc_id").alias("dst"))
    labels = component_labels(links)
    crossed = _links_in_mixed_buckets(texts, buckets, leaders, labels, threshold)
    labels = component_labels(crossed.union(same).union(labels))
    return (docs.select("doc_id").distinct().join(labels, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class; rows without doc_id stay."""
    gone = near_duplicate_classes(docs, threshold).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
