"""Align the tokens of two tokenizers over the same texts and say how usual each link is in the whole corpus.

Two tokens are linked where they share a byte.  Between two neighbouring token
ends there is exactly one link, so a text has as many links as it has different
token ends.

Each link's count in the corpus needs more pairs than fit in memory.  Tasks
therefore spill: they sort the (pair, document) records of a block of texts,
cut them by the last digits of the second token's id (radix partitions) and
compress each part into a run.  The runs of a partition are merged with a heap
that always takes the smallest second token next.  All of its pairs then pass
together, which gives their counts and the highest one.  A merge reads at most
about ``FAN`` runs; more are merged in several rounds.  At last the merged counts
pass over the runs again, and each record adds its link's count to its document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from pulseboard.llm.known_words import LETTER_BYTES, Lists, WordNumbers, encode_words, span_hashes, tokenizer, word_starts, words_at
from pulseboard.llm.textbytes import text_bytes, text_slices
from pulseboard.session import stored

#: Radix partitions, links in one block of texts, and runs that one merge reads.
PARTS, BLOCK_LINKS, FAN = 16, 1_000_000, 64
#: Bits of a pair's first token and of a document's place in its block.
TOKEN_BITS, PLACE_BITS = 20, 20


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpacked(data: bytes, *columns: tuple[type, int]) -> list[np.ndarray]:
    data, at, found = zstandard.decompress(data), 0, []
    for kind, size in columns:
        found.append(np.frombuffer(data, kind, size, at))
        at += found[-1].nbytes
    return found


class Vocabulary:
    """The bytes of every token of both tokenizers, and their encoders."""

    def __init__(self, first_file: str, second_file: str):
        self.first, self.second = tokenizer(first_file), SentencePieceProcessor(model_file=second_file)
        self.first_bytes = [bytes(LETTER_BYTES.get(c, 0) for c in self.first.id_to_token(i) or "")
                            for i in range(self.first.get_vocab_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in ((i, self.second.id_to_piece(i)) for i in range(self.second.vocab_size()))]


@lru_cache(maxsize=1)
def _vocabulary(first_file: str, second_file: str) -> Vocabulary:
    return Vocabulary(first_file, second_file)


class AlignedWords:
    """What each distinct word adds to a document: its tokens, links and groups.

    Words begin at spaces behind other characters.  Both tokenizers have a token end there.
    """

    MOST = 2_000_000

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.numbers, self.links, self.groups = WordNumbers(), Lists(np.int64), []
        #: Tokens of both kinds, groups, and whether the tokens' bytes are the word's.
        self.counts = np.zeros((0, 4), np.int64)

    def add(self, words: list[str]) -> None:
        v, texts = self.vocabulary, [w.encode() for w in words]
        a, a_sizes = encode_words(v.first, words)
        # The tokenizer puts the space back, except before nothing: a space that ends a text.
        pieces = [p or [v.second.piece_to_id("▁")] for p in v.second.encode([w[1:] for w in words], num_threads=1)]
        b, b_sizes = np.array([i for p in pieces for i in p], np.int64), np.array([len(p) for p in pieces], np.int64)
        a_texts, b_texts = [v.first_bytes[i] for i in a.tolist()], [v.second_bytes[i] for i in b.tolist()]
        good = np.ones(len(words), bool)
        for found, sizes in ((a_texts, a_sizes), (b_texts, b_sizes)):
            if b"".join(found) != b"".join(texts):
                ends = np.cumsum(sizes).tolist()
                good &= [b"".join(found[e - n:e]) == t for e, n, t in zip(ends, sizes.tolist(), texts)]
        if not good.all():
            a_good, b_good = np.repeat(good, a_sizes), np.repeat(good, b_sizes)
            a, b = a[a_good], b[b_good]
            a_texts, b_texts = ([t for t, g in zip(ts, gs) if g] for ts, gs in ((a_texts, a_good), (b_texts, b_good)))
            a_sizes, b_sizes = a_sizes * good, b_sizes * good
        a_ends, b_ends = (np.cumsum([len(t) for t in found], dtype=np.int64) for found in (a_texts, b_texts))
        word_ends = np.cumsum([len(t) * g for t, g in zip(texts, good.tolist())], dtype=np.int64)
        ends, both = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        links = b[np.searchsorted(b_ends, ends)] << TOKEN_BITS | a[np.searchsorted(a_ends, ends)]
        self.links.add(links, np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0))
        groups = np.searchsorted(both, word_ends, "right")
        names = [_grouped(ids.tolist(), np.searchsorted(ends, both, "right").tolist()) for ids, ends in ((a, a_ends), (b, b_ends))]
        pairs, at = [f"{x}|{y}" for x, y in zip(*names)], 0
        for end in groups.tolist():
            self.groups.append(";".join(pairs[at:end]))
            at = end
        self.counts = np.concatenate((self.counts, np.column_stack((a_sizes, b_sizes, np.diff(groups, prepend=0), good))))

    def align(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """For texts that begin with a space: numbers of tokens, groups and links of each, all links, their texts, and groups."""
        if len(self.links.flat) > self.MOST:
            self.forget()
        starts = word_starts(data, offsets, spaces_only=True)
        which, new = self.numbers.of(span_hashes(data, starts))
        self.add(words_at(data, starts, new))
        bounds = np.searchsorted(starts, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        good = np.ones(len(offsets) - 1, bool)
        good[row[self.counts[which, 3] == 0]] = False
        which, row = which[good[row]], row[good[row]]
        totals = np.zeros((len(good), 4), np.int64)
        np.add.at(totals, row, np.column_stack((self.counts[which, :3], self.links.sizes[which])))
        bounds, words = np.searchsorted(row, np.arange(len(good) + 1)), which.tolist()
        groups = [";".join([self.groups[w] for w in words[a:b]]) for a, b in zip(bounds, bounds[1:])]
        return totals, self.links.joined(which), np.repeat(row, self.links.sizes[which]), groups


def _grouped(ids: list[int], ends: list[int]) -> list[str]:
    at, found = 0, []
    for end in ends:
        found.append(str(ids[at]) if end == at + 1 else ",".join(map(str, ids[at:end])))
        at = end
    return found


DOCUMENT = "block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "part int, n_pairs int, n_records int, pairs binary, records binary"


def _runs(block: int, links: list[np.ndarray], places: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sort a block's records by pair and document, and compress those of each radix partition."""
    links, places = np.concatenate(links), np.concatenate(places)
    second = links >> TOKEN_BITS
    # The last digit of the second token's id leads, so that each partition is one stretch.
    links = (((second % PARTS) << TOKEN_BITS | second // PARTS) << TOKEN_BITS) | links & (1 << TOKEN_BITS) - 1
    order = np.lexsort((places, links))
    links, places = links[order], places[order]
    first = np.flatnonzero((np.diff(links, prepend=-1) != 0) | (np.diff(places, prepend=-1) != 0))
    times = np.diff(first, append=len(links))
    links, places, rows = links[first], places[first], []
    bounds = np.searchsorted(links >> 2 * TOKEN_BITS, np.arange(PARTS + 1))
    for part, (at, end) in enumerate(zip(bounds, bounds[1:])):
        if end > at:
            pair = np.flatnonzero(np.diff(links[at:end], prepend=-1))
            keys = links[at:end][pair] & (1 << 2 * TOKEN_BITS) - 1
            rows.append({"block": block, "part": part, "n_pairs": len(pair), "n_records": int(end - at),
                         "pairs": _packed(keys, np.add.reduceat(times[at:end], pair)),
                         "records": _packed(np.diff(pair, append=end - at).astype(np.int32), places[at:end].astype(np.int32),
                                            times[at:end].astype(np.int32))})
    yield pa.RecordBatch.from_pylist(rows, schema)


def _aligned(first_file: str, second_file: str, schema: pa.Schema):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = AlignedWords(_vocabulary(SparkFiles.get(first_file), SparkFiles.get(second_file)))
        block, done, links, places, size = TaskContext.get().partitionId() << 32, 0, [], [], 0
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            full = np.diff(offsets) > 0
            data, offsets = np.insert(data, offsets[:-1][full], 32), offsets + np.concatenate(([0], np.cumsum(full)))
            totals, found, rows, groups = words.align(data, offsets)
            n = len(batch)
            columns = {"doc_id": batch.column("doc_id"), "block": pa.array(np.full(n, block)),
                       "place": pa.array(np.arange(done, done + n, dtype=np.int32)),
                       **{c: pa.array(totals[:, i]) for i, c in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                       "groups_sha256": pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups])}
            yield pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)
            links.append(found)
            places.append(rows + done)
            done, size = done + n, size + len(found)
            if size > BLOCK_LINKS or done > (1 << PLACE_BITS) - 100_000:
                yield from _runs(block, links, places, schema)
                block, done, links, places, size = block + 1, 0, [], [], 0
        if size:
            yield from _runs(block, links, places, schema)
    return aligned


COUNTS = "part int, run long, n_pairs int, pairs binary, highest binary"


def merged_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of (pairs, counts): all pairs, their counts, and whether a count is its second token's highest."""
    bounds, waiting = [], []
    for i, (pairs, _) in enumerate(runs):
        tokens, first = np.unique(pairs >> TOKEN_BITS, return_index=True)
        bounds.append((tokens.tolist(), [*first.tolist(), len(pairs)]))
        waiting.append((bounds[i][0][0], i, 0))
    heapify(waiting)
    found = []
    while waiting:
        token, pairs, counts = waiting[0][0], [], []
        while waiting and waiting[0][0] == token:
            _, i, at = heappop(waiting)
            tokens, first = bounds[i]
            pairs.append(runs[i][0][first[at]:first[at + 1]])
            counts.append(runs[i][1][first[at]:first[at + 1]])
            if at + 1 < len(tokens):
                heappush(waiting, (tokens[at + 1], i, at + 1))
        pairs, counts = (pairs[0], counts[0]) if len(pairs) == 1 else _summed(np.concatenate(pairs), np.concatenate(counts))
        found.append((pairs, counts, counts == counts.max()))
    return tuple(map(np.concatenate, zip(*found)))


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(key: tuple[int, int], runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pairs, counts, highest = merged_runs(runs)
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]], pa.int32()), pa.array([key[1]]), pa.array([len(pairs)], pa.int32()),
             pa.array([_packed(pairs, counts)]), pa.array([_packed(highest)])], ["part", "run", "n_pairs", "pairs", "highest"])

    key, runs = None, []
    for batch in batches:
        for part, run, n, pairs in zip(*(batch.column(c).to_pylist() for c in ("part", "run", "n_pairs", "pairs"))):
            if runs and key != (part, run):
                yield merged(key, runs)
                runs = []
            key = part, run
            runs.append(tuple(_unpacked(pairs, (np.int64, n), (np.int64, n))))
    if runs:
        yield merged(key, runs)


def _pair_counts(runs: DataFrame, blocks: int) -> DataFrame:
    """The corpus-wide counts of all pairs, one run for each radix partition."""
    counts = runs.select("part", F.col("block").alias("run"), "n_pairs", "pairs")
    while True:
        blocks = max(1, -(-blocks // FAN))
        counts = stored(counts.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(blocks))).repartition("part", "run")
                        .sortWithinPartitions("part", "run").mapInArrow(_merged, COUNTS), "pair-counts")
        if blocks == 1:
            return counts


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass a partition's counts, which come first, over its runs; returns what they add to each document."""
    pairs = counts = highest = None
    for batch in batches:
        for row in batch.to_pylist():
            n = row["n_pairs"]
            if row["highest"] is not None:
                pairs, counts = _unpacked(row["pairs"], (np.int64, n), (np.int64, n))
                highest = _unpacked(row["highest"], (np.bool_, n))[0]
                continue
            own = np.searchsorted(pairs, _unpacked(row["pairs"], (np.int64, n), (np.int64, n))[0])
            sizes, places, times = _unpacked(row["records"], (np.int32, n), *[(np.int32, row["n_records"])] * 2)
            own, times = np.repeat(own, sizes), times.astype(np.int64)
            sums = np.zeros((2, int(places.max()) + 1), np.int64)
            np.add.at(sums[0], places, times * highest[own])
            np.add.at(sums[1], places, times * counts[own])
            some = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), row["block"])), pa.array(some.astype(np.int32)), pa.array(sums[0][some]), pa.array(sums[1][some])],
                ["block", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Link the tokens of two tokenizers in every text, and count each link's pair of ids in the whole corpus.

    ``first_file`` is a byte-level tokenizer (JSON of the tokenizers library)
    and encodes a space and the text.  ``second_file`` is a sentencepiece model
    that puts such a space before a text itself and has no piece with a space
    behind another character.  Strings of special tokens are ordinary text.
    Tokens are linked if they share a byte; texts are cut into groups where
    tokens of both end together.

    Returns a row for each of ``docs``: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose pair is the most frequent one of its second
    token, ties included), count_sum (over all links, how often their pair is
    linked in the corpus) and groups_sha256 (of the groups as
    ``a1,a2|b1;a3|b2,b3``).  A text that is null or empty, or that one of the
    tokenizers changes, has no tokens: zeros and an empty digest.  Rows that
    share a doc_id count as different documents; further columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    for path in (first_file, second_file):
        context.addFile(path)
    docs = docs.select("doc_id", "text")
    kept, rest = StructField("doc_id", docs.schema["doc_id"].dataType), StructType.fromDDL(f"{DOCUMENT}, {RUN}")
    schema = StructType([kept, *rest.fields])
    names = map(os.path.basename, (first_file, second_file))
    found = stored(docs.mapInArrow(_aligned(*names, to_arrow_schema(schema)), schema), "alignments")
    runs = found.where("part IS NOT NULL").select("block", *StructType.fromDDL(RUN).names)
    blocks = runs.select("block").distinct().count()
    counts = _pair_counts(runs, blocks)
    # Counts go along with every ``FAN`` blocks, so that a partition's runs can be spread over many tasks.
    shares = blocks // FAN + 1
    both = runs.withColumns({"highest": F.lit(None).cast("binary"), "share": F.pmod(F.xxhash64("block"), F.lit(shares))}).unionByName(
        counts.drop("run").withColumn("share", F.explode(F.expr(f"sequence(0L, {shares - 1}L)"))), allowMissingColumns=True)
    sums = (both.repartition("part", "share").sortWithinPartitions("part", "share", F.col("highest").isNull())
            .mapInArrow(_contributions, "block long, place int, n_best long, count_sum long")
            .groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return found.where("part IS NULL").join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
