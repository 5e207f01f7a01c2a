"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

All prefixes of the vocabulary form a trie, all suffixes another one, and the
nodes of both are numbered.  A word without its letter at place i is then a pair
of integers: the node of what stands before i and the node of what stands behind
it.  Words with the same pair differ by that one letter; a word that is split,
not shortened, into the same pair is the shorter neighbour.  Every pair of
neighbours meets at exactly one place, so counts need no distinct.

The words of one integer pair differ in a single letter, so no pair holds more
words than the alphabet has letters, however large the vocabulary is.

To number the nodes, each task walks a range of the sorted words and keeps only
the path to the last one.  Prefixes that two ranges share are prefixes of the
word between them; those few are numbered beforehand.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pulseboard.session import discard, stored

#: Words in one range of the sorted vocabulary, and words looked at to find a range's bounds.
RANGE, SAMPLED = 20_000, 16
#: Bounds are cut to this length; any text can be a bound.
BOUND = 64


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    for i in range(size):
        if a[i] != b[i]:
            return i
    return size


def _paths(words: list[str]) -> list[list[int]]:
    """Node numbers of all prefixes of each of the sorted ``words``, from the empty one on."""
    paths, path, last, size = [], [0], "", 1
    for word in words:
        keep = _shared(last, word) + 1
        path = path[:keep] + list(range(size, size + len(word) + 1 - keep))
        size += len(word) + 1 - keep
        last = word
        paths.append(path)
    return paths


class _Numbering:
    """Numbers the prefixes of sorted words, one range after another."""

    def __init__(self, bounds: list[str]):
        self.bounds, self.bound_paths, self.at = bounds, _paths(bounds), -1

    def path(self, at: int, word: str) -> list[int]:
        """The node numbers of all prefixes of the next word, which lies in range ``at``."""
        if at != self.at:
            self.at, self.size, self.last, self.current = at, (at + 1) << 40, "", [0]
        known, shared = [0], 0
        for bound in (at - 1, at):  # the range lies between these two
            if 0 <= bound < len(self.bounds) and (n := _shared(self.bounds[bound], word)) > shared:
                known, shared = self.bound_paths[bound], n
        before = _shared(self.last, word)
        path = (self.current if before > shared else known)[:max(before, shared) + 1]
        new = len(word) + 1 - len(path)
        path = path + list(range(self.size, self.size + new))
        self.size += new
        self.last, self.current = word, path
        return path


def _bounds(words: DataFrame, key: str, ranges: int) -> list[str]:
    """Texts that cut the sorted keys into about equal ranges, from a sample of ``SAMPLED`` words a range."""
    sample = (words.select(F.substring(key, 1, BOUND).alias("k"), F.xxhash64(key).alias("h"))
              .orderBy("h").limit(ranges * SAMPLED).collect())
    return sorted({r.k for r in sample})[SAMPLED::SAMPLED]


def _in_ranges(words: DataFrame, key: str, bounds: list[str]) -> DataFrame:
    """The words sorted by ``key`` within ranges; the column range says which."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [bisect_right(bounds, k) for k in batch.column(key).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], [*batch.schema.names, "range"])

    schema = StructType([*words.schema.fields, StructField("range", IntegerType())])
    ranged = words.mapInArrow(placed, schema)
    return ranged.repartition(len(bounds) + 1, "range").sortWithinPartitions("range", key)


def _lists(paths: list[list[int]]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in paths]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array([x for p in paths for x in p], pa.int64()))


def _with_prefixes(bounds: list[str]):
    """Adds number (in the words' order) and prefixes (the trie nodes of each word)."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, at, count = _Numbering(bounds), -1, 0
        for batch in batches:
            numbers, paths = [], []
            for r, word in zip(batch.column("range").to_pylist(), batch.column("word").to_pylist()):
                at, count = (at, count + 1) if r == at else (r, 0)
                numbers.append((r << 40) + count)
                paths.append(nodes.path(r, word))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(numbers, pa.int64()), _lists(paths)],
                                             ["word", "n", "number", "prefixes"])
    return numbered


#: How a word comes to an integer pair: split there, without a letter, or without one that the letter before equals.
SPLIT, SHORTENED, AGAIN = 0, 1, 2


def _node_pairs(bounds: list[str]):
    """A row for each place where a word is split or loses a letter: prefix and suffix node, how, and the word."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = _Numbering(bounds)
        for batch in batches:
            words = batch.column("word").to_pylist()
            suffixes = [nodes.path(r, w[::-1])[::-1] for r, w in zip(batch.column("range").to_pylist(), words)]
            behind = np.array([x for path in suffixes for x in path], np.int64)
            before = batch.column("prefixes").flatten().to_numpy(zero_copy_only=False)
            places = np.array([len(path) for path in suffixes])
            row, ends = np.repeat(np.arange(len(words)), places), np.cumsum(places)
            # A blank stands for the place behind each word's last letter, where none can go.
            letters = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32)
            lose = np.delete(np.arange(len(row)), ends - 1)
            same = np.insert(letters[1:] == letters[:-1], 0, False)
            same[ends - places] = False
            how = np.concatenate((np.full(len(row), SPLIT), np.where(same[lose], AGAIN, SHORTENED))).astype(np.int8)
            row = np.concatenate((row, row[lose]))
            columns = (np.concatenate((before, before[lose])), np.concatenate((behind, behind[lose + 1])), how,
                       batch.column("n").to_numpy()[row], batch.column("number").to_numpy()[row])
            for first in range(0, len(row), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[first:first + 100_000]) for c in columns],
                                                 ["before", "behind", "how", "n", "number"])
    return paired


def _neighbours(pairs: DataFrame) -> DataFrame:
    """How many neighbours each word has, and the most frequent one: number, n_near, best (minus n, number)."""
    words = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "number", "how")))
    met = pairs.groupBy("before", "behind").agg(words.alias("words")).where("size(words) > 1")
    # A word that loses one of two equal letters is counted at the first of them.
    near = F.expr(f"""filter(words, w -> w.number != word.number AND (
        w.how != {SPLIT} AND word.how != {SPLIT} OR w.how + word.how = {SPLIT + SHORTENED}))""")
    found = met.select("words", F.explode("words").alias("word")).select("word.number", near.alias("near")).where("size(near) > 0")
    return found.select("number", F.size("near").alias("n"), F.col("near")[0].alias("w")).groupBy("number").agg(
        F.sum("n").alias("n_near"), F.min(F.struct("w.minus_n", "w.number")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: number, root.  Each round doubles the steps that a row has taken."""
    roots = stored(forms, "roots")
    while True:
        onward = roots.select(F.col("number").alias("root"), F.col("root").alias("onward"))
        further = stored(roots.join(onward, "root", "left").select(
            "number", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        discard(roots)
        moved, roots = further.where("moved").limit(1).count(), further
        if not moved:
            return roots.select("number", "root")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find each word's neighbours, and the usual form that it is probably a variant of.

    ``words`` has one row for each occurrence in the column word; nulls and
    further columns are ignored.  Words with at least ``least_letters`` code
    points and ``least_count`` occurrences take part.  Words are near if one
    inserted, deleted or replaced code point makes them equal.  A word's form
    is its most frequent near word (ties: the first in code-point order) if
    that is at least ``ratio`` times as frequent, which must be over 1.

    Returns word, form (null if none), root (the last form reached from the
    word, itself if none), n (occurrences), n_near and form_n.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could go round in circles")
    counted = stored(words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= least_count), "vocabulary")
    ranges = counted.count() // RANGE + 1
    bounds = _bounds(counted, "word", ranges)
    numbered = stored(_in_ranges(counted, "word", bounds).mapInArrow(
        _with_prefixes(bounds), "word string, n long, number long, prefixes array<long>"), "prefix-nodes")
    backwards = _bounds(counted.select(F.reverse("word").alias("backwards")), "backwards", ranges)
    pairs = _in_ranges(numbered.withColumn("backwards", F.reverse("word")), "backwards", backwards).mapInArrow(
        _node_pairs(backwards), "before long, behind long, how byte, n long, number long")
    near = stored(_neighbours(pairs), "neighbours")
    names = numbered.select("number", "word", "n")
    judged = names.join(near, "number", "left").withColumn(
        "form", F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best.number")))
    roots = _roots(judged.where("form IS NOT NULL").select("number", F.col("form").alias("root")))
    form, root = (names.select(F.col("number").alias(c), F.col("word").alias(f"{c}_word")) for c in ("form", "root"))
    return (judged.join(roots, "number", "left").join(form, "form", "left").join(root, "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(F.col("form").isNotNull(), -F.col("best.minus_n")).alias("form_n")))
