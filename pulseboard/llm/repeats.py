"""Remove long strings that a corpus holds more than once, with a distributed suffix array.

Strings are of bytes, or of words, each of which then stands as its hash.  The
suffix array is sparse.  Of every string of the least length, one position is an
anchor: the place of the smallest hash among its first ``spread`` short strings.
Equal strings have the same anchor, so only the suffixes at anchors matter, and
only those whose anchor text occurs twice: a family.  Families are found by
grouped counts of hashes.

* Anchors whose whole surroundings are equal are settled by these counts.  The
  most common surroundings, of which there can only be few, are looked up in a
  list, so that their rows need not meet in one task.
* The others bring their text.  Each family's suffixes are sorted, and a stack
  scan over their common prefixes gives the interval tree: every interval holds
  all occurrences of one repeat.  Where the bytes before them differ, the repeat
  can't be extended to the left; how far each can is read from the sorted left
  texts.
* Families with over ``FAMILY`` different surroundings (a passage in very many
  texts) are not gathered: runs of ``RUN`` neighbouring strings are counted by
  hash, and single strings only where a repeat begins or ends within a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from pulseboard.session import stored
from pulseboard.llm.textbytes import BLOCK, SpanHashes, mixed, row_blocks, text_bytes, text_slices, word_hashes, word_places


class Strings(NamedTuple):
    """The shortest strings that count as repeats, in bytes or words."""

    length: int
    spread: int  # an anchor lies less than this behind a string's begin; a power of two
    gram: int  # length of the short strings whose hashes choose the anchor
    words: bool

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The bytes or word hashes of all texts, joined, and the offsets of the rows."""
        return word_hashes(texts) if self.words else text_bytes(texts)

    @property
    def kind(self) -> np.dtype:
        return np.dtype(np.uint64 if self.words else np.uint8)


BYTES = Strings(400, 256, 16, words=False)
#: Passages of more than 50 words, whatever white space separates them.
WORDS = Strings(51, 32, 4, words=True)
FAMILY, RUN = 2000, 16
#: Surroundings count as common from this share of all repeated anchors on, so there are at most 1000.
COMMON = 0.001


def anchors(data: np.ndarray, offsets: np.ndarray, strings: Strings) -> tuple[np.ndarray, ...]:
    """The anchors of all strings in rows of at most 16 million bytes or words together.

    Returns for each anchor its place, how far before it the first and the
    last of its strings begin (most, least), and the hashes of its family and
    of its surroundings.
    """
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(ends - np.arange(len(data)) >= strings.length)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    hashes = SpanHashes(data)
    place = np.uint64((1 << 24) - 1)
    low = hashes.all_of(strings.gram)
    low = low & ~place | np.arange(len(low), dtype=np.uint64)
    width = 1
    while width < strings.spread:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    at = (low[starts] & place).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    at, most, least = at[first], at[first] - starts[first], at[last] - starts[last]
    family = hashes(at, at + strings.length - strings.spread + 1)
    around = mixed(hashes(at - most, at - least + strings.length) + (most * 1000 + least).astype(np.uint64))
    return at, most, least, family.view(np.int64), around.view(np.int64)


ANCHORS = "doc_id long, words boolean, at long, most int, least int, family long, around long"


def _anchored(kinds: tuple[Strings, ...]):
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for strings in kinds:
                data, offsets = strings.read(batch.column("text"))
                for first, last in row_blocks(offsets):
                    # A very long text goes in slices that overlap by what one anchor needs.
                    for at in range(int(offsets[first]), max(int(offsets[first]) + 1, int(offsets[last]) - strings.length + 1),
                                    4 * BLOCK):
                        end = min(int(offsets[last]), at + 4 * BLOCK + strings.length - 1)
                        bounds = np.clip(offsets[first:last + 1], at, end) - at
                        place, most, least, family, around = anchors(data[at:end], bounds, strings)
                        row = first + np.searchsorted(bounds, place, "right") - 1
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in (docs[row], np.full(len(row), strings.words), place + at - offsets[row],
                                                   most.astype(np.int32), least.astype(np.int32), family, around)],
                            [x.split()[0] for x in ANCHORS.split(", ")])
    return anchored


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def prefix_intervals(shared: list[int], least: int) -> Iterator[tuple[int, int, int, int]]:
    """The interval tree of sorted suffixes: (depth, depth of the parent, first, last).

    ``shared[i]`` is the common prefix of the suffixes i and i + 1, and all share more than ``least``.
    """
    stack = [(least, 0)]
    for i, depth in enumerate([*shared, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            if i > first:
                yield top, max(depth, stack[-1][0] if stack else 0), first, i
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def repeated_strings(right: list[bytes], left: list[bytes], most: np.ndarray, least: np.ndarray,
                     strings: Strings) -> Iterator[tuple[int, int, int]]:
    """Which strings of each suffix occur at another suffix of its family.

    ``right`` holds the sorted suffixes and ``left`` the reversed texts before
    them.  Yields (suffix, from, to): strings that begin so far before it.
    """
    def shared(texts: list[bytes]) -> list[int]:
        return [common_prefix(a, b) // strings.kind.itemsize for a, b in zip(texts, texts[1:])]

    order = sorted(range(len(left)), key=left.__getitem__)
    rank = np.empty(len(left), np.int64)
    rank[order] = np.arange(len(left))
    before = np.array([0, *shared([left[i] for i in order])])
    order = np.array(order)
    for depth, parent, first, last in prefix_intervals(shared(right), strings.length - strings.spread):
        ranks = np.sort(rank[first:last + 1])
        same = np.minimum.reduceat(before[:ranks[-1] + 1], ranks[:-1] + 1)  # with the next one in left order
        extends = np.maximum(np.append(same, 0), np.insert(same, 0, 0))
        members = order[ranks]
        low = np.maximum(least[members], strings.length - depth)
        high = np.minimum(np.minimum(most[members], extends), strings.length - 1 - parent)
        for i in np.flatnonzero(low <= high):
            yield int(members[i]), int(low[i]), int(high[i])


SURROUNDINGS = "family long, large boolean, doc_id long, words boolean, at long, most int, least int, left binary, right binary"
SPANS = "doc_id long, words boolean, first long, last long"


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SURROUNDINGS.split(", ")]
    for batch in text_slices(batches):
        wanted, rows = batch.column("wanted").to_pylist(), []
        for strings in (BYTES, WORDS):
            if not any(w["words"] == strings.words for ws in wanted for w in ws):
                continue
            data, offsets = strings.read(batch.column("text"))
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                for w in wanted[i]:
                    if w["words"] == strings.words:
                        at, most, least = w["at"], w["most"], w["least"]
                        rows.append((w["family"], w["large"], doc, strings.words, at, most, least,
                                     text[at - most:at][::-1].tobytes(), text[at:at - least + strings.length].tobytes()))
        if rows:
            kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.binary(),
                     pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def _span_batch(rows: list[tuple[int, bool, int, int]]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows) if rows else ([],) * 4, kinds)],
                                      ["doc_id", "words", "first", "last"])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans(rows: list[tuple]) -> list[tuple[int, bool, int, int]]:
        if len(rows) < 2:
            return []
        _, doc, words, at, most, least, left, right = zip(*rows)
        strings = WORDS if words[0] else BYTES
        return [(doc[i], strings.words, at[i] - high, at[i] - low + strings.length)
                for i, low, high in repeated_strings(right, left, np.array(most), np.array(least), strings)]

    family = []
    for batch in batches:
        found = []
        for row in zip(*(batch.column(c).to_pylist() for c in
                         ("family", "doc_id", "words", "at", "most", "least", "left", "right"))):
            if family and family[0][0] != row[0]:
                found += spans(family)
                family = []
            family.append(row)
        yield _span_batch(found)
    yield _span_batch(spans(family))


RUNS = "doc_id long, words boolean, first long, whole long, core long, strings array<long>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring strings: hashes of all their text, of the text common to all, and of each."""
    for batch in batches:
        rows = []
        for doc, words, at, most, least, left, right in zip(*(batch.column(c).to_pylist() for c in
                                                              ("doc_id", "words", "at", "most", "least", "left", "right"))):
            kind, length = (WORDS if words else BYTES).kind, (WORDS if words else BYTES).length
            hashes = SpanHashes(np.concatenate((np.frombuffer(left, kind)[::-1], np.frombuffer(right, kind))))
            strings = hashes.all_of(length).view(np.int64)
            # Runs lie at fixed distances before the anchor, so equal ones match in all texts.
            near = np.arange(least // RUN, most // RUN + 1) * RUN
            low, high = np.maximum(near, least), np.minimum(near + RUN - 1, most)
            size = (high - low).astype(np.uint64)
            rows += zip([doc] * len(near), [words] * len(near), (at - high).tolist(),
                        mixed(hashes(most - high, most - low + length) + size).view(np.int64).tolist(),
                        hashes(most - near, most - near - RUN + 1 + length).view(np.int64).tolist(),
                        (strings[most - b:most - a + 1] for a, b in zip(low, high)))
        if rows:
            kinds = (pa.int64(), pa.bool_(), *(pa.int64(),) * 3, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "words", "first", "whole", "core", "strings"])


def _length() -> Column:
    return F.when(F.col("words"), WORDS.length).otherwise(BYTES.length)


def row_key(docs: DataFrame) -> Column:
    """Tells documents apart, also those with one doc_id and different texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def repeated_spans(docs: DataFrame, *kinds_of_strings: Strings) -> DataFrame:
    """Spans that together cover all repeated strings of these kinds.

    Returns doc_id (here ``row_key``), words, first and last: places in the
    text's words if ``words``, else in its bytes.
    """
    texts = docs.select(row_key(docs).alias("doc_id"), "text")
    marks = stored(texts.where(F.octet_length("text") >= min(x.length for x in kinds_of_strings)).mapInArrow(
        _anchored(kinds_of_strings), ANCHORS), "anchors")
    families = stored(marks.groupBy("family").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ"))
                      .where("n > 1").drop("n"), "families")
    found = stored(marks.join(families, "family"), "repeated-anchors")
    differ = found.where("differ")
    kinds = stored(differ.groupBy("family", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "words", "at", "most", "least")).alias("one")), "surroundings")
    least_common = max(2, int(COMMON * found.count()))
    common = F.col("around").isin([r.around for r in kinds.where(F.col("copies") >= least_common).select("around").collect()])
    repeated = kinds.where((F.col("copies") > 1) & ~common).select("family", "around")
    equal = found.where(~F.col("differ") | common).union(
        differ.where(~common).join(repeated, ["family", "around"], "left_semi").select(found.columns)).select(
        "doc_id", "words", "at", "most", "least")
    equal = equal.select("doc_id", "words", (F.col("at") - F.col("most")).alias("first"),
                         (F.col("at") - F.col("least") + _length()).alias("last"))

    sizes = stored(kinds.groupBy("family").agg((F.count("*") > FAMILY).alias("large"), F.min("copies").alias("copies"))
                   .where("copies = 1").drop("copies"), "open-families")
    wanted = kinds.drop("copies").join(sizes, "family").select("one.*", "family", "large").groupBy("doc_id").agg(
        F.collect_list(F.struct("family", "large", "words", "at", "most", "least")).alias("wanted"))
    around = stored(texts.join(wanted, "doc_id").mapInArrow(_surroundings, SURROUNDINGS), "surrounding-texts")
    scanned = (around.where("not large").repartition("family").sortWithinPartitions("family", "right")
               .mapInArrow(_scanned, SPANS))
    runs = stored(around.where("large").mapInArrow(_runs, RUNS), "runs")
    cores = stored(runs.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("partly"))
                   .where("n > 1").drop("n"), "repeated-runs")
    runs = runs.join(cores, "core")
    strings = runs.where("partly").select("doc_id", "words", "first", F.posexplode("strings").alias("i", "string"))
    often = stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"),
                   "frequent-strings")
    counted = (runs.where("not partly").select("doc_id", "words", "first", (F.size("strings") - 1 + F.col("first")).alias("end"))
               .union(strings.join(often, "string").select("doc_id", "words", F.col("first") + F.col("i"), F.col("first") + F.col("i")))
               .select("doc_id", "words", "first", (F.col("end") + _length()).alias("last")))
    return equal.union(scanned).union(counted)


def _covered(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``size`` places the spans cover."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Each batch with, for each text: its bytes, which of them byte spans cover, and which of its words word spans cover."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        rows = []
        for i, spans in enumerate(batch.columns[-1]):
            text, words = data[offsets[i]:offsets[i + 1]], np.zeros(0, bool)
            gone = np.zeros(len(text), bool)
            if spans.is_valid:
                by_word, first, last = (np.array(spans.values.field(c)) for c in ("words", "first", "last"))
                gone = _covered(len(text), first[~by_word], last[~by_word])
                if by_word.any():
                    words = _covered(int(last[by_word].max()), first[by_word], last[by_word])
            rows.append((text, gone, words))
        yield batch, rows


REST = "kept binary, n_removed long, n_spans long, repeated_words long"


def _rest(names: list[str]):
    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _marked(batches):
            found = ([text[~gone].tobytes() for text, gone, _ in rows], [int(gone.sum()) for _, gone, _ in rows],
                     [int((gone & ~np.insert(gone[:-1], 0, False)).sum()) for _, gone, _ in rows], [int(words.sum()) for *_, words in rows])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(x, k) for x, k in zip(found, (pa.binary(), *(pa.int64(),) * 3)))],
                [*names, *(x.split()[0] for x in REST.split(", "))])
    return rest


def _shortened(names: list[str]):
    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _marked(batches):
            kept = []
            for text, gone, words in rows:
                if words.any():
                    begins, ends = word_places(text)
                    edges = np.flatnonzero(np.diff(words, prepend=False, append=False))
                    gone |= _covered(len(text), begins[edges[::2]], ends[edges[1::2] - 1])
                kept.append(text[~gone].tobytes().decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()) if c == "text" else batch.column(c) for c in names], names)
    return shortened


def _with_spans(docs: DataFrame, *kinds: Strings) -> DataFrame:
    spans = repeated_spans(docs, *kinds).groupBy(F.col("doc_id").alias("_row_key")).agg(
        F.collect_list(F.struct("words", "first", "last")).alias("_repeated_spans"))
    return docs.join(spans, row_key(docs) == spans["_row_key"], "left").select(*(docs[c] for c in docs.columns), "_repeated_spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the bytes that are left of each text once repeats are removed.

    A byte goes if any 400-byte string over it also starts elsewhere in the
    corpus, in the same text included; all of its occurrences go.  Matches
    never cross documents.  Adds kept (binary), n_removed (bytes), n_spans
    (maximal removed runs) and repeated_words, in place of columns with these
    names.  The last one counts the words in passages of more than 50 words
    that occur elsewhere too; most of these are shorter than 400 bytes and stay.

    Null texts count as empty.  Rows that repeat a doc_id are documents of their
    own, so equal ones are repeats of each other.
    """
    rest = StructType.fromDDL(REST)
    docs = docs.drop(*rest.names)
    return _with_spans(docs, BYTES, WORDS).mapInArrow(_rest(docs.columns), StructType([*docs.schema.fields, *rest.fields]))


def texts_without_repeats(docs: DataFrame, *kinds: Strings) -> DataFrame:
    """``docs`` with repeats cut out of the column text; a character that loses some of its bytes goes whole.

    Cuts all repeated strings of the given kinds, by default ``BYTES``.
    """
    return _with_spans(docs, *(kinds or (BYTES,))).mapInArrow(_shortened(docs.columns), docs.schema)
