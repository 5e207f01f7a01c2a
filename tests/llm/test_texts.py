"""Operators on documents against brute force, on small made-up texts with odd rows."""

import hashlib
import random
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulseboard.llm import byte_bpe, lm_scoring, mixture, near_duplicates, quality, repeats

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdeéß", k=RANDOM.randint(2, 8))) for _ in range(3000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE, PASSAGE = prose(300, 1), prose(120, 2)
TEXTS = {
    1: BASE, 2: BASE, 3: BASE.replace(BASE.split()[40], "changed", 1), 4: prose(250, 3),
    5: f"{prose(80, 4)} {PASSAGE} {prose(90, 5)}", 6: f"{prose(60, 6)} {PASSAGE}", 7: f"{PASSAGE} {prose(70, 7)}",
    8: None, 9: "", 10: "   \n ", 11: "one two", 12: "one two", 13: "ab " * 900, 14: "é" * 700, 15: prose(20_000, 8),
}


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns have names that the operators also use.
    return spark.createDataFrame([(k, v, "s", "x") for k, v in TEXTS.items()],
                                 "doc_id long, text string, source string, kept string").repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def check_backoff_scores(docs, texts):
    words = {k: (v or "").lower().split() for k, v in texts.items()}
    one, two = Counter(w for t in words.values() for w in t), Counter(p for t in words.values() for p in zip(t, t[1:]))
    total, got = sum(one.values()), by_id(lm_scoring.backoff_scores(docs))
    assert got.keys() == texts.keys()
    for k, t in words.items():
        want = log(one[t[0]] / total) if t else 0
        want += sum(log(two[a, b] / one[a]) if two[a, b] > 1 else log(0.4 * one[b] / total) for a, b in zip(t, t[1:]))
        assert got[k].words == len(t) and got[k].log_score == pytest.approx(want)


def test_backoff_scores(docs):
    check_backoff_scores(docs, TEXTS)


def test_backoff_scores_tell_rare_words_apart(spark):
    rare = " ".join(f"rare{i}" for i in range(300))
    texts = {1: prose(150_000, 1), 2: rare, 3: f"{rare[:900]} {prose(50, 2)}", 4: " ".join(f"once{i}" for i in range(200))}
    check_backoff_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3), texts)


def test_near_duplicate_classes(docs):
    got = {k: r.class_id for k, r in by_id(near_duplicates.near_duplicate_classes(docs)).items()}
    assert got == {k: {2: 1, 3: 1, 12: 11}.get(k, k) for k in TEXTS}
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(TEXTS) - 3


@pytest.mark.parametrize("part", [500_000, 2_000])
def test_original_joins_copies_that_differ_from_each_other(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    words = BASE.split()
    texts = [BASE]
    for i in range(60):  # six changed words: 0.82 like the original, 0.66 like each other
        copy = words.copy()
        for place in random.Random(i).sample(range(5, 295, 10), 6):
            copy[place] = f"new{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([*texts, prose(300, 99)], 5)), "doc_id long, text string")
    got = {k: r.class_id for k, r in by_id(near_duplicates.near_duplicate_classes(docs)).items()}
    assert got == {k: 66 if k == 66 else 5 for k in range(5, 67)}


def test_near_duplicates_against_brute_force(spark):
    # Edited copies, copies that repeat a part, and two texts under one id.
    texts = [(i, v) for i, v in enumerate([None, "", "a b", "a b", "x y z " * 60, "x y z " * 90, "x y z " * 70])]
    for family in range(12):
        words = prose(120, 200 + family).split()
        for copy in range(5):
            edited = words[:]
            for place in random.Random(copy).sample(range(120), copy % 3):
                edited[place] = f"edit{copy}"
            texts.append((len(texts), " ".join(edited + edited[:family * copy * 3])))
    texts += [(7, prose(60, 300)), (len(texts), prose(60, 300))]

    def weights(text):
        words = (text or "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    sets, want = [weights(t) for _, t in texts], {i: i for i, _ in texts}
    alike = [(texts[i][0], texts[j][0]) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and (a & b).total() >= 0.8 * (a | b).total()]
    for _ in texts:
        for a, b in alike:
            want[a] = want[b] = min(want[a], want[b])
    assert len(set(want.values())) > 15  # parts that repeat more often set copies apart
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert {k: r.class_id for k, r in by_id(near_duplicates.near_duplicate_classes(docs)).items()} == want


@pytest.mark.parametrize("family, common", [(2000, 0.001), (2000, 1), (0, 1)])
def test_repeats_against_brute_force(docs, monkeypatch, family, common):
    monkeypatch.setattr(repeats, "FAMILY", family)
    monkeypatch.setattr(repeats, "COMMON", common)
    data = {k: (v or "").encode() for k, v in TEXTS.items()}
    strings = Counter(t[i:i + 400] for t in data.values() for i in range(len(t) - 399))
    got = by_id(repeats.remove_repeats(docs))
    for k, t in data.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if strings[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        assert bytes(got[k].kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert (got[k].n_removed, got[k].n_spans) == (sum(gone), len([x for x in gone.split(b"\0") if x]))
    cut = repeats.texts_without_repeats(docs)
    assert cut.columns == docs.columns
    assert {k: r.text for k, r in by_id(cut).items()} == {k: bytes(r.kept).decode("utf-8", "ignore") for k, r in got.items()}


def test_repeats_of_documents_with_one_id(spark):
    # Every row is a document of its own, whatever its id.
    rows = [(1, BASE), (1, prose(20, 70)), (1, f"{prose(30, 71)} {BASE}"), (None, PASSAGE), (None, f"{PASSAGE} x"), (2, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.text: (r.kept.decode(), r.repeated_words) for r in repeats.remove_repeats(df).collect()}
    assert got == {BASE: ("", 300), rows[1][1]: (rows[1][1], 0), rows[2][1]: (f"{prose(30, 71)} ", 300),
                   PASSAGE: ("", 120), f"{PASSAGE} x": (" x", 120), "": ("", 0)}


def test_repeat_that_ends_just_behind_a_slice(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=4 * repeats.BLOCK + 400))
    docs = spark.createDataFrame([(1, text), (2, f"{text}x")], "doc_id long, text string")
    assert {k: bytes(r.kept) for k, r in by_id(repeats.remove_repeats(docs)).items()} == {1: b"", 2: b"x"}


@pytest.mark.parametrize("family", [2000, 0])
def test_pipeline_cuts_every_repeat_of_over_50_words(spark, monkeypatch, family):
    monkeypatch.setattr(repeats, "FAMILY", family)
    short = [" ".join(random.Random(i).choices([w for w in WORDS if len(w.encode()) < 6], k=51 + i)) for i in range(4)]
    just_under = " ".join(short[0].split()[:50])
    unspaced = "".join(random.Random(5).choices("漢字仮名交文章", k=200))
    texts = [f"{prose(90, 20 + i)} {x} {prose(80, 40 + i)}" for i, x in enumerate(
        [*short, *(x.replace(" ", "\n", 3) for x in short), f"{short[1]} {short[2]}", prose(60, 9)])]
    texts += [unspaced, unspaced, f"{prose(70, 60)} {just_under}", None, "", short[3], "a b " * 40]
    assert max(len(x.encode()) for x in short) < 400
    words = [(x or "").split() for x in texts]
    runs = Counter(tuple(t[i:i + 51]) for t in words for i in range(len(t) - 50))
    want = []
    for t in words:
        gone = {j for i in range(len(t) - 50) if runs[tuple(t[i:i + 51])] > 1 for j in range(i, i + 51)}
        want.append([w for i, w in enumerate(t) if i not in gone and w != unspaced])
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = by_id(corpus_pipeline.cut_repeated_passages(spark, docs.repartition(3), ""))
    assert [(got[i].text or "").split() for i in range(len(texts))] == want


def test_encoding_equals_the_library_and_decodes(docs, rank_file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK", 1000)
    encoding = byte_bpe.tokenizer(rank_file)
    rows = by_id(byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file))
    for k, v in TEXTS.items():
        assert rows[k].ids == encoding.encode_ordinary(v or "") and bytes(rows[k].bytes) == (v or "").encode()
    digest = by_id(byte_bpe.token_digests(docs, rank_file))[1]
    assert digest.decoded_sha256 == hashlib.sha256(BASE.encode()).hexdigest()


def test_columns_named_like_tokens_are_replaced(docs, rank_file):
    named = docs.where("doc_id = 11").withColumns({"ids": F.lit("x"), "bytes": F.lit("y")})
    row = byte_bpe.decode(byte_bpe.encode(named, rank_file), rank_file).first()
    assert bytes(row.bytes) == b"one two" and row.ids == byte_bpe.tokenizer(rank_file).encode_ordinary("one two")


def test_pipeline_decodes_its_tokens(spark, docs, monkeypatch):
    assert corpus_pipeline.tokenise(spark, docs, "").where("decodes_to_text").count() == len(TEXTS)
    encode = byte_bpe.encode
    monkeypatch.setattr(byte_bpe, "encode", lambda *a: encode(*a).withColumn("ids", F.slice("ids", 1, 1)))
    assert not by_id(corpus_pipeline.tokenise(spark, docs, ""))[1].decodes_to_text


@pytest.mark.parametrize("text", ["it's  we'll\n\n x'sabc 12ab!?'s" * 50, "a" * 3000, "!" * 3000 + "'s", " \n\t" * 900 + "x",
                                  "漢字かな。" * 500, "x" + " " * 5000])
def test_stitched_pieces_keep_pre_tokens(rank_file, text):
    encoding = byte_bpe.tokenizer(rank_file)
    pieces = list(byte_bpe.pieces(text, chunk=100, overlap=16))
    assert "".join(pieces) == text
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_very_long_white_space(rank_file):
    encoding = byte_bpe.tokenizer(rank_file)
    text = "a" + " " * 300_000 + "b"
    assert encoding.decode(byte_bpe.encode_text(text, encoding).tolist()) == text


def test_mixture_meets_targets(spark):
    rows = [(i, prose(50 + i % 90, i), [None, "a", "b", "c"][i % 4] if i % 3 else "b") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "only")], "doc_id long, text string, source string")
    got = mixture.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    assert got.where("taken > 2 * size OR taken < 0").count() == 0 and got.count() == 902
    sums = got.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.max("target").alias("target"))
    sums = {r.source: r for r in sums.collect()}
    total = sum(r["size"] for r in sums.values())
    assert sum(r.target for r in sums.values()) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 16 for r in sums.values()) and sums["only"].taken == 0
    assert mixture.mix_sources(docs.repartition(5)).exceptAll(mixture.mix_sources(docs)).count() == 0
    assert mixture.mixed_documents(docs).columns == docs.columns


def test_quality_on_held_out_labels(spark):
    # Made-up texts: the bad ones shout, or hold a made-up swear word.
    rows = [(i, prose(80, i).upper() if i % 5 == 0 else prose(80, i) + " grumbf" * (i % 7 == 0), f"s{i % 9}") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (2000, None, None), (2001, "", "s1")], "doc_id long, text string, source string")
    bad = (F.col("doc_id") % 5 == 0) | (F.col("doc_id") % 7 == 0)
    labels = docs.where("doc_id < 1000").select("doc_id", F.when(bad, 0).otherwise(1).alias("quality"), F.lit(0).alias("toxic"))
    judged = quality.classify_quality(docs, labels, F.col("source"), F.lit("all")).where("doc_id >= 1000")
    wrong = judged.where("text != ''").where(F.col("kept") == bad).count()
    assert wrong <= 10 and judged.count() == 1002


def test_empty_tables(docs, rank_file):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    for result in (lm_scoring.backoff_scores(none), near_duplicates.near_duplicate_classes(none), repeats.remove_repeats(none),
                   byte_bpe.encode(none, rank_file), mixture.mix_sources(none),
                   quality.classify_quality(none, labels, F.col("source"), F.lit(1))):
        assert result.count() == 0
    assert quality.classify_quality(docs, labels, F.col("source"), F.lit(1)).where("kept").count() == len(TEXTS)


def test_further_columns_keep_their_values(spark, docs):
    # The names are those of columns that the operators work with.
    wide = docs.withColumns({"site_log_odds": F.lit("a"), "copies": F.lit("b"), "host_": F.lit("c")})
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 16)] * 2, "doc_id long, quality int, toxic int")
    for found in (quality.classify_quality(wide, labels, F.col("source"), F.col("source")), mixture.mixed_documents(wide)):
        assert {(r.site_log_odds, r.copies, r.host_) for r in found.collect()} == {("a", "b", "c")}
