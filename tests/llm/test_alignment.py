"""Token alignment against a comparison of all token pairs of each text, on small made-up texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from test_token_files import odd_text

from pulseboard.llm import alignment

TEXTS = {i: odd_text(i, 25) for i in range(80)} | {
    100: None, 101: "", 102: " ", 103: "plain words, plain words", 104: "  two", 105: "tab\tand\nline ", 106: "same words " * 300,
    107: "q" * 3000, 108: "a ▁ b", 109: "</s> <unk> <0x41>", 110: "plain words, plain words"}


@pytest.fixture
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts, files):
    v, tokens, links = alignment.Vocabulary(*files), {}, {}
    second = SentencePieceProcessor(model_file=files[1])
    for doc, text in texts.items():
        a, b = (v.first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [v.first_bytes[i] for i in a], [v.second_bytes[i] for i in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            a = b = a_bytes = b_bytes = []
        spans = []
        for found in (a_bytes, b_bytes):
            at, own = 0, []
            for t in found:
                own.append((at, at := at + len(t)))
            spans.append(own)
        tokens[doc] = a, b, spans
        links[doc] = [(a[i], b[j]) for i, (x, y) in enumerate(spans[0]) for j, (s, t) in enumerate(spans[1]) if max(x, s) < min(y, t)]
    counts, best = Counter(p for ps in links.values() for p in ps), Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for doc, (a, b, spans) in tokens.items():
        both, groups = sorted({y for _, y in spans[0]} & {y for _, y in spans[1]}), []
        for low, high in zip([0, *both], both):
            groups.append("|".join(",".join(str(i) for i, (x, y) in zip(ids, own) if low <= x and y <= high)
                                   for ids, own in ((a, spans[0]), (b, spans[1]))))
        ps = links[doc]
        yield (doc, len(a), len(b), len(groups), len(ps), sum(counts[p] == best[p[1]] for p in ps), sum(counts[p] for p in ps),
               sha256(";".join(groups).encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("fan", [alignment.FAN, 2])
def test_alignment_equals_brute_force(spark, files, monkeypatch, fan):
    monkeypatch.setattr(alignment, "FAN", fan)
    df = spark.createDataFrame([(i, t, 1) for i, t in TEXTS.items()], "doc_id long, text string, block int").repartition(7)
    got = {r.doc_id: tuple(r) for r in alignment.align_tokens(df, *files).collect()}
    assert got == {r[0]: r for r in expected(TEXTS, files)}


def test_repeated_documents_and_none(spark, files):
    df = spark.createDataFrame([("a", "word"), ("a", "word"), (None, "word")], "doc_id string, text string")
    assert {(r.n_links, r.n_best, r.count_sum) for r in alignment.align_tokens(df, *files).collect()} == {(1, 1, 3)}
    assert alignment.align_tokens(df.where("false"), *files).count() == 0
    assert alignment.align_tokens(df.selectExpr("doc_id", "'' AS text"), *files).count() == 3
