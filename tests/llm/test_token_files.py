"""Token files against the tokenizer on whole texts, with odd rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm import known_words, token_files

PIECES = ["the", "The", "l'été", "it's", "'tis", "don't", "I'LL", "naïve", "x1y2", "42", "½", "３", "日本語", "Привет", "नमस्ते", "á", "_", "--", "...",
          "😀", "<|endoftext|>", "</s>", "\x00", "\x1c", "\x1f", "﻿", "▁"]
BLANKS = [" ", " ", " ", " ", "", "  ", "   ", "\n", "\r\n", " \n", "\n ", "\t", "\xa0", " \xa0", "\xa0 ", "\x85 ", "  ", "　 ", " ", "  "]


def odd_text(seed, n=60):
    """Made-up text that mixes scripts, apostrophes and all kinds of white space."""
    rng = random.Random(seed)
    return "".join(rng.choice(PIECES) + rng.choice(BLANKS) for _ in range(n))


TEXTS = {i: odd_text(i) for i in range(1, 300)} | {
    0: None, 300: "", 301: " ", 302: "\n\n", 303: " lead", 304: "trail ", 305: "word " * 40_000, 306: "z" * 30_000, 307: odd_text(1) * 40}


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns have names that the files also use, or that are only metadata.
    rows = [(i, t, "en", 5) for i, t in TEXTS.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, first int").repartition(5)


def encoder(path):
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers(spark, docs, tokenizer_file, tmp_path):
    token_files.write_token_files(docs, tokenizer_file, f"{tmp_path}/tokens")
    read, encode, start = token_files.read_token_files(spark, f"{tmp_path}/tokens"), encoder(tokenizer_file), 0
    assert read.columns == ["doc_id", "lang", "start", "n_tokens", "ids"]
    got = {r.doc_id: r for r in read.collect()}
    sums = {r.doc_id: r for r in token_files.token_checksums(read).collect()}
    assert got.keys() == sums.keys() == TEXTS.keys()
    for i in sorted(TEXTS):
        ids = [*encode(TEXTS[i]), 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_reads_only_what_is_asked_for(spark, docs, tokenizer_file, tmp_path):
    token_files.write_token_files(docs, tokenizer_file, f"{tmp_path}/tokens")
    plan = token_files.read_token_files(spark, f"{tmp_path}/tokens").where("doc_id = 7").select("lang")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(doc_id" in plan or "EqualTo(doc_id,7)" in plan
    assert "ids" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_repeated_and_missing_documents(spark, tokenizer_file, tmp_path):
    rows = [(1, "b"), (1, "a a"), (1, "a a"), (None, "x"), (2, None)]
    starts = []
    for n in (1, 3):
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(n)
        token_files.write_token_files(df, tokenizer_file, f"{tmp_path}/{n}")
        starts.append(sorted((r.start, r.doc_id or 0, r.ids) for r in token_files.read_token_files(spark, f"{tmp_path}/{n}").collect()))
    assert starts[0] == starts[1] and [r[1] for r in starts[0]] == [0, 1, 1, 1, 2]
    token_files.write_token_files(df.where("false"), tokenizer_file, f"{tmp_path}/none")
    assert token_files.token_checksums(token_files.read_token_files(spark, f"{tmp_path}/none")).count() == 0


def test_words_are_forgotten_in_time(monkeypatch, tokenizer_file):
    monkeypatch.setattr(known_words.EncodedWords, "MOST", 50)
    words, encode = known_words.EncodedWords(tokenizer_file), encoder(tokenizer_file)
    for seed in range(5):
        text = odd_text(seed)
        data = np.frombuffer(text.encode(), np.uint8)
        assert words.encode(data, np.array([0, len(data)]))[0].tolist() == encode(text)
