"""Spelling variants against a comparison of every word with every other one."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulseboard.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    counts = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    form, out = {}, {}
    for w in counts:
        close = [v for v in counts if near(w, v)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
        out[w] = len(close)
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, out[w], counts.get(form[w])))
    return rows


def found(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    rows = [tuple(r) for r in spelling.spelling_variants(df).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def vocabulary(seed):
    """Made-up words and variants of them, many with doubled letters, accents and common beginnings."""
    rng, counts = random.Random(seed), Counter()
    for _ in range(60):
        word = rng.choice(["", "aaaa", "inter"]) + "".join(rng.choices("aabé\U0001F600", k=rng.randint(5, 9)))
        counts[word] += rng.choice([2, 30, 400])
        for _ in range(6):
            i = rng.randrange(len(word))
            counts[rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abé") + word[i:],
                               word[:i] + rng.choice("abé") + word[i + 1:]])] += rng.choice([1, 2, 3, 30])
    return counts


@pytest.mark.parametrize("words_in_range", [spelling.RANGE, 20])
def test_variants_equal_brute_force(spark, monkeypatch, words_in_range):
    monkeypatch.setattr(spelling, "RANGE", words_in_range)
    monkeypatch.setattr(spelling, "SAMPLED", 4)
    counts = vocabulary(3) | {"a" * 6: 50, "b" * 3000: 2, "b" * 2999: 40, None: 5, "": 3, "once only": 1}
    assert found(spark, counts) == expected(counts)


def test_forms_lead_to_the_last_one(spark):
    counts = {"zzwonder": 2, "zwonder": 20, "wonderx": 200, "wonderxy": 2000, "zwonderx": 21, "wonderz": 2000}
    assert found(spark, counts) == expected(counts)


def test_no_words(spark):
    assert found(spark, {"short": 9}) == set()
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), ratio=1)
