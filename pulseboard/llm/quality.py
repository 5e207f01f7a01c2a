"""Document quality from text evidence and from the record of the site a document comes from.

A small classifier reads the text: how strong its strongest marker of bad texts
is (words and word beginnings that labelled bad texts use far more often), how
many markers it has, and its shares of repeated, upper-case and symbol-laden
words.  It learns from a bounded sample of labelled documents.

All documents' estimates are then added up by site (host) and section (path).  A
host's rate is shrunk toward the corpus's, and a path's toward its host's, by as
much as the rates of well-filled groups vary, so a site with few documents says
little.  A document is judged by both its text and its section.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructType

from pulseboard.session import stored
from pulseboard.llm.textbytes import text_slices

SAMPLE, MARKERS, BEGINNING = 20_000, 5_000, 4
SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")


def text_markers(text: str) -> tuple[list[str], set[str]]:
    """A text's words, and its distinct lower-case words and word beginnings."""
    words = text.split()
    distinct = set(text.lower().split())
    return words, distinct | {w[:BEGINNING] + "-" for w in distinct if len(w) >= BEGINNING}


def text_features(text: str, markers: dict[str, float]) -> tuple[float, ...]:
    words, distinct = text_markers(text)
    if not words:
        return (0.0,) * 5
    found = [markers[m] for m in markers.keys() & distinct]
    return (max(found, default=0.0), np.log1p(len(found)), sum(map(eq, words, words[1:])) / len(words),
            sum(map(str.isupper, words)) / len(words), min(1.0, len(SYMBOLS.findall(text)) / len(words)))


def _marker_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts = (Counter(), Counter())
        for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
            counts[good].update(text_markers(text or "")[1])
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                                         ["marker", "bad", "good"])


def learn_markers(sample: DataFrame) -> dict[str, float]:
    """Log odds of the markers that tell bad texts: at most ``MARKERS``, found in at least 5 of them."""
    bad, good = sample.agg(F.count_if(~F.col("good")), F.count_if("good")).first()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    rows = (sample.select("text", "good").mapInArrow(_marker_counts, "marker string, bad long, good long")
            .groupBy("marker").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 5")
            .select("marker", "bad", odds.alias("odds")).where("odds > 2")
            .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "marker").limit(MARKERS).collect())
    return {r["marker"]: r["odds"] for r in rows}


def _with_columns(columns: list[str], markers: dict[str, float], weights: list[float] | None):
    """Add the text's estimate, or its features if there are no weights yet."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = np.array([text_features(t.as_py() or "", markers) for t in batch.column("text")]).reshape(-1, 5)
            if weights is None:
                yield pa.RecordBatch.from_arrays([batch.column("good"), *(pa.array(c) for c in x.T)],
                                                 ["good", *"abcde"])
            else:
                chance = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -12, 12)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(chance)],
                                                 [*columns, "text_quality"])
    return add


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Logistic regression by Newton's method; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge * 1e-1] * (len(w) - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w.tolist()


class TextClassifier:
    """Learns from ``labelled`` (doc_id, text, good); half of it names the markers, half weighs the features."""

    def __init__(self, labelled: DataFrame):
        half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
        self.markers = learn_markers(labelled.where(half == 0))
        features = np.array([[float(v) for v in r] for r in labelled.where(half == 1).select("text", "good").mapInArrow(
            _with_columns([], self.markers, None), "good boolean, a double, b double, c double, d double, e double")
            .collect()]).reshape(-1, 6)  # at most SAMPLE rows of six numbers
        self.weights = fit_logistic(features[:, 1:], features[:, 0])

    def estimate(self, docs: DataFrame) -> DataFrame:
        """``docs`` with text_quality, the chance that the text is good."""
        docs = docs.drop("text_quality")
        schema = StructType([*docs.schema.fields, *StructType().add("text_quality", DoubleType())])
        return docs.mapInArrow(_with_columns(docs.columns, self.markers, self.weights), schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """Up to ``rows`` labelled documents, chosen by a hash of doc_id; good: of quality and not toxic."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-sample")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many documents a parent's rate counts for, from how much its groups' rates differ."""
    n, mean = F.col("n"), F.col("total") / F.col("n")
    spread, noise, level = groups.where("n > 1").agg(
        F.sum(n * (mean - parent) ** 2) / F.sum(n), F.sum(F.lit(1.0) * mean * (1 - mean)) / F.sum(n),
        F.sum("total") / F.sum(n)).first()
    if spread is None:
        return 10.0
    return float(np.clip(level * (1 - level) / max(spread - noise, 1e-9) - 1, 10.0, 1e6))


def site_rates(estimated: DataFrame) -> DataFrame:
    """The shrunk share of good documents of every host and path: host, path, log_odds against the corpus's."""
    paths = stored(estimated.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("total")),
                   "site-paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "site-hosts")
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    level = F.lit(min(max((total or 0) / (n or 1), 1e-6), 1 - 1e-6))
    weight = _strength(hosts, level)
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("total") + level * weight) / (F.col("n") + weight)).alias("rate"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    weight = _strength(joined, F.col("rate"))
    rate = (F.col("total") + F.col("rate") * weight) / (F.col("n") + weight)
    return stored(joined.select("host", "path", (_log_odds(rate) - _log_odds(level)).alias("site_log_odds")), "site-rates")


def classify_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """``docs`` with text_quality, quality (with the site's record) and kept (quality of at least one half).

    Takes doc_id and text in ``docs``; further columns stay, except those with
    these three names.  ``labels`` has doc_id, quality and toxic; without any
    label every document is kept.  Null hosts and paths are groups of their
    own.  A text without words (null, empty) has no marks against it.  A repeated
    label counts once for each time.
    """
    docs = docs.drop("text_quality", "quality", "kept")
    classifier = TextClassifier(labelled_sample(docs, labels))
    rates = site_rates(classifier.estimate(docs.select("text", host.alias("host"), path.alias("path"))))
    rates = rates.withColumnsRenamed({"host": "host_", "path": "path_"})
    estimated = classifier.estimate(docs.withColumns({"_host": host, "_path": path}))
    keys = estimated["_host"].eqNullSafe(rates["host_"]) & estimated["_path"].eqNullSafe(rates["path_"])
    odds = _log_odds(estimated["text_quality"]) + F.coalesce(rates["site_log_odds"], F.lit(0.0))
    quality = 1 / (1 + F.exp(-odds))
    return estimated.join(rates, keys, "left").select(
        *(estimated[c] for c in (*docs.columns, "text_quality")), quality.alias("quality"), (quality >= 0.5).alias("kept"))
