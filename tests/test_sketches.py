import math
from collections import Counter

from pyspark.sql import functions as F

from pulseboard.operators import sketches


def test_heavy_hitters_bounds_against_exact_counts(spark):
    # One hot key holds a third of the rows; the rest are heavy-tailed.
    keys = ["hot"] * 3000 + [f"k{i % 97}" for i in range(4000)] + [f"u{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "post_id string").repartition(7)
    n = len(keys)
    exact = Counter(keys)
    got = {r.post_id: r.est_reactions for r in sketches.heavy_hitters(df, "post_id", 0.01, k=50).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert est >= exact[key]
        assert est - exact[key] <= 3.5 * n / 50
        assert exact[key] >= 0.01 * n - 3.5 * n / 50


def test_heavy_hitters_near_the_threshold(spark):
    # Made-up counts: 90 keys just above or below 1% of all rows, and a long tail.
    counts = {f"P{i}": 950 + i * 2 for i in range(90)} | {f"rare{i}": 1 for i in range(6000)}
    df = spark.createDataFrame(list(counts.items()), "post_id string, n int").select(
        "post_id", F.explode(F.sequence(F.lit(1), "n")).alias("n")).repartition(5)
    total = sum(counts.values())
    got = {r.post_id: r.est_reactions for r in sketches.heavy_hitters(df, "post_id", 0.01, k=1000).collect()}
    assert {key for key, n in counts.items() if n >= 0.01 * total} <= got.keys()
    assert all(counts[key] <= est <= counts[key] + 0.0035 * total for key, est in got.items())


def test_stratified_sample_is_reproducible_and_within_bounds(spark):
    rows = [(f"E{i}", ["LIKE", "COMMENT", "SHARE", "SAVE"][i % 7 % 4]) for i in range(20000)]
    df = spark.createDataFrame(rows, "engagement_id string, engagement_type string")
    a = sketches.stratified_sample(df, "engagement_type", "engagement_id", 0.1, seed=5)
    b = sketches.stratified_sample(df.repartition(5), "engagement_type", "engagement_id", 0.1, seed=5)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    totals = Counter(t for _, t in rows)
    kept = Counter(r.engagement_type for r in a.collect())
    for t, n in totals.items():
        assert abs(kept[t] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_per_stratum_fractions(spark):
    df = spark.createDataFrame([(f"E{i}", "A" if i % 2 else "B") for i in range(4000)], "id string, t string")
    kept = Counter(r.t for r in sketches.stratified_sample(df, "t", "id", 0.0, {"A": 1.0}).collect())
    assert kept == Counter({"A": 2000})


def test_approx_distinct_is_close(spark):
    df = spark.createDataFrame([(f"g{i % 3}", f"u{i % 5000}") for i in range(30000)] + [("small", "x")],
                               "g string, u string")
    got = {r.g: r.n for r in sketches.approx_distinct_by(df, "g", "u", "n").collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("u").alias("n")).collect()}
    assert got["small"] == 1
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    values = [i * i % 1009 for i in range(5000)]
    df = spark.createDataFrame([("c", v) for v in values], "category string, post_score bigint")
    row = sketches.approx_quantiles_by(df, "category", "post_score").first()
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90)):
        lo, hi = ordered[max(0, int(q * n - 0.01 * n))], ordered[min(n - 1, int(q * n + 0.01 * n))]
        assert lo <= got <= hi
    assert row.posts == n
