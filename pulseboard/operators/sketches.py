"""Approximate answers with bounded error: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = HLL_LG_K) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (exact for small sets in practice)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def approx_distinct_by(df: DataFrame, group: str, column: str, alias: str,
                       lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group, the approximate number of distinct non-null values of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(group).agg(
        approx_distinct(column, lg_k).alias(alias))


def approx_quantiles_by(df: DataFrame, group: str, value: str,
                        probabilities=(0.5, 0.9), names=("p50", "p90"),
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value`` (one pass, mergeable)."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
    return out.select(group, "posts", *[F.col("_q")[i].cast("bigint").alias(n)
                                        for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, threshold: float = 0.01, k: int = 1000) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, found in one pass with bounded memory.

    Uses Spark's frequent-items sketch with at least ``k`` counters.  An
    estimate never falls below the true count and exceeds it by at most
    3.5 / k of all rows.  Every key with count >= threshold * N is reported.
    """
    known = df.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull())
    found = known.agg(F.count(F.lit(1)).alias("_rows"), F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(k)).alias("_top"))
    return (found.select("_rows", F.inline("_top")).select(F.col("item").alias(key), F.col("count").cast("bigint").alias("est_reactions"), "_rows")
            .where(F.col("est_reactions") >= F.lit(threshold) * F.col("_rows")).drop("_rows"))


def _unit_hash(seed: int, key: str) -> Column:
    """A reproducible pseudo-random number in [0, 1) per key (independent of partitioning)."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float = 0.1,
                      fractions: Mapping[str, float] | None = None, seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    The draw is a hash of (seed, key), so the same seed and rows give the same
    sample on any cluster layout, and each key is kept at most once.
    Strata missing from ``fractions`` use ``fraction``.
    """
    p = F.lit(fraction)
    if fractions:
        p = None
        for value, frac in fractions.items():
            p = (F.when(F.col(stratum) == value, F.lit(frac)) if p is None
                 else p.when(F.col(stratum) == value, F.lit(frac)))
        p = p.otherwise(F.lit(fraction))
    return df.where(_unit_hash(seed, key) < p)
