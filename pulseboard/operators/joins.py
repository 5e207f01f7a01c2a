"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def splittable(df: DataFrame, key: str) -> DataFrame:
    """``df`` for a join on ``key`` whose skewed partitions adaptive execution can split.

    It splits them only where both inputs come straight from a shuffle of the
    join's own.  A table that was just deduplicated or summed by the same text
    key would be joined in place instead; with the key computed anew, it is
    shuffled for the join.  Use it on the smaller side.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))


def balanced_join(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner join on the text column ``key`` that stays split when later steps group by it.

    Adaptive execution leaves a skewed partition whole if a later grouping by
    the key and more columns relies on all its rows being in one task.  The
    result's key is computed anew, so such a grouping first sums within each
    task and then shuffles the sums.
    """
    return splittable(big.join(splittable(small, key), key, "inner"), key)


def join_with_hot_keys(big: DataFrame, small: DataFrame, key: str, hot_keys: DataFrame,
                       how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, sending hot keys through a broadcast join.

    ``small`` must hold at most one row per key and ``hot_keys`` a bounded set
    of keys (for example the output of ``sketches.heavy_hitters``, at most
    1 / (threshold - error) keys).  Rows of ``big`` with a hot key join the
    broadcast slice of ``small`` for those keys - a table no larger than the
    hot-key set - so they are never shuffled to the one task that would own
    the key; all other rows take the ordinary shuffle join.  ``how`` is
    'inner' or 'left' (``big`` on the left); the result equals
    ``big.join(small, key, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_with_hot_keys supports inner and left joins")
    hot = F.broadcast(hot_keys.select(key).where(F.col(key).isNotNull()).distinct())
    small_hot = small.join(hot, key, "left_semi")
    big_hot = big.join(hot, key, "left_semi")
    big_cold = big.join(hot, key, "left_anti")
    return big_cold.join(small, key, how).unionByName(
        big_hot.join(F.broadcast(small_hot), key, how))


def look_up_spread(big: DataFrame, small: DataFrame, key: str, hot_keys: DataFrame, spread: str) -> DataFrame:
    """``big.join(small, key, "left")`` that reads ``big`` once and spreads the rows of hot keys over all tasks.

    For streams with state, whose skewed joins adaptive execution does not
    split.  ``small`` must hold at most one row per key and ``hot_keys`` a
    bounded set of keys.  Rows with a hot key find their values in a broadcast
    slice of ``small``; in the shuffle join the text column ``spread`` stands in
    for their key, and what it finds there is ignored.
    """
    values = [c for c in small.columns if c != key]
    hot = F.broadcast(hot_keys.select(key).distinct().join(small, key, "left").select(key, F.struct(*values).alias("_hot")))
    rows = big.join(hot, key, "left").withColumn("_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.col(spread)))
    found = rows.join(small.select(F.col(key).alias("_key"), F.struct(*values).alias("_found")), "_key", "left")
    value = F.when(F.col("_hot").isNotNull(), F.col("_hot")).otherwise(F.col("_found"))
    return found.select(*big.columns, *[value[c].alias(c) for c in values])
