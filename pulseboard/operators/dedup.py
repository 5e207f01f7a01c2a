"""Keyed deduplication with a repeatable survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 descending: Sequence[str] = (), as_aggregate: bool = False) -> DataFrame:
    """Keep one row per key: the first by ``order`` ascending, nulls last.

    Columns named in ``descending`` sort high to low (still nulls last).
    ``as_aggregate`` plans the same result as a grouped ``min`` over a struct:
    slower than the window, but the optimizer then knows the keys are unique,
    so a later left join to this table is dropped from queries that use none
    of its columns.

    Columns outside ``keys`` and ``order`` break remaining ties, so the
    survivor never depends on how the data is partitioned.  Strings compare
    by code point.  Spark plans ``row_number() == 1`` as a window group limit
    that already keeps a single row per key inside each task before the
    shuffle, so copies of a key (however many) cost one row each on the wire.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if as_aggregate:
        return _first_by_aggregate(df, keys, [*order, *rest], descending)
    w = Window.partitionBy(*keys).orderBy(*[
        F.desc_nulls_last(c) if c in descending else F.asc_nulls_last(c) for c in [*order, *rest]])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def nulls_last(order: Sequence[str]) -> list[Column]:
    """Fields of a struct that sorts by ``order`` with nulls last; the i-th value is field ``_v<i>``."""
    return [field for i, c in enumerate(order)
            for field in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}"))]


def _first_by_aggregate(df: DataFrame, keys: list[str], order: list[str],
                        descending: Sequence[str]) -> DataFrame:
    if descending:
        raise ValueError("the aggregate form sorts ascending only")
    out = df.groupBy(*keys).agg(F.min(F.struct(*nulls_last(order))).alias("_w"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_w._v{order.index(c)}").alias(c)
                        for c in df.columns])
