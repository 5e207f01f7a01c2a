"""Inspection and data-quality operators over the raw exports.

Every audit is a grouped aggregate with a map-side partial step; none of
them collects rows to the driver, and per-column profiles are computed in a
single pass over a table no matter how many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pulseboard.operators.joins import splittable
from pulseboard.functions.numbers import is_invalid_int
from pulseboard.functions.text import NULL_TOKENS, normalize_label, null_if_token
from pulseboard.functions.times import parse_event_time, parse_join_date


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, stored type, the table's row count and the column's nulls.

    Only real nulls count; blank text and tokens such as 'N/A' do not.
    """
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                     for i, c in enumerate(df.columns)])
    per_column = [F.struct(F.lit(f.name).alias("column_name"),
                           F.lit(i + 1).alias("column_position"),
                           F.lit(f.dataType.simpleString()).alias("data_type"),
                           F.col(f"_n{i}").cast("bigint").alias("null_count"))
                  for i, f in enumerate(df.schema.fields)]
    return (stats.select(F.col("_rows").cast("bigint").alias("row_count"),
                         F.inline(F.array(*per_column)))
            .select(F.lit(table_name).alias("table_name"), "column_name", "column_position",
                    "data_type", "row_count", "null_count"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    return _union(parts)


def filter_exact(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals the value exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """A repeatable head: the first n rows by the given columns (default all), nulls first.

    Planned as a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    cols = list(order_by or df.columns)
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)


def normalize_nulls(df: DataFrame, columns: Sequence[str] | None = None,
                    tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn null tokens and blank text into real nulls in the string columns.

    Other values keep their padding; applying it twice equals applying it once.
    """
    targets = columns or [f.name for f in df.schema.fields
                          if f.dataType.simpleString() == "string"]
    return df.withColumns({c: null_if_token(c, tokens) for c in targets})


def invalid_values(checks: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Per (table, column): values present, and present values that fail their target type.

    ``checks`` holds (table_name, column_name, table, target) with target one of
    'int', 'timestamp' or 'date'.
    """
    parsers = {
        "int": lambda c: is_invalid_int(c),
        "timestamp": lambda c: F.col(c).isNotNull() & parse_event_time(c).isNull(),
        "date": lambda c: F.col(c).isNotNull() & parse_join_date(c).isNull(),
    }
    by_table: dict[str, list[tuple[str, str]]] = {}
    frames: dict[str, DataFrame] = {}
    for table, column, df, target in checks:
        by_table.setdefault(table, []).append((column, target))
        frames[table] = df
    parts = []
    for table, cols in by_table.items():
        stats = frames[table].agg(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.count(F.col(c)).cast("bigint").alias("present"),
                     F.count_if(parsers[t](c)).cast("bigint").alias("invalid")).alias(f"_c{i}")
            for i, (c, t) in enumerate(cols)])
        parts.append(stats.select(F.inline(F.array(*[F.col(f"_c{i}") for i in range(len(cols))])))
                     .select(F.lit(table).alias("table_name"), "column_name", "present", "invalid"))
    return _union(parts)


def label_variants(tables: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Raw spellings behind each normalised label, with their row counts (nulls excluded).

    ``tables`` pairs each table with its label columns; each table is read
    once, its label columns unpivoted into (column_name, raw) rows.
    """
    parts = []
    for df, columns in tables:
        pairs = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
            for c in columns])))
        parts.append(pairs.where(F.col("raw").isNotNull()).groupBy(
            "column_name", normalize_label("raw").alias("normalised"), "raw").agg(
            F.count(F.lit(1)).alias("rows")))
    return _union(parts)


def _copies(df: DataFrame) -> DataFrame:
    """Distinct whole rows with how often each occurs (nulls equal to nulls)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_audit(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys that occur more than once, their copies and whether the copies disagree.

    Whole rows are first collapsed to distinct versions with counts, so the
    second aggregate only sees one row per version of a key.
    """
    per_key = _copies(df).groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
    return per_key.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "copies",
        "distinct_versions", (F.col("distinct_versions") > 1).alias("conflicting"))


def unmatched(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
              child_id: str, kind: str) -> DataFrame:
    """Child rows whose reference matches no parent row (an anti-join)."""
    keys = splittable(parent.select(F.col(parent_key).alias("_parent_key")), "_parent_key")
    return (child.join(keys, F.col(child_key) == F.col("_parent_key"), "left_anti")
            .select(F.lit(kind).alias("kind"), F.col(child_id).alias("child_id"),
                    F.col(child_key).alias("parent_id")))


def defect_counts(df: DataFrame, table_name: str, key: str, required: Sequence[str],
                  orphan_ref: tuple[str, DataFrame, str] | None = None) -> DataFrame:
    """Defect counts of one raw export: missing_required, repeated_key, exact_copy, orphan.

    The first three come from one chain over the table: whole rows are
    collapsed to distinct versions with counts, versions to keys, keys to one
    row.  ``orphan_ref`` is (column, parent table, parent key); null
    references are not orphans.
    """
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    versions = _copies(df).withColumn("_missing", F.when(missing, F.col("_copies")).otherwise(0))
    per_key = versions.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                        F.count(F.lit(1)).alias("_versions"),
                                        F.sum("_missing").alias("_missing"))
    totals = per_key.agg(
        F.struct(F.lit("missing_required").alias("check"),
                 F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("rows")).alias("a"),
        F.struct(F.lit("repeated_key").alias("check"),
                 F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0))
                 .cast("bigint").alias("rows")).alias("b"),
        F.struct(F.lit("exact_copy").alias("check"),
                 F.coalesce(F.sum(F.col("_rows") - F.col("_versions")), F.lit(0))
                 .cast("bigint").alias("rows")).alias("c"))
    parts = [totals.select(F.inline(F.array("a", "b", "c")))]
    if orphan_ref is not None:
        column, parent, parent_key = orphan_ref
        # Counted first, so that rows with the same reference reach the join as one.
        refs = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
        known = parent.select(F.col(parent_key).alias("_known")).distinct()
        orphans = refs.join(known, F.col("_ref") == F.col("_known"), "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"))
                     .select(F.lit("orphan").alias("check"), "rows"))
    return _union(parts).select(F.lit(table_name).alias("table_name"), "check", "rows")


def constraint_violations(report: DataFrame, key: str = "creator_user_id",
                          not_null: Sequence[str] = ("username",)) -> DataFrame:
    """Violation counts per rule: key not null, key unique, and each not-null column.

    One grouped aggregate by key and one final row, reading the report once.
    """
    per_key = report.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(not_null)])
    rules = [F.struct(F.lit("key_not_null").alias("rule"),
                      F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("violations")),
             F.struct(F.lit("key_unique").alias("rule"),
                      F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                                 F.lit(0)).cast("bigint").alias("violations"))]
    rules += [F.struct(F.lit(f"{c}_not_null").alias("rule"),
                       F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).cast("bigint").alias("violations"))
              for i, c in enumerate(not_null)]
    return per_key.agg(F.array(*rules).alias("_r")).select(F.inline("_r"))


def reconcile_totals(activity: DataFrame, groupings: Mapping[str, Sequence[str]],
                     score: str = "engagement_score") -> DataFrame:
    """Total score and row count of activity and of each summary it feeds.

    ``groupings`` maps a summary name to its grouping columns.  All summaries
    come from one aggregate over grouping sets, so activity is read once; the
    summary totals are then compared with activity's (``matches``).
    """
    names = list(groupings)
    columns = sorted({c for cols in groupings.values() for c in cols})
    sets = activity.groupingSets([[]] + [list(groupings[n]) for n in names], *columns).agg(
        F.grouping_id().alias("_g"), F.sum(score).cast("bigint").alias("_total"),
        F.count(F.lit(1)).alias("_rows"))
    width = len(columns)

    def gid(cols):
        return sum(1 << (width - 1 - columns.index(c)) for c in columns if c not in cols)
    label = F.lit(None).cast("string")
    for n in names:
        label = F.when(F.col("_g") == gid(groupings[n]), F.lit(n)).otherwise(label)
    label = F.when(F.col("_g") == gid([]), F.lit("activity")).otherwise(label)
    per_source = sets.groupBy(label.alias("source")).agg(
        F.sum("_total").cast("bigint").alias("total"),
        F.when(F.first(F.col("_g") == gid([])), F.sum("_rows")).otherwise(F.count(F.lit(1)))
        .cast("bigint").alias("rows"))
    # One row per source: bounded by the number of summaries.
    one = per_source.agg(F.collect_list(F.struct("source", "total", "rows")).alias("_s"),
                         F.max(F.when(F.col("source") == "activity", F.col("total"))).alias("_a"))
    return one.select(F.inline("_s"), "_a").select(
        "source", "total", "rows", F.col("total").eqNullSafe(F.col("_a")).alias("matches"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows of every partition, empty ones included, to spot skew."""
    def count(batches):
        yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, batches))], pa.int64())], ["rows"])

    return df.select(df.columns[0]).mapInArrow(count, "rows long").select(F.spark_partition_id().alias("partition"), "rows")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
