"""Catalog tables: replacing the creator reporting table and checking its rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.operators import quality, summaries


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Drop and recreate a catalog table from ``df`` (Parquet files at ``path`` when given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def store_in_buckets(df: DataFrame, name: str, key: str, path: str, buckets: int) -> DataFrame:
    """Store ``df`` as a new catalog table at ``path``, in ``buckets`` buckets by ``key``.

    Tables with the same key and number of buckets join and group by that key
    without a shuffle.  Rows are dealt by bucket first, so each bucket is one
    file.  An existing table of that name is left alone and fails the call.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


@dataclass
class ReportingTable:
    """The loaded reporting table and the reports run against it."""
    table: DataFrame
    rejected: DataFrame
    violations: DataFrame
    top_ten: DataFrame
    average: DataFrame
    count: DataFrame


def load_reporting_table(spark: SparkSession, report: DataFrame, name: str,
                         path: str | None = None) -> ReportingTable:
    """Replace the creator reporting table with the rows that satisfy its rules.

    The rules are a non-null, unique ``creator_user_id`` and a non-null
    ``username``.  Rows breaking the not-null rules (the group of authors
    without a usable profile) are rejected and returned for inspection; the
    loaded table is then checked again so a key collision is reported rather
    than silently loaded.
    """
    ok = summaries.reporting_rows(report)
    rejected = report.where(F.col("creator_user_id").isNull() | F.col("username").isNull())
    table = replace_table(ok, name, path)
    return ReportingTable(
        table=table, rejected=rejected,
        violations=quality.constraint_violations(table, "creator_user_id", ["username"]),
        top_ten=summaries.top_creators(table, 10), average=summaries.creator_average(table),
        count=summaries.creator_count(table))
