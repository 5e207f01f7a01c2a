"""File sinks: CSV and Parquet outputs that replace a folder, and read-back checks.

CSV is written so that it reads back identically: padding is kept (Spark
trims by default), null is written as ``\\N`` so that it stays distinct from
the empty string (written as ``""``), quotes are doubled as in RFC 4180, and
the reader accepts quoted line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

# Writer and reader options for a lossless CSV round trip of text columns.
CSV_WRITE_OPTIONS = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N", "quote": '"', "escape": '"',
}
CSV_READ_OPTIONS = {
    "header": "true", "nullValue": "\\N", "quote": '"', "escape": '"', "multiLine": "true",
    "mode": "FAILFAST",
}


def layout(df: DataFrame, files: int | None, shuffle: bool) -> DataFrame:
    if files is None:
        return df
    # coalesce merges partitions without a shuffle (for small summaries);
    # repartition spreads rows evenly over exactly ``files`` parts.
    return df.repartition(files) if shuffle else df.coalesce(files)


def write_csv(df: DataFrame, path: str, files: int | None = None, shuffle: bool = False) -> None:
    """Replace ``path`` with CSV parts (with a header), optionally fixing the number of files."""
    layout(df, files, shuffle).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema (no inference pass)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, files: int | None = None, shuffle: bool = True,
                  partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with Parquet parts; with ``partition_by`` only the written partitions
    are replaced when the session uses dynamic partition overwrite."""
    writer = layout(df, files, shuffle).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def count_files(spark: SparkSession, path: str, suffix: str) -> int:
    """Number of data files with the given suffix directly below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for st in fs.listStatus(hpath) if st.getPath().getName().endswith(suffix))


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """How often each table has every different row (nulls equal): ``_expected`` and ``_actual`` times.

    Each table stands once in the plan, and its rows are counted before the
    shuffle.  Spark finds a kept table with grouping sets only where it stands
    first in a plan; for a second use it would be computed anew.
    """
    both = expected.withColumn("_is_actual", F.lit(False)).union(actual.withColumn("_is_actual", F.lit(True)))
    return both.groupBy(*expected.columns).agg(
        F.count_if(~F.col("_is_actual")).alias("_expected"), F.count_if("_is_actual").alias("_actual"))


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-free fingerprint of a table: row count and two 64-bit row-hash sums.

    Equal multisets give equal fingerprints; a single aggregate pass with no
    shuffle of the rows, so comparing large tables costs one scan each.
    """
    # Row hashes skip nulls; the null flags tell where they stood.
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    h1 = F.xxhash64(F.lit(17), *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(91), *cols).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h1), F.lit(0)).alias("h1"),
                  F.coalesce(F.sum(h2), F.lit(0)).alias("h2"))


def compare_tables(name: str, expected: DataFrame, actual: DataFrame, exact: bool = True,
                   label: str = "summary") -> DataFrame:
    """One row (label, rows_written, rows_read, matches) comparing two tables as multisets.

    ``exact`` counts the copies of every row on both sides (a shuffle of the
    different rows); otherwise the order-free fingerprints are compared in one scan each.
    """
    if exact:
        def total(column):
            return F.coalesce(F.sum(column), F.lit(0))

        return multiset_difference(expected, actual).agg(
            total("_expected").alias("rows_written"), total("_actual").alias("rows_read"),
            (F.count_if(F.col("_expected") != F.col("_actual")) == 0).alias("matches")).select(F.lit(name).alias(label), "*")
    fp = [F.struct("rows", "h1", "h2")]
    same = fingerprint(expected).select(*fp).scalar() == fingerprint(actual).select(*fp).scalar()
    written = expected.select(F.count(F.lit(1))).scalar()
    read = actual.select(F.count(F.lit(1))).scalar()
    return expected.sparkSession.range(1).select(
        F.lit(name).alias(label), written.alias("rows_written"), read.alias("rows_read"),
        same.alias("matches"))
