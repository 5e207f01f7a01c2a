"""Reading raw CSV exports as delivered by the platform's application systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
# Stands for a quoted empty field while reading, where an unquoted one is null.
_EMPTY = "\x00"


def csv_scan_infer(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and inferred column types; empty fields become null.

    Inference costs an extra pass over the files and one stray value (such as
    'N/A') turns a numeric column into text, so prefer ``csv_scan_declared``.
    """
    return spark.read.options(header="true", inferSchema="true").csv(path)


def csv_scan_declared(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV with a declared schema; return (good rows, malformed rows).

    Rows that do not fit the schema (wrong field count, a value that is not
    of its column's type) are kept aside with their raw text (``raw_line``,
    next to whatever fields did parse) instead of failing the job or being
    silently nulled.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    df = (spark.read.schema(with_corrupt)
          .options(header="true", mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN)
          .csv(path))
    # Spark requires the corrupt-record column to be materialised before it is filtered on.
    df = df.withColumn("_bad", F.col(CORRUPT_COLUMN).isNotNull())
    good = df.where(~F.col("_bad")).select(*schema.fieldNames())
    bad = df.where(F.col("_bad")).select(F.col(CORRUPT_COLUMN).alias("raw_line"), *schema.fieldNames())
    return good, bad


def csv_export(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read a folder of exported CSV files; return (records, malformed records).

    An unquoted empty field is null and ``""`` is empty text.  Quoted fields
    may hold commas, doubled quotes and line breaks.  A record without exactly
    the schema's number of fields is malformed and kept as file_name and
    raw_text, next to what fields it has.  A value that does not fit its column's type becomes null.
    Spark refuses to count the records of raw files alone: write them first.
    """
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*schema.fieldNames(), CORRUPT_COLUMN]])
    df = (spark.read.schema(text).options(header="true", multiLine="true", escape='"', nullValue="", emptyValue=_EMPTY,
                                          mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN).csv(path)
          .select("*", F.col("_metadata.file_name").alias("_file")))
    values = [F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).try_cast(f.dataType).alias(f.name)
              for f in schema.fields]
    malformed = F.col(CORRUPT_COLUMN).isNotNull()
    return (df.where(~malformed).select(*values),
            df.where(malformed).select(F.col("_file").alias("file_name"), F.col(CORRUPT_COLUMN).alias("raw_text"), *values))
