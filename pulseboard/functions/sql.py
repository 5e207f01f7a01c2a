"""The cleaning rules for numbers, times and labels as functions that SQL can call.

``register`` adds them to a session as temporary SQL functions.  Spark puts
their bodies in place of each call, so they cost what the written-out
expression costs.  All of them give null for null and for text that they
can't read, and none of them fails.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulseboard.functions.numbers import INTEGER_TEXT
from pulseboard.functions.times import TIMESTAMP_FORMATS, digits_form


def _time_case(fmt: str) -> str:
    return f"WHEN value RLIKE r'{digits_form(fmt)}' THEN try_to_timestamp(value || ' UTC', '{fmt} VV')"


SQL_FUNCTIONS = {
    # 'N/A', '1.2K', '12,500' and '' are null; ' 7 ' is 7
    "clean_number": ("INT", f"CASE WHEN btrim(value, ' ') RLIKE r'{INTEGER_TEXT}' "
                            "THEN try_cast(btrim(value, ' ') AS INT) END"),
    # slash dates are read day first, all times are UTC
    "clean_time": ("TIMESTAMP", f"CASE {' '.join(map(_time_case, TIMESTAMP_FORMATS))} END"),
    # ' music ' is 'MUSIC'
    "clean_label": ("STRING", "upper(btrim(value, ' '))"),
}


def register(spark: SparkSession) -> None:
    """Make ``clean_number``, ``clean_time`` and ``clean_label`` callable in this session's SQL."""
    for name, (kind, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS {kind} RETURN {body}")
