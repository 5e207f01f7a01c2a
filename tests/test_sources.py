import pytest
from pyspark.sql import types as T

from pulseboard.functions.numbers import cast_int_strict
from pulseboard.operators.quality import partition_profile, row_counts, schema_profile
from pulseboard.sources import raw_csv


def write_text(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_infer_and_declared_csv(spark, tmp_path):
    # A made-up raw users export with one row that does not fit the schema.
    path = write_text(tmp_path / "users.csv",
                      "user_id,followers_count\nU1,10\nU2,\nU3,N/A\nU4,5,extra\n")
    inferred = raw_csv.csv_scan_infer(spark, path)
    assert dict(inferred.dtypes)["followers_count"] == "string"      # one 'N/A' makes it text
    schema = T.StructType([T.StructField("user_id", T.StringType()),
                           T.StructField("followers_count", T.IntegerType())])
    good, bad = raw_csv.csv_scan_declared(spark, path, schema)
    assert sorted(good.collect()) == [("U1", 10), ("U2", None)]
    assert sorted(r.raw_line for r in bad.collect()) == ["U3,N/A", "U4,5,extra"]


def test_strict_cast_fails_on_dirty_text(spark):
    df = spark.createDataFrame([("5",), ("N/A",)], "v string")
    assert df.limit(1).select(cast_int_strict("v")).first()[0] == 5
    with pytest.raises(Exception):
        df.select(cast_int_strict("v")).collect()


def test_profiles_and_counts(spark):
    df = spark.createDataFrame([("a", None), ("a", 1), (None, 2)], "s string, n int")
    rows = {r.column_name: r for r in schema_profile(df, "t").collect()}
    assert rows["s"].null_count == 1 and rows["n"].null_count == 1 and rows["n"].data_type == "int"
    assert rows["s"].column_position == 1 and rows["s"].row_count == 3
    assert row_counts({"t": df, "u": df.limit(1)}).collect() == [("t", 3), ("u", 1)]
    assert sum(r.rows for r in partition_profile(df.repartition(2)).collect()) == 3
