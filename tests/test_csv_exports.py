from pulseboard.plans import publishing
from pulseboard.sources.raw_csv import csv_export
from pulseboard.sources.tables import ENGAGEMENT_SCHEMA, POSTS_SCHEMA


def test_csv_export_keeps_nulls_quotes_and_line_breaks_and_sets_malformed_aside(spark, tmp_path):
    # Made-up exports, some of them malformed.
    (tmp_path / "posts").mkdir()
    (tmp_path / "posts" / "a.csv").write_text(
        ",".join(POSTS_SCHEMA.fieldNames()) + '\nP1,U1," News ",,12,,"","a ""b"", c\nd"\nP2,U1\nP3,U2,x,y,many,,,t\n')
    good, bad = csv_export(spark, str(tmp_path / "posts"), POSTS_SCHEMA)
    assert sorted(map(tuple, good.collect())) == [
        ("P1", "U1", " News ", None, 12, None, "", 'a "b", c\nd'), ("P3", "U2", "x", "y", None, None, None, "t")]
    assert [(r.file_name, r.raw_text.strip()) for r in bad.collect()] == [("a.csv", "P2,U1")]
    assert len(good.select("post_id").collect()) == 2


def test_partition_profile_counts_empty_partitions(spark):
    from pulseboard.operators.quality import partition_profile
    rows = [r.rows for r in partition_profile(spark.range(3).repartition(5)).collect()]
    assert len(rows) == 5 and sum(rows) == 3


def test_left_out_rows_are_written_as_delivered(spark):
    from pulseboard.operators.cleaning import ENGAGEMENT_REQUIRED, left_out_rows
    rows = [("E1", "P1", "like", "2", None, None)] * 3 + [("E1", "P1", "like", "1", None, None), (None, "P1", "like", "1", None, None)]
    left = left_out_rows(spark.createDataFrame(rows, ENGAGEMENT_SCHEMA), ENGAGEMENT_REQUIRED, ["post_id"])
    assert sorted((r.outcome, r.engagement_value) for r in left.collect()) == [("incomplete", "1")] + [("repeated", "2")] * 3
