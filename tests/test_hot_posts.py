"""A post with a large share of the reactions must not end in one task."""

import os

import pytest

from datadirs import data_root
from pulseboard.plans import behaviour, quality, reports


@pytest.mark.parametrize("report", [
    reports.category_summary, reports.region_summary, reports.engagement_cube, behaviour.hour_of_day_activity,
    behaviour.reactor_activity, quality.unmatched_references], ids=lambda f: f.__name__)
def test_skewed_join_is_split(spark, report):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        df = report(spark, os.path.join(data_root(), "sf0.1"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, "no join was split"
    finally:
        for key in conf:
            spark.conf.unset(key)
