"""Plan shapes that matter at scale."""

import os

from datadirs import data_root
from pulseboard.plans import models, quality, reports
from pulseboard.plans.exports import Exports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_is_native_and_has_no_cartesian_product(spark):
    p = plan(Exports(spark, os.path.join(data_root(), "sf0.001")).activity)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scans_read_only_needed_columns_and_push_filters(spark):
    df = quality.raw_category_filter(spark, os.path.join(data_root(), "sf0.001"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Technology)]" in p
    assert "title" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_does_not_sort_everything(spark):
    p = plan(reports.top_posts(spark, os.path.join(data_root(), "sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_dedup_is_a_partial_aggregate(spark):
    p = plan(Exports(spark, os.path.join(data_root(), "sf0.001")).clean_engagement)
    assert "WindowGroupLimit" in p and "Partial" in p


def test_no_query_cross_joins(spark):
    base = os.path.join(data_root(), "sf0.001")
    for fn in (reports.category_share, quality.summary_reconciliation, models.approx_post_score_quantiles):
        p = plan(fn(spark, base))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_profile_join_is_dropped_when_no_profile_column_is_read(spark):
    ex = Exports(spark, os.path.join(data_root(), "sf0.001"))
    assert "LeftOuter" not in plan(reports.S.category_summary(ex.activity))
    assert "LeftOuter" in plan(reports.S.creator_summary(ex.activity))


def test_cubes_copy_sums_and_not_reactions(spark):
    for report in (reports.engagement_cube, reports.category_region_matrix):
        p = plan(report(spark, os.path.join(data_root(), "sf0.001")))
        below = p[p.index("Expand"):]
        assert "HashAggregate" in below[:below.index("Join")]
