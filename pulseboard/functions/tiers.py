"""Creator size tiers by follower count."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pulseboard.functions.util import as_col

# Tier boundaries: below 1,000 followers SMALL (negative counts too), below
# 10,000 MEDIUM, otherwise LARGE; an unknown count is UNKNOWN.
SIZE_TIERS = ((1000, "SMALL"), (10000, "MEDIUM"))
TOP_TIER = "LARGE"
UNKNOWN_TIER = "UNKNOWN"


def creator_size(c, tiers=SIZE_TIERS, top=TOP_TIER, unknown=UNKNOWN_TIER) -> Column:
    """Label a follower count with its size tier, as a native expression."""
    followers = as_col(c)
    expr = F.when(followers.isNull(), F.lit(unknown))
    for bound, label in tiers:
        expr = expr.when(followers < bound, F.lit(label))
    return expr.otherwise(F.lit(top))


def creator_size_python(followers):
    """The same rule as plain Python, for cross-checks."""
    if followers is None:
        return UNKNOWN_TIER
    for bound, label in SIZE_TIERS:
        if followers < bound:
            return label
    return TOP_TIER
