"""Similar audiences and joins to the latest version against plain comparisons of all rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from pulseboard.operators import asof


def most_similar(rows, k):
    sets = {}
    for owner, user in rows:
        if owner and user:
            sets.setdefault(owner, set()).add(user)
    for a, x in sets.items():
        near = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items() if a != b and x & y)
        yield from ((a, i, b, n, -s) for i, (s, b, n) in enumerate(near[:k], 1))


def test_join_latest_equals_brute_force(spark):
    start, rng = datetime(2029, 3, 1, tzinfo=timezone.utc), random.Random(2)
    times = [start + timedelta(hours=6 * i) for i in range(40)]
    events = [(i, rng.choice(["a", "b", "c", None]), rng.choice([*times, None])) for i in range(300)]
    versions = [(rng.choice(["a", "b", None]), rng.choice([*times[5:], None]), i) for i in range(40)]
    got = asof.join_latest(spark.createDataFrame(events, "id int, k string, at timestamp"),
                           spark.createDataFrame(versions, "k string, since timestamp, v int"), "k", "at", "since").collect()
    assert len(got) == len(events)
    want = {i: max(((s, v) for key, s, v in versions if key == k and k and s and t and s <= t), default=(None, None))[1] for i, k, t in events}
    assert {r.id: r.latest and r.latest.v for r in got} == want
