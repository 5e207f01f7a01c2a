import datetime as dt
import random

from pulseboard.operators import overlap
from pulseboard.operators.occupancy import peak_open_per_day

DAY = dt.timedelta(days=1)
DDL = "category string, reactor_id string, engagement_score int, timestamp string"


def brute_peaks(intervals):
    spans = [(a, b) for a, b in intervals if a and b and a < b]
    out = []
    day = min((a for a, _ in spans), default=dt.datetime.max).replace(hour=0, minute=0, second=0, microsecond=0)
    while any(b > day for _, b in spans):
        touched = [(a, b) for a, b in spans if a < day + DAY and b > day]
        moments = sorted({max(a, day) for a, _ in touched})
        counts = [(sum(a <= m < b for a, b in touched), m) for m in moments]
        if counts:
            peak = max(n for n, _ in counts)
            out.append((day.date(), len(touched), peak, next(m for n, m in counts if n == peak)))
        day += DAY
    return out


def peaks(spark, intervals):
    df = spark.createDataFrame(intervals, "session_start timestamp, session_end timestamp")
    return sorted(tuple(r) for r in peak_open_per_day(df).collect())


def test_peaks_equal_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2029, 3, 1)
    intervals = []
    for _ in range(300):
        start = base + dt.timedelta(minutes=10 * rng.randrange(6 * 24 * 5))
        intervals.append((start, start + dt.timedelta(minutes=10 * rng.choice([0, 1, 3, 3, 3, 50, 200]))))
    long = [(base + 8 * DAY, base + 11 * DAY), (base + 14 * DAY - dt.timedelta(hours=1), base + 14 * DAY), (None, base), (base, None)]
    assert peaks(spark, intervals + long) == brute_peaks(intervals + long)


def test_touching_intervals_are_not_open_together(spark):
    t = dt.datetime(2029, 3, 1, 23)
    assert peaks(spark, [(t, t + DAY / 24), (t + DAY / 24, t + DAY / 12)]) == [
        (dt.date(2029, 3, 1), 1, 1, t), (dt.date(2029, 3, 2), 1, 1, dt.datetime(2029, 3, 2))]
    assert peaks(spark, []) == []


def test_audience_overlap_of_any_range(spark):
    # Made-up audiences: users 0-29999 react to A, every third of 0-44999 to B, user 1 to C a month later.
    rows = spark.range(30000).selectExpr("'A' AS category", "concat('U', id) AS reactor_id", "1 AS engagement_score",
                                         "concat('2029-01-0', 1 + id % 9, ' 10:00:00') AS timestamp")
    rows = rows.union(rows).union(spark.range(0, 45000, 3).selectExpr("'B'", "concat('U', id)", "2", "'02/01/2029 10:00'"))
    odd = [("C", "U1", 1, "2029-02-01 00:00:00"), ("C", None, 1, "2029-01-01 00:00:00"), ("C", "U2", 0, "2029-01-01 00:00:00"),
           ("C", "U3", 1, "soon")]
    daily = overlap.daily_audiences(rows.union(spark.createDataFrame(odd, DDL))).cache()
    ranges = spark.sql("SELECT date'2029-01-01' AS range_start, date'2029-01-31' AS range_end "
                       "UNION ALL SELECT date'2029-01-03', date'2029-01-09' UNION ALL SELECT date'2029-01-09', date'2029-02-01'")
    found = {(r.range_start.day, r.category_a, r.category_b): r for r in overlap.audience_overlap(daily, ranges).collect()}
    assert set(found) == {(1, "A", "B"), (9, "A", "C")}
    pair = found[1, "A", "B"]
    for got, exact in zip(pair[4:], (30000, 15000, 35000, 10000, 20000)):
        assert abs(got - exact) <= 0.05 * 35000
    assert found[9, "A", "C"].audience_b == 1
