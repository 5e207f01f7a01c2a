import datetime as dt

from pulseboard.operators import audience, timeline

# Made-up reactions of two users.
REACTIONS = [
    ("E1", "P1", "U1", "2029-01-01 00:00:00"),
    ("E2", "P2", "U1", "2029-01-01 00:29:59"),    # gap under 30 minutes: same session
    ("E3", "P2", "U1", "2029-01-01 00:59:59"),    # gap of exactly 30 minutes: new session
    ("E4", "P3", "U1", "yesterday"),              # unparsed: left out
    ("E5", "P1", "U2", "01/01/2029 00:10"),       # day-first text
    ("E6", "P1", None, "2029-01-01 00:00:00"),    # no reactor: left out
]


def reactions(spark):
    return spark.createDataFrame(REACTIONS, "engagement_id string, post_id string, user_id string, "
                                            "timestamp string")


def test_sessions_split_at_exactly_the_gap(spark):
    rows = sorted(timeline.reactor_sessions(reactions(spark)).collect())
    assert [(r.user_id, r.session_start, r.session_end, r.reactions, r.distinct_posts) for r in rows] == [
        ("U1", dt.datetime(2029, 1, 1, 0, 0), dt.datetime(2029, 1, 1, 0, 59, 59), 2, 2),
        ("U1", dt.datetime(2029, 1, 1, 0, 59, 59), dt.datetime(2029, 1, 1, 1, 29, 59), 1, 1),
        ("U2", dt.datetime(2029, 1, 1, 0, 10), dt.datetime(2029, 1, 1, 0, 40), 1, 1),
    ]


def test_burst_reactors(spark):
    rows = [(f"E{i}", "P1", "BOT", f"2029-01-01 00:00:{i:02d}") for i in range(12)]
    rows += [(f"F{i}", "P1", "BOT", f"2029-01-01 00:05:{i:02d}") for i in range(9)]
    rows += [(f"G{i}", "P1", "HUMAN", f"2029-01-01 0{i}:00:00") for i in range(5)]
    df = spark.createDataFrame(rows, "engagement_id string, post_id string, user_id string, timestamp string")
    out = [tuple(r) for r in timeline.burst_reactors(df).collect()]
    assert out == [("BOT", 1, 12, 21)]


def test_rolling_score_fills_missing_days(spark):
    daily = spark.createDataFrame(
        [(dt.date(2029, 1, 1), "A", 1, 5), (dt.date(2029, 1, 3), "A", 1, 2),
         (dt.date(2029, 1, 9), "A", 1, 1), (None, "A", 1, 100)],
        "event_date date, category string, events bigint, total_engagement_score bigint")
    rows = timeline.rolling_category_score(daily).orderBy("event_date").collect()
    assert len(rows) == 9
    assert [r.daily_score for r in rows] == [5, 0, 2, 0, 0, 0, 0, 0, 1]
    assert [r.score_7d for r in rows] == [5, 5, 7, 7, 7, 7, 7, 2, 3]


def test_mutual_pairs_and_fans(spark):
    rows = [("E%d" % i, "P%d" % (i % 3), r, a, 1) for i, (r, a) in enumerate(
        [("U1", "U2")] * 5 + [("U2", "U1")] * 2 + [("U3", "U1")] + [("U1", "U1")] * 2)]
    df = spark.createDataFrame(rows, "engagement_id string, post_id string, reactor_id string, "
                                     "author_id string, engagement_score int")
    pairs = [tuple(r) for r in audience.mutual_engagement_pairs(audience.interaction_edges(df)).collect()]
    assert pairs == [("U1", "U2", 5, 2)]
    fans = [(r.creator_id, r.fan_id, r.reactions) for r in audience.loyal_fans(df).collect()]
    assert fans == [("U2", "U1", 5)]
    own = [(r.user_id, r.reactions) for r in audience.self_engagement(df).collect()]
    assert own == [("U1", 2)]


def test_trending_top_k_per_hour(spark):
    rows = [(f"E{i}", f"P{i % 7}", "2029-01-01 05:%02d:00" % i, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "engagement_id string, post_id string, timestamp string, "
                                     "engagement_score int")
    out = timeline.trending_posts_hourly(df, k=5).orderBy("position").collect()
    assert [r.post_id for r in out] == ["P0", "P1", "P2", "P3", "P4"]
    assert [r.events for r in out] == [6, 6, 6, 6, 6]
    assert out[0].window_start == dt.datetime(2029, 1, 1, 5)


def brute_sessions(rows, gap_s=1800):
    out = []
    by_user = {}
    for _, post, user, ts in rows:
        by_user.setdefault(user, []).append((dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S"), post))
    for user, events in by_user.items():
        events.sort()
        start, last, posts, n = None, None, set(), 0
        for t, p in events:
            if last is not None and (t - last).total_seconds() >= gap_s:
                out.append((user, start, last + dt.timedelta(seconds=gap_s), n, len(posts)))
                start, posts, n = None, set(), 0
            start = start or t
            last, n = t, n + 1
            posts.add(p)
        out.append((user, start, last + dt.timedelta(seconds=gap_s), n, len(posts)))
    return sorted(out)


def test_sessions_match_brute_force_on_random_timelines(spark):
    import random
    rnd = random.Random(3)
    base = dt.datetime(2029, 3, 1)
    rows = []
    t = base
    for i in range(3000):                 # a bursting account with a long, dense timeline
        t += dt.timedelta(seconds=rnd.choice([1, 5, 60, 600, 1799, 1800, 1801, 3600]))
        rows.append((f"B{i}", f"P{rnd.randint(1, 20)}", "BOT", t.strftime("%Y-%m-%d %H:%M:%S")))
    for u in range(40):                   # ordinary users
        t = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        for i in range(rnd.randint(1, 30)):
            t += dt.timedelta(seconds=rnd.choice([30, 900, 1799, 1800, 7200]))
            rows.append((f"U{u}-{i}", f"P{rnd.randint(1, 20)}", f"U{u}", t.strftime("%Y-%m-%d %H:%M:%S")))
    df = spark.createDataFrame(rows, "engagement_id string, post_id string, user_id string, "
                                     "timestamp string").repartition(6)
    got = sorted(tuple(r) for r in timeline.reactor_sessions(df).collect())
    assert got == brute_sessions(rows)
    without_posts = timeline.reactor_sessions(df.drop("post_id"))
    assert sorted(tuple(r) for r in without_posts.collect()) == [r[:4] for r in got]
    assert "Join" not in without_posts._jdf.queryExecution().executedPlan().toString()


def test_reaction_latency_within_rank_error(spark):
    rows = []
    for i in range(500):
        minutes = (i * 37) % 1440
        rows.append(("P1", "MUSIC", "2029-01-01 00:00:00", f"E{i}", "LIKE" if i % 3 else "SHARE",
                     (dt.datetime(2029, 1, 1) + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")))
    rows.append(("P1", "MUSIC", "2029-01-01 00:00:00", "EX", "LIKE", "2028-12-31 23:00:00"))  # before creation
    rows.append(("P2", "MUSIC", "yesterday", "EY", "LIKE", "2029-01-01 01:00:00"))           # unparsed creation
    df = spark.createDataFrame(rows, "post_id string, category string, created_at string, "
                                     "engagement_id string, engagement_type string, timestamp string")
    got = {(r.category, r.engagement_type): r for r in timeline.reaction_latency(df).collect()}
    for t in ("LIKE", "SHARE"):
        values = sorted((i * 37) % 1440 for i in range(500) if (t == "LIKE") == bool(i % 3))
        n = len(values)
        row = got[("MUSIC", t)]
        assert row.reactions == n
        for q, v in ((0.5, row.median_minutes), (0.9, row.p90_minutes)):
            assert values[max(0, int(q * n) - 1)] <= v <= values[min(n - 1, int(q * n) + 1)]
