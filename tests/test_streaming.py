import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixture_rows import ENGAGEMENT, ENGAGEMENT_DDL, POSTS, POSTS_DDL
from pulseboard.operators import cleaning
from pulseboard.sources import tables
from pulseboard.streaming import answers, engagement as stream, sessions


def write_part(spark, rows, folder, name, table="engagement", ddl=ENGAGEMENT_DDL):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "tmp_" + name))
    src = os.path.join(folder, "tmp_" + name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, table + ".parquet"), exist_ok=True)
    os.replace(os.path.join(src, part), os.path.join(folder, table + ".parquet", name + ".parquet"))


def test_clean_stream_survives_restart_without_loss_or_repeats(spark, tmp_path):
    base = str(tmp_path / "tables")
    write_part(spark, ENGAGEMENT[:6], base, "a")
    write_part(spark, ENGAGEMENT[6:10], base, "b")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    stream.start_clean_engagement(spark, base, sink, ck, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(sink).count()
    # A new file lands, repeating ids already seen (E1, E4) and adding new ones.
    write_part(spark, ENGAGEMENT[10:] + [ENGAGEMENT[0], ENGAGEMENT[5]], base, "c")
    stream.start_clean_engagement(spark, base, sink, ck, max_files_per_trigger=1).awaitTermination()
    out = spark.read.schema(stream.CLEAN_ENGAGEMENT_DDL).parquet(sink)
    batch = cleaning.clean_engagement(spark.createDataFrame(ENGAGEMENT, ENGAGEMENT_DDL))
    assert first > 0
    assert out.count() == out.select("engagement_id").distinct().count() == batch.count()
    # Identical complete copies give exactly the batch rows; E12's copies disagree,
    # so either complete copy may be kept.
    fixed = batch.where(F.col("engagement_id") != "E12")
    assert fixed.exceptAll(out.where(F.col("engagement_id") != "E12")).count() == 0


def test_totals_follow_the_kept_copy_in_any_order(spark, tmp_path):
    # Made-up copies that sort before the ones seen first: another type, then another post, then an unknown post.
    better = [("E12", "B1", "SHARE", "1", "A3", "2031-01-02 12:00:00"), ("E3", "B1", "like", "1", "A1", "2031-01-03 09:00:00")]
    unknown = [("E12", "A0", "like", "1", "A3", "2031-01-02 12:00:00")]
    parts = [ENGAGEMENT[:7] + ENGAGEMENT[13:14], ENGAGEMENT[7:], better, ENGAGEMENT[:3] + unknown]
    base, changes, hours = (str(tmp_path / n) for n in ("tables", "changes", "hours"))
    posts = cleaning.clean_posts(spark.createDataFrame(POSTS, POSTS_DDL))
    for i, part in enumerate(parts):
        write_part(spark, part, base, f"part{i}")
        stream.start_category_totals(spark, base, posts, changes, str(tmp_path / "ck")).awaitTermination()
        stream.start_hourly_category_windows(spark, base, posts, hours, str(tmp_path / "ck2")).awaitTermination()
        seen = spark.createDataFrame([r for p in parts[:i + 1] for r in p], ENGAGEMENT_DDL)
        scored = cleaning.clean_engagement(seen).join(posts, "post_id").where("engagement_score > 0")
        want = {r[0]: (r[1], r[2]) for r in scored.groupBy("category").agg(F.count("*"), F.sum("engagement_score")).collect()}
        got = stream.current_totals(spark, changes, ["category"]).collect()
        assert {r.category: (r.events, r.total_engagement_score) for r in got} == want
        hourly = stream.current_totals(spark, hours, ["window_start", "category"])
        assert hourly.agg(F.sum("events")).first()[0] == scored.where("timestamp != 'yesterday'").count()


def test_category_totals_stream_equals_batch(spark, tmp_path):
    base = str(tmp_path / "tables")
    same = [r for r in ENGAGEMENT if r[0] != "E12"]
    write_part(spark, same[:7], base, "a")
    write_part(spark, same[7:], base, "b")
    posts = cleaning.clean_posts(spark.createDataFrame(POSTS, POSTS_DDL))
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    stream.start_category_totals(spark, base, posts, changes, ck, max_files_per_trigger=1).awaitTermination()
    got = {r.category: r.total_engagement_score
           for r in stream.current_totals(spark, changes, ["category"]).collect()}
    assert got == {"MUSIC": 5, "FOOD": 7, "GAMES": 3, "": 1}


def test_hourly_windows_stream(spark, tmp_path):
    base = str(tmp_path / "tables")
    same = [r for r in ENGAGEMENT if r[0] != "E12"]
    write_part(spark, same, base, "a")
    posts = cleaning.clean_posts(spark.createDataFrame(POSTS, POSTS_DDL))
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    stream.start_hourly_category_windows(spark, base, posts, changes, ck).awaitTermination()
    rows = stream.current_totals(spark, changes, ["window_start", "category"]).collect()
    assert sum(r.events for r in rows) == 7          # E10's time does not parse
    assert all(r.window_start.minute == r.window_start.second == 0 for r in rows)


def test_comments_meet_replies_in_any_order_and_across_restarts(spark, tmp_path):
    # Made-up replies: R1 comes before its comment, R2 eight days late, R3's second copy names another comment.
    base, ddl = str(tmp_path / "tables"), "reply_id bigint, comment_id string, user_id string, replied_at string"
    reply_parts = [[(1, "C1", "A1", "2031-01-01 12:00:00"), (2, "C1", "A1", "2031-01-09 12:00:01"), (3, "C2", "A2", "2031-01-02 10:00:00")],
                   [(1, "C1", "A1", "2031-01-01 12:00:00"), (3, "C1", "A2", "02/01/2031 10:00"), (4, "C2", None, "2031-01-02 10:00:00")]]
    comment_parts = [[("C2", "B1", "comment", None, "A5", "2031-01-02 09:00:00"), ("C3", "B1", "comment", None, "A5", "2031-01-02 09:00:00")],
                     [("C1", "B1", " Comment ", None, "A5", "2031-01-01 12:00:00"), ("C3", "B0", "like", None, "A5", "2031-01-02 09:00:00"),
                      ("C4", "B1", "comment", None, "A5", "soon")]]
    logs = [str(tmp_path / n) for n in ("comments", "replies")]
    results = []
    for i in range(2):
        write_part(spark, comment_parts[i], base, f"c{i}")
        write_part(spark, reply_parts[i], base, f"r{i}", "comment_replies", ddl)
        answers.start_comments(spark, base, logs[0], logs[0] + "_checkpoint").awaitTermination()
        answers.start_replies(spark, base, logs[1], logs[1] + "_checkpoint").awaitTermination()
        found = answers.comment_answers(*map(spark.read.parquet, logs)).collect()
        results.append({r.comment_id: (r.first_reply_at, r.replies) for r in found})
    assert results == [{"C2": (dt.datetime(2031, 1, 2, 10), 1), "C3": (None, 0)},
                       {"C1": (dt.datetime(2031, 1, 1, 12), 2), "C2": (None, 0)}]


def test_late_reaction_joins_two_sessions_into_one(spark, tmp_path):
    # Made-up reactions of U1 at 10:00 and 10:40; the one at 10:20 arrives last.  U2 reacts at 11:09, and a nameless user at 11:10.
    def reaction(i, user, time):
        return (f"E{i}", "B1", "like", None, user, f"2031-01-01 {time}:00")

    base, log = str(tmp_path / "tables"), str(tmp_path / "log")
    parts = [[reaction(1, "U1", "10:00"), reaction(2, "U1", "10:40")], [reaction(3, "U2", "11:09"), reaction(4, None, "11:10")],
             [reaction(5, "U1", "10:20"), reaction(1, "U1", "10:00")]]
    seen = []
    for i, part in enumerate(parts):
        write_part(spark, part, base, f"part{i}")
        sessions.start_reactions(spark, base, log, str(tmp_path / "ck")).awaitTermination()
        seen.append(sorted((r.user_id, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.reactions, r.live)
                           for r in sessions.live_sessions(spark.read.parquet(log)).collect()))
    assert seen == [[("U1", "10:00", "10:30", 1, False), ("U1", "10:40", "11:10", 1, True)],
                    [("U1", "10:00", "10:30", 1, False), ("U1", "10:40", "11:10", 1, False), ("U2", "11:09", "11:39", 1, True)],
                    [("U1", "10:00", "11:10", 3, False), ("U2", "11:09", "11:39", 1, True)]]


def test_live_sessions_skip_rows_without_user_or_time_and_sort_copies_once(spark):
    # Made-up log: E1 moved to U2 in a later micro-batch, and the latest time belongs to nobody.
    log = spark.createDataFrame(
        [("E1", "U1", "B1", "2031-01-01 12:00:00", 0), ("E1", "U2", "B1", "2031-01-01 10:00:00", 1), ("E2", "U2", None, "01/01/2031 10:10", 0),
         ("E3", None, "B1", "2031-01-01 10:40:00", 0), ("E4", "U1", "B1", "soon", 1), ("E5", "U3", "B2", None, 0),
         ("E6", "U1", "B1", "2031-01-01 10:10:01", 1)],
        "engagement_id string, user_id string, post_id string, timestamp string, _epoch int")
    found = sessions.live_sessions(log)
    assert sorted((r.user_id, f"{r.session_start:%H:%M:%S}", f"{r.session_end:%H:%M:%S}", r.reactions, r.live) for r in found.collect()) == [
        ("U1", "10:10:01", "10:40:01", 1, True), ("U2", "10:00:00", "10:40:00", 2, False)]
    assert "max_by" not in found._jdf.queryExecution().toString()  # the copies were sorted out before, not once more for the latest time
    assert sessions.live_sessions(log.limit(0)).count() == 0


@pytest.mark.parametrize("start", [stream.start_category_totals, stream.start_hourly_category_windows])
def test_totals_keep_their_state_on_disk(spark, tmp_path, start):
    base, setting = str(tmp_path / "tables"), "spark.sql.streaming.stateStore.providerClass"
    write_part(spark, ENGAGEMENT, base, "a")
    before = spark.conf.get(setting)
    query = start(spark, base, cleaning.clean_posts(spark.createDataFrame(POSTS, POSTS_DDL)), str(tmp_path / "changes"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(setting) == before


def test_hourly_windows_read_a_backlog_in_parts(spark, tmp_path, monkeypatch):
    base, changes = str(tmp_path / "tables"), str(tmp_path / "changes")
    for i in range(3):
        write_part(spark, ENGAGEMENT[5 * i:5 * i + 5], base, f"part{i}")
    monkeypatch.setattr(tables, "MAX_BYTES_PER_TRIGGER", 1)
    posts = cleaning.clean_posts(spark.createDataFrame(POSTS, POSTS_DDL))
    query = stream.start_hourly_category_windows(spark, base, posts, changes, str(tmp_path / "ck"))
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress][:3] == [True] * 3
    scored = cleaning.clean_engagement(spark.createDataFrame(ENGAGEMENT, ENGAGEMENT_DDL)).join(posts, "post_id")
    want = scored.where("engagement_score > 0 AND timestamp != 'yesterday'").count()
    assert stream.current_totals(spark, changes, ["window_start", "category"]).agg(F.sum("events")).first()[0] == want
