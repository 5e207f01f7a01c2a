"""Behaviour reports over reactions and time, each beside its expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import audience, overlap, timeline
from pulseboard.operators.occupancy import peak_open_per_day
from pulseboard.plans.exports import Exports, with_clean_tables
from pulseboard.plans.quality import event_time_duckdb
from pulseboard.session import work_dir


def _reactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Exports(spark, base_dir).scored_reactions


def reactor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each reacting user (gaps under thirty minutes)."""
    return timeline.reactor_sessions(Exports(spark, base_dir).clean_engagement)


_TS = event_time_duckdb('"timestamp"')

REACTOR_SESSIONS_SQL = with_clean_tables(f"""
, ev AS (SELECT engagement_id, user_id, post_id, {_TS} AS ts FROM clean_engagement WHERE user_id IS NOT NULL),
ev2 AS (SELECT * FROM ev WHERE ts IS NOT NULL),
flagged AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, engagement_id) IS NULL
                            OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, engagement_id) >= INTERVAL 30 MINUTES
                       THEN 1 ELSE 0 END AS new_session FROM ev2),
numbered AS (SELECT *, SUM(new_session) OVER (PARTITION BY user_id ORDER BY ts, engagement_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM flagged)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) + INTERVAL 30 MINUTES AS session_end,
       CAST(COUNT(*) AS BIGINT) AS reactions, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS distinct_posts
FROM numbered GROUP BY user_id, sid""")


def peak_open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the most reactor sessions open at the same moment, to size the platform's systems."""
    return peak_open_per_day(reactor_sessions(spark, base_dir))


PEAK_OPEN_SESSIONS_SQL = f"""
WITH sessions AS ({REACTOR_SESSIONS_SQL}),
days AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS DATE) AS day
         FROM sessions),
touched AS (SELECT day, session_start, session_end FROM days JOIN sessions
            ON session_start < day + INTERVAL 1 DAY AND session_end > day),
moments AS (SELECT DISTINCT day, greatest(session_start, CAST(day AS TIMESTAMP)) AS moment FROM touched),
open AS (SELECT m.day, m.moment, COUNT(*) AS n FROM moments m JOIN touched t
         ON t.day = m.day AND t.session_start <= m.moment AND t.session_end > m.moment GROUP BY 1, 2),
peaks AS (SELECT day, n AS peak, moment AS peak_at FROM open
          QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1)
SELECT day, CAST(COUNT(*) AS BIGINT) AS sessions, CAST(any_value(peak) AS BIGINT) AS peak, any_value(peak_at) AS peak_at
FROM touched JOIN peaks USING (day) GROUP BY day"""


def audience_overlap(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users that two categories share per calendar quarter, estimated from stored daily summaries.

    The summaries are written below ``out_dir``; any other range of days can
    be asked of them with ``overlap.audience_overlap``.
    """
    path = f"{out_dir or work_dir(spark, 'audience_overlap')}/daily_audiences"
    overlap.daily_audiences(_reactions(spark, base_dir)).write.parquet(path)
    daily = spark.read.parquet(path)
    return overlap.audience_overlap(daily, overlap.calendar_quarters(daily))


# Exact counts, which the estimates equal as long as two audiences together have fewer than 2^14 users.
AUDIENCE_OVERLAP_SQL = with_clean_tables(f"""
, audience AS (
  SELECT DISTINCT CAST(date_trunc('quarter', {_TS}) AS DATE) AS range_start, p.category, e.user_id
  FROM clean_engagement e JOIN clean_posts p ON e.post_id = p.post_id
  WHERE e.user_id IS NOT NULL AND e.engagement_score > 0 AND {_TS} IS NOT NULL),
sizes AS (SELECT range_start, category, COUNT(*) AS n FROM audience GROUP BY 1, 2),
shared AS (SELECT a.range_start, a.category AS category_a, b.category AS category_b, COUNT(*) AS n
           FROM audience a JOIN audience b USING (range_start, user_id) WHERE a.category < b.category GROUP BY 1, 2, 3)
SELECT a.range_start, CAST(a.range_start + INTERVAL 3 MONTHS - INTERVAL 1 DAY AS DATE) AS range_end,
       a.category AS category_a, b.category AS category_b, a.n AS audience_a, b.n AS audience_b,
       a.n + b.n - COALESCE(s.n, 0) AS in_either, COALESCE(s.n, 0) AS in_both, a.n - COALESCE(s.n, 0) AS only_a
FROM sizes a JOIN sizes b ON a.range_start = b.range_start AND a.category < b.category
LEFT JOIN shared s ON s.range_start = a.range_start AND s.category_a = a.category AND s.category_b = b.category""")


def burst_reactors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts firing ten or more reactions within one minute."""
    return timeline.burst_reactors(Exports(spark, base_dir).clean_engagement)


BURST_REACTORS_SQL = with_clean_tables(f"""
, ev AS (SELECT user_id, {_TS} AS ts FROM clean_engagement WHERE user_id IS NOT NULL),
pm AS (SELECT user_id, date_trunc('minute', ts) AS m, COUNT(*) AS n FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT user_id, CAST(COUNT(*) FILTER (WHERE n >= 10) AS BIGINT) AS burst_minutes,
       CAST(MAX(n) FILTER (WHERE n >= 10) AS BIGINT) AS max_per_minute, CAST(SUM(n) AS BIGINT) AS reactions
FROM pm GROUP BY user_id HAVING COUNT(*) FILTER (WHERE n >= 10) > 0""")


def hour_of_day_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored reactions by weekday and hour of day."""
    return timeline.hour_of_day_activity(Exports(spark, base_dir).activity)


HOUR_OF_DAY_ACTIVITY_SQL = with_clean_tables(f"""
, ev AS (SELECT engagement_score, {_TS} AS ts FROM activity)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(SUM(engagement_score) AS BIGINT) AS total_engagement_score
FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2""")


def trending_posts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five posts with the most scored reactions in each hour."""
    return timeline.trending_posts_hourly(Exports(spark, base_dir).activity, k=5)


TRENDING_POSTS_HOURLY_SQL = with_clean_tables(f"""
, ev AS (SELECT post_id, {_TS} AS ts FROM activity),
c AS (SELECT date_trunc('hour', ts) AS window_start, post_id, COUNT(*) AS events FROM ev
      WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, position, post_id, events FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY events DESC, post_id ASC)
         AS INTEGER) AS position, post_id, CAST(events AS BIGINT) AS events FROM c)
WHERE position <= 5""")


def post_first_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from each post's creation to its first scored reaction, and first-day reactions."""
    return timeline.post_first_response(Exports(spark, base_dir).activity)


POST_FIRST_RESPONSE_SQL = with_clean_tables(f"""
, ev AS (SELECT post_id, {event_time_duckdb('created_at')} AS created, {_TS} AS ts FROM activity)
SELECT post_id, created, MIN(ts) AS first_reaction_at,
       CAST(floor((epoch_us(MIN(ts)) - epoch_us(created)) / 60000000.0) AS BIGINT) AS minutes_to_first,
       CAST(COUNT(*) FILTER (WHERE ts >= created AND ts < created + INTERVAL 24 HOURS) AS BIGINT) AS first_day_reactions
FROM ev WHERE created IS NOT NULL GROUP BY post_id, created""")


def rolling_category_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day moving engagement score per category, day by day."""
    daily = timeline.daily_category_engagement(Exports(spark, base_dir).activity)
    return timeline.rolling_category_score(daily, days=7)


ROLLING_CATEGORY_SCORE_SQL = with_clean_tables(f"""
, daily AS (SELECT category, CAST({_TS} AS DATE) AS event_date, SUM(engagement_score) AS s
            FROM activity GROUP BY 1, 2),
known AS (SELECT * FROM daily WHERE event_date IS NOT NULL),
bounds AS (SELECT category, MIN(event_date) AS lo, MAX(event_date) AS hi FROM known GROUP BY category),
cal AS (SELECT category, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM bounds)
SELECT cal.category, cal.event_date, CAST(COALESCE(k.s, 0) AS BIGINT) AS daily_score,
       CAST(SUM(COALESCE(k.s, 0)) OVER (PARTITION BY cal.category ORDER BY cal.event_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS score_7d
FROM cal LEFT JOIN known k ON k.category = cal.category AND k.event_date = cal.event_date""")


def reactor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reacting user, reactions, score, distinct posts and distinct creators reached."""
    return audience.reactor_activity(_reactions(spark, base_dir))


REACTIONS_SQL = """
, rx AS (SELECT e.engagement_id, e.post_id, e.user_id AS reactor_id, p.user_id AS author_id,
                e.engagement_score FROM clean_engagement e JOIN clean_posts p ON e.post_id = p.post_id)"""

REACTOR_ACTIVITY_SQL = with_clean_tables(REACTIONS_SQL + """
SELECT reactor_id AS user_id, CAST(COUNT(*) AS BIGINT) AS reactions, CAST(SUM(engagement_score) AS BIGINT) AS score,
       CAST(COUNT(DISTINCT post_id) AS BIGINT) AS distinct_posts,
       CAST(COUNT(DISTINCT author_id) AS BIGINT) AS distinct_creators
FROM rx WHERE reactor_id IS NOT NULL GROUP BY reactor_id""")


def loyal_fans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactor and creator pairs with at least five scored reactions."""
    return audience.loyal_fans(_reactions(spark, base_dir))


LOYAL_FANS_SQL = with_clean_tables(REACTIONS_SQL + """
SELECT author_id AS creator_id, reactor_id AS fan_id, CAST(COUNT(*) AS BIGINT) AS reactions,
       CAST(SUM(engagement_score) AS BIGINT) AS score, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts
FROM rx WHERE reactor_id IS NOT NULL AND engagement_score > 0 AND reactor_id <> author_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5""")


def self_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reactions made by authors on their own posts, per author."""
    return audience.self_engagement(_reactions(spark, base_dir))


SELF_ENGAGEMENT_SQL = with_clean_tables(REACTIONS_SQL + """
SELECT author_id AS user_id, CAST(COUNT(*) AS BIGINT) AS reactions, CAST(SUM(engagement_score) AS BIGINT) AS score,
       CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts
FROM rx WHERE reactor_id = author_id GROUP BY 1""")


def mutual_engagement_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of users who each reacted to the other's posts."""
    return audience.mutual_engagement_pairs(audience.interaction_edges(_reactions(spark, base_dir)))


MUTUAL_ENGAGEMENT_PAIRS_SQL = with_clean_tables(REACTIONS_SQL + """
, ed AS (SELECT reactor_id AS src, author_id AS dst, COUNT(*) AS n FROM rx
         WHERE reactor_id IS NOT NULL AND author_id IS NOT NULL AND reactor_id <> author_id GROUP BY 1, 2)
SELECT a.src AS user_a, a.dst AS user_b, CAST(a.n AS BIGINT) AS a_to_b, CAST(b.n AS BIGINT) AS b_to_a
FROM ed a JOIN ed b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst""")


def creator_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per matched creator and week: scored reactions, score and change from the week before."""
    return timeline.creator_weekly_trend(Exports(spark, base_dir).activity)


CREATOR_WEEKLY_TREND_SQL = with_clean_tables(f"""
, ev AS (SELECT creator_user_id, engagement_score, {_TS} AS ts FROM activity WHERE creator_user_id IS NOT NULL),
wk AS (SELECT creator_user_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, COUNT(*) AS events,
              SUM(engagement_score) AS score FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT a.creator_user_id, a.week_start, CAST(a.events AS BIGINT) AS events, CAST(a.score AS BIGINT) AS score,
       CAST(COALESCE(b.score, 0) AS BIGINT) AS prev_week_score,
       CAST(a.score - COALESCE(b.score, 0) AS BIGINT) AS change
FROM wk a LEFT JOIN wk b ON a.creator_user_id = b.creator_user_id
                        AND b.week_start = CAST(a.week_start - INTERVAL 7 DAYS AS DATE)""")


def post_decay_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored reactions per hour since post creation, per category and per post."""
    ex = Exports(spark, base_dir)
    return timeline.post_decay_curve(ex.activity, ex.clean_posts)


POST_DECAY_CURVE_SQL = with_clean_tables(f"""
, ev AS (SELECT category, {event_time_duckdb('created_at')} AS created, {_TS} AS ts FROM activity),
curve AS (SELECT category, CAST(floor((epoch_us(ts) - epoch_us(created)) / 3600000000.0) AS INTEGER) AS hours_since,
                 COUNT(*) AS events
          FROM ev WHERE created IS NOT NULL AND ts >= created GROUP BY 1, 2),
base AS (SELECT category, COUNT(*) AS posts FROM clean_posts
         WHERE {event_time_duckdb('created_at')} IS NOT NULL GROUP BY 1)
SELECT c.category, c.hours_since, CAST(c.events AS BIGINT) AS events, CAST(b.posts AS BIGINT) AS posts,
       CAST(c.events AS DOUBLE) / b.posts AS per_post
FROM curve c JOIN base b ON c.category = b.category""")


def category_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a week's reacting users who react in the same category the next week."""
    rx = timeline.with_event_time(_reactions(spark, base_dir).where("engagement_score > 0"))
    return audience.category_retention(rx)


CATEGORY_RETENTION_SQL = with_clean_tables(REACTIONS_SQL.replace(
    "e.engagement_score FROM", "e.engagement_score, p.category, e.\"timestamp\" FROM") + f"""
, act AS (SELECT DISTINCT category, CAST(date_trunc('week', {_TS}) AS DATE) AS week_start, reactor_id
          FROM rx WHERE engagement_score > 0 AND reactor_id IS NOT NULL AND {_TS} IS NOT NULL)
SELECT a.category, a.week_start, CAST(COUNT(*) AS BIGINT) AS reactors, CAST(COUNT(b.reactor_id) AS BIGINT) AS retained,
       CAST(COUNT(b.reactor_id) AS DOUBLE) / COUNT(*) AS retention
FROM act a LEFT JOIN act b ON a.category = b.category AND a.reactor_id = b.reactor_id
                          AND b.week_start = CAST(a.week_start + INTERVAL 7 DAYS AS DATE)
GROUP BY a.category, a.week_start""")


def region_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month share of each category in each region's engagement score."""
    return timeline.region_category_mix(Exports(spark, base_dir).activity)


REGION_CATEGORY_MIX_SQL = with_clean_tables(f"""
, ev AS (SELECT region, category, engagement_score, {_TS} AS ts FROM activity),
cells AS (SELECT region, CAST(date_trunc('month', ts) AS DATE) AS month, category,
                 SUM(engagement_score) AS score FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
shares AS (SELECT *, CAST(score AS DOUBLE) / SUM(score) OVER (PARTITION BY region, month) AS share FROM cells)
SELECT a.region, a.month, a.category, CAST(a.score AS BIGINT) AS score, a.share,
       COALESCE(b.share, 0.0) AS prev_share, a.share - COALESCE(b.share, 0.0) AS share_change
FROM shares a LEFT JOIN shares b
  ON a.region IS NOT DISTINCT FROM b.region AND a.category = b.category
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""")


def reactor_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reacting users active four weeks in a row who then stayed silent four weeks."""
    rx = timeline.with_event_time(_reactions(spark, base_dir).where("engagement_score > 0"))
    return audience.reactor_churn(rx, active_weeks=4, silent_weeks=4)


REACTOR_CHURN_SQL = with_clean_tables(REACTIONS_SQL.replace(
    "e.engagement_score FROM", "e.engagement_score, e.\"timestamp\" FROM") + f"""
, wk AS (SELECT DISTINCT reactor_id AS user_id, CAST(date_trunc('week', {_TS}) AS DATE) AS week_start
         FROM rx WHERE engagement_score > 0 AND reactor_id IS NOT NULL AND {_TS} IS NOT NULL),
isl AS (SELECT user_id, week_start,
               CAST(floor((week_start - DATE '1970-01-05') / 7) AS BIGINT)
                 - row_number() OVER (PARTITION BY user_id ORDER BY week_start) AS run FROM wk),
runs AS (SELECT user_id, MIN(week_start) AS run_start, MAX(week_start) AS last_active_week,
                COUNT(*) AS run_weeks FROM isl GROUP BY user_id, run),
nxt AS (SELECT *, lead(run_start) OVER (PARTITION BY user_id ORDER BY run_start) AS next_active_week FROM runs)
SELECT user_id, run_start, last_active_week, CAST(run_weeks AS BIGINT) AS run_weeks, next_active_week
FROM nxt
WHERE run_weeks >= 4 AND CASE WHEN next_active_week IS NULL
      THEN CAST(last_active_week + INTERVAL 28 DAYS AS DATE) <= (SELECT MAX(week_start) FROM wk)
      ELSE next_active_week > CAST(last_active_week + INTERVAL 28 DAYS AS DATE) END""")


def creator_audience_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time reacting users per creator and month, with the running audience size."""
    rx = timeline.with_event_time(_reactions(spark, base_dir).where("engagement_score > 0"))
    return audience.creator_audience_growth(rx)


CREATOR_AUDIENCE_GROWTH_SQL = with_clean_tables(REACTIONS_SQL.replace(
    "e.engagement_score FROM", "e.engagement_score, e.\"timestamp\" FROM") + f"""
, firsts AS (SELECT author_id, reactor_id, MIN(CAST(date_trunc('month', {_TS}) AS DATE)) AS month
             FROM rx WHERE engagement_score > 0 AND reactor_id IS NOT NULL AND author_id IS NOT NULL
               AND reactor_id <> author_id AND {_TS} IS NOT NULL GROUP BY 1, 2),
g AS (SELECT author_id AS creator_id, month, COUNT(*) AS new_reactors FROM firsts GROUP BY 1, 2)
SELECT creator_id, month, CAST(new_reactors AS BIGINT) AS new_reactors,
       CAST(SUM(new_reactors) OVER (PARTITION BY creator_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_reactors
FROM g""")


def reaction_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th-percentile minutes from post creation to each reaction type, per category."""
    return timeline.reaction_latency(Exports(spark, base_dir).activity)
