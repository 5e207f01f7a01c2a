"""Sessions of reacting users, followed while reactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.times import parse_event_time
from pulseboard.operators.cleaning import ENGAGEMENT_COLUMNS
from pulseboard.operators.timeline import reactor_sessions
from pulseboard.session import materialize
from pulseboard.streaming.copies import complete_reactions, latest_copies, start_log


def start_reactions(spark: SparkSession, base_dir: str, log: str, checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log who reacted to which post and when, for reactions whose time parses in some copy."""
    values = {c: F.col(c) for c in ("user_id", "post_id", "timestamp")}
    return start_log(complete_reactions(spark, base_dir, max_files_per_trigger), ENGAGEMENT_COLUMNS, values,
                     parse_event_time("timestamp").isNotNull(), log, checkpoint, available_now)


def live_sessions(log: DataFrame) -> DataFrame:
    """The sessions in the log so far; ``live`` until a reaction of any user is as late as the session's end.

    After each micro-batch the result shows the sessions that have ended with
    it.  A late reaction may still start, lengthen or join sessions.
    """
    # Read for the latest time and for the sessions, which need no post.
    reactions = materialize(latest_copies(log.drop("post_id"), "engagement_id").select("user_id", "timestamp"))
    now = reactions.agg(F.max(parse_event_time("timestamp"))).scalar()
    return reactor_sessions(reactions).select(
        "user_id", "session_start", "session_end", "reactions", (F.col("session_end") > now).alias("live"))
