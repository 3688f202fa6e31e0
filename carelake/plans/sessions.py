"""Consultation lifecycle: idle-session sweep and upserts of session state feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.functions.dates import AsOf
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"
IDLE_MINUTES = 30


def inactive_session_sweep(t: Tables, as_of: AsOf = AS_OF, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Open sessions idle for more than ``idle_minutes`` at the as-of time.

    Last activity is the latest message up to the as-of time, else the opening
    time. The sweeper closes these as inactive: an unanswered family message is
    abandonment, silence after an answer is not."""
    ts = dates.as_of_ts(as_of)
    open_sessions = t.chat_sessions.filter(F.col("status") == "active").select(
        F.col("id").alias("session_id"), "opened_at")
    # Reduce the messages to one time per session before meeting the open sessions: the
    # partial maximum collapses a session with a huge share of the messages on the map side.
    last = (t.messages.filter(F.col("created_at") <= ts)
            .groupBy("session_id").agg(F.max("created_at").alias("_last")))
    s = open_sessions.join(last, "session_id", "left")
    s = s.withColumn("last_activity", F.coalesce("_last", "opened_at"))
    s = s.filter(F.col("last_activity").isNotNull()
                 & (F.col("last_activity") < ts - F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")))
    return s.select("session_id", "last_activity",
                    dates.whole_minutes(F.col("last_activity"), ts).cast("bigint").alias("idle_minutes"))


def merge_by_key(table: DataFrame, feed: DataFrame, key: str = "id", order: str | None = None) -> DataFrame:
    """Upsert ``feed`` into ``table`` by ``key``: feed rows replace table rows with the same key,
    new keys are inserted once, all other rows stay. Repeated feed rows for one key collapse to
    one (the last by ``order`` when given). Running the same feed again changes nothing."""
    if order is not None:
        latest = feed.groupBy(key).agg(F.max_by(F.struct(*feed.columns), F.col(order)).alias("_r"))
        feed = latest.select("_r.*")
    else:
        feed = feed.dropDuplicates([key])
    feed = feed.select(*table.columns)
    kept = table.join(feed.select(key), key, "left_anti")
    return kept.unionByName(feed)
