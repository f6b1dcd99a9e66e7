"""Viewing sessions: a gap of more than thirty minutes starts a new one.

A single viewer can hold a large share of all plays, so no task sorts a viewer's plays.
Time is cut into slots as long as the limit. Plays of one slot are never further apart,
so they belong to one session and are summed first. A viewer's slots, whose number is
bounded by the time that the plays span, are then stitched where the gap between the
last play of one and the first play of the next is within the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800


def _stitch(df: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number runs of intervals (sorted by start) whose gaps are within the limit."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col(start)) - F.unix_micros(prev_end)
    new = F.when(prev_end.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def sessionize_plays(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: user, first and last play time, plays, minutes."""
    timed = plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    width = F.lit(max(int(gap_seconds * 1_000_000), 1))
    slot = F.floor((F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), width)) / width).alias("_slot")
    slots = timed.groupBy("user_id", slot).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("minutes_played").alias("minutes"),
    )
    stitched = _stitch(slots, ["user_id"], "session_start", "session_end", gap_seconds)
    return stitched.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("plays").alias("plays"),
        F.sum("minutes").alias("minutes"),
    ).drop("_session")


# Equivalent SQL (DuckDB). Sessions are numbered over distinct play times so
# repeated rows at one time cannot be ordered differently by the two windows.
SESSIONIZE_PLAYS_SQL = """
WITH t AS (SELECT user_id, ts, minutes_played FROM play_lake WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT DISTINCT user_id, ts FROM t),
g AS (SELECT user_id, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                  THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT user_id, ts, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT t.user_id, min(t.ts) AS session_start, max(t.ts) AS session_end, count(*) AS plays,
       CAST(sum(t.minutes_played) AS BIGINT) AS minutes
FROM t JOIN s ON t.user_id = s.user_id AND t.ts = s.ts
GROUP BY t.user_id, s.sid
"""
