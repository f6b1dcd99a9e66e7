"""Subscription status of plays and the reports built on it.

A play is `subscribed` when its user has a subscription end and the play time
is at or before it (the start date plays no part); otherwise it is
`unsubscribed`, including unknown users and plays without a time. The rule is
per play, so one user can have plays of both kinds.

Subscriptions grow with users, so the join is a plain left join: adaptive
execution broadcasts the table when it is small and splits the partition of a
heavy user when it is not.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.fields import trim_ws
from playlake.functions.time import utc_month_start
from playlake.sources.lookups import SUBSCRIPTIONS_SQL

SUBSCRIBED = "subscribed"
UNSUBSCRIBED = "unsubscribed"


def user_category(ts: Column | str, end_date: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    e = F.col(end_date) if isinstance(end_date, str) else end_date
    return F.when(t.isNotNull() & e.isNotNull() & (t <= e), F.lit(SUBSCRIBED)).otherwise(F.lit(UNSUBSCRIBED))


def attach_subscription(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Plays with their user's `end_date` (NULL for unknown users)."""
    return plays.join(subscriptions.select("user_id", "end_date"), "user_id", "left")


def classify_plays(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every play with `end_date` and `user_type`; repeats kept."""
    return attach_subscription(plays, subscriptions).withColumn("user_type", user_category("ts", "end_date"))


def classify_play_subscription(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return classify_plays(plays, subscriptions).select(
        "user_id", "video_id", "ts", "minutes_played", "process_time", "load_id", "end_date", "user_type"
    )


def unsubscribed_plays(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Plays classed unsubscribed."""
    return classify_plays(plays, subscriptions).where(F.col("user_type") == UNSUBSCRIBED)


def category_duration(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Total minutes of subscribed and of unsubscribed plays."""
    return (
        classify_plays(plays.select("user_id", "ts", "minutes_played"), subscriptions)
        .groupBy("user_type")
        .agg(F.sum("minutes_played").alias("duration"))
    )


def monthly_category_duration(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Minutes per UTC calendar month and subscription class."""
    return (
        classify_plays(plays.select("user_id", "ts", "minutes_played"), subscriptions)
        .groupBy(utc_month_start("ts").alias("month"), "user_type")
        .agg(F.sum("minutes_played").alias("duration"))
    )


def unsub_top_user(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The unsubscribed user or users with the most minutes, all ties kept.

    The per-user totals are compared with their global maximum, a one-row
    aggregate, instead of ranking every user in one task.
    """
    per_user = (
        unsubscribed_plays(plays.select("user_id", "ts", "minutes_played"), subscriptions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("minutes_played").alias("duration"))
        .where(F.col("duration").isNotNull())
    )
    top = per_user.agg(F.max("duration").alias("_top"))
    return per_user.join(F.broadcast(top), F.col("duration") == F.col("_top")).select("user_id", "duration")


def top_unsubscribed_user_per_region(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """In each region, the unsubscribed viewer(s) with the most minutes."""
    per_user = (
        unsubscribed_plays(plays.select("user_id", "ts", "minutes_played", "geo_cd"), subscriptions)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.upper(trim_ws("geo_cd")).alias("region"), "user_id")
        .agg(F.sum("minutes_played").alias("duration"))
        .where(F.col("duration").isNotNull())
    )
    tops = per_user.groupBy(F.col("region").alias("_region")).agg(F.max("duration").alias("_top"))
    joined = per_user.join(tops, F.col("region").eqNullSafe(F.col("_region")) & (F.col("duration") == F.col("_top")))
    return joined.select("region", "user_id", "duration")


def expired_subscriber_activity(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per subscriber, plays after the subscription end: count, minutes, last."""
    ends = subscriptions.where(F.col("end_date").isNotNull()).select("user_id", "end_date")
    return (
        plays.select("user_id", "ts", "minutes_played")
        .join(ends, "user_id")
        .where(F.col("ts") > F.col("end_date"))
        .groupBy("user_id", "end_date")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("minutes_played").alias("minutes"),
            F.max("ts").alias("last_play"),
        )
    )


DEFAULT_SNAPSHOT_INSTANT = datetime(2025, 11, 30, tzinfo=timezone.utc)


def active_subscribers(subscriptions: DataFrame, instant: datetime = DEFAULT_SNAPSHOT_INSTANT) -> DataFrame:
    """Users whose subscription covers `instant` (start and end inclusive)."""
    t = F.lit(instant).cast("timestamp")
    return subscriptions.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= t)
        & (t <= F.col("end_date"))
    ).select("user_id", "start_date", "end_date")


# Equivalent SQL (DuckDB) over the raw tables.
_CLASSIFIED_SQL = f"""
WITH subs AS ({SUBSCRIPTIONS_SQL}),
classified AS (
  SELECT p.*, s.end_date,
         CASE WHEN p.ts IS NOT NULL AND s.end_date IS NOT NULL AND p.ts <= s.end_date
              THEN 'subscribed' ELSE 'unsubscribed' END AS user_type
  FROM play_lake p LEFT JOIN subs s ON p.user_id = s.user_id)
"""

CLASSIFY_PLAY_SUBSCRIPTION_SQL = (
    _CLASSIFIED_SQL
    + "SELECT user_id, video_id, ts, minutes_played, process_time, load_id, end_date, user_type FROM classified"
)

CATEGORY_DURATION_SQL = (
    _CLASSIFIED_SQL
    + "SELECT user_type, CAST(sum(minutes_played) AS BIGINT) AS duration FROM classified GROUP BY user_type"
)

MONTHLY_CATEGORY_DURATION_SQL = (
    _CLASSIFIED_SQL
    + """SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, user_type,
       CAST(sum(minutes_played) AS BIGINT) AS duration
FROM classified GROUP BY 1, 2"""
)

UNSUB_TOP_USER_SQL = (
    _CLASSIFIED_SQL
    + """, per_user AS (
  SELECT user_id, CAST(sum(minutes_played) AS BIGINT) AS duration FROM classified
  WHERE user_type = 'unsubscribed' AND user_id IS NOT NULL GROUP BY user_id HAVING sum(minutes_played) IS NOT NULL)
SELECT user_id, duration FROM per_user WHERE duration = (SELECT max(duration) FROM per_user)"""
)

TOP_UNSUBSCRIBED_USER_PER_REGION_SQL = (
    _CLASSIFIED_SQL
    + """, per_user AS (
  SELECT upper(regexp_replace(geo_cd, '^\\s+|\\s+$', '', 'g')) AS region, user_id,
         CAST(sum(minutes_played) AS BIGINT) AS duration FROM classified
  WHERE user_type = 'unsubscribed' AND user_id IS NOT NULL GROUP BY 1, 2 HAVING sum(minutes_played) IS NOT NULL)
SELECT region, user_id, duration FROM per_user p
WHERE duration = (SELECT max(duration) FROM per_user q WHERE q.region IS NOT DISTINCT FROM p.region)"""
)

EXPIRED_SUBSCRIBER_ACTIVITY_SQL = f"""
WITH subs AS ({SUBSCRIPTIONS_SQL})
SELECT p.user_id, s.end_date, count(*) AS plays, CAST(sum(minutes_played) AS BIGINT) AS minutes, max(ts) AS last_play
FROM play_lake p JOIN subs s ON p.user_id = s.user_id
WHERE s.end_date IS NOT NULL AND p.ts > s.end_date
GROUP BY p.user_id, s.end_date
"""

ACTIVE_SUBSCRIBERS_SNAPSHOT_SQL = f"""
WITH subs AS ({SUBSCRIPTIONS_SQL})
SELECT user_id, start_date, end_date FROM subs
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_date <= TIMESTAMPTZ '2025-11-30 00:00:00+00' AND TIMESTAMPTZ '2025-11-30 00:00:00+00' <= end_date
"""


CONVERSION_SECONDS = 30 * 86400


def creator_subscription_conversions(plays: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per creator, the viewers who watched before subscribing and those who subscribed within 30 days of a play."""
    watched = plays.where("creator_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL").select("creator_id", "user_id", "ts")
    wait = F.unix_micros("start_date") - F.unix_micros("ts")
    early = watched.join(subscriptions.select("user_id", "start_date"), "user_id", "left").where(
        F.col("start_date").isNull() | (F.col("ts") < F.col("start_date"))
    )
    viewers = early.groupBy("creator_id", "user_id").agg(F.min(wait).alias("wait"))
    soon = F.count_if(F.col("wait") <= CONVERSION_SECONDS * 1_000_000)
    return viewers.groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("prospects"), soon.alias("converted"), (soon / F.count(F.lit(1))).alias("conversion_rate")
    )


CREATOR_SUBSCRIPTION_CONVERSIONS_SQL = f"""
WITH subs AS ({SUBSCRIPTIONS_SQL}),
early AS (
  SELECT p.creator_id, p.user_id, s.start_date IS NOT NULL AND p.ts >= s.start_date - INTERVAL 2592000 SECONDS AS soon
  FROM play_lake p LEFT JOIN subs s ON p.user_id = s.user_id
  WHERE p.creator_id IS NOT NULL AND p.user_id IS NOT NULL AND p.ts IS NOT NULL AND (s.start_date IS NULL OR p.ts < s.start_date))
SELECT creator_id, count(DISTINCT user_id) AS prospects, count(DISTINCT user_id) FILTER (WHERE soon) AS converted,
       count(DISTINCT user_id) FILTER (WHERE soon) / count(DISTINCT user_id) AS conversion_rate
FROM early GROUP BY creator_id
"""
