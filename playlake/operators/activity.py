"""Viewing-activity analytics over the main play table.

Each query aggregates before it joins or ranks, so joins see one row per key
and windows run over per-key totals rather than over raw plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.fields import trim_ws
from playlake.functions.time import utc_date, utc_month_start, utc_week_start
from playlake.sources.lookups import CHANNEL_GEO_SQL, USER_CREATORS_SQL, VIDEO_CREATOR_SQL


def _region():
    return F.upper(trim_ws("geo_cd"))


def daily_watch_time_by_region(plays: DataFrame) -> DataFrame:
    """Per UTC day and region: plays, minutes and distinct viewers."""
    return (
        plays.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("play_date"), _region().alias("region"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("minutes_played").alias("minutes"),
            F.countDistinct("user_id").alias("viewers"),
        )
    )


def video_completion_rates(plays: DataFrame) -> DataFrame:
    """Per video: how plays ended and the share completed among known endings."""
    end = F.col("video_end_type")

    def n(code: int):
        return F.count_if(end == code)

    counts = (
        plays.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            n(0).alias("completed"),
            n(1).alias("skipped"),
            n(2).alias("paused"),
            n(3).alias("failed"),
        )
    )
    known = F.col("completed") + F.col("skipped") + F.col("paused") + F.col("failed")
    return counts.withColumn(
        "completion_rate", F.when(known > 0, F.col("completed").cast("double") / known.cast("double"))
    )


def top_videos_per_channel(plays: DataFrame, k: int = 3) -> DataFrame:
    """The `k` most-watched videos of each channel by minutes, ties kept.

    Minutes are summed per (channel, video) first; the rank window then runs
    over one row per video of a channel.
    """
    totals = (
        plays.where(F.col("channel_id").isNotNull() & F.col("video_id").isNotNull())
        .groupBy("channel_id", "video_id")
        .agg(F.sum("minutes_played").alias("minutes"))
        .where(F.col("minutes").isNotNull())
    )
    rank = F.rank().over(Window.partitionBy("channel_id").orderBy(F.desc("minutes")))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def channel_region_mismatch(plays: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Per looked-up channel with plays: plays whose region is not the channel's."""
    per_region = plays.groupBy("channel_id", _region().alias("play_region")).agg(F.count(F.lit(1)).alias("n"))
    regions = channel_geo.select("channel_id", F.upper(trim_ws("geo_cd")).alias("region"))
    joined = per_region.join(F.broadcast(regions), "channel_id")
    return joined.groupBy("channel_id", "region").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(~F.col("play_region").eqNullSafe(F.col("region")), F.col("n")).otherwise(0)).alias(
            "mismatched"
        ),
    )


def follower_viewer_overlap(plays: DataFrame, user_creators: DataFrame) -> DataFrame:
    """Per creator: followers, viewers, and followers who watched.

    Both sides are reduced to distinct (creator, user) pairs and full-outer
    joined on the pair, so each pair is counted once.
    """
    viewers = (
        plays.where(F.col("creator_id").isNotNull() & F.col("user_id").isNotNull())
        .select("creator_id", "user_id")
        .distinct()
        .withColumn("_viewer", F.lit(True))
    )
    followers = user_creators.select("creator_id", "user_id").distinct().withColumn("_follower", F.lit(True))
    pairs = followers.join(viewers, ["creator_id", "user_id"], "full")
    return pairs.groupBy("creator_id").agg(
        F.count_if(F.col("_follower").isNotNull()).alias("followers"),
        F.count_if(F.col("_viewer").isNotNull()).alias("viewers"),
        F.count_if(F.col("_follower").isNotNull() & F.col("_viewer").isNotNull()).alias("both"),
    )


def weekly_retention_cohorts(plays: DataFrame) -> DataFrame:
    """Users by week of first play, and how many are active each later week."""
    weeks = (
        plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", utc_week_start("ts").alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohorts, "user_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def repeat_viewers(plays: DataFrame) -> DataFrame:
    """(user, video) pairs played at least twice, with plays and minutes."""
    return (
        plays.where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull())
        .groupBy("user_id", "video_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("minutes_played").alias("minutes"))
        .where(F.col("plays") >= 2)
    )


def rolling_7day_channel_minutes(plays: DataFrame) -> DataFrame:
    """Per channel and UTC day: that day's minutes and the trailing 7 days'."""
    daily = (
        plays.where(F.col("channel_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("channel_id", utc_date("ts").alias("play_date"))
        .agg(F.coalesce(F.sum("minutes_played"), F.lit(0)).cast("bigint").alias("day_minutes"))
    )
    day_no = F.unix_date("play_date")
    week = Window.partitionBy("channel_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("week_minutes", F.sum("day_minutes").over(week))


def like_dislike_balance(plays: DataFrame) -> DataFrame:
    """Per video: likes, dislikes, plays both liked and disliked, and net."""
    liked = F.coalesce(F.col("liked"), F.lit(False))
    disliked = F.coalesce(F.col("disliked"), F.lit(False))
    return (
        plays.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(F.count_if(liked).alias("likes"), F.count_if(disliked).alias("dislikes"), F.count_if(liked & disliked).alias("both"))
        .withColumn("net", F.col("likes") - F.col("dislikes"))
    )


def creator_catalog_reach(plays: DataFrame, video_creator: DataFrame) -> DataFrame:
    """Per catalogue creator: videos, videos played, and plays of them."""
    per_video = plays.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.count(F.lit(1)).alias("_plays"))
    joined = video_creator.join(per_video, "video_id", "left")
    return joined.groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("catalog_videos"),
        F.count("_plays").alias("played_videos"),
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("bigint").alias("plays"),
    )


# Equivalent SQL (DuckDB) over the raw tables.
_REGION_SQL = "upper(regexp_replace(geo_cd, '^\\s+|\\s+$', '', 'g'))"
_DATE_SQL = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

DAILY_WATCH_TIME_BY_REGION_SQL = f"""
SELECT {_DATE_SQL} AS play_date, {_REGION_SQL} AS region, count(*) AS plays,
       CAST(sum(minutes_played) AS BIGINT) AS minutes, count(DISTINCT user_id) AS viewers
FROM play_lake WHERE ts IS NOT NULL GROUP BY 1, 2
"""

VIDEO_COMPLETION_RATES_SQL = """
SELECT video_id, count(*) AS plays,
       count(*) FILTER (WHERE video_end_type = 0) AS completed,
       count(*) FILTER (WHERE video_end_type = 1) AS skipped,
       count(*) FILTER (WHERE video_end_type = 2) AS paused,
       count(*) FILTER (WHERE video_end_type = 3) AS failed,
       CASE WHEN count(*) FILTER (WHERE video_end_type IN (0, 1, 2, 3)) > 0
            THEN CAST(count(*) FILTER (WHERE video_end_type = 0) AS DOUBLE)
                 / count(*) FILTER (WHERE video_end_type IN (0, 1, 2, 3)) END AS completion_rate
FROM play_lake WHERE video_id IS NOT NULL GROUP BY video_id
"""

TOP_VIDEOS_PER_CHANNEL_SQL = """
SELECT * FROM (
  SELECT channel_id, video_id, minutes,
         CAST(rank() OVER (PARTITION BY channel_id ORDER BY minutes DESC) AS INTEGER) AS rank
  FROM (SELECT channel_id, video_id, CAST(sum(minutes_played) AS BIGINT) AS minutes FROM play_lake
        WHERE channel_id IS NOT NULL AND video_id IS NOT NULL GROUP BY 1, 2 HAVING sum(minutes_played) IS NOT NULL))
WHERE rank <= 3
"""

CHANNEL_REGION_MISMATCH_SQL = f"""
WITH geo AS ({CHANNEL_GEO_SQL})
SELECT g.channel_id, upper(regexp_replace(g.geo_cd, '^\\s+|\\s+$', '', 'g')) AS region, count(*) AS plays,
       count(*) FILTER (WHERE upper(regexp_replace(p.geo_cd, '^\\s+|\\s+$', '', 'g')) IS DISTINCT FROM upper(regexp_replace(g.geo_cd, '^\\s+|\\s+$', '', 'g')))
         AS mismatched
FROM play_lake p JOIN geo g ON p.channel_id = g.channel_id
GROUP BY 1, 2
"""

FOLLOWER_VIEWER_OVERLAP_SQL = f"""
WITH f AS ({USER_CREATORS_SQL}),
v AS (SELECT DISTINCT creator_id, user_id FROM play_lake WHERE creator_id IS NOT NULL AND user_id IS NOT NULL),
pairs AS (SELECT coalesce(f.creator_id, v.creator_id) AS creator_id, f.user_id AS fu, v.user_id AS vu
          FROM f FULL JOIN v ON f.creator_id = v.creator_id AND f.user_id = v.user_id)
SELECT creator_id, count(fu) AS followers, count(vu) AS viewers, count(*) FILTER (WHERE fu IS NOT NULL AND vu IS NOT NULL) AS both
FROM pairs GROUP BY creator_id
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week
           FROM play_lake WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
"""

REPEAT_VIEWERS_SQL = """
SELECT user_id, video_id, count(*) AS plays, CAST(sum(minutes_played) AS BIGINT) AS minutes
FROM play_lake WHERE user_id IS NOT NULL AND video_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ROLLING_7DAY_CHANNEL_MINUTES_SQL = f"""
WITH d AS (SELECT channel_id, {_DATE_SQL} AS play_date, CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS day_minutes
           FROM play_lake WHERE channel_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT a.channel_id, a.play_date, a.day_minutes, CAST(sum(b.day_minutes) AS BIGINT) AS week_minutes
FROM d a JOIN d b ON a.channel_id = b.channel_id AND b.play_date BETWEEN a.play_date - 6 AND a.play_date
GROUP BY 1, 2, 3
"""

LIKE_DISLIKE_BALANCE_SQL = """
SELECT video_id, count(*) FILTER (WHERE liked) AS likes, count(*) FILTER (WHERE disliked) AS dislikes,
       count(*) FILTER (WHERE liked AND disliked) AS both,
       count(*) FILTER (WHERE liked) - count(*) FILTER (WHERE disliked) AS net
FROM play_lake WHERE video_id IS NOT NULL GROUP BY video_id
"""

CREATOR_CATALOG_REACH_SQL = f"""
WITH vc AS ({VIDEO_CREATOR_SQL}),
pv AS (SELECT video_id, count(*) AS n FROM play_lake WHERE video_id IS NOT NULL GROUP BY 1)
SELECT vc.creator_id, count(*) AS catalog_videos, count(pv.n) AS played_videos,
       CAST(coalesce(sum(pv.n), 0) AS BIGINT) AS plays
FROM vc LEFT JOIN pv ON vc.video_id = pv.video_id GROUP BY vc.creator_id
"""


def creator_monthly_reach(plays: DataFrame) -> DataFrame:
    """Distinct viewers per creator and UTC month of play."""
    month = utc_month_start("ts").alias("month")
    return plays.where("creator_id IS NOT NULL AND ts IS NOT NULL").groupBy("creator_id", month).agg(
        F.count_distinct("user_id").alias("viewers")
    )


CREATOR_MONTHLY_REACH_SQL = """
SELECT creator_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT user_id) AS viewers
FROM play_lake WHERE creator_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""
