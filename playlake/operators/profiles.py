"""One profile per viewer, as the basis for personalised content and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.fields import trim_ws
from playlake.functions.time import utc_date
from playlake.operators.subscriptions import ACTIVE_SUBSCRIBERS_SNAPSHOT_SQL


def viewer_profiles(plays: DataFrame, active_subscribers: DataFrame) -> DataFrame:
    """Per viewer: plays, minutes, active days, last play, favourite creator, channel and region, completion rate, subscribed.

    Everything comes from one grouping by viewer, combined inside each task first: a viewer's share of a task is a
    few counts per creator, channel, region and day, however many plays they have. Of equally frequent values the
    smallest counts; missing ones don't.
    """
    ended = F.when(F.col("video_end_type").isin(0, 1, 2, 3), (F.col("video_end_type") == 0).cast("double"))
    profiles = plays.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("minutes_played").alias("minutes"),
        F.size(F.collect_set(utc_date("ts"))).cast("long").alias("active_days"),
        F.max("ts").alias("last_play"),
        F.mode("creator_id", True).alias("top_creator"),
        F.mode("channel_id", True).alias("top_channel"),
        F.mode(F.upper(trim_ws("geo_cd")), True).alias("region"),
        F.avg(ended).alias("completion_rate"),
    )
    subscribed = active_subscribers.select("user_id", F.lit(True).alias("subscribed"))
    return profiles.join(subscribed, "user_id", "left").select(
        *profiles.columns, F.coalesce("subscribed", F.lit(False)).alias("subscribed")
    )


def _top_sql(value: str, name: str) -> str:
    return f"""{name}_of AS (
  SELECT user_id, arg_max(v, (n, -place)) AS {name} FROM (
    SELECT user_id, v, count(*) AS n, dense_rank() OVER (ORDER BY v) AS place
    FROM (SELECT user_id, {value} AS v FROM play_lake) WHERE v IS NOT NULL GROUP BY user_id, v)
  GROUP BY user_id)"""


_REGION_SQL = r"upper(regexp_replace(geo_cd, '^\s+|\s+$', '', 'g'))"

VIEWER_PROFILES_SQL = f"""
WITH {_top_sql('creator_id', 'top_creator')}, {_top_sql('channel_id', 'top_channel')}, {_top_sql(_REGION_SQL, 'region')},
active AS ({ACTIVE_SUBSCRIBERS_SNAPSHOT_SQL})
SELECT p.user_id, count(*) AS plays, CAST(sum(minutes_played) AS BIGINT) AS minutes,
       count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS active_days, max(ts) AS last_play,
       any_value(top_creator) AS top_creator, any_value(top_channel) AS top_channel, any_value(region) AS region,
       avg(CASE WHEN video_end_type = 0 THEN 1.0 WHEN video_end_type IN (1, 2, 3) THEN 0.0 END) AS completion_rate,
       p.user_id IN (SELECT user_id FROM active) AS subscribed
FROM play_lake p LEFT JOIN top_creator_of USING (user_id) LEFT JOIN top_channel_of USING (user_id) LEFT JOIN region_of USING (user_id)
WHERE p.user_id IS NOT NULL GROUP BY p.user_id
"""
