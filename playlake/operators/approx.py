"""Approximate summaries that stay cheap over all history.

Distinct counts use HyperLogLog++ sketches (`approx_count_distinct`), which
merge map-side and ship a fixed-size sketch per group through the shuffle;
quantiles use Spark's mergeable percentile sketch. Heavy hitters are found
from per-video counts, which combine map-side into one row per video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.fields import trim_ws
from playlake.functions.time import utc_date

# Relative standard errors of the distinct-count sketches; the error bounds the
# reports promise (5% per channel, 2% per day and region) are several standard
# errors wide.
CHANNEL_REACH_RSD = 0.01
DAILY_USERS_RSD = 0.004
QUANTILE_ACCURACY = 10_000


def approx_channel_reach(plays: DataFrame, rsd: float = CHANNEL_REACH_RSD) -> DataFrame:
    """Per channel: exact plays and approximate distinct viewers."""
    return (
        plays.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.approx_count_distinct("user_id", rsd).alias("approx_viewers"))
    )


def approx_daily_active_users(plays: DataFrame, rsd: float = DAILY_USERS_RSD) -> DataFrame:
    """Per UTC day and region: approximate distinct viewers."""
    return (
        plays.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("play_date"), F.upper(trim_ws("geo_cd")).alias("region"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_minutes_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per video: count of minute values, approximate median and 90th percentile."""
    q = F.percentile_approx("minutes_played", [0.5, 0.9], accuracy)
    return (
        plays.where(F.col("video_id").isNotNull() & F.col("minutes_played").isNotNull())
        .groupBy("video_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("video_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_videos(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Videos holding at least `share` of all plays with a video, and their plays.

    Per-video counts are exact (map-side combined); the total is their sum, a
    one-row aggregate broadcast back for the threshold.
    """
    counts = plays.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.count(F.lit(1)).alias("approx_plays"))
    total = counts.agg(F.sum("approx_plays").alias("_n"))
    return (
        counts.join(F.broadcast(total), F.col("approx_plays") >= F.col("_n") * F.lit(share))
        .select("video_id", "approx_plays")
    )
