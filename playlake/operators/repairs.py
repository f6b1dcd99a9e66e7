"""Lookup entries that stored plays suggest for videos and channels the lookups do not resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.lake_audit import REGIONS
from playlake.sources.lookups import CHANNEL_GEO_SQL, VIDEO_CREATOR_SQL


def _proposals(lookup: str, evidence: DataFrame, resolved: DataFrame) -> DataFrame:
    """The commonest value of every unresolved id; of equally common ones the greatest."""
    counts = evidence.groupBy("id", "value").agg(F.count(F.lit(1)).alias("n")).join(resolved, "id", "left_anti")
    best = counts.groupBy("id").agg(F.max(F.struct("n", "value")).alias("best"), F.sum("n").alias("plays"))
    return best.select(
        F.lit(lookup).alias("lookup"), "id", F.col("best.value").cast("string").alias("value"), F.col("best.n").alias("support"), "plays"
    )


def propose_lookup_repairs(plays: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """A creator per unknown video and a region per channel without a valid one, with the plays that show it."""
    videos = plays.where("video_id IS NOT NULL AND creator_id IS NOT NULL")
    channels = plays.where(F.col("channel_id").isNotNull() & F.col("geo_cd").isin(*REGIONS))
    return _proposals(
        "video", videos.selectExpr("video_id AS id", "creator_id AS value"), video_creator.selectExpr("video_id AS id")
    ).unionByName(
        _proposals(
            "channel",
            channels.selectExpr("channel_id AS id", "geo_cd AS value"),
            channel_geo.where("geo_cd <> 'Invalid'").selectExpr("channel_id AS id"),
        )
    )


def apply_lookup_repairs(repairs: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both lookups with the proposed entries added; a proposed region replaces an `Invalid` one."""
    videos = repairs.where("lookup = 'video'").select(F.col("id").alias("video_id"), F.col("value").cast("long").alias("creator_id"))
    channels = repairs.where("lookup = 'channel'").select(F.col("id").alias("channel_id"), F.col("value").alias("geo_cd"))
    valid = channel_geo.join(channels, "channel_id", "left_anti")
    return video_creator.unionByName(videos), valid.unionByName(channels)


PROPOSE_LOOKUP_REPAIRS_SQL = f"""
WITH vc AS ({VIDEO_CREATOR_SQL}), cg AS ({CHANNEL_GEO_SQL}),
v AS (SELECT video_id AS id, creator_id AS value, count(*) AS n FROM play_lake
      WHERE video_id IS NOT NULL AND creator_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM vc) GROUP BY ALL),
c AS (SELECT channel_id AS id, geo_cd AS value, count(*) AS n FROM play_lake
      WHERE channel_id IS NOT NULL AND geo_cd IN ('A', 'AP', 'J', 'E', 'AU')
        AND channel_id NOT IN (SELECT channel_id FROM cg WHERE geo_cd <> 'Invalid') GROUP BY ALL)
SELECT 'video' AS lookup, id, CAST(value AS VARCHAR) AS value, n AS support,
       (SELECT CAST(sum(n) AS BIGINT) FROM v w WHERE w.id = v.id) AS plays
FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, value DESC) = 1
UNION ALL
SELECT 'channel', id, value, n, (SELECT CAST(sum(n) AS BIGINT) FROM c w WHERE w.id = c.id)
FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, value DESC) = 1
"""
