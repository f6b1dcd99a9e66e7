"""Filling missing creators and regions from lookups, and rejecting plays.

A play's creator is missing -> take the lead creator of its video; its region
is missing -> take the region of its channel. A present value is never
replaced (not even `Invalid`). After the fill, a play whose creator or region
is still missing, or is exactly `Invalid`, is rejected.

The lookups have one row per key, so the left joins never multiply plays. The
channel lookup is bounded by the channel catalogue (a few thousand rows) and is
broadcast; the video lookup grows with the catalogue and is left to adaptive
execution, which broadcasts it when its measured size allows and otherwise
splits the partitions of hot videos.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.fields import is_missing, parse_integral, trim_ws
from playlake.operators.clean import clean_play_fields

REASON_CREATOR = "creator"
REASON_GEO = "geo"


def _unresolved(c: Column) -> Column:
    return is_missing(c) | (trim_ws(c) == "Invalid")


def fill_creator(raw: DataFrame, video_creator: DataFrame) -> DataFrame:
    """Fill a missing creator from the play's video; adds `creator_filled`.

    Only plays without a creator look for their video. The others get a spread-out negative key that matches
    none, so the plays of a popular video do not meet in one task.
    """
    creators = video_creator.select(
        F.col("video_id").alias("_video_key"), F.col("creator_id").cast("string").alias("_lookup_creator")
    )
    missing = is_missing("creator_id")
    elsewhere = -1 - F.xxhash64(*raw.columns).bitwiseAND(F.lit((1 << 62) - 1))
    key = F.coalesce(F.when(missing, parse_integral("video_id")), elsewhere)
    joined = raw.withColumn("_video_key", key).join(creators, "_video_key", "left")
    out = [
        F.when(missing, F.col("_lookup_creator")).otherwise(F.col("creator_id")).alias(c) if c == "creator_id" else F.col(c)
        for c in raw.columns
    ]
    return joined.select(*out, (missing & F.col("_lookup_creator").isNotNull()).alias("creator_filled"))


def fill_geo(raw: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Fill a missing region from the play's channel; adds `geo_filled`.

    The channel list is bounded by the channel catalogue and is broadcast.
    """
    regions = channel_geo.select(F.col("channel_id").alias("_channel_key"), F.col("geo_cd").alias("_lookup_geo"))
    joined = raw.withColumn("_channel_key", parse_integral("channel_id")).join(F.broadcast(regions), "_channel_key", "left")
    missing = is_missing("geo_cd")
    out = [
        F.when(missing, F.col("_lookup_geo")).otherwise(F.col("geo_cd")).alias(c) if c == "geo_cd" else F.col(c)
        for c in raw.columns
    ]
    return joined.select(*out, (missing & F.col("_lookup_geo").isNotNull()).alias("geo_filled"))


def reject_reason() -> Column:
    """`creator`, else `geo`, for a play still unresolved; NULL when accepted."""
    return F.when(_unresolved(F.col("creator_id")), F.lit(REASON_CREATOR)).when(
        _unresolved(F.col("geo_cd")), F.lit(REASON_GEO)
    )


def drop_unresolved(raw: DataFrame) -> DataFrame:
    """Keep plays whose creator and region are present and not `Invalid`."""
    return raw.where(reject_reason().isNull())


def fill_from_lookups(raw: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Raw plays with creator and region filled, plus the outcome.

    Adds `filled` (a missing creator or region took a looked-up value) and
    `reject_reason` (`creator`, else `geo`, else NULL for an accepted play).
    """
    filled = fill_geo(fill_creator(raw, video_creator), channel_geo)
    return filled.select(
        *raw.columns,
        (F.col("creator_filled") | F.col("geo_filled")).alias("filled"),
        reject_reason().alias("reject_reason"),
    )


def enrich_plays(raw: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Accepted plays, filled and typed as lake columns."""
    assessed = fill_from_lookups(raw, video_creator, channel_geo)
    accepted = assessed.where(F.col("reject_reason").isNull()).drop("filled", "reject_reason")
    return clean_play_fields(accepted)


def rejected_plays(raw: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Rejected plays with their raw fields and a `reason`."""
    assessed = fill_from_lookups(raw, video_creator, channel_geo)
    return assessed.where(F.col("reject_reason").isNotNull()).withColumnRenamed("reject_reason", "reason").drop("filled")
