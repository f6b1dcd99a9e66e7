"""The play reports published from the main table, and their readme variants.

All reports cover the whole history. A NULL key is its own group, distinct
counts skip NULLs and a sum over only NULLs is NULL. Every report is an
aggregation with partial (map-side) aggregation, so a hot channel or video is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.time import utc_month_start
from playlake.operators.ranking import with_position
from playlake.schema import PLAY_COLUMNS
from playlake.sources.lookups import ROYALTY_RATES_SQL

MONEY = T.DecimalType(20, 2)


def is_royalty_eligible() -> Column:
    return F.coalesce(F.col("liked"), F.lit(False)) & (F.col("video_end_type") == 0)


def royalty_eligible(plays: DataFrame) -> DataFrame:
    """Liked and completed plays; NULL in either makes a play ineligible."""
    return plays.where(is_royalty_eligible())


def popular_channel(plays: DataFrame) -> DataFrame:
    """Per channel: distinct videos and distinct users played."""
    return plays.groupBy("channel_id").agg(
        F.countDistinct("video_id").alias("distinct_video_count"),
        F.countDistinct("user_id").alias("distinct_user_count"),
    )


def connected_creator(plays: DataFrame) -> DataFrame:
    """Per creator: distinct users who played its videos."""
    return plays.groupBy("creator_id").agg(F.countDistinct("user_id").alias("user_count"))


def video_max_revenue(plays: DataFrame) -> DataFrame:
    """Per video: total minutes of liked, completed plays (the royalty basis)."""
    return royalty_eligible(plays).groupBy("video_id").agg(F.sum("minutes_played").alias("duration"))


def order_report(report: DataFrame, measures: list[str], key: str) -> DataFrame:
    """Sort a report by its measures, largest first, then by key (NULL last)."""
    return report.orderBy(*[F.desc_nulls_last(m) for m in measures], F.asc_nulls_last(key))


def _channel_order() -> list[Column]:
    return [F.desc("distinct_video_count"), F.desc("distinct_user_count"), F.asc_nulls_last("channel_id")]


def channel_ranking(plays: DataFrame) -> DataFrame:
    """`popular_channel` with its 1-based position: videos, then users, desc."""
    ranked = with_position(popular_channel(plays), _channel_order())
    return ranked.select("position", "channel_id", "distinct_video_count", "distinct_user_count")


def channel_views_likes(plays: DataFrame) -> DataFrame:
    """Per channel: views (plays) and likes, with position by views then likes."""
    counts = plays.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.coalesce(F.col("liked"), F.lit(False))).alias("likes")
    )
    order = [F.desc("views"), F.desc("likes"), F.asc_nulls_last("channel_id")]
    return with_position(counts, order).select("channel_id", "views", "likes", "position")


def _rate_or_zero() -> Column:
    return F.coalesce(F.col("rate"), F.lit(0).cast(T.DecimalType(10, 2)))


def video_royalty(plays: DataFrame, royalty_rates: DataFrame) -> DataFrame:
    """Royalty per video: each eligible play earns its creator's per-play rate.

    Eligible plays are first counted per (video, creator), so the rate join
    sees one row per pair instead of one per play.
    """
    counted = royalty_eligible(plays).groupBy("video_id", "creator_id").agg(F.count(F.lit(1)).alias("_plays"))
    priced = counted.join(royalty_rates, "creator_id", "left")
    return priced.groupBy("video_id").agg(F.sum(F.col("_plays") * _rate_or_zero()).cast(MONEY).alias("royalty"))


def creator_royalty_statement(plays: DataFrame, royalty_rates: DataFrame) -> DataFrame:
    """Monthly statement per creator: eligible plays, rate and amount."""
    eligible = royalty_eligible(plays).where(F.col("creator_id").isNotNull() & F.col("ts").isNotNull())
    counted = eligible.groupBy("creator_id", utc_month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return counted.join(royalty_rates, "creator_id", "left").select(
        "creator_id",
        "month",
        "plays",
        F.col("rate"),
        (F.col("plays") * _rate_or_zero()).cast(MONEY).alias("amount"),
    )


def creator_royalty_corrections(plays: DataFrame, royalty_rates: DataFrame) -> DataFrame:
    """Per creator and month with repeated plays: plays paid, distinct plays, and the amount paid for the repeats.

    Rows that are equal in all ten play columns are one play, whichever loads stored them.
    """
    eligible = royalty_eligible(plays).where(F.col("creator_id").isNotNull() & F.col("ts").isNotNull())
    distinct = eligible.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("times"))
    counted = distinct.groupBy("creator_id", utc_month_start("ts").alias("month")).agg(
        F.sum("times").alias("paid_plays"), F.count(F.lit(1)).alias("distinct_plays")
    )
    repeats = F.col("paid_plays") - F.col("distinct_plays")
    return counted.where(repeats > 0).join(royalty_rates, "creator_id", "left").select(
        "creator_id", "month", "paid_plays", "distinct_plays", (repeats * _rate_or_zero()).cast(MONEY).alias("overpaid")
    )


# Equivalent SQL (DuckDB) over the raw tables.
POPULAR_CHANNEL_SQL = """
SELECT channel_id, count(DISTINCT video_id) AS distinct_video_count, count(DISTINCT user_id) AS distinct_user_count
FROM play_lake GROUP BY channel_id
"""

CONNECTED_CREATOR_SQL = """
SELECT creator_id, count(DISTINCT user_id) AS user_count FROM play_lake GROUP BY creator_id
"""

VIDEO_MAX_REVENUE_SQL = """
SELECT video_id, CAST(sum(minutes_played) AS BIGINT) AS duration
FROM play_lake WHERE liked AND video_end_type = 0 GROUP BY video_id
"""

CHANNEL_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distinct_video_count DESC, distinct_user_count DESC,
                                        channel_id ASC NULLS LAST) AS INTEGER) AS position,
       channel_id, distinct_video_count, distinct_user_count
FROM ({POPULAR_CHANNEL_SQL})
"""

CHANNEL_VIEWS_LIKES_SQL = """
SELECT channel_id, views, likes,
       CAST(row_number() OVER (ORDER BY views DESC, likes DESC, channel_id ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT channel_id, count(*) AS views, count(*) FILTER (WHERE liked) AS likes FROM play_lake GROUP BY channel_id)
"""

VIDEO_ROYALTY_SQL = f"""
WITH rates AS ({ROYALTY_RATES_SQL})
SELECT video_id, CAST(sum(coalesce(r.rate, 0)) AS DECIMAL(20, 2)) AS royalty
FROM play_lake p LEFT JOIN rates r ON p.creator_id = r.creator_id
WHERE p.liked AND p.video_end_type = 0
GROUP BY video_id
"""

CREATOR_ROYALTY_STATEMENT_SQL = f"""
WITH rates AS ({ROYALTY_RATES_SQL}),
counted AS (
  SELECT creator_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS plays
  FROM play_lake WHERE liked AND video_end_type = 0 AND creator_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2)
SELECT c.creator_id, c.month, c.plays, r.rate, CAST(c.plays * coalesce(r.rate, 0) AS DECIMAL(20, 2)) AS amount
FROM counted c LEFT JOIN rates r ON c.creator_id = r.creator_id
"""

CREATOR_ROYALTY_CORRECTIONS_SQL = f"""
WITH rates AS ({ROYALTY_RATES_SQL}),
counted AS (
  SELECT creator_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         CAST(sum(times) AS BIGINT) AS paid_plays, count(*) AS distinct_plays
  FROM (SELECT {", ".join(PLAY_COLUMNS)}, count(*) AS times FROM play_lake
        WHERE liked AND video_end_type = 0 AND creator_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
  GROUP BY 1, 2)
SELECT c.creator_id, month, paid_plays, distinct_plays,
       CAST((paid_plays - distinct_plays) * coalesce(rate, 0) AS DECIMAL(20, 2)) AS overpaid
FROM counted c LEFT JOIN rates r ON c.creator_id = r.creator_id WHERE paid_plays > distinct_plays
"""
