"""Lookup tables, normalised to numeric keys with one row per key.

Raw keys carry a letter prefix (`CH7012`, `V3000123`, `U1000123`, `A5000456`)
whose numeric rest is the lake id. A key that does not normalise is ignored.
Keeping one row per key means a lookup join can never multiply plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.fields import strip_key_prefix, text_value


def load_channel_geo(channel_regions: DataFrame) -> DataFrame:
    """(`channel_id`, `geo_cd`) from (`channel_key`, `geo_cd`).

    Region values are trimmed, missing ones (NULL, blank, `null`) ignored;
    when a channel has several values (an alias key), the greatest wins.
    """
    return (
        channel_regions.select(
            strip_key_prefix("channel_key").alias("channel_id"), text_value("geo_cd").alias("geo_cd")
        )
        .where(F.col("channel_id").isNotNull() & F.col("geo_cd").isNotNull())
        .groupBy("channel_id")
        .agg(F.max("geo_cd").alias("geo_cd"))
    )


def load_video_creator(video_creators: DataFrame) -> DataFrame:
    """(`video_id`, `creator_id`): the greatest creator number of each video."""
    return (
        video_creators.select(
            strip_key_prefix("video_key").alias("video_id"), strip_key_prefix("creator_key").alias("creator_id")
        )
        .where(F.col("video_id").isNotNull() & F.col("creator_id").isNotNull())
        .groupBy("video_id")
        .agg(F.max("creator_id").alias("creator_id"))
    )


def load_subscriptions(subscribers: DataFrame) -> DataFrame:
    """(`user_id`, `start_date`, `end_date`), one row per user.

    The row with the greatest end date wins (a NULL end counts lowest), ties
    go to the greater start date. Numeric dates are epoch seconds.
    """

    def as_ts(c: str):
        field = subscribers.schema[c].dataType.simpleString()
        if field in ("timestamp", "timestamp_ntz"):
            return F.col(c).cast("timestamp")
        if field in ("int", "bigint", "double", "float") or field.startswith("decimal"):
            return F.timestamp_seconds(F.col(c))
        return F.col(c).try_cast("timestamp")

    rows = subscribers.select(
        strip_key_prefix("user_key").alias("user_id"),
        as_ts("start_date").alias("start_date"),
        as_ts("end_date").alias("end_date"),
    ).where(F.col("user_id").isNotNull())
    best = F.max(
        F.struct(
            F.col("end_date").isNotNull().alias("has_end"),
            F.col("end_date").alias("end_date"),
            F.col("start_date").isNotNull().alias("has_start"),
            F.col("start_date").alias("start_date"),
        )
    )
    return rows.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", F.col("b.start_date").alias("start_date"), F.col("b.end_date").alias("end_date")
    )


def load_user_creators(user_follows: DataFrame) -> DataFrame:
    """Distinct (`user_id`, `creator_id`) pairs from the follow lists."""
    return (
        user_follows.select(
            strip_key_prefix("user_key").alias("user_id"), F.explode("creator_keys").alias("creator_key")
        )
        .select("user_id", strip_key_prefix("creator_key").alias("creator_id"))
        .where(F.col("user_id").isNotNull() & F.col("creator_id").isNotNull())
        .distinct()
    )


def load_royalty_rates(royalty_rates: DataFrame) -> DataFrame:
    """(`creator_id`, `rate`): the greatest non-NULL rate of each creator."""
    return (
        royalty_rates.select(strip_key_prefix("creator_key").alias("creator_id"), F.col("rate"))
        .where(F.col("creator_id").isNotNull() & F.col("rate").isNotNull())
        .groupBy("creator_id")
        .agg(F.max("rate").alias("rate"))
    )


# Equivalent SQL (DuckDB dialect) of each loader over the raw lookup tables.
# Other modules embed these as common table expressions.
def _key_sql(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"TRY_CAST(NULLIF(regexp_extract({trimmed}, '^[A-Za-z]*([0-9]+)$', 1), '') AS BIGINT)"


def _text_sql(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {trimmed} IN ('', 'null') THEN NULL ELSE {trimmed} END"


CHANNEL_GEO_SQL = f"""
SELECT channel_id, max(geo_cd) AS geo_cd
FROM (SELECT {_key_sql('channel_key')} AS channel_id, {_text_sql('geo_cd')} AS geo_cd FROM channel_regions)
WHERE channel_id IS NOT NULL AND geo_cd IS NOT NULL
GROUP BY channel_id
"""

VIDEO_CREATOR_SQL = f"""
SELECT video_id, max(creator_id) AS creator_id
FROM (SELECT {_key_sql('video_key')} AS video_id, {_key_sql('creator_key')} AS creator_id FROM video_creators)
WHERE video_id IS NOT NULL AND creator_id IS NOT NULL
GROUP BY video_id
"""

SUBSCRIPTIONS_SQL = f"""
SELECT user_id, start_date, end_date FROM (
  SELECT user_id, start_date, end_date,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
  FROM (SELECT {_key_sql('user_key')} AS user_id, start_date, end_date FROM subscribers)
  WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

USER_CREATORS_SQL = f"""
SELECT DISTINCT user_id, creator_id FROM (
  SELECT {_key_sql('user_key')} AS user_id, {_key_sql('k')} AS creator_id
  FROM (SELECT user_key, unnest(creator_keys) AS k FROM user_follows))
WHERE user_id IS NOT NULL AND creator_id IS NOT NULL
"""

ROYALTY_RATES_SQL = f"""
SELECT creator_id, max(rate) AS rate
FROM (SELECT {_key_sql('creator_key')} AS creator_id, rate FROM royalty_rates)
WHERE creator_id IS NOT NULL AND rate IS NOT NULL
GROUP BY creator_id
"""
