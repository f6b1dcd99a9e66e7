"""Load-test data: synthetic plays shaped like the stored ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.fields import trim_ws
from playlake.operators.synthetic import synthetic_table
from playlake.plans import common
from playlake.schema import RAW_PLAY_FIELDS


def play_spec(plays: DataFrame) -> dict:
    """A column specification with the id ranges, codes and times of `plays`.

    Reads one row of aggregates; region codes are the distinct trimmed codes,
    a set the size of the region code list. Videos and viewers are drawn as
    unevenly as their most frequent one shows.
    """
    stats = plays.agg(
        *[F.min(c).alias(f"{c}_lo") for c in ("user_id", "video_id", "creator_id", "channel_id")],
        *[F.max(c).alias(f"{c}_hi") for c in ("user_id", "video_id", "creator_id", "channel_id")],
        F.max("minutes_played").alias("minutes_hi"),
        F.min("ts").alias("ts_lo"),
        F.max("ts").alias("ts_hi"),
    ).first()
    regions = sorted(r[0] for r in plays.select(F.upper(trim_ws("geo_cd"))).distinct().collect() if r[0])

    def ints(c: str) -> dict:
        return {"start_range": stats[f"{c}_lo"] or 0, "end_range": stats[f"{c}_hi"] or 0, "incremental_by": 0}

    def uneven(c: str) -> dict:
        counts = plays.where(F.col(c).isNotNull()).groupBy(c).count()
        most, all_plays = counts.agg(F.max("count"), F.sum("count")).first()
        return ints(c) | {"top_share": most / all_plays if most else 0}

    fmt = "%d/%m/%Y %H:%M:%S"
    lo = stats["ts_lo"] or datetime(2025, 9, 1, tzinfo=timezone.utc)
    hi = stats["ts_hi"] or datetime(2025, 12, 1, tzinfo=timezone.utc)
    info = [
        {"var_name": "liked", "var_type": "bool", "var_constraint": {"default": []}},
        {"var_name": "user_id", "var_type": "int", "var_constraint": uneven("user_id")},
        {"var_name": "video_end_type", "var_type": "str", "var_constraint": {"default": ["0", "1", "2", "3"]}},
        {"var_name": "minutes_played", "var_type": "int",
         "var_constraint": {"start_range": 1, "end_range": max(1, stats["minutes_hi"] or 1)}},
        {"var_name": "video_id", "var_type": "int", "var_constraint": uneven("video_id")},
        {"var_name": "geo_cd", "var_type": "str", "var_constraint": {"default": regions or ["A"], "allow_null": True}},
        {"var_name": "channel_id", "var_type": "int", "var_constraint": ints("channel_id")},
        {"var_name": "creator_id", "var_type": "int", "var_constraint": ints("creator_id")},
        {"var_name": "timestamp", "var_type": "datetime", "var_constraint": {
            "start_date_time": lo.astimezone(timezone.utc).strftime(fmt),
            "end_date_time": hi.astimezone(timezone.utc).strftime(fmt),
            "date_time_format": fmt}},
        {"var_name": "disliked", "var_type": "bool", "var_constraint": {"default": []}},
    ]
    return {"data_info": info}


def synthetic_plays(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic raw plays as the main table holds, shaped like it."""
    plays = common.plays(spark, tables_dir)
    rows = plays.count()
    table = synthetic_table(spark, play_spec(plays), rows, seed)
    return table.select("id", *[F.col(c).cast("string").alias(c) for c in RAW_PLAY_FIELDS])
