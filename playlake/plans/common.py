"""Table access shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlake.session import stored
from playlake.sources import lookups
from playlake.sources.tables import read_table


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_lake")


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_staging")


def subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subscriber, stored, for joins to plays.

    Adaptive execution splits the partition of a heavy user only if the lookup is not aggregated in the
    join's own stage, and, before an aggregation by user, only if it may add a shuffle for that.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return stored(lookups.load_subscriptions(read_table(spark, tables_dir, "subscribers")), "subscriptions")


def channel_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_channel_geo(read_table(spark, tables_dir, "channel_regions"))


def video_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_video_creator(read_table(spark, tables_dir, "video_creators"))


def play_lookups(spark: SparkSession, tables_dir: str) -> Callable[[], tuple[DataFrame, DataFrame]]:
    """Reads the creators by video and the regions by channel as they are at each call."""
    return lambda: (video_creator(spark, tables_dir), channel_geo(spark, tables_dir))


def user_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_user_creators(read_table(spark, tables_dir, "user_follows"))


def royalty_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_royalty_rates(read_table(spark, tables_dir, "royalty_rates"))
