"""Jobs over the inbound feeds and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import clean, enrich, feeds, sampling
from playlake.plans import common
from playlake.session import checkpoint_root
from playlake.sinks.lake import Lake
from playlake.sources import feeds as readers
from playlake.sources import lookups
from playlake.sources.tables import read_table


def read_csv_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound CSV lines parsed into the ten raw fields."""
    return readers.parse_csv_lines(read_table(spark, tables_dir, "feed_csv"))


def read_xml_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound XML lines parsed into the ten raw fields."""
    return readers.parse_xml_lines(read_table(spark, tables_dir, "feed_xml"))


def parse_json_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages parsed into one row per play event."""
    return readers.parse_json_messages(read_table(spark, tables_dir, "stream_messages"))


def unify_play_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw play table from all three feeds."""
    return feeds.unify_sources(
        read_csv_plays(spark, tables_dir), read_xml_plays(spark, tables_dir), parse_json_plays(spark, tables_dir)
    )


def clean_play_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound CSV records typed as lake columns."""
    return clean.clean_play_fields(read_csv_plays(spark, tables_dir))


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound CSV records filled from the lookups; unresolved ones rejected."""
    return enrich.enrich_plays(
        read_csv_plays(spark, tables_dir),
        common.video_creator(spark, tables_dir),
        common.channel_geo(spark, tables_dir),
    )


def quarantine_rejected_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound CSV records that ingestion rejects, with the reason and line.

    The records are also written to the quarantine table of a lake under the
    session's checkpoint folder, beside where the load would be staged.
    """
    raw = readers.parse_csv_lines(read_table(spark, tables_dir, "feed_csv"), keep_line=True)
    rejected = enrich.rejected_plays(
        raw, common.video_creator(spark, tables_dir), common.channel_geo(spark, tables_dir)
    ).select("file_name", "line_no", "line", "reason")
    from playlake.plans.lake import DEFAULT_LOAD_TIME, new_lake

    lake = new_lake(spark)
    lake.quarantine(rejected, "csv", DEFAULT_LOAD_TIME, "csv-load")
    return lake.quarantined("csv", rejected.schema).select(*rejected.columns)


def sample_feed_records(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """A repeatable sample of parsed CSV records, replacing the last sample."""
    sample = sampling.sample_records(read_csv_plays(spark, tables_dir), fraction, seed)
    return Lake(spark, f"{checkpoint_root(spark)}/feed-samples").replace_sample(sample, "csv")


def load_channel_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_channel_geo(read_table(spark, tables_dir, "channel_regions"))


def load_video_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_video_creator(read_table(spark, tables_dir, "video_creators"))


def load_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_subscriptions(read_table(spark, tables_dir, "subscribers"))


def load_user_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_user_creators(read_table(spark, tables_dir, "user_follows"))


def load_royalty_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.load_royalty_rates(read_table(spark, tables_dir, "royalty_rates"))
