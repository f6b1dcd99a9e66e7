"""Streaming jobs over the stored topic messages.

The `stream_messages` table is read as a stream of message files (the spool
form of the topic); each job runs until every available message is processed
(`availableNow`), with its progress in a checkpoint under the session's
checkpoint folder, and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.message_log import pending_messages
from playlake.plans import common
from playlake.plans.lake import new_lake, promote_staged_loads
from playlake.schema import LAKE_COLUMNS, RAW_PLAY_FIELDS
from playlake.session import stored, work_dir
from playlake.sources.tables import read_table, table_path
from playlake.streaming import aggregates as agg
from playlake.streaming import ingest
from playlake.streaming.sources import read_message_files

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_files(spark, table_path(tables_dir, "stream_messages"))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed play events of the message stream, each exactly once."""
    root = work_dir(spark, "stream-plays")
    events = ingest.message_events(_messages(spark, tables_dir))
    _finish(agg.write_rows(events, f"{root}/events", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/events").select(
        "topic_partition", "msg_offset", "element_no", "arrival_ts", *RAW_PLAY_FIELDS
    )


def ingest_stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the message stream in micro-batches; returns the staged rows."""
    lake = new_lake(spark).seed_marks(read_table(spark, tables_dir, "lake_marks"))
    query = ingest.ingest_stream(
        _messages(spark, tables_dir),
        lake,
        common.play_lookups(spark, tables_dir),
        checkpoint=f"{lake.root}/_checkpoints/ingest-stream",
        available_now=True,
    )
    _finish(query)
    return lake.staging().where("load_id LIKE 'stream-%'").select(*LAKE_COLUMNS)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.enrich_stream(
        _messages(spark, tables_dir), common.video_creator(spark, tables_dir), common.channel_geo(spark, tables_dir)
    )


def _change_log(spark: SparkSession, name: str, aggregate: DataFrame, keys: list[str]) -> DataFrame:
    root = work_dir(spark, name)
    _finish(agg.write_change_log(aggregate, f"{root}/log", f"{root}/checkpoint", available_now=True))
    schema = T.StructType([f for f in aggregate.schema.fields])
    return agg.read_change_log(spark, f"{root}/log", keys, schema)


def stream_channel_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and likes per channel and hour, kept current as messages arrive."""
    return _change_log(
        spark, "stream-channel-hourly", agg.channel_views_hourly(_events(spark, tables_dir)), ["channel_id", "window_start"]
    )


def stream_running_user_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running plays and minutes per user."""
    return _change_log(spark, "stream-user-minutes", agg.running_user_minutes(_events(spark, tables_dir)), ["user_id"])


def stream_late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: events, late events and events without a play time."""
    raw = ingest.message_events(_messages(spark, tables_dir))
    return _change_log(spark, "stream-late-audit", agg.late_event_audit(raw), ["arrival_hour"])


def stream_region_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: events accepted as sent, after a fill, and rejected."""
    assessed = ingest.assess_stream(
        _messages(spark, tables_dir), common.video_creator(spark, tables_dir), common.channel_geo(spark, tables_dir)
    )
    return _change_log(spark, "stream-fill-rate", agg.region_fill_rate(assessed), ["arrival_hour"])


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing sessions per user from the message stream."""
    root = work_dir(spark, "stream-sessions")
    sessions = agg.user_sessions(_events(spark, tables_dir))
    _finish(agg.write_snapshot(sessions, f"{root}/sessions", f"{root}/checkpoint", available_now=True))
    return agg.read_snapshot(spark, f"{root}/sessions", sessions.schema)


def stream_retry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not producer retries."""
    root = work_dir(spark, "stream-retries")
    sends = agg.keyed_sends(_messages(spark, tables_dir))
    _finish(agg.write_rows(sends, f"{root}/messages", f"{root}/checkpoint", available_now=True))
    return agg.drop_retries(spark.read.schema(sends.schema).parquet(f"{root}/messages"))


def stream_bad_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that yield no play events, written to their own table."""
    root = work_dir(spark, "stream-bad-messages")
    bad = agg.bad_messages(_messages(spark, tables_dir))
    _finish(agg.write_rows(bad, f"{root}/messages", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/messages")


def stream_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging micro-batch: how long its messages waited between arrival and staging."""
    batches = read_table(spark, tables_dir, "stream_batches")
    return _change_log(
        spark, "stream-ingest-lag", agg.ingest_lag(_messages(spark, tables_dir), batches), ["process_time", "load_id"]
    )


def live_channel_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and likes per channel up to the minute.

    Promoted plays are counted once. The stream keeps the counts of the messages that no micro-batch has
    staged yet, and the two are added when the result is read.
    """
    played = stored(agg.channel_views(promote_staged_loads(spark, tables_dir)), "channel-views")
    pending = pending_messages(_messages(spark, tables_dir), read_table(spark, tables_dir, "stream_batches"))
    events = ingest.enrich_stream(pending, common.video_creator(spark, tables_dir), common.channel_geo(spark, tables_dir))
    return agg.add_live_views(played, _change_log(spark, "live-channels", agg.channel_views(events), ["channel_id"]))
