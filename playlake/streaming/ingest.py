"""Streaming ingest: messages parsed, enriched and staged per micro-batch.

Filling and typing are the batch transforms. The lookups are read anew for every
micro-batch, so a video or channel that is added while the stream runs counts from
the next batch on. Each micro-batch is stamped with the batch's own time inside the
streaming plan, which Spark records in the offset log, so a replayed batch gets the
same stamp and load id and replaces its own load instead of adding a second copy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlake.operators.clean import stamp_process_time
from playlake.operators.enrich import enrich_plays, fill_from_lookups
from playlake.schema import LAKE_COLUMNS, PARTITION_COLUMNS
from playlake.sinks.lake import Lake
from playlake.sources.feeds import parse_json_messages
from playlake.streaming.sources import MAX_FILES, read_spool_text

#: Reads the lookups as they are now: creators by video, regions by channel.
Lookups = Callable[[], tuple[DataFrame, DataFrame]]

POSITION = ("topic_partition", "msg_offset", "arrival_ts")
DEFAULT_TRIGGER = "5 minutes"


def message_events(messages: DataFrame) -> DataFrame:
    """Raw play events of a message stream, with message position and arrival."""
    return parse_json_messages(messages, keep=POSITION)


def enrich_stream(messages: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Accepted, typed play events of a message stream."""
    return enrich_plays(message_events(messages), video_creator, channel_geo)


def assess_stream(messages: DataFrame, video_creator: DataFrame, channel_geo: DataFrame) -> DataFrame:
    """Every event with its fill outcome (`filled`, `reject_reason`)."""
    return fill_from_lookups(message_events(messages), video_creator, channel_geo)


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def ingest_stream(
    messages: DataFrame,
    lake: Lake,
    lookups: Lookups,
    checkpoint: str,
    name: str = "plays",
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Stage each non-empty micro-batch as one load and move the staged mark.

    `lookups()` reads the creators by video and the regions by channel. Progress lives in `checkpoint`; a
    restart resumes after the last committed batch.
    """
    stamped = stamp_process_time(message_events(messages))

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        plays = enrich_plays(batch, *lookups()).persist()
        try:
            first = plays.select("process_time").limit(1).collect()
            if not first:
                return
            load_id = f"stream-{name}-{batch_id:08d}"
            lake.stage(plays.select(*[c for c in LAKE_COLUMNS if c not in PARTITION_COLUMNS]), first[0][0], load_id)
        finally:
            plays.unpersist()

    writer = stamped.writeStream.queryName(f"ingest-{name}").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(stage_batch), trigger, available_now).start()


def run_until(start: Callable[[], StreamingQuery], stop_requested: Callable[[], bool], every_seconds: float = 300.0) -> int:
    """Run a query that ends by itself (`available_now`) every so often until a stop is requested; returns the number of runs.

    The request is read between two runs only, so it never cuts off a micro-batch.
    """
    runs = 0
    while True:
        due = time.monotonic() + every_seconds
        start().awaitTermination()
        runs += 1
        while not stop_requested():
            if time.monotonic() >= due:
                break
            time.sleep(min(1.0, every_seconds))
        else:
            return runs


def ingest_spool(
    lake: Lake,
    folder: str,
    lookups: Lookups,
    stop_requested: Callable[[], bool] = lambda: True,
    every_seconds: float = 300.0,
    max_files: int = MAX_FILES,
    clean_source: str | None = None,
) -> None:
    """Stage the message files dropped into `folder` until a stop is requested.

    The files stay where they are, and none is staged twice. With `clean_source` set to `delete`, Spark removes
    the files of a micro-batch when the next one is planned, by when their rows are staged. So that the last
    ones go too, the job then ends with a batch of its own: an empty file, which it takes back.
    """
    spark = lake.spark

    def start() -> StreamingQuery:
        lines = read_spool_text(spark, folder, max_files, clean_source)
        return ingest_stream(lines, lake, lookups, f"{lake.root}/_checkpoints/spool", "spool", available_now=True)

    run_until(start, stop_requested, every_seconds)
    if not clean_source:
        return
    end = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/end-{uuid.uuid4().hex}.txt")
    files = end.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.create(end).close()
    try:
        start().awaitTermination()
    finally:
        files.delete(end, False)
