"""Live aggregates and filters over the message stream.

Each aggregate is a plain DataFrame function (it runs on batch data too) plus
a sink that keeps results exact across restarts:

* update-mode aggregates append the rows changed by each micro-batch, tagged
  with the batch id, to a change log; the current result is the latest row
  per key. A replayed batch appends the same values again, which the
  latest-row read absorbs, so the log is idempotent.
* session windows can merge earlier sessions away, which an update stream
  cannot retract, so sessions use complete mode and replace a snapshot.

No watermark drops late events here: the totals must equal the batch result,
so state for every key is kept in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.fields import parse_event_time, trim_ws
from playlake.functions.time import utc_hour
from playlake.operators.message_log import staged_messages
from playlake.sources.feeds import json_event_count

SESSION_GAP = "30 minutes"
LATE_AFTER_SECONDS = 3600
RETRY_WINDOW_SECONDS = 3600
STAGING_CADENCE_SECONDS = 300
BATCH = "_batch"


# Aggregates -------------------------------------------------------------------
def channel_views_hourly(events: DataFrame) -> DataFrame:
    """Plays and likes per channel and UTC hour of play time."""
    return (
        events.where(F.col("channel_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("channel_id", utc_hour("ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.coalesce(F.col("liked"), F.lit(False))).alias("likes"))
    )


def running_user_minutes(events: DataFrame) -> DataFrame:
    """Running plays and minutes per user."""
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("minutes_played").alias("minutes"))
    )


def late_event_audit(raw_events: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: events, late ones and ones without a play time."""
    ts = parse_event_time("timestamp")
    late = F.unix_micros(ts) < F.unix_micros("arrival_ts") - F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return raw_events.groupBy(utc_hour("arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late"), F.count_if(ts.isNull()).alias("no_time")
    )


def region_fill_rate(assessed_events: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: events accepted as sent, after a fill, rejected."""
    accepted = F.col("reject_reason").isNull()
    return assessed_events.groupBy(utc_hour("arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(accepted & ~F.col("filled")).alias("as_sent"),
        F.count_if(accepted & F.col("filled")).alias("filled"),
        F.count_if(~accepted).alias("rejected"),
    )


def user_sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Viewing sessions per user: a gap longer than `gap` starts a new one."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", F.session_window("ts", gap))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("plays"),
            F.sum("minutes_played").alias("minutes"),
        )
        .drop("session_window")
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that yield no play events, with the reason."""
    n = json_event_count("value")
    blank = F.col("value").isNull() | (trim_ws("value") == "")
    valid_empty = (n == 0) | (trim_ws("value") == "null")
    reason = F.when(blank, "empty").when(valid_empty, "no_events").otherwise("malformed")
    return messages.where(blank | n.isNull() | (n == 0)).select(
        "topic_partition", "msg_offset", "arrival_ts", "value", reason.alias("reason")
    )


# Retry removal -----------------------------------------------------------------
def keyed_sends(messages: DataFrame) -> DataFrame:
    """Position, arrival and payload hash of every message, as the stream stores them."""
    return messages.select("topic_partition", "msg_offset", "arrival_ts", F.sha2("value", 256).alias("payload"))


def drop_retries(sends: DataFrame) -> DataFrame:
    """Messages that are not producer retries (the same payload up to an hour earlier).

    The stream itself keeps no state and so cannot lose a late message: a message that arrives days late is
    compared with its neighbours in arrival time when the result is read. An earlier send within an hour lies
    in the same clock hour or the one before, so payloads are compared per hour, and only the latest arrival
    of each hour is carried to the next. A payload that repeats all day is never one group. Messages
    without a value are never retries.
    """
    hour = F.floor(F.unix_micros("arrival_ts") / (RETRY_WINDOW_SECONDS * 1_000_000)).cast("long")
    valued = sends.where("payload IS NOT NULL").withColumn("hour", hour)
    order = Window.partitionBy("payload", "hour").orderBy("arrival_ts", "topic_partition", "msg_offset")
    last = valued.groupBy("payload", (F.col("hour") + 1).alias("hour")).agg(F.max("arrival_ts").alias("hour_before"))
    before = F.coalesce(F.col("previous"), F.col("hour_before"))
    gap = F.unix_micros("arrival_ts") - F.unix_micros(before)
    first_sends = (
        valued.withColumn("previous", F.lag("arrival_ts").over(order))
        .join(last, ["payload", "hour"], "left")
        .where(before.isNull() | (gap > RETRY_WINDOW_SECONDS * 1_000_000))
    )
    columns = ["topic_partition", "msg_offset", "arrival_ts"]
    return first_sends.select(*columns).unionByName(sends.where("payload IS NULL").select(*columns))


def ingest_lag(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Per micro-batch of the staging log: messages taken and their delay from arrival to staging, in seconds."""
    delay = F.col("process_time") - F.unix_micros("arrival_ts") / F.lit(1e6)
    return (
        staged_messages(messages, batches)
        .select("process_time", "load_id", delay.alias("delay"))
        .groupBy("process_time", "load_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("delay").alias("min_delay"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") > STAGING_CADENCE_SECONDS).alias("late_messages"),
        )
    )


def channel_views(events: DataFrame) -> DataFrame:
    """Views and likes per channel; plays without a channel are a group of their own."""
    liked = F.count_if(F.coalesce(F.col("liked"), F.lit(False)))
    return events.groupBy("channel_id").agg(F.count(F.lit(1)).alias("views"), liked.alias("likes"))


def add_live_views(stored_views: DataFrame, live_views: DataFrame) -> DataFrame:
    """Views and likes of stored and live plays together, and the live views alone."""
    both = stored_views.withColumn("live_views", F.lit(0).cast("long")).unionByName(live_views.withColumn("live_views", F.col("views")))
    return both.groupBy("channel_id").agg(*[F.sum(c).alias(c) for c in ("views", "likes", "live_views")])


# Sinks ---------------------------------------------------------------------------
def _start(writer, checkpoint: str, available_now: bool, trigger: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def write_change_log(
    aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger: str = "5 minutes"
) -> StreamingQuery:
    """Run an update-mode aggregate, appending changed rows with the batch id."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(append)
    return _start(writer, checkpoint, available_now, trigger)


def read_change_log(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current result of a change log: the latest row of every key."""
    log = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def write_snapshot(
    aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger: str = "5 minutes"
) -> StreamingQuery:
    """Run a complete-mode aggregate and store its result after each batch; `read_snapshot` gives the latest.

    Two partitions take turns: a batch replaces the result before the last one, so a whole result is there at any time.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumns({"_batch": F.lit(batch_id).cast("long"), "_turn": F.lit(batch_id % 2)})
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_turn").parquet(path)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(replace)
    return _start(writer, checkpoint, available_now, trigger)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest result that `write_snapshot` has stored."""
    fields = [*schema.fields, T.StructField("_batch", T.LongType()), T.StructField("_turn", T.IntegerType())]
    stored = spark.read.schema(T.StructType(fields)).parquet(path)
    latest = stored.agg(F.max("_batch")).first()[0]
    return stored.where(F.col("_batch") == F.lit(latest)).select(*schema.fieldNames())


def write_rows(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger: str = "5 minutes"
) -> StreamingQuery:
    """Append stream rows to a Parquet table; the file sink commits each batch once."""
    writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer, checkpoint, available_now, trigger)


__all__ = [
    "add_live_views",
    "bad_messages",
    "channel_views",
    "channel_views_hourly",
    "drop_retries",
    "ingest_lag",
    "keyed_sends",
    "late_event_audit",
    "read_change_log",
    "read_snapshot",
    "region_fill_rate",
    "running_user_minutes",
    "user_sessions",
    "write_change_log",
    "write_rows",
    "write_snapshot",
]
