"""Schemas of the play record, the lake tables and the lookups."""

from pyspark.sql import types as T

# The ten fields of a raw play, in wire order (CSV binds by this position).
RAW_PLAY_FIELDS = (
    "liked",
    "user_id",
    "video_end_type",
    "minutes_played",
    "video_id",
    "geo_cd",
    "channel_id",
    "creator_id",
    "timestamp",
    "disliked",
)

RAW_PLAY = T.StructType([T.StructField(name, T.StringType()) for name in RAW_PLAY_FIELDS])

# Typed play columns as stored in the lake (alphabetical; `timestamp` is `ts`).
PLAY_COLUMNS = (
    "channel_id",
    "creator_id",
    "disliked",
    "geo_cd",
    "liked",
    "minutes_played",
    "ts",
    "user_id",
    "video_end_type",
    "video_id",
)

PARTITION_COLUMNS = ("process_time", "load_id")

LAKE_PLAY = T.StructType(
    [
        T.StructField("channel_id", T.LongType()),
        T.StructField("creator_id", T.LongType()),
        T.StructField("disliked", T.BooleanType()),
        T.StructField("geo_cd", T.StringType()),
        T.StructField("liked", T.BooleanType()),
        T.StructField("minutes_played", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("video_end_type", T.ByteType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("process_time", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)

LAKE_COLUMNS = tuple(f.name for f in LAKE_PLAY.fields)

# Messages as read from the play topic (or a spool of message files).
MESSAGE = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Lines of inbound files: one row per physical line.
FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MARKS = T.StructType(
    [
        T.StructField("mark_name", T.StringType()),
        T.StructField("last_updated_time", T.LongType()),
    ]
)

# The promoted mark a new lake starts from (epoch seconds).
INITIAL_PROMOTED_MARK = 1111111111

STAGED_MARK = "staged"
PROMOTED_MARK = "promoted"
