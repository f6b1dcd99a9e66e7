"""Streaming sources of play messages.

Every source yields the message schema (`topic_partition`, `msg_offset`,
`msg_key`, `value`, `arrival_ts`), so parsing and enrichment are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.schema import MESSAGE


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Messages of a Kafka topic; one task per topic partition.

    Needs the Kafka connector on the classpath. Offsets are tracked by the
    query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


#: Files that one micro-batch takes at most, so that a backlog is worked off in steps.
MAX_FILES = 64


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Messages landed as Parquet: a folder of part files, or one file.

    Each new file is taken once; consumed files are recorded in the query's checkpoint.
    """
    reader = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(target).isFile():
        # The file source watches folders, so a single file is picked by its name.
        return reader.option("pathGlobFilter", target.getName()).parquet(target.getParent().toString())
    return reader.parquet(path)


def read_spool_text(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int = MAX_FILES,
    clean_source: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Messages from text files dropped in a folder, one message per line.

    Files need unique names (the source skips a name it has seen). With
    `clean_source` set to `delete` or `archive`, Spark removes or moves each
    file once a later batch has committed it; that is opt-in, as it changes
    the spool folder. A message's offset is a hash of its file's name and its
    text: the source does not tell line numbers, so equal lines of a file share it.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    lines = reader.text(path)
    return lines.select(
        F.lit(0).alias("topic_partition"),
        F.xxhash64(F.input_file_name(), F.col("value")).alias("msg_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value"),
        F.current_timestamp().alias("arrival_ts"),
    )
