"""Combining the three inbound feeds into one raw play table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.schema import RAW_PLAY_FIELDS


def unify_sources(csv_plays: DataFrame, xml_plays: DataFrame, json_plays: DataFrame) -> DataFrame:
    """UNION ALL of the raw feeds, with the source and record origin.

    Files give `file_name:line_no`; messages give
    `topic_partition:msg_offset:element_no`. Repeats are kept.
    """

    def file_rows(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("origin"),
            *RAW_PLAY_FIELDS,
        )

    messages = json_plays.select(
        F.lit("stream").alias("source"),
        F.concat_ws(
            ":",
            F.col("topic_partition").cast("string"),
            F.col("msg_offset").cast("string"),
            F.col("element_no").cast("string"),
        ).alias("origin"),
        *RAW_PLAY_FIELDS,
    )
    return file_rows(csv_plays, "csv").unionByName(file_rows(xml_plays, "xml")).unionByName(messages)
