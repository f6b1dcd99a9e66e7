"""Audits of stored loads: duplicates, lateness, staging against main."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.schema import LAKE_COLUMNS, PARTITION_COLUMNS, PLAY_COLUMNS

_LATE_AFTER_SECONDS = 86400


def duplicate_play_report(plays: DataFrame) -> DataFrame:
    """Per load: rows, distinct rows over all columns, and repeats.

    Rows are grouped on every column (NULLs group together) and the groups are
    counted per load: two aggregations, no self-join.
    """
    groups = plays.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        groups.groupBy(*PARTITION_COLUMNS)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("row_count") - F.col("distinct_rows"))
    )


def late_arrival_report(plays: DataFrame) -> DataFrame:
    """Per load: plays, late (over a day before the load), ahead, and untimed."""
    micros = F.unix_micros("ts")
    load_micros = F.col("process_time") * F.lit(1_000_000)
    return plays.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(micros < load_micros - F.lit(_LATE_AFTER_SECONDS * 1_000_000)).alias("late"),
        F.count_if(micros > load_micros).alias("ahead"),
        F.count_if(F.col("ts").isNull()).alias("no_time"),
    )


def dedup_plays(plays: DataFrame) -> DataFrame:
    """Distinct plays over the ten play columns, with copies and first load."""
    return plays.groupBy(*PLAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("process_time").alias("first_process_time")
    )


def staging_main_reconciliation(staging: DataFrame, main: DataFrame) -> DataFrame:
    """Per (process_time, load_id): rows in each table and whether they agree.

    Both tables are tagged, unioned and grouped on every column once; a load is
    `equal` when every distinct row has the same count on both sides.
    """
    tagged = staging.select(*LAKE_COLUMNS, F.lit(1).alias("_s"), F.lit(0).alias("_m")).unionByName(
        main.select(*LAKE_COLUMNS, F.lit(0).alias("_s"), F.lit(1).alias("_m"))
    )
    rows = tagged.groupBy(*LAKE_COLUMNS).agg(F.sum("_s").alias("_s"), F.sum("_m").alias("_m"))
    per_load = rows.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_s").cast("bigint").alias("staged_rows"),
        F.sum("_m").cast("bigint").alias("main_rows"),
        F.max((F.col("_s") != F.col("_m")).cast("int")).alias("_differs"),
    )
    status = (
        F.when(F.col("main_rows") == 0, "staging_only")
        .when(F.col("staged_rows") == 0, "main_only")
        .when(F.col("_differs") == 0, "equal")
        .otherwise("different")
    )
    return per_load.select(*PARTITION_COLUMNS, "staged_rows", "main_rows", status.alias("status"))


# Equivalent SQL (DuckDB) over the raw tables.
_ALL = ", ".join(LAKE_COLUMNS)
_PLAY = ", ".join(PLAY_COLUMNS)

DUPLICATE_PLAY_REPORT_SQL = f"""
SELECT process_time, load_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT {_ALL}, count(*) AS n FROM play_lake GROUP BY ALL) GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT process_time, load_id, count(*) AS plays,
       count(*) FILTER (WHERE epoch_us(ts) < (process_time - 86400) * 1000000) AS late,
       count(*) FILTER (WHERE epoch_us(ts) > process_time * 1000000) AS ahead,
       count(*) FILTER (WHERE ts IS NULL) AS no_time
FROM play_lake GROUP BY 1, 2
"""

DEDUP_PLAYS_SQL = f"""
SELECT {_PLAY}, count(*) AS copies, min(process_time) AS first_process_time FROM play_lake GROUP BY ALL
"""

STAGING_MAIN_RECONCILIATION_SQL = f"""
WITH s AS (SELECT {_ALL}, count(*) AS n FROM play_staging GROUP BY ALL),
m AS (SELECT {_ALL}, count(*) AS n FROM play_lake GROUP BY ALL),
j AS (SELECT coalesce(s.process_time, m.process_time) AS process_time, coalesce(s.load_id, m.load_id) AS load_id,
             coalesce(s.n, 0) AS sn, coalesce(m.n, 0) AS mn
      FROM s FULL JOIN m ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM m.{c}' for c in LAKE_COLUMNS)})
SELECT process_time, load_id, CAST(sum(sn) AS BIGINT) AS staged_rows, CAST(sum(mn) AS BIGINT) AS main_rows,
       CASE WHEN sum(mn) = 0 THEN 'staging_only' WHEN sum(sn) = 0 THEN 'main_only'
            WHEN bool_and(sn = mn) THEN 'equal' ELSE 'different' END AS status
FROM j GROUP BY 1, 2
"""


REGIONS = ("A", "AP", "J", "E", "AU")


def play_quality_by_feed(plays: DataFrame) -> DataFrame:
    """Per load day and feed (the load id up to its first hyphen), how many plays break each rule of the format."""

    def any_null(*names: str) -> Column:
        return reduce(or_, [F.col(c).isNull() for c in names])

    rules = {
        "missing_id": any_null("channel_id", "creator_id", "user_id", "video_id"),
        "missing_value": any_null("ts", "minutes_played", "video_end_type", "liked", "disliked"),
        "negative_minutes": F.coalesce(F.col("minutes_played") < 0, F.lit(False)),
        "unknown_region": ~F.coalesce(F.col("geo_cd").isin(*REGIONS), F.lit(False)),
        "unknown_end_type": F.coalesce(~F.col("video_end_type").between(0, 3), F.lit(False)),
    }
    day = F.date_from_unix_date(F.floor(F.col("process_time") / 86400).cast("int")).alias("load_date")
    return plays.groupBy(day, F.substring_index("load_id", "-", 1).alias("feed")).agg(
        F.count(F.lit(1)).alias("plays"),
        *[F.count_if(broken).alias(name) for name, broken in rules.items()],
        F.count_if(~reduce(or_, rules.values())).alias("valid"),
    )


PLAY_QUALITY_BY_FEED_SQL = """
WITH checked AS (
  SELECT CAST(to_timestamp(process_time) AT TIME ZONE 'UTC' AS DATE) AS load_date, split_part(load_id, '-', 1) AS feed,
         channel_id IS NULL OR creator_id IS NULL OR user_id IS NULL OR video_id IS NULL AS a,
         ts IS NULL OR minutes_played IS NULL OR video_end_type IS NULL OR liked IS NULL OR disliked IS NULL AS b,
         coalesce(minutes_played < 0, false) AS c,
         geo_cd IS NULL OR geo_cd NOT IN ('A', 'AP', 'J', 'E', 'AU') AS d,
         coalesce(video_end_type NOT BETWEEN 0 AND 3, false) AS e
  FROM play_lake)
SELECT load_date, feed, count(*) AS plays, count(*) FILTER (WHERE a) AS missing_id, count(*) FILTER (WHERE b) AS missing_value,
       count(*) FILTER (WHERE c) AS negative_minutes, count(*) FILTER (WHERE d) AS unknown_region,
       count(*) FILTER (WHERE e) AS unknown_end_type, count(*) FILTER (WHERE NOT (a OR b OR c OR d OR e)) AS valid
FROM checked GROUP BY ALL
"""
