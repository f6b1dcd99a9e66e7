"""Report figures that are kept up to date instead of being recounted.

A distinct count cannot be extended from its old value: it takes the set of what was
counted. So for every load day the lake keeps, per channel, creator and royalty-earning
video, the videos and viewers played, with the number of plays of each. A promotion adds
those of the plays that main gains and takes off those of the plays that it loses, and so
rewrites the days it touches without reading their other plays. The reports are then sums
over the stored sets.

The figures of a day are marked as open before main changes and written anew afterwards.
An update that broke off leaves the day open, and it is counted afresh from its plays.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.operators.reports import is_royalty_eligible
from playlake.session import stored
from playlake.sinks.lake import LOAD_DATE, Lake, overwrite_partitions

_KEYS = (LOAD_DATE, "report", "measure", "id", "member")
_SUMS = ("plays", "minutes", "timed_plays")
_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("member", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in _SUMS],
        T.StructField(LOAD_DATE, T.DateType()),
    ]
)


#: Rows that a task groups at a time.
ROWS_PER_TASK = 1_000_000


def _group(rows: DataFrame, count: int, *keys: str) -> GroupedData:
    """`rows`, about `count`, grouped by keys that nearly every row has to itself.

    A task that groups what it reads would hold all of it, and a file's part may have tens of millions of rows.
    So the rows are first dealt by key to as many tasks as their number takes.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, -(-count // ROWS_PER_TASK)), *keys).groupBy(*keys)


def count_members(plays: DataFrame, sign: int = 1) -> DataFrame:
    """What plays (with `load_date`) count towards, per day: each row has a report's measure, its id and a member of the id's set."""

    def part(report: str, measure: str, key: str, member: Column, minutes: Column) -> Column:
        return F.struct(
            F.lit(report).alias("report"), F.lit(measure).alias("measure"), F.col(key).alias("id"),
            member.cast("long").alias("member"), minutes.cast("long").alias("minutes"),
        )

    none = F.lit(None)
    parts = [
        part("popular_channel", "distinct_video_count", "channel_id", F.col("video_id"), none),
        part("popular_channel", "distinct_user_count", "channel_id", F.col("user_id"), none),
        part("connected_creator", "user_count", "creator_id", F.col("user_id"), none),
    ]
    revenue = F.when(is_royalty_eligible(), part("video_max_revenue", "duration", "video_id", none, F.col("minutes_played")))
    rows = plays.select(LOAD_DATE, F.explode(F.array_compact(F.array(*parts, revenue))).alias("part")).select(LOAD_DATE, "part.*")
    return _group(rows, plays.count() * len(parts), *_KEYS).agg(
        F.sum(F.lit(sign).cast("long")).alias("plays"),
        F.coalesce(F.sum(F.col("minutes") * sign), F.lit(0)).alias("minutes"),
        (F.count("minutes") * sign).alias("timed_plays"),
    )


class ReportFigures:
    """The stored figures of a lake's popular_channel, connected_creator and video_max_revenue."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.path = f"{lake.root}/figures"

    def _stored(self) -> DataFrame:
        self.lake.make_folder(self.path)
        return self.lake.spark.read.schema(_SCHEMA).orc(self.path)

    def _write(self, counts: DataFrame) -> None:
        overwrite_partitions(counts.select(*_SCHEMA.fieldNames()).hint("rebalance", LOAD_DATE), self.path, LOAD_DATE)

    def count_missing_days(self) -> None:
        """Count the days of main that have no figures yet or whose update broke off."""
        complete = [r[0] for r in self._stored().groupBy(LOAD_DATE).agg(F.max(F.col("report").isNull()).alias("open")).where("NOT open").collect()]
        missing = self.lake.main().where(~F.col(LOAD_DATE).isin(complete))
        if not missing.isEmpty():
            self._write(count_members(missing))

    @contextmanager
    def updating(self, gained: DataFrame, lost: DataFrame) -> Iterator[None]:
        """Bring the figures up to date with the plays (with `load_date`) that main gains and loses within the context."""
        self.count_missing_days()
        change = stored(count_members(gained).unionByName(count_members(lost, -1)), "figure-changes")
        days = F.broadcast(change.select(F.col(LOAD_DATE).alias("_day")).distinct())
        before = self._stored().join(days, F.col(LOAD_DATE) == F.col("_day"), "left_semi")
        both = before.unionByName(change)
        sums = _group(both, both.count(), *_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS])
        after = stored(sums.where("plays > 0"), "figures")
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in _SCHEMA.fields[:-1]]
        self._write(change.select(LOAD_DATE).distinct().select(*nothing, LOAD_DATE))
        yield
        self._write(after)

    def read(self) -> DataFrame:
        """All figures: report, id, measure, value. A null id keeps its row; minutes that are all null give null."""
        self.count_missing_days()
        counts = self._stored()
        members = _group(counts, counts.count(), "report", "id", "measure", "member").agg(F.sum("minutes").alias("minutes"), F.sum("timed_plays").alias("timed_plays"))
        by_id = members.groupBy("report", "id", "measure").agg(
            F.count("member").alias("members"), F.sum("minutes").alias("minutes"), F.sum("timed_plays").alias("timed_plays")
        )
        minutes = F.when(F.col("timed_plays") > 0, F.col("minutes"))
        return by_id.select("report", "id", "measure", F.when(F.col("measure") == "duration", minutes).otherwise(F.col("members")).alias("value"))


REFRESHED_FIGURES_SQL = """
SELECT 'popular_channel' AS report, channel_id AS id, 'distinct_video_count' AS measure, count(DISTINCT video_id) AS value FROM main GROUP BY 2
UNION ALL SELECT 'popular_channel', channel_id, 'distinct_user_count', count(DISTINCT user_id) FROM main GROUP BY 2
UNION ALL SELECT 'connected_creator', creator_id, 'user_count', count(DISTINCT user_id) FROM main GROUP BY 2
UNION ALL SELECT 'video_max_revenue', video_id, 'duration', CAST(sum(minutes_played) AS BIGINT) FROM main WHERE liked AND video_end_type = 0 GROUP BY 2
"""
