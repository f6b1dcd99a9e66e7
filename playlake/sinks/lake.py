"""The play lake: staging and main tables, marks, report snapshots.

Layout under one root folder (all ORC):

    play_staging/process_time=<t>/load_id=<id>/        loads as ingested
    play_staging_days/load_date=<d>/                   loads of an adopted staging table that were changed since
    play_main/load_date=<d>/                           loads promoted for reporting, by UTC day of their load time
    quarantine/<feed>/process_time=<t>/load_id=<id>/   rejected inbound records
    marks/staged/, marks/promoted/                     high-water marks
    reports/<name>/                                    appended report snapshots

A load is identified by (`process_time`, `load_id`). Every write replaces whole
partitions by Spark's dynamic partition overwrite, when its rows are complete. In
staging a load is a partition: a rerun or a replayed micro-batch replaces its own
load, and writers of other loads do not meet. In main a day is a partition of few
large files: a promotion rewrites the days that its loads belong to, as a rule the
current one. Marks are appended; their value is the largest ever written.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.operators.lake_audit import staging_main_reconciliation
from playlake.schema import (
    INITIAL_PROMOTED_MARK,
    LAKE_COLUMNS,
    LAKE_PLAY,
    PARTITION_COLUMNS,
    PROMOTED_MARK,
    STAGED_MARK,
)
from playlake.session import stored

REPORT_NAMES = ("popular_channel", "category_duration", "connected_creator", "video_max_revenue", "unsub_top_user")

_MARK_VALUE = T.StructType([T.StructField("last_updated_time", T.LongType())])

LOAD_DATE = "load_date"
_DAY = T.StructType([T.StructField(LOAD_DATE, T.DateType())])
LOAD_KEY = T.StructType([LAKE_PLAY[c] for c in PARTITION_COLUMNS])
#: True in one row that every stored load has beside its own, so that a load without rows can replace an earlier copy.
HEADER = "load_header"
#: Loads with more rows than this are stored as several files.
ROWS_PER_FILE = 2_000_000
#: A promoter that has held its lock for longer than this is taken to be dead.
LOCK_SECONDS = 6 * 3600


class LakeBusy(RuntimeError):
    """Another promoter holds the lake's promotion lock."""


class Lake:
    """Paths and maintenance operations of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._adopted: dict[str, DataFrame] = {}

    # Paths -----------------------------------------------------------------
    @property
    def staging_path(self) -> str:
        return f"{self.root}/play_staging"

    @property
    def changed_path(self) -> str:
        return f"{self.root}/play_staging_days"

    @property
    def main_path(self) -> str:
        return f"{self.root}/play_main"

    def mark_path(self, name: str) -> str:
        return f"{self.root}/marks/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def quarantine_path(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    # Creation --------------------------------------------------------------
    def _exists(self, path: str, schema: T.StructType) -> bool:
        try:
            self.spark.read.schema(schema).orc(path)
            return True
        except AnalysisException:
            return False

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def make_folder(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def init(self) -> "Lake":
        """Create every folder that is missing; seed the promoted mark once.

        An empty table is an empty folder: every read names its schema.
        """
        for path in (self.staging_path, self.main_path):
            self.make_folder(path)
        for name in report_schemas():
            self.make_folder(self.report_path(name))
        if self.read_mark(PROMOTED_MARK) is None:
            self.advance_mark(PROMOTED_MARK, INITIAL_PROMOTED_MARK)
        return self

    # Tables ----------------------------------------------------------------
    def _stored_loads(self, path: str, schema: T.StructType) -> DataFrame:
        """A table with a partition per load, header rows included."""
        self.make_folder(path)
        fields = [f for f in schema.fields if f.name not in PARTITION_COLUMNS]
        return self.spark.read.schema(T.StructType([*fields, T.StructField(HEADER, T.BooleanType()), *LOAD_KEY.fields])).orc(path)

    def _changed_loads(self) -> DataFrame:
        """Loads of an adopted staging table as they are after a change, header rows included. Many share a file."""
        self.make_folder(self.changed_path)
        fields = [*LAKE_PLAY.fields, T.StructField(HEADER, T.BooleanType()), *_DAY.fields]
        return self.spark.read.schema(T.StructType(fields)).orc(self.changed_path)

    def staging(self) -> DataFrame:
        """Staged plays with the lake columns. Loads of an adopted table count until the lake has written them itself."""
        key = list(PARTITION_COLUMNS)
        stored = self._stored_loads(self.staging_path, LAKE_PLAY)
        rows = stored.where(~F.col(HEADER)).select(*LAKE_COLUMNS)
        path, fs = self._fs(self.changed_path)
        older = []
        if fs.exists(path):
            changed = self._changed_loads()
            older.append(changed.where(~F.col(HEADER)))
        if self.staging_path in self._adopted:
            adopted = self._adopted[self.staging_path]
            older.append(adopted.join(changed.where(HEADER), key, "left_anti") if older else adopted)
        own = stored.where(HEADER).select(*key)
        for table in older:
            rows = table.join(own, key, "left_anti").select(*LAKE_COLUMNS).unionByName(rows)
        return rows

    def main(self) -> DataFrame:
        """Main plays with the lake columns and their `load_date`. Days of an adopted table count until the lake has written them itself."""
        self.make_folder(self.main_path)
        rows = self.spark.read.schema(T.StructType([*LAKE_PLAY.fields, T.StructField(LOAD_DATE, T.DateType())])).orc(self.main_path)
        if self.main_path in self._adopted:
            own = [r[0] for r in rows.select(LOAD_DATE).distinct().collect()]
            older = with_load_date(self._adopted[self.main_path].select(*LAKE_COLUMNS))
            rows = older.where(~F.col(LOAD_DATE).isin(own)).unionByName(rows)
        return rows

    def quarantined(self, feed: str, schema: T.StructType) -> DataFrame:
        """Rejected records of a feed; `schema` has their own columns."""
        return self._stored_loads(self.quarantine_path(feed), schema).where(~F.col(HEADER)).drop(HEADER)

    def report(self, name: str) -> DataFrame:
        return self.spark.read.schema(report_schemas()[name]).orc(self.report_path(name))

    # Marks -----------------------------------------------------------------
    def read_mark(self, name: str) -> int | None:
        """Current value of a mark, or None when unset."""
        path = self.mark_path(name)
        if not self._exists(path, _MARK_VALUE):
            return None
        row = self.spark.read.schema(_MARK_VALUE).orc(path).agg(F.max("last_updated_time")).first()
        return row[0] if row else None

    def advance_mark(self, name: str, value: int | None) -> int | None:
        """Move a mark forward to `value`; it never moves back, whoever else writes it."""
        current = self.read_mark(name)
        if value is None or (current is not None and current >= value):
            return current
        self.spark.createDataFrame([(value,)], _MARK_VALUE).coalesce(1).write.mode("append").orc(self.mark_path(name))
        return value

    def marks(self) -> DataFrame:
        rows = [(STAGED_MARK, self.read_mark(STAGED_MARK)), (PROMOTED_MARK, self.read_mark(PROMOTED_MARK))]
        return self.spark.createDataFrame(rows, "mark_name string, last_updated_time bigint")

    # Loads -----------------------------------------------------------------
    def stage(self, plays: DataFrame, process_time: int, load_id: str) -> int:
        """Write typed plays as staging partition (process_time, load_id).

        The partition is replaced if it exists, so a rerun leaves one copy.
        When rows were written the staged mark moves up to `process_time`.
        Returns the number of rows written.
        """
        stamped = plays.select(
            *[c for c in LAKE_COLUMNS if c not in PARTITION_COLUMNS],
            F.lit(process_time).cast("bigint").alias("process_time"),
            F.lit(load_id).alias("load_id"),
        )
        written = self._write_load(stamped, self.staging_path, process_time, load_id)
        if written:
            self.advance_mark(STAGED_MARK, process_time)
        return written

    def stage_loads(self, plays: DataFrame, loads: DataFrame) -> int:
        """Stage typed plays of several loads at once; each of `loads` replaces its earlier copy, also by no rows."""
        written = self._write_loads(plays.select(*LAKE_COLUMNS), loads, self.staging_path)
        if written:
            self.advance_mark(STAGED_MARK, loads.agg(F.max("process_time")).first()[0])
        return written

    def replace_sample(self, sample: DataFrame, feed: str) -> DataFrame:
        """Store the records as the feed's sample, in place of the last one, and read them back."""
        return self._replace(sample, f"{self.root}/samples/{feed}")

    def replace_lookup(self, rows: DataFrame, name: str) -> DataFrame:
        """Store a lookup table, which must not be read from the lake's own copy, in place of the last one and read it back."""
        return self._replace(rows, f"{self.root}/lookups/{name}")

    def _replace(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").orc(path)
        return self.spark.read.schema(rows.schema).orc(path)

    def quarantine(self, rejected: DataFrame, feed: str, process_time: int, load_id: str) -> int:
        """Write rejected inbound records beside the staging load."""
        stamped = rejected.withColumns({"process_time": F.lit(process_time).cast("bigint"), "load_id": F.lit(load_id)})
        return self._write_load(stamped, self.quarantine_path(feed), process_time, load_id)

    def _write_load(self, rows: DataFrame, path: str, process_time: int, load_id: str) -> int:
        """Store `rows` as one load; returns their number, for which only the load's own folder is read."""
        header = self.spark.createDataFrame([(process_time, load_id)], LOAD_KEY).coalesce(1)
        overwrite_partitions(_with_headers(rows, header), path, *PARTITION_COLUMNS)
        escaped = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(load_id)
        stored = self.spark.read.schema(T.StructType([T.StructField(HEADER, T.BooleanType())]))
        return stored.orc(f"{path}/process_time={process_time}/load_id={escaped}").where(~F.col(HEADER)).count()

    def _write_loads(self, rows: DataFrame, loads: DataFrame, path: str) -> int:
        """Store `rows`, which belong to the given loads, in place of what those loads held; returns their number.

        There may be tens of thousands of small loads, and what takes time is to create their files. So a small load
        is one file, header included, and all tasks create files, however few bytes there are. A large load is split.
        """
        key = list(PARTITION_COLUMNS)
        both = stored(_with_headers(rows, loads), "loads")
        sizes = stored(both.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")), "load-sizes")
        files = F.ceil(F.col("_rows") / F.lit(ROWS_PER_FILE))
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = both.join(sizes, key).repartition(parts, *key, F.pmod(F.xxhash64(*both.columns), files))
        overwrite_partitions(dealt.select(*both.columns), path, *key)
        return both.where(~F.col(HEADER)).count()

    def _restage(self, rows: DataFrame, loads: DataFrame) -> None:
        """Store `rows`, which belong to the given staged loads, in place of what those loads held.

        A load that was staged here has a partition of its own. The others, which come from an adopted table and may be
        hundreds of thousands of small ones, are stored by day, as a file for each would take far longer than its rows.
        """
        key = list(PARTITION_COLUMNS)
        # Stored first, as they may come from the files that are replaced.
        rows = stored(rows.select(*LAKE_COLUMNS), "restaged")
        own = self._stored_loads(self.staging_path, LAKE_PLAY).where(HEADER).select(*key)
        staged_here = stored(loads.select(*key).join(own, key, "left_semi"), "staged-here")
        if not staged_here.isEmpty():
            self._write_loads(rows.join(staged_here, key, "left_semi"), staged_here, self.staging_path)
        with self.exclusive("staging"):
            changed = self._changed_loads()
            # A load that was staged here after a change still has its older rows among the changed loads.
            current = staged_here.join(changed.where(HEADER), key, "left_anti")
            older = stored(with_load_date(loads.select(*key).join(current, key, "left_anti")), "older")
            if not older.isEmpty():
                new = _with_headers(rows.join(older, key, "left_semi").join(staged_here, key, "left_anti").select(*LAKE_COLUMNS), older)
                kept = _of_days(changed, older).join(older, key, "left_anti").select(*changed.columns)
                self._write_days(kept.unionByName(with_load_date(new)), self.changed_path)

    def purge_promoted(self) -> DataFrame:
        """Clear staging of the loads that main holds with the same rows; returns those loads.

        What is left of a cleared load is its header row. A load that is staged again during the comparison is
        kept, as its files have changed.
        """
        changed = F.max("_metadata.file_modification_time").alias("changed")

        def loads() -> DataFrame:
            return self._stored_loads(self.staging_path, LAKE_PLAY).groupBy(*PARTITION_COLUMNS).agg(changed)

        before = stored(loads(), "before")
        equal = staging_main_reconciliation(self.staging(), self.main()).where("status = 'equal'").select(*PARTITION_COLUMNS)
        equal = stored(equal, "equal")
        staged_again = loads().join(before, [*PARTITION_COLUMNS, "changed"], "left_anti")
        safe = stored(equal.join(staged_again, list(PARTITION_COLUMNS), "left_anti"), "safe")
        self._restage(self.spark.createDataFrame([], LAKE_PLAY), safe)
        return safe

    @contextmanager
    def exclusive(self, name: str) -> Iterator[None]:
        """Hold the lake's lock `name` for the duration of the block.

        Lock files are numbered. One that is older than LOCK_SECONDS was left by a crash: the next holder
        creates the file after it, which only one can.
        """
        folder, fs = self._fs(f"{self.root}/_locks/{name}")
        fs.mkdirs(folder)
        held = {int(f.getPath().getName()): f.getModificationTime() for f in fs.listStatus(folder)}
        latest = max(held, default=0)
        path, _ = self._fs(f"{self.root}/_locks/{name}/{latest + 1}")
        if held and time.time() * 1000 - held[latest] < LOCK_SECONDS * 1000 or not fs.createNewFile(path):
            raise LakeBusy(f"{name} is already running on {self.root}")
        try:
            yield
        finally:
            fs.delete(path, False)

    def promote(self, updating: Callable[[DataFrame, DataFrame], AbstractContextManager] | None = None) -> DataFrame:
        """Copy new staged loads into main, replacing only those loads.

        Promoted loads: staged loads with promoted < process_time <= staged,
        plus staged loads at or below the promoted mark that main lacks (late
        commits). Both marks are read before anything is written; afterwards
        the promoted mark moves to the latest load time in main. Returns the
        promoted loads.

        `updating` gets the plays that main gains and those that it loses; main is
        written within the context that it returns.
        """
        key = list(PARTITION_COLUMNS)
        with self.exclusive("promote"):
            lo = self.read_mark(PROMOTED_MARK)
            lo = INITIAL_PROMOTED_MARK if lo is None else lo
            hi = self.read_mark(STAGED_MARK)
            loads = with_load_date(self.staging().select(*key).distinct())
            new = select_increment(loads, lo, hi)
            older = loads.where(F.col("process_time") <= lo)
            late = older.join(_of_days(self.main(), older).select(*key).distinct(), key, "left_anti")
            # Stored before main changes, as the choice depends on what main holds.
            chosen = stored(new.unionByName(late.select(*new.columns)), "promoted")
            if not chosen.isEmpty():
                days = _of_days(self.main(), chosen)
                gained = with_load_date(self.staging().join(chosen, key, "left_semi")).select(*days.columns)
                lost = days.join(chosen, key, "left_semi").select(*days.columns)
                with updating(gained, lost) if updating else nullcontext():
                    kept = days.join(chosen, key, "left_anti").select(*days.columns)
                    self._write_days(kept.unionByName(gained), self.main_path)
                self.advance_mark(PROMOTED_MARK, self._latest_promoted())
            return chosen.select(*key)

    def _latest_promoted(self) -> int | None:
        """The latest load time in main, which its last day holds."""
        main = self.main()
        last = main.agg(F.max(LOAD_DATE)).first()[0]
        return main.where(F.col(LOAD_DATE) == F.lit(last)).agg(F.max("process_time")).first()[0]

    def _write_days(self, rows: DataFrame, path: str) -> None:
        # Rows meet by day; Spark splits large days and joins small ones into files of the advisory size.
        overwrite_partitions(rows.hint("rebalance", LOAD_DATE), path, LOAD_DATE)

    def compact(self) -> DataFrame:
        """Bring the days of an adopted main table, whose loads may be thousands of partitions, into the lake's layout.

        A day's new copy takes the place of the adopted one when it is complete. Days that the lake has written
        itself are whole already and stay as they are. Returns the rewritten days.
        """
        with self.exclusive("promote"):
            if self.main_path not in self._adopted:
                return self.spark.createDataFrame([], _DAY)
            own = [r[0] for r in self.spark.read.schema(_DAY).orc(self.main_path).distinct().collect()]
            rows = with_load_date(self._adopted[self.main_path].select(*LAKE_COLUMNS)).where(~F.col(LOAD_DATE).isin(own))
            days = stored(rows.select(LOAD_DATE).distinct(), "days")
            if not days.isEmpty():
                self._write_days(rows, self.main_path)
            return days

    def erase_viewers(self, users: DataFrame) -> None:
        """Set `user_id` to NULL in all plays of `users` (user_id), in main and in staging.

        Only days and loads with such plays are written anew, which takes the ids off the disk. A table that the
        lake has adopted stays as it is; its plays no longer count where the lake has written them.
        """
        key = list(PARTITION_COLUMNS)
        users = stored(users.select("user_id").where("user_id IS NOT NULL").distinct(), "erased")
        named = users.select("user_id", F.lit(True).alias("_erased"))

        def without(plays: DataFrame) -> DataFrame:
            kept = F.when(F.col("_erased").isNull(), F.col("user_id")).alias("user_id")
            return plays.join(named, "user_id", "left").select(*[kept if c == "user_id" else c for c in plays.columns])

        with self.exclusive("promote"):
            days = stored(self.main().join(users, "user_id", "left_semi").select(LOAD_DATE).distinct(), "days")
            # Rows that a later load has replaced count no more, but they are still on the disk.
            plays = self.staging().select("user_id", *key).unionByName(self._changed_loads().select("user_id", *key))
            loads = stored(plays.join(users, "user_id", "left_semi").select(*key).distinct(), "loads")
            if not days.isEmpty():
                self._write_days(without(_of_days(self.main(), days)), self.main_path)
            if not loads.isEmpty():
                self._restage(without(self.staging().join(loads, key, "left_semi")), loads)

    def rebuild_marks(self) -> DataFrame:
        """Raise each mark to the latest load time its table holds."""
        self.advance_mark(STAGED_MARK, self.staging().agg(F.max("process_time")).first()[0])
        self.advance_mark(PROMOTED_MARK, self._latest_promoted())
        return self.marks()

    def publish(self, report: DataFrame, name: str, as_of: datetime) -> None:
        """Append a report snapshot stamped with `as_of`; older ones stay."""
        stamped = report.withColumn("process_time", F.lit(as_of).cast("timestamp"))
        stamped.select(*report_schemas()[name].fieldNames()).write.mode("append").orc(self.report_path(name))

    def adopt(self, staging: DataFrame, main: DataFrame, marks: DataFrame) -> "Lake":
        """Build the lake on existing staging, main and mark tables, which stay where they are."""
        self._adopted = {self.staging_path: staging, self.main_path: main}
        return self.seed_marks(marks).init()

    def seed_marks(self, marks: DataFrame) -> "Lake":
        """Carry stored mark values (at most the two named marks) into the lake."""
        named = marks.where(F.col("mark_name").isin(STAGED_MARK, PROMOTED_MARK))
        for name, value in named.groupBy("mark_name").agg(F.max("last_updated_time")).collect():
            self.advance_mark(name, value)
        return self


def select_increment(staging: DataFrame, lo: int, hi: int | None) -> DataFrame:
    """Staged rows of loads with lo < process_time <= hi (none when hi is unset).

    The bounds are literals, so the partitions outside them are pruned.
    """
    if hi is None or hi <= lo:
        return staging.where(F.lit(False))
    return staging.where((F.col("process_time") > lo) & (F.col("process_time") <= hi))


def _of_days(main: DataFrame, loads: DataFrame) -> DataFrame:
    """The rows of the days that `loads` belong to. There is one row per day to send, and the other days are not read."""
    days = loads.select(F.col(LOAD_DATE).alias("_day")).distinct()
    return main.join(F.broadcast(days), F.col(LOAD_DATE) == F.col("_day"), "left_semi")


def _with_headers(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """`rows` and the header row of each of `loads`."""
    headers = loads.select(*PARTITION_COLUMNS, F.lit(True).alias(HEADER))
    return rows.withColumn(HEADER, F.lit(False)).unionByName(headers, allowMissingColumns=True)


def overwrite_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Write `rows` in place of the partitions that they fall in; the others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).orc(path)


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the UTC day of `process_time`, the folder key of the play tables."""
    return df.withColumn(LOAD_DATE, load_day(F.col("process_time")))


def load_day(process_time):
    return F.date_from_unix_date(F.floor(process_time / F.lit(86400)).cast("int"))


def report_schemas() -> dict[str, T.StructType]:
    ts = T.StructField("process_time", T.TimestampType())
    return {
        "popular_channel": T.StructType(
            [
                T.StructField("channel_id", T.LongType()),
                T.StructField("distinct_video_count", T.LongType()),
                T.StructField("distinct_user_count", T.LongType()),
                ts,
            ]
        ),
        "category_duration": T.StructType(
            [T.StructField("user_type", T.StringType()), T.StructField("duration", T.LongType()), ts]
        ),
        "connected_creator": T.StructType(
            [T.StructField("creator_id", T.LongType()), T.StructField("user_count", T.LongType()), ts]
        ),
        "video_max_revenue": T.StructType(
            [T.StructField("video_id", T.LongType()), T.StructField("duration", T.LongType()), ts]
        ),
        "unsub_top_user": T.StructType(
            [T.StructField("user_id", T.LongType()), T.StructField("duration", T.LongType()), ts]
        ),
    }
