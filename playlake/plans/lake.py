"""Lake jobs: ingest feeds into staging, promote, mark, publish reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.fields import strip_key_prefix
from playlake.operators import enrich, reports, sampling
from playlake.operators import subscriptions as subs
from playlake.plans import common
from playlake.plans import reports as report_jobs
from playlake.schema import LAKE_COLUMNS, PROMOTED_MARK, STAGED_MARK
from playlake.session import checkpoint_root, stored, work_dir
from playlake.sinks.figures import REFRESHED_FIGURES_SQL, ReportFigures
from playlake.sinks.lake import LOAD_DATE, REPORT_NAMES, Lake
from playlake.sources import feeds as readers
from playlake.sources.tables import read_table

# Load time used when a caller gives none: 2025-12-01 00:00 UTC.
DEFAULT_LOAD_TIME = 1764547200


def new_lake(spark: SparkSession) -> Lake:
    """An empty lake in a fresh folder under the session's checkpoint folder."""
    return Lake(spark, work_dir(spark, "lake")).init()


# Batch ingest ---------------------------------------------------------------
def ingest_raw(
    lake: Lake,
    raw: DataFrame,
    video_creator: DataFrame,
    channel_geo: DataFrame,
    process_time: int,
    load_id: str,
) -> int:
    """Fill, reject, type and stage raw plays as one load; returns rows staged."""
    accepted = enrich.enrich_plays(raw, video_creator, channel_geo)
    return lake.stage(accepted, process_time, load_id)


def ingest_csv(lake, lines, video_creator, channel_geo, process_time, load_id, fraction=None, seed=0) -> int:
    """Inbound CSV lines to one staging load (optionally a sample of them)."""
    raw = readers.parse_csv_lines(lines)
    if fraction is not None:
        raw = sampling.sample_records(raw, fraction, seed)
    return ingest_raw(lake, raw, video_creator, channel_geo, process_time, load_id)


def ingest_xml(lake, lines, video_creator, channel_geo, process_time, load_id, fraction=None, seed=0) -> int:
    """Inbound XML lines to one staging load (optionally a sample of them)."""
    raw = readers.parse_xml_lines(lines)
    if fraction is not None:
        raw = sampling.sample_records(raw, fraction, seed)
    return ingest_raw(lake, raw, video_creator, channel_geo, process_time, load_id)


def ingest_folder(lake: Lake, folder: str, video_creator: DataFrame, channel_geo: DataFrame, process_time: int) -> int:
    """Stage every CSV and XML file below `folder` as a load of its own, named by its path there; returns rows staged."""
    csv = readers.read_feed_lines(lake.spark, folder, "*.csv")
    xml = readers.read_feed_lines(lake.spark, folder, "*.xml")
    files = stored(csv.select("file_name").unionByName(xml.select("file_name")).distinct(), "files")
    load = (F.lit(process_time).cast("bigint").alias("process_time"), F.col("file_name").alias("load_id"))
    raw = readers.parse_csv_lines(csv).unionByName(readers.parse_xml_lines(xml))
    accepted = enrich.enrich_plays(raw, video_creator, channel_geo).select("*", *load)
    return lake.stage_loads(accepted, files.select(*load))


def _staged_load(lake: Lake, process_time: int, load_id: str) -> DataFrame:
    return lake.staging().where((F.col("process_time") == process_time) & (F.col("load_id") == load_id)).select(*LAKE_COLUMNS)


def ingest_csv_feed(
    spark: SparkSession, tables_dir: str, process_time: int = DEFAULT_LOAD_TIME, load_id: str = "csv-load"
) -> DataFrame:
    """Stage the CSV feed as one load and return the staged rows."""
    lake = new_lake(spark).seed_marks(read_table(spark, tables_dir, "lake_marks"))
    ingest_csv(
        lake,
        read_table(spark, tables_dir, "feed_csv"),
        common.video_creator(spark, tables_dir),
        common.channel_geo(spark, tables_dir),
        process_time,
        load_id,
    )
    return _staged_load(lake, process_time, load_id)


def ingest_xml_feed(
    spark: SparkSession, tables_dir: str, process_time: int = DEFAULT_LOAD_TIME, load_id: str = "xml-load"
) -> DataFrame:
    """Stage the XML feed as one load and return the staged rows."""
    lake = new_lake(spark).seed_marks(read_table(spark, tables_dir, "lake_marks"))
    ingest_xml(
        lake,
        read_table(spark, tables_dir, "feed_xml"),
        common.video_creator(spark, tables_dir),
        common.channel_geo(spark, tables_dir),
        process_time,
        load_id,
    )
    return _staged_load(lake, process_time, load_id)


# Promotion and marks ---------------------------------------------------------
def adopted_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """A lake initialised from the stored staging, main and mark tables."""
    lake = Lake(spark, work_dir(spark, "lake"))
    return lake.adopt(
        read_table(spark, tables_dir, "play_staging"),
        read_table(spark, tables_dir, "play_lake"),
        read_table(spark, tables_dir, "lake_marks"),
    )


def promote_staged_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote new staged loads into main; returns the main table afterwards."""
    lake = adopted_lake(spark, tables_dir)
    lake.promote()
    return lake.main().select(*LAKE_COLUMNS)


def refresh_play_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote new staged loads and bring the stored report figures up to date with them; returns all figures."""
    lake = adopted_lake(spark, tables_dir)
    figures = ReportFigures(lake)
    figures.count_missing_days()
    lake.promote(figures.updating)
    return figures.read()


def erase_viewer_identity(lake: Lake, user_keys: DataFrame, subscribers: DataFrame, follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Erase the viewers that `user_keys` (user_key) names: their ids from all plays, their rows from both lookups.

    Returns the subscriber and the follower lookup without them, stored under the lake. Keys that name nobody are ignored.
    """
    users = stored(user_keys.select(strip_key_prefix("user_key").alias("user_id")).where("user_id IS NOT NULL").distinct(), "requests")
    lake.erase_viewers(users)
    return tuple(
        lake.replace_lookup(table.join(users, strip_key_prefix(table["user_key"]) == users["user_id"], "left_anti"), name)
        for name, table in (("subscribers", subscribers), ("user_follows", follows))
    )


def purge_promoted_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take loads out of staging that main holds in full; returns the staging table afterwards."""
    lake = adopted_lake(spark, tables_dir)
    lake.purge_promoted()
    return lake.staging().select(*LAKE_COLUMNS)


def compact_play_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite main as one partition of few large files per load day; returns the main table afterwards."""
    lake = adopted_lake(spark, tables_dir)
    lake.compact()
    return lake.main().select(*LAKE_COLUMNS, LOAD_DATE)


def rebuild_lake_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise both marks to the load times actually stored; returns the marks."""
    lake = Lake(spark, work_dir(spark, "lake")).seed_marks(read_table(spark, tables_dir, "lake_marks"))
    staged = read_table(spark, tables_dir, "play_staging").agg(F.max("process_time")).first()[0]
    promoted = read_table(spark, tables_dir, "play_lake").agg(F.max("process_time")).first()[0]
    lake.advance_mark(STAGED_MARK, staged)
    lake.advance_mark(PROMOTED_MARK, promoted)
    return lake.marks()


def init_play_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a lake from the stored tables; returns each table's row count."""
    lake = adopted_lake(spark, tables_dir)
    counts = [("play_staging", lake.staging()), ("play_main", lake.main())]
    counts += [(f"reports/{n}", lake.report(n)) for n in REPORT_NAMES]
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.unionByName(lake.marks().select(F.concat(F.lit("marks/"), "mark_name").alias("table"),
                                               F.col("last_updated_time").alias("rows")))


# Reports ---------------------------------------------------------------------
def compute_reports(main: DataFrame, subscriptions: DataFrame) -> dict[str, DataFrame]:
    """The five published reports over the main table."""
    return {
        "popular_channel": reports.popular_channel(main),
        "category_duration": subs.category_duration(main, subscriptions),
        "connected_creator": reports.connected_creator(main),
        "video_max_revenue": reports.video_max_revenue(main),
        "unsub_top_user": subs.unsub_top_user(main, subscriptions),
    }


def report_lake(spark: SparkSession) -> Lake:
    """The lake under the session's checkpoint folder that keeps the report snapshots of all runs."""
    return Lake(spark, f"{checkpoint_root(spark)}/play-reports")


def snapshot_time() -> datetime:
    """The current time to the millisecond, the precision by which ORC files are filtered."""
    now = datetime.now(timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def publish_snapshot(lake: Lake, name: str, report: DataFrame) -> DataFrame:
    """Append a report stamped with the current time; returns the appended rows without the stamp."""
    as_of = snapshot_time()
    lake.publish(report, name, as_of)
    return lake.report(name).where(F.col("process_time") == F.lit(as_of).cast("timestamp")).drop("process_time")


def publish_popular_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a snapshot of the distinct videos and users per channel; returns it."""
    return publish_snapshot(report_lake(spark), "popular_channel", report_jobs.popular_channel(spark, tables_dir))


def publish_category_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a snapshot of the minutes of subscribed and unsubscribed plays; returns it."""
    return publish_snapshot(report_lake(spark), "category_duration", report_jobs.category_duration(spark, tables_dir))


def publish_connected_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a snapshot of the distinct viewers per creator; returns it."""
    return publish_snapshot(report_lake(spark), "connected_creator", report_jobs.connected_creator(spark, tables_dir))


def publish_video_max_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a snapshot of the minutes of liked, completed plays per video; returns it."""
    return publish_snapshot(report_lake(spark), "video_max_revenue", report_jobs.video_max_revenue(spark, tables_dir))


def publish_unsub_top_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a snapshot of the unsubscribed users with the most minutes; returns it."""
    return publish_snapshot(report_lake(spark), "unsub_top_user", report_jobs.unsub_top_user(spark, tables_dir))


def run_reports(lake: Lake, main: DataFrame, subscriptions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Publish all reports with one shared stamp, the current time unless given; returns rows per report."""
    as_of = as_of or snapshot_time()
    for name, df in compute_reports(main, subscriptions).items():
        lake.publish(df, name, as_of)
    frames = [
        lake.report(n)
        .where(F.col("process_time") == F.lit(as_of).cast("timestamp"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("report"), F.lit(as_of).cast("timestamp").alias("process_time"), "rows")
        for n in REPORT_NAMES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_play_reports(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Compute the five reports over the main table and append snapshots."""
    return run_reports(report_lake(spark), common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir), as_of)


def run_batch_cycle(
    spark: SparkSession,
    tables_dir: str,
    process_time: int = DEFAULT_LOAD_TIME,
    fraction: float | None = 0.2,
    seed: int = 0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Sample and ingest both feeds, promote new loads, publish the reports.

    Returns the published report row counts.
    """
    lake = adopted_lake(spark, tables_dir)
    vc = common.video_creator(spark, tables_dir)
    geo = common.channel_geo(spark, tables_dir)
    ingest_csv(lake, read_table(spark, tables_dir, "feed_csv"), vc, geo, process_time, "csv-cycle", fraction, seed)
    ingest_xml(lake, read_table(spark, tables_dir, "feed_xml"), vc, geo, process_time, "xml-cycle", fraction, seed)
    lake.promote()
    return run_reports(lake, lake.main(), common.subscriptions(spark, tables_dir), as_of)



# Equivalent SQL (DuckDB) over the stored tables.
_PLAY_COLUMNS_SQL = ", ".join(LAKE_COLUMNS)

PROMOTE_STAGED_LOADS_SQL = f"""
WITH marks AS (
  SELECT coalesce(max(last_updated_time) FILTER (WHERE mark_name = 'promoted'), 1111111111) AS lo,
         max(last_updated_time) FILTER (WHERE mark_name = 'staged') AS hi
  FROM lake_marks),
sp AS (SELECT DISTINCT process_time, load_id FROM play_staging),
mp AS (SELECT DISTINCT process_time, load_id FROM play_lake),
chosen AS (
  SELECT sp.process_time, sp.load_id FROM sp, marks
  WHERE (marks.hi IS NOT NULL AND sp.process_time > marks.lo AND sp.process_time <= marks.hi)
     OR (sp.process_time <= marks.lo AND NOT EXISTS (
           SELECT 1 FROM mp WHERE mp.process_time = sp.process_time AND mp.load_id = sp.load_id)))
SELECT {_PLAY_COLUMNS_SQL} FROM play_lake m
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.process_time = m.process_time AND c.load_id = m.load_id)
UNION ALL
SELECT {_PLAY_COLUMNS_SQL} FROM play_staging s
WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.process_time = s.process_time AND c.load_id = s.load_id)
"""

REFRESH_PLAY_REPORTS_SQL = f"WITH main AS ({PROMOTE_STAGED_LOADS_SQL}) {REFRESHED_FIGURES_SQL}"

COMPACT_PLAY_LAKE_SQL = f"""
SELECT {_PLAY_COLUMNS_SQL}, DATE '1970-01-01' + CAST(process_time // 86400 AS INTEGER) AS load_date FROM play_lake
"""

REBUILD_LAKE_MARKS_SQL = """
SELECT 'staged' AS mark_name,
       CASE WHEN m IS NULL THEN t WHEN t IS NULL THEN m ELSE greatest(m, t) END AS last_updated_time
FROM (SELECT (SELECT max(last_updated_time) FROM lake_marks WHERE mark_name = 'staged') AS m,
             (SELECT max(process_time) FROM play_staging) AS t)
UNION ALL
SELECT 'promoted',
       CASE WHEN m IS NULL THEN t WHEN t IS NULL THEN m ELSE greatest(m, t) END
FROM (SELECT (SELECT max(last_updated_time) FROM lake_marks WHERE mark_name = 'promoted') AS m,
             (SELECT max(process_time) FROM play_lake) AS t)
"""

PURGE_PROMOTED_STAGING_SQL = f"""
WITH s AS (SELECT {_PLAY_COLUMNS_SQL}, count(*) AS n FROM play_staging GROUP BY ALL),
m AS (SELECT {_PLAY_COLUMNS_SQL}, count(*) AS n FROM play_lake GROUP BY ALL),
unequal AS (
  SELECT process_time, load_id FROM (SELECT * FROM s EXCEPT SELECT * FROM m)
  UNION SELECT process_time, load_id FROM (SELECT * FROM m EXCEPT SELECT * FROM s))
SELECT {_PLAY_COLUMNS_SQL} FROM play_staging p
WHERE EXISTS (SELECT 1 FROM unequal u WHERE u.process_time = p.process_time AND u.load_id = p.load_id)
"""
