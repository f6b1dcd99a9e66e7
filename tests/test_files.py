"""Inbound files staged as loads, replaced samples, purged staging and the stop of a stream. All plays are made up."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from playlake.plans import feeds as feed_jobs
from playlake.plans import lake as lake_jobs
from playlake.schema import LAKE_PLAY, STAGED_MARK
from playlake.session import work_dir
from playlake.sinks.lake import Lake
from playlake.sources.feeds import TASKS_PER_CORE, read_feed_lines
from playlake.streaming.ingest import ingest_spool, ingest_stream, run_until
from playlake.streaming.sources import read_spool_text
from tests.conftest import data_dir

HEADER = "liked,user_id,video_end_type,minutes_played,video_id,geo_cd,channel_id,creator_id,timestamp,disliked"


def csv_play(user: int) -> str:
    return f"true,{user},0,5,7,A,3,9,01/11/2025 10:00:00,false"


@pytest.fixture
def lookups(spark):
    return (
        spark.createDataFrame([(7, 9)], "video_id long, creator_id long"),
        spark.createDataFrame([(3, "A")], "channel_id long, geo_cd string"),
    )


def test_line_numbers_hold_across_blocks(spark, tmp_path):
    (tmp_path / "in" / "csv").mkdir(parents=True)
    lines = {f"csv/f{k}.csv": [f"{k} line {n}" + "x" * (n % 90) for n in range(1, 400 + k)] for k in range(3)}
    lines["csv/blank.csv"] = ["", "second", ""]
    for name, text in lines.items():
        (tmp_path / "in" / name).write_text("\n".join(text) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = read_feed_lines(spark, str(tmp_path / "in"), "*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((f, n + 1, x) for f, text in lines.items() for n, x in enumerate(text))


def test_many_small_files_share_tasks(spark, tmp_path):
    most = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for k in range(most + 20):
        (tmp_path / f"{k}.csv").write_text(f"first {k}\nsecond {k}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_feed_lines(spark, str(tmp_path), "*.csv")
        found = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted((f"{k}.csv", n, f"{t} {k}") for k in range(most + 20) for n, t in ((1, "first"), (2, "second")))
    assert len(lines.inputFiles()) <= most


def test_each_file_is_a_load_and_a_rerun_replaces_it(spark, tmp_path, lookups):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, csv_play(1), csv_play(2), csv_play(2)]))
    (folder / "b.csv").write_text("\n".join([HEADER, '"unclosed', csv_play(3)]))
    (folder / "c.xml").write_text("<r><user_id>4</user_id><creator_id>9</creator_id><geo_cd>E</geo_cd></r>\n<r>")
    lake = Lake(spark, work_dir(spark, "files")).init()
    for _ in range(2):
        assert lake_jobs.ingest_folder(lake, str(folder), *lookups, 1764547200) == 5
        staged = sorted((r.load_id, r.user_id) for r in lake.staging().collect())
        assert staged == [("a.csv", 1), ("a.csv", 2), ("a.csv", 2), ("b.csv", 3), ("c.xml", 4)]
    assert lake.read_mark(STAGED_MARK) == 1764547200


def test_sample_replaces_the_last_one(spark):
    small = feed_jobs.sample_feed_records(spark, data_dir("sf0.001"), 0.2).count()
    large = feed_jobs.sample_feed_records(spark, data_dir("sf0.001"), 0.8).count()
    assert small < large
    assert feed_jobs.sample_feed_records(spark, data_dir("sf0.001"), 0.2).count() == small


def test_purge_takes_only_loads_that_main_holds_in_full(spark):
    at = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)

    def plays(*rows):
        return spark.createDataFrame([(3, 9, False, "A", True, 5, at, user, 0, 7, 1000, load) for user, load in rows], LAKE_PLAY)

    marks = spark.createDataFrame([], "mark_name string, last_updated_time long")
    staging = plays((1, "same"), (1, "same"), (2, "fewer"), (2, "fewer"), (3, "new"))
    main = plays((1, "same"), (1, "same"), (2, "fewer"))
    lake = Lake(spark, work_dir(spark, "purge")).adopt(staging, main, marks)
    assert [r.load_id for r in lake.purge_promoted().collect()] == ["same"]
    assert sorted(r.load_id for r in lake.staging().collect()) == ["fewer", "fewer", "new"]
    lake.stage(plays((5, "same")), 1000, "same")
    assert sorted(r.load_id for r in lake.staging().collect()) == ["fewer", "fewer", "new", "same"]


def test_changed_loads_of_an_adopted_table_share_files(spark):
    at = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)

    def plays(*rows):
        return spark.createDataFrame([(3, 9, False, "A", True, 5, at, user, 0, 7, 1000 + load, f"l{load}") for user, load in rows], LAKE_PLAY)

    def staged():
        return sorted((r.load_id, r.user_id or 0) for r in lake.staging().collect())

    marks = spark.createDataFrame([], "mark_name string, last_updated_time long")
    staging = plays(*[(user, load) for load in range(60) for user in (1, 2)])
    main = plays(*[(user, load) for load in range(20) for user in (1, 2)])
    lake = Lake(spark, work_dir(spark, "shared")).adopt(staging, main, marks)
    assert lake.purge_promoted().count() == 20
    left = [(f"l{load}", user) for load in range(20, 60) for user in (1, 2)]
    assert staged() == sorted(left)
    lake.stage(plays((1, 30)), 1030, "l30")
    lake.stage(plays((1, 5)), 1005, "l5")
    lake.erase_viewers(spark.createDataFrame([(1,)], "user_id long"))
    left = [(load, 0 if user == 1 else user) for load, user in left if load != "l30"] + [("l30", 0), ("l5", 0)]
    assert staged() == sorted(left)
    lake.stage(plays((3, 40)), 1040, "l40")
    lake.erase_viewers(spark.createDataFrame([(2,)], "user_id long"))
    assert staged() == sorted([(load, 0) for load, _ in left if load != "l40"] + [("l40", 3)])
    files = spark.read.option("recursiveFileLookup", True).schema("user_id long").orc(lake.staging_path, lake.changed_path)
    assert {r.user_id for r in files.distinct().collect()} == {None, 3}
    assert len(files.inputFiles()) < 15


def message(user: int, video: int) -> str:
    return f'{{"user_id": "{user}", "video_id": "{video}", "channel_id": "3", "geo_cd": "A"}}\n'


def test_spool_files_go_once_their_rows_are_staged(spark, tmp_path):
    videos = [(7, 9)]
    spool = tmp_path / "spool"
    spool.mkdir()
    lake = Lake(spark, work_dir(spark, "spool")).init()

    def lookups():
        return (
            spark.createDataFrame(videos, "video_id long, creator_id long"),
            spark.createDataFrame([(3, "A")], "channel_id long, geo_cd string"),
        )

    def staged():
        return sorted(r.user_id for r in lake.staging().collect())

    for k in range(3):
        (spool / f"a{k}.txt").write_text(message(k, 7) + message(10 + k, 8))
    ingest_spool(lake, str(spool), lookups, max_files=2, clean_source="delete")
    assert staged() == [0, 1, 2]  # nobody knows video 8 yet
    assert not list(spool.glob("[!.]*"))
    videos.append((8, 5))
    (spool / "b.txt").write_text(message(20, 8))
    for _ in range(2):
        ingest_spool(lake, str(spool), lookups)
        assert staged() == [0, 1, 2, 20]
        assert [f.name for f in spool.glob("[!.]*")] == ["b.txt"]  # files stay unless their removal is asked for


def test_a_video_added_while_the_stream_runs_counts_from_the_next_batch(spark, tmp_path):
    videos = []
    spool = tmp_path / "spool"
    spool.mkdir()
    lake = Lake(spark, work_dir(spark, "lookups")).init()

    def lookups():
        found = spark.createDataFrame(videos, "video_id long, creator_id long"), spark.createDataFrame([], "channel_id long, geo_cd string")
        videos.append((7 + len(videos), 9))
        return found

    for k in range(3):
        (spool / f"{k}.txt").write_text(message(k, 7))
    query = ingest_stream(read_spool_text(spark, str(spool), 1), lake, lookups, str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    assert lake.staging().count() == 2


def test_a_stop_request_never_cuts_a_batch(spark, tmp_path):
    begun, done = [], []

    def slow(batch, k):
        begun.append(k)
        batch.count()
        time.sleep(0.3)
        done.append(k)

    def start():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{len(done)}.txt").write_text("x\n")
        lines = spark.readStream.option("maxFilesPerTrigger", "1").text(str(tmp_path / "in"))
        return lines.writeStream.option("checkpointLocation", str(tmp_path / "c")).foreachBatch(slow).trigger(availableNow=True).start()

    # The request comes while the second run's batch is at work.
    assert run_until(start, lambda: len(begun) >= 2, every_seconds=0.1) == 2
    assert begun == done == [0, 1]
    assert {f.name for f in (tmp_path / "c" / "commits").glob("[0-9]*")} == {"0", "1"}
