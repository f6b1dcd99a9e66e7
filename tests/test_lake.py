"""Lake maintenance: staging reruns, promotion, marks, report snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playlake.operators.reports import connected_creator, popular_channel, video_max_revenue
from playlake.plans.lake import publish_snapshot
from playlake.schema import LAKE_COLUMNS, LAKE_PLAY, PROMOTED_MARK, STAGED_MARK
from playlake.sinks import figures as figures_sink
from playlake.sinks.figures import ReportFigures
from playlake.sinks.lake import Lake, LakeBusy, with_load_date
from tests.conftest import as_bag

DAY = 86400
T0 = 1763596800  # 2025-11-20 00:00 UTC


def plays(spark, rows):
    """Typed plays: (user_id, minutes, process_time, load_id)."""
    data = [
        (7000, 5000, False, "A", True, m, dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc), u, 0, 3000, pt, lid)
        for u, m, pt, lid in rows
    ]
    return spark.createDataFrame(data, LAKE_PLAY)


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake").init()


def stored(df):
    return as_bag(df.select(*LAKE_COLUMNS).collect())


def test_init_seeds_promoted_mark_once(lake):
    assert lake.read_mark(PROMOTED_MARK) == 1111111111
    assert lake.read_mark(STAGED_MARK) is None
    lake.advance_mark(PROMOTED_MARK, T0)
    lake.init()
    assert lake.read_mark(PROMOTED_MARK) == T0


def test_stage_rerun_replaces_its_load_only(spark, lake):
    first = plays(spark, [(1, 10, 0, "x")]).drop("process_time", "load_id")
    other = plays(spark, [(2, 20, 0, "x")]).drop("process_time", "load_id")
    assert lake.stage(first, T0, "csv-a") == 1
    assert lake.stage(other, T0 + 60, "csv-b") == 1
    again = plays(spark, [(1, 11, 0, "x"), (1, 12, 0, "x")]).drop("process_time", "load_id")
    assert lake.stage(again, T0, "csv-a") == 2
    rows = lake.staging().select("user_id", "minutes_played", "load_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 11, "csv-a"), (1, 12, "csv-a"), (2, 20, "csv-b")]
    assert lake.read_mark(STAGED_MARK) == T0 + 60


def test_empty_load_keeps_mark(spark, lake):
    empty = plays(spark, []).drop("process_time", "load_id")
    assert lake.stage(empty, T0 + 999, "csv-empty") == 0
    assert lake.read_mark(STAGED_MARK) is None


def test_marks_never_move_back(lake):
    lake.advance_mark(STAGED_MARK, T0 + 100)
    lake.advance_mark(STAGED_MARK, T0)
    assert lake.read_mark(STAGED_MARK) == T0 + 100


def test_promotion_bounds_late_commits_and_reruns(spark, lake):
    main = plays(spark, [(1, 1, T0 - DAY, "old"), (2, 2, T0, "lo-load")])
    staging = plays(
        spark,
        [
            (2, 99, T0, "lo-load"),  # at the promoted mark, already in main: stays out
            (3, 3, T0 - 2 * DAY, "late"),  # below the mark, never promoted: a late commit
            (4, 4, T0 + 60, "new"),  # inside (lo, hi]
            (5, 5, T0 + 120, "hi"),  # exactly at hi: included
            (6, 6, T0 + 180, "above"),  # above hi: stays out
        ],
    )
    marks = spark.createDataFrame([("staged", T0 + 120), ("promoted", T0)], "mark_name string, last_updated_time bigint")
    lake.adopt(staging, main, marks)
    chosen = lake.promote()
    assert sorted(map(tuple, chosen.collect())) == [(T0 - 2 * DAY, "late"), (T0 + 60, "new"), (T0 + 120, "hi")]
    after = stored(lake.main())
    expected = plays(spark, [(1, 1, T0 - DAY, "old"), (2, 2, T0, "lo-load"), (3, 3, T0 - 2 * DAY, "late"),
                             (4, 4, T0 + 60, "new"), (5, 5, T0 + 120, "hi")])
    assert after == stored(expected)
    assert lake.read_mark(PROMOTED_MARK) == T0 + 120
    # Promoting again changes nothing.
    assert lake.promote().isEmpty()
    assert stored(lake.main()) == after


def test_one_promoter_at_a_time(lake):
    with lake.exclusive("promote"):
        with pytest.raises(LakeBusy):
            lake.promote()
    assert lake.promote().isEmpty()


def test_reports_append_snapshots(spark, lake):
    report = spark.createDataFrame([("subscribed", 5)], "user_type string, duration bigint")
    first = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    lake.publish(report, "category_duration", first)
    lake.publish(report, "category_duration", first + dt.timedelta(hours=2))
    stamps = lake.report("category_duration").select("process_time").distinct().count()
    assert stamps == 2
    assert lake.report("category_duration").where(F.col("user_type") == "subscribed").count() == 2


def test_writers_of_one_day_keep_each_others_loads(spark, lake):
    def load(user):
        return plays(spark, [(user, 10, 0, "x")]).drop("process_time", "load_id")

    def loads():
        return sorted(map(tuple, lake.staging().select("user_id", "load_id").collect()))

    lake.stage(load(1), T0, "a")
    other = Lake(spark, lake.root)
    before = other.staging()  # a second writer reads the day before the first replaces its load
    before.count()
    lake.stage(load(2), T0, "a")
    other.stage(load(3), T0 + 60, "b")
    lake.stage(load(4), T0, "a")
    assert loads() == [(3, "b"), (4, "a")]


def test_a_lock_left_by_a_crash_expires(lake, monkeypatch):
    folder, fs = lake._fs(f"{lake.root}/_locks/promote/1")
    fs.createNewFile(folder)
    with pytest.raises(LakeBusy):
        lake.promote()
    monkeypatch.setattr("playlake.sinks.lake.LOCK_SECONDS", 0)
    assert lake.promote().isEmpty()


def files(path):
    return sorted(str(f.relative_to(path)) for f in Path(path).rglob("*.orc"))


def test_a_small_load_is_one_file_and_a_large_one_is_split(spark, lake, monkeypatch):
    monkeypatch.setattr("playlake.sinks.lake.ROWS_PER_FILE", 20)
    sizes = {f"load-{k}": 200 if k == 3 else 2 * (k > 0) for k in range(12)}
    loads = spark.createDataFrame([(1000, name) for name in sizes], "process_time long, load_id string")
    staged = plays(spark, [(k, 5, 1000, name) for name, n in sizes.items() for k in range(n)])
    assert lake.stage_loads(staged, loads) == sum(sizes.values())
    assert stored(lake.staging()) == stored(staged)
    count = {name: len(files(f"{lake.staging_path}/process_time=1000/load_id={name}")) for name in sizes}
    assert count.pop("load-3") > 1 and set(count.values()) == {1}


def test_compaction_stores_each_day_once(spark, lake):
    main = plays(spark, [(1, 1, T0, "a"), (1, 1, T0, "a"), (2, 2, T0 + 60, "b"), (3, 3, T0 + DAY, "c")])
    marks = spark.createDataFrame([("staged", T0), ("promoted", T0)], "mark_name string, last_updated_time bigint")
    lake.adopt(plays(spark, []), main, marks)
    assert lake.compact().count() == 2
    assert stored(lake.main()) == stored(main)
    assert lake.compact().isEmpty()
    before = files(lake.main_path)
    new = plays(spark, [(4, 4, T0 + DAY + 60, "d")]).drop("process_time", "load_id")
    lake.stage(new, T0 + DAY + 60, "d")
    lake.promote()
    assert lake.compact().isEmpty()  # a promotion leaves whole days
    after = files(lake.main_path)
    assert len(after) == 2 and len(set(after) & set(before)) == 1  # only the touched day was rewritten
    assert stored(lake.main()) == stored(main.unionByName(plays(spark, [(4, 4, T0 + DAY + 60, "d")])))


def test_replaced_and_purged_rows_leave_the_disk(spark, lake):
    def size():
        return sum(f.stat().st_size for f in Path(lake.staging_path).rglob("*.orc"))

    many = plays(spark, [(u, u % 50, 0, "x") for u in range(20_000)]).drop("process_time", "load_id")
    assert lake.stage(many, T0, "csv/a b=1") == 20_000
    once = size()
    lake.stage(many, T0, "csv/a b=1")
    assert abs(size() - once) < 0.1 * once
    lake.promote()
    assert [r.load_id for r in lake.purge_promoted().collect()] == ["csv/a b=1"]
    assert lake.staging().isEmpty() and size() < 0.2 * once
    lake.stage(many.limit(1), T0, "csv/a b=1")
    assert lake.staging().count() == 1
    assert lake.stage(many.limit(0), T0, "csv/a b=1") == 0 and lake.staging().isEmpty()


def figures_of(spark, main):
    rows = [("popular_channel", r.channel_id, m, r[m]) for r in popular_channel(main).collect() for m in ("distinct_video_count", "distinct_user_count")]
    rows += [("connected_creator", r.creator_id, "user_count", r.user_count) for r in connected_creator(main).collect()]
    return as_bag(rows + [("video_max_revenue", r.video_id, "duration", r.duration) for r in video_max_revenue(main).collect()])


def test_figures_are_counted_in_as_many_tasks_as_their_rows_take(spark, monkeypatch):
    monkeypatch.setattr(figures_sink, "ROWS_PER_TASK", 10)
    rows = with_load_date(plays(spark, [(u, 1, T0, "a") for u in range(100)]))
    assert figures_sink.count_members(rows).rdd.getNumPartitions() == 30


def test_refreshed_figures_equal_a_recount(spark, lake):
    marks = spark.createDataFrame([("staged", T0), ("promoted", T0)], "mark_name string, last_updated_time bigint")
    lake.adopt(plays(spark, []), plays(spark, [(1, 5, T0, "a"), (2, None, T0, "a"), (None, 7, T0 - DAY, "b")]), marks)
    figures = ReportFigures(lake)
    assert as_bag(figures.read().collect()) == figures_of(spark, lake.main())

    def stage(rows, at, load):
        lake.stage(plays(spark, [(u, m, 0, "") for u, m in rows]).drop("process_time", "load_id"), at, load)

    stage([(1, 5), (3, 9)], T0 + 60, "c")
    assert lake.promote(figures.updating).count() == 1
    assert as_bag(figures.read().collect()) == figures_of(spark, lake.main())
    # The load comes again with other rows, and the promotion is repeated from an earlier mark.
    again = Lake(spark, lake.root + "-again").adopt(plays(spark, [(8, 1, T0 + 60, "c")]), lake.main().select(*LAKE_COLUMNS), marks)
    again.advance_mark(STAGED_MARK, T0 + 60)
    figures = ReportFigures(again)
    figures.count_missing_days()

    def break_off(gained, lost):
        @contextmanager
        def run():
            with figures.updating(gained, lost):
                yield
                raise RuntimeError("stopped")
        return run()

    with pytest.raises(RuntimeError):
        again.promote(break_off)
    assert as_bag(figures.read().collect()) == figures_of(spark, again.main())
    again.promote(figures.updating)
    again.promote(figures.updating)
    assert as_bag(figures.read().collect()) == figures_of(spark, again.main())
    assert sorted(r.user_id or 0 for r in again.main().collect()) == [0, 1, 2, 8]


def test_published_snapshots_add_up(spark, lake):
    report = spark.createDataFrame([("subscribed", 5)], "user_type string, duration bigint")
    for _ in range(2):
        assert [tuple(r) for r in publish_snapshot(lake, "category_duration", report).collect()] == [("subscribed", 5)]
    assert lake.report("category_duration").select("process_time").distinct().count() == 2
