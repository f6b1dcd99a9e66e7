"""Whole jobs against plain Python and DuckDB over the same tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.operators.reports import CONNECTED_CREATOR_SQL, POPULAR_CHANNEL_SQL, VIDEO_MAX_REVENUE_SQL
from playlake.operators.subscriptions import CATEGORY_DURATION_SQL, UNSUB_TOP_USER_SQL
from playlake.operators.synthetic import synthetic_table
from playlake.plans import common, feeds, lake, streams
from playlake.plans import synthetic as synthetic_jobs
from playlake.schema import LAKE_COLUMNS
from playlake.session import work_dir
from playlake.sinks.lake import REPORT_NAMES
from playlake.sources.lookups import CHANNEL_GEO_SQL, VIDEO_CREATOR_SQL
from tests.conftest import as_bag, data_dir, duck
from tests.test_feeds import csv_expected, json_expected, xml_expected

REPORTS = dict(zip(REPORT_NAMES, (POPULAR_CHANNEL_SQL, CATEGORY_DURATION_SQL, CONNECTED_CREATOR_SQL, VIDEO_MAX_REVENUE_SQL, UNSUB_TOP_USER_SQL)))


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def lines(folder, name):
    return [(r["file_name"], r["line_no"], r["line"]) for r in table(folder, name)]


def test_unified_feeds_keep_every_record(spark, folder):
    expected = [("csv", f"{f}:{n}", *rest) for f, n, *rest in csv_expected(lines(folder, "feed_csv"))]
    expected += [("xml", f"{f}:{n}", *rest) for f, n, *rest in xml_expected(lines(folder, "feed_xml"))]
    messages = [(r["topic_partition"], r["msg_offset"], r["value"]) for r in table(folder, "stream_messages")]
    expected += [("stream", f"{p}:{o}:{i}", *rest) for p, o, i, *rest in json_expected(messages)]
    assert as_bag(feeds.unify_play_feeds(spark, folder).collect()) == as_bag(expected)


def test_quarantine_holds_what_the_lookups_leave_open(spark, folder):
    con = duck(folder)
    creators, regions = (dict(con.execute(q).fetchall()) for q in (VIDEO_CREATOR_SQL, CHANNEL_GEO_SQL))

    def filled(value, key, lookup):
        if value is not None and value.strip() not in ("", "null"):
            return value.strip()
        number = re.fullmatch(r"\s*[A-Za-z]*(\d+)(\.\d*)?\s*", key or "")
        return lookup.get(int(number[1])) if number else None

    expected = []
    for name, number, *fields in csv_expected(lines(folder, "feed_csv")):
        video, region, channel, creator = fields[4:8]
        if filled(creator, video, creators) in (None, "Invalid"):
            expected.append((name, number, "creator"))
        elif filled(region, channel, regions) in (None, "Invalid"):
            expected.append((name, number, "geo"))
    found = feeds.quarantine_rejected_plays(spark, folder)
    assert as_bag(found.select("file_name", "line_no", "reason").collect()) == as_bag(expected)


def test_published_reports_have_the_rows_of_a_recount(spark, folder):
    con = duck(folder)
    rows = {r["report"]: r["rows"] for r in lake.publish_play_reports(spark, folder).collect()}
    assert rows == {name: len(con.execute(sql).fetchall()) for name, sql in REPORTS.items()}


def test_batch_cycle_reports_on_all_promoted_plays(spark, folder):
    con = duck(folder)
    loaded = lake.ingest_csv_feed(spark, folder).unionByName(lake.ingest_xml_feed(spark, folder)).toArrow()
    con.register("loaded", loaded)
    # The cycle's own loads move the staged mark, so everything in staging up to them is promoted.
    promoted = next(r["last_updated_time"] for r in table(folder, "lake_marks") if r["mark_name"] == "promoted")
    marks = f"('staged', {lake.DEFAULT_LOAD_TIME}), ('promoted', {promoted})"
    con.execute(f"CREATE OR REPLACE VIEW lake_marks AS SELECT * FROM (VALUES {marks}) AS m(mark_name, last_updated_time)")
    con.execute(f"CREATE TABLE cycle AS {lake.PROMOTE_STAGED_LOADS_SQL}")
    con.execute(f"INSERT INTO cycle SELECT {', '.join(LAKE_COLUMNS)} FROM loaded")
    con.execute("CREATE OR REPLACE VIEW play_lake AS SELECT * FROM cycle")
    rows = {r["report"]: r["rows"] for r in lake.run_batch_cycle(spark, folder, fraction=None).collect()}
    assert rows == {name: len(con.execute(sql).fetchall()) for name, sql in REPORTS.items()}


def test_a_new_lake_counts_its_tables(spark, folder):
    rows = {r["table"]: r["rows"] for r in lake.init_play_lake(spark, folder).collect()}
    marks = {f"marks/{r['mark_name']}": r["last_updated_time"] for r in table(folder, "lake_marks")}
    tables = {"play_staging": len(table(folder, "play_staging")), "play_main": len(table(folder, "play_lake"))}
    assert rows == marks | tables | {f"reports/{name}": 0 for name in REPORT_NAMES}


def test_ingest_lag_matches_the_log(spark, folder):
    messages, expected = table(folder, "stream_messages"), {}
    for batch in {tuple(r.values()): r for r in table(folder, "stream_batches")}.values():
        for m in messages:
            if m["topic_partition"] == batch["topic_partition"] and batch["start_offset"] <= m["msg_offset"] < batch["end_offset"]:
                delay = batch["process_time"] - m["arrival_ts"].timestamp()
                expected.setdefault((batch["process_time"], batch["load_id"]), []).append(delay)
    found = {(r.process_time, r.load_id): r for r in streams.stream_ingest_lag(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, delays in expected.items():
        r = found[key]
        assert (r.messages, r.late_messages) == (len(delays), sum(d > 300 for d in delays))
        assert (r.min_delay, r.avg_delay, r.max_delay) == pytest.approx((min(delays), sum(delays) / len(delays), max(delays)), abs=1e-3)


def test_synthetic_columns_follow_their_rules(spark):
    def column(name, kind, **rule):
        return {"var_name": name, "var_type": kind, "var_constraint": rule}

    spec = {"data_info": [
        column("step", "int", start_range=0, end_range=6, incremental_by=2),
        column("price", "float", start_range=1, end_range=3, precision=1),
        column("name", "str", prefix="a-", suffix="-z", min_len=2, max_len=4, allow_null=True),
        column("odd", "unknown"),
        column("pick", "int", default=[1]),
        column("pick", "int", default=[5, 7]),
        column("hot", "int", start_range=100, end_range=1099, top_share=0.1),
    ]}
    rows = synthetic_table(spark, spec, 22_000, seed=3).orderBy("id").collect()
    assert [r.step for r in rows[:9]] == [2, 4, 6, 0, 2, 4, 6, 0, 2]
    assert all(1 <= r.price <= 3 and round(r.price, 1) == r.price for r in rows)
    assert all(re.fullmatch("a-[a-z]{2,4}-z", r.name) for r in rows if r.name is not None)
    assert 1700 < sum(r.name is None for r in rows) < 2300
    assert {r.odd for r in rows} == {None} and {r.pick for r in rows} == {5, 7}
    assert all(100 <= r.hot <= 1099 for r in rows) and 2000 < sum(r.hot == 100 for r in rows) < 2400
    assert len({r.hot for r in rows}) > 900


def test_one_synthetic_video_is_as_popular_as_the_stored_one(spark):
    folder = data_dir("sf0.01")

    def top_share(plays):
        counts = plays.where("video_id IS NOT NULL").groupBy("video_id").count()
        most, total = counts.agg(F.max("count"), F.sum("count")).first()
        return most / total

    stored = top_share(common.plays(spark, folder))
    assert stored > 0.05
    assert top_share(synthetic_jobs.synthetic_plays(spark, folder)) == pytest.approx(stored, rel=0.1)


def test_erased_viewers_leave_plays_and_lookups(spark):
    marks = spark.createDataFrame([], "mark_name string, last_updated_time long")
    store = lake.Lake(spark, work_dir(spark, "erase")).init().seed_marks(marks)
    rows = common.plays(spark, data_dir("sf0.001"))
    one, two = (r[0] for r in rows.where("user_id IS NOT NULL").select("user_id").distinct().orderBy("user_id").limit(2).collect())
    some = rows.where(F.col("user_id").isin(one, two)).drop("process_time", "load_id")
    store.stage(some, 1000, "both")
    store.stage(some.where(F.col("user_id") == two), 2000, "other")
    store.promote()
    subscribers = spark.createDataFrame([(f"U{one}",), (f" us{one} ",), (f"U{two}",), (None,)], "user_key string")
    left, _ = lake.erase_viewer_identity(store, subscribers.limit(1), subscribers, subscribers)
    assert as_bag(left.collect()) == as_bag([(f"U{two}",), (None,)])
    for plays in (store.main(), store.staging()):
        assert {r[0] for r in plays.select("user_id").distinct().collect()} == {None, two}
        assert plays.where("load_id = 'both'").count() == some.count()
