"""Streaming jobs equal their batch counterparts and survive restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.operators.enrich import enrich_plays
from playlake.operators.sessions import sessionize_plays
from playlake.plans import common
from playlake.plans import streams as stream_jobs
from playlake.schema import LAKE_COLUMNS, MESSAGE, PARTITION_COLUMNS
from playlake.sinks.lake import Lake
from playlake.sources.feeds import parse_json_messages
from playlake.sources.tables import read_table
from playlake.streaming import aggregates as agg
from playlake.streaming.ingest import POSITION, ingest_stream
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def batch_events(spark, folder):
    raw = parse_json_messages(read_table(spark, folder, "stream_messages"), keep=POSITION)
    return enrich_plays(raw, common.video_creator(spark, folder), common.channel_geo(spark, folder)).persist()


def test_stream_plays_equal_batch_parse(spark, folder):
    got = stream_jobs.read_stream_plays(spark, folder).drop("arrival_ts")
    expected = parse_json_messages(read_table(spark, folder, "stream_messages"))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_channel_hourly_equals_batch(spark, folder, batch_events):
    got = stream_jobs.stream_channel_views_hourly(spark, folder)
    assert as_bag(got.collect()) == as_bag(agg.channel_views_hourly(batch_events).collect())


def test_running_minutes_equal_batch(spark, folder, batch_events):
    got = stream_jobs.stream_running_user_minutes(spark, folder)
    assert as_bag(got.collect()) == as_bag(agg.running_user_minutes(batch_events).collect())


def test_stream_sessions_equal_batch_sessionize(spark, folder, batch_events):
    got = stream_jobs.stream_user_sessions(spark, folder)
    expected = sessionize_plays(batch_events)
    cols = ["user_id", "session_start", "session_end", "plays", "minutes"]
    assert as_bag(got.select(*cols).collect()) == as_bag(expected.select(*cols).collect())


def test_a_snapshot_survives_a_write_that_breaks_off(spark, tmp_path):
    (tmp_path / "in").mkdir()

    def run(batch, fail=False):
        (tmp_path / "in" / f"{batch}.txt").write_text("a\nb\n" if batch else "a\n")
        value = F.when(F.col("count") > 1, F.raise_error(F.lit("stopped"))) if fail else F.lit(None)
        counts = spark.readStream.text(str(tmp_path / "in")).groupBy("value").count()
        counts = counts.select("value", F.coalesce(value.cast("long"), "count").alias("count"))
        query = agg.write_snapshot(counts, str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
        return counts.schema

    def latest():
        return sorted(map(tuple, agg.read_snapshot(spark, str(tmp_path / "out"), schema).collect()))

    schema = run(0)
    assert latest() == [("a", 1)]
    with pytest.raises(Exception, match="stopped"):
        run(1, fail=True)
    assert latest() == [("a", 1)]
    run(1)
    run(2)
    assert latest() == [("a", 3), ("b", 2)]


def test_session_gap_boundary(spark):
    # Made-up plays: gaps of exactly 1800 s join, 1801 s split.
    base = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    times = [0, 1800, 3601, 3601, 5401 + 86400]
    rows = [(1, base + dt.timedelta(seconds=s), 5) for s in times]
    plays = spark.createDataFrame(rows, "user_id bigint, ts timestamp, minutes_played int")
    batch = sessionize_plays(plays).orderBy("session_start").collect()
    assert [(r.plays, r.minutes) for r in batch] == [(2, 10), (2, 10), (1, 5)]
    window = agg.user_sessions(plays).orderBy("session_start").collect()
    assert [(r.plays, r.minutes) for r in window] == [(2, 10), (2, 10), (1, 5)]


def test_late_audit_and_fill_rate_equal_batch(spark, folder):
    raw = parse_json_messages(read_table(spark, folder, "stream_messages"), keep=POSITION)
    got = stream_jobs.stream_late_event_audit(spark, folder)
    assert as_bag(got.collect()) == as_bag(agg.late_event_audit(raw).collect())
    assessed = stream_jobs.stream_region_fill_rate(spark, folder)
    from playlake.operators.enrich import fill_from_lookups

    expected = agg.region_fill_rate(
        fill_from_lookups(raw, common.video_creator(spark, folder), common.channel_geo(spark, folder))
    )
    assert as_bag(assessed.collect()) == as_bag(expected.collect())
    total = assessed.agg(F.sum("events"), F.sum(F.col("as_sent") + F.col("filled") + F.col("rejected"))).first()
    assert total[0] == total[1]


def test_retry_dedup_matches_brute_force(spark, folder):
    rows = pq.read_table(f"{folder}/stream_messages.parquet").to_pylist()
    rows.sort(key=lambda r: (r["arrival_ts"], r["topic_partition"], r["msg_offset"]))
    expected, last = [], {}
    for r in rows:
        v = r["value"]
        retry = v is not None and v in last and (r["arrival_ts"] - last[v]).total_seconds() <= 3600
        if not retry:
            expected.append((r["topic_partition"], r["msg_offset"], r["arrival_ts"]))
        if v is not None:
            last[v] = r["arrival_ts"]
    got = stream_jobs.stream_retry_dedup(spark, folder)
    assert as_bag(got.select("topic_partition", "msg_offset", "arrival_ts").collect()) == as_bag(expected)


def test_bad_messages_match_brute_force(spark, folder):
    rows = pq.read_table(f"{folder}/stream_messages.parquet").to_pylist()
    expected = []
    for r in rows:
        v = r["value"]
        if v is None or v.strip() == "":
            expected.append((r["topic_partition"], r["msg_offset"], "empty"))
            continue
        try:
            doc = json.loads(v)
        except ValueError:
            expected.append((r["topic_partition"], r["msg_offset"], "malformed"))
            continue
        if doc is None or (isinstance(doc, list) and all(e is None for e in doc)):
            expected.append((r["topic_partition"], r["msg_offset"], "no_events"))
        elif isinstance(doc, list) and not all(e is None or isinstance(e, dict) for e in doc):
            expected.append((r["topic_partition"], r["msg_offset"], "malformed"))
        elif not isinstance(doc, (list, dict)):
            expected.append((r["topic_partition"], r["msg_offset"], "malformed"))
    got = stream_jobs.stream_bad_message_quarantine(spark, folder)
    assert as_bag(got.select("topic_partition", "msg_offset", "reason").collect()) == as_bag(expected)


def test_ingest_restart_stages_each_event_once(spark, folder, batch_events):
    spool = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = read_table(spark, folder, "stream_messages")
    parts = messages.withColumn("_part", F.pmod(F.col("msg_offset"), F.lit(3)))
    lake = Lake(spark, f"{spool}/lake").init()
    checkpoint = f"{spool}/checkpoint"
    for part in range(3):
        parts.where(F.col("_part") == part).drop("_part").write.parquet(f"{spool}/in/batch={part}")
        stream = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", "true").parquet(f"{spool}/in")
        query = ingest_stream(stream, lake, common.play_lookups(spark, folder), checkpoint, name="t", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    staged = lake.staging()
    assert staged.select(*PARTITION_COLUMNS).distinct().count() >= 1
    assert as_bag(staged.select(*LAKE_COLUMNS[:10]).collect()) == as_bag(
        batch_events.select(*LAKE_COLUMNS[:10]).collect()
    )


def test_messages_in_part_files_are_all_read(spark, odd):
    from playlake.plans import feeds, streams

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.read.parquet(f"{odd}/stream_messages.parquet")
    table.repartition(3).write.parquet(f"{folder}/stream_messages.parquet")
    columns = ["topic_partition", "msg_offset", "element_no", "user_id"]
    streamed = streams.read_stream_plays(spark, folder).select(columns)
    assert as_bag(streamed.collect()) == as_bag(feeds.parse_json_plays(spark, odd).select(columns).collect())


def test_retries_leave_late_messages_alone(spark):
    at = dt.datetime(2025, 11, 20, 12, tzinfo=dt.timezone.utc)
    minutes = [(0, 0, 0, "x"), (0, 1, 50, "x"), (0, 2, 115, "x"), (1, 0, -90, "x"), (0, 3, 5, None), (0, 4, 6, None), (1, 1, 7, "y")]
    rows = [(p, o, at + dt.timedelta(minutes=m), v) for p, o, m, v in minutes]
    sent = spark.createDataFrame(rows, "topic_partition int, msg_offset long, arrival_ts timestamp, value string")
    kept = agg.drop_retries(agg.keyed_sends(sent)).select("topic_partition", "msg_offset").collect()
    assert sorted(map(tuple, kept)) == [(0, 0), (0, 2), (0, 3), (0, 4), (1, 0), (1, 1)]
