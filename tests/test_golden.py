"""A nine-play case through fill, reject, typing and every report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playlake.operators import reports
from playlake.operators import subscriptions as subs
from playlake.operators.enrich import enrich_plays, rejected_plays
from playlake.schema import RAW_PLAY_FIELDS

UTC = dt.timezone.utc

# Made-up plays: (row, user, video, creator, channel, geo, time, minutes, end type, liked).
ROWS = [
    (1, "100", "200", "300", "400", "A", "10/01/2024 00:00:00", "10", "0", "true"),
    (2, "100", "201", "301", "400", "A", "10/01/2024 00:00:01", "20", "0", "true"),
    (3, "101", "200", None, "401", "AU", "05/01/2024 00:00:00", "30", "1", "true"),
    (4, "102", "200", "300", "401", None, "05/01/2024 00:00:00", "30", "0", "false"),
    (5, "103", "299", None, "400", "A", "05/01/2024 00:00:00", "99", "0", "true"),
    (6, "103", "200", "300", "499", "null", "05/01/2024 00:00:00", "99", "0", "true"),
    (7, "103", "200", "Invalid", "400", "A", "05/01/2024 00:00:00", "99", "0", "true"),
    (8, "100", "201", "305", "400", "E", "2024-01-02 00:00:00.000", "5", "0", "true"),
    (9, "103", "200", "300", "400", "A", "05/01/2024 00:00:00", "abc", "2", "false"),
]


@pytest.fixture(scope="module")
def case(spark):
    raw = spark.createDataFrame(
        [
            {"row": r[0], "user_id": r[1], "video_id": r[2], "creator_id": r[3], "channel_id": r[4], "geo_cd": r[5],
             "timestamp": r[6], "minutes_played": r[7], "video_end_type": r[8], "liked": r[9], "disliked": "false"}
            for r in ROWS
        ],
        "row int, " + ", ".join(f"{c} string" for c in RAW_PLAY_FIELDS),
    )
    video_creator = spark.createDataFrame([(200, 300), (201, 301)], "video_id bigint, creator_id bigint")
    channel_geo = spark.createDataFrame([(400, "A"), (401, "AU")], "channel_id bigint, geo_cd string")
    subscriptions = spark.createDataFrame(
        [
            (100, dt.datetime(2024, 1, 5, tzinfo=UTC), dt.datetime(2024, 1, 10, tzinfo=UTC)),
            (101, dt.datetime(2023, 12, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ],
        "user_id bigint, start_date timestamp, end_date timestamp",
    )
    rates = spark.createDataFrame([(300, Decimal("0.50")), (301, Decimal("0.25"))], "creator_id bigint, rate decimal(10,2)")
    plays = enrich_plays(raw, video_creator, channel_geo).persist()
    return raw, video_creator, channel_geo, subscriptions, rates, plays


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_accepted_and_rejected(case):
    raw, vc, geo, _, _, plays = case
    assert sorted(r.row for r in plays.select("row").collect()) == [1, 2, 3, 4, 8, 9]
    reasons = {r.row: r.reason for r in rejected_plays(raw, vc, geo).collect()}
    assert reasons == {5: "creator", 6: "geo", 7: "creator"}
    filled = {r.row: (r.creator_id, r.geo_cd) for r in plays.collect()}
    assert filled[3] == (300, "AU") and filled[4] == (300, "AU") and filled[8] == (305, "E")
    assert plays.where(F.col("row") == 9).first().minutes_played is None


def test_reports(case):
    *_, subscriptions, rates, plays = case
    assert rows(reports.popular_channel(plays)) == [(400, 2, 2), (401, 1, 2)]
    assert rows(subs.category_duration(plays, subscriptions)) == [("subscribed", 15), ("unsubscribed", 80)]
    assert rows(reports.connected_creator(plays)) == [(300, 4), (301, 1), (305, 1)]
    assert rows(reports.video_max_revenue(plays)) == [(200, 10), (201, 25)]
    assert rows(subs.unsub_top_user(plays, subscriptions)) == [(101, 30), (102, 30)]
    assert rows(reports.channel_views_likes(plays)) == [(400, 4, 3, 1), (401, 2, 1, 2)]
    assert rows(reports.video_royalty(plays, rates)) == [(200, Decimal("0.50")), (201, Decimal("0.25"))]


def test_fill_never_changes_row_count_or_present_values(case):
    raw, vc, geo, *_ = case
    from playlake.operators.enrich import fill_from_lookups

    assessed = fill_from_lookups(raw, vc, geo)
    assert assessed.count() == raw.count()
    present = assessed.join(raw.select("row", F.col("creator_id").alias("own")), "row").where(
        F.col("own").isNotNull() & (F.col("own") != "null")
    )
    assert present.where(F.col("creator_id") != F.col("own")).count() == 0
