"""Royalty fraud: planted viewers are flagged for their reason, ordinary ones are not."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from playlake.operators.fraud import detect_royalty_fraud
from playlake.schema import LAKE_PLAY

START = datetime(2025, 9, 1)


def play(user, creator, video, hour, minutes=10, liked=True):
    return (7, creator, False, "A", liked, minutes, START + timedelta(hours=hour), user, 0, video, 1, "a")


def test_flags_planted_viewers_and_their_creator(spark):
    # Made-up viewers. 100 to 139 like one play in ten and spread over creators 1 to 9.
    plays = [play(u, 1 + k % 9, k, 24 * k, liked=k % 10 == u % 10) for u in range(100, 140) for k in range(40)]
    plays += [play(1, 1, 500, k / 2) for k in range(12)]  # the same video all day
    plays += [play(2, 2, 600 + k, k, minutes=300) for k in range(6)]  # 30 hours in a day
    plays += [play(3, 50, 700 + k, 24 * k) for k in range(30)]  # every play earns, all for creator 50
    plays += [play(4, 50, 800 + k, 24 * k) for k in range(10)]  # few plays say little
    plays += [play(100, 1, 900, 5)] * 20  # one play, loaded many times
    plays += [play(None, 1, 900, k / 2) for k in range(20)]
    rates = spark.createDataFrame([(1, Decimal("0.50")), (50, Decimal("2.00"))], "creator_id long, rate decimal(10,2)")
    follows = spark.createDataFrame([(4, 50), (1, 1)], "user_id long, creator_id long")
    found = detect_royalty_fraud(spark.createDataFrame(plays, LAKE_PLAY), rates, follows).collect()
    assert {(r["subject"], r["id"]): (r["reasons"], r["plays"], r["amount"]) for r in found} == {
        ("viewer", 1): (["loop"], 12, Decimal("6.00")),
        ("viewer", 2): (["endless_day"], 6, Decimal("0.00")),
        ("viewer", 3): (["always_earns", "one_creator"], 30, Decimal("60.00")),
        ("creator", 50): (["flagged_viewers"], 40, Decimal("60.00")),
    }


def test_no_plays_flag_nobody(spark):
    rates = spark.createDataFrame([], "creator_id long, rate decimal(10,2)")
    follows = spark.createDataFrame([], "user_id long, creator_id long")
    assert detect_royalty_fraud(spark.createDataFrame([], LAKE_PLAY), rates, follows).count() == 0
