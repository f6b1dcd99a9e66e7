"""Plan shapes and the smaller building blocks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from playlake.operators.subscriptions import category_duration, expired_subscriber_activity, unsub_top_user
from playlake.plans import reports as report_jobs
from playlake.schema import LAKE_PLAY
from playlake.session import stored
from playlake.sinks.lake import select_increment, with_load_date
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name", ["popular_channel", "category_duration", "connected_creator", "video_max_revenue", "unsub_top_user"]
)
def test_reports_run_without_python(spark, name):
    plan = plan_text(getattr(report_jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reports_read_only_needed_columns(spark):
    df = report_jobs.video_max_revenue(spark, data_dir("sf0.01"))
    plan = plan_text(df)
    assert "ReadSchema: struct<liked:boolean,minutes_played:int,video_end_type:tinyint,video_id:bigint>" in plan
    assert "EqualTo(video_end_type,0)" in plan


def test_increment_prunes_load_days(spark):
    t0 = 1763596800
    rows = [
        (1, 1, False, "A", True, 1, dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc), 1, 0, 1, t0 + d * 86400, "x")
        for d in range(5)
    ]
    staging = with_load_date(spark.createDataFrame(rows, LAKE_PLAY))
    picked = select_increment(staging, t0, t0 + 2 * 86400)
    assert sorted(r.process_time for r in picked.collect()) == [t0 + 86400, t0 + 2 * 86400]
    assert select_increment(staging, t0, None).count() == 0


@pytest.fixture()
def small_skew_limits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("report", [category_duration, unsub_top_user, expired_subscriber_activity])
def test_plays_of_a_heavy_viewer_are_split(spark, small_skew_limits, report):
    # Made-up plays: viewer 0 has half of them.
    plays = spark.range(0, 400_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5000).cast("bigint").alias("user_id"),
        F.timestamp_seconds(1763596800 + F.col("id")).alias("ts"),
        (F.xxhash64("id") % 100).cast("int").alias("minutes_played"),
    )
    ends = spark.range(5000).select(F.col("id").alias("user_id"), F.timestamp_seconds(F.lit(1763696800)).alias("end_date"))
    result = report(plays, stored(ends, "subscriptions"))
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
