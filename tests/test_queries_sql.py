"""Every query with an equivalent SQL statement matches DuckDB running it."""

from __future__ import annotations

import pytest

from playlake.operators import activity, coview, lake_audit, profiles, repairs, reports, sessions
from playlake.operators import subscriptions as subs
from playlake.plans import feeds as feed_jobs
from playlake.plans import lake as lake_jobs
from playlake.plans import reports as report_jobs
from playlake.sources import lookups
from tests.conftest import as_bag, data_dir, duck

CASES = {
    "popular_channel": (report_jobs.popular_channel, reports.POPULAR_CHANNEL_SQL),
    "connected_creator": (report_jobs.connected_creator, reports.CONNECTED_CREATOR_SQL),
    "video_max_revenue": (report_jobs.video_max_revenue, reports.VIDEO_MAX_REVENUE_SQL),
    "channel_ranking": (report_jobs.channel_ranking, reports.CHANNEL_RANKING_SQL),
    "channel_views_likes": (report_jobs.channel_views_likes, reports.CHANNEL_VIEWS_LIKES_SQL),
    "video_royalty": (report_jobs.video_royalty, reports.VIDEO_ROYALTY_SQL),
    "creator_royalty_statement": (report_jobs.creator_royalty_statement, reports.CREATOR_ROYALTY_STATEMENT_SQL),
    "category_duration": (report_jobs.category_duration, subs.CATEGORY_DURATION_SQL),
    "unsub_top_user": (report_jobs.unsub_top_user, subs.UNSUB_TOP_USER_SQL),
    "creator_royalty_corrections": (report_jobs.creator_royalty_corrections, reports.CREATOR_ROYALTY_CORRECTIONS_SQL),
    "viewer_profiles": (report_jobs.viewer_profiles, profiles.VIEWER_PROFILES_SQL),
    "refresh_play_reports": (lake_jobs.refresh_play_reports, lake_jobs.REFRESH_PLAY_REPORTS_SQL),
    "classify_play_subscription": (report_jobs.classify_play_subscription, subs.CLASSIFY_PLAY_SUBSCRIPTION_SQL),
    "monthly_category_duration": (report_jobs.monthly_category_duration, subs.MONTHLY_CATEGORY_DURATION_SQL),
    "top_unsubscribed_user_per_region": (
        report_jobs.top_unsubscribed_user_per_region,
        subs.TOP_UNSUBSCRIBED_USER_PER_REGION_SQL,
    ),
    "expired_subscriber_activity": (report_jobs.expired_subscriber_activity, subs.EXPIRED_SUBSCRIBER_ACTIVITY_SQL),
    "active_subscribers_snapshot": (report_jobs.active_subscribers_snapshot, subs.ACTIVE_SUBSCRIBERS_SNAPSHOT_SQL),
    "daily_watch_time_by_region": (report_jobs.daily_watch_time_by_region, activity.DAILY_WATCH_TIME_BY_REGION_SQL),
    "video_completion_rates": (report_jobs.video_completion_rates, activity.VIDEO_COMPLETION_RATES_SQL),
    "top_videos_per_channel": (report_jobs.top_videos_per_channel, activity.TOP_VIDEOS_PER_CHANNEL_SQL),
    "channel_region_mismatch": (report_jobs.channel_region_mismatch, activity.CHANNEL_REGION_MISMATCH_SQL),
    "follower_viewer_overlap": (report_jobs.follower_viewer_overlap, activity.FOLLOWER_VIEWER_OVERLAP_SQL),
    "weekly_retention_cohorts": (report_jobs.weekly_retention_cohorts, activity.WEEKLY_RETENTION_COHORTS_SQL),
    "repeat_viewers": (report_jobs.repeat_viewers, activity.REPEAT_VIEWERS_SQL),
    "rolling_7day_channel_minutes": (
        report_jobs.rolling_7day_channel_minutes,
        activity.ROLLING_7DAY_CHANNEL_MINUTES_SQL,
    ),
    "like_dislike_balance": (report_jobs.like_dislike_balance, activity.LIKE_DISLIKE_BALANCE_SQL),
    "creator_monthly_reach": (report_jobs.creator_monthly_reach, activity.CREATOR_MONTHLY_REACH_SQL),
    "creator_catalog_reach": (report_jobs.creator_catalog_reach, activity.CREATOR_CATALOG_REACH_SQL),
    "sessionize_plays": (report_jobs.sessionize_plays, sessions.SESSIONIZE_PLAYS_SQL),
    "duplicate_play_report": (report_jobs.duplicate_play_report, lake_audit.DUPLICATE_PLAY_REPORT_SQL),
    "late_arrival_report": (report_jobs.late_arrival_report, lake_audit.LATE_ARRIVAL_REPORT_SQL),
    "dedup_plays": (report_jobs.dedup_plays, lake_audit.DEDUP_PLAYS_SQL),
    "staging_main_reconciliation": (
        report_jobs.staging_main_reconciliation,
        lake_audit.STAGING_MAIN_RECONCILIATION_SQL,
    ),
    "load_channel_geo": (feed_jobs.load_channel_geo, lookups.CHANNEL_GEO_SQL),
    "load_video_creator": (feed_jobs.load_video_creator, lookups.VIDEO_CREATOR_SQL),
    "load_subscriptions": (feed_jobs.load_subscriptions, lookups.SUBSCRIPTIONS_SQL),
    "load_user_creators": (feed_jobs.load_user_creators, lookups.USER_CREATORS_SQL),
    "load_royalty_rates": (feed_jobs.load_royalty_rates, lookups.ROYALTY_RATES_SQL),
    "promote_staged_loads": (lake_jobs.promote_staged_loads, lake_jobs.PROMOTE_STAGED_LOADS_SQL),
    "compact_play_lake": (lake_jobs.compact_play_lake, lake_jobs.COMPACT_PLAY_LAKE_SQL),
    "purge_promoted_staging": (lake_jobs.purge_promoted_staging, lake_jobs.PURGE_PROMOTED_STAGING_SQL),
    "play_quality_by_feed": (report_jobs.play_quality_by_feed, lake_audit.PLAY_QUALITY_BY_FEED_SQL),
    "propose_lookup_repairs": (report_jobs.propose_lookup_repairs, repairs.PROPOSE_LOOKUP_REPAIRS_SQL),
    "creator_subscription_conversions": (
        report_jobs.creator_subscription_conversions,
        subs.CREATOR_SUBSCRIPTION_CONVERSIONS_SQL,
    ),
    "rebuild_lake_marks": (lake_jobs.rebuild_lake_marks, lake_jobs.REBUILD_LAKE_MARKS_SQL),
    "video_co_view_similarity": (report_jobs.video_co_view_similarity, coview.VIDEO_CO_VIEW_SIMILARITY_SQL),
}

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(data_dir(folder))
    return _CONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    df = job(spark, data_dir(folder))
    con = _con(folder)
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    assert as_bag(df.collect()) == as_bag(expected)
