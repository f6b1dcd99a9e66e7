"""Report and analytics jobs over the main play table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.operators import activity, approx, coview, fraud, lake_audit, profiles, repairs, reports, sessions
from playlake.operators import subscriptions as subs
from playlake.plans import common


def popular_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos and users per channel, over all history."""
    return reports.popular_channel(common.plays(spark, tables_dir))


def connected_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers per creator."""
    return reports.connected_creator(common.plays(spark, tables_dir))


def video_max_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of liked, completed plays per video."""
    return reports.video_max_revenue(common.plays(spark, tables_dir))


def category_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of subscribed and of unsubscribed plays."""
    return subs.category_duration(common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir))


def unsub_top_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsubscribed user(s) with the most minutes."""
    return subs.unsub_top_user(common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir))


def channel_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel popularity with a stated position."""
    return reports.channel_ranking(common.plays(spark, tables_dir))


def channel_views_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels by total views, then likes."""
    return reports.channel_views_likes(common.plays(spark, tables_dir))


def video_royalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Royalty owed per video."""
    return reports.video_royalty(common.plays(spark, tables_dir), common.royalty_rates(spark, tables_dir))


def creator_royalty_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly royalty statement per creator."""
    return reports.creator_royalty_statement(common.plays(spark, tables_dir), common.royalty_rates(spark, tables_dir))


def creator_royalty_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Royalty credited for repeats of one and the same play, per creator and month."""
    return reports.creator_royalty_corrections(common.plays(spark, tables_dir), common.royalty_rates(spark, tables_dir))


def viewer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each viewer watches, where and how much, and whether they subscribe."""
    return profiles.viewer_profiles(common.plays(spark, tables_dir), active_subscribers_snapshot(spark, tables_dir))


def classify_play_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play labelled subscribed or unsubscribed."""
    return subs.classify_play_subscription(common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir))


def monthly_category_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per month by subscription class."""
    return subs.monthly_category_duration(common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir))


def top_unsubscribed_user_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the unsubscribed viewer(s) with the most minutes."""
    return subs.top_unsubscribed_user_per_region(
        common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir)
    )


def expired_subscriber_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of subscribers after their subscription ended."""
    return subs.expired_subscriber_activity(common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir))


def active_subscribers_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers active at the default snapshot instant."""
    return subs.active_subscribers(common.subscriptions(spark, tables_dir))


def daily_watch_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_watch_time_by_region(common.plays(spark, tables_dir))


def video_completion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.video_completion_rates(common.plays(spark, tables_dir))


def top_videos_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_videos_per_channel(common.plays(spark, tables_dir))


def channel_region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.channel_region_mismatch(common.plays(spark, tables_dir), common.channel_geo(spark, tables_dir))


def follower_viewer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.follower_viewer_overlap(common.plays(spark, tables_dir), common.user_creators(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(common.plays(spark, tables_dir))


def repeat_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repeat_viewers(common.plays(spark, tables_dir))


def rolling_7day_channel_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_7day_channel_minutes(common.plays(spark, tables_dir))


def like_dislike_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.like_dislike_balance(common.plays(spark, tables_dir))


def creator_catalog_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.creator_catalog_reach(common.plays(spark, tables_dir), common.video_creator(spark, tables_dir))


def sessionize_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessionize_plays(common.plays(spark, tables_dir))


def duplicate_play_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_audit.duplicate_play_report(common.plays(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_audit.late_arrival_report(common.plays(spark, tables_dir))


def dedup_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_audit.dedup_plays(common.plays(spark, tables_dir))


def staging_main_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_audit.staging_main_reconciliation(common.staging(spark, tables_dir), common.plays(spark, tables_dir))


def approx_channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_channel_reach(common.plays(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(common.plays(spark, tables_dir))


def approx_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_minutes_quantiles(common.plays(spark, tables_dir))


def approx_top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_videos(common.plays(spark, tables_dir))


def video_co_view_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video pairs with at least five shared viewers, with Jaccard similarity."""
    return coview.video_co_view_similarity(common.plays(spark, tables_dir))


def creator_monthly_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers per creator and month, to set beside the royalty statement."""
    return activity.creator_monthly_reach(common.plays(spark, tables_dir))


def play_quality_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that break the format, per load day and feed."""
    return lake_audit.play_quality_by_feed(common.plays(spark, tables_dir))


def propose_lookup_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creators and regions to add to the lookups, so that fewer plays are rejected."""
    return repairs.propose_lookup_repairs(
        common.plays(spark, tables_dir), common.video_creator(spark, tables_dir), common.channel_geo(spark, tables_dir)
    )


def creator_subscription_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers per creator who subscribed within 30 days of watching."""
    return subs.creator_subscription_conversions(common.plays(spark, tables_dir), common.subscriptions(spark, tables_dir))


def detect_royalty_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers and creators whose earning plays look staged, with the reasons and the royalty at stake."""
    return fraud.detect_royalty_fraud(
        common.plays(spark, tables_dir), common.royalty_rates(spark, tables_dir), common.user_creators(spark, tables_dir)
    )
