"""Viewers and creators whose liked, completed plays look staged to earn royalties.

A play counts once, however many loads repeat it. A viewer is flagged for any of these:

* `loop`: one video earned a royalty from them `LOOPS` times or more within a UTC day;
* `endless_day`: the plays that earned within a UTC day last longer than a day;
* `always_earns`: far more of their plays earn than chance explains, given the share among all viewers;
* `one_creator`: most of what they earn goes to one creator, whom they do not follow.

A creator is flagged (`flagged_viewers`) if half or more of the plays that earn come from flagged viewers.
Flags are hints for a person to look into before a statement is paid; they prove nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions.time import utc_date
from playlake.operators.reports import MONEY, royalty_eligible
from playlake.schema import PLAY_COLUMNS
from playlake.session import stored

LOOPS = 10
DAY_MINUTES = 24 * 60
#: Earning plays below which a share says little.
FEW_PLAYS = 20
#: Standard deviations above the expected number of earning plays.
DEVIATION = 6.0
ONE_CREATOR_SHARE = 0.8
FLAGGED_SHARE = 0.5


def _earning_days(plays: DataFrame) -> DataFrame:
    """Earning plays and their minutes per viewer, creator, video and UTC day. A play longer than a day counts without its minutes."""
    known = royalty_eligible(plays).where("user_id IS NOT NULL AND creator_id IS NOT NULL").select(*PLAY_COLUMNS).distinct()
    minutes = F.when(F.col("minutes_played").between(1, DAY_MINUTES), F.col("minutes_played")).otherwise(0)
    return known.groupBy("user_id", "creator_id", "video_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("earned"), F.sum(minutes).alias("minutes")
    )


def _viewer_reasons(plays: DataFrame, days: DataFrame, pairs: DataFrame) -> DataFrame:
    """(user_id, reasons) of the flagged viewers; `pairs` has the earning plays per viewer and creator."""
    per_day = days.where("day IS NOT NULL").groupBy("user_id", "day").agg(F.max("earned").alias("loops"), F.sum("minutes").alias("minutes"))
    habits = per_day.groupBy("user_id").agg(F.max("loops").alias("loops"), F.max("minutes").alias("minutes"))
    earned = pairs.groupBy("user_id").agg(
        F.sum("earned").alias("earned"), F.max(F.when(~F.col("follows"), F.col("earned"))).alias("unfollowed")
    )
    played = plays.where("user_id IS NOT NULL").select(*PLAY_COLUMNS).distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("played"))
    # Viewers without an earning play are no suspects, but they count for the common share.
    viewers = stored(played.join(earned, "user_id", "left").join(habits, "user_id", "left"), "viewers")
    totals = viewers.agg(F.sum("earned").alias("earned"), F.sum("played").alias("played")).first()
    share = F.lit((totals["earned"] or 0) / (totals["played"] or 1))
    expected = F.col("played") * share
    reasons = {
        "loop": F.col("loops") >= LOOPS,
        "endless_day": F.col("minutes") > DAY_MINUTES,
        "always_earns": (F.col("earned") >= FEW_PLAYS) & (F.col("earned") - expected > DEVIATION * F.sqrt(expected * (1 - share))),
        "one_creator": (F.col("earned") >= FEW_PLAYS) & (F.col("unfollowed") >= ONE_CREATOR_SHARE * F.col("earned")),
    }
    named = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in reasons.items()]))
    return viewers.select("user_id", named.alias("reasons")).where(F.size("reasons") > 0)


def detect_royalty_fraud(plays: DataFrame, royalty_rates: DataFrame, user_creators: DataFrame) -> DataFrame:
    """Flagged viewers and creators: subject (`viewer`, `creator`), id, reasons, earning plays, and the royalty at stake.

    For a creator, the royalty at stake is that of plays by flagged viewers. Creators without a rate earn nothing.
    """
    days = stored(_earning_days(plays), "earning-days")
    follows = user_creators.select("user_id", "creator_id", F.lit(True).alias("follows")).distinct()
    pairs = days.groupBy("user_id", "creator_id").agg(F.sum("earned").alias("earned")).join(follows, ["user_id", "creator_id"], "left")
    rate = F.coalesce("rate", F.lit(0).cast(T.DecimalType(10, 2)))
    priced = pairs.withColumn("follows", F.coalesce("follows", F.lit(False))).join(royalty_rates, "creator_id", "left")
    pairs = stored(priced.withColumn("amount", (F.col("earned") * rate).cast(MONEY)), "earning-pairs")
    flagged = stored(_viewer_reasons(plays, days, pairs), "flagged")
    marked = pairs.join(flagged, "user_id", "left")
    viewers = (
        marked.where("reasons IS NOT NULL")
        .groupBy(F.lit("viewer").alias("subject"), F.col("user_id").alias("id"))
        .agg(F.first("reasons").alias("reasons"), F.sum("earned").alias("plays"), F.sum("amount").cast(MONEY).alias("amount"))
    )
    suspect = F.col("reasons").isNotNull()
    creators = (
        marked.groupBy(F.lit("creator").alias("subject"), F.col("creator_id").alias("id"))
        .agg(
            F.sum("earned").alias("plays"),
            F.sum(F.when(suspect, F.col("amount"))).cast(MONEY).alias("amount"),
            F.sum(F.when(suspect, F.col("earned"))).alias("suspect"),
        )
        .where((F.col("plays") >= FEW_PLAYS) & (F.col("suspect") >= FLAGGED_SHARE * F.col("plays")))
        .select("subject", "id", F.array(F.lit("flagged_viewers")).alias("reasons"), "plays", "amount")
    )
    return viewers.unionByName(creators)
