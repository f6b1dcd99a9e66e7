"""Recovery jobs and live counts against plain Python over the same tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from playlake.operators.enrich import enrich_plays
from playlake.operators.repairs import PROPOSE_LOOKUP_REPAIRS_SQL
from playlake.plans import common, feeds, lake, streams
from playlake.schema import  PLAY_COLUMNS
from playlake.sinks.lake import Lake
from playlake.sources.lookups import CHANNEL_GEO_SQL, VIDEO_CREATOR_SQL
from tests.conftest import as_bag, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def sent_events(spark, folder):
    """Accepted events of all messages with their position, and the logged ranges per topic partition."""
    lookups = common.video_creator(spark, folder), common.channel_geo(spark, folder)
    events = enrich_plays(feeds.parse_json_plays(spark, folder), *lookups).select("topic_partition", "msg_offset", *PLAY_COLUMNS)
    ranges = {}
    for p, *rest in duck(folder).execute("SELECT DISTINCT topic_partition, start_offset, end_offset, process_time, load_id FROM stream_batches").fetchall():
        ranges.setdefault(p, []).append(rest)
    return [tuple(r) for r in events.collect()], ranges


def loads_of(ranges, partition, offset):
    return [(at, load) for start, end, at, load in ranges.get(partition, []) if start <= offset < end]


def test_live_popularity_adds_unstaged_messages_to_promoted_plays(spark, folder, sent_events):
    events, ranges = sent_events
    views, likes, live = Counter(), Counter(), Counter()
    for channel, liked in duck(folder).execute(f"SELECT channel_id, liked FROM ({lake.PROMOTE_STAGED_LOADS_SQL})").fetchall():
        views[channel] += 1
        likes[channel] += bool(liked)
    at = {c: k + 2 for k, c in enumerate(PLAY_COLUMNS)}
    for event in events:
        if not loads_of(ranges, *event[:2]):
            channel = event[at["channel_id"]]
            views[channel] += 1
            likes[channel] += bool(event[at["liked"]])
            live[channel] += 1
    found = streams.live_channel_popularity(spark, folder)
    assert found.columns == ["channel_id", "views", "likes", "live_views"]
    # The smallest tables have no unstaged plays, the odd ones do.
    assert bool(live) == folder.endswith("odd")
    assert as_bag(found.collect()) == as_bag([(c, n, likes[c], live[c]) for c, n in views.items()])
