"""Approximate summaries, graph algorithms and learned scores."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlake.operators import approx, coview, graph, sessions
from playlake.plans import common
from playlake.plans import reports as report_jobs
from playlake.plans import synthetic as synthetic_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_channel_reach_within_bounds(spark, folder):
    plays = common.plays(spark, folder)
    got = approx.approx_channel_reach(plays).toPandas().set_index("channel_id")
    exact = (
        plays.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users"))
        .toPandas()
        .set_index("channel_id")
    )
    assert sorted(got.index) == sorted(exact.index)
    exact = exact.reindex(got.index)
    assert (got["plays"] == exact["plays"]).all()
    assert ((got["approx_viewers"] - exact["users"]).abs() <= 0.05 * exact["users"] + 2).all()


def test_approx_daily_users_within_bounds(spark, folder):
    plays = common.plays(spark, folder)
    got = approx.approx_daily_active_users(plays).toPandas()
    exact = report_jobs.daily_watch_time_by_region(spark, folder).toPandas()
    merged = got.merge(exact, on=["play_date", "region"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged["approx_users"] - merged["viewers"]).abs() <= 0.02 * merged["viewers"] + 2).all()


def test_approx_quantiles_rank_error(spark, folder):
    plays = common.plays(spark, folder)
    got = approx.approx_minutes_quantiles(plays).toPandas().set_index("video_id")
    values = plays.where(F.col("video_id").isNotNull() & F.col("minutes_played").isNotNull()).toPandas()
    for vid, g in values.groupby("video_id"):
        v = np.sort(g["minutes_played"].to_numpy())
        n = len(v)
        assert got.loc[vid, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = np.nonzero(v == got.loc[vid, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_approx_top_videos_threshold(spark, folder):
    plays = common.plays(spark, folder).where(F.col("video_id").isNotNull())
    n = plays.count()
    counts = plays.groupBy("video_id").count().toPandas().set_index("video_id")["count"]
    got = approx.approx_top_videos(common.plays(spark, folder)).toPandas().set_index("video_id")["approx_plays"]
    must = set(counts[counts >= 0.01 * n].index)
    assert must <= set(got.index)
    assert all(counts[v] >= 0.009 * n for v in got.index)
    assert all(abs(got[v] - counts[v]) <= 0.001 * n for v in got.index)


def brute_force_graph(pairs: pd.DataFrame):
    weights = {}
    for _, g in pairs.groupby("user_id"):
        for a, b in itertools.combinations(sorted(set(g["creator_id"])), 2):
            weights[(a, b)] = weights.get((a, b), 0) + 1
            weights[(b, a)] = weights.get((b, a), 0) + 1
    nodes = sorted({a for a, _ in weights})
    index = {c: i for i, c in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weights.items():
        m[index[a], index[b]] = w
    return nodes, m


def test_graph_algorithms_match_brute_force(spark, folder):
    pairs_df = common.user_creators(spark, folder)
    pairs = pairs_df.toPandas()
    nodes, m = brute_force_graph(pairs)
    # Components by union-find over the weighted links.
    parent = {c: c for c in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in zip(*np.nonzero(m)):
        a, b = find(nodes[i]), find(nodes[j])
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = graph.creator_follow_components(pairs_df).toPandas().set_index("creator_id")
    assert sorted(comp.index) == nodes
    assert all(comp.loc[c, "component_id"] == find(c) for c in nodes)
    sizes = pd.Series([find(c) for c in nodes]).value_counts()
    assert all(comp.loc[c, "component_size"] == sizes[find(c)] for c in nodes)
    # PageRank by dense power iteration.
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    got = graph.creator_influence_rank(pairs_df).toPandas().set_index("creator_id")["score"].reindex(nodes)
    assert np.max(np.abs(got.to_numpy() - r) / r) < 1e-4
    assert abs(got.sum() - 1.0) < 1e-9


def test_co_views_are_the_same_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(coview, "VIEWS_PER_BLOCK", 40)
    seen = {(u, v) for u in range(30) for v in range(1, 25) if (u * v) % 7 < 3 or u == 0}
    plays = spark.createDataFrame([(u, v) for u, v in sorted(seen)] * 2 + [(None, 1), (1, None)], "user_id long, video_id long")
    viewers = {v: {u for u, w in seen if w == v} for v in range(1, 25)}
    wanted = {
        (a, b): (len(viewers[a] & viewers[b]), len(viewers[a] & viewers[b]) / len(viewers[a] | viewers[b]))
        for a in viewers for b in viewers if a < b and len(viewers[a] & viewers[b]) >= 5
    }
    assert {(r[0], r[1]): (r[2], r[3]) for r in coview.video_co_view_similarity(plays).collect()} == wanted
    assert coview.video_co_view_similarity(plays.limit(0)).count() == 0


def test_sessions_sort_sums_of_plays_only(spark, folder):
    plan = sessions.sessionize_plays(common.plays(spark, folder))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan[plan.rindex("Window ["):]


def test_synthetic_plays_follow_the_table(spark):
    folder = data_dir("sf0.001")
    plays = common.plays(spark, folder)
    synthetic = synthetic_jobs.synthetic_plays(spark, folder)
    assert synthetic.count() == plays.count()
    again = synthetic_jobs.synthetic_plays(spark, folder)
    assert synthetic.exceptAll(again).count() == 0
    lo, hi = plays.agg(F.min("user_id"), F.max("user_id")).first()
    bad = synthetic.where((F.col("user_id").cast("long") < lo) | (F.col("user_id").cast("long") > hi)).count()
    assert bad == 0


def test_a_long_chain_is_one_component(spark):
    from playlake.operators.graph import connected_components

    chain = spark.range(1000).selectExpr("id * 7919 % 1009 AS a", "(id + 1) * 7919 % 1009 AS b")
    rows = connected_components(chain).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in rows] == [(0, 1001)]
