"""Video pairs watched by the same viewers, counted video by video from the viewers' lists.

Videos are numbered from the most to the least watched. A pair is counted where its less
watched video is: for each viewer of that video, the list of the better watched videos
that the viewer has seen too. So a popular video has many viewers but short lists, and a
rare one few viewers, whatever the skew.

The videos are dealt into blocks. A block gets each list once, however many of its videos
are on it, and counts all pairs of its videos in full. Only the pairs with enough shared
viewers leave it; pairs are never listed between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.ranking import with_position
from playlake.session import stored

#: Shared views (a viewer and a pair of videos) that a block counts, on average; its lists are no longer in all.
VIEWS_PER_BLOCK = 32_000_000
#: Shared views that are sorted at once.
VIEWS_AT_ONCE = 4_000_000


def _count_pairs(videos: np.ndarray, ends: np.ndarray, block: int, blocks: int, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(video, better watched video, shared viewers) of a block's videos; list k, ascending, is videos[ends[k - 1]:ends[k]]."""
    begins = np.append(0, ends[:-1])
    place = np.flatnonzero(videos % blocks == block)
    place = place[np.argsort(videos[place], kind="stable")]
    begin = begins[np.searchsorted(ends, place, side="right")]
    sizes, own = place - begin, videos[place].astype(np.int64)
    total = np.append(0, np.cumsum(sizes))
    # Whole videos at a time, as all views of a pair must meet.
    firsts = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
    a = 0
    while a < len(firsts) - 1:
        b = max(a + 1, int(np.searchsorted(total[firsts], total[firsts[a]] + VIEWS_AT_ONCE, side="right")) - 1)
        part = slice(firsts[a], firsts[b])
        a = b
        size = sizes[part]
        stop = np.cumsum(size)
        others = videos[np.repeat(begin[part] - stop + size, size) + np.arange(stop[-1])]
        pairs = np.sort(np.repeat(own[part] << 32, size) | others)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        viewers = np.diff(np.append(first, len(pairs)))
        enough = viewers >= least
        found = pairs[first[enough]]
        yield found >> 32, found & 0xFFFFFFFF, viewers[enough]


def video_co_view_similarity(plays: DataFrame, min_co_viewers: int = 5) -> DataFrame:
    """Pairs video_a < video_b with at least `min_co_viewers` shared viewers.

    `jaccard` is the shared viewers over the viewers of either video.
    """
    viewed = plays.where(F.col("video_id").isNotNull() & F.col("user_id").isNotNull())
    viewers = stored(viewed.select("video_id", "user_id").distinct(), "viewers")
    sizes = viewers.groupBy("video_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_co_viewers)
    sizes = stored(with_position(sizes, [F.desc("n"), F.asc("video_id")], "v"), "videos")
    lists = viewers.join(sizes, "video_id").groupBy("user_id").agg(F.sort_array(F.collect_list("v")).alias("videos"))
    lists = stored(lists.select("videos"), "lists")
    length = F.size("videos").cast("long")
    blocks = int((lists.agg(F.sum(length * (length + 1) / 2)).first()[0] or 0) // VIEWS_PER_BLOCK) + 1
    least = max(min_co_viewers, 1)

    def count(rows: pa.Table) -> pa.Table:
        column = rows.column("videos").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        ends = column.offsets.to_numpy()[1:].astype(np.int64) - column.offsets[0].as_py()
        found = list(_count_pairs(column.flatten().to_numpy(), ends, rows.column("block")[0].as_py(), blocks, least))
        return pa.table(dict(zip(("v_a", "v_b", "co_viewers"), (np.concatenate(x).astype(np.int64) for x in zip(*found)))))

    dealt = lists.withColumn("block", F.explode(F.array_distinct(F.transform("videos", lambda v: v % F.lit(blocks)))))
    # What follows a list's last video of the block is not needed.
    last = F.array_max(F.filter("videos", lambda v: v % F.lit(blocks) == F.col("block")))
    sent = dealt.select("block", F.slice("videos", F.lit(1), F.array_position("videos", last).cast("int")).alias("videos"))
    pairs = sent.groupBy("block").applyInArrow(count, "v_a long, v_b long, co_viewers long")
    ends = [sizes.select(F.col("v").cast("long").alias(f"v_{x}"), F.col("video_id").alias(f"id_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab"]
    either = F.col("n_a") + F.col("n_b") - F.col("co_viewers")
    return pairs.join(ends[0], "v_a").join(ends[1], "v_b").select(
        F.least("id_a", "id_b").alias("video_a"),
        F.greatest("id_a", "id_b").alias("video_b"),
        "co_viewers",
        (F.col("co_viewers") / either).cast("double").alias("jaccard"),
    )


# Equivalent SQL (DuckDB) over the raw tables.
VIDEO_CO_VIEW_SIMILARITY_SQL = """
WITH v AS (SELECT DISTINCT video_id, user_id FROM play_lake WHERE video_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT video_id, count(*) AS n FROM v GROUP BY video_id),
p AS (SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS co
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.video_id < b.video_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT video_a, video_b, co AS co_viewers, CAST(co AS DOUBLE) / (na.n + nb.n - co) AS jaccard
FROM p JOIN n na ON na.video_id = p.video_a JOIN n nb ON nb.video_id = p.video_b
"""
