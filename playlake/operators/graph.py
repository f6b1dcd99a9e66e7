"""The co-follow graph of creators, without materialising creator pairs.

Two creators are linked when some user follows both; the weight of the link is
the number of such users. Enumerating the creator pairs of every user would be
quadratic in the size of a user's follow list (one user may follow thousands of
creators), so both algorithms here work on the bipartite user-creator graph:
every step is a join and an aggregation over (user, creator) pairs.

Iterations are driven from the driver with one scalar per round; the state is a
DataFrame, stored every round to cut its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import stored

MAX_ROUNDS = 200


def _shared_follows(user_creators: DataFrame) -> DataFrame:
    """(user_id, creator_id, n) for users following at least two creators."""
    pairs = user_creators.select("user_id", "creator_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(per_user.where(F.col("n") >= 2), "user_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of an undirected graph given as pairs (a, b) of longs.

    The component is its smallest node. Pairs with a null or with equal ends add
    nothing; nodes without a link to another node are not returned.

    Each round orders the nodes at random (a hash that changes with the round),
    merges every node into the first of itself and its neighbours, and goes on
    with the merged graph. A constant share of the nodes disappears per round, so
    even a long chain takes a number of rounds that grows with its logarithm. The
    merges are then followed backwards, from the smallest graph to the full one.
    """
    ends = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = stored(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(merges))
        first = F.min_by("b", F.xxhash64("b", turn))
        merged = links.groupBy("a").agg(first.alias("b")).select(
            F.col("a").alias("node"),
            F.when(F.xxhash64("a", turn) <= F.xxhash64("b", turn), F.col("a")).otherwise(F.col("b")).alias("into"),
        )
        merges.append(stored(merged, "merges"))
        left, right = merges[-1].toDF("a", "new_a"), merges[-1].toDF("b", "new_b")
        links = stored(
            links.join(left, "a").join(right, "b").where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
            "links",
        )
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = merges.pop()
    while merges:
        later = root.toDF("into", "root")
        root = merges.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    root = stored(root, "roots")
    smallest = root.groupBy("into").agg(F.min("node").alias("component"))
    return root.join(smallest, "into").select("node", "component")


def creator_follow_components(user_creators: DataFrame) -> DataFrame:
    """Connected components of creators linked through shared followers.

    A user links every creator it follows to the smallest of them, which connects
    the same creators as all their pairs would. The component id is the smallest
    creator id of the component.
    """
    follows = _shared_follows(user_creators).select("user_id", "creator_id")
    smallest = follows.groupBy("user_id").agg(F.min("creator_id").alias("b"))
    components = connected_components(follows.join(smallest, "user_id").select(F.col("creator_id").alias("a"), "b"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("creator_id"), F.col("component").alias("component_id"), "component_size"
    )


def creator_influence_rank(
    user_creators: DataFrame,
    damping: float = 0.85,
    tolerance: float | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Weighted PageRank of the co-follow graph.

    With x_i = r_i / W_i (W_i the weighted degree of creator i) and
    S_u = sum of x_i over the creators user u follows, the rank a creator j
    receives is sum over its followers u of (S_u - x_j): the weighted
    neighbour sum without building the creator-creator matrix. Ranks start
    from the weighted degrees (the stationary point of the undirected walk),
    which shortens the iteration; it stops when the total change falls below
    `tolerance` (by default a millionth of the mean score). Each round's
    ranks are stored: a round reads the previous ranks twice, so an
    uncut plan would double in size every round.
    """
    follows = _shared_follows(user_creators).persist()
    nodes = stored(
        follows.groupBy("creator_id").agg(F.sum(F.col("n") - 1).alias("weight"), F.count(F.lit(1)).alias("followers")), "nodes"
    )
    total_weight, count = nodes.agg(F.sum("weight"), F.count(F.lit(1))).first()
    if not count:
        follows.unpersist()
        return nodes.select("creator_id", F.lit(0.0).alias("score"))
    tolerance = 1e-6 / count if tolerance is None else tolerance
    teleport = (1.0 - damping) / count
    rank = nodes.select("creator_id", (F.col("weight") / F.lit(float(total_weight))).alias("score"))
    edges = follows.select("user_id", "creator_id")
    for _ in range(max_rounds):
        x = rank.join(nodes, "creator_id").select(
            "creator_id", "followers", "score", (F.col("score") / F.col("weight")).alias("x")
        )
        per_user = edges.join(x.select("creator_id", "x"), "creator_id").groupBy("user_id").agg(F.sum("x").alias("s"))
        gathered = edges.join(per_user, "user_id").groupBy("creator_id").agg(F.sum("s").alias("s_sum"))
        new_rank = x.join(gathered, "creator_id").select(
            "creator_id",
            (F.lit(teleport) + F.lit(damping) * (F.col("s_sum") - F.col("followers") * F.col("x"))).alias("score"),
            F.col("score").alias("_old"),
        )
        new_rank = stored(new_rank, "ranks")
        change = new_rank.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        rank = new_rank.drop("_old")
        if change is not None and change < tolerance:
            break
    follows.unpersist()
    return rank
