"""A Merkle manifest of a dataset: one digest per row, one per source, one for all.

Every row is a leaf, the SHA-256 of its fields. The leaves of a source in id order are
hashed in runs of FANOUT to their parents, these to theirs, up to the source's subroot;
the subroots form a tree of their own, up to the root. Whoever keeps the root can check a
single row from its siblings on the way up, without the other rows.

All digests are hex text of one width. So a level of the tree, cut into aligned blocks, is
one string per block: the parents are the hashes of its fixed-width pieces, and a node's
siblings are the text on either side of it. The tops of the blocks are the nodes of the next
tree, to which the same is done. A task holds one block at a time, however large a source is.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import stored

FANOUT = 16
#: Leaves of a block: two levels of the tree.
BLOCK = FANOUT * FANOUT
#: Characters of a digest.
WIDTH = 64


def digest_of(*fields: Column) -> Column:
    """SHA-256 (hex) of the fields, each as its UTF-8 byte count, a colon and the value, or `-` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _nodes(rows: DataFrame, tree: Column, order: list[Column], digest: Column) -> DataFrame:
    """The rows as numbered nodes: tree, place (0, 1, ... in `order`), n (nodes of the tree), digest, row.

    The rows are sorted into ranges and stored; a row's place is its place in its range plus the
    sizes of the tree's earlier ranges. So a tree that holds most rows is spread over many tasks.
    """
    kept = rows.select(tree.alias("tree"), digest.alias("digest"), F.struct(*order).alias("place"), F.struct("*").alias("row"))
    ranged = kept.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place").drop("place")
    ranged = stored(ranged.withColumn("line", F.monotonically_increasing_id()), "ranges")
    ranges = ranged.groupBy("tree", F.shiftright("line", 33).alias("range")).agg(F.min("line").alias("first"), F.count("line").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "tree", "range", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n"),
    )
    placed = ranged.withColumn("range", F.shiftright("line", 33)).join(stored(ranges, "shifts"), ["tree", "range"])
    return placed.select("tree", (F.col("line") + F.col("shift")).alias("place"), "n", "digest", "row")


def _piece(level: Column, first: Column, count: Column | int) -> Column:
    """`count` digests of a level from place `first` on. Bytes are cut, as that takes no search for characters."""
    return F.substr(level.cast("binary"), (first * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int")).cast("string")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FANOUT * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_piece(level, i * FANOUT, FANOUT), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """The digests of a node's run before and after it."""
    within = place % FANOUT
    return F.struct(_piece(level, place - within, within).alias("left"), _piece(level, place + 1, FANOUT - 1 - within).alias("right"))


def _prove(nodes: DataFrame, most: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(row, roots, path) of every node of trees that have `most` nodes at most.

    `finish` gets the top node of each tree and returns it with the `roots` and the `path` above it.
    """
    block = F.floor(F.col("place") / BLOCK).alias("block")
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
    blocks = nodes.groupBy("tree", "n", block).agg(members).withColumn("leaves", F.array_join("members.digest", ""))
    # A tree of one node is its own top; one of a single run ends a level earlier.
    blocks = blocks.withColumn("parents", F.when(F.col("n") > 1, _parents(F.col("leaves"))))
    top = F.when(F.col("n") == 1, F.col("leaves")).when(F.col("n") <= FANOUT, F.col("parents")).otherwise(_parents(F.col("parents")))
    blocks = stored(blocks.select("tree", "n", "block", "members", "parents", top.alias("top")), "blocks")

    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"))
    if most <= BLOCK:
        above = finish(tops)
    else:
        above = _prove(tops.withColumn("row", F.struct("tree", "place")), math.ceil(most / BLOCK), finish)
        above = above.select("row.*", "roots", "path")
    above = above.select(F.col("tree"), F.col("place").alias("block"), "roots", F.col("path").alias("path_above"))

    levels = F.when(F.col("n") == 1, 0).when(F.col("n") <= FANOUT, 1).otherwise(2)
    joined = blocks.withColumn("leaves", F.array_join("members.digest", "")).join(above, ["tree", "block"])
    within = (F.col("member.place") % BLOCK).cast("int")
    own = F.array(_siblings(F.col("leaves"), within), _siblings(F.col("parents"), F.floor(within / FANOUT).cast("int")))
    return joined.withColumn("member", F.explode("members")).select(
        "member.row", "roots", F.concat(F.slice(own, F.lit(1), levels), "path_above").alias("path")
    )


def prove_rows(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Each row of `rows` with its way to the root, in the columns row (a struct of all its columns), subroot, root and path.

    `path` lists, from the leaf up, the siblings to the `left` and `right` as hex text. Sources are ordered by
    their bytes, a null one comes first; rows with equal ids are ordered by leaf. An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit(":"), F.col(source).cast("string")), F.lit("-"))  # "-" sorts before ":"
    nodes = _nodes(rows, key, [F.col(order), F.col(leaf)], F.col(leaf))

    def largest(trees: DataFrame) -> int:
        return trees.agg(F.max("n")).first()[0] or 1

    def root(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "place", F.array("digest").alias("roots"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))

    def join_sources(tops: DataFrame) -> DataFrame:
        subroots = _nodes(tops, F.lit(""), [F.col("tree")], F.col("digest"))
        proved = _prove(subroots, largest(subroots), root)
        return proved.select("row.tree", "row.place", F.concat(F.array("row.digest"), "roots").alias("roots"), "path")

    proved = _prove(nodes, largest(nodes), join_sources)
    return proved.select("row", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
