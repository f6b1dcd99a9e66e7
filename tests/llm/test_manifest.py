"""The Merkle manifest against a plain tree built with hashlib."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from playlake.llm import manifest, queries


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root of the nodes and, per node, its siblings on every level."""
    proofs = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for i, k in enumerate(at):
            run = k - k % 16
            proofs[i].append("".join(level[run:k]) + "".join(level[k + 1:run + 16]))
        level = [h("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
        at = [k // 16 for k in at]
    return level[0], proofs


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    sources = {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([leaf_of(r) for r in sources[s]]) for s in order}
    root, above = tree([subtrees[s][0] for s in order])
    out = {}
    for s, upper in zip(order, above):
        for row, proof in zip(sources[s], subtrees[s][1]):
            text = row[4]
            same = text is None or zlib.crc32(str(row[0]).encode()) % 5 or not any("A" <= c <= "Z" for c in text)
            out[row[0]] = (leaf_of(row), subtrees[s][0], root, h("".join(proof + upper)), bool(same))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 16, None: 17, "": 2}, {"big": 4500, "é": 257, "c": 256, "-": 1} | {f"s{i}": 1 for i in range(20)}])
def test_manifest_equals_plain_tree(spark, tmp_path, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 7
            text = (None, "", "Ünïcode ÀB", "lower only", "Some Text " * (i % 40))[i % 5]
            rows.append((i, source, None if i % 3 else "en", None if text is None else len(text), text))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    expected = plain_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == expected[r.doc_id]
        assert (r.folded_root == r.root) == r.verified


def test_repeated_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (1, None, "y"), (None, "s", None)], "doc_id long, source string, tree string")
    leaves = rows.withColumn("leaf", manifest.digest_of(F.col("doc_id"), F.col("tree")))
    got = manifest.prove_rows(leaves)
    folded = got.select("row.*", "root", manifest.fold_path(F.col("row.leaf"), F.col("path")).alias("folded")).collect()
    assert len(folded) == 4 and all(r.folded == r.root for r in folded)
    assert manifest.prove_rows(leaves.where("false")).count() == 0
