"""Vector codes against exhaustive search with plain integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from playlake.llm import codes, queries


def plain_codes(rows):
    kept = sorted((i, [math.floor(4096 * x) for x in v], lab) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    cut = [[v[p * width:(p + 1) * width] for p in range(8)] for _, v, _ in kept]
    books = [[parts[p] for parts in cut[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p in range(8):
            members = {}
            for parts in cut:
                members.setdefault(nearest(parts[p], books[p])[1], []).append(parts[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    out, by_label = {}, {}
    for (i, _, lab), parts in zip(kept, cut):
        found = [nearest(parts[p], books[p]) for p in range(8)]
        out[i] = ["".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), lab]
        by_label[lab] = by_label.get(lab, 0) + out[i][1]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: (c, e, by_label[lab], digest) for i, (c, e, lab) in out.items()}


@pytest.mark.parametrize("n", [1, 9, 400])
def test_codes_equal_exhaustive_search(spark, tmp_path, n):
    rng = random.Random(n)
    # Few different values make ties and equal entries frequent.
    rows = [(i * 3, [rng.choice((-0.3, -0.0001, 0.0, 0.2, 1.5, rng.gauss(0, 1))) for _ in range(16)], rng.choice((1, 2, None))) for i in range(n)]
    rows += [(1, None, 1), (2, [float("nan")] + [0.0] * 15, 1), (4, [None] + [0.0] * 15, 2), (5, [float("-inf")] * 16, None)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == plain_codes(rows)


def test_tables_without_vectors_and_repeated_rows(spark):
    rows = spark.createDataFrame([(7, [1.0] * 8, "x", "y")] * 3 + [(None, [2.0] * 8, "x", None)], "vec_id long, v array<float>, code string, error string")
    vectors = codes.to_integers(rows, "v")
    books = codes.fit_codebooks(vectors, "vec_id")
    coded = codes.encode(vectors, books).collect()
    assert len(coded) == 4 and coded[0].row.code == "x" and {r.code for r in coded} == {"00" * 8}
    empty = vectors.where("false")
    assert codes.encode(empty, codes.fit_codebooks(empty, "vec_id")).count() == 0


def test_code_decodes_to_the_nearest_entries():
    rng = np.random.default_rng(3)
    books = codes.Codebooks(rng.integers(-50, 50, (8, 16, 4)))
    vectors = rng.integers(-60, 60, (500, 32))
    chosen, distance = books.nearest(vectors)
    assert (((books.decode(chosen) - vectors) ** 2).sum(1) == distance.sum(1)).all()
