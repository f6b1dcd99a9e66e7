"""Passage attention: gradients, a plain forward pass and held-out documents."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import passages, queries
from playlake.llm.arrays import flat_bytes


def features_of(*texts):
    return passages.features(*flat_bytes(pa.array(texts, pa.string())))


def small_model(seed=1):
    rng = np.random.default_rng(seed)
    x, counts = features_of("some words here", "", "MORE, words! " * 60, "x x x x")
    model = passages.fit_attention(x, counts, np.array([1.0, 0, 1, 0]), epochs=3, seed=seed)
    return model, x + rng.normal(0, 0.01, x.shape), counts


def test_passages_of_texts():
    x, counts = features_of("a b", None, "", "w " * 97, "ab ab AB c")
    assert counts.tolist() == [1, 1, 1, 3, 1]
    assert not x[1:3].any()
    assert x[-1][-3:-1].tolist() == [0.5, 0.5]  # two words follow an equal one; two of four are repeats
    alone, _ = features_of("ab ab AB c")
    assert np.allclose(alone[0], x[-1])


def test_gradient_equals_differences():
    model, x, counts = small_model()
    good = np.array([1.0, 0, 0, 1])

    def loss():
        p = model.score(x, counts)
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for name, by_weight in model.gradient(x, counts, good).items():
        weights = model.weights[name]
        for place in np.ndindex(weights.shape) if weights.size < 20 else [(0, 1), (3, 2), (7, 7)]:
            kept = weights[place]
            weights[place] = kept + 1e-5
            above = loss()
            weights[place] = kept - 1e-5
            below = loss()
            weights[place] = kept
            assert by_weight[place] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_score_equals_plain_forward_pass():
    model, x, counts = small_model()
    w, at = model.weights, 0
    for score, n in zip(model.score(x, counts), counts):
        codes, strengths = [], []
        for row in x[at:at + n]:
            row = [min(max((v - c) / s, -8), 8) for v, c, s in zip(row, model.centre, model.scale)]
            code = [math.tanh(sum(v * w["encode"][i][k] for i, v in enumerate(row)) + w["encode_bias"][k]) for k in range(passages.CODE)]
            strength = 0
            for k in range(passages.GATE):
                signal = math.tanh(sum(c * w["signal"][i][k] for i, c in enumerate(code)))
                gate = 1 / (1 + math.exp(-sum(c * w["gate"][i][k] for i, c in enumerate(code))))
                strength += signal * gate * w["attend"][k]
            codes.append(code)
            strengths.append(math.exp(strength))
        at += n
        text = [sum(s * c[k] for s, c in zip(strengths, codes)) / sum(strengths) for k in range(passages.CODE)]
        assert score == pytest.approx(1 / (1 + math.exp(-sum(a * b for a, b in zip(text, w["score"])) - w["score_bias"][0])))


def write_tables(spark, folder, flip_held_out=False):
    """Made-up documents; every fifth has a run of symbols, capitals or repeats in an otherwise plain text."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
        good = int(i % 5 > 0)
        if not good:
            a = rng.randrange(len(words))
            words[a:a + 60] = ([w.upper() + "!!" for w in words[:60]], [w + "%%%" for w in words[:60]], ["same"] * 40)[i % 3]
        held_out = zlib.crc32(str(i).encode()) % 3 == 1
        docs.append((i, " ".join(words)))
        labels.append((i, 1 - good if flip_held_out and held_out else good))
    docs += [(900, None), (901, ""), (902, "x" * 100_000)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return dict(labels)


def test_held_out_documents(spark, tmp_path):
    labels = write_tables(spark, tmp_path / "a")
    rows = queries.document_quality_scores(spark, str(tmp_path / "a")).collect()
    assert len(rows) == 903 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(held_out) > 250
    assert sum(r.predicted == labels[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    # Labels of held-out documents change nothing.
    write_tables(spark, tmp_path / "b", flip_held_out=True)
    again = queries.document_quality_scores(spark, str(tmp_path / "b")).collect()
    assert {r.doc_id: round(r.score, 6) for r in rows} == {r.doc_id: round(r.score, 6) for r in again}


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert passages.score_quality(docs, passages.train_quality(docs, labels)).first().score == 0.5
