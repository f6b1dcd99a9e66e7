"""The jobs over whole tables: held-out documents teach nothing, and the pipeline's decisions take effect.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import corpus_pipeline
import pytest

from playlake.llm import queries

LANGUAGES = {"xa": "tha ing wer ood", "xb": "öpf sch eit ung"}


def text(rng: random.Random, lang: str, toxic: bool) -> str:
    parts = LANGUAGES[lang].split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(40, 120))]
    return " ".join(w if not toxic or rng.random() > 0.15 else "gnarfle" for w in words)


def corpus(n: int) -> list[tuple]:
    rng = random.Random(6)
    langs = [rng.choice(list(LANGUAGES)) for _ in range(n)]
    return [(k, text(rng, lang, k % 5 == 0), lang, "s", k) for k, lang in enumerate(langs)]


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "folds", "fold", "columns"),
    [(queries.document_toxicity, 4, 2, ("score", "predicted")), (queries.document_language, 3, 1, ("lang_pred", "score"))],
)
def test_held_out_documents_teach_nothing(spark, tmp_path, query, folds, fold, columns):
    docs = corpus(700)
    held_out = {d[0] for d in docs if zlib.crc32(str(d[0]).encode()) % folds == fold}
    labels = [(d[0], 1, int(d[0] % 5 == 0)) for d in docs]
    # The second time, whatever is held out carries the opposite label and the other language.
    other = [(*d[:2], "xa" if d[0] in held_out and d[2] == "xb" else "xb" if d[0] in held_out else d[2], *d[3:]) for d in docs]
    wrong = [(k, q, 1 - t if k in held_out else t) for k, q, t in labels]
    found = [
        {r.doc_id: r for r in query(spark, write(spark, tmp_path / name, *tables)).collect()}
        for name, tables in (("right", (docs, labels)), ("wrong", (other, wrong)))
    ]
    assert {k for k, r in found[0].items() if r.held_out} == held_out
    right = 0
    for k, r in found[0].items():
        for c in columns:
            assert r[c] == pytest.approx(found[1][k][c]) if isinstance(r[c], float) else r[c] == found[1][k][c]
        right += r.predicted == int(k % 5 == 0) if "predicted" in columns else r.lang_pred == docs[k][2]
    assert right > 0.95 * len(docs)


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    docs = corpus(600)
    clean = {d[0] for d in docs if d[0] % 5}
    twin = next(d for d in docs if d[0] in clean)
    docs += [(1000 + k, twin[1], twin[2], "copy", 0) for k in range(5)] + [(2000, None, None, None, None), (2001, "12 34", "xa", "s", 5)]
    folder = write(spark, tmp_path / "t", docs, [(d[0], 1, int(d[0] % 5 == 0)) for d in docs if d[0] < 600])
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert len(clean - kept) <= 3
    assert len(kept - clean) <= 12  # a tenth of the toxic ones
    assert not any(k >= 1000 for k in kept)
    # Every document is there in full, and the sequences have no holes.
    for k in kept:
        assert sum(r.length for r in pieces if r.doc_id == k) == next(r.doc_tokens for r in pieces if r.doc_id == k)
    sequences = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096
