"""Toxicity, language and quality decisions on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlake.llm import language, quality, toxicity

ODD = [(None, None), (900, None), (900, ""), (901, " \n\t "), (902, "12 345 !!"), (903, "wort " * 60_000)]


def sentences(syllables: str, n: int, seed: int) -> list[str]:
    rng, parts = random.Random(seed), syllables.split()
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(20, 120))) for _ in range(n)]


def test_toxic_texts_are_found_from_some_confirmed_ones(spark):
    rng = random.Random(3)
    texts = sentences("ta ri mo ne lu so", 600, 1)
    toxic = [k % 4 == 0 for k in range(len(texts))]
    texts = [" ".join(w if not bad or rng.random() > 0.05 else rng.choice(["gnarfle", "gnarfed", "blorp"]) for w in t.split())
             + (" blorp" if bad else "") for t, bad in zip(texts, toxic)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(toxic[k])) for k in range(300)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[k] >= toxicity.THRESHOLD) == toxic[k] for k in range(300, 600)]
    assert sum(right) / len(right) > 0.95

    wide = docs.withColumn("score", F.lit("kept")).unionByName(
        spark.createDataFrame([(*r, "odd") for r in ODD], "doc_id long, text string, score string")
    )
    left = toxicity.drop_toxic(wide, model)
    assert left.columns == wide.columns
    assert left.where("score = 'odd'").count() == len(ODD)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_without_confirmed_texts_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert toxicity.score_toxicity(docs, model).select("score").distinct().count() == 1


def test_languages_are_told_apart(spark):
    made_up = {"xa": "tha ing wer ood", "xb": "öpf sch eit ung", "xc": "eau què ment ré"}
    rows = [(k, t, lang) for i, (lang, s) in enumerate(made_up.items()) for k, t in enumerate(sentences(s, 120, i), 1000 * i)]
    docs = spark.createDataFrame(rows + [(*r, None) for r in ODD], "doc_id long, text string, lang string")
    model = language.train_language(docs.where("coalesce(doc_id, 0) % 3 <> 0"))
    found = language.identify_language(docs, model).join(docs.where("lang IS NOT NULL AND doc_id % 3 = 0"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) / len(found) > 0.97
    odd = language.identify_language(docs.where("lang IS NULL AND length(coalesce(text, '')) < 100"), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert language.keep_identified(docs.limit(0), model).columns == docs.columns


def test_a_model_without_languages_identifies_none(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.identify_language(docs, language.train_language(docs)).first()["lang_pred"] == "und"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize(
    "text",
    [
        None, "", " \x0b\x0c\r\n", "one", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\n\nx ",
        "if form # of *$%&|<> \\ 'quoted' \"too\"", "é ü ß 😀 |", "p q r s t u p q r s t v q r s t u",
    ],
)
def test_quality_counts_match_plain_python(spark, text):
    row = quality.judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_counts(text)
    assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
    assert not (row["base_failed"] and row["kept"])


def test_thresholds_decide(spark):
    text = "the cat and the dog of this house sat on a red mat with me"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality.judge_quality(docs).first()["kept"]
    assert not quality.judge_quality(docs, [("n_words", 100, None)]).first()["kept"]
