"""Document quality from attention over passages.

Labels tell whether a document as a whole is good, not which part of it makes it so. Each
passage of a document is encoded by a small network; gated attention, learned from the
document labels alone, weighs the passages; the weighted mean of their codes is the
document's representation, from which the score is taken. One bad table in a long text can
so decide its score, and the weights show where it is.

A passage is a run of words. The network sees how its bytes spread over letters, digits and
the single marks, how long its words are and how many of them repeat, never the words
themselves, so that it judges all languages and unseen topics alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import LOWER, SPACE, SpanHasher, flat_bytes, fold_of, row_chunks, word_spans

PASSAGE_WORDS = 48
#: Most labelled texts, and the longest text, that the network is fitted on.
MAX_TEXTS = 6000
MAX_TRAINING_CHARS = 50_000
EPOCHS = 30
CODE, GATE = 16, 8


def _byte_classes() -> tuple[np.ndarray, int]:
    """A class for each byte: small letters, capitals, digits, white space, control, non-ASCII, and each mark for itself."""
    classes = np.full(256, 4)
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    classes[marks] = np.arange(len(marks)) + 6
    classes[0x80:] = 5
    for k, (first, last) in enumerate(("az", "AZ", "09")):
        classes[ord(first):ord(last) + 1] = k
    classes[SPACE] = 3
    return classes, len(marks) + 6


_CLASS, _CLASSES = _byte_classes()
FEATURES = _CLASSES + 4


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage (rows) of each text in turn, and their number per text.

    A text without words is one passage of zeros.
    """
    starts, ends, words = word_spans(SPACE[data], offsets)
    passages = np.maximum(-(-words // PASSAGE_WORDS), 1)
    first_word, first_passage = np.cumsum(words) - words, np.cumsum(passages) - passages
    text = np.repeat(np.arange(len(words)), words)
    passage = first_passage[text] + (np.arange(len(starts)) - first_word[text]) // PASSAGE_WORDS
    n = int(passages.sum())
    out = np.zeros((n, FEATURES))
    if not len(starts):
        return out, passages
    # The bytes from one word's start to the next one's belong to the word's passage.
    spans = np.diff(np.append(starts, len(data)))
    owner = np.repeat(passage, spans)
    out[:, :_CLASSES] = np.bincount(owner * _CLASSES + _CLASS[data[starts[0]:]], minlength=n * _CLASSES).reshape(n, _CLASSES)
    out[:, :_CLASSES] /= np.maximum(out[:, :_CLASSES].sum(1, keepdims=True), 1)
    size = np.bincount(passage, minlength=n)
    count = np.maximum(size, 1)
    hashes = SpanHasher(LOWER[data])(starts, ends)
    after_same = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
    pairs = np.unique(np.stack([passage.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64)
    out[:, _CLASSES] = np.bincount(passage, ends - starts, n) / count / 10
    out[:, _CLASSES + 1] = np.bincount(passage, after_same, n) / count
    out[:, _CLASSES + 2] = (size - np.bincount(pairs, minlength=n)) / count
    out[:, _CLASSES + 3] = np.log1p(size) / 4
    return out, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class AttentionModel:
    """Weights by name; features are centred and scaled first."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        x = np.clip((x - self.centre) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(code @ w["signal"]), _sigmoid(code @ w["gate"])
        strength = (signal * gate) @ w["attend"]
        strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, starts), counts))
        attention = strength / np.repeat(np.add.reduceat(strength, starts), counts)
        text = np.add.reduceat(attention[:, None] * code, starts)
        score = _sigmoid(text @ w["score"] + w["score_bias"])
        return {"x": x, "code": code, "signal": signal, "gate": gate, "attention": attention, "text": text, "score": score}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability that each text is good, from the features of its passages."""
        return self._forward(x, counts)["score"] if len(counts) else np.zeros(0)

    def attention(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weight of every passage within its text."""
        return self._forward(x, counts)["attention"]

    def gradient(self, x: np.ndarray, counts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log loss by the weights."""
        w, f, starts = self.weights, self._forward(x, counts), np.cumsum(counts) - counts
        code, signal, gate, attention = f["code"], f["signal"], f["gate"], f["attention"]
        by_text = (f["score"] - good) / len(good)
        by_mean = np.repeat(by_text[:, None] * w["score"], counts, axis=0)
        by_attention = (by_mean * code).sum(1)
        expected = np.add.reduceat(attention * by_attention, starts)
        by_strength = attention * (by_attention - np.repeat(expected, counts))
        by_product = by_strength[:, None] * w["attend"]
        by_signal = by_product * gate * (1 - signal**2)
        by_gate = by_product * signal * gate * (1 - gate)
        by_code = attention[:, None] * by_mean + by_signal @ w["signal"].T + by_gate @ w["gate"].T
        by_code *= 1 - code**2
        return {
            "encode": f["x"].T @ by_code,
            "encode_bias": by_code.sum(0),
            "signal": code.T @ by_signal,
            "gate": code.T @ by_gate,
            "attend": (signal * gate).T @ by_strength,
            "score": f["text"].T @ by_text,
            "score_bias": by_text.sum(keepdims=True),
        }


def fit_attention(x: np.ndarray, counts: np.ndarray, good: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> AttentionModel:
    """Fit on the passages `x` of texts that have `counts` passages each and are `good` (1) or not (0), by Adam.

    Without any text every score is 0.5; with texts of one kind only, it tends to that kind.
    """
    rng = np.random.default_rng(seed)
    shapes = {
        "encode": (FEATURES, CODE), "encode_bias": (CODE,), "signal": (CODE, GATE), "gate": (CODE, GATE),
        "attend": (GATE,), "score": (CODE,), "score_bias": (1,),
    }
    if not len(good):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(s) for k, s in shapes.items()})
    weights = {k: np.zeros(s) if k.endswith("bias") else rng.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}
    model = AttentionModel(x.mean(0), x.std(0) + 0.01, weights)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    starts, step, batch = np.cumsum(counts) - counts, 0, 64
    for _ in range(epochs):
        order = rng.permutation(len(good))
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            rows = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[chosen], counts[chosen])])
            step += 1
            for k, g in model.gradient(x[rows], counts[chosen], good[chosen]).items():
                g = g + 1e-4 * weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                weights[k] -= 0.004 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, counts = features(*flat_bytes(batch.column("text")))
        ends = np.append(0, np.cumsum(counts) * FEATURES).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], ["good", "passages"]
        )


def train_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit on documents (doc_id, text) that `labels` (doc_id, quality) calls good (1) or not (0).

    The sample is bounded: labelled ids with the smallest hashes, MAX_TEXTS at most, without texts of more than
    MAX_TRAINING_CHARS characters. Null ids and labels are ignored; a null text counts as empty.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("good"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "good").limit(MAX_TEXTS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= MAX_TRAINING_CHARS)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(_feature_rows, "good double, passages array<double>").toArrow()
    rows = rows.combine_chunks().to_batches()
    if not rows:
        return fit_attention(np.zeros((0, FEATURES)), np.zeros(0, np.int64), np.zeros(0))
    passages = rows[0].column("passages")
    counts = np.diff(passages.offsets.to_numpy()) // FEATURES
    return fit_attention(passages.flatten().to_numpy().reshape(-1, FEATURES), counts, rows[0].column("good").to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, score) for every row of `docs`; null and empty texts get the score of a passage without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            parts = [model.score(*features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])) for a, b in row_chunks(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *parts]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two thirds of the documents and of the labels; the other fold is held out."""
    return docs.where(fold_of(F.col("doc_id"), 3) != 1), labels.where(fold_of(F.col("doc_id"), 3) != 1)
