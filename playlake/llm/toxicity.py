"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only some toxic documents are ever confirmed, and nobody confirms clean ones, so
the classifier is trained with non-negative positive-unlabelled learning. With
class prior p, the risk of the negative class over unlabelled text, minus p times
the same risk over the positives, estimates the risk over clean text; when a
batch drives that difference below zero the step undoes the overfit instead.

A text is a bag of its lower-cased words and of their first few bytes (inflected
or compounded insults share a stem), hashed into a fixed table. Only features that
occur in significantly more or fewer confirmed texts than in unlabelled ones get a
weight, so that rare words of single texts are not learnt by heart. The score is
logistic in the sum of weights over the square root of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import LOWER, SpanHasher, filter_rows, flat_bytes, fold_of, row_chunks, sum_by_row, word_spans

TABLE_BITS = 18
STEMS = (4, 5, 6, 8)
#: Most texts of each kind, and the longest text, that the classifier is fitted on.
MAX_POSITIVE = 2000
MAX_UNLABELLED = 4000
MAX_TRAINING_CHARS = 20_000
EPOCHS = 60
#: Standard errors between a feature's shares of confirmed and unlabelled texts for it to count.
SIGNIFICANT = 4.5
THRESHOLD = 0.3

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[ord("A"):ord("Z") + 1] = _NO_LETTER[ord("a"):ord("z") + 1] = _NO_LETTER[0x80:] = False


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the features of each text in turn, and their number per text."""
    data = LOWER[data]
    starts, ends, words = word_spans(_NO_LETTER[data], offsets)
    spans = SpanHasher(data)
    columns = [spans(starts, ends)]
    for k in STEMS:
        # A shorter word has no stem of this length; its whole-word feature stands in.
        columns.append(spans(starts, np.minimum(starts + k, ends)) + np.uint64(k))
    places = np.stack(columns, axis=1) >> np.uint64(64 - TABLE_BITS)
    return places.astype(np.int32).ravel(), words * len(columns)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; an empty text gets that of the bias alone."""
        data, offsets = flat_bytes(texts)
        out = np.zeros(len(offsets) - 1)
        for a, b in row_chunks(offsets):
            places, counts = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            out[a:b] = sum_by_row(self.weights[places], counts) / _length_scale(counts)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def _length_scale(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(counts / (1 + len(STEMS)), 1))


def telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Which table places occur in significantly more or fewer positive than unlabelled texts."""
    n, m = len(positive), len(unlabelled)
    size = 1 << TABLE_BITS
    a, b = (np.bincount(np.concatenate([np.unique(x) for x in texts]), minlength=size) for texts in (positive, unlabelled))
    share = (a + b + 1) / (n + m + 2)
    return np.abs(a / n - b / m) > SIGNIFICANT * np.sqrt(share * (1 - share) * (1 / n + 1 / m))


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, epochs: int = EPOCHS, seed: int = 7
) -> ToxicityModel:
    """Fit the weights by Adam on the non-negative positive-unlabelled logistic risk.

    Without any positive text there is nothing to learn: every score is then the prior.
    """
    prior = min(max(prior, 1e-3), 0.9)
    size = 1 << TABLE_BITS
    theta = np.zeros(size + 1)
    theta[-1] = np.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return ToxicityModel(theta[:-1].astype(np.float32), float(theta[-1]))
    telling = telling_features(positive, unlabelled)
    texts_of = {True: positive, False: unlabelled}
    kept = {k: [x[telling[x]] for x in texts] for k, texts in texts_of.items()}
    scales = {k: 1 / _length_scale(np.array([len(x) for x in texts])) for k, texts in texts_of.items()}
    rng = np.random.default_rng(seed)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    batch, step = 100, 0

    def draw(confirmed: bool, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        chosen = rng.integers(0, len(kept[confirmed]), n)
        texts, scale = [kept[confirmed][i] for i in chosen], scales[confirmed][chosen]
        counts, places = np.array([len(x) for x in texts]), np.concatenate(texts)
        return sum_by_row(theta[places], counts) * scale + theta[-1], places, counts, scale

    def gradient(slope: np.ndarray, places: np.ndarray, counts: np.ndarray, scale: np.ndarray) -> np.ndarray:
        out = np.bincount(places, np.repeat(slope * scale, counts), size + 1)
        out[-1] = slope.sum()
        return out

    rounds = max(1, len(unlabelled) // (2 * batch))
    for _ in range(epochs * rounds):
        p, u = draw(True, batch), draw(False, 2 * batch)
        p_toxic, u_toxic = 1 / (1 + np.exp(-p[0])), 1 / (1 + np.exp(-u[0]))
        clean_risk = np.logaddexp(0, u[0]).mean() - prior * np.logaddexp(0, p[0]).mean()
        clean_gradient = gradient(u_toxic / len(u_toxic), *u[1:]) - gradient(prior * p_toxic / len(p_toxic), *p[1:])
        if clean_risk >= 0:
            total = clean_gradient + gradient(prior * (p_toxic - 1) / len(p_toxic), *p[1:])
        else:
            total = -clean_gradient
        total[:-1] += 1e-6 * theta[:-1]
        step += 1
        first += 0.1 * (total - first)
        second += 0.001 * (total * total - second)
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(theta[:-1].astype(np.float32), float(theta[-1]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, counts = features(*flat_bytes(batch.column("text")))
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("positive"), pa.ListArray.from_arrays(pa.array(ends), pa.array(places))], ["positive", "places"]
        )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents (doc_id, text) whose toxic ones `labels` (doc_id, toxic) confirms.

    The sample is bounded: the ids with the smallest hashes, at most MAX_POSITIVE
    confirmed and MAX_UNLABELLED others, so its size does not grow with the corpus. Texts of more than
    MAX_TRAINING_CHARS characters are scored, but not fitted on. The class prior is the
    share of toxic rows among the labelled ones. Null ids and null labels are ignored.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    prior = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    positive = labelled.where("toxic = 1").select("doc_id").distinct().orderBy(order).limit(MAX_POSITIVE)
    anyone = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(order).limit(MAX_UNLABELLED)
    chosen = positive.withColumn("positive", F.lit(True)).unionByName(anyone.distinct().withColumn("positive", F.lit(False)))
    rows = (
        docs.where(F.length("text") <= MAX_TRAINING_CHARS)
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("positive", "text")
        .mapInArrow(_feature_rows, "positive boolean, places array<int>")
        .toArrow()
    )
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in rows.to_batches():
        places = batch.column("places")
        ends, values = places.offsets.to_numpy(), places.values.to_numpy()
        for is_positive, a, b in zip(batch.column("positive").to_pylist(), ends[:-1], ends[1:]):
            groups[is_positive].append(values[a:b])
    return fit_positive_unlabelled(groups[True], groups[False], float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs`; null and empty texts get the score of no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all their columns.

    Each row is judged by its own text, whatever its id. Null and empty texts have the score of no words, which
    is low unless most of the corpus is toxic.
    """
    return filter_rows(docs, "text", lambda texts: model.score(texts) < threshold)


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Three quarters of the documents and of the labels; the other fold is held out."""
    return docs.where(fold_of(F.col("doc_id"), 4) != 2), labels.where(fold_of(F.col("doc_id"), 4) != 2)
