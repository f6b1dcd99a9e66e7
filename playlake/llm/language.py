"""Language identification with a convolutional network over bytes.

Each text is cut into windows of WINDOW bytes. Filters two, three and four bytes
wide slide over a window; the strongest response of each filter is kept and a
softmax layer turns the responses into language probabilities. A text's
probabilities are those of its windows, weighted by their letters.

A filter over one-hot bytes is a sum of table rows, one per place. For scoring,
rows of neighbouring places are added up beforehand into tables over byte pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import LOWER, filter_rows, flat_bytes, fold_of, row_chunks, sum_by_row

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
OVERLAP = max(WIDTHS) - 1
#: About how many texts of each language, and windows of each text, the network is fitted on.
TEXTS_PER_LANGUAGE = 1200
WINDOWS_PER_TEXT = 3
EPOCHS = 8
#: A text whose best language is less likely than this is rejected by `keep_identified`.
MIN_CONFIDENCE = 0.5
UNDETERMINED = "und"

_FOLD = LOWER.copy()
_FOLD[:0x41] = ord(" ")
_FOLD[ord("0"):ord("9") + 1] = ord("0")
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[0xC3:] = True


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of WINDOW + OVERLAP bytes at every WINDOW bytes of each text, and their number per text.

    Texts are padded with zeros, so that no filter sees two texts at once.
    """
    sizes = np.diff(offsets)
    counts = (sizes + OVERLAP + WINDOW - 1) // WINDOW
    flat = np.zeros(int(counts.sum()) * WINDOW + OVERLAP, np.uint8)
    folded = _FOLD[data]
    for at, a, b in zip(np.cumsum(counts) * WINDOW - counts * WINDOW, offsets[:-1], offsets[1:]):
        flat[at:at + b - a] = folded[a:b]
    return np.lib.stride_tricks.sliding_window_view(flat, WINDOW + OVERLAP)[::WINDOW], counts


@dataclass
class LanguageModel:
    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 256, FILTERS)
    weights: np.ndarray  # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray
    _pairs: dict | None = None

    def _responses(self, cut: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in each window."""
        if self._pairs is None:
            self._pairs = {}
            for w, table in self.filters.items():
                for j in range(0, w - 1, 2):
                    self._pairs[w, j] = (table[j][:, None] + table[j + 1][None]).reshape(-1, FILTERS).astype(np.float32)
        pairs = (cut[:, :-1].astype(np.int32) << 8) | cut[:, 1:]
        out = []
        for w, table in self.filters.items():
            total = self._pairs[w, 0].take(pairs[:, :WINDOW], 0)
            if w == 3:
                total += table[2].astype(np.float32).take(cut[:, 2:WINDOW + 2], 0)
            elif w == 4:
                total += self._pairs[w, 2].take(pairs[:, 2:WINDOW + 2], 0)
            while total.shape[1] > 1:
                half = total.shape[1] // 2
                total = np.maximum(total[:, :half], total[:, half:])
            out.append(total[:, 0])
        return np.concatenate(out, 1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Language probabilities of each text, one column per language."""
        data, offsets = flat_bytes(texts)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for a, b in row_chunks(offsets):
            cut, counts = windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            parts = []
            for i in range(0, len(cut), 128):
                part = cut[i:i + 128]
                p = _softmax(self._responses(part) @ self.weights + self.bias)
                parts.append(p * (_LETTER[part[:, :WINDOW]].sum(1) + 0.01)[:, None])
            weighted = np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))
            for k in range(len(self.languages)):
                out[a:b, k] = sum_by_row(weighted[:, k], counts)
        return out / np.maximum(out.sum(1, keepdims=True), 1e-12)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability.

        A null text, or one without a letter, is undetermined with score 0; so is every text
        of a model that has learned no language.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        p = self.probabilities(texts)
        lettered = np.fromiter((bool(x) and _has_letter(x) for x in texts.to_pylist()), bool, len(texts))
        best = p.argmax(1)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
        return names, np.where(lettered, p[np.arange(len(p)), best], 0.0)


_ANY_LETTER = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    """Whether any character is a letter (the pattern also admits numerals such as fractions)."""
    return any(m[0].isalpha() for m in _ANY_LETTER.finditer(text))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_network(cut: np.ndarray, language: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 5) -> LanguageModel:
    """Fit filters and softmax layer by Adam on windows with a language number each."""
    rng = np.random.default_rng(seed)
    pooled = len(WIDTHS) * FILTERS
    state = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for table in state:
        table[:, 0] = 0
    state += [rng.normal(0, 0.1, (pooled, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        order = rng.permutation(len(cut))
        for i in range(0, len(order), 64):
            x, y = cut[order[i:i + 64]], language[order[i:i + 64]]
            n = len(x)
            where, best = [], []
            for w, table in zip(WIDTHS, state):
                response = sum(table[j].take(x[:, j:j + WINDOW], 0) for j in range(w))
                at = response.argmax(1)
                where.append(at)
                best.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            hidden = np.concatenate(best, 1)
            error = _softmax(hidden @ state[-2] + state[-1])
            error[np.arange(n), y] -= 1
            error /= n
            back = error @ state[-2].T
            grads = []
            for k, (w, at) in enumerate(zip(WIDTHS, where)):
                slope = back[:, k * FILTERS:(k + 1) * FILTERS]
                grad = np.zeros_like(state[k])
                for j in range(w):
                    byte = x[np.arange(n)[:, None], at + j].astype(np.int64)
                    place = byte * FILTERS + np.arange(FILTERS)
                    grad[j] = np.bincount(place.ravel(), slope.ravel(), 256 * FILTERS).reshape(256, FILTERS)
                grad[:, 0] = 0  # padding says nothing
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(0)]
            step += 1
            for value, grad, m, v in zip(state, grads, first, second):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, dict(zip(WIDTHS, state[:-2])), state[-2], state[-1])


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to WINDOWS_PER_TEXT evenly spaced windows of each text."""
    for batch in batches:
        cut, counts = windows(*flat_bytes(batch.column("text")))
        begins = np.cumsum(counts) - counts
        rows = np.repeat(np.arange(len(counts)), WINDOWS_PER_TEXT)
        at = np.tile(np.arange(WINDOWS_PER_TEXT), len(counts))
        keep = at < counts[rows]
        rows, at = rows[keep], at[keep]
        chosen = cut[begins[rows] + at * counts[rows] // np.minimum(counts[rows], WINDOWS_PER_TEXT)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(rows)), pa.array([x.tobytes() for x in chosen], pa.binary())], ["lang", "cut"]
        )


def train_language(docs: DataFrame) -> LanguageModel:
    """Fit on documents (doc_id, text, lang); rows with a null language or text are ignored.

    Of each language about TEXTS_PER_LANGUAGE texts are taken, by the hash of their id, so the sample
    does not grow with the corpus.
    """
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["n"] for r in docs.where("lang IS NOT NULL").groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n))))
    draw = (F.xxhash64("doc_id", F.lit("language")).bitwiseAND(F.lit(0xFFFFFF))) / float(1 << 24)
    rows = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(_training_windows, "lang string, cut binary")
        .toArrow()
    )
    languages = sorted(set(rows.column("lang").to_pylist()))
    cut = np.frombuffer(b"".join(rows.column("cut").to_pylist()), np.uint8).reshape(-1, WINDOW + OVERLAP)
    number = {x: k for k, x in enumerate(languages)}
    return fit_network(cut, np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64), languages)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, also of rows that repeat an id.

    A text that is null or has no letter gets `und` and a score of 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The rows of `docs` in a language that the model knows, with all their columns."""
    return filter_rows(docs, "text", lambda texts: model.predict(texts)[1] >= min_confidence)


def training_rows(docs: DataFrame) -> DataFrame:
    """Two thirds of the documents; the other fold is held out."""
    return docs.where(fold_of(F.col("doc_id"), 3) != 1)
