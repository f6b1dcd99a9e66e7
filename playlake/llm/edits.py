"""Fingerprints whose likeness follows edit distance.

A text is cut into segments at places that the last few characters determine, so an
insertion moves the cuts behind it along with the text. In each segment, a walk steps over the
characters: at every step it writes down the character it is on, then stays or moves
on as a random bit for that step and that character says. All texts share the bits, so
two walks over similar text that an insertion has set apart meet again after a few
steps, and the written sequences differ in few places (a small edit distance becomes a
small Hamming distance).

The fingerprint samples the written sequence at fixed steps, denser at the start so
that short texts have samples too, one hexadecimal digit each. Runs of BAND samples are
bands: texts that share none are not alike at all, the others are verified on all samples.
Segments are compared with those that begin alike, wherever these stand in the other text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import row_chunks
from playlake.llm.tokens import gather_runs

#: Most and fewest characters of a segment, about 2000 on average; the last one of a text may be shorter.
SEGMENT = 4096
SHORTEST = 1024
STEPS = 2 * SEGMENT
BAND = 4
SAMPLES_PER_OCTAVE = 16

_rng = np.random.default_rng(11)
#: Moves by step and character code; code 0 ends a segment, and nothing moves beyond it.
_MOVES = _rng.integers(0, 2, (STEPS, 256), dtype=np.uint8)
_MOVES[:, 0] = 0


def _sample_steps() -> tuple[np.ndarray, np.ndarray]:
    """Sampled steps, and how many steps each stands for."""
    steps, weights = [np.arange(SAMPLES_PER_OCTAVE)], [np.ones(SAMPLES_PER_OCTAVE)]
    first = SAMPLES_PER_OCTAVE
    while first < STEPS:
        steps.append(np.sort(_rng.choice(np.arange(first, 2 * first), SAMPLES_PER_OCTAVE, replace=False)))
        weights.append(np.full(SAMPLES_PER_OCTAVE, first / SAMPLES_PER_OCTAVE))
        first *= 2
    return np.concatenate(steps), np.concatenate(weights)


_STEPS, _WEIGHTS = _sample_steps()
_SAMPLES = len(_STEPS)
_DIGITS = np.frombuffer(b"-0123456789abcdef", np.uint8)
#: Factors of the last characters in the hash that decides on a cut; one place in 1024 is suited.
_FACTORS = _rng.integers(0, 1 << 31, 8, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _segments(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of all segments of texts of the given sizes, and the number of segments per text."""
    mixed = np.zeros(len(points), np.uint32)
    for k, factor in enumerate(_FACTORS):
        mixed[k:] += points[:max(len(points) - k, 0)] * factor
    suited = (np.flatnonzero(mixed >> np.uint32(22) == 0) + 1).tolist()
    lengths, counts, begin = [], [], 0
    for size in sizes.tolist():
        end, before = begin + size, len(lengths)
        while begin < end:
            k = bisect_left(suited, begin + SHORTEST)
            stop = min(begin + SEGMENT, end, *suited[k:k + 1])
            lengths.append(stop - begin)
            begin = stop
        counts.append(len(lengths) - before)
    return np.array(lengths, np.int64), np.array(counts, np.int64)


def embed(texts: list[str]) -> list[np.ndarray]:
    """Sampled walk of each text: 0 beyond its end, else 1 to 16."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(x) for x in texts], np.int64)
    lengths, segments = _segments(points, sizes)
    flat = np.zeros(int((lengths + 1).sum()), np.uint8)
    place = np.cumsum(lengths + 1) - (lengths + 1)
    flat[gather_runs(place, lengths)] = (points * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(255) + np.uint32(1)
    out = np.zeros((len(lengths), _SAMPLES), np.uint8)
    column = 0
    for step in range(STEPS):
        codes = flat[place]
        if column < _SAMPLES and _STEPS[column] == step:
            out[:, column] = np.where(codes > 0, codes % 16 + 1, 0)
            column += 1
        place += _MOVES[step].take(codes)
    return np.split(out.ravel(), np.cumsum(segments * _SAMPLES)[:-1])


def fingerprint(marks: np.ndarray) -> str:
    """The samples as text, without those beyond the end of the last segment."""
    return _DIGITS[marks].tobytes().decode().rstrip("-")


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments of both texts in pairs: those that begin alike, then the others in their order, the last ones with nothing."""
    a, b = a.reshape(-1, _SAMPLES), b.reshape(-1, _SAMPLES)
    places = defaultdict(list)
    for k in range(len(b) - 1, -1, -1):
        places[b[k, :SAMPLES_PER_OCTAVE].tobytes()].append(k)
    pairs, rest = [], []
    for k in range(len(a)):
        same = places.get(a[k, :SAMPLES_PER_OCTAVE].tobytes())
        if same:
            pairs.append((k, same.pop()))
        else:
            rest.append(k)
    left, right = [x for x, _ in pairs] + rest, [x for _, x in pairs] + sorted(k for many in places.values() for k in many)
    out = np.zeros((2, max(len(left), len(right)), _SAMPLES), np.uint8)
    out[0, :len(left)], out[1, :len(right)] = a[left], b[right]
    return out[0].ravel(), out[1].ravel()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples, weighted by the steps they stand for; 0 for texts that share no band."""
    size = max(len(a), len(b))
    if not size:
        return 1.0
    a, b = _aligned(a, b)
    size = len(a)
    written, equal = (a > 0) | (b > 0), a == b
    if not written.any():
        return 1.0
    bands = (equal & written).reshape(-1, BAND).all(1)
    if not bands.any() and written.sum() >= 2 * BAND:
        return 0.0
    weights = np.tile(_WEIGHTS, size // _SAMPLES) * written
    return float((weights * equal).sum() / weights.sum())


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows by ascending doc_id over range partitions, each followed by a copy of the first row of the next one.

    The last partition is followed by the very first row. Only the ids are read to find the ranges. Null ids
    come first; rows that repeat an id follow each other by text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = F.array(*(F.lit(k / parts) for k in range(1, parts)))
    ids = docs.select(key.alias("key")).agg(F.min("key").alias("first"), F.percentile_approx("key", shares, 10_000).alias("bounds")).first()
    first = ids["first"]
    bounds = sorted({x for x in ids["bounds"] or [] if x > first})
    starts = F.array(*(F.lit(x) for x in bounds)) if bounds else F.array().cast("array<long>")
    part = F.size(F.filter(starts, lambda x: x <= F.col("key")))
    before = F.when(F.col("key") == F.lit(first), F.lit(len(bounds))).when(F.array_contains(starts, F.col("key")), F.col("part") - 1)
    copies = F.array_compact(F.array(F.struct("part", F.lit(False).alias("copy")), F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(True).alias("copy")))))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn("part", part)
    rows = rows.withColumn("at", F.explode(copies)).select("doc_id", "text", "key", F.col("at.part").cast("int").alias("part"), "at.copy")
    return rows.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("copy", "key", "text").select("doc_id", "text", "copy")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of `docs` (doc_id, text) and of an edited version of it.

    The edited text ends, in place of its second half, with the beginning of the next document by doc_id
    (the first one follows the last). Returns doc_id, edited_text's and both fingerprints, and the likeness of
    the text to its edited version and to the next document. A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            sizes = np.concatenate([[0], np.cumsum([len(x) for x in batch.column("text").to_pylist()])])
            for a, b in row_chunks(sizes, 4 << 20):
                part = batch.slice(a, b - a)
                rows = list(zip(*(part.column(k).to_pylist() for k in ("doc_id", "text", "copy"))))
                rows = [held, *rows] if held else rows
                held = rows[-1]
                # The first copy closes the partition; further ones only repeat its id.
                last = next((k for k, x in enumerate(rows) if x[2]), len(rows) - 1)
                if last:
                    yield _marked(rows[:last + 1])

    schema = (
        "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _in_order(docs).mapInArrow(run, schema)


def _marked(rows: list[tuple]) -> pa.RecordBatch:
    """Result rows for all but the last of consecutive documents."""
    texts = [x[1] for x in rows]
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
    marks = embed(texts + edited)
    own, other = marks[:len(texts)], marks[len(texts):]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([x[0] for x in rows[:-1]], pa.int64()),
            pa.array([len(x) for x in texts[:-1]], pa.int64()),
            pa.array(edited, pa.string()),
            pa.array([fingerprint(x) for x in own[:-1]], pa.string()),
            pa.array([fingerprint(x) for x in other], pa.string()),
            pa.array([likeness(x, y) for x, y in zip(own, other)], pa.float64()),
            pa.array([likeness(x, y) for x, y in zip(own, own[1:])], pa.float64()),
        ],
        ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
