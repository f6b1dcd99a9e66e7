"""Language-model scores of texts from a probabilistic suffix tree.

The model predicts a text byte by byte: its words, A-Z lower-cased and joined by one
space, then an end mark. A node of the tree is a context, the last few bytes before
the next one. A context is kept if it was seen often enough to tell and its next-byte
distribution diverges from that of the context one byte shorter; distributions are
smoothed with those of shorter contexts. A byte is scored in the longest kept context
that fits. The tree grows with the training texts, so it is a stored table. Texts are
scored in blocks: the distinct runs of bytes of a block are looked up in the table, and
what was found goes back to the block. Runs travel packed, many to a row, in buckets by
their latest three context bytes, so that no frequent ending gathers in one task.

Word frequencies over the same training texts give a unigram score to compare with.
All counts cover the whole training corpus and are summed by Spark. What is sent to
every task is bounded: contexts of up to two bytes, and words above a fixed share of all words.
Rarer words are looked up through a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.arrays import LOWER, SPACE, HashIndex, SpanHasher, flat_bytes, row_chunks, sum_by_row, word_spans
from playlake.llm.tokens import gather_runs
from playlake.session import stored

DEPTH = 5
#: Least number of bytes that follow a context for it to be considered.
MIN_CONTEXT_COUNT = 20
#: Least Kullback-Leibler divergence (nats) from the next shorter context for it to be kept.
MIN_DIVERGENCE = 0.02
#: Weight, in counts, of the shorter context's distribution.
SMOOTHING = 16.0
#: Least share of all tokens for a word to be sent to every task.
MIN_WORD_SHARE = 1e-6
#: A task hands on its counts when it has met this many different keys.
MAX_KEYS = 2_000_000
#: A block of texts ends when it has this many different runs of bytes.
BLOCK_KEYS = 1_000_000
#: Marks the keys of contexts in the tree's table; the others are those of a context with its next byte.
CONTEXT = 1 << 56

#: Bytes of a run: a context and the byte after it.
RUN = DEPTH + 1
#: Nodes of the tree that a task holds for one bucket, on average.
BUCKET_NODES = 250_000

END = 0x0A


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes; starts, ends and number per text of their words."""
    data = LOWER[data]
    return data, *word_spans(SPACE[data], offsets)


def _sequence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte sequences of the texts, each after DEPTH bytes of padding; where they begin; their lengths."""
    lengths = ends - starts
    per_text = np.maximum(sum_by_row(lengths + 1, words).astype(np.int64), 1)
    begins = np.cumsum(per_text + DEPTH) - per_text
    out = np.full(int((per_text + DEPTH).sum()), 0x20, np.uint8)
    before = np.cumsum(lengths + 1) - (lengths + 1)
    first = np.cumsum(per_text * (words > 0)) - per_text * (words > 0)
    out[gather_runs(before + np.repeat(begins - first, words), lengths)] = np.maximum(data[gather_runs(starts, lengths)], 1)
    for k in range(DEPTH):
        out[begins - 1 - k] = 0 if k else END
    out[begins + per_text - 1] = END
    return out, begins, per_text


def _runs(sequence: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every byte of the sequences with the DEPTH bytes before it, the latest byte lowest."""
    code = sequence.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        code[k:] |= sequence[:-k].astype(np.uint64) << np.uint64(8 * k)
    return code[gather_runs(begins, lengths)]


class _Counter:
    """Counts of 64-bit keys."""

    def __init__(self) -> None:
        self.index, self.counts = HashIndex(), np.zeros(0, np.int64)
        self.keys: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> None:
        places = self.index.lookup(keys)
        new = np.flatnonzero(places < 0)
        if len(new):
            fresh = np.unique(keys[new])
            self.index.add(fresh)
            self.keys.append(fresh)
            self.counts = np.concatenate([self.counts, np.zeros(len(fresh), np.int64)])
            places[new] = self.index.lookup(keys[new])
        self.counts += np.bincount(places, minlength=len(self.counts))


_COUNTS = "kind string, key long, n long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word hashes ('word') and of contexts with their next byte ('bytes'), and the number of texts ('text')."""
    counters = {"word": _Counter(), "bytes": _Counter()}
    texts = 0

    def rows(kind: str) -> pa.RecordBatch:
        counter, counters[kind] = counters[kind], _Counter()
        keys = np.concatenate([np.zeros(0, np.uint64), *counter.keys])
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counter.counts)], ["kind", "key", "n"]
        )

    for batch in batches:
        data, offsets = flat_bytes(batch.column("text"))
        texts += batch.num_rows
        for a, b in row_chunks(offsets):
            part, starts, ends, words = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            counters["word"].add(SpanHasher(part)(starts, ends))
            counters["bytes"].add(_runs(*_sequence(part, starts, ends, words)))
        for kind, counter in counters.items():
            if counter.index.size > MAX_KEYS:
                yield rows(kind)
    yield rows("word")
    yield rows("bytes")
    yield pa.RecordBatch.from_arrays([pa.array(["text"]), pa.array([0], pa.int64()), pa.array([texts], pa.int64())], ["kind", "key", "n"])


class _Values:
    """Numbers by 64-bit key."""

    def __init__(self) -> None:
        self.index = HashIndex()
        self._parts = [np.zeros(0, np.float32)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        if len(keys):
            self.index.add(keys)
            self._parts.append(values)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are there, and the values of those."""
        if len(self._parts) > 1:
            self._parts = [np.concatenate(self._parts)]
        places = self.index.lookup(keys)
        found = places >= 0
        return found, self._parts[0][places[found]]


@dataclass
class SuffixTree:
    """`head` has the log10 probability of every next byte after every two bytes, [earlier, latest, next].

    Bytes are numbered by `symbols`; all bytes that never occur share the last number. So `head` has 2^24
    numbers at most. `nodes` has the kept contexts of three and more bytes: `key` and `value`.
    A context with a byte that was seen after it has that byte's log10 probability. The context itself has the
    log10 weight of the next shorter kept context, which predicts the bytes that were not seen.
    """

    head: np.ndarray
    symbols: np.ndarray
    nodes: DataFrame
    buckets: int

    def pack(self, runs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Distinct runs by bucket: the buckets, and the runs of each as RUN bytes apiece."""
        bucket = (runs >> np.uint64(8) & np.uint64(0xFFFFFF)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        data = np.ascontiguousarray(runs[order].view(np.uint8).reshape(-1, 8)[:, :RUN])
        ends = (np.append(first, len(runs)) * RUN).astype(np.int32)
        return used.astype(np.int32), pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpack(data: np.ndarray) -> np.ndarray:
    """The runs in `data`, the joined bytes of a packed column."""
    runs = np.zeros((len(data) // RUN, 8), np.uint8)
    runs[:, :RUN] = data.reshape(-1, RUN)
    return runs.view(np.uint64).ravel()


def _smooth(n: np.ndarray, total: np.ndarray, shorter: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the bytes seen `n` times after their `context` (0, 1, ...), and which contexts are kept.

    `total` has the bytes seen after each context, `shorter` the probabilities in the next shorter one.
    """
    p = (n + SMOOTHING * shorter) / (total[context] + SMOOTHING)
    unseen = SMOOTHING / (total + SMOOTHING)
    divergence = np.bincount(context, p * np.log(p / shorter), len(total))
    divergence += unseen * np.log(unseen) * np.maximum(1 - np.bincount(context, shorter, len(total)), 0)
    return p, (total >= MIN_CONTEXT_COUNT) & (divergence >= MIN_DIVERGENCE)


def build_head(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`symbols` and the probabilities of every next byte after every two bytes, from the counts of all runs of three."""
    runs = np.stack([keys >> np.uint64(16) & np.uint64(255), keys >> np.uint64(8) & np.uint64(255), keys & np.uint64(255)]).astype(np.int64)
    seen = np.unique(runs)
    symbols = np.full(256, len(seen))
    symbols[seen] = np.arange(len(seen))
    size = len(seen) + 1
    counts = np.zeros((size, size, size))
    counts[tuple(symbols[runs])] = n
    context = np.repeat(np.arange(size), size)

    def longer(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        p, kept = _smooth(counts.ravel(), counts.sum(1), shorter.ravel(), context)
        return np.where(kept[:, None], p.reshape(size, size), shorter)

    pairs = counts.sum(0)
    root = np.tile((pairs.sum(0) + 0.5) / (n.sum() + 128), (size, 1))
    after_one = longer(pairs, root)
    head = np.zeros(counts.shape, np.float32)
    for earlier in range(size):
        head[earlier] = longer(counts[earlier], after_one)
    return symbols, head


def _in_head(head: np.ndarray, symbols: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return head[tuple(symbols[(runs >> np.uint64(k) & np.uint64(255)).astype(np.int64)] for k in (16, 8, 0))]


def build_nodes(keys: np.ndarray, n: np.ndarray, head: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the tree's nodes, from the counts of all runs of bytes that share their latest three context bytes."""
    out_keys, out_values = [np.zeros(0, np.uint64)], [np.zeros(0)]
    longer = shorter = None
    for d in range(3, DEPTH + 1):
        grams, which = np.unique(keys & np.uint64((1 << (8 * d + 8)) - 1), return_inverse=True)
        if longer is None:
            before = _in_head(head, symbols, grams).astype(np.float64)
        else:
            before = shorter[np.searchsorted(longer, grams & np.uint64((1 << (8 * d)) - 1))]
        contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
        seen = np.bincount(which, n, len(grams))
        total = np.bincount(context, seen, len(contexts))
        p, kept = _smooth(seen, total, before, context)
        longer, shorter = grams, np.where(kept[context], p, before)
        depth = np.uint64(d << 48)
        out_keys += [grams[kept[context]] | depth, contexts[kept] << np.uint64(8) | depth | np.uint64(CONTEXT)]
        out_values += [np.log10(p[kept[context]]), np.log10(SMOOTHING / (total[kept] + SMOOTHING))]
        going = (total >= MIN_CONTEXT_COUNT)[context][which]  # what follows a rare context is rarer still
        keys, n = keys[going], n[going]
    return np.concatenate(out_keys), np.concatenate(out_values)


def _suffix(key: Column) -> Column:
    """The latest three context bytes of a run."""
    return F.shiftright(key, 8).bitwiseAND(F.lit(0xFFFFFF))


def build_tree(counts: DataFrame) -> SuffixTree:
    """The tree from counts `n` of runs of bytes `key`."""
    short = counts.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFF)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    symbols, head = build_head(short.column("key").to_numpy().view(np.uint64), short.column("n").to_numpy())

    def nodes(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        keys, values = build_nodes(keys, n, head, symbols)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values.astype(np.float32))], ["key", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, enough = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0, MAX_KEYS // 2
        for batch in batches:
            parts.append((batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()))
            size += batch.num_rows
            if size >= enough:
                keys, n = (np.concatenate(x) for x in zip(*parts))
                suffix = keys >> np.uint64(8) & np.uint64(0xFFFFFF)
                cut = int(np.searchsorted(suffix, suffix[-1]))  # the last suffix may go on
                if cut:
                    yield nodes(keys[:cut], n[:cut])
                parts, size = [(keys[cut:], n[cut:])], len(keys) - cut
                enough = max(MAX_KEYS // 2, 2 * size)
        yield nodes(*(np.concatenate(x) for x in zip(*parts)))

    suffix = _suffix(F.col("key"))
    tree = counts.select("key", "n").repartition(suffix).sortWithinPartitions(suffix).mapInArrow(run, "key long, value float")
    tree = stored(tree, "tree")
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return SuffixTree(np.log10(head), symbols, tree, 2 * max(4 * parts, tree.count() // (2 * BUCKET_NODES)) + 1)


def _predict(nodes: _Values, head: np.ndarray, symbols: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each run after the others."""
    out, rest = np.zeros(len(codes), np.float32), np.arange(len(codes))
    for d in range(DEPTH, 2, -1):
        keys = codes[rest] & np.uint64((1 << (8 * d + 8)) - 1) | np.uint64(d << 48)
        found, values = nodes.look_up(keys)
        out[rest[found]] += values
        rest, keys = rest[~found], keys[~found]
        found, values = nodes.look_up(keys & ~np.uint64(255) | np.uint64(CONTEXT))
        out[rest[found]] += values
    out[rest] += _in_head(head, symbols, codes[rest])
    return out


def predict_runs(runs: DataFrame, tree: SuffixTree) -> DataFrame:
    """(block, runs, values) for every row of `runs` (block, bucket, runs), which `SuffixTree.pack` has packed.

    The values are 4-byte floats, the log10 probability of each run's last byte after the others.
    """
    head, symbols = tree.head, tree.symbols

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, bucket = _Values(), -1
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            if nodes.index.size > MAX_KEYS and buckets[0] != bucket:
                nodes = _Values()
            bucket = buckets[-1]
            # A bucket's nodes come before the runs that ask for them.
            asked = batch.column("block").is_valid()
            keys, values = (batch.column(c).drop_null().to_numpy() for c in ("key", "value"))
            nodes.add(keys.view(np.uint64), values)
            rows = batch.select(["block", "runs"]).filter(asked)
            data, offsets = flat_bytes(rows.column("runs"))
            for a, b in row_chunks(offsets):
                found = _predict(nodes, head, symbols, unpack(data[offsets[a]:offsets[b]]))
                ends = ((offsets[a:b + 1] - offsets[a]) // RUN * 4).astype(np.int32)
                values = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([*rows.slice(a, b - a).columns, values], ["block", "runs", "values"])

    nodes = tree.nodes.withColumn("bucket", F.pmod(_suffix(F.col("key")), F.lit(tree.buckets)).cast("int"))
    rows = nodes.unionByName(runs, allowMissingColumns=True).repartition("bucket")
    rows = rows.sortWithinPartitions("bucket", F.col("block").isNotNull())
    return rows.mapInArrow(run, "block long, runs binary, values binary")


@dataclass
class LanguageModel:
    tree: SuffixTree
    frequent: HashIndex
    frequent_counts: np.ndarray
    words: DataFrame  # key, n of every training word
    train_tokens: int
    distinct_tokens: int
    train_texts: int

    def log_share(self, n: Column) -> Column:
        return F.log10((n + 0.5) / self._total())

    def _total(self) -> float:
        return self.train_tokens + 0.5 * (self.distinct_tokens + 1)


def train_model(docs: DataFrame) -> LanguageModel:
    """Count words and contexts in every row of `docs` (text) and build the model; a null text is empty."""
    counts = docs.select("text").mapInArrow(_count, _COUNTS).groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = stored(counts, "counts")
    totals = {r["kind"]: (r["total"], r["kinds"]) for r in counts.groupBy("kind").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).collect()}
    texts = totals.get("text", (0, 0))[0]
    tokens = totals.get("word", (0, 0))[0] + texts
    distinct = totals.get("word", (0, 0))[1] + (texts > 0)

    words = counts.where("kind = 'word'").select("key", "n")
    frequent = words.where(F.col("n") >= max(1.0, tokens * MIN_WORD_SHARE)).toArrow()
    index = HashIndex()
    index.add(frequent.column("key").to_numpy().view(np.uint64))

    tree = build_tree(counts.where("kind = 'bytes'").select("key", "n"))
    return LanguageModel(tree, index, frequent.column("n").to_numpy(), words, tokens, distinct, texts)


def _rows(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text): n_tokens, n_known, base_score and score.

    A null or empty text is the end mark alone. Rows that repeat a doc_id are scored one by one.
    """
    index, counts, total = model.frequent, model.frequent_counts, model._total()
    end_score = float(np.log10((model.train_texts + 0.5) / total))
    end_known = int(model.train_texts > 0)

    tree = model.tree
    pack = SuffixTree(tree.head[:0], tree.symbols, None, tree.buckets).pack

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.log10((counts + 0.5) / total)
        row = block = TaskContext.get().partitionId() << 33
        met = HashIndex()
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for a, b in row_chunks(offsets):
                part, starts, ends, words = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                hashes = SpanHasher(part)(starts, ends)
                places = index.lookup(hashes)
                known = places >= 0
                base = np.zeros(len(places))
                base[known] = weights[places[known]]
                rare = np.concatenate([[0], np.cumsum(sum_by_row(~known, words))]).astype(np.int32)
                if met.size > BLOCK_KEYS:
                    met, block = HashIndex(), row
                sequence, begins, lengths = _sequence(part, starts, ends, words)
                runs = _runs(sequence, begins, lengths)
                runs = np.unique(runs[met.lookup(runs) < 0])
                met.add(runs)
                yield _rows(
                    schema,
                    row=pa.array(np.arange(row, row + b - a)),
                    doc_id=batch.column("doc_id").slice(a, b - a),
                    n_tokens=pa.array(words + 1),
                    n_known=pa.array(sum_by_row(known, words).astype(np.int64) + end_known),
                    base_score=pa.array(sum_by_row(base, words) + end_score),
                    rare=pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known].view(np.int64))),
                    block=pa.array(np.full(b - a, block)),
                    length=pa.array(lengths),
                    # The first text carries the sequences of all texts up to the next one that has some.
                    sequences=pa.array([zlib.compress(sequence, 1), *[None] * (b - a - 1)], pa.binary()),
                )
                buckets, packed = pack(runs)
                yield _rows(schema, block=pa.array(np.full(len(buckets), block)), bucket=pa.array(buckets), runs=packed)
                row += b - a

    # Rows of texts, and rows of the runs that are new to a block.
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
         ("rare", pa.list_(pa.int64())), ("block", pa.int64()), ("length", pa.int64()), ("sequences", pa.binary()), ("bucket", pa.int32()), ("runs", pa.binary())]
    )
    both = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, from_arrow_schema(schema))
    both = stored(both, "scored")
    scored = both.where("bucket IS NULL").drop("bucket", "runs")
    rare = scored.select("row", F.explode("rare").alias("key")).join(model.words, "key", "left")
    sums = rare.groupBy("row").agg(
        F.sum(model.log_share(F.coalesce("n", F.lit(0)))).alias("rare_score"), F.count("n").alias("rare_known")
    )
    found = predict_runs(both.where("bucket IS NOT NULL").select("block", "bucket", "runs"), model.tree)
    return _add_scores(scored.drop("rare"), found).join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _add_scores(texts: DataFrame, found: DataFrame) -> DataFrame:
    """`texts` with `score` in place of their byte sequences: the sum of what was `found` for the block's runs of bytes."""
    kept = [c for c in texts.columns if c not in ("block", "length", "sequences")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, current, data = _Values(), None, np.zeros(0, np.uint8)
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            edges = np.flatnonzero(np.diff(blocks)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(blocks)]):
                if blocks[a] != current:
                    values, current = _Values(), blocks[a]
                part = batch.slice(a, b - a)
                # A block's runs come before its texts.
                runs = part.column("runs").drop_null()
                values.add(unpack(flat_bytes(runs)[0]), flat_bytes(part.column("values").drop_null())[0].view(np.float32))
                part = part.slice(len(runs))
                come = [np.frombuffer(zlib.decompress(x), np.uint8) for x in part.column("sequences").drop_null().to_pylist()]
                data = np.concatenate([data, *come])
                lengths = part.column("length").to_numpy()
                offsets = np.append(0, np.cumsum(lengths + DEPTH))
                for i, j in row_chunks(offsets):
                    runs = _runs(data[offsets[i]:offsets[j]], offsets[i:j] - offsets[i] + DEPTH, lengths[i:j])
                    rows, log_p = part.slice(i, j - i), values.look_up(runs)[1]
                    yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(sum_by_row(log_p, lengths[i:j]))], [*kept, "score"])
                data = data[offsets[-1]:]

    both = found.unionByName(texts, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("runs").isNull(), "row")
    fields = ", ".join(f"{c} {t}" for c, t in texts.dtypes if c in kept)
    return both.mapInArrow(run, f"{fields}, score double")
