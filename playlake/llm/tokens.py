"""Token ids of many texts, each distinct word being tokenised once per worker.

A tokenizer that splits at white space before anything else gives a text the ids
of its words one after another. So a worker keeps the ids of the words that it has
met, looks words up, and runs the tokenizer over new ones only.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import LOWER, SPACE, HashIndex, SpanHasher, flat_bytes, row_chunks, word_spans

#: The table of known words starts afresh beyond this many, which bounds a worker's memory.
MAX_WORDS = 2_000_000

#: Letters that normalisation leaves as they are, single digits, and runs of marks. Apostrophes, which
#: start endings such as 's, are left to the tokenizer's own splitter.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")

_ALPHANUMERIC = np.zeros(256, bool)
for _first, _last in ("09", "AZ", "az"):
    _ALPHANUMERIC[ord(_first):ord(_last) + 1] = True


def _split_last_mark(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Makes a full stop or comma after a letter or digit a word of its own, as the tokenizer does."""
    last, before, lead = data[ends - 1], data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
    accented = (before >= 0x80) & (lead == 0xC3) & (before != 0x97) & (before != 0xB7)  # U+00C0 to U+00FF but the signs
    cut = ((last == ord(".")) | (last == ord(","))) & (ends - starts > 1) & (_ALPHANUMERIC[before] | accented)
    marks = ends[cut] - 1
    places = np.flatnonzero(cut) + 1
    stems = ends.copy()
    stems[cut] = marks
    return np.insert(starts, places, marks), np.insert(stems, places, marks + 1)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... of every run, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordCache:
    """Token ids of whole texts from a tokenizer file that lower-cases and splits at white space."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per Spark task
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._clear()

    def _clear(self) -> None:
        self._index = HashIndex()
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _word_ids(self, word: str) -> list[int]:
        """Ids of one word. Plain parts skip the normaliser and the splitter, which would not change them."""
        parts = _PARTS.findall(word)
        if sum(map(len, parts)) < len(word) or "<|" in word:
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = []
        for part in parts:
            if not part.isascii():
                part = self._bytes.pre_tokenize_str(part)[0][0]
            ids += [x.id for x in self._model.tokenize(part)]
        return ids

    def _learn(self, words: list[bytes]) -> None:
        found = [self._word_ids(w.decode("utf-8", "replace")) for w in words]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        ends = np.cumsum([len(x) for x in found]) + self._ends[-1]
        self._ids, self._ends = np.concatenate([self._ids, ids]), np.concatenate([self._ends, ends])

    def _places(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word in the table, learning new ones, and the number of words per text."""
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are case-sensitive; everything else is lower-cased anyway
            data = LOWER[data]
            raw = data.tobytes()
        starts, ends, _ = word_spans(SPACE[data], offsets)
        starts, ends = _split_last_mark(data, starts, ends)
        counts = np.diff(np.searchsorted(starts, offsets))
        hashes = SpanHasher(data)(starts, ends)
        places = self._index.lookup(hashes)
        new = np.flatnonzero(places < 0)
        if len(new):
            fresh, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            self._index.add(fresh)
            self._learn([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            places[new] = self._index.lookup(hashes[new])
        return places, counts

    def encode(self, texts: pa.Array, last_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text followed by `last_id`, and the n + 1 offsets; a null text is empty."""
        if self._index.size > MAX_WORDS:
            self._clear()
        data, offsets = flat_bytes(texts)
        parts = [self._places(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in row_chunks(offsets)]
        places = np.concatenate([np.zeros(0, np.int32), *(x[0] for x in parts)])
        counts = np.concatenate([np.zeros(0, np.int64), *(x[1] for x in parts)])
        lengths = np.diff(self._ends)[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        per_text = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
        out_offsets = np.concatenate([[0], np.cumsum(per_text + 1)])
        out = np.full(int(out_offsets[-1]), last_id, np.uint32)
        out[gather_runs(out_offsets[:-1], per_text)] = self._ids[gather_runs(self._ends[places], lengths)]
        return out, out_offsets


_caches: dict[str, WordCache] = {}


def word_cache(path: str) -> WordCache:
    """The worker's cache for one tokenizer file; tasks that run in the same worker share it."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]
