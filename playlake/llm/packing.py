"""Packing of tokenised documents into training sequences of several lengths.

A document fills as many of the longest windows as it can. What is left of it is
routed to the shortest window that holds it (4096, 2048, 1024 or 512 tokens). The
windows are packed from the longest rest down: the gap that a rest leaves is filled
with the largest shorter rests that fit, and the last few tokens of it with the
head of one more, whose tail stays for a later window. So every window is full
except the last one of a task.

Each task packs its own documents, which takes no shuffle: a partition holds
thousands of windows, and only one of them can be short.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.tokens import word_cache

WINDOWS = (512, 1024, 2048, 4096)
END_OF_TEXT = 2
#: Tokens of one optimiser step; windows of each length are dealt evenly over the steps.
STEP_TOKENS = 64 * 4096

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long"
)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass
class Window:
    """A sequence under construction; pieces are (document, start, length, crc32, document's tokens)."""

    size: int
    gap: int
    pieces: list[tuple] = field(default_factory=list)


class Packer:
    """Packs batch after batch; a window that a batch leaves short is filled by the next one."""

    def __init__(self) -> None:
        self._open: Window | None = None

    def pack(self, doc_ids: list, ids: np.ndarray, offsets: np.ndarray) -> list[Window]:
        """The windows that these documents complete. `ids` holds all documents' tokens, from offset to offset."""
        longest = WINDOWS[-1]
        full: list[Window] = []

        def place(window: Window, row: int, start: int, length: int) -> None:
            begin = int(offsets[row]) + start
            crc = zlib.crc32(ids[begin:begin + length])
            window.pieces.append((doc_ids[row], start, length, crc, int(offsets[row + 1] - offsets[row])))
            window.gap -= length

        rests: list[tuple[int, int, int]] = []  # (length, document, start)
        for row, total in enumerate(np.diff(offsets).tolist()):
            for start in range(0, total - longest + 1, longest):
                full.append(Window(longest, longest))
                place(full[-1], row, start, longest)
            if total % longest:
                rests.append((total % longest, row, total - total % longest))
        rests.sort()
        while rests:
            if self._open is None:
                length, row, start = rests.pop()
                size = next(w for w in WINDOWS if w >= length)
                self._open = Window(size, size)
                place(self._open, row, start, length)
            window = self._open
            while window.gap and rests:
                fits = bisect_right(rests, (window.gap, len(offsets), 0)) - 1
                length, row, start = rests.pop(max(fits, 0))
                taken = min(length, window.gap)
                place(window, row, start, taken)
                if taken < length:
                    insort(rests, (length - taken, row, start + taken))
            if not window.gap:
                full.append(window)
                self._open = None
        return full

    def finish(self) -> list[Window]:
        """The window that is still short, if any."""
        rest, self._open = [self._open] if self._open else [], None
        return rest


def _deal_steps(windows: list[Window]) -> list[int]:
    """A step for each window, so that the steps get the same number of windows of each length, give or take one."""
    steps = max(1, round(sum(w.size for w in windows) / STEP_TOKENS))
    seen: dict[int, int] = {}
    out = []
    for w in windows:
        seen[w.size] = seen.get(w.size, -1) + 1
        out.append(seen[w.size] % steps)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document (columns of SCHEMA) for every row of `docs` (doc_id, text).

    `start` counts the document's tokens before the piece, `offset` those before it in its sequence. A null
    or empty text is the end token alone. Rows that repeat a doc_id are packed one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, packer = word_cache(tokenizer_path), Packer()
        base = TaskContext.get().partitionId() << 33
        sequences = steps = 0

        def rows(windows: list[Window]) -> pa.RecordBatch:
            nonlocal sequences, steps
            columns: list[list] = [[] for _ in range(9)]
            dealt = _deal_steps(windows)
            for window, step in zip(windows, dealt):
                offset = 0
                for piece in window.pieces:
                    for column, value in zip(columns, (*piece, base + sequences, offset, window.size, base + steps + step)):
                        column.append(value)
                    offset += piece[2]
                sequences += 1
            steps += max(dealt, default=-1) + 1
            types = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                ids, offsets = cache.encode(part.column("text"), END_OF_TEXT)
                yield rows(packer.pack(part.column("doc_id").to_pylist(), ids, offsets))
        yield rows(packer.finish())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
