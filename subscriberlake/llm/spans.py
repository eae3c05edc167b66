"""Vectorised hashing of word spans.

Words are maximal runs of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  Texts are joined with one space between
words, and every span of words (a shingle, a window) is hashed from prefix
sums of a polynomial over the bytes, so a hash costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Shingles are counted in this many cells to find the frequent ones.
CELLS = 1 << 17


class SpanHasher:
    """Hashes of byte ranges of one buffer; the power tables grow with the longest buffer seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def prefix(self, data: bytes) -> np.ndarray:
        n = len(data)
        if len(self.up) <= n:
            size = max(n + 1, 1 << 20)
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, BASE, np.uint64)]), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, BASE_INVERSE, np.uint64)]), dtype=np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.up[:n], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[start]) * self.down[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(29)
        return value


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the words of texts whose words are joined by spaces and which are joined by line feeds."""
    buffer = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero((buffer == 32) | (buffer == 10))
    return np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(data)]])


def word_blocks(
    batches: Iterator[pa.RecordBatch], overlap: int, lower: bool = False, block_bytes: int = 1 << 21, piece_words: int = 1 << 18
) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Blocks of about ``block_bytes``: pieces (doc_id, first word, words) and their joined text.

    A very long document comes as several pieces that share ``overlap`` words,
    so every span of up to ``overlap + 1`` words lies within one piece.
    """
    pieces, parts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = (text.lower() if lower else text).split()
            start = 0
            while start == 0 or start + overlap < len(words):
                part = words[start : start + piece_words] if len(words) > piece_words else words
                if part:
                    pieces.append((doc_id, start, len(part)))
                    parts.append(b" ".join(part))
                    size += len(parts[-1])
                if size >= block_bytes:
                    yield pieces, b"\n".join(parts)
                    pieces, parts, size = [], [], 0
                start += piece_words - overlap
    if pieces:
        yield pieces, b"\n".join(parts)


def inside(pieces: list[tuple[int, int, int]], width: int, total: int) -> np.ndarray:
    """For each word of a block, whether a span of ``width`` words that starts there stays in its piece."""
    lengths = np.array([p[2] for p in pieces])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)
    return left >= width


def frequent_cells(docs: DataFrame, width: int, lower: bool = False) -> np.ndarray:
    """Which hash cells hold a shingle of ``width`` words that is far more frequent than most.

    Counts every shingle of every document in a table of fixed size, so what
    reaches the driver does not grow with the data.  Callers sort shingles of
    these cells last when they pick a few shingles to stand for a text, which
    keeps frequent ones from drawing many documents together.
    """

    def count(batches):
        hasher, counts = SpanHasher(), np.zeros(CELLS, np.int64)
        for pieces, data in word_blocks(batches, width - 1, lower):
            start, end = word_bounds(data)
            own = np.flatnonzero(inside(pieces, width, len(start)))
            if len(own):
                found = hasher.spans(hasher.prefix(data), start[own], end[own + width - 1])
                counts += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["cell", "n"])

    cells = docs.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    hot = np.zeros(CELLS, bool)
    rows = cells.toPandas()
    if len(rows):
        mean = rows["n"].sum() / CELLS
        limit = 16 + mean + 10 * mean**0.5  # far beyond chance
        hot[rows.loc[rows["n"] > limit, "cell"].to_numpy()] = True
    return hot


def ranked(hashes: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """The hashes as 64-bit ranks in which shingles of frequent cells come last."""
    return (hashes >> np.uint64(1)) | (hot[(hashes % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
