"""Stretches of a text in which a sequence of words repeats back to back.

Each task numbers the words of many documents and sorts all their suffixes at
once.  Neighbouring suffixes that share a prefix form intervals of the suffix
array.  For each place where an interval splits, the suffixes of its smaller
part look up whether the suffix one shared prefix further on, or back, lies in
the other part: if so, that prefix stands there twice in a row.  Such a square
is then rotated to the left as far as the words allow, which gives the whole
run.  No tree is built, only arrays of whole numbers.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .support import texts

BLOCK_WORDS = 1 << 18
# Suffixes looked up in one step; bounds memory for very long texts.
STEP_SUFFIXES = 1 << 22
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def block_ranks(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``keys``, and for k = 0, 1, ... the ranks of all stretches of 2**k keys.

    Equal ranks mean equal stretches.  Every document must end in a key of its
    own, so that no stretch that runs past its end equals another.  Each round
    sorts only the suffixes that are still tied.
    """
    order = np.argsort(keys, kind="stable")
    ranks, sorted_keys = [], keys[order]
    places, suffixes, width = np.arange(len(keys)), order, 0
    rank = np.empty(len(keys), np.int32)
    while True:
        fresh = np.ones(len(places), bool)
        fresh[1:] = sorted_keys[1:] != sorted_keys[:-1]
        rank[suffixes] = places[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        ranks.append(rank)
        tied = ~fresh
        tied[:-1] |= tied[1:]
        if not tied.any():
            return order, ranks
        places, suffixes, width = places[tied], suffixes[tied], 2 * width or 1
        sorted_keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + width]
        within = np.argsort(sorted_keys, kind="stable")
        sorted_keys, suffixes = sorted_keys[within], suffixes[within]
        order[places] = suffixes
        rank = rank.copy()


def shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many keys from ``a`` on equal those from ``b`` on; with ``back``, those before them."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        p, q = (a - length - (1 << k), b - length - (1 << k)) if back else (a + length, b + length)
        same = ranks[k][np.maximum(p, 0)] == ranks[k][np.maximum(q, 0)]
        length += (same & (p >= 0)).astype(np.int64) << k
    return length


def next_smaller(values: np.ndarray, step: int, or_equal: bool) -> np.ndarray:
    """For each positive value, the next place in direction ``step`` with a smaller (or equal) one; both ends must be 0."""
    near, seeking = np.arange(len(values)) + step, np.flatnonzero(values)
    while len(seeking):
        at = near[seeking]
        passed = values[at] > values[seeking] if or_equal else values[at] >= values[seeking]
        seeking = seeking[passed]
        near[seeking] = near[at[passed]]
    return near


def repeated_stretches(keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``least`` keys that holds its period twice."""
    order, ranks = block_ranks(keys)
    place = ranks[-1]
    depth = np.zeros(len(keys) + 1, np.int64)  # shared prefix of each suffix and the one before it in the order
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    depth[near] = shared(ranks, order[near - 1], order[near])
    low, high = next_smaller(depth, -1, False)[near], next_smaller(depth, 1, True)[near]
    left = near - low <= high - near
    first, size = np.where(left, low, near), np.minimum(near - low, high - near)
    other, other_end = np.where(left, near, low), np.where(left, high, near)
    total, squares = np.cumsum(size), []
    at = 0
    while at < len(near):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + STEP_SUFFIXES, side="right")))
        own = np.repeat(np.arange(at, stop), size[at:stop])
        suffix = order[first[own] + np.arange(len(own)) - (total[own] - size[own] - (total[at] - size[at]))]
        period = depth[near[own]]
        for start, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            found = place[np.maximum(partner, 0)]
            hit = (partner >= 0) & (found >= other[own]) & (found < other_end[own])
            squares.append(np.stack([start[hit], period[hit]]))
        at = stop
    start, period = np.concatenate(squares, axis=1) if squares else np.empty((2, 0), np.int64)
    end = start + 2 * period
    start = start - shared(ranks, start, start + period, back=True)
    kept = end - start >= least
    start, end, period = start[kept], end[kept], period[kept]
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    # A run is also a run of every multiple of its period that fits twice; the smallest names it.
    fresh = np.ones(len(start), bool)
    fresh[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[fresh], end[fresh], period[fresh]
    by_period = np.lexsort((period, start))
    return start[by_period], end[by_period], period[by_period]


def collapse_repeats(docs: DataFrame, least_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``runs`` and ``kept_text``.

    ``runs`` lists every longest stretch of at least ``least_words`` words that
    repeats its first ``period`` words at least twice: ``start`` (word number from
    0), ``length`` and the smallest ``period``, by start, then period.
    ``kept_text`` has the words that remain when each run keeps only its first
    period, joined by one space.  NULL and empty texts have no words and no
    runs; rows without an id are left out; other columns are not read.
    """

    def find(batches):
        ids, documents, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                documents.append(text.split())
                size += len(documents[-1]) + 1
                if size >= BLOCK_WORDS:
                    yield _collapsed(ids, documents, least_words)
                    ids, documents, size = [], [], 0
        if ids:
            yield _collapsed(ids, documents, least_words)

    return texts(docs, id_col, text_col).mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, kept_text binary")


def _collapsed(ids: list[int], documents: list[list[bytes]], least: int) -> pa.RecordBatch:
    numbers = defaultdict(count(1).__next__)
    lengths = np.array([len(words) for words in documents])
    begins = np.cumsum(lengths + 1) - lengths - 1
    keys = np.zeros(int(lengths.sum()) + len(ids), np.int64)  # 0 ends a document
    for begin, words in zip(begins.tolist(), documents):
        keys[begin : begin + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    keys += np.repeat(np.arange(len(ids)), lengths + 1) * (len(numbers) + 1)
    start, end, period = repeated_stretches(keys, least)
    owner = np.searchsorted(begins, start, side="right") - 1
    kept = list(documents)
    bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
    for i in np.unique(owner).tolist():
        stays = np.ones(lengths[i], bool)
        for run in range(bounds[i], bounds[i + 1]):
            stays[start[run] + period[run] - begins[i] : end[run] - begins[i]] = False
        kept[i] = [documents[i][k] for k in np.flatnonzero(stays).tolist()]
    fields = [pa.array(start - begins[owner], pa.int64()), pa.array(end - start, pa.int64()), pa.array(period, pa.int64())]
    runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), runs, pa.array(map(b" ".join, kept), pa.binary())], ["doc_id", "n_words", "runs", "kept_text"]
    )
