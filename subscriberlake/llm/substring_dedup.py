"""Removal of long passages that repeat across documents.

Windows of consecutive words are spread over buckets by their minimiser, the
least-ranked short shingle inside the window.  Neighbouring windows mostly
share it, so they travel together as one packed run of words.  Each bucket
sorts its windows, compares equal ones byte by byte, and reports those that an
earlier document (smaller id) also has.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .spans import SpanHasher, frequent_cells, inside, ranked, word_blocks, word_bounds
from .support import texts

MINIMISER_WORDS = 5
FLUSH_BYTES = 48 << 20
REPEATS = "doc_id long, first_word long, end_word long"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done, least = 1, values
    while done * 2 <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - done :]) if width > done else least


def packed_runs(pieces, data: bytes, hasher: SpanHasher, hot: np.ndarray, window: int, short: int):
    """Runs of windows with one minimiser: (minimiser, doc_id, first word, packed words)."""
    start, end = word_bounds(data)
    valid = inside(pieces, window, len(start))
    if not valid.any():
        return
    shingles = hasher.spans(hasher.prefix(data), start[: len(start) - short + 1], end[short - 1 :])
    least = sliding_minimum(ranked(shingles, hot), window - short + 1)
    valid = valid[: len(least)]
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[1:] != least[:-1]) | ~valid[:-1]
    first = np.flatnonzero(valid & fresh)
    stops = np.flatnonzero(np.append(fresh[1:] | ~valid[1:], True) & valid)
    offsets = np.cumsum([0] + [p[2] for p in pieces])
    piece = np.searchsorted(offsets, first, side="right") - 1
    for key, p, word, a, b in zip(
        least[first].tolist(), piece.tolist(), (first - offsets[piece]).tolist(), start[first].tolist(), end[stops + window - 1].tolist()
    ):
        yield key, pieces[p][0], pieces[p][1] + word, data[a:b]


def pack(rows: list[tuple[int, int, bytes]]) -> bytes:
    """(doc_id, first word, packed words) rows as one compressed string."""
    ids = np.array([r[0] for r in rows], np.int64)
    words = np.array([r[1] for r in rows], np.int64)
    raw = len(rows).to_bytes(8, "little") + ids.tobytes() + words.tobytes() + b"\n".join(r[2] for r in rows)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    n = int.from_bytes(raw[:8], "little")
    return np.frombuffer(raw, np.int64, n, 8), np.frombuffer(raw, np.int64, n, 8 + 8 * n), raw[8 + 16 * n :]


def earlier_windows(ids: np.ndarray, runs: list[bytes], window: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start in a document with a smaller id, as (run, window in the run).

    ``ids`` must ascend.  Windows are sorted by hash; windows with one hash are
    compared byte by byte, neighbours in one go.
    """
    hashes, begins, ends, owners, places, base = [], [], [], [], [], 0
    block, size = 0, 0
    for i, run in enumerate(runs):
        size += len(run) + 1
        if size >= 1 << 21 or i == len(runs) - 1:
            data = b"\n".join(runs[block : i + 1])
            start, end = word_bounds(data)
            counts = np.array([r.count(b" ") + 1 for r in runs[block : i + 1]])
            own = np.flatnonzero(np.repeat(np.cumsum(counts), counts) - np.arange(len(start)) >= window)
            hashes.append(hasher.spans(hasher.prefix(data), start[own], end[own + window - 1]))
            begins.append(start[own] + base)
            ends.append(end[own + window - 1] + base)
            run_of = np.repeat(np.arange(len(counts)), counts)[own]
            owners.append(run_of + block)
            places.append(own - (np.cumsum(counts) - counts)[run_of])
            base += len(data) + 1
            block, size = i + 1, 0
    data = b"\n".join(runs)
    hashes, begins, ends, owners, places = map(np.concatenate, (hashes, begins, ends, owners, places))
    order = np.argsort(hashes, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = hashes[order[1:]] != hashes[order[:-1]]
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    later = np.flatnonzero(ids[owners] > ids[owners[leader]])
    if not len(later):
        return owners[later], places[later]
    leads = leader[later]
    breaks = np.ones(len(later), bool)
    breaks[1:] = (np.diff(later) != 1) | (np.diff(leads) != 1) | (np.diff(owners[later]) != 0) | (np.diff(owners[leads]) != 0)
    a, b = np.flatnonzero(breaks), np.flatnonzero(np.append(breaks[1:], True))
    same = all(
        data[p:q] == data[r:s]
        for p, q, r, s in zip(begins[later[a]].tolist(), ends[later[b]].tolist(), begins[leads[a]].tolist(), ends[leads[b]].tolist())
    )
    if not same:  # different windows with one hash: group them by their words
        least: dict[bytes, int] = {}
        kept = []
        for i in range(len(begins)):
            if least.setdefault(data[begins[i] : ends[i]], int(ids[owners[i]])) < ids[owners[i]]:
                kept.append(i)
        later = np.array(kept, np.int64)
    return owners[later], places[later]


def repeated_passages(docs: DataFrame, window: int = 50, bucket_windows: int = 300_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word ranges (``doc_id``, ``first_word``, ``end_word``) covered by windows that an earlier document also has.

    Copies of a run that meet in one task are settled there, so a bucket
    receives each distinct run at most once a task, however many documents
    repeat it.  Ranges may overlap.
    """
    source = texts(docs, id_col, text_col)
    short = min(MINIMISER_WORDS, window)
    hot = frequent_cells(source, short)
    size = source.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, size // (6 * bucket_windows))

    def spread(batches):
        hasher = SpanHasher()
        runs: dict[bytes, list[int]] = {}
        settled: list[tuple[int, int, int]] = []
        held = 0

        def flush():
            by_bucket = defaultdict(list)
            for run, (bucket, doc_id, *firsts) in runs.items():
                by_bucket[bucket] += [(doc_id, first, run) for first in firsts]
            keys, packed = list(by_bucket), [pack(rows) for rows in by_bucket.values()]
            ids, first, end = zip(*settled) if settled else ((), (), ())
            n, m = len(keys), len(settled)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys + [i % buckets for i in ids], pa.int64()),
                    pa.array(packed + [None] * m, pa.binary()),
                    pa.array([None] * n + list(ids), pa.int64()),
                    pa.array([None] * n + list(first), pa.int64()),
                    pa.array([None] * n + list(end), pa.int64()),
                ],
                ["bucket", "packed", "doc_id", "first_word", "end_word"],
            )
            runs.clear()
            settled.clear()

        for pieces, data in word_blocks(batches, window - 1):
            for key, doc_id, first, run in packed_runs(pieces, data, hasher, hot, window, short):
                known = runs.get(run)
                if known is None:
                    runs[run] = [key % buckets, doc_id, first]
                    held += len(run)
                elif known[1] == doc_id:
                    known.append(first)
                else:
                    words = run.count(b" ") + 1
                    if known[1] < doc_id:
                        settled.append((doc_id, first, first + words))
                    else:
                        settled += [(known[1], word, word + words) for word in known[2:]]
                        known[1:] = [doc_id, first]
            if held >= FLUSH_BYTES:
                yield from flush()
                held = 0
        yield from flush()

    def settle(table: pa.Table) -> pa.Table:
        done = table.filter(pa.compute.is_null(table["packed"])).select(["doc_id", "first_word", "end_word"])
        parts = [unpack(x) for x in table["packed"].drop_null().to_pylist()]
        if not parts:
            return done
        ids = np.concatenate([p[0] for p in parts])
        words = np.concatenate([p[1] for p in parts])
        runs = [run for p in parts for run in p[2].split(b"\n")]
        order = np.argsort(ids, kind="stable")
        ids, words, runs = ids[order], words[order], [runs[i] for i in order.tolist()]
        run, place = earlier_windows(ids, runs, window, SpanHasher())
        order = np.lexsort((place, run))
        run, place = run[order], place[order]
        breaks = np.ones(len(run), bool)
        breaks[1:] = (np.diff(run) != 0) | (np.diff(place) != 1)
        a, b = np.flatnonzero(breaks), np.flatnonzero(np.append(breaks[1:], True)[: len(run)])
        found = pa.table(
            {"doc_id": ids[run[a]], "first_word": words[run[a]] + place[a], "end_word": words[run[a]] + place[b] + window},
            schema=done.schema,
        )
        return pa.concat_tables([done, found])

    runs = source.mapInArrow(spread, f"bucket long, packed binary, {REPEATS}")
    return runs.groupBy("bucket").applyInArrow(settle, REPEATS)


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes when a window of ``window`` consecutive words covers it whose
    words also start in a document with a smaller id; windows are judged on
    the given texts.  Kept words are joined by one space.  Empty and NULL texts
    have no words and an empty kept text; repeats inside one document stay.
    """
    ranges = (
        repeated_passages(docs, window, id_col=id_col, text_col=text_col)
        .groupBy("doc_id")
        .agg(F.collect_list("first_word").alias("firsts"), F.collect_list("end_word").alias("ends"))
    )

    def cut(batches):
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, firsts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = text.split()
                totals.append(len(words))
                if firsts:
                    rest, at = [], 0
                    for first, end in sorted(zip(firsts, ends)):
                        if first > at:
                            rest += words[at:first]
                        at = max(at, end)
                    words = rest + words[at:]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    cut_texts = texts(docs, id_col, text_col).join(ranges, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text binary")
    return cut_texts.withColumn("kept_text", F.col("kept_text").cast("string"))
