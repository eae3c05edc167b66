"""Packing of tokenised documents into sequences of bounded length by vector best fit."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .bpe import byte_characters
from .support import stored, texts

# How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern matcher runs out of memory on very long white space, so such texts take a slower way.
LONG_SPACE = re.compile(r"\s{10000}")
# Pieces packed together by one task.
GROUP_PIECES = 100_000


class TextTokenizer:
    """Token ids of whole texts by a tokenizer file with a byte-level vocabulary whose ids follow the merge order."""

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary, self.slow = vocabulary, None
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        byte = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a special token's text becomes that token."""
        if len(text) >= 10_000 and LONG_SPACE.search(text):
            return self._slow_ids(text)
        parts = self.specials.split(text) if self.specials else [text]
        return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self.encoding.encode_to_numpy(p).astype("<u4").tobytes() for p in parts)

    def _slow_ids(self, text: str) -> bytes:
        from tokenizers import Tokenizer

        self.slow = self.slow or Tokenizer.from_str(self.vocabulary)
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float], rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.

    A piece needs (its tokens, 1 document, its tokens squared) of what a
    sequence has left of ``capacity``.  Longest pieces go first.  Of the
    sequences that have room in every dimension, ``rule`` takes the one with
    the smallest weighted norm of what would be left (``"norm"``) or the
    largest weighted dot product of need and room (``"dot"``).  Pieces of one
    length are placed in one step, each sequence taking as many as fit.
    """
    limit, weights = np.array(capacity, np.int64), np.array(weights)
    room = np.empty((0, 3), np.int64)
    names = np.empty(0, np.int64)  # numbers of the sequences in room
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    stops = np.flatnonzero(np.diff(lengths[order], append=-1))
    opened = start = 0
    for stop in (stops + 1).tolist():
        own, length = order[start:stop], int(lengths[order[start]])
        need = np.array([length, 1, length * length], np.int64)
        if (need > limit).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity {capacity}")
        fits = np.flatnonzero((room >= need).all(1))
        left = (room[fits] - need) / limit
        score = (weights * left * left).sum(1) if rule == "norm" else -(weights * (room[fits] / limit) * (need / limit)).sum(1)
        fits = fits[np.argsort(score, kind="stable")]
        many = (room[fits] // need).min(1)
        before = np.cumsum(many) - many
        many = np.clip(len(own) - before, 0, many)
        each = int((limit // need).min())
        fresh = -(-(len(own) - int(many.sum())) // each)
        room = np.concatenate([room, np.tile(limit, (fresh, 1))])
        names = np.concatenate([names, np.arange(opened, opened + fresh)])
        opened += fresh
        fits = np.concatenate([fits, np.arange(len(room) - fresh, len(room))])
        many = np.concatenate([many, np.clip(len(own) - int(many.sum()) - each * np.arange(fresh), 0, each)])
        place = np.repeat(fits, many)
        sequence[own] = names[place]
        offset[own] = limit[0] - room[place, 0] + length * (np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many))
        room[fits] -= many[:, None] * need
        kept = (room > 0).all(1)
        room, names = room[kept], names[kept]
        start = stop
    return sequence, offset


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every document, each closed by ``end_id``.

    A document longer than ``tokens`` is cut into pieces of that length; the first piece takes the remainder.
    """

    def cut(batches):
        tokenizer = TextTokenizer(vocabulary)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, ids = doc_id.as_py(), tokenizer.ids(str(text.as_buffer(), "utf-8", "replace")) + end
                total = len(ids) // 4
                at, stop = 0, total % tokens or tokens
                piece = 0
                while at < total:
                    rows.append((doc_id, piece, at, stop - at, ids[4 * at : 4 * stop]))
                    at, stop, piece = stop, stop + tokens, piece + 1
                if len(rows) >= 2000:
                    yield _pieces(rows)
                    rows = []
            if rows:
                yield _pieces(rows)

    return texts(docs, id_col, text_col).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of their ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack(
    pieces: DataFrame,
    tokens: int,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A sequence holds at most ``tokens`` tokens, ``documents`` pieces and an
    attention cost (sum of squared lengths) of ``attention``; None sets the limit
    that ``tokens`` implies.  What is left of all three decides where a piece
    goes, each by its weight.  Pieces are dealt at random into groups of about ``group_pieces``, which are
    packed side by side; each group leaves at most a few sequences part empty.
    """
    capacity = (tokens, documents or tokens, attention or tokens * tokens)
    pieces = stored(pieces, "token-pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    fields = [f for f in pieces.schema if f.name not in ("sequence_id", "offset")]
    names = [f.name for f in fields]

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), capacity, weights, rule)
        group = table["group"].to_numpy()
        return table.select(names).append_column("sequence_id", pa.array(group << 32 | sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["sequence_id long", "offset long"])
    return (
        pieces.select(*names, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInArrow(place, schema)
    )
