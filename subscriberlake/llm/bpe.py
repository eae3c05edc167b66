"""Byte-pair encoding and decoding of whole texts with a pair occurrence index.

The words that a task has not seen yet are laid out side by side as symbols.
An index maps each adjacent pair that the vocabulary can merge to all its
positions.  Merges are applied in ascending rank, each at all its positions at
once, and only the pairs next to a merge enter the index anew.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .support import texts

# Unicode's White_Space characters.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CACHED_WORDS = 250_000


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairIndexEncoder:
    """Encodes and decodes as a vocabulary file with byte-level pieces and word ends prescribes."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([ids[c] for c in byte_characters()], np.int64)
        self.final = np.array([ids[c + suffix] for c in byte_characters()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}"))
        self.chunks = re.compile(f"[^{WHITE_SPACE}]+")
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 for none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Symbols of each word after all merges."""
        data = np.frombuffer(b"".join(words), np.uint8)
        stop = np.cumsum([len(w) for w in words])
        symbol = self.inner[data]
        symbol[stop - 1] = self.final[data[stop - 1]]
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[stop - 1], before[np.concatenate([[0], stop[:-1]])] = -1, -1
        alive = np.ones(len(data), bool)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            rank = self.rank(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(rank)) + 1, [len(at)]]).tolist() if len(at) else []
            for i, j in zip(cuts, cuts[1:]):
                r, part = int(rank[i]), at[i:j]
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(active, r)
                positions[r].append(part)

        enter(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            found = positions.pop(r)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            a, b = self.left[r], self.right[r]
            at = at[alive[at] & (symbol[at] == a) & (after[at] >= 0)]
            at = at[symbol[after[at]] == b]
            if a == b and len(at) > 1:  # of overlapping pairs the left one merges
                kept, used = [], -1
                for i in np.sort(at).tolist():
                    if i != used:
                        kept.append(i)
                        used = int(after[i])
                at = np.array(kept)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], alive[gone], after[at] = self.made[r], False, after[gone]
            more = at[after[at] >= 0]
            before[after[more]] = more
            left = before[at]
            enter(np.unique(np.concatenate([left[left >= 0], more])))
        done = symbol[alive]
        return np.split(done, np.cumsum(np.add.reduceat(alive, np.concatenate([[0], stop[:-1]])))[:-1])

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text between white space that are not known yet."""
        parts, words = {}, {}
        for chunk in chunks:
            own = parts[chunk] = []
            for piece in self.specials.split(chunk) if self.specials else [chunk]:
                if piece in self.special:
                    own.append(piece)
                else:
                    plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                    own += [w.encode() for w in self.split.findall(plain)]
            words.update(dict.fromkeys(w for w in own if isinstance(w, bytes)))
        if words:
            words = {w: s.astype("<u4").tobytes() for w, s in zip(words, self.merge(list(words)))}
        for chunk, own in parts.items():
            self.known[chunk] = b"".join(words[w] if isinstance(w, bytes) else self.special[w].to_bytes(4, "little") for w in own)

    def encode(self, text_block: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [self.chunks.findall(t) for t in text_block]
        fresh = set().union(*split).difference(self.known)
        if fresh:
            self.learn(fresh)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]


def piece_texts(vocabulary: str) -> np.ndarray:
    """The text of each id's piece."""
    spec = json.loads(vocabulary)
    pieces = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return np.array([pieces.get(i, "") for i in range(max(pieces) + 1)], object)


def _by_bytes(batch: pa.RecordBatch, column: int, limit: int):
    """The rows of a batch in runs of about ``limit`` bytes."""
    sizes = pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        total += size
        if total >= limit or i == len(sizes) - 1:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the JSON text of a tokenizer file.  A NULL text has no tokens.
    """

    def run(batches):
        encoder = PairIndexEncoder(vocabulary)
        for batch in batches:
            for part in _by_bytes(batch, 1, 2 << 20):
                ids = encoder.encode([str(t, "utf-8", "replace") for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the pieces of ``ids`` joined by blanks, to the rows of ``encode``."""

    def run(batches):
        pieces = piece_texts(vocabulary)
        for batch in batches:
            for part in _by_bytes(batch, 1, 1 << 20):
                decoded = [" ".join(pieces[np.frombuffer(x, "<u4")].tolist()) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")
