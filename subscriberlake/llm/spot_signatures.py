"""Fingerprints of texts from the content words that follow very common words.

Common words (articles, forms of "to be", prepositions, punctuation) stand all
over running text and hardly at all in menus and other boilerplate.  After each
of them, the next content words form a chain; the set of a text's chains is
its fingerprint.  Two texts are as alike as the share of chains they have in
common, and the sizes of their sets bound that share before any chain is compared.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

# Very common words of English, German, French and Spanish, and punctuation marks.
ANCHORS = tuple(
    "the a an is are was were to of in and that "
    "der die das ein eine ist war und von zu den "
    "le la les un une est et de des du "
    "el los las una es y en que del "
    ". , ; : | - ! ?".split()
)
TOKEN = re.compile(r"\w+|[^\w\s]")
CHAIN_WORDS = 2
# A chain is written as this many hexadecimal digits.
DIGITS = 12
# Text handled in one step, and tokens remembered at a time; both bound a task's memory.
BLOCK_BYTES = 1 << 21
MOST_TOKENS = 1 << 18


class TokenNumbers(dict):
    """A number for every token met, anchors first, and a 64-bit value for each that is the same in every task."""

    def __init__(self, anchors: tuple[str, ...]):
        super().__init__({token: i for i, token in enumerate(["", *anchors])})
        self.anchors = len(self)
        self.values = [0] * self.anchors

    def __missing__(self, token: str) -> int:
        from xxhash import xxh64_intdigest

        self[token] = number = len(self)
        self.values.append(xxh64_intdigest(token.encode("utf-8", "surrogatepass")))
        return number


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(29))


def _chains(texts: list[str], numbers: TokenNumbers, chain_words: int) -> list[str]:
    """Fingerprints of a block of texts."""
    tokens = [TOKEN.findall(text.lower()) for text in texts]
    # The empty token before each text is an anchor, so that a text without common words still has a chain.
    lengths = np.array([len(t) + 1 for t in tokens])
    begins = np.cumsum(lengths) - lengths
    found = np.zeros(int(lengths.sum()), np.int64)
    for begin, own in zip(begins.tolist(), tokens):
        found[begin + 1 : begin + 1 + len(own)] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
    is_anchor = found < numbers.anchors
    before = np.cumsum(~is_anchor)  # content words up to each token
    content = np.append(np.array(numbers.values, np.uint64)[found[~is_anchor]], np.zeros(chain_words, np.uint64))
    place = np.flatnonzero(is_anchor)
    owner = np.repeat(np.arange(len(texts)), lengths)[place]
    first, stop = before[place], before[begins + lengths - 1][owner]
    fresh = np.ones(len(first), bool)
    fresh[1:] = (first[1:] != first[:-1]) | (owner[1:] != owner[:-1])  # anchors in a row share their chain
    fresh &= first < stop
    owner, first, stop = owner[fresh], first[fresh], stop[fresh]
    chain = np.zeros(len(first), np.uint64)
    for step in range(chain_words):
        chain = _mixed(chain + np.where(first + step < stop, content[first + step], np.uint64(0)))
    chain >>= np.uint64(64 - 4 * DIGITS)
    order = np.lexsort((chain, owner))
    owner, chain = owner[order], chain[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (chain[1:] != chain[:-1])
    owner, chain = owner[fresh], chain[fresh]
    written = chain.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2 :].tobytes().hex()
    bounds = (np.searchsorted(owner, np.arange(len(texts) + 1)) * DIGITS).tolist()
    return [written[a:b] for a, b in zip(bounds, bounds[1:])]


def with_fingerprints(frame: DataFrame, *text_cols: str, anchors: tuple[str, ...] = ANCHORS, chain_words: int = CHAIN_WORDS) -> DataFrame:
    """The rows of ``frame`` with each of ``text_cols`` replaced by the fingerprint of its whole text.

    A fingerprint has the sorted distinct chains of the text, each as 12
    hexadecimal digits, one after the other.  A chain is the next
    ``chain_words`` content words after an anchor or the start of the text, fewer
    at its end; upper and lower case are the same.  A NULL text, an empty one and
    one of common words only have an empty fingerprint.  Texts that neighbouring
    rows share are read once.
    """

    names = frame.columns

    def mark(batches):
        numbers = TokenNumbers(anchors)
        for batch in batches:
            sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in text_cols)
            blocks = np.cumsum(sizes) // BLOCK_BYTES
            stops = [*(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
            for start, stop in zip([0, *stops], stops):
                rows = batch.slice(start, stop - start)
                if len(numbers) > MOST_TOKENS:
                    numbers = TokenNumbers(anchors)
                columns = {c: [text or "" for text in rows.column(c).to_pylist()] for c in text_cols}
                distinct = list(dict.fromkeys(text for own in columns.values() for text in own))
                marks = dict(zip(distinct, _chains(distinct, numbers, chain_words)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([marks[t] for t in columns[c]], pa.string()) if c in columns else rows.column(c) for c in names], names
                )

    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in text_cols else f.dataType) for f in frame.schema])
    return frame.mapInArrow(mark, schema)


def likeness(one: Column | str, other: Column | str, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, or 0 where it is below ``least``.

    Sets whose sizes alone keep them below ``least`` are not compared.  Equal
    fingerprints have likeness 1, also empty ones.
    """

    @F.pandas_udf("double")
    def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_jaccard(x, y, least) for x, y in zip(a, b)], dtype=float)

    return jaccard(one, other)


def _jaccard(one: str, other: str, least: float) -> float:
    if one == other:
        return 1.0
    small, large = sorted((len(one) // DIGITS, len(other) // DIGITS))
    if small == 0 or small < least * large:
        return 0.0
    chains = np.frombuffer((one + other).encode(), f"S{DIGITS}")
    both = len(chains) - len(np.unique(chains))
    found = both / (len(chains) - both)
    return found if found >= least else 0.0
