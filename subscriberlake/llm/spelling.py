"""Grouping of rare spellings with the frequent word they differ from by one letter.

Every letter is hashed to one of a few symbols.  Two words that are one edit
apart then have reduced words that are at most one edit apart, and a reduced
word has few such neighbours.  All of them are generated and looked up among
the reduced words of the vocabulary, and the words behind a hit are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .support import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "01234567"


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for the frequent enough runs of letters in all texts; only A-Z is lower-cased."""
    runs = F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).where(F.char_length("run") >= least_letters)
    return words.select(F.translate("run", UPPER, LOWER).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def reduced(word: str, symbols: str = SYMBOLS) -> Column:
    """The word with each letter replaced by the symbol that it hashes to."""
    letters = F.regexp_extract_all(word, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(letters, lambda c: F.substr(F.lit(symbols), F.pmod(F.xxhash64(c), F.lit(len(symbols))) + 1, F.lit(1))), "")


def one_edit_away(word: str, symbols: str = SYMBOLS) -> Column:
    """Hashes of the word itself and of everything that one inserted, deleted or replaced symbol makes of it."""
    length = F.char_length(word)
    every = F.array(*map(F.lit, symbols))

    def head(i: Column) -> Column:
        return F.substr(F.col(word), F.lit(1), i - 1)

    replaced = F.flatten(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(every, lambda s: F.xxhash64(F.concat(head(i), s, F.substr(F.col(word), i + 1))))))
    inserted = F.flatten(F.transform(F.sequence(F.lit(1), length + 1), lambda i: F.transform(every, lambda s: F.xxhash64(F.concat(head(i), s, F.substr(F.col(word), i))))))
    deleted = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(F.concat(head(i), F.substr(F.col(word), i + 1))))
    return F.array_distinct(F.concat(replaced, inserted, deleted))


def near_words(words: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of words that differ by exactly one letter.

    ``words`` has distinct non-empty values of ``word`` and their count ``n``.
    """
    known = words.select("word", "n", reduced("word", symbols).alias("reduced")).withColumn("key", F.xxhash64("reduced"))
    keys = known.select("reduced", "key").distinct()
    found = keys.select("key", F.explode(one_edit_away("reduced", symbols)).alias("near_key"))
    hits = found.join(keys.select(F.col("key").alias("near_key")).distinct().hint("shuffle_hash"), "near_key").distinct()
    near = known.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = known.select("key", "word").join(hits, "key").join(near, "near_key")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_forms(words: DataFrame, ratio: int = 5, symbols: str = SYMBOLS) -> DataFrame:
    """The distinct ``word`` rows of ``words`` with ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``n_near`` counts the words one letter away.  The most frequent of them (the
    first in code-point order on ties) is the word's ``form`` if it occurs at
    least ``ratio`` times as often as the word; otherwise ``form`` and ``form_n``
    are NULL.  ``root`` follows the forms to the last one.  Words that are NULL
    or empty are left out.
    """
    words = stored(words.where("word <> ''").select("word", "n"), "word-counts")
    best = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    # A form has a form of its own at times.  Each round doubles how far a word looks along its chain.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return forms.join(links.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
