"""Erasing subscribers from tables, messages and uploaded files.

A subscriber's key is 32 hexadecimal digits.  A text holds a key when the key
is a whole run of hexadecimal digits in it, in upper or lower case, so keys
are also found in malformed messages and in file lines that no reader accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

KEY_RUN = r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32}(?![0-9A-Fa-f])"


def texts_with_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The distinct texts of ``column`` that hold one of ``keys`` (column ``key``, lower case): key, text, n rows with this text."""
    texts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    runs = F.regexp_extract_all("text", F.lit(KEY_RUN), F.lit(0))
    found = F.explode(F.array_distinct(F.transform(runs, lambda run: F.lower(run))))
    return texts.select("text", "n", found.alias("key")).join(keys, "key", "left_semi")


def erased_counts(held: DataFrame, table: str) -> DataFrame:
    """One row for the result of ``texts_with_keys``: table_name, subscribers (distinct keys), erased (rows)."""
    keys = held.select("key", F.lit(0).cast("long").alias("n")).distinct()
    texts = held.select("text", "n").distinct().select(F.lit(None).cast("string").alias("key"), "n")
    counts = keys.union(texts).agg(F.count("key").alias("subscribers"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("erased"))
    return counts.select(F.lit(table).alias("table_name"), "subscribers", "erased")


def without_texts(rows: DataFrame, column: str, held: DataFrame) -> DataFrame:
    """The rows whose ``column`` is none of the held texts; NULL stays."""
    return rows.join(held.select(F.col("text").alias("_held")), F.col(column) == F.col("_held"), "left_anti")


def file_lines(files: DataFrame) -> DataFrame:
    """The lines of each file's ``content``: object_key, pos, line."""
    return files.select("object_key", F.posexplode(F.split("content", "\n")).alias("pos", "line"))


def without_lines(files: DataFrame, held: DataFrame) -> DataFrame:
    """All files, without the lines that are held texts; other lines and untouched files stay as they are.

    ``object_key`` names one file.  Only files that lose a line are put together again.
    """
    lines = file_lines(files)
    touched = lines.join(held, F.col("line") == F.col("text"), "left_semi").select("object_key").distinct()
    kept = without_texts(lines.join(touched, "object_key", "left_semi"), "line", held)
    ordered = F.sort_array(F.collect_list(F.struct("pos", "line")))
    rebuilt = kept.groupBy("object_key").agg(F.array_join(ordered["line"], "\n").alias("_rest"))
    contents = touched.join(rebuilt, "object_key", "left").select("object_key", F.coalesce("_rest", F.lit("")).alias("_rest"))
    return files.join(contents, "object_key", "left").select(
        *[F.coalesce("_rest", c).alias(c) if c == "content" else F.col(c) for c in files.columns]
    )
