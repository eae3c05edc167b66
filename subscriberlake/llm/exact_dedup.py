"""Exact deduplication by distributed radix partitioning, most significant bytes first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from .support import stored, texts


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_bytes: int = 64, growth: int = 16) -> DataFrame:
    """Documents that share their whole text with another: ``doc_id``, ``keep_id``, ``group_size``.

    All documents start in one group.  Each round splits every group by the
    next bytes of its texts, and a document leaves once it is alone; those
    whose text has ended together are equal.  Texts are compared byte by byte,
    without a digest.  A round looks at ``growth`` times as many bytes as the
    one before, so even very long equal texts need few rounds.  Counting
    combines on the map side, which keeps large groups of copies cheap.

    Of equal texts the largest id stays (``keep_id``).  NULL counts as empty.
    """
    state = texts(docs, id_col, text_col).select("doc_id", F.lit(0).cast("long").alias("group"), F.col("text").alias("rest"))
    found, width = [], first_bytes
    while True:
        state = state.withColumns({"digit": F.expr(f"substring(rest, 1, {width})"), "ended": F.length("rest") <= width})
        keys = ["group", "digit", "ended"]
        shared = state.groupBy(keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
        left = stored(
            state.join(shared, keys).select(
                "doc_id", "keep_id", "group_size", "ended", F.expr(f"CASE WHEN NOT ended THEN substring(rest, {width + 1}) END").alias("rest")
            ),
            "radix-round",
        )
        found.append(left.where("ended").select("doc_id", "keep_id", "group_size"))
        if left.where("NOT ended").isEmpty():
            return reduce(DataFrame.unionByName, found)
        state = left.where("NOT ended").select("doc_id", F.col("keep_id").alias("group"), "rest")
        width *= growth


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``; a text without a copy keeps itself."""
    copies = exact_copies(docs, id_col, text_col)
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"))
    return ids.join(copies, "doc_id", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
