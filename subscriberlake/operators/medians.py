"""Exact medians of groups of any size.

A built-in median keeps all values of a group in one task's memory.  Here the
values of a group are first counted in narrow slices; only the slice that
holds the middle is then ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Slices for each doubling of the value: each spans about one percent of its values' size.
SLICES = 64


def grouped_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of the positive column ``value`` for each group of ``keys`` (NULL is a key of its own).

    Columns: the keys, ``rows`` (the group's size) and ``median``; for an even
    number of rows that is the mean of the two middle values.
    """
    amounts = rows.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    amounts = amounts.withColumn("_slice", F.floor(F.log2("_value") * SLICES))
    slices = amounts.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slices.withColumn("_upto", F.sum("_n").over(running)).withColumn("_rows", F.sum("_n").over(group))
    # The middle ranks are the same number in a group of odd size.
    holds_middle = F.expr("_upto >= (_rows + 1) div 2 AND _upto - _n < _rows div 2 + 1")
    middle = placed.where(holds_middle).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_middle"), (F.col("_upto") - F.col("_n")).alias("_before"), "_rows"
    )
    same = F.col("_slice") == F.col("_middle")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    inside = Window.partitionBy(*keys, "_slice").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = amounts.join(middle, same).withColumn("_upto", F.col("_before") + F.sum("_n").over(inside))
    return ranked.where(holds_middle).groupBy(*keys).agg(
        F.first("_rows").alias("rows"), ((F.min("_value") + F.max("_value")) / 2).alias("median")
    )
