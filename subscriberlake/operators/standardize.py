"""Gender repair applied to tables.

Fuzzy rules are scored once per distinct raw value; the resulting small
mapping is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.gender import FuzzyVocabulary, fuzzy_label_udf, prefix_label
from .lookup import size_checked


def label_mapping(df: DataFrame, column: str, vocabulary: FuzzyVocabulary) -> DataFrame:
    """One row per distinct non-NULL value of ``column``: ``raw``, ``label``."""
    distinct = df.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", fuzzy_label_udf(vocabulary)(F.col("raw")).alias("label"))


def with_fuzzy_label(df: DataFrame, column: str, vocabulary: FuzzyVocabulary, output: str | None = None) -> DataFrame:
    """Replace (or add as ``output``) ``column`` with its fuzzy label; NULL maps to the vocabulary default."""
    output = output or column
    mapping = size_checked(label_mapping(df, column, vocabulary))
    joined = df.join(mapping, df[column] == mapping["raw"], "left")
    default = F.lit(vocabulary.default).cast("string")
    label = F.when(F.col(column).isNull(), default).otherwise(F.col("label"))
    cols = [label.alias(output) if c == output else F.col(c) for c in df.columns]
    if output not in df.columns:
        cols.append(label.alias(output))
    return joined.select(*cols)


def with_prefix_label(df: DataFrame, column: str = "gender") -> DataFrame:
    return df.withColumn(column, prefix_label(F.col(column)))


def label_distinct(col, vocabulary: FuzzyVocabulary):
    """Fuzzy label of a column that already holds distinct values (no join needed)."""
    return F.when(col.isNull(), F.lit(vocabulary.default).cast("string")).otherwise(fuzzy_label_udf(vocabulary)(col))


def fuzzy_threshold_report(crm: DataFrame, vocabulary: FuzzyVocabulary) -> DataFrame:
    """Each distinct raw gender, its cleaned label, its rows and the rows of its label.

    Columns: raw_gender, cleaned_gender, row_count, label_rows.
    """
    counts = crm.groupBy(F.col("gender").alias("raw_gender")).agg(F.count(F.lit(1)).alias("row_count"))
    labelled = counts.withColumn("cleaned_gender", label_distinct(F.col("raw_gender"), vocabulary))
    totals = labelled.groupBy(F.col("cleaned_gender").alias("_label")).agg(F.sum("row_count").alias("label_rows"))
    # One row per label of the vocabulary plus NULL: a fixed, tiny size.
    joined = labelled.join(F.broadcast(totals), labelled["cleaned_gender"].eqNullSafe(totals["_label"]), "left")
    return joined.select("raw_gender", "cleaned_gender", "row_count", "label_rows")


def standardize_synonyms(crm: DataFrame, vocabulary: FuzzyVocabulary) -> DataFrame:
    """Each distinct raw gender with its synonym label and its number of rows.

    Columns: raw_gender, label, row_count.
    """
    counts = crm.groupBy(F.col("gender").alias("raw_gender")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_gender", label_distinct(F.col("raw_gender"), vocabulary).alias("label"), "row_count")
