"""Prepares a document corpus for training, from raw documents to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again as the next one's ``docs``.  All but the last return the
columns of ``documents``.  Rows without a ``doc_id`` pass the filters and are
left out of the sequences.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from subscriberlake.llm.exact_dedup import exact_copies
from subscriberlake.llm.ngram_join import near_duplicates
from subscriberlake.llm.packing import pack, token_pieces
from subscriberlake.llm.personal_data import personal_data, redact
from subscriberlake.llm.quality import fit_quality_model, held_out, quality_score
from subscriberlake.llm.queries import SEQUENCE_TOKENS, table, vocabulary
from subscriberlake.llm.support import stored

LEAST_QUALITY = 0.5


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return docs.where(quality_score(model) >= LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return docs.join(exact_copies(docs).where("doc_id <> keep_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    return redact(docs, personal_data(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids and their places in sequences of at most 2048 tokens."""
    pieces = token_pieces(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    return pack(pieces, SEQUENCE_TOKENS, group_pieces=10_000)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
