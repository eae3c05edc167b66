"""One function per text, page and vector job; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import work_dir
from . import bpe, exact_dedup, neighbours, ngram_join, packing, personal_data, quality, sharding, substring_dedup, warc

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 64 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(file: str) -> str:
    """A tokenizer file's text from the folder that ``TOKENIZER_DIR`` names; jobs carry it to the executors."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


def fresh_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document after removing 50-word passages that an earlier document has, with a digest of the kept words."""
    kept = substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    return packing.pack(packing.checksums(pieces), SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail addresses, IP addresses, card and telephone numbers of each document: counts and positions."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = {k})) AS BIGINT) AS n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written("base"), 256).alias("base_sha256"), personal_data.written("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC files and report each page's record as read back."""
    path = fresh_folder(spark, "archives")
    captured = warc.captured_pages(table(spark, data_dir, "pages"))
    warc.write_archives(captured, warc.mark_revisits(captured), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path).drop("payload"), columns=("payload_bytes",))
    return records.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_number("refers_to").alias("refers_to")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards of at most 64 MiB of text and report each document's shard as read back."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    size = "coalesce(octet_length(text), 0)"
    shards = sharding.write_shards(docs, fresh_folder(spark, "shards"), SHARD_BYTES, ["doc_id"], size)
    return shards.select("doc_id", "shard", F.expr(size).cast("long").alias("text_bytes"), "shard_bytes")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a Jaccard similarity of at least 80 %."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, the one that stays, and a digest of the text."""
    docs = table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return exact_dedup.exact_groups(docs).join(digests, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, table(spark, data_dir, "labels").where(~quality.held_out()))
    scored = docs.select("doc_id", quality.held_out().alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with a lower-case word vocabulary and decoded again, as counts and digests."""
    words = vocabulary("word_bpe_49k.json")
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), words), words)
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
