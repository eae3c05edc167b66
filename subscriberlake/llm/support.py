"""Small helpers shared by the text operators."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/text-jobs/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now, not when the driver next happens to collect garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes; a NULL text is empty, a row without an id is left out."""
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a table of a few numbers a row, marked for broadcast if it has at most ``rows`` rows; otherwise joins shuffle it."""
    df = stored(df, "small-side")
    return F.broadcast(df) if df.count() <= rows else df
