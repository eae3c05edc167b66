"""Document collections stored as JSON lines.

A collection is a folder of JSON-lines files, one flat document per line
with a generated ``_id``.  NULL fields are written as ``null`` rather than
omitted, so reading back with the table's schema and dropping ``_id`` gives
the original rows.  Replacing a collection writes a new version (see
``store.TableStore``); a document-store connector can be used instead by
passing its ``format`` and options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from .store import TableStore

JSON_OPTIONS = {"ignoreNullFields": "false"}


def with_ids(df: DataFrame) -> DataFrame:
    """Add a generated document ``_id``."""
    return df.select(F.expr("uuid()").alias("_id"), *df.columns)


def documents_load(df: DataFrame, path: str, fmt: str = "json", options: dict | None = None) -> None:
    """Append the rows of ``df`` as documents to the collection at ``path``."""
    opts = {**JSON_OPTIONS, **(options or {})} if fmt == "json" else dict(options or {})
    with_ids(df).write.mode("append").format(fmt).options(**opts).save(path)


def documents_scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Read a collection with a fixed schema and drop ``_id``."""
    full = T.StructType([T.StructField("_id", T.StringType())] + list(schema.fields))
    return spark.read.format(fmt).options(**(options or {})).schema(full).load(path).drop("_id")


class Collections(TableStore):
    """Versioned document collections: ``replace`` swaps a collection's content atomically."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, fmt="json", options=JSON_OPTIONS)

    def replace_documents(self, name: str, df: DataFrame) -> DataFrame:
        return self.replace(name, with_ids(df)).drop("_id")

    def read_documents(self, name: str, schema: T.StructType) -> DataFrame:
        full = T.StructType([T.StructField("_id", T.StringType())] + list(schema.fields))
        return self.read(name, full).drop("_id")
