"""Document-store jobs: CRM and device rows as document collections.

* ``documents_load``: append rows as flat documents and read them back.
* ``device_documents_cleaning``: fill a missing OS (NULL or the text
  'Null') from the brand's most frequent OS, then a missing vendor from the
  OS's most frequent vendor, and replace the collection.
* ``crm_documents_dedup``: count missing fields per document, keep each
  subscriber's most complete documents (ties kept), replace the
  collection, and audit it with ``check_survivors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import checks, impute, survivorship
from ..session import work_dir
from ..sources import documents, tables
from ..sources.store import new_version_id
from pyspark.sql import types as T


def _collections(spark: SparkSession) -> documents.Collections:
    return documents.Collections(spark, f"{work_dir(spark)}/documents/{new_version_id()}")


def documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CRM rows of ``data_dir`` into a fresh collection and read them back without ``_id``."""
    path = f"{work_dir(spark)}/documents/{new_version_id()}/crm"
    documents.documents_load(tables.crm_records(spark, data_dir), path)
    return documents.documents_scan(spark, path, schemas.CRM)


def device_documents_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device rows as documents, fill missing OS fields from group modes, replace the collection."""
    store = _collections(spark)
    loaded = store.replace_documents("device", tables.device_records(spark, data_dir))
    return store.replace_documents("device", impute.device_documents_cleaning(loaded))


CRM_DOC_SCHEMA = T.StructType(list(schemas.CRM.fields) + [T.StructField("null_count", T.IntegerType())])


def dedup_job(store: documents.Collections, crm: DataFrame) -> dict[str, DataFrame]:
    """Load CRM rows into the ``crm`` collection, keep the most complete documents, replace it, audit it."""
    loaded = store.replace_documents("crm", crm)
    kept = store.replace_documents("crm", survivorship.keep_most_complete(loaded))
    return {"kept": kept, "audit": store.replace_documents("crm_audit", checks.check_survivors(kept))}


def crm_documents_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CRM rows as documents, keep each subscriber's most complete ones, replace the collection."""
    return dedup_job(_collections(spark), tables.crm_records(spark, data_dir))["kept"]


def check_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the deduplicated CRM collection: duplicate keys, wrong missing counts, non-greatest winners."""
    return dedup_job(_collections(spark), tables.crm_records(spark, data_dir))["audit"]
