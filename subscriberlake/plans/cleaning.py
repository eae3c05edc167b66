"""Batch cleaning jobs: raw CRM and device extracts to cleaned, headed CSV.

* ``lifecycle_cleaning_job``: CRM rows to one record per subscriber under the
  lifecycle rules (fuzzy gender repair, DEACTIVATE removal), with NULL counts
  before and after.
* ``guarded_cleaning_job``: fill a handset's OS only when both OS fields are
  missing.

Both write in parallel to a target folder; the CSV can be read back with
``sources.files.csv_scan`` and the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..operators import impute, profile, survivorship
from ..session import work_dir
from ..sources import files, tables
from ..sources.store import new_version_id


def lifecycle_cleaning_job(crm: DataFrame, target: str) -> dict[str, DataFrame]:
    """Clean ``crm`` with the lifecycle rules, write headed CSV to ``target``, return result and NULL counts."""
    cleaned = survivorship.clean_crm(crm, survivorship.LIFECYCLE)
    files.csv_export(cleaned, target)
    written = files.csv_scan(crm.sparkSession, target, schemas.CRM)
    nulls = profile.null_reduction_report(crm, written, "crm", schemas.CRM_COLUMNS).coalesce(1)
    files.csv_export(nulls, f"{target}_null_counts")
    return {"cleaned": written, "null_counts": files.csv_scan(crm.sparkSession, f"{target}_null_counts", nulls.schema)}


def guarded_cleaning_job(device: DataFrame, target: str) -> DataFrame:
    """Guarded OS imputation of ``device``, written as headed CSV to ``target``; returns the rows read back.

    The NULL counts before and after are written beside it, to ``<target>_null_counts``.
    """
    cleaned = impute.impute_os_guarded(device)
    files.csv_export(cleaned, target)
    written = files.csv_scan(device.sparkSession, target, _clean_device_schema())
    nulls = profile.null_reduction_report(device, written, "device", schemas.DEVICE_COLUMNS).coalesce(1)
    files.csv_export(nulls, f"{target}_null_counts")
    return written


def _clean_device_schema():
    from pyspark.sql import types as T

    by_name = {f.name: f for f in schemas.DEVICE.fields}
    return T.StructType([by_name[c] for c in schemas.CLEAN_DEVICE_COLUMNS])


def _target(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/exports/{new_version_id()}/{name}"


def crm_lifecycle_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle cleaning of the CRM table of ``data_dir``, exported as CSV; returns the exported rows."""
    crm = tables.crm_records(spark, data_dir)
    return lifecycle_cleaning_job(crm, _target(spark, "crm_clean"))["cleaned"]


def device_guarded_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded OS imputation of the device table of ``data_dir``, exported as CSV; returns the exported rows."""
    return guarded_cleaning_job(tables.device_records(spark, data_dir), _target(spark, "device_clean"))


def clean_extracts(spark: SparkSession, crm_path: str, device_path: str, target: str | None = None) -> DataFrame:
    """Both cleaning jobs over raw CSV extracts: clean subscribers and handsets in one table.

    Each extract is a folder of headed CSV files.  The cleaned tables and their
    NULL counts are written below ``target`` (a fresh folder by default).
    ``dataset`` is 'crm' or 'device'; columns of the other kind are NULL.
    """
    target = target or _target(spark, "extracts")
    crm = lifecycle_cleaning_job(files.csv_scan(spark, crm_path, schemas.CRM), f"{target}/crm")["cleaned"]
    device = guarded_cleaning_job(files.csv_scan(spark, device_path, schemas.DEVICE), f"{target}/device")
    both = crm.withColumn("dataset", F.lit("crm")).unionByName(device.withColumn("dataset", F.lit("device")), allowMissingColumns=True)
    return both.select("dataset", *schemas.CRM_COLUMNS, "imei_tac", "brand_name", "model_name", "os_name", "os_vendor")


def crm_rule_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose warehouse-rule and lifecycle-rule records differ, or exist under one rule set only.

    Columns: msisdn, side ('warehouse_only', 'lifecycle_only', 'both'), and
    each side's gender, year_of_birth and system_status.
    """
    crm = tables.crm_records(spark, data_dir)
    return rule_set_diff(survivorship.clean_crm(crm, survivorship.WAREHOUSE), survivorship.clean_crm(crm, survivorship.LIFECYCLE))


def rule_set_diff(warehouse: DataFrame, lifecycle: DataFrame) -> DataFrame:
    w = warehouse.select(F.col("msisdn").alias("w_key"), *[F.col(c).alias(f"w_{c}") for c in schemas.CRM_ATTRIBUTES], F.lit(True).alias("w_present"))
    l = lifecycle.select(F.col("msisdn").alias("l_key"), *[F.col(c).alias(f"l_{c}") for c in schemas.CRM_ATTRIBUTES], F.lit(True).alias("l_present"))
    joined = w.join(l, w["w_key"].eqNullSafe(l["l_key"]), "full_outer")
    same = None
    for c in schemas.CRM_ATTRIBUTES:
        term = F.col(f"w_{c}").eqNullSafe(F.col(f"l_{c}"))
        same = term if same is None else same & term
    in_w, in_l = F.col("w_present").isNotNull(), F.col("l_present").isNotNull()
    side = F.when(in_w & in_l, F.lit("both")).when(in_w, F.lit("warehouse_only")).otherwise(F.lit("lifecycle_only"))
    return joined.where(~(in_w & in_l & same)).select(
        F.when(in_w, F.col("w_key")).otherwise(F.col("l_key")).alias("msisdn"),
        side.alias("side"),
        F.col("w_gender").alias("warehouse_gender"),
        F.col("l_gender").alias("lifecycle_gender"),
        F.col("w_year_of_birth").alias("warehouse_year_of_birth"),
        F.col("l_year_of_birth").alias("lifecycle_year_of_birth"),
        F.col("w_system_status").alias("warehouse_status"),
        F.col("l_system_status").alias("lifecycle_status"),
    )
