"""Cleaned inputs shared by the reporting jobs, built from a folder of raw tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich, impute, survivorship
from ..sources import tables

# The data set holds ISO weeks of 2024 with no year.  Ages and age bands are
# computed as of this date (a Friday of week 23), so reports over the data
# set are reproducible; jobs accept another ``as_of``.
DATASET_AS_OF = _dt.date(2024, 6, 7)


def clean_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    return survivorship.clean_crm(tables.crm_records(spark, data_dir), survivorship.WAREHOUSE)


def clean_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.clean_device_data(tables.device_records(spark, data_dir))


def lifecycle_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    return survivorship.clean_crm(tables.crm_records(spark, data_dir), survivorship.LIFECYCLE)


def guarded_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_os_guarded(tables.device_records(spark, data_dir))


def enriched_facts(
    spark: SparkSession, data_dir: str, handsets: str = "rows_with_count", crm_attributes: bool = True, weekly: bool = True, os_fields: bool = True
) -> DataFrame:
    """Enriched revenue facts from the raw tables of ``data_dir`` (see ``enrich.enriched_facts``).

    Without ``os_fields`` the missing OS fields of handsets are not filled.
    """
    crm = clean_crm(spark, data_dir) if crm_attributes else None
    # Imputation keeps every handset row and changes its OS fields only.
    device = clean_device(spark, data_dir) if os_fields and handsets.startswith("rows") else tables.device_records(spark, data_dir)
    return enrich.enriched_facts(tables.weekly_revenue(spark, data_dir), device, crm, handsets, crm_attributes, weekly)
