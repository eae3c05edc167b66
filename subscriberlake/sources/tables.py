"""Raw input tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas

RAW_SCHEMAS = {
    "crm_records": schemas.CRM,
    "device_records": schemas.DEVICE,
    "weekly_revenue": schemas.WEEKLY_REVENUE,
    "revenue_messages": schemas.REVENUE_MESSAGES,
    "landing_files": schemas.LANDING_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared column types.

    Columns are selected by name and cast to the declared type, so the reader
    does not depend on the physical column order or on integer widths.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def crm_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crm_records")


def device_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_records")


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weekly_revenue")


def revenue_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_messages")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")
