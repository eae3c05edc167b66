"""Normalisation job: device table to 1NF, 2NF and 3NF tables with key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import normalize, profile
from ..session import work_dir
from ..sources import tables
from ..sources.store import TableStore, new_version_id


def normalize_job(device: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Write device_1nf and the four 2NF/3NF tables; return them and their key violations."""
    written = {}
    nf1 = store.replace("device_1nf", normalize.device_1nf(device))
    written["device_1nf"] = nf1
    info = store.replace("device_info_2nf", normalize.device_info_2nf(nf1))
    written["device_info_2nf"] = info
    written["device_models_2nf"] = store.replace("device_models_2nf", normalize.device_models_2nf(nf1))
    written["device_info_3nf"] = store.replace("device_info_3nf", normalize.device_info_3nf(info))
    written["imei_os_3nf"] = store.replace("imei_os_3nf", normalize.imei_os_3nf(info))
    written["key_violations"] = store.replace("key_violations", normalize.normalized_key_violations(written))
    return written


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{work_dir(spark)}/normalized/{new_version_id()}")


def device_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the normalisation job over the device table of ``data_dir``; returns the 1NF rows."""
    return normalize_job(tables.device_records(spark, data_dir), _store(spark))["device_1nf"]


def _nf1(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.device_1nf(tables.device_records(spark, data_dir))


def device_models_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model names each subscriber has (2NF; declared key msisdn, model_name)."""
    return _store(spark).replace("device_models_2nf", normalize.device_models_2nf(_nf1(spark, data_dir)))


def device_info_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device facts per subscriber and handset type without model names (2NF; declared key msisdn, imei_tac)."""
    return _store(spark).replace("device_info_2nf", normalize.device_info_2nf(_nf1(spark, data_dir)))


def device_info_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber, handset type, brand and vendor with the OS moved out (3NF; declared key msisdn, imei_tac)."""
    return _store(spark).replace("device_info_3nf", normalize.device_info_3nf(normalize.device_info_2nf(_nf1(spark, data_dir))))


def imei_os_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup from handset type to operating system (3NF; declared key imei_tac)."""
    return _store(spark).replace("imei_os_3nf", normalize.imei_os_3nf(normalize.device_info_2nf(_nf1(spark, data_dir))))


def normalized_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-key violations of the normalised device tables; nothing is removed."""
    return normalize.normalized_key_violations(normalize.normalized_tables(tables.device_records(spark, data_dir)))


def pair_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct value pairs between every two columns of the 1NF device table."""
    return profile.pair_cardinality(_nf1(spark, data_dir), normalize.PAIR_COLUMNS)


# Column pairs whose dependencies decide what leaves the 2NF device table.
DEPENDENCY_PAIRS = [
    ("imei_tac", "brand_name"),
    ("imei_tac", "os_name"),
    ("imei_tac", "os_vendor"),
    ("brand_name", "msisdn"),
    ("os_name", "msisdn"),
    ("os_vendor", "msisdn"),
]


def device_info_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the 2NF device table determine others: value pairs, and first values with several partners."""
    return profile.dependencies(device_info_2nf(spark, data_dir), DEPENDENCY_PAIRS)
