"""Normalising the handset table to first, second and third normal form.

* 1NF: one row per single model name (packed names are split with Spark's
  array functions, see ``functions.models``).
* 2NF: which model names each subscriber has; device facts per
  (subscriber, handset type) without model names.
* 3NF: the OS moved out to a handset-type -> OS lookup.

Declared keys are not enforced by the storage; ``key_violations`` reports
every key value found on more than one row, and nothing is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions.models import split_model_names
from ..schemas import DEVICE_1NF_COLUMNS
from .checks import key_violations

# Declared primary keys of the normalised tables.
DECLARED_KEYS = {
    "device_models_2nf": ["msisdn", "model_name"],
    "device_info_2nf": ["msisdn", "imei_tac"],
    "device_info_3nf": ["msisdn", "imei_tac"],
    "imei_os_3nf": ["imei_tac"],
}


def device_1nf(device: DataFrame) -> DataFrame:
    """One row per input row and single model name; NULL names give one NULL row, blank ones none."""
    return device.select(
        "brand_name",
        "msisdn",
        "imei_tac",
        F.explode(split_model_names(F.col("model_name"))).alias("model_name"),
        "os_name",
        "os_vendor",
    ).select(*DEVICE_1NF_COLUMNS)


def device_models_2nf(nf1: DataFrame) -> DataFrame:
    """Distinct (msisdn, model_name) with both present."""
    return nf1.where(F.col("msisdn").isNotNull() & F.col("model_name").isNotNull()).select("msisdn", "model_name").distinct()


def device_info_2nf(nf1: DataFrame) -> DataFrame:
    """Distinct (msisdn, imei_tac, brand_name, os_name, os_vendor) with msisdn and imei_tac present."""
    rows = nf1.where(F.col("msisdn").isNotNull() & F.col("imei_tac").isNotNull())
    return rows.select("msisdn", "imei_tac", "brand_name", "os_name", "os_vendor").distinct()


def device_info_3nf(info_2nf: DataFrame) -> DataFrame:
    """Distinct (msisdn, imei_tac, brand_name, os_vendor)."""
    return info_2nf.select("msisdn", "imei_tac", "brand_name", "os_vendor").distinct()


def imei_os_3nf(info_2nf: DataFrame) -> DataFrame:
    """Distinct (imei_tac, os_name); a NULL os_name is a value."""
    return info_2nf.select("imei_tac", "os_name").distinct()


def normalized_tables(device: DataFrame) -> dict[str, DataFrame]:
    nf1 = device_1nf(device)
    info = device_info_2nf(nf1)
    return {
        "device_1nf": nf1,
        "device_models_2nf": device_models_2nf(nf1),
        "device_info_2nf": info,
        "device_info_3nf": device_info_3nf(info),
        "imei_os_3nf": imei_os_3nf(info),
    }


def normalized_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared-key violations of the normalised tables: table_name, key_value, row_count."""
    found = [key_violations(tables[name], name, key) for name, key in DECLARED_KEYS.items()]
    return reduce(DataFrame.unionByName, found)


# Columns of the 1NF table, in order, for the dependency evidence.
PAIR_COLUMNS = ["brand_name", "msisdn", "imei_tac", "model_name", "os_name", "os_vendor"]
