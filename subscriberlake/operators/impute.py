"""Filling missing handset OS attributes from the most frequent values.

The donor tables (one row per brand or per OS) are aggregates; they are
joined back to the device rows through ``lookup.size_checked``, so they are
broadcast when small and shuffle-joined otherwise.  Every imputation keeps
one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.rows import is_missing
from ..schemas import DEVICE_COLUMNS
from .lookup import size_checked


def brand_os_modes(device: DataFrame) -> DataFrame:
    """Most frequent complete (os_name, os_vendor) pair per brand_name.

    Donors are rows with both OS fields non-NULL; a NULL brand is its own
    group.  Ties go to the lowest os_name, then os_vendor (binary order).
    Columns: brand_name, os_name, os_vendor, pair_count.
    """
    donors = device.where(F.col("os_name").isNotNull() & F.col("os_vendor").isNotNull())
    pairs = donors.groupBy("brand_name", "os_name", "os_vendor").agg(F.count(F.lit(1)).alias("pair_count"))
    best = pairs.groupBy("brand_name").agg(
        F.min(F.struct((-F.col("pair_count")).alias("neg"), "os_name", "os_vendor")).alias("m")
    )
    return best.select(
        "brand_name",
        F.col("m.os_name").alias("os_name"),
        F.col("m.os_vendor").alias("os_vendor"),
        (-F.col("m.neg")).alias("pair_count"),
    )


def with_brand_modes(device: DataFrame, modes: DataFrame) -> DataFrame:
    """Device rows with their brand's mode pair as ``_mode_brand``, ``_mode_os_name``, ``_mode_os_vendor``."""
    donor = size_checked(
        modes.select(
            F.col("brand_name").alias("_mode_brand"),
            F.col("os_name").alias("_mode_os_name"),
            F.col("os_vendor").alias("_mode_os_vendor"),
        )
    )
    # An equi-join: a NULL brand never matches.
    return device.join(donor, device["brand_name"] == donor["_mode_brand"], "left")


def clean_device_data(device: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Fill os_name and os_vendor independently from the brand's mode pair.

    Columns: msisdn, imei_tac, model_name, brand_name, os_name, os_vendor.
    """
    modes = brand_os_modes(device) if modes is None else modes
    joined = with_brand_modes(device.select(*DEVICE_COLUMNS), modes)
    return joined.select(
        "msisdn",
        "imei_tac",
        "model_name",
        "brand_name",
        F.coalesce("os_name", "_mode_os_name").alias("os_name"),
        F.coalesce("os_vendor", "_mode_os_vendor").alias("os_vendor"),
    )


def impute_os_guarded(device: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Fill os_name only when both OS fields are NULL; fill a NULL os_vendor whenever the brand has a mode.

    Columns: msisdn, imei_tac, model_name, brand_name, os_name, os_vendor.
    """
    modes = brand_os_modes(device) if modes is None else modes
    joined = with_brand_modes(device.select(*DEVICE_COLUMNS), modes)
    return joined.select(
        "msisdn",
        "imei_tac",
        "model_name",
        "brand_name",
        guarded_os_name().alias("os_name"),
        guarded_os_vendor().alias("os_vendor"),
    )


def guarded_os_name() -> Column:
    """The brand mode's os_name when both OS fields are NULL, else the row's own (over ``with_brand_modes``)."""
    both_missing = F.col("os_name").isNull() & F.col("os_vendor").isNull()
    return F.when(both_missing, F.col("_mode_os_name")).otherwise(F.col("os_name"))


def guarded_os_vendor() -> Column:
    return F.coalesce(F.col("os_vendor"), F.col("_mode_os_vendor"))


def group_mode(df: DataFrame, key: str, value: str, present: Column) -> DataFrame:
    """Most frequent ``value`` per ``key`` among rows where ``present`` holds; ties to the lowest value.

    The key is compared NULL-safely, so a NULL key (or a key column that is
    itself missing) forms its own group.  Columns: ``_group``, ``_mode``.
    """
    counts = df.where(present).groupBy(F.col(key).alias("_group"), F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = counts.groupBy("_group").agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_value").alias("v"))).alias("m"))
    return best.select("_group", F.col("m.v").alias("_mode"))


def fill_from_group_mode(df: DataFrame, key: Column, value: str, missing_text: str = "Null") -> DataFrame:
    """Replace a missing ``value`` (NULL or ``missing_text``) by the mode of its ``key`` group."""
    missing = is_missing(F.col(value), missing_text)
    keyed = df.withColumn("_key", key)
    modes = size_checked(group_mode(keyed, "_key", value, ~F.coalesce(missing, F.lit(False))))
    joined = keyed.join(modes, keyed["_key"].eqNullSafe(modes["_group"]), "left")
    filled = F.when(F.coalesce(missing, F.lit(False)) & F.col("_mode").isNotNull(), F.col("_mode")).otherwise(F.col(value))
    return joined.select(*[filled.alias(c) if c == value else F.col(c) for c in df.columns])


def device_documents_cleaning(device: DataFrame, missing_text: str = "Null") -> DataFrame:
    """Fill a missing os_name from its brand's mode, then a missing os_vendor from its OS's mode.

    Missing means NULL or ``missing_text``.  A NULL brand is its own group;
    in the second step all rows whose os_name is still missing form one
    group.  Values left missing keep their original form.
    """
    return impute_vendor_by_os(impute_os_by_brand(device.select(*DEVICE_COLUMNS), missing_text), missing_text)



def impute_os_by_brand(device: DataFrame, missing_text: str = "Null") -> DataFrame:
    """Fill a missing os_name (NULL or ``missing_text``) with its brand's most frequent OS; a NULL brand is a group."""
    return fill_from_group_mode(device, F.col("brand_name"), "os_name", missing_text)


def impute_vendor_by_os(device: DataFrame, missing_text: str = "Null") -> DataFrame:
    """Fill a missing os_vendor with its OS's most frequent vendor; rows with a missing OS form one group."""
    os_key = F.when(is_missing(F.col("os_name"), missing_text), F.lit(None)).otherwise(F.col("os_name"))
    return fill_from_group_mode(device, os_key, "os_vendor", missing_text)
