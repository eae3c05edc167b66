"""Jobs on single subscribers: profiles, unusual charges, expected revenue, the handset catalog and erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import arrivals, catalog, charges, erasure, subscribers
from ..session import work_dir
from ..sources import tables
from ..sources.store import TableStore, new_version_id, remove
from . import inputs


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{work_dir(spark)}/subscribers/{new_version_id()}")


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per subscriber: cleaned attributes, handsets and revenue history without re-sent rows."""
    weekly = arrivals.revenue_without_resends(tables.weekly_revenue(spark, data_dir))
    return subscribers.subscriber_profile(inputs.clean_crm(spark, data_dir), tables.device_records(spark, data_dir), weekly)


def suspicious_charges(spark: SparkSession, data_dir: str, factor: float = 100.0) -> DataFrame:
    """Charges above ``factor`` times what the subscriber usually pays."""
    revenue = tables.weekly_revenue(spark, data_dir)
    usual = _store(spark).replace("usual_charges", charges.usual_charges(revenue))
    return charges.suspicious(revenue, usual, factor)


def revenue_forecast(spark: SparkSession, data_dir: str, week: int = 40) -> DataFrame:
    """Revenue per value segment in the four weeks after ``week``, expected from earlier weeks and as it came."""
    store, revenue = _store(spark), tables.weekly_revenue(spark, data_dir)
    crm = store.replace("clean_crm", inputs.clean_crm(spark, data_dir))
    # What is usual, and so what is suspicious, is learned apart: later weeks must not change the forecast.
    past = revenue.where(F.col("week_number") <= week)
    past_usual = store.replace("past_usual_charges", charges.usual_charges(past))
    usual = store.replace("usual_charges", charges.usual_charges(revenue))
    return charges.forecast(charges.segment_revenue(past, past_usual, crm), charges.segment_revenue(revenue, usual, crm), week)


def handset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the handset catalog and the device register completed from it; returns the catalog."""
    store, device = _store(spark), tables.device_records(spark, data_dir)
    written = store.replace("handset_catalog", catalog.handset_catalog(device))
    store.replace("complete_device_register", catalog.complete_register(device, written))
    return written


# The column of each raw table that can hold a subscriber's key; landing files are searched line by line.
KEY_COLUMNS = {"crm_records": "msisdn", "device_records": "msisdn", "weekly_revenue": "msisdn", "revenue_messages": "value"}


def deactivated_keys(clean_crm: DataFrame) -> DataFrame:
    """Keys of the subscribers whose clean record is deactivated."""
    left = clean_crm.where(F.col("msisdn").rlike(r"\A[0-9A-Fa-f]{32}\z") & (F.col("system_status") == "DEACTIVATE"))
    return left.select(F.lower("msisdn").alias("key")).distinct()


def erase_subscribers(raw: dict[str, DataFrame], keys: DataFrame, store: TableStore) -> DataFrame:
    """Write all raw tables anew to ``store`` without the subscribers in ``keys``; returns what was erased per table.

    The keys and the texts that hold them are stored only while the job runs.
    """
    spark = store.spark
    found = TableStore(spark, f"{store.root}/found-{new_version_id()}")
    try:
        keys = found.replace("keys", keys)
        reports = []
        for name, rows in raw.items():
            is_file = name == "landing_files"
            searched, column = (erasure.file_lines(rows), "line") if is_file else (rows, KEY_COLUMNS[name])
            held = found.replace(name, erasure.texts_with_keys(searched, column, keys))
            store.replace(name, erasure.without_lines(rows, held) if is_file else erasure.without_texts(rows, column, held))
            reports.append(erasure.erased_counts(held, name))
        return store.replace("erased", reduce(DataFrame.unionByName, reports))
    finally:
        remove(spark, found.root)


def subscriber_erasure(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Erase the subscribers in ``keys`` (by default all deactivated ones) from copies of all raw tables and report the counts."""
    raw = {name: tables.read_table(spark, data_dir, name) for name in [*KEY_COLUMNS, "landing_files"]}
    return erase_subscribers(raw, deactivated_keys(inputs.clean_crm(spark, data_dir)) if keys is None else keys, _store(spark))
