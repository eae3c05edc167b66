"""The weekly refresh: written tables, registered views and reruns."""

from pyspark.sql import functions as F

from subscriberlake.plans import reporting
from subscriberlake.sources import tables
from subscriberlake.sources.store import TableStore

from .helpers import assert_same_rows


def test_refresh_registers_views_equal_to_direct_reports(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    crm, device, revenue = (tables.read_table(spark, sf001, n) for n in ("crm_records", "device_records", "weekly_revenue"))
    result = reporting.refresh(spark, crm, device, revenue, store, "2024-06-07")
    assert result["enriched_data"].count() == reporting.reporting_refresh(spark, sf001).count()
    for name in ["revenue_by_brand_week_wise", "os_by_age_segment", "total_devices_week_wise", "revenue_by_age_overall"]:
        view = spark.table(name).collect()
        direct = reporting.report(spark, sf001, name, "2024-06-07").collect()
        assert_same_rows([tuple(r) for r in view], [tuple(r) for r in direct], name)
    tests = {r["test_name"]: r["passed"] for r in result["data_tests"].collect()}
    assert tests["unique_clean_crm_data_msisdn"]


def test_rerun_gives_the_same_rows(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    crm, device, revenue = (tables.read_table(spark, sf001, n) for n in ("crm_records", "device_records", "weekly_revenue"))
    first = reporting.refresh(spark, crm, device, revenue, store, register_views=False)["clean_crm_data"].collect()
    second = reporting.refresh(spark, crm, device, revenue, store, register_views=False)["clean_crm_data"].collect()
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in second], "rerun")
    assert store.read("clean_crm_data").count() == len(first)


def test_a_subscriber_stays_in_one_file(spark, sf0001, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    raw = [tables.read_table(spark, sf0001, n) for n in ("crm_records", "device_records", "weekly_revenue")]
    result = reporting.refresh(spark, *raw, store, register_views=False)
    for name in ("enriched_data", "enriched_facts"):
        files = result[name].where("msisdn IS NOT NULL").select("msisdn", F.input_file_name().alias("file")).distinct()
        assert files.groupBy("msisdn").count().agg(F.max("count")).first()[0] == 1, name
