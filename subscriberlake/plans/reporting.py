"""Reporting: raw CRM, device and revenue -> cleaned tables -> enriched revenue -> report views.

``reporting_refresh`` is the weekly job.  It writes the cleaned CRM and
device tables, their join, the enriched revenue table and its summary at
(subscriber, week, handset) grain (both ordered by subscriber in each file) as new table
versions, registers the report views over the summary, stores the results of
the declared data tests and returns the enriched table.

The named report queries below compute one view straight from the raw
tables, using pre-aggregated revenue facts (see ``operators.enrich``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, enrich, reports
from ..sources import tables
from ..sources.store import TableStore
from . import inputs


def refresh(
    spark: SparkSession,
    crm: DataFrame,
    device: DataFrame,
    revenue: DataFrame,
    store: TableStore,
    as_of: _dt.date | str | None = None,
    register_views: bool = True,
) -> dict[str, DataFrame]:
    """Run the weekly refresh and return the written tables and the data-test results."""
    from ..operators import impute, survivorship

    clean_crm = store.replace("clean_crm_data", survivorship.clean_crm(crm, survivorship.WAREHOUSE))
    clean_device = store.replace("clean_device_data", impute.clean_device_data(device))
    crm_device = store.replace("crm_device_data", enrich.crm_device_data(clean_crm, clean_device))
    handsets = store.replace("subscriber_handsets", enrich.subscriber_handsets(clean_device, clean_crm))
    # Both tables stay as a merge join leaves them, a subscriber's rows together: that
    # stores small, and saves the reports most of their shuffles.
    handsets = handsets.hint("merge")
    enriched = store.replace("enriched_data", enrich.enriched_rows(revenue, handsets))
    # The views read an exact summary of the enriched table: one row per
    # (subscriber, week, handset) with row counts and exact revenue sums.
    facts = store.replace("enriched_facts", enrich.subscriber_facts(revenue, handsets))
    if register_views:
        enriched.createOrReplaceTempView("enriched_data")
        facts.createOrReplaceTempView("enriched_facts")
        for name in reports.REPORT_VIEW_NAMES:
            reports.report_view(name, facts, as_of).createOrReplaceTempView(name)
    tests = store.replace("data_tests", checks.data_quality_tests(clean_crm, clean_device, revenue))
    return {
        "clean_crm_data": clean_crm,
        "clean_device_data": clean_device,
        "crm_device_data": crm_device,
        "enriched_data": enriched,
        "enriched_facts": facts,
        "data_tests": tests,
    }


def reporting_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly refresh over the raw tables of ``data_dir``; returns the enriched table."""
    store = TableStore.in_work_dir(spark, "reporting")
    result = refresh(
        spark,
        tables.crm_records(spark, data_dir),
        tables.device_records(spark, data_dir),
        tables.weekly_revenue(spark, data_dir),
        store,
        inputs.DATASET_AS_OF,
    )
    return result["enriched_data"]


def reports_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly refresh over the raw tables of ``data_dir``, then all 28 reports computed together and stored as one table."""
    from ..operators import snapshot

    store = TableStore.in_work_dir(spark, "reporting")
    raw = [read(spark, data_dir) for read in (tables.crm_records, tables.device_records, tables.weekly_revenue)]
    facts = refresh(spark, *raw, store, inputs.DATASET_AS_OF, register_views=False)["enriched_facts"]
    return snapshot.reports_snapshot(facts, store, inputs.DATASET_AS_OF)


def report(spark: SparkSession, data_dir: str, name: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """One report view computed from the raw tables of ``data_dir``."""
    handsets, crm_attributes = reports.NEEDS[name]
    weekly = name not in reports.OVERALL_VIEWS
    facts = inputs.enriched_facts(spark, data_dir, handsets, crm_attributes, weekly, name in reports.OS_VIEWS)
    return reports.report_view(name, facts, inputs.DATASET_AS_OF if as_of is None else as_of)


def _report_query(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(spark, data_dir, name)

    query.__name__ = name
    query.__doc__ = f"{reports.DESCRIPTIONS[name]} Computed from the raw tables of ``data_dir``."
    return query


total_customers_overall = _report_query("total_customers_overall")
total_customers_week_wise = _report_query("total_customers_week_wise")
total_devices_overall = _report_query("total_devices_overall")
total_devices_week_wise = _report_query("total_devices_week_wise")
customers_by_brand_overall = _report_query("customers_by_brand_overall")
customers_by_brand_week_wise = _report_query("customers_by_brand_week_wise")
customers_by_mobile_type_overall = _report_query("customers_by_mobile_type_overall")
customers_by_mobile_type_week_wise = _report_query("customers_by_mobile_type_week_wise")
customers_by_os_overall = _report_query("customers_by_os_overall")
customers_by_os_week_wise = _report_query("customers_by_os_week_wise")
revenue_by_age_overall = _report_query("revenue_by_age_overall")
revenue_by_age_week_wise = _report_query("revenue_by_age_week_wise")
revenue_by_brand_overall = _report_query("revenue_by_brand_overall")
revenue_by_brand_week_wise = _report_query("revenue_by_brand_week_wise")
revenue_by_gender_overall = _report_query("revenue_by_gender_overall")
revenue_by_gender_week_wise = _report_query("revenue_by_gender_week_wise")
revenue_by_mobile_type_overall = _report_query("revenue_by_mobile_type_overall")
revenue_by_mobile_type_week_wise = _report_query("revenue_by_mobile_type_week_wise")
revenue_by_os_overall = _report_query("revenue_by_os_overall")
revenue_by_os_week_wise = _report_query("revenue_by_os_week_wise")
revenue_by_os_vendor_overall = _report_query("revenue_by_os_vendor_overall")
revenue_by_os_vendor_week_wise = _report_query("revenue_by_os_vendor_week_wise")
revenue_by_value_segment_overall = _report_query("revenue_by_value_segment_overall")
revenue_by_value_segment_week_wise = _report_query("revenue_by_value_segment_week_wise")
weekly_revenue_by_brand = _report_query("weekly_revenue_by_brand")
weekly_revenue_by_os = _report_query("weekly_revenue_by_os")
brand_by_age_segment = _report_query("brand_by_age_segment")
os_by_age_segment = _report_query("os_by_age_segment")
revenue_by_brand_week_even_split = _report_query("revenue_by_brand_week_even_split")
brand_by_age_segment_distinct = _report_query("brand_by_age_segment_distinct")
approx_customers_by_brand_week = _report_query("approx_customers_by_brand_week")
approx_customers_week_wise = _report_query("approx_customers_week_wise")


def clean_crm_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse-rule clean CRM table as a new version and return it."""
    store = TableStore.in_work_dir(spark, "reporting")
    return store.replace("clean_crm_data", inputs.clean_crm(spark, data_dir))


def clean_device_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the OS-imputed device table as a new version and return it."""
    store = TableStore.in_work_dir(spark, "reporting")
    return store.replace("clean_device_data", inputs.clean_device(spark, data_dir))


def brand_os_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's most frequent complete (OS name, OS vendor) pair: the donor table of OS imputation."""
    from ..operators import impute

    return impute.brand_os_modes(tables.device_records(spark, data_dir))


def crm_device_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the join of clean CRM and clean devices as a new version and return it."""
    store = TableStore.in_work_dir(spark, "reporting")
    joined = enrich.crm_device_data(inputs.clean_crm(spark, data_dir), inputs.clean_device(spark, data_dir))
    return store.replace("crm_device_data", joined)
