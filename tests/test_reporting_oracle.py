"""Report and cleaning queries against their reference SQL in DuckDB, on the sf0.01 tables."""

import os

import pytest

from subscriberlake.plans import reporting
from subscriberlake.plans.reporting_sql import REPORTING_SQL

from .helpers import assert_same_rows, duckdb_rows

TABLES = ["crm_records", "device_records", "weekly_revenue"]

LAZY_QUERIES = {
    name: getattr(reporting, name)
    for name in REPORTING_SQL
    if name not in ("reporting_refresh", "clean_crm_data", "clean_device_data", "crm_device_data")
}


def _compare(spark_df, data_dir, sql, name):
    columns, expected = duckdb_rows(data_dir, sql, TABLES)
    assert spark_df.columns == columns, f"{name}: columns {spark_df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in spark_df.collect()], expected, name)


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_report_matches_reference_sql(spark, sf001, name):
    _compare(LAZY_QUERIES[name](spark, sf001), sf001, REPORTING_SQL[name], name)


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    _compare(LAZY_QUERIES[name](spark, odd), odd, REPORTING_SQL[name], name)


@pytest.mark.parametrize("name", ["clean_crm_data", "clean_device_data", "crm_device_data", "reporting_refresh"])
def test_written_tables_match_reference_sql(spark, sf001, name):
    _compare(getattr(reporting, name)(spark, sf001), sf001, REPORTING_SQL[name], name)
