"""Physical plan properties: no Python on the row path, no pair enumeration, pushed-down scans."""

import pytest

from subscriberlake.operators import reports
from subscriberlake.plans import cleaning, normalization, reporting

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", reports.REPORT_VIEW_NAMES)
def test_report_plans_stay_in_the_jvm_and_pair_free(spark, sf001, name):
    plan = _plan(getattr(reporting, name)(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


@pytest.mark.parametrize(
    "query",
    [reporting.clean_crm_data, reporting.clean_device_data, normalization.device_normalization, cleaning.crm_rule_set_diff],
)
def test_job_plans_have_no_pairs(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_brand_report_prunes_columns_and_skips_crm(spark, sf001):
    plan = _plan(reporting.revenue_by_brand_week_wise(spark, sf001))
    assert "crm_records" not in plan
    assert "ReadSchema: struct<msisdn:string,week_number:int,revenue_usd:double>" in plan
