"""Report semantics on small hand-made tables."""

import datetime as dt
from subscriberlake.operators import enrich, reports

from .helpers import assert_same_rows


def test_facts_equal_row_level_enriched(spark, sf001):
    from subscriberlake.plans import inputs
    from subscriberlake.sources import tables

    crm, dev = inputs.clean_crm(spark, sf001), inputs.clean_device(spark, sf001)
    rev = tables.weekly_revenue(spark, sf001)
    facts = enrich.enriched_facts(rev, dev, crm)
    rows = enrich.facts_from_rows(enrich.enriched_rows(rev, enrich.subscriber_handsets(dev, crm)))
    for name in ["revenue_by_os_week_wise", "weekly_revenue_by_os", "os_by_age_segment", "total_devices_week_wise"]:
        a = reports.report_view(name, facts, "2024-06-07").collect()
        b = reports.report_view(name, rows, "2024-06-07").collect()
        assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b], name)


def test_approximate_counts_are_exact_for_small_groups(spark, sf001):
    from subscriberlake.plans import reporting

    approx = {(r[0], r[1]): r[2] for r in reporting.approx_customers_by_brand_week(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in reporting.customers_by_brand_week_wise(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 1000:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n
    weekly = {r[0]: (r[1], r[2]) for r in reporting.approx_customers_week_wise(spark, sf001).collect()}
    totals = {r[0]: (r[1], r[2]) for r in reporting.total_customers_week_wise(spark, sf001).collect()}
    assert weekly.keys() == totals.keys()
    # The exact weekly report leaves the NULL week's active count NULL by
    # definition; count it directly instead.
    from pyspark.sql import functions as F

    from subscriberlake.plans import inputs

    facts = inputs.enriched_facts(spark, sf001)
    null_week_active = facts.where(F.col("week_number").isNull() & (F.col("system_status") == "ACTIVE")).select("msisdn").distinct().count()
    if None in totals:
        totals[None] = (totals[None][0], null_week_active or None)
    for week, (n, active) in totals.items():
        for got, want in zip(weekly[week], (n, active)):
            if want is None:
                assert got in (None, 0)
            elif want <= 1000:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
