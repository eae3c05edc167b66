"""The stored snapshot of all reports holds exactly the rows of the single reports."""

import os

from pyspark.sql import functions as F

from subscriberlake.operators import reports, snapshot
from subscriberlake.plans import inputs, reporting
from subscriberlake.sources import tables
from subscriberlake.sources.store import TableStore

from .helpers import assert_same_rows

DIMENSIONS = ["week_number", "age_range", "age", "brand_name", "gender", "mobile_type", "os_name", "os_vendor", "value_segment"]


def test_snapshot_equals_the_single_reports(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    store = TableStore(spark, f"{scratch}/tables")
    raw = [read(spark, data_dir) for read in (tables.crm_records, tables.device_records, tables.weekly_revenue)]
    facts = reporting.refresh(spark, *raw, store, inputs.DATASET_AS_OF, register_views=False)["enriched_facts"]
    odd_weeks = facts.withColumn("week_number", F.when(F.col("week_number") % 3 > 0, F.col("week_number") * 7 - 70))
    for rows in (facts, odd_weeks, facts.where("system_status = 'IDLE' AND imei_tac IS NULL"), facts.where(F.col("msisdn").isNull()), facts.limit(0)):
        got = [tuple(r) for r in snapshot.reports_snapshot(rows, store, inputs.DATASET_AS_OF).collect()]
        expected = []
        for name in reports.REPORT_VIEW_NAMES:
            for row in reports.report_view(name, rows, inputs.DATASET_AS_OF).collect():
                known = row.asDict()
                items = [known[c] for c in DIMENSIONS[2:] if c in known]
                item = None if not items or items[0] is None else str(items[0])
                for measure in [c for c in known if c not in DIMENSIONS]:
                    value = None if known[measure] is None else float(known[measure])
                    expected.append((name, known.get("week_number"), known.get("age_range"), item, measure, value))
        assert_same_rows(got, expected, "snapshot")
