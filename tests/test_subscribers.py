"""Profiles, unusual charges, forecasts, the handset catalog, erasure and live totals."""

import datetime as dt
import json
import os
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from subscriberlake import schemas
from subscriberlake.operators import catalog, charges, medians
from subscriberlake.plans import subscribers
from subscriberlake.plans.subscribers_sql import SUBSCRIBER_PROFILE_SQL, SUBSCRIBERS_SQL
from subscriberlake.sources import tables
from subscriberlake.sources.store import TableStore
from subscriberlake.streaming import decode, live

from .helpers import assert_same_rows, duckdb_rows

TABLES = ["crm_records", "device_records", "weekly_revenue"]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(SUBSCRIBERS_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    df = getattr(subscribers, name)(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, SUBSCRIBERS_SQL[name], TABLES)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)


def test_profile_matches_reference_sql(spark, data_dir):
    df = subscribers.subscriber_profile(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, SUBSCRIBER_PROFILE_SQL, TABLES)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.withColumn("brand_names", F.array_join("brand_names", "|")).collect()], expected)


def test_median_of_groups(spark):
    rng = random.Random(5)
    groups = {key: [rng.choice([0.01, 1.0, 1.001, 2.5, rng.expovariate(0.1) + 1e-9, 1e12]) for _ in range(size)] for key, size in [("a", 1), ("b", 2), (None, 501), ("c", 1000)]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r.k: (r.rows, r.median) for r in medians.grouped_median(rows, ["k"], "v").collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key] == (len(values), pytest.approx(statistics.median(values), rel=1e-12))


def test_suspicious_charges_of_few_and_odd_amounts(spark):
    nan = float("nan")
    rows = [("a", 1, 1.0)] * 5 + [("a", 1, 101.0), ("a", 1, 100.0), ("b", None, 500.0), ("c", 1, 101.0), ("c", 1, nan), (None, 1, 999.0), ("c", 1, None), ("c", 1, -3.0)]
    revenue = spark.createDataFrame(rows, "msisdn string, week_number int, revenue_usd double")
    found = charges.suspicious(revenue, charges.usual_charges(revenue)).collect()
    assert_same_rows([tuple(r) for r in found], [("a", 1, 101.0, 1.0), ("c", 1, 101.0, 1.0)])
    assert charges.suspicious(revenue.limit(0), charges.usual_charges(revenue.limit(0))).collect() == []


def test_forecast_learns_from_the_past_only(spark, sf001, scratch):
    rows = subscribers.revenue_forecast(spark, sf001).collect()
    assert sum(abs(r.forecast_usd - r.actual_usd) for r in rows) <= 0.3 * sum(r.actual_usd for r in rows)
    past = f"{scratch}/past"
    tables.crm_records(spark, sf001).write.parquet(tables.table_path(past, "crm_records"))
    tables.weekly_revenue(spark, sf001).where("week_number <= 40").write.parquet(tables.table_path(past, "weekly_revenue"))
    from_past = subscribers.revenue_forecast(spark, past).collect()
    assert_same_rows([r[:3] for r in from_past], [r[:3] for r in rows])
    assert {r.actual_usd for r in from_past} == {0.0}


def test_register_is_completed_from_the_catalog(spark):
    rows = [("a", "t", "X", "m", " ", None), ("b", "t", "X", "n", "os", "Null"), ("c", "t", "Y", "m", None, ""), ("d", None, None, "m", None, None), ("a", "t", "X", "m", " ", None)]
    device = spark.createDataFrame(rows, schemas.DEVICE)
    found = catalog.handset_catalog(device)
    assert [tuple(r) for r in found.collect()] == [("t", "X", "m", "os", None, 3, 2)]
    done = [tuple(r) for r in catalog.complete_register(device, found).collect()]
    first = ("a", "t", "X", "m", "os", None)
    assert_same_rows(done, [first, first, ("b", "t", "X", "n", "os", "Null"), ("c", "t", "Y", "m", "os", ""), rows[3]])


def test_erasure_takes_whole_keys_only(spark, scratch):
    # Made-up keys, messages and files for the test.
    gone, other = "0123456789abcdef" * 2, "f" * 32
    when = dt.datetime(2024, 3, 1)
    crm = [(k, "F", 1990, "ACTIVE", None, None) for k in [gone, gone.upper(), f" {gone}", gone + "0", other, None]]
    messages = [(0, i, when, v) for i, v in enumerate([f'{{"msisdn":"{gone}"', f"{other} {gone.upper()}", other, None, ""])]
    files = [("x", when, f"msisdn,week\n{gone},1\n{other},1\n\n{gone},1\n"), ("y", when, gone), ("z", when, None), ("w", when, "a\r\n")]
    raw = {
        "crm_records": spark.createDataFrame(crm, schemas.CRM),
        "revenue_messages": spark.createDataFrame(messages, schemas.REVENUE_MESSAGES),
        "landing_files": spark.createDataFrame(files, schemas.LANDING_FILES),
        "device_records": spark.createDataFrame([], schemas.DEVICE),
    }
    keys = spark.createDataFrame([(gone,)], "key string")
    store = TableStore(spark, f"{scratch}/kept")
    report = subscribers.erase_subscribers(raw, keys, store).collect()
    assert_same_rows([tuple(r) for r in report], [("crm_records", 1, 3), ("revenue_messages", 1, 2), ("landing_files", 1, 3), ("device_records", 0, 0)])
    assert_same_rows([tuple(r) for r in store.read("crm_records").collect()], crm[3:])
    assert_same_rows([tuple(r) for r in store.read("revenue_messages").collect()], messages[2:])
    left = {r.object_key: r.content for r in store.read("landing_files").collect()}
    assert left == {"x": f"msisdn,week\n{other},1\n\n", "y": "", "z": None, "w": "a\r\n"}
    again = subscribers.erase_subscribers({name: store.read(name) for name in raw}, keys, TableStore(spark, f"{scratch}/again"))
    assert {r.erased for r in again.collect()} == {0}
    assert not [name for name in os.listdir(f"{scratch}/kept") if name.startswith("found")]


def test_erasure_report_matches_a_plain_search(spark, data_dir):
    clean = subscribers.inputs.clean_crm(spark, data_dir).where("system_status = 'DEACTIVATE'").collect()
    keys = {r.msisdn.lower() for r in clean if r.msisdn and re.fullmatch("[0-9A-Fa-f]{32}", r.msisdn)}
    expected = []
    for name, column in {**subscribers.KEY_COLUMNS, "landing_files": "content"}.items():
        texts = [r[0] for r in tables.read_table(spark, data_dir, name).select(column).collect() if r[0] is not None]
        if column == "content":
            texts = [line for text in texts for line in text.split("\n")]
        found = [keys & {run.lower() for run in re.findall("[0-9A-Fa-f]+", text)} for text in texts]
        expected.append((name, len(set().union(*found)), sum(map(bool, found))))
    assert_same_rows([tuple(r) for r in subscribers.subscriber_erasure(spark, data_dir).collect()], expected)


def _plain_totals(events):
    weeks = {}
    for e in events:
        weeks.setdefault(e.week_number, []).append(tuple(e))
    return [(w, len(set(rows)), len(rows) - len(set(rows)), len({r[0] for r in rows}), sum(r[2] for r in set(rows))) for w, rows in weeks.items()]


def test_live_totals_do_not_depend_on_batches(spark, data_dir, scratch):
    messages = tables.revenue_messages(spark, data_dir)
    expected = _plain_totals(decode.decode_events(messages, keep=()).collect())
    landed = f"{scratch}/topic"
    for part in range(3):  # the messages of the last part come late, for all weeks
        messages.where(F.pmod(F.xxhash64("msg_offset"), F.lit(3)) == part).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(schemas.REVENUE_MESSAGES).option("maxFilesPerTrigger", 1).parquet(landed)
        live.run_live_revenue(stream, f"{scratch}/live")
    got = [tuple(r) for r in live.read_live_revenue(spark, f"{scratch}/live").collect()]
    assert_same_rows([(*r[:4], round(r[4], 6)) for r in got], [(*r[:4], round(r[4], 6)) for r in expected])


def test_live_totals_count_a_repeated_batch_once(spark, scratch):
    # Made-up messages for the test.
    value = json.dumps({"msisdn": "k", "week_number": 3, "revenue_usd": 2.5, "timestamp": "2024-01-22 00:00:00"})
    events = decode.decode_events(spark.createDataFrame([(0, i, None, value) for i in range(2)], schemas.REVENUE_MESSAGES), keep=())
    update = live._update(scratch)
    for batch_id in [0, 1, 1]:
        update(events, batch_id)
    assert [tuple(r) for r in live.read_live_revenue(spark, scratch).collect()] == [(3, 1, 3, 1, 2.5)]
    update(events.limit(0), 2)
    assert live.read_live_revenue(spark, scratch).count() == 1


def test_charges_of_a_busy_subscriber_stay_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(charges, "BUSY", 6, raising=False)
    rows = [("busy", 1, 2.0)] * 6 + [("busy", 2, 900.0)] + [("quiet", 1, 3.0)] * 5 + [("new", 1, 1.0)]
    revenue = spark.createDataFrame(rows, "msisdn string, week_number int, revenue_usd double")
    found = charges.with_usual(revenue, charges.usual_charges(revenue).localCheckpoint())
    assert sorted(tuple(r) for r in found.collect()) == sorted((*r, {"busy": 2.0, "quiet": 3.0, "new": 2.0}[r[0]]) for r in rows)
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
