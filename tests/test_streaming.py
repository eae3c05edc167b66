"""Revenue topic decoding, streaming to staging, restarts and consolidation."""

import datetime as dt
import json
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from subscriberlake import schemas
from subscriberlake.plans import ingest
from subscriberlake.plans.ingest import IngestRun
from subscriberlake.sources import tables
from subscriberlake.streaming import consolidate, decode, staging

from .helpers import assert_same_rows

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def decode_reference(value):
    """Row-at-a-time decoder used as the brute-force reference."""
    if value is None:
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    m, w, r, t = (doc.get(k) for k in ("msisdn", "week_number", "revenue_usd", "timestamp"))
    if not isinstance(m, str) or not isinstance(w, int) or isinstance(w, bool) or not -(2**31) <= w < 2**31:
        return None
    if isinstance(r, bool) or r is None:
        return None
    if isinstance(r, (int, float)):
        revenue = float(r)
        if math.isnan(revenue) or math.isinf(revenue):
            return None
    elif isinstance(r, str) and NUMBER.match(r):
        revenue = float(r)
    else:
        return None
    if not isinstance(t, str) or not TIME.match(t):
        return None
    try:
        ts = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (m, w, revenue, ts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_reference(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    messages = tables.revenue_messages(spark, data_dir)
    got = decode.decode_events(messages).collect()
    expected = []
    for row in messages.collect():
        event = decode_reference(row["value"])
        if event is not None:
            expected.append((row["topic_partition"], row["msg_offset"], *event))
    assert_same_rows([tuple(r) for r in got], expected, folder)


def test_decode_edge_cases(spark):
    # Made-up messages for the test, including deliberately broken ones.
    values = [
        '{"msisdn":" k ","week_number":3,"revenue_usd":"12.50","timestamp":"2024-01-08 22:04:01","extra":1}',
        '{"msisdn":"k","week_number":"3","revenue_usd":1,"timestamp":"2024-01-08 22:04:01"}',
        '{"msisdn":"k","week_number":3,"revenue_usd":"12,50","timestamp":"2024-01-08 22:04:01"}',
        '{"msisdn":"k","week_number":3,"revenue_usd":-2.5,"timestamp":"2024-01-08T22:04:01"}',
        '{"msisdn":"k","week_number":3,"revenue_usd":-2.5,"timestamp":"2024-01-08 22:04:01"',
        '{"msisdn":"k","week_number":3,"timestamp":"2024-01-08 22:04:01"}',
        '{"msisdn":null,"week_number":3,"revenue_usd":1,"timestamp":"2024-01-08 22:04:01"}',
        None,
    ]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], schemas.REVENUE_MESSAGES)
    got = [(r["msisdn"], r["revenue_usd"]) for r in decode.decode_events(df).orderBy("msg_offset").collect()]
    assert got == [(" k ", 12.5)]


def test_replayed_micro_batch_replaces_itself(spark, scratch):
    rows = spark.createDataFrame([("k", 1)], "msisdn string, week_number int")
    write = staging._write_batch(f"{scratch}/staging")
    write(rows, 0)
    write(rows, 0)
    write(rows, 1)
    assert spark.read.parquet(f"{scratch}/staging").count() == 2


def test_consolidated_table_is_replaced_not_appended(spark, sf001):
    run = IngestRun(spark)
    run.stream(staging.message_stream(spark, sf001, file_pattern="revenue_messages.parquet"), tables.crm_records(spark, sf001), tables.device_records(spark, sf001))
    a = run.consolidate().count()
    b = run.consolidate().count()
    assert a == b == run.store.read("consolidated_revenue").count()


def test_archive_writes_one_week_and_nothing_when_empty(spark, scratch):
    run = IngestRun(spark, root=f"{scratch}/run")
    rows = spark.createDataFrame(
        [("k", 23, 1.5, dt.datetime(2024, 6, 10), "Male", 1980, "ACTIVE", "Prepaid", "Tier_1", "t", "B", "m", "os", "v")],
        schemas.STAGED,
    )
    out = run.archive_week(rows, 23, dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc))
    assert out.count() == 1
    back = spark.read.option("header", True).csv(f"{run.archive}/20241231T000000Z")
    assert back.count() == 1 and back.first()["week_number"] == 23
    assert run.archive_week(rows, 24).count() == 0
    assert not os.path.exists(run.archive) or os.listdir(run.archive) == ["20241231T000000Z"]


def test_every_message_is_decoded_or_set_aside(spark, sf001):
    messages = tables.revenue_messages(spark, sf001)
    decoded = decode.decode_events(messages).select("topic_partition", "msg_offset")
    rejected = ingest.rejected_revenue_messages(spark, sf001)
    both = decoded.union(rejected.select("topic_partition", "msg_offset"))
    assert_same_rows([tuple(r) for r in both.collect()], [tuple(r) for r in messages.select("topic_partition", "msg_offset").collect()])


def test_reasons_of_rejection(spark, scratch):
    # Made-up messages for the test.
    good = '{"msisdn":"k","week_number":1,"revenue_usd":2,"timestamp":"2024-01-08 10:00:00"}'
    cases = {
        None: "empty",
        " \n\t": "empty",
        good[:-1]: "malformed",
        good + good: "malformed",
        good + "," + good: "malformed",
        "[" + good + "]": "malformed",
        '"text"': "malformed",
        "null": "malformed",
        "{}": "missing_field",
        good.replace('"k"', "null"): "missing_field",
        good.replace("msisdn", "MSISDN"): "missing_field",
        good.replace('"k"', "7"): "bad_value",
        good.replace(":1,", ':"1",'): "bad_value",
        good.replace(" 10:", "T10:"): "bad_value",
    }
    when = dt.datetime(2024, 1, 8)
    rows = [(0, i, when, value) for i, value in enumerate([*cases, good])]
    spark.createDataFrame(rows, schemas.REVENUE_MESSAGES).write.parquet(f"{scratch}/topic")
    for _ in range(2):  # the second run finds nothing new
        staging.run_quarantine(staging.message_stream(spark, f"{scratch}/topic"), f"{scratch}/rejected", f"{scratch}/checkpoint")
    found = staging.read_quarantine(spark, f"{scratch}/rejected").select("value", "reason").collect()
    assert len(found) == len(cases) and {r["value"]: r["reason"] for r in found} == cases


def test_continued_ingest_takes_only_new_messages(spark, scratch, sf0001):
    crm, device = tables.crm_records(spark, sf0001), tables.device_records(spark, sf0001)
    when = dt.datetime(2024, 1, 8)

    def land(offset, *keys):
        value = '{"msisdn":"%s","week_number":1,"revenue_usd":2,"timestamp":"2024-01-08 10:00:00"}'
        rows = [(0, offset + i, when, value % key) for i, key in enumerate(keys)]
        spark.createDataFrame(rows, schemas.REVENUE_MESSAGES).write.mode("append").parquet(f"{scratch}/topic")

    def continued():
        rows = IngestRun(spark, f"{scratch}/run").continue_with(staging.message_stream(spark, f"{scratch}/topic"), crm, device).collect()
        return sorted((r["msisdn"], r["revenue_before"], r["revenue_usd"], r["new_staged_rows"]) for r in rows)

    land(0, "made-up a", "made-up b")
    first = IngestRun(spark, f"{scratch}/run")
    first.stream(staging.message_stream(spark, f"{scratch}/topic"), crm, device)
    first.consolidate()
    land(2, "made-up b", "made-up c")
    assert continued() == [("made-up a", 2.0, 2.0, 0), ("made-up b", 2.0, 4.0, 1), ("made-up c", None, 2.0, 1)]
    assert continued() == [("made-up a", 2.0, 2.0, 0), ("made-up b", 4.0, 4.0, 0), ("made-up c", 2.0, 2.0, 0)]


def land_events(spark, folder, offset, *keys):
    """Append made-up messages, one for each key, to a topic folder."""
    value = '{"msisdn":"%s","week_number":1,"revenue_usd":2,"timestamp":"2024-01-08 10:00:00"}'
    rows = [(0, offset + i, dt.datetime(2024, 1, 8), value % key) for i, key in enumerate(keys)]
    spark.createDataFrame(rows, schemas.REVENUE_MESSAGES).write.mode("append").parquet(folder)


def test_each_run_knows_the_subscribers_of_its_day(spark, scratch):
    person = ("Male", 1980, "ACTIVE", "Prepaid", "Tier_1")
    handset = ("t1", "BRAND", "M1", "OS", "Vendor")

    def ingest_with(*known):
        crm = spark.createDataFrame([(key, *person) for key in known], schemas.CRM)
        device = spark.createDataFrame([(key, *handset) for key in known], schemas.DEVICE)
        run = IngestRun(spark, f"{scratch}/run")
        run.stream(staging.message_stream(spark, f"{scratch}/topic"), crm, device)
        return sorted(((r.msisdn, r.gender, r.brand_name, r.revenue_usd) for r in run.staged().collect()), key=str)

    land_events(spark, f"{scratch}/topic", 0, "old", "new")
    assert ingest_with("old") == [("new", None, None, 2.0), ("old", "Male", "BRAND", 2.0)]
    land_events(spark, f"{scratch}/topic", 2, "new")
    assert ingest_with("old", "new") == [("new", "Male", "BRAND", 2.0), ("new", None, None, 2.0), ("old", "Male", "BRAND", 2.0)]


def test_tidying_keeps_rows_and_few_files(spark, scratch):
    crm, device = spark.createDataFrame([], schemas.CRM), spark.createDataFrame([], schemas.DEVICE)
    run = IngestRun(spark, f"{scratch}/run")
    for day in range(4):
        land_events(spark, f"{scratch}/topic", day, f"k{day}")
        run.stream(staging.message_stream(spark, f"{scratch}/topic"), crm, device)
        run.consolidate()
        run.tidy(versions=1)
        assert not [name for name in os.listdir(run.staging) if name.startswith("batch_id")]
        assert len([v for v in os.listdir(f"{run.root}/tables/merged_staging") if v.startswith("v")]) == 1
        assert len([v for v in os.listdir(f"{run.root}/tables/consolidated_revenue") if v.startswith("v")]) == 1
    everyone = [f"k{day}" for day in range(4)]
    assert sorted(r.msisdn for r in run.staged().collect()) == everyone
    # A micro-batch that is written again after merging adds nothing.
    rows = run.staged()
    last = run._staged_batches().agg(F.max("batch_id")).first()[0]
    staging._write_batch(run.staging)(rows, last)
    later = IngestRun(spark, run.root)
    assert sorted(r.msisdn for r in later.staged().collect()) == everyone
    land_events(spark, f"{scratch}/topic", 9, "k9")
    later.stream(staging.message_stream(spark, f"{scratch}/topic"), crm, device)
    assert sorted(r.msisdn for r in later.consolidate().collect()) == [*everyone, "k9"]


def test_tidying_leaves_full_parts_as_they_are(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FULL_PART", 2)
    crm, device = spark.createDataFrame([], schemas.CRM), spark.createDataFrame([], schemas.DEVICE)
    run, versions = IngestRun(spark, f"{scratch}/run"), []
    for day in range(5):
        land_events(spark, f"{scratch}/topic", day, f"k{day}")
        run.stream(staging.message_stream(spark, f"{scratch}/topic"), crm, device)
        run.tidy()
        versions.append([v for v in os.listdir(f"{run.root}/tables/merged_staging") if v.startswith("v")])
        assert sorted(r.msisdn for r in run.staged().collect()) == [f"k{n}" for n in range(day + 1)]
    assert versions[0] != versions[1] == versions[2] == versions[3] == versions[4]


@pytest.fixture(scope="module")
def folder_topic(spark, sf0001):
    """The small tables with the topic stored as a folder of three files."""
    folder = tempfile.mkdtemp(prefix="subscriberlake-topic-")
    for name in ("crm_records", "device_records"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    tables.revenue_messages(spark, sf0001).repartition(3).write.parquet(f"{folder}/revenue_messages.parquet")
    return folder


@pytest.mark.parametrize("job", ["revenue_stream_staging", "archive_expired_weeks", "archive_old_weeks", "consolidate_staging", "live_weekly_revenue", "rejected_revenue_messages", "weekly_revenue_ingest"])
def test_topic_may_be_a_folder_of_files(spark, sf0001, folder_topic, job):
    found, expected = (getattr(ingest, job)(spark, folder).collect() for folder in (folder_topic, sf0001))
    assert expected
    assert_same_rows([tuple(r) for r in found], [tuple(r) for r in expected], job)
