"""Readers and writers: CSV, landing files, documents, topics and table versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subscriberlake import schemas
from subscriberlake.sources import documents, files, store, tables, topic
from subscriberlake.plans import ingest

from .helpers import assert_same_rows

# Made-up rows for the test: blanks, tabs, empty text, the text 'Null', non-ASCII and NULLs.
ODD_ROWS = [
    ("k1", " Male", 1980, "ACTIVE", "Prepaid", "Tier_1"),
    ("k1", "\tFémale\t", None, "Null", "", "Tier_2"),
    ("k2", "Ｍａｌｅ", -3, None, "Postpaid", None),
    (None, "", 2030, "IDLE", "Prepaid", 'Tier "5", x'),
    ("k3", "a\nb", 1900, "ACTIVE", None, "Tier_1"),
]


def test_csv_round_trip_keeps_text(spark, scratch):
    breaks = [(text, text, 1, "", text, None) for text in ("a\r\nb", "\n", "\r", 'a\\"b,', "\\", '"', ",", "#x")]
    df = spark.createDataFrame(ODD_ROWS + breaks, schemas.CRM)
    files.csv_export(df, f"{scratch}/out")
    back = files.csv_scan(spark, f"{scratch}/out", schemas.CRM)
    assert_same_rows([tuple(r) for r in back.collect()], ODD_ROWS + breaks, "csv")


def test_csv_header_mismatch_is_rejected(spark, scratch):
    path = f"{scratch}/landing"
    os.makedirs(path)
    with open(f"{path}/rev_w01.csv", "w") as fh:
        fh.write("week_number,msisdn,revenue_usd\n1,k,2.5\n")
    with pytest.raises(Exception):
        files.csv_scan(spark, path, schemas.REVENUE_FILE).collect()


def test_recent_files_scan_reads_top_level_files_by_time(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/backfill")
    as_of = dt.datetime(2024, 6, 11, 13, 0, 0, tzinfo=dt.timezone.utc)
    layout = {
        "rev_w23.csv": as_of - dt.timedelta(hours=1),
        "rev_w22.csv": as_of - dt.timedelta(days=3),
        "rev_edge.csv": as_of - dt.timedelta(days=1),
        "REV_W24.CSV": as_of,
        "late+ upload%20": as_of - dt.timedelta(hours=3),
        "backfill/rev_w23.csv": as_of - dt.timedelta(hours=2),
    }
    for name, when in layout.items():
        with open(f"{landing}/{name}", "w") as fh:
            fh.write("msisdn,week_number,revenue_usd\nk,23,1.25\n")
        os.utime(f"{landing}/{name}", (when.timestamp(), when.timestamp()))
    rows = files.recent_files_scan(spark, landing, as_of, schemas.REVENUE_FILE).collect()
    assert sorted(r["source_file"] for r in rows) == ["REV_W24.CSV", "late+ upload%20", "rev_edge.csv", "rev_w23.csv"]
    assert all(r["timestamp"].microsecond == 0 for r in rows)


def test_documents_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, schemas.CRM)
    path = f"{scratch}/collection"
    documents.documents_load(df, path)
    documents.documents_load(df, path)
    back = documents.documents_scan(spark, path, schemas.CRM)
    assert_same_rows([tuple(r) for r in back.collect()], ODD_ROWS * 2, "documents")
    lines = [r["value"] for r in spark.read.text(path).collect()]
    assert all('"_id"' in line for line in lines)
    assert any('"year_of_birth":null' in line for line in lines)


def test_publish_reports_count_and_messages_decode(spark, scratch):
    df = spark.createDataFrame([("k", 23, 1.5, "2024-06-10 12:00:01")] * 3, "msisdn string, week_number int, revenue_usd double, timestamp string")
    assert topic.publish(df, path=f"{scratch}/outbox") == 3
    back = ingest.read_published(spark, f"{scratch}/outbox").collect()
    assert [tuple(r) for r in back] == [("k", 23, 1.5, dt.datetime(2024, 6, 10, 12, 0, 1))] * 3


def test_publish_week_with_explicit_as_of(spark, sf001):
    rows = ingest.publish_week(spark, sf001, as_of="2024-06-11T13:00:00Z", week=23)
    expected = (
        ingest.recent_files_scan(spark, sf001, as_of="2024-06-11T13:00:00Z").where(F.col("week_number") == 23).count()
    )
    assert rows.count() == expected == rows.published_count
    assert expected > 0


def test_table_versions_replace_atomically(spark, scratch):
    s = store.TableStore(spark, f"{scratch}/tables")
    assert not s.exists("t")
    s.replace("t", spark.range(3))
    first = s.current_version("t")
    s.replace("t", spark.range(5))
    assert s.read("t").count() == 5
    assert s.read_version("t", first).count() == 3


def test_command_line_runner(sf0001, tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "out"
    run = subprocess.run(
        [sys.executable, "-m", "subscriberlake", "reporting.revenue_by_os_overall", sf0001, "--master", "local[2]", "--output", str(out)],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_publish_week_takes_the_full_upload_not_a_late_file(spark, scratch):
    week_end, late = dt.datetime(2024, 6, 11, 9), dt.datetime(2024, 7, 20, 9)
    rows = [(f"k{i}", 23, 1.0, "rev_w23.csv", week_end) for i in range(5)] + [("k", 22, 1.0, "rev_w22_late.csv", week_end)]
    rows += [("k", 28, 1.0, "rev_w28_late.csv", late), *[("k", 27, 1.0, "backfill/rev_w27.csv", late)] * 9]
    spark.createDataFrame(rows, schemas.WEEKLY_REVENUE).write.parquet(f"{scratch}/weekly_revenue.parquet")
    assert sorted(r.msisdn for r in ingest.publish_week(spark, scratch).collect()) == [f"k{i}" for i in range(5)]
    assert [r.week_number for r in ingest.publish_week(spark, scratch, as_of="2024-07-20T10:00:00Z").collect()] == [28]


def test_pruning_spares_new_versions_and_those_in_use(spark, scratch):
    writer, reader = store.TableStore(spark, f"{scratch}/tables"), store.TableStore(spark, f"{scratch}/tables")
    for n in range(1, 4):
        writer.replace("t", spark.range(n))
    with reader.held("t") as table:
        for n in range(4, 6):
            writer.replace("t", spark.range(n))
        assert len(writer.prune("t", keep=1)) == 3  # of five, the newest and the one in use stay
        assert table.count() == 3
    assert reader.prune("t", keep=1) == []  # it has written none of them
    assert len(writer.prune("t", keep=1)) == 1
    assert reader.read("t").count() == 5
