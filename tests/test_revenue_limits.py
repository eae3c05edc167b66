"""Large amounts, strict messages and runs that continue in another process."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from subscriberlake.functions.money import EXACT, times
from subscriberlake.operators.arrivals import resent_rows
from subscriberlake.plans import ingest
from subscriberlake.streaming.decode import decode_events


def test_amounts_above_ten_billion_multiply_exactly(spark):
    rows = spark.createDataFrame([("60000000000.123456789", 3), ("-0.25", 7), ("12.5", 2_000_000_000)], "a string, n long")
    got = [str(r[0].normalize()) for r in rows.select(times(F.col("a").cast(EXACT), F.col("n"))).collect()]
    assert got == ["180000000000.370370367", "-1.75", "2.5E+10"]


def test_resent_rows_of_large_amounts(spark):
    rows = [("m", 1, 6e10, "a", "2024-01-08 00:00:00"), ("m", 1, 6e10, "b", "2024-01-09 00:00:00")]
    df = spark.createDataFrame(rows, "msisdn string, week_number int, revenue_usd double, source_file string, t string")
    assert tuple(resent_rows(df.withColumn("file_modified_at", F.to_timestamp("t"))).first()) == (1, 1, 6e10)


def test_only_well_formed_messages_decode(spark):
    good = {"msisdn": "ab", "week_number": 3, "revenue_usd": 1.5, "timestamp": "2024-01-20 00:00:00"}
    text = json.dumps(good)
    values = [text, json.dumps(good | {"msisdn": 12}), json.dumps(good | {"msisdn": {"a": 1}}), text.replace('"', "'"), text + " more", text + text, text + "] {}", text + "} {", text + "," + text]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    assert [r["i"] for r in decode_events(df, keep=("i",)).collect()] == [0]


def test_a_second_process_continues_a_run(spark, sf0001, scratch):
    first = ingest.weekly_revenue_ingest(spark, sf0001, f"{scratch}/run").count()
    staged = ingest.IngestRun(spark, f"{scratch}/run").staged().count()
    code = (
        "import sys; from subscriberlake.session import build_session; from subscriberlake.plans import ingest\n"
        "spark = build_session('local[2]', conf={'spark.sql.shuffle.partitions': '4'})\n"
        "n = ingest.weekly_revenue_ingest(spark, sys.argv[1], sys.argv[2]).count()\n"
        "print('rows', n, ingest.IngestRun(spark, sys.argv[2]).staged().count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    again = subprocess.run([sys.executable, "-c", code, sf0001, f"{scratch}/run"], cwd=root, capture_output=True, text=True, timeout=300)
    assert f"rows {first} {staged}" in again.stdout, again.stderr[-2000:]
