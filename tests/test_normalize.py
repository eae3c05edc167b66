"""Model-name splitting and the normalised device tables."""

import pytest
from pyspark.sql import functions as F

from subscriberlake.functions.models import split_model_names
from subscriberlake.operators import normalize
from subscriberlake.sources import tables

from .helpers import assert_same_rows


def split_by_scanning(name):
    """Single names found by reading a name character by character."""
    if name is None:
        return [None]
    parts, depth = [""], 0
    for c in name:
        depth += (c == "(") - (c == ")" and depth > 0)
        if c == "," and not depth:
            parts.append("")
        else:
            parts[-1] += c
    found = []
    for part in filter(None, map(str.strip, parts)):
        at = part.rfind("(")
        if at >= 0 and part.endswith(")"):
            found += [part[:at].strip() + " " + item.strip() for item in part[at + 1 : -1].split(",")]
        else:
            found.append(part)
    return found


CASES = [
    ("K1,K2,,K3", ["K1", "K2", "K3"]),
    ("NOVA (A1, B2)", ["NOVA A1", "NOVA B2"]),
    ("Z9,NOVA X (C3,D4)", ["Z9", "NOVA X C3", "NOVA X D4"]),
    ("R,5,7 (R5,7)", ["R", "5", "7 R5", "7 7"]),
    ("NOVA (A1,B2) PRO", ["NOVA (A1,B2) PRO"]),
    ("NOVA (A1,)", ["NOVA A1", "NOVA "]),
    (None, [None]),
    ("", []),
    (",", []),
    ("\tX1 , Y2 ", ["X1", "Y2"]),
]


@pytest.mark.parametrize("name,expected", CASES)
def test_split_cases(spark, name, expected):
    got = spark.createDataFrame([(name,)], "m string").select(split_model_names(F.col("m"))).first()[0]
    assert got == expected
    assert split_by_scanning(name) == expected


def test_split_matches_reference_on_every_row(spark, sf001):
    device = tables.device_records(spark, sf001)
    nf1 = normalize.device_1nf(device).collect()
    expected = [
        (r["brand_name"], r["msisdn"], r["imei_tac"], m, r["os_name"], r["os_vendor"])
        for r in device.collect()
        for m in split_by_scanning(r["model_name"])
    ]
    assert_same_rows([tuple(r) for r in nf1], expected, "device_1nf")


def test_no_python_in_split_plan(spark, sf001):
    plan = normalize.device_1nf(tables.device_records(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_key_violations_report_without_dropping(spark):
    rows = [
        ("B", "m1", "t1", "X", "os1", "v1"),
        ("B", "m1", "t1", "X", "os2", "v1"),
        ("B", "m2", "t1", None, None, "v1"),
    ]
    device = spark.createDataFrame(rows, "brand_name string, msisdn string, imei_tac string, model_name string, os_name string, os_vendor string")
    t = normalize.normalized_tables(device)
    assert t["device_info_2nf"].count() == 3
    found = {(r["table_name"], r["key_value"], r["row_count"]) for r in normalize.normalized_key_violations(t).collect()}
    assert ("device_info_2nf", "m1|t1", 2) in found
    assert ("imei_os_3nf", "t1", 3) in found
    assert ("device_models_2nf", "m1|X", 2) not in found
