"""OS imputation rules on hand-worked donor tables."""

from subscriberlake import schemas
from subscriberlake.operators import impute

DONORS = [
    ("d1", "t1", "A", "m", "os1", "v1"),
    ("d2", "t2", "A", "m", "os1", "v1"),
    ("d3", "t3", "A", "m", "os2", "v2"),
    ("d4", "t4", None, "m", "os3", "v3"),
]
TARGETS = [
    ("r1", "x", "A", "m", None, None),
    ("r2", "x", "A", "m", None, "v9"),
    ("r3", "x", "A", "m", "os2", None),
    ("r4", "x", None, "m", None, None),
    ("r5", "x", "B", "m", None, None),
]


def _run(spark, fn):
    df = spark.createDataFrame(DONORS + TARGETS, schemas.DEVICE)
    return {r["msisdn"]: (r["os_name"], r["os_vendor"]) for r in fn(df).collect() if r["msisdn"].startswith("r")}


def test_independent_fill(spark):
    assert _run(spark, impute.clean_device_data) == {
        "r1": ("os1", "v1"),
        "r2": ("os1", "v9"),
        "r3": ("os2", "v1"),
        "r4": (None, None),
        "r5": (None, None),
    }


def test_guarded_fill(spark):
    assert _run(spark, impute.impute_os_guarded) == {
        "r1": ("os1", "v1"),
        "r2": (None, "v9"),
        "r3": ("os2", "v1"),
        "r4": (None, None),
        "r5": (None, None),
    }


def test_document_fill_os_then_vendor(spark):
    assert _run(spark, impute.device_documents_cleaning) == {
        "r1": ("os1", "v1"),
        "r2": ("os1", "v9"),
        "r3": ("os2", "v2"),
        "r4": ("os3", "v3"),
        "r5": (None, None),
    }


def test_document_fill_treats_null_text_as_missing(spark):
    rows = DONORS + [("r6", "x", "A", "m", "Null", "Null"), ("r7", "x", "C", "m", "Null", None)]
    out = {r["msisdn"]: (r["os_name"], r["os_vendor"]) for r in impute.device_documents_cleaning(spark.createDataFrame(rows, schemas.DEVICE)).collect()}
    assert out["r6"] == ("os1", "v1")
    # Nothing to fill from: values keep their original form.
    assert out["r7"] == ("Null", None)


def test_modes_break_ties_by_lowest_pair(spark):
    rows = [("a", "t", "B", "m", "z", "v"), ("b", "t", "B", "m", "y", "w"), ("c", "t", "B", "m", "y", "u")]
    modes = impute.brand_os_modes(spark.createDataFrame(rows, schemas.DEVICE)).collect()
    assert [(r["brand_name"], r["os_name"], r["os_vendor"], r["pair_count"]) for r in modes] == [("B", "y", "u", 1)]


def test_row_count_is_kept(spark, sf001):
    from subscriberlake.sources import tables

    device = tables.device_records(spark, sf001)
    assert impute.clean_device_data(device).count() == device.count()
    assert impute.impute_os_guarded(device).count() == device.count()
