"""Profiling and audit queries against row-by-row Python versions."""
from subscriberlake.operators import normalize
from subscriberlake.plans import cleaning, documents, normalization
from subscriberlake.sources import tables

from . import reference_rules
from .helpers import assert_same_rows
from .test_normalize import split_by_scanning

ATTRS = ["gender", "year_of_birth", "system_status", "mobile_type", "value_segment"]


def _raw_crm(spark, data_dir):
    return [r.asDict() for r in tables.crm_records(spark, data_dir).collect()]


def test_rule_set_diff(spark, sf001):
    raw = _raw_crm(spark, sf001)
    w = {r["msisdn"]: r for r in reference_rules.clean(raw, lifecycle=False)}
    l = {r["msisdn"]: r for r in reference_rules.clean(raw, lifecycle=True)}
    expected = []
    for key in set(w) | set(l):
        a, b = w.get(key), l.get(key)
        if a and b and all(a[c] == b[c] for c in ATTRS):
            continue
        side = "both" if a and b else "warehouse_only" if a else "lifecycle_only"
        pick = lambda r, c: r[c] if r else None
        expected.append(
            (key, side, pick(a, "gender"), pick(b, "gender"), pick(a, "year_of_birth"), pick(b, "year_of_birth"), pick(a, "system_status"), pick(b, "system_status"))
        )
    got = [tuple(r) for r in cleaning.crm_rule_set_diff(spark, sf001).collect()]
    assert_same_rows(got, expected, "rule set diff")


def test_pair_cardinality(spark, sf001):
    nf1 = [
        {"brand_name": r["brand_name"], "msisdn": r["msisdn"], "imei_tac": r["imei_tac"], "model_name": m, "os_name": r["os_name"], "os_vendor": r["os_vendor"]}
        for r in tables.device_records(spark, sf001).collect()
        for m in split_by_scanning(r["model_name"])
    ]
    cols = normalize.PAIR_COLUMNS
    expected = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            pairs = {(r[a], r[b]) for r in nf1 if r[a] is not None and r[b] is not None}
            expected.append((a, b, len(pairs)))
    got = [tuple(r) for r in normalization.pair_cardinality(spark, sf001).collect()]
    assert_same_rows(got, expected, "pair cardinality")


def test_survivor_audit_on_own_output(spark, sf001):
    row = documents.check_survivors(spark, sf001).first()
    assert row["wrong_null_count"] == 0 and row["not_greatest"] == 0
    assert row["rows"] == documents.crm_documents_dedup(spark, sf001).count()
