"""Gender label rules and the Jaro-Winkler score."""

import duckdb
import pytest
from pyspark.sql import functions as F

from subscriberlake.functions import gender
from subscriberlake.functions.similarity import jaro_winkler


def test_scores_on_the_thresholds():
    assert jaro_winkler("f", "female") == 0.75
    assert jaro_winkler("fe", "f") == 0.85
    assert jaro_winkler("male", "male") == 1.0
    assert jaro_winkler("", "male") == 0.0


@pytest.mark.parametrize(
    "a,b",
    [("mal", "male"), ("femal", "female"), ("m", "male"), ("missing", "male"), ("fmale", "female"), ("dixon", "dicksonx"), ("martha", "marhta")],
)
def test_score_agrees_with_duckdb_on_ascii(a, b):
    expected = duckdb.connect().execute("SELECT jaro_winkler_similarity(?, ?)", [a, b]).fetchone()[0]
    assert jaro_winkler(a, b) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "raw,prefix,fuzzy,synonym",
    [
        ("MALE", "Male", "Male", "male"),
        ("Mal", "Male", "Male", "male"),
        ("M", "Male", "Male", "male"),
        ("Femal", "Female", "Female", "female"),
        ("F", "Female", "Female", "female"),
        (" female", "Not Available", "Female", "female"),
        ("missing", "Male", None, "other"),
        ("Not Available", "Not Available", None, "other"),
        ("Null", "Not Available", None, "other"),
        ("", "Not Available", None, "other"),
        (None, "Not Available", None, "other"),
        ("\tMale\t", "Not Available", "Male", "male"),
    ],
)
def test_label_rules(spark, raw, prefix, fuzzy, synonym):
    df = spark.createDataFrame([(raw,)], "g string")
    row = df.select(
        gender.prefix_label(F.col("g")).alias("p"),
    ).first()
    assert row["p"] == prefix
    assert gender.LIFECYCLE.label(raw) == fuzzy
    assert gender.SYNONYMS.label(raw) == synonym


def test_fuzzy_udf_matches_python(spark):
    # Made-up spellings for the test, including non-ASCII and full-width letters.
    values = ["Male", "Fémale", "Ｍａｌｅ", "f", "xyz", None, "FEMALE "]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [r[0] for r in df.select(gender.fuzzy_label_udf(gender.LIFECYCLE)(F.col("g"))).collect()]
    assert got == [gender.LIFECYCLE.label(v) for v in values]


def test_scorer_runs_where_the_package_is_not_installed(spark, tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    payload = cloudpickle.dumps(gender.fuzzy_label_udf(gender.SYNONYMS).func)
    (tmp_path / "udf.bin").write_bytes(payload)
    code = (
        "import pickle, sys, pandas as pd\n"
        "assert not any('subscriberlake' in p for p in sys.modules)\n"
        "f = pickle.loads(open('udf.bin', 'rb').read())\n"
        "print(list(f(pd.Series(['Male', ' f ', None, 'xyz']))))\n"
    )
    env = {"PATH": "/usr/bin:/bin", "PYTHONPATH": ""}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "['male', 'female', 'other', 'other']"
