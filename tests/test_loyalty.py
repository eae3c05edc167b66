"""Churn estimates, delivery differences and column dependencies on small made-up rows and on the tables."""

import datetime as dt

from pyspark.sql import functions as F

from subscriberlake.operators import arrivals, loyalty, profile
from subscriberlake.sources import tables

from .helpers import assert_same_rows


def test_churn_is_estimated_better_than_by_its_share_and_only_from_the_past(spark, sf001):
    revenue = tables.weekly_revenue(spark, sf001)
    rows = loyalty.churn(revenue, 40).collect()
    stopped = sum(r.churned for r in rows) / len(rows)
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    assert len(rows) >= 500 and error <= 0.8 * stopped * (1 - stopped)
    past = loyalty.churn(revenue.where("week_number <= 40"), 40).collect()
    assert {(r.msisdn, r.churn_probability) for r in past} == {(r.msisdn, r.churn_probability) for r in rows}
    paying = revenue.where("revenue_usd > 0 AND week_number BETWEEN 37 AND 40 AND msisdn IS NOT NULL")
    assert paying.select("msisdn").distinct().count() == len(rows)


def test_churn_without_history(spark):
    revenue = spark.createDataFrame([("a", 2, 1.0), ("a", 2, 1.0), ("b", 3, 0.0), (None, 3, 1.0)], "msisdn string, week_number int, revenue_usd double")
    assert [tuple(r) for r in loyalty.churn(revenue, 3).collect()] == [("a", 0.5, True)]
    assert loyalty.churn(revenue.limit(0), 3).collect() == []


def test_delivery_differences_treat_null_as_a_value(spark):
    t = dt.datetime(2024, 3, 1)
    schema = "msisdn string, week_number int, revenue_usd double, timestamp timestamp"
    landed = spark.createDataFrame([("a", 1, 1.5, t), ("a", 1, 1.5, t), (None, None, None, t), ("b", 1, 2.0, t)], schema)
    delivered = spark.createDataFrame([("a", 1, 1.5, t), (None, None, None, t), ("c", 1, 2.0, t)], schema)
    found = arrivals.delivery_differences(landed, delivered).drop("timestamp").collect()
    assert_same_rows([tuple(r) for r in found], [("a", 1, 1.5, 2, 1), ("b", 1, 2.0, 1, 0), ("c", 1, 2.0, 0, 1)])


def test_dependencies_count_pairs_and_conflicts(spark):
    rows = spark.createDataFrame([("x", "1"), ("x", "2"), ("x", "2"), ("y", "1"), ("y", None), (None, "1")], "a string, b string")
    assert [tuple(r) for r in profile.dependencies(rows, [("a", "b")]).collect()] == [("a", "b", 3, 1)]
    assert [tuple(r) for r in profile.dependencies(rows.where(F.lit(False)), [("a", "b")]).collect()] == [("a", "b", 0, 0)]
