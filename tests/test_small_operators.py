"""Filters, row counts, neighbour inspection and appends."""

import datetime as dt
import math
from subscriberlake.operators import filters
from subscriberlake.sources import store


def test_filter_week_reads_text_weeks(spark):
    df = spark.createDataFrame([("a", "23"), ("b", "x"), ("c", "24"), ("d", None)], "msisdn string, week_number string")
    assert [r[0] for r in filters.filter_week(df, 23).collect()] == ["a"]
    # 2024-06-07 is in ISO week 23.
    assert [r[0] for r in filters.filter_week(df, as_of=dt.date(2024, 6, 7)).collect()] == ["a"]


def test_drop_incomplete_keeps_nan(spark):
    df = spark.createDataFrame([("a", math.nan), ("b", None), (None, 1.0)], "k string, v double")
    assert [r[0] for r in filters.drop_incomplete(df, ["k", "v"]).collect()] == ["a"]


def test_expired_weeks_across_the_turn_of_the_year(spark):
    def start_by_counting(week, day):
        """Step back week by week from the last one that had ended."""
        monday = day - dt.timedelta(days=day.weekday() + 7)
        while monday.isocalendar()[1] != week:
            monday -= dt.timedelta(weeks=1)
        return monday

    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2025, 1, 1), dt.date(2025, 1, 6), dt.date(2021, 1, 4), dt.date(2027, 1, 4)]
    rows = [(week, dt.datetime(d.year, d.month, d.day, 5)) for d in days for week in range(1, 54)]
    df = spark.createDataFrame(rows + [(0, rows[0][1]), (54, rows[0][1]), (None, rows[0][1]), (3, None)], "week_number int, timestamp timestamp")
    got = {(r.week_number, r.timestamp): r.week_start for r in filters.expired_weeks(df, 0, dt.date(2100, 1, 1)).collect()}
    assert got == {(week, at): start_by_counting(week, at.date()) for week, at in rows}
    kept = filters.expired_weeks(df, 10, dt.date(2025, 1, 15)).collect()
    assert {r.week_start < dt.date(2024, 11, 4) for r in kept} == {True}
    assert len(kept) == sum(start < dt.date(2024, 11, 4) for start in got.values())


def test_table_append_and_scan(spark, scratch):
    store.table_append(spark.range(3), f"{scratch}/t")
    store.table_append(spark.range(2), f"{scratch}/t")
    assert store.table_scan(spark, f"{scratch}/t").count() == 5


def test_ordered_position_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F

    from subscriberlake.operators.profile import ordered_position

    df = spark.range(0, 1000, numPartitions=7).select(((F.col("id") * 7919) % 1000).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None,)], "v long"))
    rows = ordered_position(df, F.col("v").asc_nulls_first(), "p").collect()
    got = sorted((r["p"], r["v"]) for r in rows)
    assert [p for p, _ in got] == list(range(1, 1002))
    assert got[0][1] is None and [v for _, v in got[1:]] == list(range(1000))


def test_fuzzy_report_label_rows(spark):
    from subscriberlake.functions import gender
    from subscriberlake.operators.standardize import fuzzy_threshold_report

    df = spark.createDataFrame([("Male",), ("MALE",), ("MALE",), ("F",), ("xyz",), (None,)], "gender string")
    got = {r["raw_gender"]: (r["cleaned_gender"], r["row_count"], r["label_rows"]) for r in fuzzy_threshold_report(df, gender.LIFECYCLE).collect()}
    assert got == {"Male": ("Male", 1, 3), "MALE": ("Male", 2, 3), "F": ("Female", 1, 1), "xyz": (None, 1, 2), None: (None, 1, 2)}
