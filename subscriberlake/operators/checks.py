"""Data-quality checks that return their findings as DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..functions.rows import missing_count
from ..schemas import CRM_COLUMNS


def _one_row_each(counts: DataFrame) -> DataFrame:
    """A row of counts as rows of ``test_name`` (the column) and ``violations``."""
    return counts.unpivot([], counts.columns, "test_name", "violations")


def check_not_null(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """One row for each of ``columns``: the test name and the number of rows where it is NULL."""
    return _one_row_each(df.agg(*[F.count_if(F.col(c).isNull()).alias(f"not_null_{table}_{c}") for c in columns]))


def check_unique(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row: the test name and the number of distinct key values found on more than one row.

    A single-column key ignores NULL values; a composite key treats NULL as a value.
    """
    rows = df.where(F.col(columns[0]).isNotNull()) if len(columns) == 1 else df
    repeated = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(f"unique_{table}_{'_'.join(columns)}").alias("test_name"), "violations"
    )


def check_key(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``check_not_null`` of each key column and ``check_unique`` of the key, from one count of rows per key."""
    keys = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    counted = F.col("_rows") > 1
    if len(columns) == 1:
        counted &= F.col(columns[0]).isNotNull()
    nulls = [F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias(f"not_null_{table}_{c}") for c in columns]
    return _one_row_each(keys.agg(*nulls, F.count_if(counted).alias(f"unique_{table}_{'_'.join(columns)}")))


def data_quality_tests(clean_crm: DataFrame, clean_device: DataFrame, revenue: DataFrame) -> DataFrame:
    """The seven declared tests on the clean tables and the raw revenue.

    Columns: test_name, violations, passed.
    """
    results = [
        check_key(clean_crm, "clean_crm_data", ["msisdn"]),
        check_key(clean_device, "clean_device_data", ["imei_tac", "msisdn"]),
        check_not_null(revenue, "weekly_revenue", "msisdn", "week_number"),
    ]
    stacked = reduce(DataFrame.unionByName, results)
    return stacked.select("test_name", "violations", (F.col("violations") == 0).alias("passed"))


def key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values (NULL included) on more than one row: table_name, key_value ('|'-joined, NULL as ''), row_count."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return counts.select(F.lit(table).alias("table_name"), key_text.alias("key_value"), "row_count")


def check_survivors(docs: DataFrame, missing_text: str = "Null") -> DataFrame:
    """Audit deduplicated CRM documents.

    One row: rows, duplicate_keys (non-NULL msisdn on several rows),
    wrong_null_count (stored null_count differs from a recount), not_greatest
    (rows whose (system_status, gender) is below the greatest of their key,
    binary text order with NULL lowest).

    Two stacked partial aggregates (per key and rank, then per key) keep a
    key with very many documents from landing in one task.
    """
    recount = missing_count(docs, CRM_COLUMNS, missing_text)
    status, gender = F.col("system_status"), F.col("gender")
    rank_key = F.struct(status.isNotNull().alias("s0"), status.alias("s1"), gender.isNotNull().alias("g0"), gender.alias("g1"))
    per_rank = docs.groupBy("msisdn", rank_key.alias("rank_key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("null_count") != recount, F.lit(True))).alias("wrong"),
    )
    per_key = per_rank.groupBy("msisdn").agg(
        F.sum("n").alias("n"),
        F.max_by("n", "rank_key").alias("at_greatest"),
        F.sum("wrong").alias("wrong"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("msisdn").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum("wrong"), F.lit(0)).cast("long").alias("wrong_null_count"),
        F.coalesce(F.sum(F.col("n") - F.col("at_greatest")), F.lit(0)).cast("long").alias("not_greatest"),
    )
