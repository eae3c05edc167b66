"""Consolidating staged revenue rows into the clean revenue table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import exact_sum

KEYS = ["msisdn", "week_number", "timestamp", "imei_tac"]
MAX_COLUMNS = [
    "gender",
    "year_of_birth",
    "system_status",
    "mobile_type",
    "value_segment",
    "brand_name",
    "model_name",
    "os_name",
    "os_vendor",
]


def consolidate(staged: DataFrame) -> DataFrame:
    """One row per (msisdn, week_number, timestamp, imei_tac), NULLs forming groups of their own.

    revenue_usd is the group's sum (exact, NULLs ignored); every other
    column is its own maximum (binary text or numeric order).  Partial
    aggregation combines each key map-side before the shuffle.
    """
    agg = staged.groupBy(*KEYS).agg(
        exact_sum(F.col("revenue_usd")).cast("double").alias("revenue_usd"),
        *[F.max(c).alias(c) for c in MAX_COLUMNS],
    )
    from ..schemas import STAGED_COLUMNS

    return agg.select(*STAGED_COLUMNS)


def consolidation_changes(before: DataFrame, after: DataFrame, new_rows: DataFrame) -> DataFrame:
    """What an ingest run changed: every consolidated row with its revenue before and after.

    ``new_rows`` are the rows that the run staged.  ``revenue_before`` is NULL for
    a row that did not exist; ``new_staged_rows`` is 0 for a row that the run did not touch.
    """
    old = before.select(*KEYS, F.col("revenue_usd").alias("revenue_before"))
    new = new_rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("new_staged_rows"))
    changes = after.select(*KEYS, "revenue_usd").alias("now")
    for name, side in (("old", old), ("new", new)):
        same = [F.col(f"now.{k}").eqNullSafe(F.col(f"{name}.{k}")) for k in KEYS]
        changes = changes.join(side.alias(name), same, "left")
    return changes.select(
        *[f"now.{k}" for k in KEYS], "revenue_before", "now.revenue_usd", F.coalesce("new_staged_rows", F.lit(0)).cast("long").alias("new_staged_rows")
    )
