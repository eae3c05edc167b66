"""One trusted record per handset type, voted by all register rows of the type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .lookup import size_checked

ATTRIBUTES = ["brand_name", "model_name", "os_name", "os_vendor"]


def stated(column: str) -> Column:
    """The value unless it is missing: NULL, empty, white space only, or the text 'Null'."""
    value = F.col(column)
    return F.when(~value.rlike(r"(?U)\A\s*\z") & (value != "Null"), value)


def handset_catalog(device: DataFrame) -> DataFrame:
    """Per handset type the most frequent stated value of each attribute, and how far its rows agree.

    Columns: imei_tac, the four attributes, subscribers (distinct ones) and
    conflicting_rows (rows that state another value than the catalog's).  Ties
    go to the lowest value in binary order.  Rows are first counted per
    combination of values, so a very common handset does not burden one task.
    """
    known = device.where(F.col("imei_tac").isNotNull())
    variants = known.groupBy("imei_tac", *[stated(a).alias(a) for a in ATTRIBUTES]).agg(F.count(F.lit(1)).alias("n"))
    votes = variants.unpivot(["imei_tac", "n"], ATTRIBUTES, "attribute", "value").where(F.col("value").isNotNull())
    counted = votes.groupBy("imei_tac", "attribute", "value").agg(F.sum("n").alias("n"))
    best = [F.min(F.when(F.col("attribute") == a, F.struct((-F.col("n")).alias("rank"), "value")))["value"].alias(f"best_{a}") for a in ATTRIBUTES]
    winners = counted.groupBy("imei_tac").agg(*best)
    differs = reduce(lambda a, b: a | b, [F.coalesce(F.col(a) != F.col(f"best_{a}"), F.lit(False)) for a in ATTRIBUTES])
    agreed = variants.join(winners, "imei_tac", "left").groupBy("imei_tac").agg(
        *[F.first(f"best_{a}").alias(a) for a in ATTRIBUTES], F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).alias("conflicting_rows")
    )
    owners = known.groupBy("imei_tac").agg(F.count_distinct("msisdn").alias("subscribers"))
    return agreed.join(owners, "imei_tac").select("imei_tac", *ATTRIBUTES, "subscribers", "conflicting_rows")


def complete_register(device: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every device row, with missing attributes taken from its handset type's catalog record where that has one."""
    donor = size_checked(catalog.select(F.col("imei_tac").alias("_type"), *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES]))
    joined = device.join(donor, F.col("imei_tac") == F.col("_type"), "left")
    return joined.select(*[F.coalesce(stated(c), F.col(f"_{c}"), F.col(c)).alias(c) if c in ATTRIBUTES else F.col(c) for c in device.columns])
