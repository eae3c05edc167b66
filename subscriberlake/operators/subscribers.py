"""One record per subscriber from all that is known of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import exact_sum
from ..schemas import CRM_ATTRIBUTES


def subscriber_profile(clean_crm: DataFrame, device: DataFrame, weekly: DataFrame) -> DataFrame:
    """Cleaned attributes, handsets and revenue history of every subscriber found in any input.

    ``weekly`` has one row per subscriber and week (``arrivals.revenue_without_resends``).
    Each input is reduced to one row per subscriber before they are joined, so
    several handsets do not multiply revenue.
    """
    handsets = device.where(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(
        F.count_distinct("imei_tac").alias("devices"), F.sort_array(F.collect_set("brand_name")).alias("brand_names")
    )
    paid_week = F.when(F.col("revenue_usd") > 0, F.col("week_number"))
    history = weekly.where(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(
        exact_sum(F.col("revenue_usd")).cast("double").alias("revenue_usd"),
        F.count(paid_week).alias("paying_weeks"),
        F.min(paid_week).alias("first_paying_week"),
        F.max(paid_week).alias("last_paying_week"),
    )
    known = clean_crm.where(F.col("msisdn").isNotNull()).select("msisdn", *CRM_ATTRIBUTES)
    return known.join(handsets, "msisdn", "full").join(history, "msisdn", "full").select(
        "msisdn",
        *CRM_ATTRIBUTES,
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        F.coalesce("brand_names", F.array().cast("array<string>")).alias("brand_names"),
        "revenue_usd",
        F.coalesce("paying_weeks", F.lit(0)).cast("long").alias("paying_weeks"),
        "first_paying_week",
        "last_paying_week",
    )
