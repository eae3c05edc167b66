"""Single charges: those far above what a subscriber usually pays, and the revenue to expect without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import exact_sum
from .lookup import size_checked
from .medians import grouped_median

# With fewer charges than this, a subscriber is compared with everyone's charges of the week.
OWN_HISTORY = 5
# Subscribers with this many charges are few; their usual charge goes to where the charges are.
BUSY = 100_000
# Weeks ahead to forecast, weeks to learn from, and how much less each earlier week counts.
HORIZON = 4
LEARNED_WEEKS = 8
DECAY = 0.8


def charges(revenue: DataFrame) -> DataFrame:
    """Revenue rows of a known subscriber with an amount above 0; NaN is no amount."""
    return revenue.where(F.col("msisdn").isNotNull() & (F.col("revenue_usd") > 0) & ~F.isnan("revenue_usd"))


def usual_charges(revenue: DataFrame) -> DataFrame:
    """Median charge of every subscriber with at least five charges: msisdn, own_usd, and their number (own_charges)."""
    medians = grouped_median(charges(revenue), ["msisdn"], "revenue_usd")
    return medians.where(F.col("rows") >= OWN_HISTORY).select("msisdn", F.col("median").alias("own_usd"), F.col("rows").alias("own_charges"))


def with_usual(revenue: DataFrame, usual: DataFrame) -> DataFrame:
    """All charges with ``usual_usd``: the subscriber's median, or else the median of all charges of the same week.

    ``usual`` holds the result of ``usual_charges``; pass it as a stored table, as
    it is read three times.  The charges of a busy subscriber are not gathered in one task.
    """
    rows = charges(revenue)
    weekly = grouped_median(rows, ["week_number"], "revenue_usd")
    weekly = size_checked(weekly.select(F.col("week_number").alias("_week"), F.col("median").alias("week_usd")))
    busy = F.broadcast(usual.where(F.col("own_charges") >= BUSY).drop("own_charges"))
    others = usual.where(F.col("own_charges") < BUSY).drop("own_charges")
    own = rows.join(busy, "msisdn").unionByName(rows.join(busy, "msisdn", "left_anti").join(others, "msisdn", "left"))
    found = own.join(weekly, F.col("week_number").eqNullSafe(F.col("_week")), "left")
    return found.select(*revenue.columns, F.coalesce("own_usd", "week_usd").alias("usual_usd"))


def suspicious(revenue: DataFrame, usual: DataFrame, factor: float = 100.0) -> DataFrame:
    """Charges above ``factor`` times the usual one, unchanged, with ``usual_usd``."""
    return with_usual(revenue, usual).where(F.col("revenue_usd") > factor * F.col("usual_usd"))


def segment_revenue(revenue: DataFrame, usual: DataFrame, clean_crm: DataFrame, factor: float = 100.0) -> DataFrame:
    """Revenue per value segment and week without suspicious charges: value_segment, week_number, revenue_usd.

    Charges are summed per subscriber and week before they meet the CRM records.
    """
    regular = with_usual(revenue, usual).where(F.col("revenue_usd") <= factor * F.col("usual_usd"))
    weekly = regular.groupBy("msisdn", "week_number").agg(exact_sum(F.col("revenue_usd")).alias("paid"))
    placed = weekly.join(clean_crm.select("msisdn", "value_segment"), "msisdn", "left")
    return placed.groupBy("value_segment", "week_number").agg(F.sum("paid").cast("double").alias("revenue_usd"))


def forecast(past: DataFrame, actual: DataFrame, week: int) -> DataFrame:
    """Expected and actual revenue of the four weeks after ``week`` for every segment with revenue up to then.

    Both inputs come from ``segment_revenue``; ``past`` from rows up to ``week``
    only.  The estimate is the mean of the last eight weeks, in which each
    earlier week counts a fifth less; a week without revenue counts as 0.
    Columns: value_segment, week_number, forecast_usd, actual_usd.
    """
    age = F.lit(week) - F.col("week_number")
    learned = [w for w in range(LEARNED_WEEKS) if week - w >= 1]
    total_weight = sum(DECAY**w for w in learned) or 1.0
    weighted = F.when(age.isin(learned), F.col("revenue_usd") * F.pow(F.lit(DECAY), age))
    levels = past.where(age >= 0).groupBy("value_segment").agg((F.coalesce(F.sum(weighted), F.lit(0.0)) / total_weight).alias("forecast_usd"))
    ahead = levels.withColumn("week_number", F.explode(F.sequence(F.lit(week + 1), F.lit(week + HORIZON))))
    known = actual.select(F.col("value_segment").alias("_segment"), F.col("week_number").alias("_week"), F.col("revenue_usd").alias("_usd"))
    same = F.col("value_segment").eqNullSafe(F.col("_segment")) & (F.col("week_number") == F.col("_week"))
    return ahead.join(known, same, "left").select("value_segment", "week_number", "forecast_usd", F.coalesce("_usd", F.lit(0.0)).alias("actual_usd"))
