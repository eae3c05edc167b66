"""How long subscribers keep paying: retention by cohort, and the chance to stop.

A subscriber pays in a week when a revenue row of that week is above 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.money import exact_sum

# Weeks without payment that count as having stopped.
CHURN_WEEKS = 4
# Earlier weeks from which churn rates are learned.
REFERENCE_WEEKS = 8
# A rare payment pattern's churn rate leans on the rate of its recent part with the weight of this many subscribers.
PRIOR_WEIGHT = 20.0


def paid_rows(revenue: DataFrame) -> DataFrame:
    return revenue.where(F.col("msisdn").isNotNull() & F.col("week_number").isNotNull() & (F.col("revenue_usd") > 0))


def retention(revenue: DataFrame) -> DataFrame:
    """Per first paying week and weeks since then: how many of the cohort still pay, and their revenue.

    Columns: cohort_week, weeks_since, cohort_size, paying_subscribers,
    retention, revenue_usd.  Revenue is reduced to one row per subscriber and
    week before cohorts are formed.
    """
    weeks = paid_rows(revenue).groupBy("msisdn", "week_number").agg(exact_sum(F.col("revenue_usd")).alias("paid"))
    placed = weeks.withColumn("cohort_week", F.min("week_number").over(Window.partitionBy("msisdn")))
    cells = placed.groupBy("cohort_week", (F.col("week_number") - F.col("cohort_week")).alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("paying_subscribers"), F.sum("paid").cast("double").alias("revenue_usd")
    )
    first = F.when(F.col("weeks_since") == 0, F.col("paying_subscribers"))
    sized = cells.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_week")))
    return sized.select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "paying_subscribers",
        (F.col("paying_subscribers") / F.col("cohort_size")).alias("retention"),
        "revenue_usd",
    )


def _paid_in(first: Column, weeks: int) -> Column:
    """Bits of the ``weeks`` weeks from ``first`` on, the earliest lowest."""
    return F.call_function("shiftright", F.col("paid"), first).bitwiseAND(F.lit((1 << weeks) - 1))


def _pattern(week: Column) -> list[Column]:
    """What is known of a subscriber at the end of ``week``: the last four weeks, and how many of the eight before were paid."""
    return [_paid_in(week - 3 + 8, 4).alias("recent"), F.bit_count(_paid_in(week - 11 + 8, 8)).alias("earlier")]


def churn(revenue: DataFrame, week: int) -> DataFrame:
    """Every subscriber who paid in the four weeks up to ``week``, with the chance to pay in none of the next four.

    The chance is the share of earlier subscribers with the same payment
    pattern who stopped, over the last weeks whose outcome is known by
    ``week``.  Later weeks only decide ``churned``.  Without any earlier
    outcome the chance is one half.  Columns: msisdn, churn_probability, churned.
    """
    # One bit for each ISO week (1 to 53), after eight empty ones, holds a subscriber's whole year.
    in_year = paid_rows(revenue).where(F.col("week_number").between(1, 53))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("week_number") + 8)
    year = in_year.groupBy("msisdn").agg(F.bit_or(bit).alias("paid"))
    last = week - CHURN_WEEKS
    known = range(max(CHURN_WEEKS, last - REFERENCE_WEEKS + 1), last + 1)
    at = F.array([F.lit(w) for w in known]).cast("array<int>")
    past = year.select("paid", F.explode(at).alias("at"))
    stopped = (_paid_in(F.col("at") + 1 + 8, CHURN_WEEKS) == 0).cast("long").alias("stopped")
    outcomes = past.select(*_pattern(F.col("at")), stopped).where("recent <> 0")
    # At most 15 recent patterns times 9 counts, however many subscribers there are.
    rates = outcomes.groupBy("recent", "earlier").agg(F.count(F.lit(1)).alias("n"), F.sum("stopped").alias("k"))
    per_recent, everyone = Window.partitionBy("recent"), Window.partitionBy(F.lit(0))
    overall = F.sum("k").over(everyone) / F.sum("n").over(everyone)
    shared = (F.sum("k").over(per_recent) + overall * PRIOR_WEIGHT) / (F.sum("n").over(per_recent) + PRIOR_WEIGHT)
    rates = rates.select("recent", "earlier", ((F.col("k") + shared * PRIOR_WEIGHT) / (F.col("n") + PRIOR_WEIGHT)).alias("exact"), shared.alias("shared"), overall.alias("overall"))
    fallback = rates.groupBy("recent").agg(F.max("shared").alias("shared"))
    scored = year.select("msisdn", *_pattern(F.lit(week)), (_paid_in(F.lit(week + 1 + 8), CHURN_WEEKS) == 0).alias("churned")).where("recent <> 0")
    found = scored.join(F.broadcast(rates.select("recent", "earlier", "exact")), ["recent", "earlier"], "left").join(F.broadcast(fallback), "recent", "left")
    return found.select("msisdn", F.coalesce("exact", "shared", F.lit(0.5)).alias("churn_probability"), "churned")
