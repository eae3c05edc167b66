"""Arrival quality of the landed revenue rows: lateness and resent rows.

Revenue files normally land a day or two after their week ends; late files
and resends are appended like any other upload and only the consolidation
step sums them.  These reports size both effects per week before revenue is
reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import exact, exact_sum, round4, times


def week_end(week: F.Column, year: int) -> F.Column:
    """Start of the Monday after ISO week ``week`` of ``year`` (UTC), i.e. the end of that week."""
    # ISO week 1 starts on the Monday of the week that holds January 4th.
    jan4 = F.make_date(F.lit(year), F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    # Midnight UTC of that day, whatever the session time zone.
    return F.timestamp_seconds(F.unix_date(F.date_add(week1_monday, week * 7)).cast("long") * 86_400)


def late_arrivals(revenue: DataFrame, year: int, grace_days: int = 2) -> DataFrame:
    """Per week: rows, rows landed more than ``grace_days`` after the week ended, and the largest delay.

    Columns: week_number, total_rows, late_rows, late_revenue, max_delay_days.
    Rows with a NULL week are left out (their week cannot be placed).
    """
    rows = revenue.where(F.col("week_number").isNotNull())
    end = week_end(F.col("week_number"), year)
    delay_days = (F.unix_micros(F.col("file_modified_at")) - F.unix_micros(end)) / F.lit(86_400_000_000.0)
    late = delay_days > F.lit(grace_days)
    return rows.groupBy("week_number").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        round4(exact_sum(F.when(late, F.col("revenue_usd")))).alias("late_revenue"),
        F.round(F.max(delay_days), 2).alias("max_delay_days"),
    )


def resent_rows(revenue: DataFrame) -> DataFrame:
    """Per week: copies of a revenue row that landed again in a later file.

    A (msisdn, week_number, revenue_usd) found in several files counts every
    copy outside the earliest-landed of those files as resent.  Columns:
    week_number, resent_rows, resent_revenue.  Rows with a NULL key, week or
    amount are left out.  Two partial aggregates; no row pairs are formed.
    """
    keys = ["msisdn", "week_number", "revenue_usd"]
    keyed = revenue.where(F.col("msisdn").isNotNull() & F.col("week_number").isNotNull() & F.col("revenue_usd").isNotNull())
    per_file = keyed.groupBy(*keys, "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("file_modified_at").alias("landed")
    )
    per_row = per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").alias("copies"),
        F.min_by("n", F.struct("landed", "source_file")).alias("first_copies"),
    )
    resent = (F.col("copies") - F.col("first_copies")).alias("resent")
    counted = per_row.where(F.col("files") > 1).select("week_number", "revenue_usd", resent)
    amount = times(exact(F.col("revenue_usd")), F.col("resent"))
    return counted.groupBy("week_number").agg(
        F.sum("resent").alias("resent_rows"),
        round4(F.sum(amount)).alias("resent_revenue"),
    )


def revenue_without_resends(revenue: DataFrame) -> DataFrame:
    """Per subscriber and week: revenue of the charges, and what re-sent copies would add to it.

    Rows with the same subscriber, week and amount belong together.  Those
    landed at the earliest time are charges, later ones are copies.  Columns:
    msisdn, week_number, revenue_usd, charges, resent_rows, resent_revenue.
    NULL is a value of its own in every key; NULL amounts add no revenue.
    """
    charge = ["msisdn", "week_number", "revenue_usd"]
    landed = revenue.groupBy(*charge, "file_modified_at").agg(F.count(F.lit(1)).alias("n"))
    per_charge = landed.groupBy(*charge).agg(F.min_by("n", "file_modified_at").alias("charges"), F.sum("n").alias("landed"))
    amount, copies = exact(F.col("revenue_usd")), F.col("landed") - F.col("charges")
    return per_charge.groupBy("msisdn", "week_number").agg(
        F.sum(times(amount, F.col("charges"))).cast("double").alias("revenue_usd"),
        F.sum("charges").alias("charges"),
        F.sum(copies).alias("resent_rows"),
        F.coalesce(F.sum(times(amount, copies)).cast("double"), F.lit(0.0)).alias("resent_revenue"),
    )


def delivery_differences(landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Revenue rows that landed and were delivered a different number of times.

    Both inputs have msisdn, week_number, revenue_usd and timestamp; NULLs
    equal each other.  Adds landed_rows and delivered_rows.  Both sides are
    counted in one aggregate, so no row is joined to its many copies.
    """
    keys = ["msisdn", "week_number", "revenue_usd", "timestamp"]
    both = landed.select(*keys, F.lit(True).alias("landed")).union(delivered.select(*keys, F.lit(False)))
    counts = both.groupBy(*keys).agg(F.count_if("landed").alias("landed_rows"), F.count_if(~F.col("landed")).alias("delivered_rows"))
    return counts.where("landed_rows <> delivered_rows")
