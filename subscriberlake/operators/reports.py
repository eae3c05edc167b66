"""The report views: customers, devices and revenue by week and dimension.

Every builder reads *facts* (see ``enrich.enriched_facts``): rows at
(subscriber, week, handset) grain that each stand for ``rows`` enriched
revenue rows.  Results are exactly those of aggregating the row-level
enriched table, because

* distinct subscriber and handset counts do not depend on repeats;
* revenue sums are exact decimals, so summing per-week partial sums equals
  summing the rows;
* rounding is monotonic, so the extreme of rounded rows is the rounded
  extreme;
* the age-band row-pair counts only need the row counts per subscriber and
  dimension value.

"Customers" are subscribers with revenue.  Revenue repeats once per handset
of its subscriber, as in the enriched table; ``revenue_by_brand_week_even_split``
divides it instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.age import age, age_band
from ..functions.money import round4

ACTIVE = "ACTIVE"


def _active() -> Column:
    return F.col("system_status") == F.lit(ACTIVE)


def _when_active(col: Column) -> Column:
    return F.when(_active(), col)


def _revenue_sum() -> Column:
    return round4(F.sum("revenue_sum"))


# --- totals -----------------------------------------------------------------


def total_customers_overall(facts: DataFrame) -> DataFrame:
    return facts.agg(
        F.count_distinct("msisdn").alias("total_customers_overall"),
        F.count_distinct(_when_active(F.col("msisdn"))).alias("total_active_customers_overall"),
    )


def total_customers_week_wise(facts: DataFrame) -> DataFrame:
    """Per week; a week without active subscribers (and the NULL week) shows NULL actives."""
    active = F.count_distinct(_when_active(F.col("msisdn")))
    return facts.groupBy("week_number").agg(
        F.count_distinct("msisdn").alias("total_customers"),
        F.when(F.col("week_number").isNotNull(), F.nullif(active, F.lit(0))).alias("total_active_customers"),
    )


def total_devices_overall(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("imei_tac").isNotNull())
    return rows.agg(
        F.count_distinct("msisdn", "imei_tac").alias("total_devices_overall"),
        F.count_distinct(_when_active(F.col("msisdn")), F.col("imei_tac")).alias("total_active_devices_overall"),
    )


def total_devices_week_wise(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("imei_tac").isNotNull())
    active = F.count_distinct(_when_active(F.col("msisdn")), F.col("imei_tac"))
    return rows.groupBy("week_number").agg(
        F.count_distinct("msisdn", "imei_tac").alias("total_devices"),
        F.when(F.col("week_number").isNotNull(), F.nullif(active, F.lit(0))).alias("total_active_devices"),
    )


# --- distinct subscribers per dimension ---------------------------------------


def customers_by(facts: DataFrame, dimension: str, weekly: bool, measure: str = "total_customers") -> DataFrame:
    """Distinct subscribers per ``dimension`` (and week); NULL dimension values are ignored."""
    keys = ["week_number", dimension] if weekly else [dimension]
    return facts.where(F.col(dimension).isNotNull()).groupBy(*keys).agg(F.count_distinct("msisdn").alias(measure))


# --- revenue per dimension ------------------------------------------------------


def revenue_by(facts: DataFrame, dimension: str, weekly: bool, measure: str, week_first: bool = True) -> DataFrame:
    """Revenue sum (rounded half up to 4 places) per ``dimension`` (and week); NULL dimension values ignored."""
    if weekly:
        keys = ["week_number", dimension] if week_first else [dimension, "week_number"]
    else:
        keys = [dimension]
    return facts.where(F.col(dimension).isNotNull()).groupBy(*keys).agg(_revenue_sum().alias(measure))


def revenue_by_gender(facts: DataFrame, weekly: bool, measure: str) -> DataFrame:
    rows = facts.where(F.col("gender").isin("Male", "Female"))
    keys = ["gender", "week_number"] if weekly else ["gender"]
    return rows.groupBy(*keys).agg(_revenue_sum().alias(measure))


def with_age(facts: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    return facts.withColumn("age", age(F.col("year_of_birth"), as_of))


def revenue_by_age(facts: DataFrame, weekly: bool, measure: str, as_of: _dt.date | str | None = None) -> DataFrame:
    rows = with_age(facts, as_of).where(F.col("age").isNotNull())
    keys = ["age", "week_number"] if weekly else ["age"]
    return rows.groupBy(*keys).agg(_revenue_sum().alias(measure))


def revenue_extremes(facts: DataFrame, dimension: str) -> DataFrame:
    """Highest and lowest single revenue row per (week, dimension); NULL groups kept."""
    return facts.groupBy("week_number", dimension).agg(
        round4(F.max("revenue_max")).alias("highest_revenue"),
        round4(F.min("revenue_min")).alias("lowest_revenue"),
    )


def revenue_even_split(facts: DataFrame) -> DataFrame:
    """Weekly revenue per brand with each revenue row divided evenly over the subscriber's handsets."""
    share = F.col("revenue_sum") / F.col("device_count").cast("decimal(10,0)")
    rows = facts.where(F.col("brand_name").isNotNull())
    return rows.groupBy("week_number", "brand_name").agg(round4(F.sum(share)).alias("revenue"))


# --- age-band counts -------------------------------------------------------------


def _subscriber_bands(facts: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    return facts.where(F.col("msisdn").isNotNull()).withColumn("age_range", age_band(age(F.col("year_of_birth"), as_of)))


def band_pair_counts(facts: DataFrame, dimension: str, measure: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Row-pair counts per (age band, dimension value).

    A subscriber with ``n`` enriched rows, ``m`` of them with value ``v``,
    adds ``n * m`` to (band, v); ``n`` includes rows whose value is NULL.
    This equals the count of a self-join of the enriched rows on msisdn,
    without materialising any pairs.
    """
    rows = _subscriber_bands(facts, as_of)
    per_value = rows.groupBy("msisdn", "age_range", dimension).agg(F.sum("rows").alias("m"))
    n = F.sum("m").over(Window.partitionBy("msisdn"))
    with_n = per_value.withColumn("n", n).where(F.col(dimension).isNotNull())
    return with_n.groupBy("age_range", dimension).agg(F.sum(F.col("n") * F.col("m")).alias(measure))


def band_subscribers(facts: DataFrame, dimension: str, measure: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Distinct subscribers per (age band, dimension value)."""
    rows = _subscriber_bands(facts, as_of).where(F.col(dimension).isNotNull())
    return rows.groupBy("age_range", dimension).agg(F.count_distinct("msisdn").alias(measure))


# --- approximate distinct counts ---------------------------------------------------

# Size of the HyperLogLog sketches: 2^14 slots, a relative standard error
# of about 0.8 %; small groups stay in the sketch's compact list form.
SKETCH_LG_K = 14
# Groups whose estimate is at most this many subscribers are counted exactly;
# the margin over 1,000 covers the estimate's error at that size.
EXACT_UP_TO = 1_200


def approx_distinct(facts: DataFrame, keys: list[str], value: Column, measure: str, exact_up_to: int = EXACT_UP_TO) -> DataFrame:
    """Approximate distinct ``value`` per ``keys``: HyperLogLog++ for large groups, exact for small ones.

    Pass one estimates every group from mergeable sketches (partial
    aggregation, no shuffle of individual subscribers).  Pass two counts
    exactly, but only the rows of groups estimated at ``exact_up_to`` or
    fewer, so the exact work is bounded per group.
    """
    tagged = facts.select(*keys, value.alias("_v"))
    sketch = F.hll_sketch_agg(F.col("_v"), SKETCH_LG_K)
    estimate = tagged.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias("_approx"))
    small = estimate.where(F.col("_approx") <= exact_up_to).select(*keys)
    cond = None
    for k in keys:
        term = tagged[k].eqNullSafe(small[k])
        cond = term if cond is None else cond & term
    exact_counts = (
        tagged.join(small, cond, "left_semi").groupBy(*keys).agg(F.count_distinct("_v").alias("_exact"))
    )
    cond = None
    for k in keys:
        term = estimate[k].eqNullSafe(exact_counts[k])
        cond = term if cond is None else cond & term
    joined = estimate.join(exact_counts, cond, "left")
    return joined.select(*[estimate[k] for k in keys], F.coalesce(F.col("_exact"), F.col("_approx")).alias(measure))


def approx_customers_by_brand_week(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("brand_name").isNotNull())
    return approx_distinct(rows, ["week_number", "brand_name"], F.col("msisdn"), "approx_customers")


def approx_customers_week_wise(facts: DataFrame) -> DataFrame:
    total = approx_distinct(facts, ["week_number"], F.col("msisdn"), "approx_customers")
    active = approx_distinct(facts, ["week_number"], _when_active(F.col("msisdn")), "approx_active_customers")
    return total.join(active, total["week_number"].eqNullSafe(active["week_number"]), "left").select(
        total["week_number"], "approx_customers", "approx_active_customers"
    )


# --- the named report views ------------------------------------------------------------


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _sorted(df: DataFrame, *order: Column) -> DataFrame:
    return df.orderBy(*order)


def _view_functions():
    """Name -> builder(facts, as_of) for the 28 report views and their companions."""
    views = {
        "total_customers_overall": lambda f, a: total_customers_overall(f),
        "total_customers_week_wise": lambda f, a: _sorted(total_customers_week_wise(f), _asc("week_number")),
        "total_devices_overall": lambda f, a: total_devices_overall(f),
        "total_devices_week_wise": lambda f, a: _sorted(total_devices_week_wise(f), _asc("week_number")),
        "customers_by_brand_overall": lambda f, a: _sorted(
            customers_by(f, "brand_name", False), _desc("total_customers"), _asc("brand_name")
        ),
        "customers_by_brand_week_wise": lambda f, a: _sorted(
            customers_by(f, "brand_name", True), _asc("week_number"), _desc("total_customers"), _asc("brand_name")
        ),
        "customers_by_mobile_type_overall": lambda f, a: _sorted(
            customers_by(f, "mobile_type", False), _desc("total_customers"), _asc("mobile_type")
        ),
        "customers_by_mobile_type_week_wise": lambda f, a: _sorted(
            customers_by(f, "mobile_type", True), _asc("week_number"), _desc("total_customers"), _asc("mobile_type")
        ),
        "customers_by_os_overall": lambda f, a: customers_by(f, "os_name", False, "total_customers_by_os_name"),
        "customers_by_os_week_wise": lambda f, a: _sorted(customers_by(f, "os_name", True), _asc("week_number"), _asc("os_name")),
        "revenue_by_age_overall": lambda f, a: _sorted(revenue_by_age(f, False, "revenue_by_age_overall", a), _asc("age")),
        "revenue_by_age_week_wise": lambda f, a: _sorted(
            revenue_by_age(f, True, "revenue_by_age_weekwise", a), _asc("week_number"), _asc("age")
        ),
        "revenue_by_brand_overall": lambda f, a: _sorted(
            revenue_by(f, "brand_name", False, "revenue_by_brand_overall"), _desc("revenue_by_brand_overall"), _asc("brand_name")
        ),
        "revenue_by_brand_week_wise": lambda f, a: _sorted(
            revenue_by(f, "brand_name", True, "revenue_by_brand_weekwise"), _asc("week_number"), _asc("brand_name")
        ),
        "revenue_by_gender_overall": lambda f, a: revenue_by_gender(f, False, "revenue_by_gender_overall"),
        "revenue_by_gender_week_wise": lambda f, a: _sorted(
            revenue_by_gender(f, True, "revenue_by_gender_weekwise"), _asc("week_number"), _asc("gender")
        ),
        "revenue_by_mobile_type_overall": lambda f, a: revenue_by(f, "mobile_type", False, "revenue_by_mobile_type_overall"),
        "revenue_by_mobile_type_week_wise": lambda f, a: _sorted(
            revenue_by(f, "mobile_type", True, "revenue_by_mobile_type_weekwise"), _asc("week_number"), _asc("mobile_type")
        ),
        "revenue_by_os_overall": lambda f, a: _sorted(
            revenue_by(f, "os_name", False, "revenue_by_os_name_overall"), _desc("revenue_by_os_name_overall"), _asc("os_name")
        ),
        "revenue_by_os_week_wise": lambda f, a: _sorted(
            revenue_by(f, "os_name", True, "revenue_by_os_name_weekwise"),
            _asc("week_number"),
            _asc("revenue_by_os_name_weekwise"),
            _asc("os_name"),
        ),
        "revenue_by_os_vendor_overall": lambda f, a: _sorted(
            revenue_by(f, "os_vendor", False, "revenue_by_os_vendor_overall"),
            _desc("revenue_by_os_vendor_overall"),
            _asc("os_vendor"),
        ),
        "revenue_by_os_vendor_week_wise": lambda f, a: _sorted(
            revenue_by(f, "os_vendor", True, "revenue_by_os_vendor_weekwise"),
            _asc("week_number"),
            _asc("revenue_by_os_vendor_weekwise"),
            _asc("os_vendor"),
        ),
        "revenue_by_value_segment_overall": lambda f, a: revenue_by(
            f, "value_segment", False, "revenue_by_value_segment_overall"
        ),
        "revenue_by_value_segment_week_wise": lambda f, a: _sorted(
            revenue_by(f, "value_segment", True, "revenue_by_value_segment_weekwise"), _asc("week_number"), _asc("value_segment")
        ),
        "weekly_revenue_by_brand": lambda f, a: _sorted(revenue_extremes(f, "brand_name"), _asc("week_number"), _asc("brand_name")),
        "weekly_revenue_by_os": lambda f, a: _sorted(revenue_extremes(f, "os_name"), _asc("week_number"), _asc("os_name")),
        "brand_by_age_segment": lambda f, a: _sorted(
            band_pair_counts(f, "brand_name", "brand_count", a), _asc("age_range"), _asc("brand_name")
        ),
        "os_by_age_segment": lambda f, a: _sorted(band_pair_counts(f, "os_name", "os_count", a), _asc("age_range"), _asc("os_name")),
        "revenue_by_brand_week_even_split": lambda f, a: _sorted(revenue_even_split(f), _asc("week_number"), _asc("brand_name")),
        "brand_by_age_segment_distinct": lambda f, a: _sorted(
            band_subscribers(f, "brand_name", "subscribers", a), _asc("age_range"), _asc("brand_name")
        ),
        "approx_customers_by_brand_week": lambda f, a: approx_customers_by_brand_week(f),
        "approx_customers_week_wise": lambda f, a: approx_customers_week_wise(f),
    }
    return views


VIEWS = _view_functions()

# What each view reads of the enriched table: how handsets enter the facts
# (see ``enrich.enriched_facts``) and whether CRM attributes are read.
DEVICE, CRM, BOTH = ("rows", False), ("count", True), ("rows", True)
DISTINCT_CRM = ("none", True)
# Views that never group by week: their facts can be aggregated per subscriber.
OVERALL_VIEWS = {
    "total_customers_overall",
    "total_devices_overall",
    "customers_by_brand_overall",
    "customers_by_mobile_type_overall",
    "customers_by_os_overall",
    "revenue_by_age_overall",
    "revenue_by_brand_overall",
    "revenue_by_gender_overall",
    "revenue_by_mobile_type_overall",
    "revenue_by_os_overall",
    "revenue_by_os_vendor_overall",
    "revenue_by_value_segment_overall",
    "brand_by_age_segment",
    "os_by_age_segment",
    "brand_by_age_segment_distinct",
}

# Views that read the operating system or its vendor.
OS_VIEWS = {
    "customers_by_os_overall",
    "customers_by_os_week_wise",
    "revenue_by_os_overall",
    "revenue_by_os_week_wise",
    "revenue_by_os_vendor_overall",
    "revenue_by_os_vendor_week_wise",
    "weekly_revenue_by_os",
    "os_by_age_segment",
}

NEEDS = {
    "total_customers_overall": DISTINCT_CRM,
    "total_customers_week_wise": DISTINCT_CRM,
    "total_devices_overall": BOTH,
    "total_devices_week_wise": BOTH,
    "customers_by_brand_overall": DEVICE,
    "customers_by_brand_week_wise": DEVICE,
    "customers_by_mobile_type_overall": DISTINCT_CRM,
    "customers_by_mobile_type_week_wise": DISTINCT_CRM,
    "customers_by_os_overall": DEVICE,
    "customers_by_os_week_wise": DEVICE,
    "revenue_by_age_overall": CRM,
    "revenue_by_age_week_wise": CRM,
    "revenue_by_brand_overall": DEVICE,
    "revenue_by_brand_week_wise": DEVICE,
    "revenue_by_gender_overall": CRM,
    "revenue_by_gender_week_wise": CRM,
    "revenue_by_mobile_type_overall": CRM,
    "revenue_by_mobile_type_week_wise": CRM,
    "revenue_by_os_overall": DEVICE,
    "revenue_by_os_week_wise": DEVICE,
    "revenue_by_os_vendor_overall": DEVICE,
    "revenue_by_os_vendor_week_wise": DEVICE,
    "revenue_by_value_segment_overall": CRM,
    "revenue_by_value_segment_week_wise": CRM,
    "weekly_revenue_by_brand": DEVICE,
    "weekly_revenue_by_os": DEVICE,
    "brand_by_age_segment": BOTH,
    "os_by_age_segment": BOTH,
    "revenue_by_brand_week_even_split": ("rows_with_count", False),
    "brand_by_age_segment_distinct": BOTH,
    "approx_customers_by_brand_week": DEVICE,
    "approx_customers_week_wise": DISTINCT_CRM,
}

# The 28 views defined over the enriched table by the reporting refresh.
REPORT_VIEW_NAMES = list(VIEWS)[:28]


def report_view(name: str, facts: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Build the named report view from facts."""
    return VIEWS[name](facts, as_of)

# What each view reports, in one line.
DESCRIPTIONS = {
    "total_customers_overall": "Subscribers with revenue, and how many of them are ACTIVE.",
    "total_customers_week_wise": "Per week: subscribers with revenue and the ACTIVE ones (NULL when none).",
    "total_devices_overall": "Distinct subscriber-handset pairs behind revenue, in total and for ACTIVE subscribers.",
    "total_devices_week_wise": "Per week: distinct subscriber-handset pairs behind revenue, in total and ACTIVE (NULL when none).",
    "customers_by_brand_overall": "Subscribers with revenue per handset brand, most first.",
    "customers_by_brand_week_wise": "Subscribers with revenue per week and handset brand.",
    "customers_by_mobile_type_overall": "Subscribers with revenue per plan type, most first.",
    "customers_by_mobile_type_week_wise": "Subscribers with revenue per week and plan type.",
    "customers_by_os_overall": "Subscribers with revenue per operating system.",
    "customers_by_os_week_wise": "Subscribers with revenue per week and operating system.",
    "revenue_by_age_overall": "Revenue per subscriber age (as of the reporting date).",
    "revenue_by_age_week_wise": "Revenue per subscriber age and week.",
    "revenue_by_brand_overall": "Revenue per handset brand, largest first (repeated once per handset).",
    "revenue_by_brand_week_wise": "Revenue per week and handset brand.",
    "revenue_by_gender_overall": "Revenue of Male and Female subscribers.",
    "revenue_by_gender_week_wise": "Revenue of Male and Female subscribers per week.",
    "revenue_by_mobile_type_overall": "Revenue per plan type.",
    "revenue_by_mobile_type_week_wise": "Revenue per week and plan type.",
    "revenue_by_os_overall": "Revenue per operating system, largest first.",
    "revenue_by_os_week_wise": "Revenue per week and operating system.",
    "revenue_by_os_vendor_overall": "Revenue per OS vendor, largest first.",
    "revenue_by_os_vendor_week_wise": "Revenue per week and OS vendor.",
    "revenue_by_value_segment_overall": "Revenue per value segment.",
    "revenue_by_value_segment_week_wise": "Revenue per week and value segment.",
    "weekly_revenue_by_brand": "Highest and lowest single revenue row per week and brand (unknown brand kept).",
    "weekly_revenue_by_os": "Highest and lowest single revenue row per week and OS (unknown OS kept).",
    "brand_by_age_segment": "Row-pair counts of brand per ten-year age band, as the report defines them.",
    "os_by_age_segment": "Row-pair counts of OS per ten-year age band, as the report defines them.",
    "revenue_by_brand_week_even_split": "Revenue per week and brand with each revenue row split evenly over the subscriber's handsets.",
    "brand_by_age_segment_distinct": "Distinct subscribers per age band and brand.",
    "approx_customers_by_brand_week": "Approximate subscribers with revenue per week and brand (exact for small groups).",
    "approx_customers_week_wise": "Approximate subscribers with revenue, and ACTIVE ones, per week (exact for small weeks).",
}
