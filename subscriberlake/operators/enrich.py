"""Joining revenue to the cleaned subscriber and handset tables.

``enriched_rows`` is the row-level enriched table: every revenue row,
repeated once per handset of its subscriber, with the subscriber's CRM
attributes.  ``enriched_facts`` carries exactly the same information at
(subscriber, week, handset) grain: revenue is first pre-aggregated per
(msisdn, week_number) with a map-side partial aggregate, so a subscriber with
a huge number of revenue rows (machine-to-machine lines) shrinks to one row
per week before any shuffle or join.  Each fact row stands for ``rows``
enriched rows whose revenue adds up to ``revenue_sum`` (exact decimal) with
extremes ``revenue_max`` / ``revenue_min``.  All report builders read facts;
``subscriber_facts`` makes those of the weekly refresh, and ``facts_from_rows``
turns a stored enriched table into facts as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import exact, exact_sum, times
from ..schemas import CRM_ATTRIBUTES, ENRICHED_COLUMNS

DEVICE_ATTRIBUTES = ["imei_tac", "brand_name", "model_name", "os_name", "os_vendor"]
FACT_MEASURES = ["rows", "revenue_sum", "revenue_max", "revenue_min", "device_count"]


def crm_device_data(clean_crm: DataFrame, clean_device: DataFrame) -> DataFrame:
    """Every clean subscriber with each of their cleaned handsets (left join; NULL msisdn matches nothing)."""
    device = clean_device.select("msisdn", *DEVICE_ATTRIBUTES)
    joined = clean_crm.join(device, "msisdn", "left")
    return joined.select("msisdn", *CRM_ATTRIBUTES, *DEVICE_ATTRIBUTES)


def subscriber_handsets(clean_device: DataFrame, clean_crm: DataFrame) -> DataFrame:
    """Everything known of each subscriber: one row per handset, or one row without a handset."""
    device = clean_device.where(F.col("msisdn").isNotNull()).select("msisdn", *DEVICE_ATTRIBUTES)
    crm = clean_crm.where(F.col("msisdn").isNotNull()).select("msisdn", *CRM_ATTRIBUTES)
    return device.join(crm, "msisdn", "full_outer")


def enriched_rows(revenue: DataFrame, handsets: DataFrame) -> DataFrame:
    """Row-level enriched revenue: revenue LEFT JOIN ``subscriber_handsets`` on msisdn.

    Given a stored table this is the only join of its stage, so adaptive
    execution can split a subscriber with very many revenue rows over several tasks.
    """
    rows = revenue.select("msisdn", "week_number", F.col("revenue_usd").alias("revenue"))
    return rows.join(handsets, "msisdn", "left").select(*ENRICHED_COLUMNS)


def subscriber_weeks(revenue: DataFrame, weekly: bool = True) -> DataFrame:
    """Revenue pre-aggregated per (msisdn, week_number); NULL keys and weeks are groups of their own.

    With ``weekly=False`` revenue is aggregated per msisdn only and
    ``week_number`` is NULL: the aggregate's shuffle is then keyed on msisdn
    alone, which the following joins reuse instead of shuffling again.
    """
    keys = ["msisdn", "week_number"] if weekly else ["msisdn"]
    agg = revenue.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum(F.col("revenue_usd")).alias("revenue_sum"),
        F.max("revenue_usd").alias("revenue_max"),
        F.min("revenue_usd").alias("revenue_min"),
    )
    if weekly:
        return agg
    return agg.select("msisdn", F.lit(None).cast("int").alias("week_number"), "rows", "revenue_sum", "revenue_max", "revenue_min")


def subscriber_facts(revenue: DataFrame, handsets: DataFrame) -> DataFrame:
    """``enriched_rows(revenue, handsets)`` as facts, one for each subscriber, week and handset row.

    Revenue is summed per subscriber and week before the join, so the wide rows never move.
    """
    facts = subscriber_weeks(revenue).join(handsets, "msisdn", "left").withColumn("device_count", F.lit(None).cast("long"))
    return facts.select("msisdn", "week_number", *DEVICE_ATTRIBUTES, *CRM_ATTRIBUTES, *FACT_MEASURES)


def device_profile(clean_device: DataFrame) -> DataFrame:
    """Cleaned handset rows with ``device_count``, the number of handset rows of the subscriber."""
    device = clean_device.select("msisdn", *DEVICE_ATTRIBUTES)
    counts = device.groupBy("msisdn").agg(F.count(F.lit(1)).alias("device_count"))
    return device.join(counts, "msisdn", "inner")


# How handsets enter the facts (see ``enriched_facts``).
HANDSET_MODES = ("rows", "rows_with_count", "count", "none")


def _null_columns(types: dict[str, str]) -> list:
    return [F.lit(None).cast(t).alias(c) for c, t in types.items()]


def enriched_facts(
    revenue: DataFrame,
    clean_device: DataFrame,
    clean_crm: DataFrame | None,
    handsets: str = "rows_with_count",
    crm_attributes: bool = True,
    weekly: bool = True,
) -> DataFrame:
    """Enriched revenue at (msisdn, week_number, handset) grain with row-count and revenue measures.

    Reports that never group by week pass ``weekly=False``: facts are then at
    (msisdn, handset) grain with a NULL week (see ``subscriber_weeks``).

    ``handsets`` says how much of the handset side a report needs:

    * ``"rows"``: one fact per handset row, with its attributes;
    * ``"rows_with_count"``: as ``rows``, plus ``device_count``, the number
      of handset rows of the subscriber (1 when there is none);
    * ``"count"``: no handset attribute is read; one fact per subscriber and
      week whose row count and revenue are multiplied by the number of
      handset rows (revenue repeats once per handset in the enriched table);
    * ``"none"``: handsets are not joined; only right for reports that count
      distinct subscribers, which repetition does not change.

    With ``crm_attributes=False`` the CRM join is skipped; the clean CRM
    table holds one row per subscriber, so the join never changes the row
    count.  Skipped columns are NULL.
    """
    if handsets not in HANDSET_MODES:
        raise ValueError(f"handsets must be one of {HANDSET_MODES}")
    weeks = subscriber_weeks(revenue, weekly)
    no_device_columns = _null_columns({c: "string" for c in DEVICE_ATTRIBUTES})
    if handsets == "rows":
        device = clean_device.select("msisdn", *DEVICE_ATTRIBUTES)
        facts = weeks.join(device, "msisdn", "left").withColumn("device_count", F.lit(None).cast("long"))
    elif handsets == "rows_with_count":
        facts = weeks.join(device_profile(clean_device), "msisdn", "left").withColumn(
            "device_count", F.coalesce(F.col("device_count"), F.lit(1).cast("long"))
        )
    elif handsets == "count":
        counts = clean_device.groupBy("msisdn").agg(F.count(F.lit(1)).alias("device_count"))
        k = F.coalesce(F.col("device_count"), F.lit(1).cast("long"))
        facts = weeks.join(counts, "msisdn", "left").select(
            "msisdn",
            "week_number",
            *no_device_columns,
            (F.col("rows") * k).alias("rows"),
            times(F.col("revenue_sum"), k).alias("revenue_sum"),
            "revenue_max",
            "revenue_min",
            k.alias("device_count"),
        )
    else:
        facts = weeks.select("*", *no_device_columns, F.lit(None).cast("long").alias("device_count"))
    if crm_attributes:
        facts = facts.join(clean_crm.select("msisdn", *CRM_ATTRIBUTES), "msisdn", "left")
    else:
        facts = facts.select("*", *_null_columns(CRM_TYPES))
    return facts.select(
        "msisdn",
        "week_number",
        *DEVICE_ATTRIBUTES,
        *CRM_ATTRIBUTES,
        "rows",
        "revenue_sum",
        "revenue_max",
        "revenue_min",
        "device_count",
    )


CRM_TYPES = {
    "gender": "string",
    "year_of_birth": "int",
    "system_status": "string",
    "mobile_type": "string",
    "value_segment": "string",
}


def facts_from_rows(enriched: DataFrame) -> DataFrame:
    """Summarise a row-level enriched table as facts, one for each distinct set of attributes.

    ``device_count`` is not recoverable from stored rows and is NULL; the
    even-split report needs facts built by ``enriched_facts``.
    """
    facts = enriched.groupBy("msisdn", "week_number", *DEVICE_ATTRIBUTES, *CRM_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum(F.col("revenue")).alias("revenue_sum"),
        F.max("revenue").alias("revenue_max"),
        F.min("revenue").alias("revenue_min"),
    )
    return facts.withColumn("device_count", F.lit(None).cast("long"))
