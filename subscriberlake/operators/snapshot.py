"""All reports of the weekly refresh as one long table, from two passes over the facts.

Revenue and its extremes come from one grouping-sets aggregate by week and
each dimension; overall sums add up the weekly ones.  Distinct subscribers and
handsets come from one aggregate per subscriber and dimension value that keeps
the weeks, so that overall and weekly counts share it.  The row pairs of the age
bands use the same aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.age import age, age_band
from ..functions.money import round4
from ..sources.store import TableStore
from .reports import ACTIVE

COLUMNS = "report string, week_number int, age_range string, item string, measure string, value double"
# Report dimension -> its column, and the name in the value columns of its revenue reports.
REVENUE = {
    "age": ("age", "age"),
    "brand": ("brand_name", "brand"),
    "gender": ("gender", "gender"),
    "mobile_type": ("mobile_type", "mobile_type"),
    "os": ("os_name", "os_name"),
    "os_vendor": ("os_vendor", "os_vendor"),
    "value_segment": ("value_segment", "value_segment"),
}
EXTREMES = {"brand": "weekly_revenue_by_brand", "os": "weekly_revenue_by_os"}
CUSTOMERS = {"brand": "brand_name", "mobile_type": "mobile_type", "os": "os_name"}
BANDS = {"brand": "brand_by_age_segment", "os": "os_by_age_segment"}


def _lines(df: DataFrame, *lines: tuple) -> DataFrame:
    """One output row for each (condition, report, week, age range, item, measure, value) of every row."""
    fields = [f.split()[0] for f in COLUMNS.split(", ")]
    kinds = [f.split()[1] for f in COLUMNS.split(", ")]

    def row(values: tuple) -> Column:
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast(kind).alias(name) for v, name, kind in zip(values, fields, kinds)])

    made = F.array(*[F.when(condition, row(values)) for condition, *values in lines])
    return df.select(F.inline(F.array_compact(made)))


def _revenue_reports(facts: DataFrame) -> DataFrame:
    columns = [column for column, _ in REVENUE.values()]
    sets = [["week_number", column] for column in columns]
    sums = facts.groupingSets(sets, "week_number", *columns).agg(
        F.grouping_id().alias("set"), F.sum("revenue_sum").alias("total"), F.max("revenue_max").alias("most"), F.min("revenue_min").alias("least")
    )
    # Every set groups by the week and leaves out all dimensions but one.
    of_set = {name: (1 << len(columns)) - 1 - (1 << len(columns) - 1 - i) for i, name in enumerate(REVENUE)}
    dimension = F.coalesce(*[F.when(F.col("set") == number, F.lit(name)) for name, number in of_set.items()])
    item = F.coalesce(*[F.when(F.col("set") == of_set[name], F.col(column).cast("string")) for name, (column, _) in REVENUE.items()])
    weekly = sums.select(dimension.alias("dimension"), "week_number", item.alias("item"), "total", "most", "least")
    shown = F.col("item").isNotNull() & ((F.col("dimension") != "gender") | F.col("item").isin("Male", "Female"))
    named = F.coalesce(*[F.when(F.col("dimension") == name, F.lit(label)) for name, (_, label) in REVENUE.items()])

    def revenue(span: str) -> tuple[Column, Column]:
        return F.concat(F.lit("revenue_by_"), "dimension", F.lit(f"_{span}")), F.concat(F.lit("revenue_by_"), named, F.lit("_" + span.replace("week_wise", "weekwise")))

    report, measure = revenue("week_wise")
    extremes = F.coalesce(*[F.when(F.col("dimension") == name, F.lit(label)) for name, label in EXTREMES.items()])
    by_week = _lines(
        weekly,
        (shown, report, F.col("week_number"), None, F.col("item"), measure, round4(F.col("total"))),
        (extremes.isNotNull(), extremes, F.col("week_number"), None, F.col("item"), "highest_revenue", round4(F.col("most"))),
        (extremes.isNotNull(), extremes, F.col("week_number"), None, F.col("item"), "lowest_revenue", round4(F.col("least"))),
    )
    report, measure = revenue("overall")
    overall = weekly.where(shown).groupBy("dimension", "item").agg(F.sum("total").alias("total"))
    return by_week.union(_lines(overall, (F.lit(True), report, None, None, F.col("item"), measure, round4(F.col("total")))))


def _valued(facts: DataFrame) -> DataFrame:
    """The facts of known subscribers, once for each dimension, with the fact's ``item`` there.

    Dimension 'customers' has one value; 'devices' has the subscriber's handsets.
    """
    values = {"customers": F.lit(None).cast("string"), "devices": F.col("imei_tac"), **{name: F.col(column) for name, column in CUSTOMERS.items()}}
    each = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("item")) for name, value in values.items()])
    return facts.where(F.col("msisdn").isNotNull()).select("msisdn", "week_number", "rows", "system_status", "age_range", F.inline(each))


SUBSCRIBER_VALUE = ["msisdn", "system_status", "age_range", "dimension", "item"]


def _subscriber_values(facts: DataFrame) -> DataFrame:
    """Per subscriber and value of each dimension: the weeks with revenue, and the rows behind it.

    Bit n of ``weeks`` stands for week n, from 0 to 63; ``no_week`` tells of revenue
    without a week.  Numbers of fixed width keep the aggregate small and unsorted.
    """
    bit = F.when(F.col("week_number").between(0, 63), F.expr("shiftleft(1L, week_number)"))
    return _valued(facts).groupBy(*SUBSCRIBER_VALUE).agg(
        F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("weeks"), F.bool_or(F.col("week_number").isNull()).alias("no_week"), F.sum("rows").alias("rows")
    )


def _customer_reports(values: DataFrame, facts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Distinct subscribers and handsets; ``weeks`` has every week with revenue, which totals also list when no subscriber is known."""
    known = F.expr("filter(sequence(0, 63), w -> getbit(weeks, w) = 1)")
    unknown = F.array(F.lit(None).cast("int"))

    def spans(weekly: bool, numbers: Column) -> Column:
        return F.transform(numbers, lambda w: F.struct(F.lit(weekly).alias("weekly"), w.alias("week_number")))

    spanned = F.concat(spans(True, F.when(F.col("no_week"), F.concat(known, unknown)).otherwise(known)), spans(False, unknown))
    # Weeks that have no bit are odd numbers in the data, and rare.
    others = _valued(facts.where(~F.col("week_number").between(0, 63))).select(*SUBSCRIBER_VALUE, "week_number").distinct()
    present = values.select("dimension", "item", "system_status", F.inline(spanned)).union(
        others.select("dimension", "item", "system_status", F.lit(True).alias("weekly"), "week_number")
    )
    totals = F.col("dimension").isin("customers", "devices")
    counted = present.where((F.col("dimension") == "customers") | F.col("item").isNotNull()).select(
        "dimension", F.when(~totals, F.col("item")).alias("item"), (F.col("system_status") == ACTIVE).alias("active"), "weekly", "week_number"
    )
    empty = weeks.select("dimension", F.lit(None).cast("string").alias("item"), "weekly", "week_number", F.lit(0).alias("n"), F.lit(0).alias("active"))
    sums = (
        counted.groupBy("dimension", "item", "weekly", "week_number")
        .agg(F.count("*").alias("n"), F.count_if("active").alias("active"))
        .union(empty)
        .groupBy("dimension", "item", "weekly", "week_number")
        .agg(F.sum("n").alias("n"), F.sum("active").alias("active"))
    )
    span = F.when(F.col("weekly"), "week_wise").otherwise("overall")
    ending = F.when(F.col("weekly"), "").otherwise("_overall")
    active = F.when(~F.col("weekly"), F.col("active")).when(F.col("week_number").isNotNull(), F.nullif("active", F.lit(0)))
    by_os = (F.col("dimension") == "os") & ~F.col("weekly")
    total = (totals, F.concat(F.lit("total_"), "dimension", F.lit("_"), span), F.col("week_number"), None, None)
    return _lines(
        sums,
        (*total, F.concat(F.lit("total_"), "dimension", ending), F.col("n")),
        (*total, F.concat(F.lit("total_active_"), "dimension", ending), active),
        (
            ~totals,
            F.concat(F.lit("customers_by_"), "dimension", F.lit("_"), span),
            F.col("week_number"),
            None,
            F.col("item"),
            F.when(by_os, "total_customers_by_os_name").otherwise("total_customers"),
            F.col("n"),
        ),
    )


def _band_reports(values: DataFrame) -> DataFrame:
    """Row pairs of each age band and value: all rows of a subscriber times those with the value."""
    every = values.where("dimension = 'customers'").select("msisdn", F.col("rows").alias("all_rows"))
    rows = values.where(F.col("dimension").isin(*BANDS) & F.col("item").isNotNull()).join(every, "msisdn")
    pairs = rows.groupBy("dimension", "age_range", "item").agg(F.sum(F.col("rows") * F.col("all_rows")).alias("pairs"))
    report = F.coalesce(*[F.when(F.col("dimension") == name, F.lit(label)) for name, label in BANDS.items()])
    return _lines(pairs, (F.lit(True), report, None, F.col("age_range"), F.col("item"), F.concat("dimension", F.lit("_count")), F.col("pairs")))


def reports_snapshot(facts: DataFrame, store: TableStore, as_of: _dt.date | str | None = None) -> DataFrame:
    """Compute the 28 reports from stored ``facts`` and replace the table ``reports_snapshot`` of ``store`` as a whole.

    One row per report row and value column: ``report``, ``week_number``,
    ``age_range`` and ``item`` (the report's other dimension as text), NULL where the
    report has no such column, ``measure`` (the value column's name) and ``value``.
    """
    years = age(F.col("year_of_birth"), as_of)
    facts = facts.withColumns({"age": years, "age_range": age_band(years)})
    values = store.replace("subscriber_values", _subscriber_values(facts))
    # Weeks and totals are listed even if no subscriber, or none with a handset, is known.
    has_handset = F.when(F.col("imei_tac").isNotNull(), F.lit("devices"))
    present = facts.select("week_number", F.explode(F.array_compact(F.array(F.lit("customers"), has_handset))).alias("dimension")).distinct()
    totals = facts.sparkSession.createDataFrame([("customers", False, None), ("devices", False, None)], "dimension string, weekly boolean, week_number int")
    weeks = present.select("dimension", F.lit(True).alias("weekly"), "week_number").union(totals)
    return store.replace("reports_snapshot", _revenue_reports(facts).union(_customer_reports(values, facts, weeks)).union(_band_reports(values)))
