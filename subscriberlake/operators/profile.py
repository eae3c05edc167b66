"""Profiling: NULL counts, value frequencies and key repetition.

All results are small aggregates computed with one pass over the input and
partial (map-side) aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count, row_count (one scan, one aggregate)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    )
    return counts.select(F.lit(table).alias("table_name"), stacked.alias("s"), "_rows").select(
        "table_name", "s.column_name", "s.null_count", F.col("_rows").alias("row_count")
    )


def ordered_position(df: DataFrame, order: Column, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (ties broken arbitrarily), without a single-task window.

    Rows are range-partitioned and sorted by ``order``; each row's position
    is its rank inside its range plus the number of rows in all earlier
    ranges.  Only one count per range passes between stages, so the work is
    spread however many rows there are.
    """
    ranged = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: the offsets table is bounded by the partition count.
    offsets = sizes.select(
        "_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset")
    )
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value of ``column`` (NULL included), numbered by the value's own order, NULL first.

    Columns: column_name, sno, value (as text), count.
    """
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("count"))
    numbered = ordered_position(counts, F.col("_v").asc_nulls_first(), "sno")
    return numbered.select(
        F.lit(column).alias("column_name"),
        F.col("sno").cast("int").alias("sno"),
        F.col("_v").cast("string").alias("value"),
        "count",
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; a NULL key counts 0 (only non-NULL values are counted)."""
    return df.groupBy(key).agg(F.count(key).alias("count"))


def key_repetition_histogram(df: DataFrame, key: str) -> DataFrame:
    """How many keys occur once, twice, ...: count, num_msisdn (a NULL key yields (0, 0))."""
    per_key = key_counts(df, key)
    return per_key.groupBy("count").agg(F.count(key).alias("num_msisdn"))


def duplicate_keys(df: DataFrame, key: str, times: int | None = None) -> DataFrame:
    """Non-NULL keys on more than one row (or on exactly ``times`` rows): key, count."""
    per_key = key_counts(df.where(F.col(key).isNotNull()), key)
    cond = F.col("count") > 1 if times is None else F.col("count") == times
    return per_key.where(cond)


def top_duplicated_keys(df: DataFrame, key: str, k: int = 100) -> DataFrame:
    """The ``k`` most repeated non-NULL keys, ties broken by ascending key: key, count."""
    per_key = key_counts(df.where(F.col(key).isNotNull()), key)
    return per_key.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)


def repetition_before_after(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Key repetition histograms of two versions of a table, stacked: stage, count, num_msisdn."""
    tagged = [
        key_repetition_histogram(before, key).select(F.lit("Before Cleaning").alias("stage"), "count", "num_msisdn"),
        key_repetition_histogram(after, key).select(F.lit("After Cleaning").alias("stage"), "count", "num_msisdn"),
    ]
    return reduce(DataFrame.unionByName, tagged)


def null_reduction_report(before: DataFrame, after: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts per column before and after cleaning, with the percentage reduction.

    Columns: table_name, column_name, nulls_before, nulls_after, reduction_pct
    (NULL when there were no NULLs before).
    """
    b = null_profile(before.select(*columns), table).select("table_name", "column_name", F.col("null_count").alias("nulls_before"))
    a = null_profile(after.select(*columns), table).select("column_name", F.col("null_count").alias("nulls_after"))
    joined = b.join(a, "column_name", "left")
    pct = F.try_divide((F.col("nulls_before") - F.col("nulls_after")).cast("double") * 100.0, F.col("nulls_before"))
    return joined.select("table_name", "column_name", "nulls_before", "nulls_after", F.when(F.col("nulls_before") > 0, pct).alias("reduction_pct"))


def missing_pattern_counts(device: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Device rows by how their missing OS fields can be filled, and what guarded imputation leaves missing.

    One row: total_rows, both_missing, both_missing_known_brand, fillable,
    no_donor, still_missing_os_name, still_missing_os_vendor.  One join to
    the brand modes and one aggregate.
    """
    from .impute import brand_os_modes, guarded_os_name, guarded_os_vendor, with_brand_modes

    modes = brand_os_modes(device) if modes is None else modes
    flagged = with_brand_modes(device, modes)
    both = F.col("os_name").isNull() & F.col("os_vendor").isNull()
    known = both & F.col("brand_name").isNotNull()
    fillable = known & F.col("_mode_brand").isNotNull()
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(both).alias("both_missing"),
        F.count_if(known).alias("both_missing_known_brand"),
        F.count_if(fillable).alias("fillable"),
        F.count_if(guarded_os_name().isNull()).alias("still_missing_os_name"),
        F.count_if(guarded_os_vendor().isNull()).alias("still_missing_os_vendor"),
    )
    return counts.select(
        "total_rows",
        "both_missing",
        "both_missing_known_brand",
        "fillable",
        (F.col("both_missing_known_brand") - F.col("fillable")).alias("no_donor"),
        "still_missing_os_name",
        "still_missing_os_vendor",
    )


def pair_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL value pairs for every unordered pair of ``columns`` (earlier column first).

    Columns: attribute1, attribute2, count.  Computed as one aggregate with a
    multi-column distinct count per pair.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    counts = df.agg(*[F.count_distinct(a, b).alias(f"_p{i}") for i, (a, b) in enumerate(pairs)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("attribute1"), F.lit(b).alias("attribute2"), F.col(f"_p{i}").alias("count"))
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.attribute1", "s.attribute2", "s.count")


def lookup_keys(df: DataFrame, key: str, keys) -> DataFrame:
    """Rows whose ``key`` is one of ``keys`` (a list, pushed into the scan, or a one-column DataFrame)."""
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("_wanted")).distinct()
        return df.join(wanted, df[key] == wanted["_wanted"], "left_semi")
    return df.where(F.col(key).isin(list(keys)))


def dependencies(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """For each column pair, whether the first column determines the second.

    Columns: attribute1, attribute2, count (distinct non-NULL value pairs) and
    conflicting_values (values of the first column with several partners).
    """

    def pair(a: str, b: str) -> DataFrame:
        distinct = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("a"), F.col(b).alias("b")).distinct()
        partners = distinct.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        return partners.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"), F.count_if(F.col("n") > 1).alias("conflicting_values")).select(
            F.lit(a).alias("attribute1"), F.lit(b).alias("attribute2"), "count", "conflicting_values"
        )

    return reduce(DataFrame.unionByName, [pair(a, b) for a, b in pairs])
