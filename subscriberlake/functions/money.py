"""Exact revenue arithmetic.

Revenue is a double on input.  Sums are taken as DECIMAL(38, 18), which is
exact for the decimal values that doubles print as, so a sum does not depend
on how rows are split over partitions or in which order they are added, and
partial sums can be combined in any order.  Results are rounded half up to
4 decimals and returned as doubles.
"""

from pyspark.sql import Column, functions as F

EXACT = "decimal(38,18)"


def exact(col: Column) -> Column:
    """A double revenue value as an exact decimal."""
    return col.cast(EXACT)


def exact_sum(col: Column) -> Column:
    """Exact sum of a double column (NULLs ignored; NULL when all are NULL)."""
    return F.sum(exact(col))


def times(amount: Column, count: Column) -> Column:
    """An exact amount times a whole number, as exact as sums are.

    Whole units and the fraction are multiplied apart, because Spark gives up
    decimal places when it multiplies two wide decimals.
    """
    number = count.cast("decimal(18,0)")
    whole = F.floor(amount).cast("decimal(20,0)") * number
    fraction = F.pmod(amount, F.lit(1).cast("decimal(1,0)")) * number
    return (whole.cast(EXACT) + fraction).cast(EXACT)


def round4(col: Column) -> Column:
    """Round half up to 4 decimals and return a double."""
    return F.round(col, 4).cast("double")
