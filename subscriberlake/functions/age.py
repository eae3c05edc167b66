"""Subscriber age and age bands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F


def as_of_year(as_of: _dt.date | str | None) -> Column:
    """The year of the reporting date; today when not given."""
    if as_of is None:
        return F.year(F.current_date())
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of.year)


def age(year_of_birth: Column, as_of: _dt.date | str | None = None) -> Column:
    """Age in whole calendar years at the reporting date: year(as_of) - year_of_birth."""
    return (as_of_year(as_of) - year_of_birth).cast("int")


def age_band(age_col: Column) -> Column:
    """Ten-year band as text: '0-9' ... '90-99', '>=100', or 'Unknown' for NULL or negative ages."""
    low = (F.floor(age_col / 10) * 10).cast("int")
    return (
        F.when(age_col.isNull() | (age_col < 0), F.lit("Unknown"))
        .when(age_col >= 100, F.lit(">=100"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    )
