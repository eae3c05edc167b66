"""Row filters shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.time import iso_week


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose ``columns`` are all non-NULL (NaN counts as a value)."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def filter_week(df: DataFrame, week: int | None = None, as_of: _dt.date | None = None, column: str = "week_number") -> DataFrame:
    """Keep one week: ``week``, or the ISO week of ``as_of`` (today by default).

    The week column may arrive as text; it is read as an integer and rows
    that do not hold one are dropped.
    """
    if week is None:
        week = iso_week(as_of or _dt.datetime.now(_dt.timezone.utc).date())
    return df.where(F.col(column).cast("string").try_cast("int") == F.lit(week))


def week_start(week: Column, seen_at: Column) -> Column:
    """The Monday of the latest ISO week number ``week`` that had ended by ``seen_at`` (UTC).

    Weeks carry no year, but a week's revenue lands after the week has ended, so
    the file's time tells the year.  NULL for a number outside 1 to 53.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(seen_at) / 86_400_000_000).cast("int"))

    def monday(back: Column) -> Column:
        fourth = F.make_date(F.year(day) - back, F.lit(1), F.lit(4))  # always in week 1
        start = F.date_add(F.date_sub(fourth, F.weekday(fourth)), (week - 1) * 7)
        in_year = F.year(F.date_add(start, 3)) == F.year(day) - back  # a year may lack week 53
        return F.when(in_year & (F.date_add(start, 7) <= day), start)

    # Years with a week 53 are at most seven apart.
    return F.when(week.between(1, 53), F.array_max(F.transform(F.sequence(F.lit(0), F.lit(8)), monday)))


def expired_weeks(df: DataFrame, weeks: int, as_of: _dt.date) -> DataFrame:
    """Rows whose week began more than ``weeks`` weeks before the Monday of ``as_of``'s ISO week, with their ``week_start``.

    Reads ``week_number`` and ``timestamp``, the time of the row's file.
    """
    limit = as_of - _dt.timedelta(days=as_of.weekday(), weeks=weeks)
    return df.withColumn("week_start", week_start(F.col("week_number"), F.col("timestamp"))).where(F.col("week_start") < F.lit(limit))
