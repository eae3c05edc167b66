"""UTC parsing and formatting that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
_SECOND_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_utc_seconds(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a UTC time; NULL for any other form."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(SECOND_FORMAT + "XXX"))
    return F.when(text.rlike(_SECOND_TEXT), parsed)


def format_utc_seconds(ts: Column) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), SECOND_FORMAT)


def utc_literal(value: _dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant (naive datetimes and ISO text are taken as UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def iso_week(day: _dt.date) -> int:
    """ISO week number of a date."""
    return day.isocalendar()[1]
