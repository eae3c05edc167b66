"""Landing files: headed CSV uploads stamped with their modification time.

Revenue arrives as headed CSV files in a landing folder; top-level files are
new uploads and sub-folders hold back-fills.  A file's time is its storage
modification time, read from Spark's hidden ``_metadata`` column, so no
file is opened outside Spark.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ..functions.time import utc_literal


# Keep text exactly: no trimming of blanks on write or read.  NULL is
# written as an empty field and the empty string as a quoted "".
CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# Reading: the parser hands an unquoted empty field over as the null marker
# and a quoted one as the empty value, so a marker that never occurs in text
# keeps the two apart.
CSV_READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}


# Quoted text may hold line breaks, so one task reads a whole exported file; this bounds the file.
EXPORT_FILE_ROWS = 2_000_000


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV, line breaks in quoted text included.  With a schema, a file whose header names other columns is rejected."""
    reader = spark.read.option("header", True).option("multiLine", True).options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)


def _file_name():
    """Name of a row's file as stored; the file metadata holds it percent-encoded, with a plain '+'."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def csv_scan_stamped(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV rows with ``source_file`` and ``file_modified_at`` (to the second) from the file metadata."""
    df = csv_scan(spark, path, schema)
    return df.select(
        *schema.fieldNames(),
        _file_name().alias("source_file"),
        F.date_trunc("second", F.col("_metadata.file_modification_time")).alias("file_modified_at"),
    )


def recent_rows(stamped: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Rows of top-level files modified within the day up to ``as_of`` (both ends inclusive).

    Input has ``source_file`` (the object key) and ``file_modified_at``;
    output replaces the latter by ``timestamp``, the file time truncated to
    the second.  Columns: msisdn, week_number, revenue_usd, source_file, timestamp.
    """
    end = utc_literal(as_of)
    start = end - F.expr("INTERVAL 1 DAY")
    top_level = ~F.col("source_file").contains("/")
    in_window = (F.col("file_modified_at") >= start) & (F.col("file_modified_at") <= end)
    return stamped.where(top_level & in_window).select(
        "msisdn",
        "week_number",
        "revenue_usd",
        "source_file",
        F.date_trunc("second", F.col("file_modified_at")).alias("timestamp"),
    )


def recent_files_scan(spark: SparkSession, landing: str, as_of: _dt.datetime | str, schema: T.StructType) -> DataFrame:
    """Rows of the top-level files in ``landing``, whatever their ending, modified in the day up to ``as_of``.

    Files are pruned by modification time while listing (``modifiedAfter``
    is exclusive, so the window is widened by a second), then filtered
    exactly.  Only top-level files are listed; sub-folders are back-fills.
    """
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    after = (as_of - _dt.timedelta(days=1, seconds=1)).astimezone(_dt.timezone.utc)
    before = (as_of + _dt.timedelta(seconds=1)).astimezone(_dt.timezone.utc)
    df = (
        spark.read.option("header", True)
        .options(**CSV_READ_OPTIONS)
        .schema(schema)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("modifiedAfter", after.strftime("%Y-%m-%dT%H:%M:%S"))
        .option("modifiedBefore", before.strftime("%Y-%m-%dT%H:%M:%S"))
        .option("timeZone", "UTC")
        .csv(landing)
    )
    stamped = df.select(
        *schema.fieldNames(),
        _file_name().alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )
    return recent_rows(stamped, as_of)


def csv_export(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write headed, quoted CSV in parallel, in files of bounded length; one part file only when asked."""
    out = df.coalesce(1) if single_file else df
    most = 0 if single_file else EXPORT_FILE_ROWS
    out.write.mode(mode).option("header", True).option("maxRecordsPerFile", most).options(**CSV_TEXT_OPTIONS).csv(path)
