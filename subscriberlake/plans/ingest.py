"""Weekly revenue ingestion: landing files -> topic -> staging -> consolidated table -> archive.

* ``publish_week`` sends one week's rows from recently landed files as
  keyless JSON messages and reports the count.
* ``revenue_stream_staging`` streams the topic from the earliest offset,
  decodes and enriches each event with the lifecycle-cleaned CRM and the
  guarded-imputed devices, and appends every micro-batch to staging.
* ``consolidate_staging`` rebuilds the consolidated revenue table from all
  staged rows and replaces it atomically.
* ``archive_old_weeks`` copies one week of the consolidated table to a
  time-stamped CSV folder and deletes nothing.

Each run keeps its checkpoint, staging and tables in a fresh folder under
the session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.time import format_utc_seconds, parse_utc_seconds
from ..schemas import STAGED_COLUMNS
from ..session import work_dir
from ..sources import files, tables, topic
from ..sources.store import TableStore, new_version_id, remove
from ..streaming import consolidate as consolidation
from ..streaming import decode, live, staging
from . import inputs


# Rows of one file of merged staging rows, and of a part that takes no more.
FILE_ROWS = 1_000_000
FULL_PART = 1_000_000


def _part_name(number: int) -> str:
    return f"merged_staging_{number}" if number else "merged_staging"


class IngestRun:
    """The folders of one ingestion run: static tables, staging, checkpoint, consolidated table, archive."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_dir(spark)}/ingest/{new_version_id()}").rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables")
        self.staging = f"{self.root}/staging"
        self.checkpoint = f"{self.root}/checkpoint"
        self.archive = f"{self.root}/archive"
        self.outbox = f"{self.root}/outbox"
        self.quarantine = f"{self.root}/quarantine"
        self.batches: list[int] = []  # micro-batches that this object has staged and not yet merged

    def static_tables(self, crm: DataFrame, device: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Clean the CRM (lifecycle rules) and devices (guarded imputation) as they are now and store them for this run's stream.

        Micro-batches join plain tables, so adaptive execution can split a
        subscriber who sends much of a batch over several tasks.
        """
        from ..operators import impute, survivorship

        clean_crm = self.store.replace("clean_crm", survivorship.clean_crm(crm, survivorship.LIFECYCLE))
        clean_device = self.store.replace("clean_device", impute.impute_os_guarded(device))
        return clean_crm, clean_device

    def stream(self, messages: DataFrame, crm: DataFrame, device: DataFrame) -> None:
        self.stage(messages, *self.static_tables(crm, device))

    def stage(self, messages: DataFrame, clean_crm: DataFrame, clean_device: DataFrame) -> None:
        """Stage new messages with tables that ``static_tables`` returned, also for several runs over the same extracts."""
        self.batches += staging.run_staging(messages, clean_crm, clean_device, self.staging, self.checkpoint)

    def _merged_parts(self) -> dict[str, DataFrame]:
        """The stored parts of the merged staging rows by table name, oldest first; each holds micro-batches of its own."""
        parts: dict[str, DataFrame] = {}
        while version := self.store.current_version(name := _part_name(len(parts))):
            parts[name] = self.store.read_version(name, version)
        return parts

    def _later_batches(self, parts: dict[str, DataFrame]) -> DataFrame:
        """Staged rows of the micro-batches after those in ``parts``; one that is repeated after it was merged is not read again."""
        batches = staging.read_staging(self.spark, self.staging)
        if not parts:
            return batches
        last = max(part.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] for part in parts.values())
        return batches.where(F.col("batch_id") > last)

    def _staged_batches(self) -> DataFrame:
        """Staged rows with their ``batch_id``: the merged ones, and those of later micro-batches."""
        parts = self._merged_parts()
        return reduce(DataFrame.unionByName, [*parts.values(), self._later_batches(parts)])

    def staged(self) -> DataFrame:
        """All staged rows so far, across micro-batches and runs."""
        return self._staged_batches().select(*STAGED_COLUMNS)

    def consolidate(self) -> DataFrame:
        return self.store.replace("consolidated_revenue", consolidation.consolidate(self.staged()))

    def continue_with(self, messages: DataFrame, crm: DataFrame, device: DataFrame) -> DataFrame:
        """Take the messages that arrived since this folder's last run, rebuild the consolidated table and return what changed."""
        before = self.store.read("consolidated_revenue")
        seen = self._staged_batches().agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        self.stream(messages, crm, device)
        return consolidation.consolidation_changes(before, self.consolidate(), self._staged_batches().where(F.col("batch_id") > seen))

    def tidy(self, versions: int = 2) -> None:
        """Merge newly staged rows into files of good size and drop outdated table versions; no row changes.

        They join the newest part of the merged rows until that is full, so a
        run does not write all earlier rows again.  Micro-batch folders and
        versions go only if this object wrote them.  The newest ``versions`` of
        each table stay, and so does any that a reader holds (see ``TableStore.held``).
        """
        parts = self._merged_parts()
        rows, newest = self._later_batches(parts), _part_name(max(len(parts) - 1, 0))
        if parts and parts[newest].count() < FULL_PART:
            rows = parts[newest].unionByName(rows)
        elif parts:
            newest = _part_name(len(parts))
        self.store.replace(newest, rows.coalesce(1 + rows.count() // FILE_ROWS))
        for batch_id in self.batches:
            remove(self.spark, staging.batch_path(self.staging, batch_id))
        self.batches.clear()
        self.store.prune(newest, 1)
        for name in ("consolidated_revenue", "clean_crm", "clean_device"):
            self.store.prune(name, versions)

    def archive_week(
        self,
        consolidated: DataFrame,
        week: int | None,
        run_time: _dt.datetime | None = None,
        older_than_weeks: int | None = None,
    ) -> DataFrame:
        """Rows of ``week``, or of every week more than ``older_than_weeks`` old at ``run_time``, with its ``week_start``.

        Written as headed CSV under ``archive/<run time>``, split by week (and year);
        nothing is written when no row qualifies, and nothing is deleted.
        """
        from ..operators.filters import expired_weeks

        when = run_time or _dt.datetime.now(_dt.timezone.utc)
        parts = ["week_number"]
        if older_than_weeks is not None:
            rows = expired_weeks(consolidated, older_than_weeks, when.date()).select(*STAGED_COLUMNS, "week_start")
            parts = ["year", "week_number"]
        else:
            rows = consolidated.where(F.col("week_number") == F.lit(week)).select(*STAGED_COLUMNS)
        if not rows.isEmpty():
            written = rows.withColumn("year", F.year(F.date_add("week_start", 3))) if "year" in parts else rows
            written.write.mode("errorifexists").partitionBy(*parts).option("header", True).options(**files.CSV_TEXT_OPTIONS).csv(
                f"{self.archive}/{when.strftime('%Y%m%dT%H%M%SZ')}"
            )
        return rows


def _stream_inputs(spark: SparkSession, data_dir: str):
    messages = staging.message_stream(spark, data_dir, file_pattern="revenue_messages.parquet")
    return messages, tables.crm_records(spark, data_dir), tables.device_records(spark, data_dir)


def revenue_stream_staging(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Stream the revenue topic of ``data_dir`` into a fresh staging table and return its rows."""
    run = IngestRun(spark, run_folder)
    run.stream(*_stream_inputs(spark, data_dir))
    return run.staged()


def live_weekly_revenue(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Stream the revenue topic into weekly totals that count every charge once; an earlier ``run_folder`` continues its totals."""
    folder = run_folder or f"{work_dir(spark)}/live/{new_version_id()}"
    live.run_live_revenue(staging.message_stream(spark, data_dir, "revenue_messages.parquet"), folder)
    return live.read_live_revenue(spark, folder)


def weekly_revenue_ingest(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Topic -> staging -> consolidated table, end to end; returns the consolidated table.

    Given the ``run_folder`` of an earlier run, it takes only new messages and
    consolidates them together with all that was staged before.
    """
    run = IngestRun(spark, run_folder)
    run.stream(*_stream_inputs(spark, data_dir))
    return run.consolidate()


def consolidate_staging(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Rebuild the consolidated table from everything staged by a run over ``data_dir``."""
    run = IngestRun(spark, run_folder)
    run.stream(*_stream_inputs(spark, data_dir))
    return run.consolidate()


# The week the yearly archive job copies out.
ARCHIVE_WEEK = 23


def archive_old_weeks(spark: SparkSession, data_dir: str, week: int = ARCHIVE_WEEK) -> DataFrame:
    """Ingest, consolidate, and archive one week of the consolidated table as CSV."""
    run = IngestRun(spark)
    run.stream(*_stream_inputs(spark, data_dir))
    return run.archive_week(run.consolidate(), week)


# The day as of which expired weeks are archived, and the weeks that stay.
EXPIRY_DAY = _dt.datetime(2025, 1, 15, tzinfo=_dt.timezone.utc)
KEPT_WEEKS = 10


def archive_expired_weeks(spark: SparkSession, data_dir: str, as_of: _dt.datetime = EXPIRY_DAY, weeks: int = KEPT_WEEKS) -> DataFrame:
    """Ingest, consolidate, and archive as CSV every week that began more than ``weeks`` weeks before the week of ``as_of``."""
    run = IngestRun(spark)
    run.stream(*_stream_inputs(spark, data_dir))
    return run.archive_week(run.consolidate(), None, as_of, weeks)


def decode_revenue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed revenue events decoded from the raw messages of ``data_dir`` (batch)."""
    return decode.decode_events(tables.revenue_messages(spark, data_dir))


def rejected_revenue_messages(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Stream the revenue topic of ``data_dir`` and set aside each message that does not decode, with the reason."""
    run = IngestRun(spark, run_folder)
    messages = staging.message_stream(spark, data_dir, file_pattern="revenue_messages.parquet")
    staging.run_quarantine(messages, run.quarantine, f"{run.checkpoint}-quarantine")
    return staging.read_quarantine(spark, run.quarantine)


def _upload_time(uploads: DataFrame, *order: Column) -> _dt.datetime | None:
    """The first ``file_modified_at`` of ``uploads`` in the given order, in UTC."""
    first = uploads.orderBy(*order).select(F.unix_micros("file_modified_at")).first()
    return None if first is None else _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=first[0])


def _top_level(revenue: DataFrame) -> DataFrame:
    return revenue.where(~F.col("source_file").contains("/"))


def latest_upload(revenue: DataFrame) -> _dt.datetime | None:
    """Modification time of the newest top-level upload."""
    return _upload_time(_top_level(revenue), F.desc("file_modified_at"))


def latest_full_upload(revenue: DataFrame) -> _dt.datetime | None:
    """Modification time that most rows of top-level uploads share (the latest on ties): a whole week's upload, not a few late rows."""
    return _upload_time(_top_level(revenue).groupBy("file_modified_at").count(), F.desc("count"), F.desc("file_modified_at"))


def _as_utc(value: _dt.datetime) -> _dt.datetime:
    return value.replace(tzinfo=_dt.timezone.utc) if value.tzinfo is None else value


def recent_files_scan(spark: SparkSession, data_dir: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Rows of top-level uploads modified in the day up to ``as_of`` (default: the newest upload's time)."""
    revenue = tables.weekly_revenue(spark, data_dir)
    if as_of is None:
        as_of = latest_upload(revenue)
        if as_of is None:
            return files.recent_rows(revenue.limit(0), _dt.datetime.now(_dt.timezone.utc))
        as_of = _as_utc(as_of)
    return files.recent_rows(revenue, as_of)


def publish_rows(recent: DataFrame, week: int | None) -> DataFrame:
    """The rows of one week as they are published: msisdn, week_number, revenue_usd, timestamp."""
    return recent.where(F.col("week_number") == F.lit(week)).select("msisdn", "week_number", "revenue_usd", "timestamp")


def publish_week(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.datetime | str | None = None,
    week: int | None = None,
    outbox: str | None = None,
) -> DataFrame:
    """Publish one week of recently landed revenue rows as JSON messages; return the messages read back.

    ``as_of`` defaults to the time of the latest full upload, and ``week`` to the
    greatest week in the files of the day up to ``as_of``, since a week's files
    land after it ends.  Messages go to
    ``outbox`` (a text folder; a fresh one by default).  The number sent is
    kept on the result as ``published_count``.
    """
    revenue = tables.weekly_revenue(spark, data_dir)
    if as_of is None:
        as_of = latest_full_upload(revenue) or _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    as_of = _as_utc(as_of)
    recent = files.recent_rows(revenue, as_of)
    if week is None:
        week = recent.agg(F.max("week_number")).first()[0]
    rows = publish_rows(recent, week)
    outbox = outbox or IngestRun(spark).outbox
    wire = rows.select("msisdn", "week_number", "revenue_usd", format_utc_seconds(F.col("timestamp")).alias("timestamp"))
    sent = topic.publish(wire, path=outbox)
    published = read_published(spark, outbox)
    published.published_count = sent
    return published


def read_published(spark: SparkSession, outbox: str) -> DataFrame:
    """Messages in a text outbox, decoded to msisdn, week_number, revenue_usd, timestamp."""
    schema = "msisdn string, week_number int, revenue_usd double, timestamp string"
    parsed = spark.read.text(outbox).select(F.from_json("value", schema).alias("m"))
    return parsed.select(
        "m.msisdn", "m.week_number", "m.revenue_usd", parse_utc_seconds(F.col("m.timestamp")).alias("timestamp")
    )


# The ISO year the landed weeks belong to.
DATASET_YEAR = 2024


def late_revenue_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, landed revenue rows that arrived more than two days after the week ended."""
    from ..operators import arrivals

    return arrivals.late_arrivals(tables.weekly_revenue(spark, data_dir), DATASET_YEAR)


def resent_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, revenue rows landed again in a later file (same subscriber, week and amount)."""
    from ..operators import arrivals

    return arrivals.resent_rows(tables.weekly_revenue(spark, data_dir))


def revenue_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per subscriber with re-sent copies taken out, and what they would have added."""
    from ..operators import arrivals

    return arrivals.revenue_without_resends(tables.weekly_revenue(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows that landed and were delivered by the topic a different number of times."""
    from ..operators import arrivals

    landed = tables.weekly_revenue(spark, data_dir).withColumn("timestamp", F.date_trunc("second", "file_modified_at"))
    return arrivals.delivery_differences(landed, decode_revenue_messages(spark, data_dir))


def uploads_to_consolidated(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.datetime | str | None = None,
    week: int | None = None,
) -> DataFrame:
    """The weekly flow end to end: publish a week of recent uploads, stream it into staging, consolidate.

    Recently landed revenue rows of one week (see ``publish_week``) are sent
    as JSON messages to the run's outbox; the revenue stream reads the outbox
    from the start, enriches each event with the lifecycle-cleaned CRM and
    guarded-imputed handsets and stages it; the consolidated table is then
    rebuilt from staging and returned.
    """
    run = IngestRun(spark)
    publish_week(spark, data_dir, as_of, week, outbox=run.outbox)
    messages = staging.message_stream(spark, run.outbox, fmt="text")
    run.stream(messages, tables.crm_records(spark, data_dir), tables.device_records(spark, data_dir))
    return run.consolidate()
