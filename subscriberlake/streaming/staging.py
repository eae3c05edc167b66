"""Streaming the revenue topic into the staging table.

Each revenue event is enriched with its subscriber's cleaned CRM record and
cleaned handsets (stream-static left joins, so an event never disappears),
its revenue rounded half up to 4 places, and each micro-batch is written to
its own ``batch_id=N`` folder of the staging table.  The write overwrites
only that folder, so a micro-batch replayed after a failure replaces its
own earlier attempt instead of adding rows; progress lives in the
checkpoint, so a restart resumes after the last committed batch.  The query
drains what is available and stops (``availableNow``); write errors fail it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import round4
from ..schemas import CRM_ATTRIBUTES, REVENUE_MESSAGES, STAGED, STAGED_COLUMNS
from .decode import decode_events, rejected_messages

DEVICE_ATTRIBUTES = ["imei_tac", "brand_name", "model_name", "os_name", "os_vendor"]


def message_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The revenue topic as a stream, from the earliest message.

    Reads message files from ``folder``, or with ``file_pattern`` only from the
    entries whose names match it; an entry is a file, or a table that Spark has
    written as a folder of files.  With ``fmt="kafka"`` and broker options, the
    same columns come from the broker instead; with ``fmt="text"`` the folder is
    a text outbox and only ``value`` is read.
    """
    limit = {"maxOffsetsPerTrigger": 20_000_000} if fmt == "kafka" else {"maxFilesPerTrigger": 500}  # bounds a micro-batch
    reader = spark.readStream.format(fmt).options(**{**limit, **(options or {})})
    if fmt == "text":
        # A text outbox holds one message value per line (see ``sources.topic``).
        return reader.load(folder).select(F.col("value"))
    if fmt == "kafka":
        return reader.option("startingOffsets", "earliest").load().select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("published_at"),
            F.col("value").cast("string").alias("value"),
        )
    reader = reader.schema(REVENUE_MESSAGES)
    # In braces a plain name is a pattern too; as a plain path, the stream would take a folder only.
    return reader.load(f"{folder.rstrip('/')}/{{{file_pattern}}}" if file_pattern else folder)


def enrich_events(events: DataFrame, clean_crm: DataFrame, clean_device: DataFrame) -> DataFrame:
    """Events left-joined to CRM and devices on msisdn, revenue rounded to 4 places; 14 columns."""
    crm = clean_crm.select("msisdn", *CRM_ATTRIBUTES)
    device = clean_device.select("msisdn", *DEVICE_ATTRIBUTES)
    joined = events.join(crm, "msisdn", "left").join(device, "msisdn", "left")
    return joined.withColumn("revenue_usd", round4(F.col("revenue_usd"))).select(*STAGED_COLUMNS)


def batch_path(staging: str, batch_id: int) -> str:
    return f"{staging.rstrip('/')}/batch_id={batch_id}"


def _write_batch(staging: str, written: list[int] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(staging, batch_id))
        if written is not None:
            written.append(batch_id)

    return write


def start_console(messages: DataFrame) -> StreamingQuery:
    """Print decoded events as they arrive (for watching a run; keeps no checkpoint)."""
    return decode_events(messages, keep=()).writeStream.format("console").trigger(availableNow=True).start()


def start_staging(
    messages: DataFrame, clean_crm: DataFrame, clean_device: DataFrame, staging: str, checkpoint: str, written: list[int] | None = None
) -> StreamingQuery:
    """Start the decode -> enrich -> staging query; it drains available messages and stops.  Numbers of batches go to ``written``."""
    staged = enrich_events(decode_events(messages, keep=()), clean_crm, clean_device)
    return (
        staged.writeStream.foreachBatch(_write_batch(staging, written))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_quarantine(messages: DataFrame, quarantine: str, checkpoint: str) -> None:
    """Append the messages that do not decode to the quarantine table, with the reason, until none are left."""
    query = (
        rejected_messages(messages)
        .writeStream.foreachBatch(_write_batch(quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_staging(messages: DataFrame, clean_crm: DataFrame, clean_device: DataFrame, staging: str, checkpoint: str) -> list[int]:
    """Run the staging query to completion and return the numbers of its batches; a failed batch raises."""
    written: list[int] = []
    start_staging(messages, clean_crm, clean_device, staging, checkpoint, written).awaitTermination()
    return written


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """All rejected messages so far, with the reason."""
    schema = T.StructType([*REVENUE_MESSAGES.fields, T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(quarantine).drop("batch_id")


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The staged rows of all micro-batches in the folder, with their ``batch_id``."""
    schema = T.StructType(list(STAGED.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(staging)
