"""Weekly revenue kept up to date by the stream, with every charge counted once.

A message can be delivered again at any time, so no watermark may forget a
charge.  Each micro-batch therefore adds its charges to a ledger, stored by
week, and counts anew only the weeks that it touches.  Ledger and totals of a
micro-batch lie in folders of its own, which a repeated attempt overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ..functions.money import exact_sum
from .decode import EVENT_COLUMNS, decode_events
from .staging import batch_path

# Weeks share this many ledger folders, so that odd week numbers cannot create folders without end.
SLOTS = 64

TOTALS = T.StructType(
    [
        T.StructField("week_number", T.IntegerType()),
        T.StructField("charges", T.LongType()),
        T.StructField("replays", T.LongType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
LEDGER_SCHEMA = (
    "msisdn string, week_number int, revenue_usd double, timestamp timestamp, deliveries long, batch_id long, slot int"
)


def weekly_totals(ledger: DataFrame) -> DataFrame:
    """Per week: charges, replays, subscribers and revenue of a ledger (events with a number of ``deliveries``)."""
    once = ledger.groupBy(*EVENT_COLUMNS).agg(F.sum("deliveries").alias("deliveries"))
    # Two levels keep a busy week from gathering its subscribers in one task.
    payers = once.groupBy("week_number", "msisdn").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("deliveries").alias("deliveries"), exact_sum(F.col("revenue_usd")).alias("paid")
    )
    return payers.groupBy("week_number").agg(
        F.sum("charges").alias("charges"),
        F.sum(F.col("deliveries") - F.col("charges")).alias("replays"),
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("paid").cast("double").alias("revenue_usd"),
    )


def _update(folder: str):
    ledger_path, totals_path = f"{folder}/ledger", f"{folder}/totals"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = batch.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("deliveries"))
        slotted = counted.withColumn("slot", F.pmod("week_number", F.lit(SLOTS))).hint("rebalance", "slot")
        slotted.write.mode("overwrite").partitionBy("slot").parquet(batch_path(ledger_path, batch_id))
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("batch_id") <= batch_id)
        new = ledger.where(F.col("batch_id") == batch_id)
        slots = [row.slot for row in new.select("slot").distinct().collect()]  # at most SLOTS numbers
        totals = weekly_totals(ledger.where(F.col("slot").isin(slots)))
        totals.write.mode("overwrite").parquet(batch_path(totals_path, batch_id))

    return update


def run_live_revenue(messages: DataFrame, folder: str) -> None:
    """Bring the totals in ``folder`` up to date with all messages that are available; a later run continues there."""
    folder = folder.rstrip("/")
    query = (
        decode_events(messages, keep=())
        .writeStream.foreachBatch(_update(folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_live_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The newest totals of every week: week_number, charges, replays, subscribers, revenue_usd."""
    totals = spark.read.schema(TOTALS).parquet(f"{folder.rstrip('/')}/totals")
    names = [f.name for f in TOTALS.fields if f.name != "batch_id"]
    newest = totals.groupBy("week_number").agg(F.max_by(F.struct(*names), "batch_id").alias("t"))
    return newest.select("t.*")
