"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from .support import broadcast_if_small, stored

HASH_BITS = 62


def shard_directory(rows: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The directory of ``rows`` (``hash``, ``bytes``) and its depth.

    One entry per used slot, a prefix of ``depth`` hash bits: ``slot``,
    ``shard`` (the prefix bits of its bucket, as text), ``shard_bytes``.  All
    rows start in one bucket; a bucket over ``limit`` bytes splits on its next
    bit, others stay.  Rows with one hash cannot be split and may exceed it.
    """
    rows = stored(rows, "shard-sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + 4)
    while True:
        slots = rows.groupBy(F.shiftright("hash", HASH_BITS - depth).alias("slot")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        levels = slots.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth))))
        levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {depth} - bits)"))
        buckets = levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("whole"))
        fitting = buckets.where(F.col("whole") | (F.col("shard_bytes") <= limit))
        found = levels.join(fitting, ["bits", "prefix"]).groupBy("slot").agg(F.min(F.struct("bits", "prefix", "shard_bytes")).alias("own"))
        directory = stored(
            found.select("slot", F.expr("right(concat(repeat('0', 64), bin(own.prefix)), own.bits)").alias("shard"), "own.shard_bytes"), "shard-directory"
        )
        if depth == HASH_BITS or directory.count() == slots.count():
            return directory, depth
        depth = min(HASH_BITS, depth + 4)


def write_shards(df: DataFrame, path: str, limit: int, keys: list[str], size: str) -> DataFrame:
    """Write ``df`` under ``path`` with one folder per shard and return it read back.

    Rows are dealt by the hash of ``keys``; ``size`` is an SQL expression for
    the bytes of a row, and a shard holds at most ``limit`` of them.  Rows equal
    in all keys stay together.  Adds ``shard`` (``b`` and the hash bits that its
    rows share) and ``shard_bytes``.
    """
    dealt = df.withColumn("shard_hash", F.shiftright(F.xxhash64(*keys), 64 - HASH_BITS).bitwiseAND((1 << HASH_BITS) - 1))
    directory, depth = shard_directory(dealt.select(F.col("shard_hash").alias("hash"), F.expr(size).cast("long").alias("bytes")), limit)
    directory = directory.withColumn("shard", F.concat(F.lit("b"), "shard"))
    placed = dealt.withColumn("slot", F.shiftright("shard_hash", HASH_BITS - depth)).join(broadcast_if_small(directory), "slot").drop("slot", "shard_hash")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)
