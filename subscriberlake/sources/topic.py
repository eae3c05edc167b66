"""Publishing rows as keyless JSON messages.

Messages go to a message broker through Spark's ``kafka`` sink when a topic
and servers are given, or to a folder of text files (one message per line)
otherwise.  The number of messages sent is observed during the write
itself, so no second pass over the data is needed to report it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, functions as F


def as_messages(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as a JSON object (NULL fields written as null)."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def publish(
    df: DataFrame,
    path: str | None = None,
    topic: str | None = None,
    servers: str | None = None,
    options: dict | None = None,
) -> int:
    """Write each row of ``df`` as one message; return how many were sent."""
    observation = Observation(f"published_{uuid.uuid4().hex[:8]}")
    messages = as_messages(df).observe(observation, F.count(F.lit(1)).alias("messages"))
    if topic:
        writer = messages.write.format("kafka").option("topic", topic).options(**(options or {}))
        if servers:
            writer = writer.option("kafka.bootstrap.servers", servers)
        writer.save()
    elif path:
        messages.write.mode("append").text(path)
    else:
        raise ValueError("give a topic or a folder to publish to")
    return int(observation.get["messages"])
