"""Joining a large table to a small derived lookup table.

Lookup tables here are aggregates (one row per brand, per OS, per distinct
raw spelling) whose size the data does not promise.  ``size_checked``
persists the lookup, counts it, and marks it for broadcast only when it has
at most ``max_rows`` rows; a larger lookup falls back to a shuffle join,
which adaptive execution can still split when a key is hot.

Deciding before the join is planned keeps the large side from being
shuffled at all when the lookup is small.  The persisted lookup is rebuilt
from its lineage if an executor holding it is lost, and an identical lookup
requested again in the same session reuses the stored one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

# Lookups up to this many rows are broadcast.  One row is a few short
# strings, so the bound keeps a broadcast under a few tens of megabytes.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def size_checked(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Persist ``lookup`` and return it with a broadcast hint if it has at most ``max_rows`` rows."""
    stored = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored
