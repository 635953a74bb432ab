"""Keyed row selection and size-checked broadcasting.

``first_per_key`` keeps one row per key by an ordering.  It is written as a
``row_number() == 1`` window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each map task already keeps only its
best row per key, so even a key holding a third of the table ships one row per
task instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key under ``order`` (ascending unless stated)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def earliest_received(events: DataFrame, key: str = "event_id",
                      received: str = "received_ts") -> DataFrame:
    """Each event once: the copy with the earliest receive time.

    Copies of one event that share the receive time are identical rows, so the
    result does not depend on which of them survives.
    """
    return first_per_key(events, [key], [F.col(received).asc()])


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small enough.

    Counting is one cheap job over a small table; a side over the limit is
    returned unchanged and Spark falls back to a shuffled join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
