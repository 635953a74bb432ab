"""Account sessions over an event stream, kept in small pieces of state.

Time is cut into slots as long as the quiet that ends a session, so all events of an
account in one slot belong to the same session.  The stream keeps one small row of state
per account and slot: the first and last event and the counts.  A busy account spreads
over many tasks, and a late row, however late, updates only its own slot.

Readers join slots into sessions where the last event of one and the first event of the
next are close enough.  A late row that fills a quiet time therefore joins two sessions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.sequence import neighbors, running_sum
from shoplake.streaming.sinks import read_latest

# All times are microseconds since 1970.
DAY_US = 86_400_000_000
SLOT_KEYS = ["account_id", "slot"]

Stretch = tuple[int, int, int, int]


def join_stretches(stretches: Iterable[Stretch], gap: int) -> list[Stretch]:
    """Join (start, last, events, purchases) stretches that are at most ``gap`` apart.

    For the few rows of one account at hand; :func:`read_sessions` does the same to whole tables.
    """
    joined: list[Stretch] = []
    for start, last, events, purchases in sorted(stretches):
        if joined and start <= joined[-1][1] + gap:
            first, end, n, paid = joined[-1]
            joined[-1] = first, max(end, last), n + events, paid + purchases
        else:
            joined.append((start, last, events, purchases))
    return joined


def slot_activity(events: DataFrame, gap_minutes: int) -> DataFrame:
    """First and last event and the counts per account and slot of ``gap_minutes``.

    ``events`` is a stream with each event once: ``account_id``, ``event_ts`` and a
    normalized ``event_type``, none of the first two null.
    """
    ts = F.unix_micros(F.col("event_ts").cast("timestamp"))
    return (events.select("account_id", F.floor(ts / F.lit(gap_minutes * 60_000_000)).alias("slot"), ts.alias("ts"),
                          (F.col("event_type") == "purchase").alias("paid"))
            .groupBy(*SLOT_KEYS)
            .agg(F.min("ts").alias("start"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("paid"), 1)).alias("purchases")))


def read_sessions(spark: SparkSession, target: str, gap_minutes: int = 30) -> DataFrame:
    """Current sessions of a table that the rows of :func:`slot_activity` were written to."""
    columns = ["account_id", "start", "last", "events", "purchases"]
    slots = read_latest(spark, target, SLOT_KEYS, columns).withColumn("day", F.floor(F.col("start") / DAY_US))
    gap, day = gap_minutes * 60_000_000, F.col("day")
    linked = neighbors(slots, "account_id", "start", "last", ["last"], bucket=day).withColumn(
        "opens", F.coalesce((F.col("start") > F.col("prev_last") + gap).cast("int"), F.lit(1)))
    numbered = running_sum(linked.select(*columns, "day", "opens"), "account_id", "start", "last", "opens", "session",
                           bucket=day)
    moment = lambda us: F.timestamp_micros(us).cast("timestamp_ntz")
    return numbered.groupBy("account_id", "session").agg(
        moment(F.min("start")).alias("session_start"), moment(F.max("last") + gap).alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("session")
