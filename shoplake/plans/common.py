"""Cleaned views of the raw shop tables shared by many jobs.

Each helper is lazy and selects only what its callers need, so column pruning
and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.cleaning import lower_code, upper_code
from shoplake.operators.asof import asof_from_small
from shoplake.operators.keys import earliest_received

# Statuses of purchases that did not turn into revenue.
UNBOOKED_STATUSES = ("cancelled", "refunded")

# The shop's home currency; it converts at 1.0 without a quote.
HOME_CURRENCY = "USD"


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id (rows sharing a purchase_id are identical copies)."""
    return purchases.dropDuplicates(["purchase_id"])


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct purchases with status, currency and ship country normalized."""
    return (distinct_purchases(purchases)
            .withColumn("status", lower_code("status"))
            .withColumn("currency", upper_code("currency"))
            .withColumn("ship_country", upper_code("ship_country")))


def booked_purchases(purchases: DataFrame) -> DataFrame:
    """Clean purchases whose status is neither cancelled nor refunded."""
    return clean_purchases(purchases).filter(~F.col("status").isin(*UNBOOKED_STATUSES))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (purchase_id, line_no) (rows sharing both are identical copies)."""
    return lines.dropDuplicates(["purchase_id", "line_no"])


def with_usd_quote(purchases: DataFrame, rates: DataFrame, ts: str = "created_ts",
                   currency: str = "currency") -> DataFrame:
    """Attach ``rate_id`` and ``usd_per_unit`` of the quote in effect at ``ts``.

    The quote is the latest of the currency (already normalized) at or before
    ``ts``, the greatest rate_id among quotes taking effect at the same time.
    The home currency converts at 1.0 with a null rate_id; with no quote or no
    currency both are null.
    """
    quotes = rates.select(upper_code("currency").alias("currency"), "effective_ts", "rate_id",
                          "usd_per_unit")
    joined = asof_from_small(purchases, F.col(currency), F.col(ts), quotes,
                             key="currency", ts="effective_ts", tiebreak="rate_id",
                             carry=["rate_id", "usd_per_unit"])
    home = F.col(currency) == HOME_CURRENCY
    return (joined
            .withColumn("rate_id", F.when(home, F.lit(None).cast("int")).otherwise(F.col("rate_id")))
            .withColumn("usd_per_unit", F.when(home, F.lit(1.0)).otherwise(F.col("usd_per_unit"))))


def events_once(app_events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each event once (its earliest-received copy) with event_type normalized."""
    ev = app_events
    if columns is not None:
        needed = list(dict.fromkeys(["event_id", "received_ts", *columns]))
        ev = ev.select(*needed)
    ev = earliest_received(ev)
    if "event_type" in ev.columns:
        ev = ev.withColumn("event_type", lower_code("event_type"))
    return ev


def typed_events(app_events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """All delivered rows (copies included) with event_type normalized."""
    ev = app_events if columns is None else app_events.select(*columns)
    return ev.withColumn("event_type", lower_code("event_type"))
