"""As-of lookups: the latest lookup row at or before each event's time.

Spark has no as-of join operator.  Two shapes occur in the shop's data:

* ``asof_from_small`` -- the lookup side is small and bounded (currency
  quotes).  Quotes become validity intervals ``[from, to)``; each finite
  interval is spread over the calendar days it touches, so every event probes
  its own ``(key, day)`` bucket with an equi-join and a range test against at
  most a handful of intervals.  The open last interval of each key is a
  second, one-row-per-key lookup.  Both sides are broadcast after a size
  check, so the large event table is never shuffled and no event is paired
  with every earlier quote.

* ``asof_bucketed`` -- both sides are large and keyed by a possibly hot key
  (an account's touches before its purchases).  Rows are cut into
  ``(key, day)`` buckets; inside a bucket a window carries the latest
  lookup row forward, and across buckets a small per-bucket summary
  carries the last lookup row of earlier days.  No partition ever holds
  more than one key-day, so a key with a third of all rows spreads over its
  days instead of landing on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.keys import bounded_broadcast, first_per_key


def quote_intervals(quotes: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Validity intervals of a quote table: one winner per (key, ts), to = next ts."""
    winners = first_per_key(quotes, [key, ts], [F.col(tiebreak).desc()])
    w = Window.partitionBy(key).orderBy(ts)
    return (winners
            .withColumn("_valid_from", F.col(ts))
            .withColumn("_valid_to", F.lead(ts).over(w)))


def asof_from_small(events: DataFrame, event_key: Column, event_ts: Column,
                    quotes: DataFrame, key: str, ts: str, tiebreak: str,
                    carry: Sequence[str]) -> DataFrame:
    """Left-join each event to the quote in effect at ``event_ts``.

    ``carry`` names the quote columns to attach; they are null when no quote
    is in effect (no quote yet, or a null key).
    """
    iv = quote_intervals(quotes.select(key, ts, tiebreak, *[c for c in carry if c not in (key, ts, tiebreak)]),
                         key, ts, tiebreak)
    keep = list(dict.fromkeys(carry))
    finite = (iv.filter(F.col("_valid_to").isNotNull())
              .withColumn("_day", F.explode(F.sequence(F.to_date("_valid_from"),
                                                       F.to_date("_valid_to"))))
              .select(F.col(key).alias("_qk"), "_day", "_valid_from", "_valid_to",
                      *[F.col(c).alias(f"_q_{c}") for c in keep]))
    open_ended = (iv.filter(F.col("_valid_to").isNull())
                  .select(F.col(key).alias("_ok"), F.col("_valid_from").alias("_open_from"),
                          *[F.col(c).alias(f"_o_{c}") for c in keep]))

    ev = events.withColumn("_ek", event_key).withColumn("_ets", event_ts)
    ev = ev.withColumn("_eday", F.to_date("_ets"))
    finite_b = bounded_broadcast(finite)
    open_b = bounded_broadcast(open_ended)
    joined = ev.join(
        finite_b,
        (F.col("_ek") == F.col("_qk")) & (F.col("_eday") == F.col("_day"))
        & (F.col("_valid_from") <= F.col("_ets")) & (F.col("_ets") < F.col("_valid_to")),
        "left",
    ).join(
        open_b,
        (F.col("_ek") == F.col("_ok")) & (F.col("_open_from") <= F.col("_ets")),
        "left",
    )
    for c in keep:
        joined = joined.withColumn(c if c not in events.columns else f"quote_{c}",
                                   F.coalesce(F.col(f"_q_{c}"), F.col(f"_o_{c}")))
    drop = ["_ek", "_ets", "_eday", "_qk", "_day", "_valid_from", "_valid_to", "_ok", "_open_from"]
    drop += [f"_q_{c}" for c in keep] + [f"_o_{c}" for c in keep]
    return joined.drop(*drop)


def asof_bucketed(events: DataFrame, refs: DataFrame, key: str, ts: str, order: str,
                  max_age_seconds: int, carry: Sequence[str]) -> DataFrame:
    """For each event, the latest ref of the same key with ``ts`` in [event ts - max age, event ts].

    ``events`` and ``refs`` both have columns ``key``, ``ts`` and ``order``
    (a tie-breaker: the greater wins among refs at the same time).  A ref at
    exactly the event's time counts.  ``carry`` columns of the winning ref are
    attached as ``ref_<name>``, null when there is none.
    """
    ref_cols = [F.col(c).alias(f"ref_{c}") for c in carry]
    ev = events.select("*", F.lit(1).alias("_side"),
                       *[F.lit(None).cast(refs.schema[c].dataType).alias(f"ref_{c}") for c in carry],
                       F.lit(None).cast("timestamp_ntz").alias("_ref_ts"))
    rf = refs.select(F.col(key), F.col(ts), F.col(order), F.lit(0).alias("_side"), *ref_cols,
                     F.col(ts).alias("_ref_ts"))
    for c in ev.columns:
        if c not in rf.columns:
            rf = rf.withColumn(c, F.lit(None).cast(ev.schema[c].dataType))
    both = ev.unionByName(rf.select(*ev.columns)).withColumn("_day", F.to_date(ts))
    # Inside one (key, day): refs sort before events at the same instant, and
    # among refs the greater tie-breaker comes last, so it is the one carried.
    w_in = (Window.partitionBy(key, "_day").orderBy(F.col(ts), F.col("_side"), F.col(order))
            .rowsBetween(Window.unboundedPreceding, 0))
    carried = ["_ref_ts"] + [f"ref_{c}" for c in carry]
    ref_struct = F.struct(*[F.col(c) for c in carried])
    both = both.withColumn("_in_day", F.last(F.when(F.col("_side") == 0, ref_struct),
                                              ignorenulls=True).over(w_in))
    # Last ref of each earlier day: a summary with one row per (key, day).
    day_last = (both.filter(F.col("_side") == 0)
                .groupBy(key, "_day")
                .agg(F.max_by(ref_struct, F.struct(F.col(ts), F.col(order))).alias("_day_last")))
    w_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    # Days with events but no refs need a row too, to receive the carried ref.
    event_days = both.filter(F.col("_side") == 1).select(key, "_day").distinct()
    days = (event_days.join(day_last, [key, "_day"], "full")
            .withColumn("_upto", F.last("_day_last", ignorenulls=True).over(w_days)))
    w_prev = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_before", F.lag("_upto").over(w_prev)).select(key, "_day", "_before")
    out = (both.filter(F.col("_side") == 1)
           .join(days, [key, "_day"], "left")
           .withColumn("_best", F.coalesce(F.col("_in_day"), F.col("_before"))))
    fresh = F.col("_best._ref_ts") >= F.col(ts) - F.expr(f"INTERVAL {int(max_age_seconds)} SECONDS")
    for c in carried:
        out = out.withColumn(c, F.when(fresh, F.col(f"_best.{c}")))
    return out.drop("_side", "_day", "_in_day", "_before", "_best", "_ref_ts")
