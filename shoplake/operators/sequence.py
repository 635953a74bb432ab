"""Ordered-sequence operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; the shop's busiest account sends a tenth of all events, and at
scale such a key would hold terabytes.  These operators cut each key's
sequence into ``(key, bucket)`` pieces (a bucket is a calendar day by
default), run the window inside each piece, and stitch the pieces together
through a per-piece summary that has one row per key and day.  The summary is
bounded by the number of days a key is active, not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _with_bucket(df: DataFrame, ts: str, bucket: Column | None) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(ts) if bucket is None else bucket)


def neighbors(df: DataFrame, key: str | Sequence[str], ts: str, tiebreak: str, cols: Sequence[str],
              bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each c in ``cols`` (plus ts) along each key.

    Rows of a key are ordered by (ts, tiebreak).  The result equals a lag/lead
    over ``partitionBy(key)``, without ever placing a whole key in one task.
    """
    keys = _keys(key)
    cols = list(dict.fromkeys([ts, *cols]))
    df = _with_bucket(df, ts, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(ts, tiebreak)
    for c in cols:
        df = (df.withColumn(f"prev_{c}", F.lag(c).over(w))
              .withColumn(f"next_{c}", F.lead(c).over(w)))
    df = df.withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
    df = df.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    order = F.struct(F.col(ts), F.col(tiebreak))
    row = F.struct(*[F.col(c) for c in cols])
    pieces = (df.groupBy(*keys, BUCKET)
              .agg(F.min_by(row, order).alias("_first"), F.max_by(row, order).alias("_last")))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    pieces = (pieces.withColumn("_prev_piece", F.lag("_last").over(wk))
              .withColumn("_next_piece", F.lead("_first").over(wk))
              .select(*keys, BUCKET, "_prev_piece", "_next_piece"))
    out = df.join(pieces, [*keys, BUCKET], "left")
    for c in cols:
        out = (out.withColumn(f"prev_{c}", F.when(F.col("_is_first"), F.col(f"_prev_piece.{c}"))
                              .otherwise(F.col(f"prev_{c}")))
               .withColumn(f"next_{c}", F.when(F.col("_is_last"), F.col(f"_next_piece.{c}"))
                           .otherwise(F.col(f"next_{c}"))))
    return out.drop("_is_first", "_is_last", "_prev_piece", "_next_piece", BUCKET)


def running_sum(df: DataFrame, key: str | Sequence[str], ts: str, tiebreak: str,
                value: str | Sequence[str], out: str | Sequence[str],
                bucket: Column | None = None) -> DataFrame:
    """Add running sums of ``value`` columns along each key in (ts, tiebreak) order.

    Several values can be summed in one pass: give lists of equal length for
    ``value`` and ``out``.
    """
    keys = _keys(key)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    df = _with_bucket(df, ts, bucket)
    w = (Window.partitionBy(*keys, BUCKET).orderBy(ts, tiebreak)
         .rowsBetween(Window.unboundedPreceding, 0))
    for i, v in enumerate(values):
        df = df.withColumn(f"_in_piece{i}", F.sum(v).over(w))
    totals = df.groupBy(*keys, BUCKET).agg(*[F.sum(v).alias(f"_piece{i}") for i, v in enumerate(values)])
    wk = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    for i in range(len(values)):
        totals = totals.withColumn(f"_before{i}", F.coalesce(F.sum(f"_piece{i}").over(wk), F.lit(0)))
    out_df = df.join(totals.select(*keys, BUCKET, *[f"_before{i}" for i in range(len(values))]),
                     [*keys, BUCKET], "left")
    for i, o in enumerate(outs):
        out_df = out_df.withColumn(o, F.col(f"_before{i}") + F.col(f"_in_piece{i}"))
    return out_df.drop(*[f"_in_piece{i}" for i in range(len(values))],
                       *[f"_before{i}" for i in range(len(values))], BUCKET)


def sessionize(df: DataFrame, key: str | Sequence[str], ts: str, tiebreak: str, gap_seconds: int,
               out: str = "session_no") -> DataFrame:
    """Number each key's sessions 1, 2, ... in time order.

    A session ends when the next row is more than ``gap_seconds`` later.
    """
    with_prev = neighbors(df, key, ts, tiebreak, [])
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    starts = with_prev.withColumn(
        "_starts", (F.col(f"prev_{ts}").isNull() | (F.col(ts) > F.col(f"prev_{ts}") + gap)).cast("int"))
    numbered = running_sum(starts, key, ts, tiebreak, "_starts", out)
    return numbered.withColumn(out, F.col(out).cast("int")).drop(
        "_starts", f"prev_{ts}", f"next_{ts}")
