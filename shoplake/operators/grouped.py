"""Caller-supplied aggregates evaluated on many groups per Arrow batch.

A grouped-aggregate pandas UDF calls Python once per group, which dominates
when groups are small and many (a purchase has a handful of lines).  Here the
rows are hash-partitioned by the keys and sorted within each partition, and
``mapInPandas`` streams each partition in Arrow batches: the caller's
function receives a pandas DataFrame holding many whole groups and returns
one row per group (typically a vectorized ``groupby``).  The last group of a
batch may continue in the next one, so it is held back and prepended to the
next batch; memory stays bounded by the batch size plus one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def pandas_group_aggregate(df: DataFrame, keys: Sequence[str],
                           aggregate: Callable[[pd.DataFrame], pd.DataFrame],
                           schema: T.StructType | str) -> DataFrame:
    """Apply ``aggregate`` to whole groups of ``df``, many groups per call.

    ``aggregate`` takes a pandas DataFrame whose rows form complete groups of
    ``keys`` and returns one row per group matching ``schema``.
    """
    keys = list(keys)

    def run(batches):
        held = None
        for pdf in batches:
            if held is not None:
                pdf = pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = (pdf[keys] == last.values).all(axis=1)
            held = pdf[tail]
            ready = pdf[~tail]
            if not ready.empty:
                yield aggregate(ready)
        if held is not None and not held.empty:
            yield aggregate(held)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(run, schema)
