"""Positions and ranks within groups without ordering a hot group in one task.

:func:`positions` gives each row its 1-based position within its group in a
total order.  Rows are range-partitioned on (group, order), so a group
holding a third of the table spreads over many partitions; each partition
numbers its slice of each group, and the sizes of the earlier partitions of
the same group (a summary with at most one row per group and partition) give
the offset.  The range-partitioned rows are checkpointed, so every later use
sees the same partition boundaries.

:func:`rank_within` builds row_number, rank, dense_rank and ntile on top:
row numbers from positions, rank as the first row number among equal values
(a map-side-combined minimum), dense rank as the position among distinct
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir


def ntile_of(row_num: Column, n: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based row number among n rows, earlier tiles larger."""
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return F.when(row_num <= big, F.floor((row_num - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((row_num - 1 - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "_position",
              size: str = "_group_size") -> DataFrame:
    """Add the 1-based position of each row within its group under ``order`` (a total order),
    and the group's size."""
    keys = list(keys)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*[F.col(k) for k in keys], *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    in_part = Window.partitionBy("_part", *keys).orderBy(*order)
    ranged = ranged.withColumn("_in_part", F.row_number().over(in_part))
    parts = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("_offset", F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)))
             .withColumn(size, F.sum("_part_rows").over(Window.partitionBy(*keys)))
             .drop("_part_rows"))
    return (ranged.join(parts, [*keys, "_part"])
            .withColumn(out, F.col("_offset") + F.col("_in_part"))
            .drop("_part", "_in_part", "_offset"))


def rank_within(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str,
                descending: bool = True, tiles: int = 4) -> DataFrame:
    """Add row_num, rnk, dense_rnk and tile of ``value`` within ``keys``.

    Equivalent to ``row_number``/``rank``/``dense_rank``/``ntile`` over
    ``partitionBy(keys).orderBy(value, tiebreak)``.
    """
    keys = list(keys)
    by_value = F.col(value).desc() if descending else F.col(value).asc()
    rows = positions(df, keys, [by_value, F.col(tiebreak).asc()], "row_num", "_n")
    firsts = rows.groupBy(*keys, value).agg(F.min("row_num").alias("rnk"))
    dense = positions(firsts, keys, [by_value], "dense_rnk", "_distinct").drop("_distinct")
    return (rows.join(dense, [*keys, value])
            .withColumn("row_num", F.col("row_num").cast("int"))
            .withColumn("rnk", F.col("rnk").cast("int"))
            .withColumn("dense_rnk", F.col("dense_rnk").cast("int"))
            .withColumn("tile", ntile_of(F.col("row_num"), F.col("_n"), tiles))
            .drop("_n"))
