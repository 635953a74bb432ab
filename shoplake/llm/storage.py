"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps read columns from compressed files instead of repeating the work, and a
    lost executor costs nothing that was already written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
