"""Where batch jobs write their tables.

Tables live under the shared checkpoint folder of the cluster
(``spark.checkpoint.dir``), in a warehouse folder derived from the input's
location, so rerunning a job on the same input overwrites the same table
instead of piling up copies.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from shoplake.session import ensure_checkpoint_dir


def warehouse_root(spark: SparkSession, source: str) -> str:
    """The warehouse folder for tables built from the input at ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{ensure_checkpoint_dir(spark)}/shoplake-warehouse/{digest}"


def table_location(spark: SparkSession, source: str, name: str) -> str:
    return f"{warehouse_root(spark, source)}/{name}"
