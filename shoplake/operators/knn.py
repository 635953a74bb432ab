"""Exact k-nearest neighbours by cosine similarity.

Vectors are scaled to unit length; their inner products are then the cosines, and
:func:`shoplake.operators.products.top_products` finds the highest over all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.products import top_products


def cosine_top_k(vectors: DataFrame, id_col: str, vec_col: str, k: int = 5,
                 block_rows: int = 2048) -> DataFrame:
    """The k most cosine-similar other vectors of each vector, exactly.

    Vectors with a null or all-zero embedding, or any null element, take no
    part; only vectors of equal length are compared.  Output: (vec_id,
    position 1..k, neighbor_id, cosine).
    """
    v = vectors.select(F.col(id_col).alias("vec_id"), F.col(vec_col).alias("e"))
    v = v.filter(F.col("e").isNotNull() & (F.size("e") > 0)
                 & ~F.exists("e", lambda x: x.isNull()))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    # A vector with NaN or an infinite element has no direction.
    v = v.withColumn("_norm", norm).filter((F.col("_norm") > 0) & (F.col("_norm") < float("inf")))
    units = v.select(F.col("vec_id").alias("id"),
                     F.transform("e", lambda x: x.cast("double") / F.col("_norm")).alias("vector"))
    return top_products(units, None, k, block_rows).toDF("vec_id", "position", "neighbor_id", "cosine")
