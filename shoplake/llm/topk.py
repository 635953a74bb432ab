"""Exact search for the largest inner products, in buckets of vectors of similar length.

Candidates are grouped by the logarithm of their length.  The bucket of the longest
vectors is searched first, which gives every query a threshold: the score of its k-th best
result so far.  In any other bucket that threshold becomes a bound on the cosine, because
no vector there is longer than the bucket allows.  A bound over 1 skips the bucket.  Near 1,
candidates are pruned by coordinates: on the query's largest coordinate, only a range of
values is compatible with such a small angle.  Otherwise they are pruned by length.  What
is left is verified with whole integer products, so results are exact.

Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

SCALE = 256
BLOCK = 2048
# From this cosine on, coordinates prune better than length alone.
STEEP = 0.8
BUCKET_RATIO = 1.1
EXACT = float(1 << 53)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """Vectors as whole numbers, ``floor(scale * x)``, with ``length``; unusable ones are left out.

    Null vectors and those with null or non-finite components take no part, nor do
    components too large for a 64-bit integer.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double") * scale) < float(1 << 62)))
    return (vectors.filter(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best ``k`` candidates for each query of one block that can reach its threshold.

    Vectors of another dimension than the query have no inner product with it.
    """
    found = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})]
    for size, group in candidates.groupby(candidates["v"].map(len)):
        group = group.sort_values("length", ascending=False, kind="stable")
        lengths, ids = group["length"].to_numpy(), group["vec_id"].to_numpy()
        whole = np.stack(group["v"].to_numpy()).astype(np.int64)
        real = whole.astype(np.float64)
        units = np.clip(real / np.maximum(lengths, 1e-300)[:, None], -1, 1)
        largest = np.abs(real).max(initial=0) * max(1, size)
        for query, q, length, threshold in zip(*(queries[c] for c in ("vec_id", "v", "length", "threshold"))):
            if len(q) != size:
                continue
            keep = slice(None)
            if threshold > 0:
                # Rounding must never cost a result, so bounds are a little loose.
                needed = threshold * (1 - 1e-9)
                if length * lengths[0] < needed:
                    continue
                # By length: shorter vectors can't reach the threshold at any angle.
                last = int(np.searchsorted(-lengths, -needed / length, side="right"))
                keep = slice(0, last)
                if needed / (length * lengths[0]) >= STEEP:
                    # By coordinate: x * f + sqrt(1 - x^2) * sqrt(1 - f^2) bounds the cosine.
                    focus = int(np.abs(q).argmax())
                    f, x = q[focus] / length, units[:last, focus]
                    bound = x * f + np.sqrt(1 - x * x) * np.sqrt(max(0.0, 1 - f * f))
                    keep = np.flatnonzero(bound * length * lengths[:last] >= needed * (1 - 1e-9))
            if largest * np.abs(q).max(initial=0) < EXACT:
                scores = (real[keep] @ q.astype(np.float64)).astype(np.int64)
            else:
                scores = whole[keep] @ q
            names = ids[keep]
            others = names != query
            scores, names = scores[others], names[others]
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                scores, names = scores[scores >= least], names[scores >= least]
            order = np.lexsort((names, -scores))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": names[order], "score": scores[order]}))
    return pd.concat(found)


def _search(queries: DataFrame, candidates: DataFrame, parts: tuple[int, int], blocks: int, k: int) -> DataFrame:
    """Search the candidates' parts from ``parts[0]`` to before ``parts[1]`` for every query."""
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .withColumn("part", F.explode(F.sequence(F.lit(parts[0]), F.lit(parts[1] - 1)))))
    held = (candidates.filter(F.col("part").between(parts[0], parts[1] - 1))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    return (asked.groupBy("part", "block").cogroup(held.groupBy("part", F.col("block").cast("long").alias("block")))
            .applyInPandas(lambda qs, cs: search_block(qs, cs, k), "query_id long, vec_id long, score long"))


def best_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every query row with all other ids.

    Returns (``query_id``, ``rank``, ``vec_id``, ``score``), ties to the smaller id; fewer
    rows if there are fewer candidates.  ``is_query`` is a condition on ``vec_id``.  Rows
    without an id take no part, and of rows that repeat an id only one does.
    """
    whole = materialize(whole_vectors(vectors, id_col, vector_col), "vectors")
    log_length = F.floor(F.log(F.greatest("length", F.lit(1.0))) / math.log(BUCKET_RATIO)).cast("int")
    whole = whole.withColumn("bucket", log_length)
    sizes = {r["bucket"]: r["count"] for r in whole.groupBy("bucket").count().collect()}

    # Parts of bounded size, those of the longest vectors first.
    first, parts = F.lit(0), 0
    opening = 0
    for bucket in sorted(sizes, reverse=True):
        pieces = -(-sizes[bucket] // BLOCK)
        inside = F.lit(parts) + F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(pieces))
        first = F.when(F.col("bucket") == bucket, inside).otherwise(first)
        if sum(n for b, n in sizes.items() if b > bucket) < BLOCK // 4:
            opening = parts + 1
        parts += pieces
    if not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    candidates = whole.withColumn("part", first.cast("int")).drop("bucket")
    queries = whole.filter(is_query).drop("bucket").withColumn("threshold", F.lit(None).cast("double"))
    blocks = max(1, -(-queries.count() // BLOCK))

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    opened = materialize(_search(queries, candidates, (0, opening), blocks, k), "first_products")
    thresholds = (opened.withColumn("n", F.row_number().over(ranked)).filter(F.col("n") == k)
                  .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("threshold")))
    results = opened
    if opening < parts:
        bounded = queries.drop("threshold").join(thresholds, "vec_id", "left")
        # New column identities: both sides of the search come from the same table.
        bounded = bounded.select(*(F.col(c).alias(c) for c in bounded.columns))
        results = opened.unionByName(_search(bounded, candidates, (opening, parts), blocks, k))
    return (results.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return best_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
