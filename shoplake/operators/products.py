"""Highest inner products between two sets of vectors, exact over all pairs.

Vectors are packed into blocks, one row per block, which are stored once under the
cluster's checkpoint folder.  Spark's Cartesian product then brings every pair of blocks
together by reading the stored ones again, so no vector is shuffled once per partner and
what is shuffled grows with the number of vectors.  A task multiplies its pairs of blocks
with numpy and keeps the ``k`` best partners of each vector while it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir

BLOCKS = "dims int, ids binary, vectors binary"
PAIRS = "id long, partner long, score double"
# Bytes of blocks that a task holds of the right side, and pairs that it rescores at once.
HELD_BYTES = 64 << 20
RESCORED = 1 << 16


def _packed(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of up to ``block_rows`` vectors of equal length from (``id``, ``vector``) rows."""

    def block(ids: list[np.ndarray], rows: list[np.ndarray]) -> pa.RecordBatch:
        packed = np.concatenate(ids).astype(np.int64).tobytes(), np.concatenate(rows).tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[0].shape[1]], pa.int32()), *(pa.array([part], pa.binary()) for part in packed)],
            ["dims", "ids", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for batch in batches:
            ids, column = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(column.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            flat = column.flatten().to_numpy()
            for dims in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == dims)
                rows = flat[starts[same][:, None] + np.arange(dims)]
                for at in range(0, len(same), block_rows):
                    part = slice(at, at + block_rows)
                    some_ids, some = held.setdefault(dims, ([], []))
                    if sum(map(len, some_ids)) + len(rows[part]) > block_rows:
                        yield block(*held.pop(dims))
                        some_ids, some = held.setdefault(dims, ([], []))
                    some_ids.append(ids[same[part]])
                    some.append(rows[part])
        for parts in held.values():
            yield block(*parts)

    return vectors.mapInArrow(pack, BLOCKS)


def _matrix(packed: pa.Scalar, dims: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.float64).reshape(-1, dims.as_py())


class _Best:
    """The best partners so far of one block's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, skip_own_id: bool):
        self.ids, self.vectors, self.k, self.skip_own_id = ids, vectors, k, skip_own_id
        self.single, self.norms = vectors.astype(np.float32), np.linalg.norm(vectors, axis=1)
        self.row, self.partner, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.floor = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with all vectors of another block.

        Products in single precision rule out most pairs; those within its rounding error
        of a place among the best are scored again in double precision.
        """
        rough = self.single @ vectors.astype(np.float32).T
        error = self.norms * (np.linalg.norm(vectors, axis=1).max() * (vectors.shape[1] + 4) * 2.0 ** -23)
        floor = self.floor - error
        new, worse = np.flatnonzero(np.isneginf(self.floor)), len(ids) - self.k
        if len(new) and worse > 0:
            others = rough[new]
            if self.skip_own_id:
                others[self.ids[new][:, None] == ids] = -np.inf
            floor[new] = np.partition(others, worse, axis=1)[:, worse] - 2 * error[new]
        row, column = np.nonzero(rough >= np.nextafter(floor.astype(np.float32), np.float32(-np.inf))[:, None])
        if self.skip_own_id:
            other = self.ids[row] != ids[column]
            row, column = row[other], column[other]
        if not len(row):
            return
        score = np.concatenate([
            np.einsum("ij,ij->i", self.vectors[row[at:at + RESCORED]], vectors[column[at:at + RESCORED]])
            for at in range(0, len(row), RESCORED)])
        row, partner = np.concatenate([self.row, row]), np.concatenate([self.partner, ids[column]])
        score = np.concatenate([self.score, score])
        order = np.lexsort((partner, -score, row))
        row, partner, score = row[order], partner[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.floor[row[place == self.k - 1]] = score[place == self.k - 1]
        kept = place < self.k
        self.row, self.partner, self.score = row[kept], partner[kept], score[kept]

    def pairs(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.row]), pa.array(self.partner), pa.array(self.score)], ["id", "partner", "score"])


def top_products(left: DataFrame, right: DataFrame | None, k: int, block_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors of ``right`` with the highest inner product for each of ``left``.

    Both have the columns ``id`` (BIGINT) and ``vector`` (array of finite doubles, not
    empty), none of them null; only vectors of equal length are compared.  Without ``right``,
    ``left`` is compared with itself, leaving out partners with the same id.  Ties go to the
    smaller partner.  Output: (``id``, ``position`` from 1, ``partner``, ``score``).
    """
    ensure_checkpoint_dir(left.sparkSession)
    itself = right is None
    queries = _packed(left, block_rows).checkpoint()
    partners = queries if itself else _packed(right, block_rows).checkpoint()
    size = partners.agg(F.sum(F.octet_length("vectors"))).first()[0] or 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, None
        for batch in batches:
            for dims, ids, vectors, other_dims, other_ids, others in zip(*batch.columns):
                if dims != other_dims:
                    continue
                ids = ids.as_py()
                if ids != current:
                    if best:
                        yield best.pairs()
                    current = ids
                    best = _Best(np.frombuffer(ids, np.int64), _matrix(vectors, dims), k, itself)
                best.add(np.frombuffer(other_ids.as_py(), np.int64), _matrix(others, dims))
        if best:
            yield best.pairs()

    pairs = (queries.repartition(max(1, queries.count())).hint("shuffle_replicate_nl")
             .crossJoin(partners.coalesce(math.ceil(size / HELD_BYTES) or 1).toDF("other_dims", "other_ids", "others"))
             .mapInArrow(compare, PAIRS))
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("partner"))
    return (pairs.withColumn("position", F.row_number().over(order).cast("int")).filter(F.col("position") <= k)
            .select("id", "position", "partner", "score"))
