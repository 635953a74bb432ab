"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A 64-bit fingerprint is embedded as the bit counts of 32 two-bit segments.  The Manhattan
distance of two such vectors never exceeds the number of differing bits, so it is a
lower bound that can be searched on a grid.  The segments form six groups.  Vectors
within distance 3 differ in at most three groups, so they agree on the other three and
share one of the 20 grid cells that three groups span.  Inside a cell the lower bound is
checked first and the bits after it.

Equal fingerprints are one point on the grid, however many documents have them.  A cell
doesn't emit its pairs: it is searched breadth-first, points leave the search as soon as
they are reached, and each reached point yields one link to the point that began it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import materialize
from shoplake.operators.graph import connected_components
from shoplake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PAIR_LOW_BITS = 0x5555555555555555
# Two-bit segments in each of the groups that span the grid.
GROUP_SEGMENTS = (6, 6, 5, 5, 5, 5)
BLOCK = 1 << 15


def fingerprint_bytes(text: str | None, words: int = SHINGLE_WORDS) -> bytes:
    """Big-endian fingerprint: a bit is set if over half of the shingle hashes have it."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return bytes(8)
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words
                else [b" ".join(tokens)])
    hashes = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 8 * BLOCK):
        block = np.frombuffer(hashes, np.uint8, min(8 * BLOCK, len(hashes) - at), at)
        counts += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * counts > len(hashes) // 8).tobytes()


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer; 0 without any word."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = b"".join([fingerprint_bytes(t.as_py(), words) for t in texts])
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return fingerprints(text)


def _segment_counts(points: np.ndarray) -> np.ndarray:
    """Bit counts of all two-bit segments, kept in place in the segments' own bits."""
    low = np.uint64(PAIR_LOW_BITS)
    return (points & low) + ((points >> np.uint64(1)) & low)


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of absolute differences of segment counts (each 0, 1 or 2)."""
    low, one = np.uint64(PAIR_LOW_BITS), np.uint64(1)
    differ = a ^ b
    # Counts 0 and 2 differ in the high bit alone, and by two; other differences are one.
    high_only = (differ >> one) & ~differ & low
    any_bit = (differ | (differ >> one)) & low
    return np.bitwise_count(any_bit) + np.bitwise_count(high_only)


def cell_links(points: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among distinct ``points`` (unsigned 64-bit)."""
    links = []
    waiting, counts = points, _segment_counts(points)
    while len(waiting) > 1:
        root, frontier = waiting[0], waiting[:1]
        frontier_counts = counts[:1]
        waiting, counts = waiting[1:], counts[1:]
        while len(frontier) and len(waiting):
            step = max(1, BLOCK * 16 // len(waiting))
            near = np.zeros(len(waiting), dtype=bool)
            for at in range(0, len(frontier), step):
                rest = np.flatnonzero(~near)
                close = _manhattan(frontier_counts[at:at + step, None], counts[None, rest]) <= max_bits
                row, column = np.nonzero(close)
                exact = np.bitwise_count(frontier[at + row] ^ waiting[rest[column]]) <= max_bits
                near[rest[column[exact]]] = True
            frontier, frontier_counts = waiting[near], counts[near]
            waiting, counts = waiting[~near], counts[~near]
            if len(frontier):
                links.append((np.full(len(frontier), root), frontier))
    return links


def _grid_cells(fingerprint: Column, max_bits: int) -> Column:
    """The cells of a fingerprint: its segment counts on all but ``max_bits`` groups."""
    low = F.lit(PAIR_LOW_BITS)
    first, second = fingerprint.bitwiseAND(low), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(low)
    # Sums of two bits, written without an addition that could overflow.
    counts = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    masks, at = [], 0
    for size in GROUP_SEGMENTS:
        masks.append(((1 << 2 * size) - 1) << at)
        at += 2 * size
    cells = []
    for k, kept in enumerate(combinations(masks, len(masks) - max_bits)):
        mask = sum(kept)
        mask -= (mask >> 63) << 64
        cells.append(F.struct(F.lit(k).alias("side"), counts.bitwiseAND(F.lit(mask)).alias("place")))
    return F.array(*cells)


def near_links(fingerprints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) joining all distinct fingerprints within ``max_bits``.

    Chains of links reach exactly what chains of near pairs reach; direct pairs that a
    chain already covers are left out.  ``max_bits`` may be 0 to 5.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray | None = None

        def found(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            edges = np.concatenate([[0], new, [len(rows)]])
            links = []
            for k in np.flatnonzero(np.diff(edges) > 1):
                links += cell_links(rows[edges[k]:edges[k + 1], 2].view(np.uint64), max_bits)
            src, dst = (np.concatenate([x[i] for x in links]).view(np.int64) if links
                        else np.zeros(0, np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            if held is not None:
                rows = np.concatenate([held, rows])
            if not len(rows):
                continue
            # The last cell may go on in the next batch.
            open_from = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = open_from[-1] + 1 if len(open_from) else 0
            held = rows[cut:]
            if cut:
                yield found(rows[:cut])
        if held is not None:
            yield found(held)

    return (fingerprints.select(F.col(column).alias("point")).distinct()
            .select("point", F.inline(_grid_cells(F.col("point"), max_bits)))
            .select(F.col("side").cast("long").alias("side"), "place", "point")
            .repartition("side", "place").sortWithinPartitions("side", "place")
            .mapInArrow(search, "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: (``doc_id``, ``fingerprint``, ``component_id``).

    Documents are grouped if a chain of fingerprints, each within ``max_bits`` of the
    next, joins them; the group is named by its smallest id.  One row per input row.
    Documents without words have fingerprint 0 and are grouped by it like any other.
    Null ids never name a group unless all its ids are null.
    """
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     simhash(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_links(points, max_bits=max_bits)).select(
        F.col("node").alias("fingerprint"), "component")
    named = points.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.select("fingerprint", "component").join(smallest, "component")
    return (marked.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
