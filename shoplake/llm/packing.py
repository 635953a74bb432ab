"""Harmonic packing of token streams into fixed-length training sequences.

Pieces are sorted into classes by length: class j holds lengths of at most
``capacity / j``, so any j pieces of the class fill one sequence.  Nobody has to search
for a bin: each input partition fills its sequences independently, in the order in which
pieces come.  Only what is left over at its end, less than one sequence per class, is
shuffled and fills sequences together with other partitions' pieces.

Long documents are cut where classes end.  A document becomes full sequences first; the
rest is cut at the longest length ``capacity // j`` that fits, which leaves a far shorter
rest each time.  Short rests, and lengths that waste next to nothing, stay whole.

Each class may end with one sequence that isn't full.  There are at most as many of those
as classes, about 170, so they are combined on the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.bpe import SharedCodec
from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
# Token ids that leave a worker at once.
BATCH_BYTES = 4_000_000


def cut_lengths(tokens: int, capacity: int = CAPACITY, whole_below: int = 128,
                slack: float = 0.01) -> list[tuple[int, int]]:
    """Cut a stream of ``tokens`` into (length, class) pieces, in order.

    A rest stays whole if it has at most ``whole_below`` tokens or if sequences filled
    with its like would waste at most ``slack`` of their length.
    """
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        count = capacity // rest
        if rest <= whole_below or capacity - count * rest <= slack * capacity:
            return [*pieces, (rest, count)]
        count = capacity // (rest + 1) + 1
        pieces.append((capacity // count, count))
        rest -= capacity // count
    return pieces


def _combine_partial(fills: dict[int, int], capacity: int, first_sequence: int) -> dict[int, tuple[int, int]]:
    """Place each class's last, partly filled sequence: class -> (sequence, offset)."""
    used: list[int] = []
    placed = {}
    for group, fill in sorted(fills.items(), key=lambda x: (-x[1], x[0])):
        k = next((k for k, u in enumerate(used) if u + fill <= capacity), len(used))
        if k == len(used):
            used.append(0)
        placed[group] = first_sequence + k, used[k]
        used[k] += fill
    return placed


def pack_documents(docs: DataFrame, codec: SharedCodec, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT, keep_ids: bool = False) -> DataFrame:
    """Pack every document's tokens, each stream closed by ``end_id``, into sequences.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and, with ``keep_ids``, the token ``ids`` themselves as binary little-endian
    32-bit integers.  Offsets have no gaps;
    what is missing to ``capacity`` at the end of a sequence is padding.

    Null and empty texts are streams of just ``end_id``.  Rows with equal or null ids are
    packed as documents of their own.  Other columns are ignored; an empty input gives an
    empty result.
    """
    spark = docs.sparkSession
    columns = {"doc_id": docs.schema[id_col].dataType.simpleString(), "start": "long", "length": "long",
               "ids_crc32": "long", "doc_tokens": "long", "group": "long", "part": "long", "number": "long",
               "sequence_id": "long", "offset": "long", **({"ids": "binary"} if keep_ids else {})}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = codec.get(), TaskContext.get().partitionId()
        closing = end_id.to_bytes(4, "little")
        # Pieces of sequences that aren't full yet: fewer than ``group`` of each class.
        waiting: dict[int, list[list]] = {}
        sequences, full, held, types = part << 32, [], 0, None

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            values = zip(*rows) if rows else [[]] * len(columns)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], list(columns))

        for batch in batches:
            types = [batch.column(0).type, *[pa.int64()] * 9, *([pa.binary()] if keep_ids else [])]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids, doc_id, start = own.encode(text.as_py()) + closing, doc_id.as_py(), 0
                for length, group in cut_lengths(len(ids) // 4, capacity):
                    piece = ids[4 * start:4 * (start + length)]
                    row = [doc_id, start, length, zlib.crc32(piece), len(ids) // 4, group, part, None, None, None]
                    together = waiting.setdefault(group, [])
                    together.append([*row, piece] if keep_ids else row)
                    if len(together) == group:
                        offset = 0
                        for row in together:
                            row[8:10] = sequences, offset
                            offset += row[2]
                        sequences += 1
                        full += waiting.pop(group)
                    start += length
                held += len(ids)
                if held > BATCH_BYTES:
                    yield batch_of(full)
                    full, held = [], 0
        for together in waiting.values():
            for number, row in enumerate(together):
                row[7] = number
            full += together
        if types:
            yield batch_of(full)

    cut = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(pieces, ", ".join(f"`{name}` {kind}" for name, kind in columns.items())), "pieces")
    results = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
               *(["ids"] if keep_ids else [])]

    # Left-over pieces are numbered across partitions and fill sequences together.  Their
    # sequences count down from -1, so they never meet those of the partitions.
    left = cut.filter("sequence_id is null").drop("sequence_id", "offset")
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (left.groupBy("group", "part").agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))).checkpoint()
    layout, sequences = [], 0
    for group, n in sorted(parts.groupBy("group").agg(F.sum("n")).collect()):
        layout.append((group, sequences, n // group))
        sequences += n // group
    numbered = (left.join(parts.drop("n"), ["group", "part"])
                .withColumn("number", F.col("number") + F.col("before"))
                .withColumn("bin", F.expr("number div `group`"))
                .join(F.broadcast(spark.createDataFrame(layout, "`group` long, first long, bins long")), "group"))
    fills = {r["group"]: r["n"] for r in numbered.filter("bin = bins").groupBy("group")
             .agg(F.sum("length").alias("n")).collect()}
    placed = spark.createDataFrame(
        [(group, *place) for group, place in _combine_partial(fills, capacity, sequences).items()],
        "`group` long, last_sequence long, last_offset long")
    in_bin = Window.partitionBy("group", "bin").orderBy("number")
    is_last = F.col("bin") == F.col("bins")
    joint = (numbered.withColumn("offset", F.sum("length").over(in_bin) - F.col("length"))
             .join(F.broadcast(placed), "group", "left")
             .withColumn("sequence_id", -1 - F.when(is_last, F.col("last_sequence")).otherwise(F.col("first") + F.col("bin")))
             .withColumn("offset", F.col("offset") + F.when(is_last, F.col("last_offset")).otherwise(0)))
    return cut.filter("sequence_id is not null").select(*results).unionByName(joint.select(*results))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), SharedCodec(spark))
