"""Aligning the tokens that two tokenizers make of the same documents.

Both tokenizers cut the same bytes.  Wherever tokens of both end at the same byte, a group
ends: the smallest stretches that hold whole tokens on either side.  Tokens that share a
byte are linked; over a corpus, the counts of linked ids tell which token of one vocabulary
stands for which of the other.

The work inside a task is done on whole columns: token lists are flattened, running sums
of their byte lengths give the place where each token ends, a hash join on (document, end)
finds the shared ends, and a group-by counts linked ids.  Spark adds up the counts.

Counts come back to the documents by block, some megabytes of text each: a block asks for
every pair of ids it holds once, however often it occurs, so no pair of ids is a hot key.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

# How the byte-level vocabulary cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that shares one look-up of counts, and text that is aligned at once.
BLOCK_BYTES = 8_000_000
STEP_BYTES = 500_000


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a piece vocabulary with byte fallback (B).

    Text that looks like a special token is plain text to both.
    """

    def __init__(self, ranks: bytes, pieces: bytes):
        bytes_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=bytes_of, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(bytes_of.values()) + 1)
        for token, rank in bytes_of.items():
            self.a_bytes[rank] = token
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64)
                                      for side in (self.a_bytes, self.b_bytes))
        # Ids written out with what follows them: A's within and at the end of a group, then B's.
        self.written = pa.array([f"{i}{mark}".encode() for size, marks in
                                 ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                                 for mark in marks for i in range(size)], pa.large_binary())

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids on both sides; none where either side doesn't give back the text's bytes."""
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            spaced = " " + text if text else ""
            a, raw = self.a.encode_ordinary(spaced), spaced.encode()
            same = (b"".join([self.a_bytes[i] for i in a]) == raw
                    and b"".join([self.b_bytes[i] for i in b]) == raw)
            a_ids.append(a if same else [])
            b_ids.append(b if same else [])
        return pa.array(a_ids, pa.list_(pa.int64())), pa.array(b_ids, pa.list_(pa.int64()))


class Alignment:
    """Groups and links between two token lists per document, as flat arrays."""

    def __init__(self, a_lists: pa.ListArray, b_lists: pa.ListArray, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.documents = len(a_lists)
        self.a, self.a_document, a_end = self._ends(a_lists, a_sizes)
        self.b, self.b_document, b_end = self._ends(b_lists, b_sizes)
        shared = (pa.table({"document": self.a_document, "end": a_end, "a": np.arange(len(self.a))})
                  .join(pa.table({"document": self.b_document, "end": b_end, "b": np.arange(len(self.b))}),
                        ["document", "end"], join_type="inner"))
        self.a_closes, self.b_closes = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        self.a_closes[shared["a"].to_numpy()] = True
        self.b_closes[shared["b"].to_numpy()] = True
        # The group of each token: closed groups before it.
        self.a_group, self.b_group = (np.cumsum(closes) - closes for closes in (self.a_closes, self.b_closes))
        self.a_start, self.a_stop = self._bounds(self.a_closes)
        self.b_start, self.b_stop = self._bounds(self.b_closes)
        self._a_end, self._b_end = a_end, b_end

    @staticmethod
    def _ends(lists: pa.ListArray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, their documents, and the byte of the document at which each token ends."""
        ids, document = pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()
        running = pc.cumulative_sum(pa.array(sizes[ids])).to_numpy()
        before = np.concatenate([[0], running])[lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()]
        return ids, document, running - before[document]

    @staticmethod
    def _bounds(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stop = np.flatnonzero(closes) + 1
        return np.concatenate([[0], stop[:-1]]).astype(np.int64), stop

    def per_document(self, documents: np.ndarray) -> np.ndarray:
        """How many of the given document numbers fall on each document."""
        return np.bincount(documents, minlength=self.documents)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all A and B tokens that share a byte.

        A byte range without an end inside lies in one token of each side, so links are
        the ranges up to each end: those of A, then those of B that A doesn't share.
        """
        a_place, b_place = (end + document * self._stride() for end, document in
                            ((self._a_end, self.a_document), (self._b_end, self.b_document)))
        alone = np.flatnonzero(~self.b_closes)
        return (np.concatenate([np.arange(len(self.a)), np.searchsorted(a_place, b_place[alone])]),
                np.concatenate([np.searchsorted(b_place, a_place), alone]))

    def _stride(self) -> int:
        return int(self._a_end.max(initial=0)) + 1

    def written_groups(self, pair: TokenizerPair) -> list[bytes]:
        """Per document ``a1,a2|b1;a3|b2,b3``: the ids of each group, A before B."""
        sizes = len(pair.a_bytes), len(pair.b_bytes)
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + self.b_start[self.a_group]] = self.a + self.a_closes * sizes[0]
        codes[np.arange(len(self.b)) + self.a_stop[self.b_group]] = self.b + self.b_closes * sizes[1] + 2 * sizes[0]
        text = pair.written.take(pa.array(codes))
        raw = memoryview(text.buffers()[2]) if len(codes) else b""
        ends = np.frombuffer(text.buffers()[1], np.int64, len(codes) + 1)
        counts = self.per_document(self.a_document) + self.per_document(self.b_document)
        stops = ends[np.cumsum(counts)]
        starts = np.concatenate([[0], stops[:-1]])
        return [bytes(raw[start:max(stop - 1, start)]) for start, stop in zip(starts, stops)]


@lru_cache(maxsize=1)
def _pair(ranks: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, pieces)


class SharedTokenizers:
    """Both vocabularies for tasks, read where the job is submitted and broadcast (about 1.5 MB)."""

    def __init__(self, spark: SparkSession, ranks: str | None = None, pieces: str | None = None):
        folder = os.environ.get("TOKENIZER_DIR", "")
        contents = []
        for path in (ranks or os.path.join(folder, "byte_bpe_50k.tiktoken"),
                     pieces or os.path.join(folder, "piece_bpe_32k.model")):
            with open(path, "rb") as f:
                contents.append(f.read())
        self._files = spark.sparkContext.broadcast(tuple(contents))

    def get(self) -> TokenizerPair:
        return _pair(*self._files.value)


def _slices(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > limit:
            yield start, row
            start, held = row, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def align_documents(docs: DataFrame, tokenizers: SharedTokenizers, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The groups of every document: one row per document with a list of (a, b) id lists.

    Null and empty texts have no groups, nor have texts that a tokenizer doesn't give back
    byte by byte (one that folds characters or spaces).  Rows with equal or null ids are
    documents of their own.  Other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers.get()
        for batch in batches:
            for start, stop in _slices(batch.column(1), STEP_BYTES):
                part = batch.slice(start, stop - start)
                found = Alignment(*pair.encode(part.column(1).to_pylist()), pair.a_sizes, pair.b_sizes)
                sides = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()),
                                                  pa.array(ids, pa.int32()))
                         for ids, stops in ((found.a, found.a_stop), (found.b, found.b_stop))]
                counts = found.per_document(found.a_document[found.a_closes])
                groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                                  pa.StructArray.from_arrays(sides, ["a", "b"]))
                yield pa.RecordBatch.from_arrays([part.column(0), groups], [id_col, "groups"])

    return docs.select(id_col, text_col).mapInArrow(
        aligned, f"`{id_col}` {id_type}, groups array<struct<a: array<int>, b: array<int>>>")


class LinkedCorpus:
    """Linked token ids of a corpus: per document, and counted over all of it.

    ``documents`` has one row per document: its id, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups written out, or empty
    without tokens), and its distinct linked id ``pairs`` with their ``counts``, both as
    packed 64-bit integers.
    ``counts`` has one row per linked pair of ids: ``a``, ``b``, ``total`` and whether
    it is ``best``, the highest of its B id.
    """

    def __init__(self, docs: DataFrame, tokenizers: SharedTokenizers, id_col: str = "doc_id",
                 text_col: str = "text", block_bytes: int = BLOCK_BYTES):
        pair = tokenizers.get()
        self.b_size = len(pair.b_bytes)
        self.id_col = id_col
        self.documents = materialize(self._linked(docs, tokenizers, id_col, text_col, block_bytes), "linked")
        self.blocks = materialize(self._block_counts(), "block_links")
        totals = materialize(self.blocks.groupBy("pair").agg(F.sum("n").alias("total")), "links")
        b = (F.col("pair") % self.b_size).cast("int")
        # One row per id of a vocabulary, so small enough to broadcast.
        highest = totals.groupBy(b.alias("b")).agg(F.max("total").alias("highest"))
        self.counts = (totals.withColumn("b", b).join(F.broadcast(highest), "b")
                       .select("pair", F.floor(F.col("pair") / self.b_size).cast("int").alias("a"), "b",
                               "total", (F.col("total") == F.col("highest")).alias("best")))

    def _linked(self, docs: DataFrame, tokenizers: SharedTokenizers, id_col: str, text_col: str,
                block_bytes: int) -> DataFrame:
        b_size = self.b_size
        id_type = docs.schema[id_col].dataType.simpleString()

        def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair, block, held = tokenizers.get(), TaskContext.get().partitionId() << 32, 0
            for batch in batches:
                for start, stop in _slices(batch.column(1), min(STEP_BYTES, block_bytes)):
                    part = batch.slice(start, stop - start)
                    size = pc.sum(pc.binary_length(part.column(1))).as_py() or 0
                    if held and held + size > block_bytes:
                        block, held = block + 1, 0
                    held += size
                    yield _linked_batch(part, block, pair, b_size)

        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            linked, f"id {id_type}, block long, n_a long, n_b long, n_groups long, n_links long, "
                    "groups_sha256 string, pairs binary, counts binary")

    def _block_counts(self) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, pairs, counts = batch.columns
                found = (pa.table({"block": np.repeat(block.to_numpy(), _packed_sizes(pairs)),
                                   "pair": _unpacked(pairs), "n": _unpacked(counts)})
                         .group_by(["block", "pair"]).aggregate([("n", "sum")])
                         .rename_columns(["block", "pair", "n"]))
                yield from found.to_batches()

        return self.documents.select("block", "pairs", "counts").mapInArrow(counted, "block long, pair long, n long")

    def with_corpus_counts(self) -> DataFrame:
        """``documents`` with ``n_best``, links of the best count of their B id, and ``count_sum``."""
        wanted = (self.blocks.select("block", "pair").distinct()
                  .join(self.counts.select("pair", "total", "best"), "pair"))
        id_type = self.documents.schema["id"].dataType.simpleString()
        own = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

        def looked_up(docs: pa.Table, links: pa.Table) -> pa.Table:
            pairs, n = docs["pairs"].combine_chunks(), _unpacked(docs["counts"].combine_chunks())
            order = np.argsort(links["pair"].to_numpy())
            place = order[np.searchsorted(links["pair"].to_numpy(), _unpacked(pairs), sorter=order)]
            ends = np.concatenate([[0], np.cumsum(_packed_sizes(pairs))])
            sums = []
            for value in (links["best"].to_numpy().astype(np.int64), links["total"].to_numpy()):
                running = np.concatenate([[0], np.cumsum(n * value[place])])
                sums.append(np.diff(running[ends]))
            return docs.select(own).append_column("n_best", pa.array(sums[0])).append_column(
                "count_sum", pa.array(sums[1]))

        return (self.documents.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
            looked_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                       "n_best long, count_sum long").withColumnRenamed("id", self.id_col))


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """64-bit integers as one binary value per document; ``starts`` has the end of the last as well.

    Spark passes such a value on as it is, where a list would become an object per batch.
    """
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * 8).astype(np.int32)), pa.py_buffer(values.astype(np.int64))])


def _packed_sizes(packed: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // 8


def _unpacked(packed: pa.BinaryArray) -> np.ndarray:
    """All documents' integers, one document after the other."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)


def _linked_batch(part: pa.RecordBatch, block: int, pair: TokenizerPair, b_size: int) -> pa.RecordBatch:
    found = Alignment(*pair.encode(part.column(1).to_pylist()), pair.a_sizes, pair.b_sizes)
    n_a, n_b, n_groups = (found.per_document(d) for d in (
        found.a_document, found.b_document, found.a_document[found.a_closes]))
    a, b = found.links()
    counted = (pa.table({"document": found.a_document[a], "pair": found.a[a] * b_size + found.b[b]})
               .group_by(["document", "pair"]).aggregate([([], "count_all")]))
    order = np.argsort(counted["document"].to_numpy(), kind="stable")
    offsets = np.concatenate([[0], np.cumsum(found.per_document(counted["document"].to_numpy()))])
    pairs, counts = (_packed(counted[c].to_numpy()[order], offsets) for c in ("pair", "count_all"))
    digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in found.written_groups(pair)]
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array([block] * len(part), pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
         pa.array(n_a + n_b - n_groups), pa.array(digests, pa.string()), pairs, counts],
        ["id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "counts"])


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, and how common its linked ids are."""
    corpus = LinkedCorpus(read_table(spark, sf_dir, "documents"), SharedTokenizers(spark))
    return corpus.with_corpus_counts().select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
