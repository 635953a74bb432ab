"""Byte-pair encoding and decoding of whole texts.

A word is encoded without replaying its merges.  One Aho-Corasick pass finds the
longest vocabulary token starting at every position.  The encoder then walks left
to right, takes the longest token that may follow its left neighbour, and backs up
when none fits.  Two tokens may stand side by side only if merging would never have
joined anything across their border, which :meth:`BytePairCodec.compatible` decides
and remembers.  Every position is given up at most once, so a word takes linear time,
and the only sequence in which all neighbours are compatible is the one that merging
produces.

Decoding slices one buffer holding every token's text, through a table of offsets.

Words repeat, so each Python worker keeps the tokens of recent words in a table of
bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.memo import Memo
from shoplake.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Words as the vocabulary splits them: English clitics, runs of letters, single digits,
# runs of anything else.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Separators that str.split() takes for white space although the pattern above does not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
NEVER = 1 << 62


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    letters = {chr(b): b for b in printable}
    letters.update({chr(256 + i): b for i, b in enumerate(others)})
    return letters


class BytePairCodec:
    """Encoder and decoder for one vocabulary of byte pairs with word ends.

    Inside the codec a word is a string with one character per byte; the last one is
    raised by 256 to mark the end of the word, so tokens that end a word differ from
    tokens inside one.
    """

    def __init__(self, vocabulary_json: str, remembered_words: int = 200_000):
        spec = json.loads(vocabulary_json)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self._special_split = regex.compile(
            "(" + "|".join(regex.escape(s) for s in self.special) + ")") if self.special else None

        letters = _byte_letters()
        spelled = {token: self._spell(token, letters) for token in vocabulary}
        self.ids = {spelled[token]: i for token, i in vocabulary.items()}
        self.length = {i: len(s) for s, i in self.ids.items()}
        self.merged: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.merged.setdefault(pair, rank)
            self.made.setdefault(vocabulary[left + right], (rank, *pair))
        self.shorter = {i: self._next_shorter(s) for s, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()

        names = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.buffer = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)

        self._pairs = Memo(self._compatible, 1_000_000)
        self._words = Memo(self._encode_word, remembered_words)
        self._chunks = Memo(self._encode_chunk, remembered_words)
        self._pattern = regex.compile(WORD_PATTERN)

    @staticmethod
    def _spell(token: str, letters: dict[str, int]) -> str:
        ends = token.endswith(WORD_END)
        text = "".join(chr(letters[c]) for c in token.removesuffix(WORD_END))
        return text[:-1] + chr(ord(text[-1]) + 256) if ends else text

    def _next_shorter(self, text: str) -> int | None:
        """The longest other token that ``text`` starts with."""
        for end in range(len(text) - 1, 0, -1):
            if (found := self.ids.get(text[:end])) is not None:
                return found
        return None

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the two tokens of ``pair`` side by side.

        Goes back in time from the finished tokens, always undoing the later merge.
        While two parts touch at the border, the rule that joins them must not come
        before the rules that take either part away.
        """
        left, right = pair
        left_gone = right_gone = NEVER
        while True:
            rank = self.merged.get((left, right))
            # On equal ranks the leftmost place merges first.
            if rank is not None and rank < left_gone and rank <= right_gone:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                left_gone, left = left_made[0], left_made[2]
            else:
                right_gone, right = right_made[0], right_made[1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether token ``right`` may follow token ``left`` inside a word."""
        return self._pairs[left, right]

    def _encode_word(self, word: str) -> bytes:
        """Token ids of one normalized word, as little-endian 32-bit integers."""
        raw = word.encode()
        text = raw[:-1].decode("latin-1") + chr(raw[-1] + 256)
        size, length, pairs, longest_from = len(text), self.length, self._pairs, self.automaton.iter_long
        dead_ends: set[int] = set()
        tokens: list[int] = []
        at, longest = 0, longest_from(text)
        _, token = next(longest)
        while True:
            first = token
            while token is not None and ((tokens and not pairs[tokens[-1], token])
                                         or at + length[token] in dead_ends):
                token = self.shorter[token]
            if token is None:
                # Nothing may start here after the last token: give that token up.
                dead_ends.add(at)
                token = tokens.pop()
                at -= length[token]
                longest = None
                continue
            tokens.append(token)
            at += length[token]
            if at == size:
                return array("I", tokens).tobytes()
            if longest is None or token != first:
                longest = longest_from(text, at)
            _, token = next(longest)

    def _encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a stretch without white space."""
        if not chunk.isascii():
            # Letters are lowered one by one: a final sigma is not special.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk, words = chunk.lower(), self._words
        if chunk.isalpha():
            return words[chunk]
        if chunk[:-1].isalpha() and chunk[-1] in ",.":
            return words[chunk[:-1]] + words[chunk[-1]]
        return b"".join([words[w] for w in self._pattern.findall(chunk)])

    def _encode_plain(self, text: str) -> bytes:
        if any(c in text for c in NOT_SPACE):
            return self._encode_chunk(text)
        return b"".join(map(self._chunks.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, as little-endian 32-bit integers; null is empty."""
        if not text:
            return b""
        if self._special_split is None or "<|" not in text:
            return self._encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special
                        else self._encode_plain(part)
                        for part in self._special_split.split(text) if part)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of encoded ids: the tokens' texts joined by spaces."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return b""
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1], dtype=np.int64)
        places += np.repeat(starts - (ends - sizes), sizes)
        return self.buffer[places].tobytes()[:-1]


@lru_cache(maxsize=1)
def _codec(vocabulary_json: str, remembered_words: int) -> BytePairCodec:
    return BytePairCodec(vocabulary_json, remembered_words)


class SharedCodec:
    """A codec for tasks: the vocabulary travels as a broadcast of a few megabytes.

    The file is read where the job is submitted, so executors need no copy of it, and
    each Python worker builds the tables once.  Workers keep them between tasks; fewer
    ``remembered_words`` take less memory and more time.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | None = None, remembered_words: int = 200_000):
        self.remembered_words = remembered_words
        with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
            self._text = spark.sparkContext.broadcast(f.read())

    def get(self) -> BytePairCodec:
        return _codec(self._text.value, self.remembered_words)


def encode(text: Column, codec: SharedCodec) -> Column:
    """Token ids of a text column as binary little-endian 32-bit integers."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        own = codec.get()
        return pa.array([own.encode(t.as_py()) for t in texts], pa.binary())

    return ids(text)


def decode(ids: Column, codec: SharedCodec) -> Column:
    """Text of a column that :func:`encode` made (null stays null)."""

    @F.arrow_udf("string")
    def text(encoded: pa.Array) -> pa.Array:
        own = codec.get()
        return pa.array([None if e.as_py() is None else own.decode(e.as_py()).decode()
                         for e in encoded], pa.string())

    return text(ids)


DIGEST_TYPE = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip_digests(text: Column, codec: SharedCodec) -> Column:
    """Token count and SHA-256 of the ids and of the text decoded from them.

    Both directions run in the same task, so the ids never leave it.
    """

    @F.arrow_udf(DIGEST_TYPE)
    def digests(texts: pa.Array) -> pa.Array:
        own = codec.get()
        counts, id_hashes, text_hashes = [], [], []
        for t in texts:
            ids = own.encode(t.as_py())
            counts.append(len(ids) // 4)
            id_hashes.append(hashlib.sha256(ids).hexdigest())
            text_hashes.append(hashlib.sha256(own.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()),
             pa.array(text_hashes, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text.

    One row per input row, repeated ids included.  A null text counts as empty and has
    no tokens; texts of any length are encoded whole.
    """
    docs = read_table(spark, sf_dir, "documents")
    codec = SharedCodec(spark)
    return (docs.select("doc_id", round_trip_digests(F.col("text"), codec).alias("d"))
            .select("doc_id", "d.*"))
