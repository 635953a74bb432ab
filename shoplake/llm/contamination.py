"""Finding and removing benchmark passages in training documents.

The words of all benchmark items go into one generalised suffix automaton, a graph in
which every stretch of words of any item is a path from the start.  A document's words
stream through it once; at each word the automaton tells how many of the last words
occur together in some item.  A stretch is contaminated once that length reaches a
limit, or once it covers a whole item that is shorter than the limit.

Documents are never shuffled or joined.  The items travel to the tasks in blocks of a
bounded number of words, one pass over the documents per block; common benchmark suites
fit in a single block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.columns import unused_name
from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

MATCH_WORDS = 10
BLOCK_WORDS = 200_000
# Every byte to what it counts as: letters A-Z to a-z, ASCII that is no letter or digit to a space.
FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
             for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
MATCHES_TYPE = "n_words long, spans array<struct<first: long, last: long>>, items array<string>, longest long"


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of letters, digits and all characters outside ASCII."""
    return text.translate(FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    State 0 is the start.  ``step[s]`` maps a word to the next state, ``size[s]`` is the
    longest stretch that ends in s, and ``link[s]`` the state of its longest ending that
    also occurs elsewhere.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], match_words: int):
        self.match_words = match_words
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Names of the items behind each (state, length): the stretch of that length which
        # ends in the state is match_words words of them, or the whole of a shorter item.
        self.names: dict[tuple[int, int], set[str | None]] = {}
        for name, words in items:
            state, full = 0, min(len(words), match_words)
            for at, word in enumerate(words, 1):
                state = self.step[state][word]
                if at >= full:
                    self.names.setdefault((self._holding(state, full), full), set()).add(name)
        self.endings = self._endings()

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the stretch that ends in ``last``; returns its new end."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._add({}, 0, self.size[last] + 1)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.step[last][word]
            self.link[new] = known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter stretches of ``known`` a state of their own."""
        own = self._add(dict(self.step[known]), self.link[known], self.size[last] + 1)
        self.link[known] = own
        while last != -1 and self.step[last].get(word) == known:
            self.step[last][word] = own
            last = self.link[last]
        return own

    def _add(self, step: dict[bytes, int], link: int, size: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _holding(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a stretch ending in ``state``."""
        while self.size[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _endings(self) -> list[tuple[tuple[int, int], ...]]:
        """Per state, the keys of ``names`` among the endings of its longest stretch."""
        own: dict[int, list[tuple[int, int]]] = {}
        for key in self.names:
            own.setdefault(key[0], []).append(key)
        endings: list = [()] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            inherited = endings[self.link[state]]
            endings[state] = (*inherited, *own[state]) if state in own else inherited
        return endings

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None], int]:
        """Contaminated word ranges (first, last), the items found, and the longest match."""
        step, link, size, endings = self.step, self.link, self.size, self.endings
        spans: list[tuple[int, int]] = []
        found: set[tuple[int, int]] = set()
        state = length = longest = 0
        for at, word in enumerate(words):
            following = step[state].get(word)
            if following is None:
                while state and following is None:
                    state = link[state]
                    following = step[state].get(word)
                if following is None:
                    length = 0
                    continue
                length = size[state]
            state = following
            length += 1
            if length > longest:
                longest = length
            covered = 0
            for key in endings[state]:
                if key[1] <= length:
                    found.add(key)
                    covered = max(covered, key[1])
            if covered:
                first = at - covered + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))
        return spans, set().union(*(self.names[key] for key in found)), longest


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of word ranges; ranges that overlap or touch become one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


@lru_cache(maxsize=1)
def _automaton(block: Broadcast, match_words: int) -> ItemAutomaton:
    return ItemAutomaton(((name, words_of(text)) for name, text in block.value), match_words)


def item_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                match_words: int = MATCH_WORDS, block_words: int = BLOCK_WORDS,
                ) -> Iterator[list[tuple[str | None, bytes]]]:
    """Items in blocks of at most ``block_words`` words, fetched one partition at a time.

    A longer item is cut into parts that overlap by ``match_words - 1`` words, so no
    stretch of ``match_words`` words is lost.
    """
    block, held = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).distinct()
    for name, text in rows.toLocalIterator():
        words = words_of(bytes(text or b""))
        for start in range(0, max(len(words) - match_words + 1, 1), block_words):
            part = words[start:start + block_words + match_words - 1]
            if block and held + len(part) > block_words:
                yield block
                block, held = [], 0
            block.append((name, b" ".join(part)))
            held += len(part)
    yield block


def benchmark_matches(text: Column, earlier: Column, block: Broadcast, match_words: int) -> Column:
    """What one block of items shares with a text, added to ``earlier`` blocks' matches."""

    @F.arrow_udf(MATCHES_TYPE)
    def matches(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = _automaton(block, match_words)
        rows = []
        for value, old in zip(texts, before):
            words = words_of(value.as_py() or b"")
            spans, found, longest = automaton.matches(words)
            names = {n for n in found if n is not None}
            if old.is_valid:
                known = old.as_py()
                spans = merge_spans([*spans, *((s["first"], s["last"]) for s in known["spans"])])
                names.update(known["items"])
                longest = max(longest, known["longest"])
            rows.append({"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in spans],
                         "items": sorted(names), "longest": longest})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            ("items", pa.list_(pa.string())), ("longest", pa.int64())]))

    return matches(text.cast("binary"), earlier)


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", match_words: int = MATCH_WORDS,
                       block_words: int = BLOCK_WORDS, result: str = "contamination") -> DataFrame:
    """``docs`` with a column that tells which of its words also stand in benchmark items.

    The column is a struct: ``n_words``; ``spans``, the contaminated word ranges (first
    and last, from 0, merged where they touch); ``items``, the ids found, sorted as
    strings; and ``longest``, the most words in a row shared with an item.  A column of
    the same name is replaced; all others stay.

    Null and empty texts have no words.  Items without words match nothing; items under
    ``match_words`` words match as a whole.  Items with a null id count as matches but
    are not listed.  Without items nothing is contaminated.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != result]
    found = F.lit(None).cast(f"struct<{MATCHES_TYPE}>")
    blocks = item_blocks(items, item_id_col, item_text_col, match_words, block_words)
    for number, block in enumerate(blocks):
        if number:
            # Each block gets a pass of its own, so a worker holds one automaton at a time.
            docs = materialize(docs, "contamination")
            found = F.col(result)
        docs = docs.select(*columns, benchmark_matches(
            F.col(text_col), found, spark.sparkContext.broadcast(block), match_words).alias(result))
    return docs


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the given word ranges; null stays null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept = []
        for value, found in zip(texts, ranges):
            raw, gone = value.as_py(), found.as_py()
            if raw is None or not gone:
                kept.append(raw)
                continue
            places = [m.span() for m in WORD.finditer(raw)]
            parts, at = [], 0
            for span in gone:
                parts.append(raw[at:places[span["first"]][0]])
                at = places[span["last"]][1]
            kept.append(b"".join([*parts, raw[at:]]))
        return pa.array(kept, pa.binary()).cast(pa.string())

    return cut(text.cast("binary"), spans)


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", max_share: float = 0.5,
                  **options) -> DataFrame:
    """``docs`` without benchmark passages.

    Contaminated stretches are cut out of the texts.  Documents in which they make up
    more than ``max_share`` of the words go altogether.  ``options`` are those of
    :func:`find_contamination`.
    """
    mark = unused_name(docs, "contamination")
    found = find_contamination(docs, items, text_col, result=mark, **options)
    spans = F.col(f"{mark}.spans")
    return (found.filter(hit_words(spans) <= max_share * F.col(f"{mark}.n_words"))
            .withColumn(text_col, remove_spans(F.col(text_col), spans)).select(*docs.columns))


def hit_words(spans: Column) -> Column:
    """Number of words in word ranges."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of the benchmark that every document holds.

    One row per document: its words, how many lie in a stretch of ten words (or a whole
    shorter item) of the benchmark, the number of items found and a SHA-256 of their ids.
    """
    found = find_contamination(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                               read_table(spark, sf_dir, "benchmark"))
    hits = hit_words(F.col("contamination.spans"))
    items = F.col("contamination.items")
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))
