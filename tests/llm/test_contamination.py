"""Benchmark passages in documents: against a brute-force search, and removal from texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shoplake.llm.contamination import ItemAutomaton, decontaminate, document_contamination, find_contamination
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(words, items, size):
    """Positions inside any occurrence of any window, and the ids of the items found."""
    hit, found = set(), set()
    for name, item in items:
        windows = [item[i:i + size] for i in range(len(item) - size + 1)] if len(item) >= size else [item]
        for window in filter(None, windows):
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(name)
    return hit, found


def test_automaton_equals_brute_force():
    rng = random.Random(7)
    for _ in range(500):
        letters = [b"a", b"b", b"c"][:rng.choice([2, 3])]
        size = rng.choice([2, 3, 4])
        items = [(str(i), rng.choices(letters, k=rng.randrange(8))) for i in range(rng.randrange(6))]
        words = rng.choices([*letters, b"z"], k=rng.randrange(26))
        spans, found, _ = ItemAutomaton(items, size).matches(words)
        hit = {at for first, last in spans for at in range(first, last + 1)}
        assert (hit, found) == brute_force(words, items, size)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_equal_brute_force(spark, scale):
    base = sf_dir(scale)
    items = [(str(r.item_id), plain_words(r.text)) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = document_contamination(spark, base).collect()
    assert len(rows) >= len(texts) and any(r.contaminated for r in rows)
    windows = {}
    for name, item in items:
        for at in range(len(item) - 9):
            windows.setdefault(tuple(item[at:at + 10]), set()).add(name)
    assert all(len(item) >= 10 for _, item in items)
    for r in rows:
        words = plain_words(texts[r.doc_id])
        hit, found = set(), set()
        for at in range(len(words) - 9):
            names = windows.get(tuple(words[at:at + 10]))
            if names:
                hit.update(range(at, at + 10))
                found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(found), digest, bool(hit))


ITEMS = [(1, "one two three four five"), (2, "Red, green"), (2, "red green"), (3, None), (None, "six seven eight"),
         (4, ""), (5, " ".join(f"w{i}" for i in range(40)))]
DOCS = [(1, "Zero ONE two; three four! Ten", "x"), (2, None, "x"), (3, "", None), (3, "a red GREEN b", "x"),
        (None, "six seven eight", "x"), (4, "é " + " ".join(f"w{i}" for i in range(2, 39)) + " end", "x")]


@pytest.mark.parametrize("block_words", [5, 100_000])
def test_blocks_of_items_find_the_same(spark, block_words):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, contamination string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_contamination(docs, items, match_words=4, block_words=block_words).collect()
    wanted = [([(1, 4)], ["1"]), ([], []), ([], []), ([(1, 2)], ["2"]), ([(0, 2)], []), ([(1, 37)], ["5"])]
    assert {(r.doc_id, r.text): ([tuple(s) for s in r.contamination.spans], r.contamination["items"])
            for r in found} == {(doc_id, text): want for (doc_id, text, _), want in zip(DOCS, wanted)}
    assert len(found) == len(DOCS)


def test_removal_keeps_the_rest_of_a_text(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, contamination string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = decontaminate(docs, items, match_words=4, max_share=0.7)
    assert clean.columns == docs.columns
    assert sorted(clean.collect(), key=str) == sorted(
        [(1, "Zero ! Ten", "x"), (2, None, "x"), (3, "", None), (3, "a  b", "x")], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, contamination string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    untouched = find_contamination(docs, items.filter(F.lit(False)))
    assert untouched.filter("size(contamination.spans) > 0").count() == 0 and untouched.count() == len(DOCS)
