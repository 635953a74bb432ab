"""Token alignment against a byte-by-byte statement of it, with the tokenizers' own files."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.alignment import LinkedCorpus, SharedTokenizers, align_documents
from tests.conftest import sf_dir

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["Two  spaces", "plain words, and naïve ones.", None, "", "<|endoftext|> stays text <s> too", "漢字 and 🙂!",
         "tab\tand\r\nline", " ", "x" * 5000, "½ ﬁ ①", "plain words, and naïve ones.", "don't  \n\n  stop", "\x00\x01"]


@pytest.fixture(scope="module")
def byte_by_byte():
    """Groups of a text as (A ids, B ids), and its links, found by walking over every byte."""
    a_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)})

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def walk(text):
        if not text:
            return [], []
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i)))
             for i in a_side.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, b_bytes(i)) for i in b_side.encode(text)]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            return [], []
        owners = [[at for at, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = sorted(set(zip(*owners)))
        groups, current = [], ([], [])
        for at, pair in enumerate(zip(*owners)):
            for side, token in enumerate(pair):
                if not current[side] or current[side][-1] != token:
                    current[side].append(token)
            if all(at + 1 == len(o) or o[at + 1] != o[at] for o in owners):
                groups.append(([a[i][0] for i in current[0]], [b[i][0] for i in current[1]]))
                current = ([], [])
        return groups, [(a[i][0], b[j][0]) for i, j in links]

    return walk


def check(rows, texts, walk):
    found = {doc_id: walk(text) for doc_id, text in texts.items()}
    totals = Counter(link for _, links in found.values() for link in links)
    highest = {}
    for (_, b), n in totals.items():
        highest[b] = max(highest.get(b, 0), n)
    assert len(rows) == len(texts)
    for r in rows:
        groups, links = found[r.doc_id]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(totals[link] == highest[link[1]] for link in links), sum(totals[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("block_bytes", [40, 8_000_000])
def test_made_up_texts(spark, byte_by_byte, block_bytes):
    texts = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, pairs string, block int")
    corpus = LinkedCorpus(docs, SharedTokenizers(spark), block_bytes=block_bytes)
    check(corpus.with_corpus_counts().collect(), texts, byte_by_byte)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, byte_by_byte, scale):
    docs = spark.read.parquet(f"{sf_dir(scale)}/documents.parquet")
    docs = docs.dropDuplicates(["doc_id", "text"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    check(LinkedCorpus(docs, SharedTokenizers(spark)).with_corpus_counts().collect(), texts, byte_by_byte)


def test_groups_of_documents(spark, byte_by_byte):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = align_documents(docs, SharedTokenizers(spark)).collect()
    assert {r.doc_id: [(list(g.a), list(g.b)) for g in r.groups] for r in rows} == {
        i: byte_by_byte(text)[0] for i, text in enumerate(TEXTS)}


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, "other")], "doc_id long, text string")
    tokenizers = SharedTokenizers(spark)
    assert LinkedCorpus(docs.filter(F.lit(False)), tokenizers).with_corpus_counts().count() == 0
    assert LinkedCorpus(docs, tokenizers).with_corpus_counts().count() == 3
