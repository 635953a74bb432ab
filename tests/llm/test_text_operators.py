"""Operators on single texts, against brute force and the tokenizer library.

All texts here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe, licenses, packing, quality, simhash, toxicity

ODD_TEXTS = [None, "", " \n\t", "The MIT license", "a" * 30_000, "ab " * 20_000, "x\x1cy \x85 z", "ΑΣ ΣΑΣ İ é é",
             "<|endoftext|>'s 'RE don't", "\n".join(["same line here"] * 40)]


def frame(spark, texts):
    return spark.createDataFrame([(k // 2, t, "clash") for k, t in enumerate(texts)],
                                 "doc_id long, text string, quality string")


def test_codec_equals_the_library():
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        codec = bpe.BytePairCodec(f.read(), remembered_words=50)
    rng = random.Random(3)
    parts = ["th", "the", "ing", "a", "aa", " ", "'s", "É", "ß", "漢", "9", "!!", "🎉", "<|startoftext|>", "　", "Σ"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(800)]
    for text in texts:
        ids, expected = codec.encode(text), library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert codec.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_shared_codec_remembers_few_words(spark):
    own = bpe.SharedCodec(spark, remembered_words=10).get()
    text = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300))
    ids = own.encode(text)
    assert all(len(m) + len(m.older) <= 20 for m in (own._words, own._chunks))
    assert ids == bpe.SharedCodec(spark).get().encode(text)


@pytest.mark.parametrize("tokens", [1, 2, 127, 128, 129, 300, 1365, 2048, 4095, 4096, 4097, 70_001])
def test_cuts_cover_the_stream_and_fit_their_class(tokens):
    pieces = packing.cut_lengths(tokens)
    assert sum(n for n, _ in pieces) == tokens
    assert all(n * group <= packing.CAPACITY for n, group in pieces)


def test_packed_pieces_are_the_documents(spark):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    texts = ODD_TEXTS * 5 + ["word " * n for n in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack_documents(docs, bpe.SharedCodec(spark), keep_ids=True).collect()
    places, streams = {}, {}
    for r in rows:
        assert (len(r.ids), zlib.crc32(r.ids)) == (4 * r.length, r.ids_crc32)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        streams.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    # Padding stays small: only the last sequences of the classes are not full.
    assert len(places) <= 1.1 * sum(r.length for r in rows) / packing.CAPACITY + 1
    assert len(streams) == len(texts)
    for doc_id, pieces in streams.items():
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(piece for _, piece, _ in sorted(pieces)) == ids
        at = 0
        for start, piece, tokens in sorted(pieces):
            assert (start, tokens) == (at, len(ids) // 4)
            at += len(piece) // 4
    assert packing.pack_documents(docs.limit(0), bpe.SharedCodec(spark)).count() == 0


def test_quality_measures_by_brute_force(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choices("a b c dd e. F! |".split(), k=rng.randint(0, 90))) for _ in range(60)]
    rows = quality.judge_quality(frame(spark, texts).withColumnRenamed("text", "body"), text_col="body").collect()
    expected = Counter()
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        expected[len(words), sum(map(len, words)), len(repeated)] += 1
    assert Counter((r.quality.n_words, r.quality.word_chars, r.quality.n_repeat_words) for r in rows) == expected
    assert not any(r.quality.kept for r in rows if r.quality.n_words < quality.MIN_WORDS)


def test_rule_fitting_finds_the_unreliable_rule():
    rng = random.Random(1)
    patterns = Counter()
    for _ in range(4000):
        good = rng.random() < 0.7
        votes = [1 if good == (rng.random() < 0.95) else -1 for _ in quality.RULES]
        votes[0] = rng.choice((-1, 1))
        patterns[tuple(votes)] += 1
    _, weights = quality.fit_rules(patterns)
    assert abs(weights[0][1]) < 0.3 and all(w[1] > 1 > -1 > w[-1] for w in weights[1:])


def test_license_places(spark):
    texts = ["Licensed under the MIT License, or CC BY-NC 4.0.", "under the mit license under the mit license",
             "SPDX-License-Identifier: MPL-2.0", "permit licenses", None]
    found = frame(spark, texts).select(licenses.find_licenses("text").alias("f")).collect()
    assert [(r.f.n_base, r.f.first_word, r.f.last_word, r.f.base_labels) for r in found] == [
        (2, 1, 6, "cc-by-nc,mit"), (2, 0, 4, "mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, "")]
    assert [r.f.labels for r in found] == ["cc-by-nc,mit", "mit", "mpl-2", "", ""]
    assert [r.f.n_words for r in found] == [11, 8, 6, 2, 0]


def test_keywords_hide_no_license(spark, monkeypatch):
    names = {
        "Apache 2.0": "apache-2", "the MPL 2.0": "mpl-2", "the MPL2": "mpl-2", "the BSD": "bsd", "the Unlicense": "unlicense",
        "WTFPL": "wtfpl", "Expat": "mit", "the libpng license": "zlib", "GPL v3": "gpl-3", "GPL2": "gpl-2", "the LGPL": "lgpl",
        "LGPL 2.1": "lgpl-2.1", "GNU Library General Public License": "lgpl", "AGPL-3.0": "agpl-3", "the GFDL": "gfdl",
        "EPL2": "epl-2", "the EUPL": "eupl", "CDDL 1.0": "cddl", "CC Zero": "cc0", "CC BY-SA 4.0": "cc-by-sa", "ISC": "isc",
        "the Open Data Commons Open Database License": "odbl", "the SIL Open Font License": "ofl", "the PSF licence": "python-2",
        "a commercial license": "proprietary", "Creative Commons Attribution-NonCommercial": "cc-by-nc"}
    texts = frame(spark, [f"Released under {name}." for name in names])
    labels = lambda: [r.f.labels for r in texts.select(licenses.find_licenses("text").alias("f")).collect()]
    found = labels()
    assert dict(zip(names, found)) == names
    rules = [([""], label, signatures) for _, label, signatures in licenses.signature_rules()]
    monkeypatch.setattr(licenses, "signature_rules", lambda: rules)
    assert labels() == found


def test_cell_search_connects_what_brute_force_connects():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    points = np.unique(np.concatenate([seeds] + [s ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))
                                                 ^ (np.uint64(1) << rng.integers(0, 8, 40, dtype=np.uint64))
                                                 for s in seeds]))
    def components(links):
        label = {int(p): int(p) for p in points}
        def find(p):
            while label[p] != p:
                p = label[p]
            return p
        for a, b in links:
            label[find(int(a))] = find(int(b))
        groups = {}
        for p in label:
            groups.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, groups.values()))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 3
    got = [pair for a, b in simhash.cell_links(points) for pair in zip(a, b)]
    assert components(got) == components([(points[i], points[j]) for i, j in zip(*np.nonzero(near))])


def test_near_duplicates_end_to_end(spark):
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join([*words[:-1], "other"]), "short", None, "", "unlike any"]
    rows = simhash.near_duplicate_groups(frame(spark, texts).withColumn("doc_id", simhash.F.monotonically_increasing_id()))
    groups = Counter(r.component_id for r in rows.collect())
    assert sorted(groups.values()) in ([1, 1, 2, 3], [1, 1, 1, 2, 2])


def test_toxicity_learns_planted_words(spark):
    rng = random.Random(4)
    plain = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(rng.sample(plain, 30) + (["grobblewitz"] if k % 4 == 0 else []))) for k in range(800)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = docs.filter("doc_id is not null").select("doc_id", model.score(docs.text).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in got)
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert max(r.s for r in docs.select(none.score(docs.text).alias("s")).collect()) < 1e-9
