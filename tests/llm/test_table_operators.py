"""Top-k products, url templates, the language model and the pipeline on odd rows."""

import math

import numpy as np

import corpus_pipeline
from shoplake.llm import topk, urls
from shoplake.sources.tables import read_table


def test_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(k, (rng.normal(size=8) * 10 ** rng.uniform(-1, 1)).tolist()) for k in range(600)]
    rows += [(600, None), (601, [float("nan")] * 8), (602, [None] * 8), (None, [1.0] * 8), (5, rows[5][1]), (603, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, topk.best_products(table, topk.F.col("vec_id") % 50 == 0).collect()))
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows[:600]}
    expected = []
    for q in range(0, 600, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert got == expected
    assert topk.best_products(table.limit(0), topk.F.col("vec_id") % 50 == 0).count() == 0


def test_url_rules_and_templates(spark):
    pages = [(1, "HTTP://A.Example.COM/de/x?q#f"), (2, "https://example.net/en/5"), (3, "https://x.net/de/5"),
             (4, "https://notexample.com/de/1"), (5, None), (6, "no scheme"), (7, "http://x.org/fr/"), (7, "http://x.net")]
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in rows) == [
        (1, "a.example.com", "/de/x", "example.com/de/", "block"), (2, "example.net", "/en/5", "example.net/en/", "allow"),
        (3, "x.net", "/de/5", "net/", "block"), (4, "notexample.com", "/de/1", "", "allow"), (5, "", "", "", "allow"),
        (6, "", "", "", "allow"), (7, "x.net", "", "", "allow"), (7, "x.org", "/fr/", "org/fr/", "allow")]


def test_unlisted_urls_follow_their_branch(spark):
    rules = (("block", "a.com/shop/old/"), ("block", "a.com/shop/junk/"), ("allow", "a.com/news/old/"))
    pages = [f"http://a.com/{branch}/{k}" for branch in ("shop/old", "shop/junk", "news/old") for k in range(30)]
    unlisted = {"http://a.com/shop/new/1": "block", "http://a.com/shop/new/x/y": "block", "http://a.com/shop": "block",
                "http://a.com/news/new/1": "allow", "http://b.com/shop/new/1": "allow"}
    table = spark.createDataFrame([(u,) for u in [*pages, *unlisted]], "url string")
    rows = urls.judge_urls(table, rules, id_col="url").filter("rule is null").collect()
    assert {r.page_id: r.verdict for r in rows} == unlisted and len(rows) == len(unlisted)


def test_templates_of_deep_paths(spark):
    names = [chr(97 + k // 5) + chr(97 + k % 5) for k in range(25)]
    pages = [f"http://a.com/a/b/c/d/e/{name}/{end}" for name in names for end in ("old", "new")]
    rules = (("block", "a.com/a/b/c/d/e/aa/old"), ("allow", "a.com/a/b/c/d/f/"))
    table = spark.createDataFrame([(u,) for u in [*pages, "http://a.com/a/b/c/d/f/x"]], "url string")
    found = {r.template for r in urls.judge_urls(table, rules, id_col="url").collect()}
    assert found == {"/a/b/c/d/e/*/old", "/a/b/c/d/e/*/new", "/a/b/c/d/f/x"}


def test_pipeline_on_odd_rows(spark, odd):
    docs = read_table(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), corpus_pipeline.materialize(stage(spark, docs, odd), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0 < docs.count() <= before
    packed = corpus_pipeline.pack(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
