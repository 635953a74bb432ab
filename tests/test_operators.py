"""Operators against plain Spark windows or brute force, on small rows built here.

The rows are made up for the tests: a few keys, one of them hot, times that
cross midnight, exact ties and nulls.
"""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.asof import asof_bucketed, asof_from_small
from shoplake.operators.graph import (
    connected_components, damped_rank_single_link, follow_pointers)
from shoplake.operators.knn import cosine_top_k
from shoplake.operators.ranking import rank_within
from shoplake.operators.products import top_products
from shoplake.operators.sequence import neighbors, running_sum, sessionize
from shoplake.plans.ingest import quality_report
from shoplake.plans.purchases import exact_percentiles, global_ntile

T0 = dt.datetime(2025, 3, 1, 22, 0)


def _timed_rows(n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.5 else rng.randint(2, 6)   # key 1 is hot
        minutes = rng.choice([0, 0, 5, 30, 31, 90, 600, 1500]) + rng.randint(0, 3000)
        rows.append((i, key, T0 + dt.timedelta(minutes=minutes), float(rng.randint(-5, 20))))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v double")


def test_neighbors_match_plain_window(spark):
    df = _frame(spark, _timed_rows())
    got = neighbors(df, "k", "ts", "id", ["v"]).select("id", "prev_v", "next_v", "prev_ts")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                     F.lag("ts").over(w).alias("prev_ts"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sum_matches_plain_window(spark):
    df = _frame(spark, _timed_rows())
    got = running_sum(df, "k", "ts", "id", "v", "run").select("id", "run")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("run"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sessionize_matches_gap_rule(spark):
    rows = _timed_rows()
    got = {r.id: r.session_no for r in sessionize(_frame(spark, rows), "k", "ts", "id", 1800).collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(r[1], []).append(r)
    for seq in by_key.values():
        n, prev = 0, None
        for r in seq:
            if prev is None or r[2] - prev > dt.timedelta(minutes=30):
                n += 1
            assert got[r[0]] == n
            prev = r[2]


def test_rank_within_matches_window_functions(spark):
    rng = random.Random(5)
    rows = [(i, 1 if i % 2 else rng.randint(2, 5), float(rng.randint(0, 8))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, v double")
    got = rank_within(df, ["k"], "v", "id").select("id", "row_num", "rnk", "dense_rnk", "tile")
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), "id")
    w2 = Window.partitionBy("k").orderBy(F.col("v").desc())
    want = df.select("id", F.row_number().over(w).alias("row_num"), F.rank().over(w2).alias("rnk"),
                     F.dense_rank().over(w2).alias("dense_rnk"), F.ntile(4).over(w).alias("tile"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_asof_bucketed_matches_brute_force(spark):
    rng = random.Random(9)
    events, refs = [], []
    for i in range(150):
        events.append((i, rng.randint(1, 3), T0 + dt.timedelta(hours=rng.randint(0, 400))))
    for j in range(200):
        refs.append((1000 + j, rng.randint(1, 3), T0 + dt.timedelta(hours=rng.randint(-50, 400))))
    refs.append((5000, 1, events[0][2]))          # a ref exactly at an event's time counts
    refs.append((5001, 1, events[0][2]))          # and the greater id wins the tie
    ev = spark.createDataFrame(events, "id long, k long, ts timestamp_ntz")
    rf = spark.createDataFrame(refs, "id long, k long, ts timestamp_ntz").withColumn("ref", F.col("id"))
    got = {r.id: r.ref_ref for r in asof_bucketed(ev, rf, "k", "ts", "id", 7 * 86400, ["ref"]).collect()}
    for i, k, ts in events:
        ok = [(t, rid) for rid, kk, t in refs if kk == k and ts - dt.timedelta(days=7) <= t <= ts]
        assert got[i] == (max(ok)[1] if ok else None)


def test_asof_from_small_matches_brute_force(spark):
    rng = random.Random(11)
    quotes = [(q, rng.choice("AB"), T0 + dt.timedelta(hours=rng.randint(0, 300)), float(q)) for q in range(60)]
    quotes.append((99, "A", quotes[0][2], 99.0))   # same time as another quote: greater id wins
    events = [(i, rng.choice(["A", "B", "C", None]), T0 + dt.timedelta(hours=rng.randint(-10, 400)))
              for i in range(200)]
    ev = spark.createDataFrame(events, "id long, cur string, ts timestamp_ntz")
    qt = spark.createDataFrame(quotes, "rate_id int, cur string, effective_ts timestamp_ntz, rate double")
    got = {r.id: r.rate_id for r in asof_from_small(ev, F.col("cur"), F.col("ts"), qt, "cur",
                                                     "effective_ts", "rate_id", ["rate_id"]).collect()}
    for i, cur, ts in events:
        ok = [(t, q) for q, c, t, _ in quotes if c == cur and t <= ts]
        assert got[i] == (max(ok)[1] if ok else None)


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(50)]
    edges += [(i, i + 1) for i in range(100, 140)]   # a long chain
    edges += [(200, 200)]                            # a node linked only to itself
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {n for e in edges for n in e}:
        members.setdefault(find(node), []).append(node)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want


def test_follow_pointers_with_cycles_and_long_chains(spark):
    links = [(1, None), (2, 1), (3, 2), (10, 11), (11, 10), (12, 10)]
    links += [(100 + i, 100 + i - 1 if i else None) for i in range(70)]
    df = spark.createDataFrame(links, "node long, parent long")
    got = {r.node: (r.root, r.depth) for r in follow_pointers(df).collect()}
    assert got[3] == (1, 2) and got[1] == (1, 0)
    assert got[10] == (None, None) and got[12] == (None, None)
    assert got[169] == (100, 69)


def test_damped_rank_matches_power_iteration(spark):
    rng = random.Random(4)
    n = 80
    target = [rng.choice([None, None, rng.randrange(n)]) for _ in range(n)]
    target[5], target[6] = 6, 5                      # a two-node cycle
    df = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "node long, target long")
    got = {r.node: r.rank for r in damped_rank_single_link(df).collect()}
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        dangling = sum(r[i] for i in range(n) if target[i] is None)
        nxt = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for i, t in enumerate(target):
            if t is not None:
                nxt[t] += 0.85 * r[i]
        r = nxt
    for i in range(n):
        assert abs(got[i] - r[i]) <= 1e-9 * r[i] + 1e-15


def test_cosine_top_k_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vecs = rng.normal(size=(120, 8)).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows.append((500, [0.0] * 8))                    # all-zero vectors take no part
    rows.append((501, None))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = cosine_top_k(df, "vec_id", "embedding", k=5, block_rows=32).collect()
    unit = vecs.astype(np.float64) / np.linalg.norm(vecs.astype(np.float64), axis=1, keepdims=True)
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    for r in got:
        order = sorted(range(120), key=lambda j: (-sims[r.vec_id, j], j))
        assert r.neighbor_id == order[r.position - 1]
        assert abs(r.cosine - sims[r.vec_id, r.neighbor_id]) < 1e-9
    assert len(got) == 120 * 5


def test_top_products_over_many_blocks(spark):
    """Ties, vectors of two lengths and several blocks, without a copy of each vector per block."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, size=3 + i % 2)]) for i in range(150)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    for right in (None, vectors.filter("id >= 40")):
        best = top_products(vectors, right, k=4, block_rows=16)
        want = set()
        for i, v in rows:
            scores = [(-float(np.dot(v, w)), j) for j, w in rows
                      if len(v) == len(w) and (i != j if right is None else j >= 40)]
            want |= {(i, place, j, -score) for place, (score, j) in enumerate(sorted(scores)[:4], 1)}
        assert {tuple(r) for r in best.collect()} == want
        plan = best._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" in plan and "Generate" not in plan


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(8)
    rows = [(rng.choice("ab"), float(rng.randint(0, 50))) for _ in range(333)] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in "abc":
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == (float(np.percentile(vals, 50)), float(np.percentile(vals, 90)))


def test_global_ntile_matches_window(spark):
    rows = [(i, (i * 37) % 101) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = global_ntile(df, [F.col("v").desc(), F.col("id").asc()], 5, "t").select("id", "t")
    want = df.select("id", F.ntile(5).over(Window.orderBy(F.col("v").desc(), "id")).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_percentiles_stay_exact_with_a_coarse_sketch(spark):
    rng = random.Random(21)
    rows = [("g" if i % 3 else "h", float(rng.randint(0, 100000))) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, accuracy=50).collect()}
    for g in "gh":
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == pytest.approx((float(np.percentile(vals, 50)), float(np.percentile(vals, 90))),
                                       rel=1e-12)


def test_percentiles_of_tiny_and_repeated_groups(spark):
    groups = {"one": [3.0], "two": [1.0, 2.0], "same": [5.0] * 400, "far": [0.0] * 300 + [1e9] * 300, "none": [None]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    ps = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.g: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", ps, accuracy=20).collect()}
    assert got == {g: tuple(float(np.percentile(values, 100 * p)) for p in ps.values())
                   for g, values in groups.items() if g != "none"}


def test_profile_of_odd_values(spark):
    odd = spark.createDataFrame(
        [(1, 0.0, ["a,b"], "", None), (1, -0.0, ["a", "b"], None, None), (None, float("nan"), None, "\0", None),
         (None, float("nan"), None, "\0", None), (2, None, [None], "x", None)],
        "k long, `x.y` double, list array<string>, s string, empty string")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in
              quality_report({"odd": odd, "none": odd.limit(0)}).collect()}
    assert report == {("odd", "k"): (5, 2, 2, 1, 2), ("odd", "x.y"): (5, 1, 2, 1, 2), ("odd", "list"): (5, 2, 3, 1, 2),
                      ("odd", "s"): (5, 1, 3, 1, 2), ("odd", "empty"): (5, 5, 0, 1, 2),
                      **{("none", column): (0, 0, 0, 0, 0) for column in odd.columns}}
