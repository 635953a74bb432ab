"""Queries whose results are checked by rule, brute force or round trip instead of SQL."""

import csv
import datetime as dt
import io
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from shoplake.plans import accounts, catalog, events, ingest, models
from shoplake.sources.tables import Tables, table_path
from shoplake.sources.warehouse import table_location

from conftest import sf_dir

SCALES = ["sf0.01", "odd"]


def _table(base, name):
    return pq.read_table(table_path(base, name)).to_pylist()


def _first_copies(base):
    best = {}
    for r in _table(base, "app_events"):
        cur = best.get(r["event_id"])
        if cur is None or r["received_ts"] < cur["received_ts"]:
            best[r["event_id"]] = r
    return list(best.values())


def _fold(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).lower()).strip()


@pytest.mark.parametrize("scale", SCALES)
def test_title_features_match_python(spark, scale):
    base = sf_dir(scale)
    got = {r.product_id: r for r in catalog.fn_string(spark, base).collect()}
    products = _table(base, "products")
    assert len(got) == len(products)
    for p in products:
        r = got[p["product_id"]]
        norm = _fold(p["title"])
        assert r.title_norm == norm
        assert r.title_chars == len(p["title"])
        assert r.word_count == (len(norm.split(" ")) if norm else 0)
        assert r.has_digit == bool(re.search("[0-9]", p["title"]))
        assert r.brand_in_title == (p["brand"] is not None and p["brand"].lower() in norm)


def _json_kind(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


@pytest.mark.parametrize("scale", SCALES)
def test_json_properties_match_python(spark, scale):
    base = sf_dir(scale)
    got = {(r.event_id, r.key): (r.value_type, r.value) for r in events.fn_json_map(spark, base).collect()}
    want = {}
    for e in _first_copies(base):
        try:
            obj = json.loads(e["props"]) if e["props"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            want[(e["event_id"], k)] = (_json_kind(v), text)
    assert got == want


def _python_paragraphs(text):
    out, run = [], []
    for line in text.split("\n"):
        line = line[:-1] if line.endswith("\r") else line
        if line.strip():
            run.append(line)
        elif run:
            out.append("\n".join(run).strip())
            run = []
    if run:
        out.append("\n".join(run).strip())
    return out


def test_paragraph_split_matches_python(spark, medium):
    got = defaultdict(dict)
    for r in catalog.udf_table(spark, medium).collect():
        got[r.doc_id][r.chunk_no] = (r.chunk, r.n_chars)
    for d in _table(medium, "documents"):
        paras = _python_paragraphs(d["text"]) if d["text"] is not None else []
        assert [got[d["doc_id"]][i][0] for i in range(len(got[d["doc_id"]]))] == paras
        assert all(n == len(c) for c, n in got[d["doc_id"]].values())


def test_paragraph_split_edge_cases():
    # Made-up texts: CR line ends, blank and space-only lines, surrounding spaces.
    assert _python_paragraphs("a\r\nb\r\n\r\n  c  \n \n\nd") == ["a\nb", "c", "d"]
    assert list(catalog._paragraphs("a\r\nb\r\n\r\n  c  \n \n\nd")) == ["a\nb", "c", "d"]
    assert list(catalog._paragraphs(" \n\t\n")) == []


def _parse_partner(base):
    skus = {p["sku"] for p in _table(base, "products")}
    lines = sorted(_table(base, "partner_feed"), key=lambda r: (r["file_name"], r["line_no"]))
    seen, out = set(), {}
    for r in lines:
        line = r["line"]
        line = line[1:] if line.startswith("\ufeff") else line
        line = line[:-1] if line.endswith("\r") else line
        if r["line_no"] == 1 or line == "":
            continue
        f = next(csv.reader(io.StringIO(line)))
        reason = None
        if len(f) != 8:
            reason = "field_count"
        elif not re.fullmatch(r"[0-9]+", f[3]) or int(f[3]) <= 0:
            reason = "qty"
        elif not re.fullmatch(r"[0-9]+(\.[0-9]{2})?", f[4]):
            reason = "unit_price"
        elif not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", f[6]):
            reason = "ordered_at"
        elif not re.fullmatch(r"[A-Za-z]{3}", f[5].strip()):
            reason = "currency"
        elif f[2] not in skus:
            reason = "sku"
        elif f[0] in seen:
            reason = "duplicate"
        if reason is None:
            seen.add(f[0])
        keep = reason in (None, "duplicate")
        out[(r["file_name"], r["line_no"])] = (
            reason, f[0] if keep else None, f[1].strip().lower() if keep else None,
            int(f[3]) if keep else None, (f[7] or None) if keep else None)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_partner_feed_matches_csv_module(spark, scale):
    base = sf_dir(scale)
    got = {(r.file_name, r.line_no): (r.reason, r.order_ref, r.email, r.qty, r.note)
           for r in ingest.ingest_partner_feed(spark, base).collect()}
    assert got == _parse_partner(base)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_sketches_within_bounds(spark, scale):
    base = sf_dir(scale)
    got = events.agg_approx(spark, base).collect()
    con = duckdb.connect()
    exact = {(r[0], r[1]): r[2:] for r in con.execute(f"""
        SELECT CAST(received_ts AS DATE), lower(trim(event_type)), count(*), count(DISTINCT device_id),
               list(value ORDER BY value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value))
        FROM read_parquet('{table_path(base, "app_events")}') GROUP BY 1, 2""").fetchall()}
    assert len(got) == len(exact)
    for r in got:
        rows, devices, values = exact[(r.day, r.event_type)]
        assert r.rows == rows
        assert abs(r.devices_approx - devices) <= 0.05 * devices
        for p, est in ((0.5, r.value_p50), (0.95, r.value_p95)):
            if not values:
                assert est is None
                continue
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def _search_terms(base):
    out = []
    for e in _first_copies(base):
        if e["event_type"].strip().lower() != "search" or e["props"] is None:
            continue
        try:
            obj = json.loads(e["props"])
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("q"), str):
            term = _fold(obj["q"])
            if term:
                out.append((e, term))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    base = sf_dir(scale)
    terms = Counter(t for _, t in _search_terms(base))
    n = sum(terms.values())
    got = {r.term: r for r in events.approx_top_search_terms(spark, base).collect()}
    for term, c in terms.items():
        if c >= 0.01 * n:
            assert term in got
    for term, r in got.items():
        assert terms[term] >= 0.005 * n and abs(r.est_searches - terms[term]) <= 0.001 * n
        assert r.n_total == n


@pytest.mark.parametrize("scale", SCALES)
def test_weekly_top_terms_match_python(spark, scale):
    import datetime as dt
    base = sf_dir(scale)
    by_week = defaultdict(Counter)
    for e, term in _search_terms(base):
        d = (e["event_ts"] or e["received_ts"]).date()
        by_week[d - dt.timedelta(days=d.weekday())][term] += 1
    want = set()
    for week, c in by_week.items():
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(week, i + 1, t, n) for i, (t, n) in enumerate(top)}
    got = {tuple(r) for r in events.top_search_terms(spark, base).collect()}
    assert got == want


def test_stratified_sample_rates_and_reproducibility(spark, medium):
    first = events.stratified_event_sample(spark, medium)
    rows = first.collect()
    assert sorted(rows) == sorted(events.stratified_event_sample(spark, medium).collect())
    assert len({r.event_id for r in rows}) == len(rows)
    counts = Counter(e["event_type"].strip().lower() for e in _first_copies(medium))
    kept = Counter(r.event_type for r in rows)
    for t, n in counts.items():
        p = events.SAMPLE_RATES.get(t, events.DEFAULT_RATE)
        assert abs(kept[t] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
        assert all(r.weight == 1 / p for r in rows if r.event_type == t)


@pytest.mark.parametrize("scale", SCALES)
def test_quality_profile_matches_pandas(spark, scale):
    base = sf_dir(scale)
    got = {(r.table_name, r.column_name): r for r in ingest.data_quality_report(spark, base).collect()}
    for name in ("purchases", "products", "app_events"):
        t = pq.read_table(table_path(base, name))
        rows = t.to_pylist()
        def norm(v):
            if isinstance(v, float) and math.isnan(v):
                return "NaN"
            return tuple(v) if isinstance(v, list) else v
        whole = len({tuple(norm(r[c]) for c in t.column_names) for r in rows})
        keys = len({rows[i][t.column_names[0]] for i in range(len(rows))})
        for c in t.column_names:
            r = got[(name, c)]
            vals = [norm(x[c]) for x in rows]
            assert r.rows == len(rows)
            assert r.nulls == sum(v is None for v in vals)
            assert r.distinct_values == len({v for v in vals if v is not None})
            assert r.repeated_rows == len(rows) - whole
            assert r.key_repeats == len(rows) - keys


@pytest.mark.parametrize("scale", SCALES)
def test_exports_are_lossless(spark, scale):
    got = ingest.io_formats(spark, sf_dir(scale)).collect()
    assert {r.format for r in got} == {"csv", "jsonl", "orc"}
    for r in got:
        assert r.rows_read == r.rows_written and r.rows_differing == 0


def test_receive_date_read_touches_one_partition(spark, medium):
    df = ingest.sink_partitioned(spark, medium)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(receive_date" in plan


def test_nightly_refresh_reports_each_table(spark, medium):
    report = {r.target: (r.job, r.rows) for r in ingest.nightly_refresh(spark, medium).collect()}
    assert set(report) == {"purchases", "lines_clean", "lines_quarantine", "accounts",
                           "partner_orders", "partner_quarantine", "daily_revenue"}
    assert report["purchases"][1] == ingest.ingest_purchases(spark, medium).count()
    lines = ingest.ingest_purchase_lines(spark, medium)
    assert report["lines_clean"][1] == lines.filter("reason IS NULL").count()
    partner = ingest.ingest_partner_feed(spark, medium)
    assert report["partner_orders"][1] == partner.filter("reason IS NULL").count()
    assert report["accounts"][1] == accounts.merge_account_changes(spark, medium).count()
    # A rerun replaces the tables: the same counts again.
    again = {r.target: r.rows for r in ingest.nightly_refresh(spark, medium).collect()}
    assert again == {k: v[1] for k, v in report.items()}


def test_incremental_batches_equal_full_recompute(spark, medium):
    t = Tables(spark, medium)
    target = table_location(spark, medium, "daily_revenue_check")
    built = ingest.incremental_revenue(t.purchases, t.purchase_lines, target, batch_months=2)
    full = ingest.daily_revenue_for(t.purchases, t.purchase_lines)
    assert sorted(built.collect()) == sorted(full.select(*built.columns).collect())


def _revenue_inputs(spark, purchases):
    """Made-up purchases (id, day made, day ingested), each with one line worth its id."""
    rows = [(i, dt.datetime.fromisoformat(made), "paid", "EUR", dt.datetime.fromisoformat(ingested))
            for i, made, ingested in purchases]
    lines = [(i, 1, 1, Decimal(i), None) for i, _, _ in purchases]
    return (spark.createDataFrame(rows, "purchase_id bigint, created_ts timestamp_ntz, status string, "
                                        "currency string, ingested_ts timestamp_ntz"),
            spark.createDataFrame(lines, "purchase_id bigint, line_no int, quantity int, "
                                         "unit_price decimal(12,2), discount decimal(4,3)"))


def test_daily_revenue_rewrites_only_touched_days(spark, tmp_path):
    def files():
        return {f.relative_to(tmp_path / "t").as_posix() for f in (tmp_path / "t").rglob("*.parquet")
                if "order_date=" in str(f)}

    def refresh(purchases):
        out = ingest.incremental_revenue(*_revenue_inputs(spark, purchases), str(tmp_path / "t"))
        return {(str(r.order_date), r.purchases, int(r.revenue)) for r in out.collect()}, files()

    start = [(1, "2025-01-01", "2025-01-01"), (2, "2025-01-02", "2025-01-02"), (3, "2025-06-01", "2025-06-01")]
    rows, before = refresh(start)
    assert rows == {("2025-01-01", 1, 1), ("2025-01-02", 1, 2), ("2025-06-01", 1, 3)}
    # Nothing new: no file is written.
    assert refresh(start) == (rows, before)
    # A purchase ingested late changes its own day alone.
    rows, after = refresh([*start, (4, "2025-01-02", "2025-06-09")])
    assert rows == {("2025-01-01", 1, 1), ("2025-01-02", 2, 6), ("2025-06-01", 1, 3)}
    assert {f.split("/")[0] for f in before ^ after} == {"order_date=2025-01-02"}
    # Replaced input: the table is built anew.
    rows, _ = refresh(start[1:])
    assert rows == {("2025-01-02", 1, 2), ("2025-06-01", 1, 3)}


def test_nightly_run_stops_at_a_failure_and_recovers(spark, small, monkeypatch):
    def tables():
        return {name: sorted(map(repr, spark.read.parquet(table_location(spark, small, f"nightly/{name}")).collect()))
                for name in ("purchases", "lines_clean", "accounts", "partner_orders", "daily_revenue")}

    def fail(*_):
        raise RuntimeError("disk full")

    ingest.nightly_refresh(spark, small)
    clean = tables()
    later = []
    with monkeypatch.context() as m:
        m.setattr(ingest, "write_partner_orders", fail)
        m.setattr(ingest, "incremental_revenue", lambda *_: later.append(1))
        with pytest.raises(RuntimeError, match="disk full"):
            ingest.nightly_refresh(spark, small)
    assert not later
    ingest.nightly_refresh(spark, small)
    assert tables() == clean


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("id AS event_id", "uuid() AS props",
                                           "TIMESTAMP_NTZ'2025-01-01 10:00:00' AS received_ts")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        ingest.write_by_receive_date(rows, str(tmp_path / "t"))
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "t").rglob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


@pytest.mark.parametrize("scale", SCALES)
def test_referral_chains_match_python(spark, scale):
    base = sf_dir(scale)
    accs = {a["account_id"]: a["referrer_id"] for a in _table(base, "accounts")}
    got = {r.account_id: (r.root_id, r.depth, r.broken) for r in accounts.referral_depth(spark, base).collect()}
    for a in accs:
        seen, cur, depth = {a}, a, 0
        while True:
            ref = accs[cur]
            if ref is None or ref not in accs:
                want = (cur, depth, ref is not None)
                break
            if ref in seen:
                want = (None, None, False)
                break
            seen.add(ref)
            cur, depth = ref, depth + 1
        assert got[a] == want


@pytest.mark.parametrize("scale", SCALES)
def test_identity_clusters_match_union_find(spark, scale):
    base = sf_dir(scale)
    pairs = {(e["account_id"], e["device_id"]) for e in _table(base, "app_events")
             if e["account_id"] is not None}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, d in pairs:
        ra, rd = find(("a", a)), find(("d", d))
        if ra != rd:
            parent[rd] = ra
    comps = defaultdict(lambda: ([], set()))
    for a, d in pairs:
        comps[find(("a", a))][1].add(d)
    for a in {a for a, _ in pairs}:
        comps[find(("a", a))][0].append(a)
    want = {}
    for accs_, devs in comps.values():
        for a in accs_:
            want[a] = (min(accs_), len(accs_), len(devs))
    got = {r.account_id: (r.component_id, r.accounts, r.devices)
           for r in accounts.device_account_components(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_category_rollup_sums_children(spark, scale):
    base = sf_dir(scale)
    rows = {r.category_id: r for r in catalog.category_revenue_rollup(spark, base).collect()}
    cats = _table(base, "categories")
    children = defaultdict(list)
    for c in cats:
        if c["parent_id"] in rows:
            children[c["parent_id"]].append(c["category_id"])
    for cid, r in rows.items():
        assert math.isclose(r.subtree_usd, r.own_usd + sum(rows[k].subtree_usd for k in children[cid]),
                            rel_tol=1e-9, abs_tol=1e-6)
        assert r.depth == r.path.count(" > ")


def test_fraud_scores_rank_fraud_higher(spark, medium):
    t = Tables(spark, medium)
    scored = models.fraud_model_scores(spark, medium)
    labelled = scored.join(models.fraud_labels(t.purchases, t.chargebacks), "purchase_id")
    assert scored.count() == scored.select("purchase_id").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_segments_cover_buyers_once(spark, medium):
    seg = models.account_segments_kmeans(spark, medium).collect()
    assert len({r.account_id for r in seg}) == len(seg)
    assert {r.segment for r in seg} == set(range(5))


def test_forecast_beats_flat_history_mean_on_held_out_weeks(spark, medium):
    import datetime as dt
    t = Tables(spark, medium)
    hist = models.weekly_units(t.purchase_lines, t.purchases, t.products).cache()
    end = hist.agg({"week": "max"}).first()[0] - dt.timedelta(weeks=8)
    fc = {(r.category_id, r.week): r.forecast_units
          for r in models.forecast_weekly(hist, end_week=end).collect()}
    actual = {(r.category_id, r.week): r.units for r in hist.collect()}
    past = defaultdict(list)
    for (c, w), u in actual.items():
        if w <= end:
            past[c].append(u)
    err_model = err_mean = 0.0
    for (c, w), f in fc.items():
        a = actual.get((c, w), 0.0)
        err_model += abs(f - a)
        err_mean += abs(np.mean(past[c]) - a)
    assert err_model <= err_mean * 1.05


def test_recommendations_shape(spark, medium):
    recs = models.product_recommendations(spark, medium).collect()
    per = defaultdict(list)
    for r in recs:
        per[r.account_id].append(r)
    assert per and all(len(v) <= 10 for v in per.values())
    for v in per.values():
        assert sorted(r.rank for r in v) == list(range(1, len(v) + 1))
        assert len({r.product_id for r in v}) == len(v)


def test_reapplying_the_change_feed_changes_nothing(spark, medium):
    t = Tables(spark, medium)
    once = accounts.merge_changes(t.accounts, t.account_changes).cache()
    twice = accounts.merge_changes(once, t.account_changes)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_pivot_unpivots_back_to_long_counts(spark, scale):
    base = sf_dir(scale)
    wide = events.agg_pivot(spark, base)
    got = {(r.account_id, r.event_type): r.events for r in events.unpivot_counts(wide).collect()}
    want = Counter((e["account_id"], e["event_type"].strip().lower()) for e in _first_copies(base)
                   if e["account_id"] is not None
                   and e["event_type"].strip().lower() in events.PIVOT_TYPES)
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_influence_ranks_match_power_iteration(spark, scale):
    base = sf_dir(scale)
    accs = {a["account_id"]: a["referrer_id"] for a in _table(base, "accounts")}
    ids = sorted(accs)
    index = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    target = [index.get(accs[a]) for a in ids]
    r = np.full(n, 1.0 / n)
    for _ in range(400):
        dangling = sum(r[i] for i in range(n) if target[i] is None)
        nxt = np.full(n, 0.15 / n + 0.85 * dangling / n)
        np.add.at(nxt, [t for t in target if t is not None],
                  0.85 * np.array([r[i] for i in range(n) if target[i] is not None]))
        r = nxt
    got = {row.account_id: row.rank for row in accounts.referral_influence_rank(spark, base).collect()}
    assert set(got) == set(ids)
    for a in ids:
        assert abs(got[a] - r[index[a]]) <= 1e-6 * r[index[a]]


def test_recommendations_find_held_out_purchases(spark, medium):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shoplake.plans.common import clean_purchases, distinct_lines
    t = Tables(spark, medium)
    buyers = clean_purchases(t.purchases).filter(F.col("account_id").isNotNull())
    order = Window.partitionBy("account_id").orderBy(F.col("created_ts").desc(), F.col("purchase_id").desc())
    last = (buyers.withColumn("_rn", F.row_number().over(order)).filter("_rn = 1")
            .select("purchase_id", "account_id"))
    held = (distinct_lines(t.purchase_lines).filter("quantity > 0").join(last, "purchase_id")
            .select("account_id", "product_id").distinct().cache())
    history = t.purchases.join(last.select("purchase_id"), "purchase_id", "left_anti")
    signals = models.interactions(t.purchase_lines, history, t.app_events).cache()
    # Accounts whose only trace is the held-out purchase have nothing to learn from.
    held = held.join(signals.select("account_id").distinct(), "account_id", "left_semi").cache()
    n = held.select("account_id").distinct().count()
    hits = (models.recommend(signals).join(held, ["account_id", "product_id"])
            .select("account_id").distinct().count())
    top = signals.groupBy("product_id").agg(F.sum("strength").alias("s")).orderBy(
        F.desc("s"), "product_id").limit(10)
    popular_hits = held.join(top, "product_id").select("account_id").distinct().count()
    products = signals.select("product_id").distinct().count()
    assert hits >= popular_hits
    assert hits / n >= 3 * 10 / products


def test_recommendations_consider_every_product(spark):
    """Made-up signals: 60 equally popular products, so that accounts' own taste decides."""
    from pyspark.sql import functions as F

    signals = spark.createDataFrame(
        [(a, p, 5.0) for a in range(60) for p in range(60) if (a + p) % 4 == 0], "account_id long, product_id long, strength float")
    found = models.recommend(signals, rank=4).collect()
    assert len(found) == 60 * 10
    liked = sum((r.account_id + r.product_id) % 4 == 0 for r in found)
    assert liked == len(found)

    products = spark.createDataFrame([(p, [1.0, 0.0], 100.0 - p) for p in range(50)],
                                     "product_id long, factors array<double>, popular double")
    left = models.contenders(products, longest=2.0, k=3).agg(F.sort_array(F.collect_list("product_id"))).first()[0]
    assert left == list(range(7))   # the third is sure of 96, which the seventh can reach


@pytest.mark.parametrize("scale", SCALES)
def test_embedding_neighbors_match_numpy(spark, scale):
    base = sf_dir(scale)
    rows = [r for r in _table(base, "embeddings")
            if r["embedding"] and all(x is not None for x in r["embedding"])
            and any(x != 0 for x in r["embedding"])]
    by_dims = defaultdict(list)
    for r in rows:
        by_dims[len(r["embedding"])].append(r)
    want = {}
    for group in by_dims.values():
        ids = np.array([r["vec_id"] for r in group])
        m = np.array([r["embedding"] for r in group], dtype=np.float64)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        sims = m @ m.T
        for i, vid in enumerate(ids):
            order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-sims[i, j], ids[j]))
            for pos, j in enumerate(order[:5]):
                want[(int(vid), pos + 1)] = (int(ids[j]), sims[i, j])
    got = {(r.vec_id, r.position): (r.neighbor_id, r.cosine)
           for r in catalog.embedding_neighbors(spark, base).collect()}
    assert set(got) == set(want)
    for key, (nid, cos) in want.items():
        got_id, got_cos = got[key]
        assert abs(got_cos - cos) < 1e-9
        # A different neighbour is only acceptable where two cosines tie.
        assert got_id == nid or abs(got_cos - cos) < 1e-12


def test_partner_lines_with_odd_fields(spark):
    """Empty first fields, numbers out of range and very long notes (all made up)."""
    from shoplake.plans.ingest import parse_partner_lines

    at = "2025-01-01T00:00:00Z"
    lines = [f",a@b.c,S1,1,2.00,eur,{at},", f"r2,a@b.c,S1,3000000000,2.00,eur,{at},",
             f"r3,a@b.c,S1,300000000000,2.00,eur,{at},", f"r4,a@b.c,S1,1,300000000000.00,eur,{at},",
             f'r5,a@b.c,S1,1,2.00,eur,{at},"' + 'long, ""note"" ' * 3000 + '"', "r6,a"]
    feed = spark.createDataFrame([("f", k + 2, line) for k, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")
    products = spark.createDataFrame([("S1",)], "sku string")
    rows = {r.line_no: r for r in parse_partner_lines(feed, products).collect()}
    assert [rows[k].reason for k in range(2, 8)] == [None, "qty", "qty", "unit_price", None, "field_count"]
    assert rows[6].note.startswith('long, "note" ')
