"""Jobs about accounts over time: sales facts, erasure, churn scores and search conversion."""

import datetime as dt
import json
import re
import unicodedata

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake.plans import churn, sales, shopping
from shoplake.sources.tables import Tables

from conftest import sf_dir


def test_later_account_changes_alter_no_fact(spark, small, tmp_path):
    t = Tables(spark, small, declared=True)
    cut = dt.datetime(2026, 3, 1)
    rest = (t.products, t.categories, t.currency_rates)
    purchases = t.purchases.filter(F.col("created_ts") < cut)
    then = sales.line_facts(purchases, t.purchase_lines, t.accounts, t.account_changes.filter(F.col("changed_ts") < cut),
                            *rest)
    now = sales.line_facts(purchases, t.purchase_lines, t.accounts, t.account_changes, *rest)
    assert t.account_changes.filter(F.col("changed_ts") >= cut).count() > 0
    assert then.count() > 0 and sorted(then.collect(), key=str) == sorted(now.collect(), key=str)


def test_churn_scores_rank_churners_higher(spark, tmp_path):
    t = Tables(spark, sf_dir("sf0.1"))
    scores = churn.score_churn(t.purchases, t.app_events, str(tmp_path / "model")).cache()
    quarter = F.col("created_ts").between(dt.datetime(2026, 4, 1), dt.datetime(2026, 6, 30, 23, 59, 59, 999999))
    stayed = t.purchases.filter(quarter).select("account_id", F.lit(0.0).alias("label")).distinct()
    judged = scores.join(stayed, "account_id", "left").fillna(1.0, ["label"])
    buyers = t.purchases.filter(F.col("created_ts") < dt.datetime(2026, 4, 1)).select("account_id").dropna().distinct()
    assert scores.count() == buyers.count() == scores.join(buyers, "account_id").count() > 1000
    assert scores.filter(~F.col("churn_score").between(0, 1)).isEmpty()
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_score").evaluate(judged) >= 0.64


def test_later_rows_change_no_churn_score(spark, medium, tmp_path):
    t = Tables(spark, medium)
    cut = dt.datetime(2026, 4, 1)
    full, cut_off = ({r.account_id: r.churn_score for r in churn.score_churn(p, e, str(tmp_path / name)).collect()}
                     for name, p, e in (("full", t.purchases, t.app_events),
                                        ("cut", t.purchases.filter(F.col("created_ts") < cut),
                                         t.app_events.filter(F.col("received_ts") < cut))))
    assert full.keys() == cut_off.keys()
    assert all(abs(full[a] - cut_off[a]) < 1e-6 for a in full)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_conversion_matches_python(spark, scale):
    base = sf_dir(scale)
    events = {}
    for r in spark.read.parquet(f"{base}/app_events.parquet").select(
            "event_id", "received_ts", "device_id", "event_ts", "event_type", "props").collect():
        if r.event_id not in events or r.received_ts < events[r.event_id].received_ts:
            events[r.event_id] = r
    devices, expected = {}, {}
    for r in events.values():
        if r.event_ts is not None:
            devices.setdefault(r.device_id, []).append((r.event_ts, r.event_id, r.event_type.strip().lower(), r.props))

    def close(session):
        searched, bought = {}, -1
        for at, (_, _, kind, props) in enumerate(session):
            bought = at if kind == "purchase" else bought
            try:
                value = json.loads(props)["q"] if kind == "search" and props else None
            except (ValueError, KeyError, TypeError):
                value = None
            if isinstance(value, str):
                term = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", value).lower()).strip()
                if term:
                    searched.setdefault(term, at)
        day = session[0][0].date()
        for term, at in searched.items():
            found = expected.setdefault((term, day - dt.timedelta(days=day.weekday())), [0, 0])
            found[0] += 1
            found[1] += bought > at

    for rows in devices.values():
        rows.sort(key=lambda r: r[:2])
        session = []
        for row in rows:
            if session and row[0] - session[-1][0] > dt.timedelta(minutes=30):
                close(session)
                session = []
            session.append(row)
        close(session)
    found = {(r.term, r.week): [r.sessions, r.converted] for r in shopping.search_conversion_by_term(spark, base).collect()}
    assert found == expected and any(bought for _, bought in found.values())
