"""Batch jobs over the app's event stream (``app_events``).

The table is the largest of the shop and one account sends about a tenth of
its rows, so these jobs pre-aggregate before joining, and anything ordered per
account or device goes through the skew-safe operators of
:mod:`shoplake.operators.sequence`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.cleaning import fold_text, micros_between, number_or_null
from shoplake.operators.asof import asof_bucketed
from shoplake.operators.sequence import neighbors, sessionize
from shoplake.plans.common import distinct_purchases, events_once, typed_events
from shoplake.sources.tables import Tables

# Event types the pivot turns into columns, in column order.
PIVOT_TYPES = ("view", "click", "search", "add_to_cart", "checkout", "purchase", "error", "signup")

_EARLIEST = """(SELECT * FROM app_events
   QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1)"""


# ---------------------------------------------------------------- aggregates

EVENT_TYPE_SUMMARY_SQL = f"""
SELECT lower(trim(event_type)) AS event_type, count(*) AS events,
       count(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN 1 END) AS with_value,
       sum(CASE WHEN NOT isnan(value) THEN value END) AS value_sum,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS value_mean,
       min(CASE WHEN NOT isnan(value) THEN value END) AS value_min,
       max(CASE WHEN NOT isnan(value) THEN value END) AS value_max
FROM {_EARLIEST} e GROUP BY 1
"""


def event_type_summary(app_events: DataFrame) -> DataFrame:
    """Events and value statistics per event type, each event counted once."""
    ev = events_once(app_events, ["event_type", "value"])
    v = number_or_null("value")
    return ev.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count(v).alias("with_value"),
        F.sum(v).alias("value_sum"), F.avg(v).alias("value_mean"),
        F.min(v).alias("value_min"), F.max(v).alias("value_max"))


def agg_grouped(spark: SparkSession, base: str) -> DataFrame:
    return event_type_summary(Tables(spark, base).app_events)


MONTHLY_REACH_SQL = """
SELECT lower(trim(event_type)) AS event_type, CAST(date_trunc('month', event_ts) AS DATE) AS month,
       count(DISTINCT account_id) AS accounts, count(DISTINCT device_id) AS devices
FROM app_events WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def monthly_reach(app_events: DataFrame) -> DataFrame:
    """Exact distinct accounts and devices per event type and month of event time."""
    ev = typed_events(app_events, ["event_type", "event_ts", "account_id", "device_id"])
    return (ev.filter(F.col("event_ts").isNotNull())
            .groupBy("event_type", F.trunc(F.to_date("event_ts"), "month").alias("month"))
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct("device_id").alias("devices")))


def agg_distinct(spark: SparkSession, base: str) -> DataFrame:
    return monthly_reach(Tables(spark, base).app_events)


def daily_sketches(app_events: DataFrame, lg_config_k: int = 14, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily distinct devices and value percentiles per event type.

    HyperLogLog sketches with 2^14 buckets (under 1% relative error, exact
    while a group is small) and percentile sketches with rank error
    1/accuracy: both merge map-side, so memory per group stays fixed however
    many rows the group holds.
    """
    ev = typed_events(app_events, ["event_type", "received_ts", "device_id", "value"])
    pct = F.percentile_approx(number_or_null("value"), [0.5, 0.95], accuracy)
    devices = F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k))
    return (ev.groupBy(F.to_date("received_ts").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("rows"), devices.alias("devices_approx"), pct.alias("_p"))
            .select("day", "event_type", "rows", "devices_approx",
                    F.col("_p")[0].alias("value_p50"), F.col("_p")[1].alias("value_p95")))


def agg_approx(spark: SparkSession, base: str) -> DataFrame:
    return daily_sketches(Tables(spark, base).app_events)


ACCOUNT_EVENT_PIVOT_SQL = f"""
SELECT account_id,
       {", ".join(f"count(*) FILTER (WHERE lower(trim(event_type)) = '{t}') AS n_{t}" for t in PIVOT_TYPES)}
FROM {_EARLIEST} e WHERE account_id IS NOT NULL GROUP BY account_id
"""


def account_event_pivot(app_events: DataFrame) -> DataFrame:
    """One row per account, one count column per known event type."""
    ev = events_once(app_events, ["event_type", "account_id"]).filter(
        F.col("account_id").isNotNull())
    wide = ev.groupBy("account_id").pivot("event_type", list(PIVOT_TYPES)).count()
    return wide.select("account_id", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(f"n_{t}")
                                       for t in PIVOT_TYPES])


def unpivot_counts(wide: DataFrame) -> DataFrame:
    """Back from the wide layout to (account_id, event_type, events), non-zero cells only."""
    long = wide.unpivot("account_id", [f"n_{t}" for t in PIVOT_TYPES], "column", "events")
    return (long.filter(F.col("events") > 0)
            .select("account_id", F.substring("column", 3, 100).alias("event_type"), "events"))


def agg_pivot(spark: SparkSession, base: str) -> DataFrame:
    return account_event_pivot(Tables(spark, base).app_events)


# ---------------------------------------------------------------- windows

EVENT_NEIGHBORS_SQL = f"""
WITH e AS (SELECT event_id, account_id, event_ts, lower(trim(event_type)) AS event_type
           FROM {_EARLIEST} x WHERE account_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT event_id, account_id, event_ts, event_type,
       lag(event_type) OVER w AS prev_type, lead(event_type) OVER w AS next_type,
       CAST(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS BIGINT) AS gap_us
FROM e WINDOW w AS (PARTITION BY account_id ORDER BY event_ts, event_id)
"""


def event_neighbors(app_events: DataFrame) -> DataFrame:
    """Previous and next event type of each account's events, and the gap to the previous."""
    ev = (events_once(app_events, ["account_id", "event_ts", "event_type"])
          .filter(F.col("account_id").isNotNull() & F.col("event_ts").isNotNull()))
    out = neighbors(ev, "account_id", "event_ts", "event_id", ["event_type"])
    return out.select("event_id", "account_id", "event_ts", "event_type",
                      F.col("prev_event_type").alias("prev_type"),
                      F.col("next_event_type").alias("next_type"),
                      micros_between("event_ts", "prev_event_ts").alias("gap_us"))


def window_offset(spark: SparkSession, base: str) -> DataFrame:
    return event_neighbors(Tables(spark, base).app_events)


SESSIONS_SQL = f"""
WITH e AS (SELECT event_id, device_id, event_ts, account_id, page_url, lower(trim(event_type)) AS event_type
           FROM {_EARLIEST} x WHERE event_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                      OR event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, event_id)),
g AS (SELECT *, CAST(sum(s) OVER (PARTITION BY device_id ORDER BY event_ts, event_id
                                 ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no FROM f)
SELECT device_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events, count(DISTINCT account_id) AS accounts,
       bool_or(event_type = 'purchase') AS has_purchase,
       arg_min_null(page_url, (event_ts, event_id)) AS landing_url
FROM g GROUP BY 1, 2
"""


def device_sessions(app_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Browsing sessions of each device, split by more than ``gap_minutes`` of quiet."""
    ev = (events_once(app_events, ["device_id", "event_ts", "account_id", "page_url", "event_type"])
          .filter(F.col("event_ts").isNotNull()))
    numbered = sessionize(ev, "device_id", "event_ts", "event_id", gap_minutes * 60)
    first = F.struct(F.col("event_ts"), F.col("event_id"))
    return (numbered.groupBy("device_id", "session_no")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.max(F.col("event_type") == "purchase").alias("has_purchase"),
                 F.min_by("page_url", first).alias("landing_url")))


def sessionize_events(spark: SparkSession, base: str) -> DataFrame:
    return device_sessions(Tables(spark, base).app_events)


# ---------------------------------------------------------------- product analytics

FUNNEL_SQL = f"""
WITH e AS (SELECT event_id, device_id, event_ts, CAST(event_ts AS DATE) AS day,
                  lower(trim(event_type)) AS t
           FROM {_EARLIEST} x WHERE event_ts IS NOT NULL),
v AS (SELECT device_id, day, min((event_ts, event_id)) AS v FROM e WHERE t = 'view' GROUP BY 1, 2),
a AS (SELECT e.device_id, e.day, min((event_ts, event_id)) AS a FROM e JOIN v USING (device_id, day)
      WHERE t = 'add_to_cart' AND (event_ts, event_id) > v GROUP BY 1, 2),
c AS (SELECT e.device_id, e.day, min((event_ts, event_id)) AS c FROM e JOIN a USING (device_id, day)
      WHERE t = 'checkout' AND (event_ts, event_id) > a GROUP BY 1, 2),
p AS (SELECT e.device_id, e.day, min((event_ts, event_id)) AS p FROM e JOIN c USING (device_id, day)
      WHERE t = 'purchase' AND (event_ts, event_id) > c GROUP BY 1, 2)
SELECT d.day, count(DISTINCT d.device_id) AS devices,
       (SELECT count(*) FROM v WHERE v.day = d.day) AS viewers,
       (SELECT count(*) FROM a WHERE a.day = d.day) AS carters,
       (SELECT count(*) FROM c WHERE c.day = d.day) AS checkouts,
       (SELECT count(*) FROM p WHERE p.day = d.day) AS buyers
FROM e d GROUP BY d.day
"""


def daily_funnel(app_events: DataFrame) -> DataFrame:
    """Devices per day reaching view, then cart, then checkout, then purchase, in order.

    Each stage is the first event of its type after the previous stage, found
    with aggregates and joins only: the first view per (device, day) is a
    map-side-combined minimum, and each later stage joins its events to the
    previous stage (one row per device and day) and takes the first one after
    it.  A device with a huge day is never ordered in a single task.
    """
    ev = (events_once(app_events, ["device_id", "event_ts", "event_type"])
          .filter(F.col("event_ts").isNotNull())
          .select("device_id", F.to_date("event_ts").alias("day"), "event_type",
                  F.struct("event_ts", "event_id").alias("_at")))
    keys = ["device_id", "day"]
    stage = (ev.filter(F.col("event_type") == "view").groupBy(*keys)
             .agg(F.min("_at").alias("_prev")))
    reached = {"viewers": stage}
    for name, event_type in (("carters", "add_to_cart"), ("checkouts", "checkout"),
                             ("buyers", "purchase")):
        stage = (ev.filter(F.col("event_type") == event_type).join(stage, keys)
                 .filter(F.col("_at") > F.col("_prev"))
                 .groupBy(*keys).agg(F.min("_at").alias("_prev")))
        reached[name] = stage
    days = ev.groupBy("day").agg(F.count_distinct("device_id").alias("devices"))
    for name, devices in reached.items():
        days = days.join(devices.groupBy("day").agg(F.count(F.lit(1)).alias(name)), "day", "left")
    return days.select("day", "devices", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in reached])


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    return daily_funnel(Tables(spark, base).app_events)


ACTIVE_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT account_id, CAST(event_ts AS DATE) AS day FROM app_events
           WHERE account_id IS NOT NULL AND event_ts IS NOT NULL),
cal AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(x))
SELECT cal.day,
       (SELECT count(DISTINCT account_id) FROM d WHERE d.day = cal.day) AS dau,
       (SELECT count(DISTINCT account_id) FROM d WHERE d.day BETWEEN cal.day - 6 AND cal.day) AS wau,
       (SELECT count(DISTINCT account_id) FROM d WHERE d.day BETWEEN cal.day - 29 AND cal.day) AS mau
FROM cal
"""


def active_accounts(app_events: DataFrame, start: str = "2025-01-01", end: str = "2026-06-30",
                    windows: tuple[int, ...] = (1, 7, 30),
                    names: tuple[str, ...] = ("dau", "wau", "mau")) -> DataFrame:
    """Distinct active accounts over trailing windows of days, for every day of a span.

    Each account's active days become non-overlapping coverage intervals
    ``[day, min(day + n - 1, next active day - 1)]``; the count for a day is
    the number of intervals covering it, a running sum of +1/-1 marks over the
    calendar.  Work is linear in active (account, day) pairs; no pair of
    accounts or days is ever materialized.
    """
    days = (app_events.filter(F.col("account_id").isNotNull() & F.col("event_ts").isNotNull())
            .select("account_id", F.to_date("event_ts").alias("day")).distinct())
    nxt = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    days = days.withColumn("_next", nxt)
    cal = (days.sparkSession.range(1)
           .select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day")))
    out = cal
    for n, name in zip(windows, names):
        last = F.date_add("day", n - 1)
        stop = F.when(F.col("_next").isNull(), last).otherwise(F.least(last, F.date_sub("_next", 1)))
        marks = (days.select(F.col("day").alias("d"), F.lit(1).alias("m"))
                 .unionByName(days.select(F.date_add(stop, 1).alias("d"), F.lit(-1).alias("m")))
                 .groupBy("d").agg(F.sum("m").alias("delta")))
        # The calendar is bounded by the span, not by the data: a single ordered
        # pass over it is cheap.  Marks before the span open the running sum.
        opening = marks.filter(F.col("d") < F.to_date(F.lit(start))).agg(F.sum("delta")).scalar()
        inside = cal.join(marks, cal.day == marks.d, "left").select(
            "day", F.coalesce("delta", F.lit(0)).alias("delta"))
        w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        running = inside.select(
            "day", (F.sum("delta").over(w) + F.coalesce(opening, F.lit(0))).cast("bigint").alias(name))
        out = out.join(running, "day")
    return out.select("day", *names)


def daily_active_accounts(spark: SparkSession, base: str) -> DataFrame:
    return active_accounts(Tables(spark, base).app_events)


def search_terms(app_events: DataFrame) -> DataFrame:
    """Search events once, each with its normalized term (empty terms left out)."""
    ev = events_once(app_events, ["event_type", "event_ts", "props"]).filter(
        F.col("event_type") == "search")
    q = F.try_variant_get(F.try_parse_json("props"), "$.q", "variant")
    is_string = F.schema_of_variant(q) == "STRING"
    ev = ev.withColumn("term", F.when(is_string, fold_text(F.variant_get(q, "$", "string"))))
    return ev.filter(F.col("term").isNotNull() & (F.col("term") != ""))


def weekly_top_terms(app_events: DataFrame, k: int = 10) -> DataFrame:
    """The k most searched terms of each week (Monday-based), ties by term."""
    ev = search_terms(app_events).withColumn(
        "week", F.date_trunc("week", F.coalesce("event_ts", "received_ts")).cast("date"))
    counts = ev.groupBy("week", "term").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("week").orderBy(F.col("searches").desc(), F.col("term"))
    return (counts.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
            .select("week", F.col("position").cast("int"), "term", "searches"))


def top_search_terms(spark: SparkSession, base: str) -> DataFrame:
    return weekly_top_terms(Tables(spark, base).app_events)


def heavy_hitter_terms(app_events: DataFrame, support: float = 0.01) -> DataFrame:
    """Search terms holding at least ``support`` of all searches, with their counts.

    Counting is exact: a hash aggregation whose map-side partial counts keep
    memory per task bounded by the distinct terms a task sees; the threshold
    is then a comparison with the global total (a one-row aggregate).
    """
    terms = search_terms(app_events).select("term")
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("est_searches"))
    total = terms.agg(F.count(F.lit(1))).scalar()
    return (counts.withColumn("n_total", total)
            .filter(F.col("est_searches") >= F.col("n_total") * F.lit(support))
            .select("term", "est_searches", "n_total"))


def approx_top_search_terms(spark: SparkSession, base: str) -> DataFrame:
    return heavy_hitter_terms(Tables(spark, base).app_events)


# Inclusion probabilities by event type; other types use DEFAULT_RATE.
SAMPLE_RATES = {"search": 0.1, "add_to_cart": 0.1, "checkout": 0.1,
                "purchase": 0.5, "error": 0.5, "signup": 0.5}
DEFAULT_RATE = 0.01


def stratified_sample(app_events: DataFrame, seed: int = 17) -> DataFrame:
    """Keep each event independently with its type's rate, weighted by 1 / rate.

    The coin is a hash of (seed, event_id), so the sample does not depend on
    partitioning or task retries, and the same seed gives the same rows.
    """
    ev = events_once(app_events, ["event_type", "account_id", "event_ts"])
    rate = F.lit(DEFAULT_RATE)
    for t, p in SAMPLE_RATES.items():
        rate = F.when(F.col("event_type") == t, F.lit(p)).otherwise(rate)
    u = (F.xxhash64(F.lit(seed), "event_id").bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    return (ev.withColumn("_p", rate).filter(u < F.col("_p"))
            .select("event_id", "event_type", "account_id", "event_ts",
                    (F.lit(1.0) / F.col("_p")).alias("weight")))


def stratified_event_sample(spark: SparkSession, base: str) -> DataFrame:
    return stratified_sample(Tables(spark, base).app_events)


# ---------------------------------------------------------------- joins

SEGMENT_REACH_SQL = f"""
SELECT CASE WHEN e.account_id IS NULL THEN 'anonymous' WHEN a.account_id IS NULL THEN 'unknown'
            ELSE a.segment END AS segment,
       CASE WHEN a.account_id IS NULL THEN NULL ELSE upper(trim(a.country_code)) END AS country_code,
       count(*) AS events, count(DISTINCT e.account_id) AS accounts
FROM {_EARLIEST} e LEFT JOIN accounts a ON e.account_id = a.account_id
GROUP BY 1, 2
"""


def segment_reach(app_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events and accounts per account segment and country.

    Events are first counted per account (map-side partial counts collapse
    the busiest account to a few rows per task), and only those per-account
    counts are joined to accounts: the skewed side never meets the join.
    """
    per_account = (events_once(app_events, ["account_id"])
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
    acc = accounts.select("account_id", "segment", "country_code")
    joined = per_account.join(acc, "account_id", "left").select(
        per_account.account_id, "n",
        F.when(per_account.account_id.isNull(), F.lit("anonymous"))
        .when(acc.segment.isNull() & acc.account_id.isNull(), F.lit("unknown"))
        .otherwise(acc.segment).alias("segment"),
        F.when(acc.account_id.isNotNull(), F.upper(F.trim(acc.country_code))).alias("country_code"))
    return joined.groupBy("segment", "country_code").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("account_id").alias("accounts"))


def enrich_events_with_accounts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return segment_reach(t.app_events, t.accounts)


TOUCHES_BEFORE_PURCHASE_SQL = f"""
WITH e AS (SELECT event_id, account_id, event_ts, lower(trim(event_type)) AS t
           FROM {_EARLIEST} x WHERE account_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT p.event_id AS purchase_event_id, v.event_id AS touch_event_id, v.t AS touch_type,
       CAST(epoch_us(p.event_ts) - epoch_us(v.event_ts) AS BIGINT) AS gap_us
FROM e p JOIN e v ON p.account_id = v.account_id
 AND v.event_ts BETWEEN p.event_ts - INTERVAL 1 HOUR AND p.event_ts
WHERE p.t = 'purchase' AND v.t IN ('view', 'click')
"""


def touches_before_purchase(app_events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Pairs (purchase event, same account's view or click in the window before it).

    An interval join: both sides are keyed by (account, time bucket of the
    window's width); a purchase probes its own bucket and the previous one,
    so each purchase meets only touches that can qualify.
    """
    ev = (events_once(app_events, ["account_id", "event_ts", "event_type"])
          .filter(F.col("account_id").isNotNull() & F.col("event_ts").isNotNull()))
    width = int(window_seconds)
    bucket = F.floor(F.unix_micros(F.col("event_ts").cast("timestamp")) / F.lit(width * 1_000_000))
    purchases = (ev.filter(F.col("event_type") == "purchase")
                 .select(F.col("event_id").alias("purchase_event_id"), "account_id",
                         F.col("event_ts").alias("p_ts"), bucket.alias("_b"))
                 .withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") - 1))))
    touches = (ev.filter(F.col("event_type").isin("view", "click"))
               .select(F.col("event_id").alias("touch_event_id"), "account_id",
                       F.col("event_type").alias("touch_type"), F.col("event_ts").alias("t_ts"),
                       bucket.alias("_b")))
    lo = F.col("p_ts") - F.expr(f"INTERVAL {width} SECONDS")
    return (purchases.join(touches, ["account_id", "_b"])
            .filter((F.col("t_ts") >= lo) & (F.col("t_ts") <= F.col("p_ts")))
            .select("purchase_event_id", "touch_event_id", "touch_type",
                    micros_between("p_ts", "t_ts").alias("gap_us")))


def join_interval(spark: SparkSession, base: str) -> DataFrame:
    return touches_before_purchase(Tables(spark, base).app_events)


LAST_TOUCH_SQL = f"""
WITH e AS (SELECT event_id, account_id, event_ts, purchase_id, page_url, lower(trim(event_type)) AS t
           FROM {_EARLIEST} x WHERE account_id IS NOT NULL AND event_ts IS NOT NULL),
touch AS (SELECT event_id, account_id, event_ts,
                 regexp_extract(page_url, '[?&]utm_source=([^&#]*)', 1) AS src
          FROM e WHERE t IN ('view', 'click')),
tt AS (SELECT * FROM touch WHERE src <> ''),
p AS (SELECT * FROM e WHERE t = 'purchase'),
m AS (SELECT p.event_id, arg_max(tt.event_id, (tt.event_ts, tt.event_id)) AS touch_event_id,
             arg_max(tt.src, (tt.event_ts, tt.event_id)) AS src
      FROM p JOIN tt ON tt.account_id = p.account_id
       AND tt.event_ts BETWEEN p.event_ts - INTERVAL 7 DAY AND p.event_ts
      GROUP BY p.event_id)
SELECT p.event_id AS purchase_event_id, p.purchase_id, p.account_id, m.touch_event_id,
       coalesce(m.src, 'direct') AS source
FROM p LEFT JOIN m ON p.event_id = m.event_id
"""


def utm_source(url_col: str):
    """The first ``utm_source`` query parameter of a URL, as written; null when absent or empty."""
    query = F.regexp_extract(F.col(url_col), r"\?([^#]*)", 1)
    value = F.regexp_extract(query, r"(?:^|&)utm_source=([^&]*)", 1)
    return F.when(value != "", value)


def last_touch(app_events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Credit each purchase event to the account's latest tagged touch in the lookback."""
    ev = (events_once(app_events, ["account_id", "event_ts", "event_type", "purchase_id", "page_url"])
          .filter(F.col("account_id").isNotNull() & F.col("event_ts").isNotNull()))
    purchases = ev.filter(F.col("event_type") == "purchase").select(
        "account_id", "event_ts", "event_id", "purchase_id")
    touches = (ev.filter(F.col("event_type").isin("view", "click"))
               .withColumn("source", utm_source("page_url"))
               .filter(F.col("source").isNotNull())
               .select("account_id", "event_ts", "event_id", F.col("event_id").alias("touch_event_id"),
                       "source"))
    matched = asof_bucketed(purchases, touches, key="account_id", ts="event_ts", order="event_id",
                            max_age_seconds=lookback_days * 86400,
                            carry=["touch_event_id", "source"])
    return matched.select(F.col("event_id").alias("purchase_event_id"), "purchase_id", "account_id",
                          F.col("ref_touch_event_id").alias("touch_event_id"),
                          F.coalesce("ref_source", F.lit("direct")).alias("source"))


def last_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    return last_touch(Tables(spark, base).app_events)


RECONCILIATION_SQL = f"""
WITH p AS (SELECT DISTINCT purchase_id, stated_total FROM purchases),
e AS (SELECT purchase_id, count(*) AS event_count, arg_min_null(value, event_id) AS event_value
      FROM {_EARLIEST} x WHERE lower(trim(event_type)) = 'purchase' AND purchase_id IS NOT NULL
      GROUP BY purchase_id)
SELECT coalesce(p.purchase_id, e.purchase_id) AS purchase_id, p.purchase_id IS NOT NULL AS in_table,
       coalesce(e.event_count, 0) AS event_count, e.event_value, p.stated_total,
       CASE WHEN p.purchase_id IS NULL OR e.purchase_id IS NULL OR e.event_value IS NULL THEN NULL
            ELSE abs(e.event_value - CAST(p.stated_total AS DOUBLE)) <= 0.005 END AS value_match
FROM p FULL JOIN e ON p.purchase_id = e.purchase_id
"""


def reconcile_purchase_events(app_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and purchase events side by side, flagging missing events and value mismatches."""
    ev = (events_once(app_events, ["event_type", "purchase_id", "value"])
          .filter((F.col("event_type") == "purchase") & F.col("purchase_id").isNotNull())
          .groupBy("purchase_id")
          .agg(F.count(F.lit(1)).alias("event_count"),
               F.min_by("value", "event_id").alias("event_value")))
    p = distinct_purchases(purchases.select("purchase_id", "stated_total"))
    joined = p.join(ev, "purchase_id", "full")
    both = p.purchase_id.isNotNull() & ev.purchase_id.isNotNull() & F.col("event_value").isNotNull()
    diff = F.abs(F.col("event_value") - F.col("stated_total").cast("double"))
    return joined.select(
        "purchase_id", p.purchase_id.isNotNull().alias("in_table"),
        F.coalesce("event_count", F.lit(0)).alias("event_count"), "event_value", "stated_total",
        F.when(both, diff <= 0.005).alias("value_match"))


def event_purchase_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile_purchase_events(t.app_events, t.purchases)


# ---------------------------------------------------------------- reports

LATE_ARRIVALS_SQL = """
WITH e AS (SELECT *, received_ts > min(received_ts) OVER (PARTITION BY event_id) AS redelivered
           FROM app_events)
SELECT CAST(received_ts AS DATE) AS receive_date, count(*) AS rows,
       count(*) FILTER (WHERE redelivered) AS redelivered,
       count(*) FILTER (WHERE event_ts IS NULL) AS undated,
       count(*) FILTER (WHERE received_ts > event_ts + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE event_ts > received_ts) AS early,
       max(epoch_us(received_ts) - epoch_us(event_ts)) AS max_lag_us
FROM e GROUP BY 1
"""


def late_arrivals(app_events: DataFrame) -> DataFrame:
    """Per receive date: rows, redeliveries, undated, late and early rows, worst lag."""
    ev = app_events.select("event_id", "event_ts", "received_ts")
    # First receive time per event: a map-side-combined aggregate joined back,
    # so even an event delivered a huge number of times is no single-task group.
    first = ev.groupBy("event_id").agg(F.min("received_ts").alias("_first"))
    ev = ev.join(first, "event_id").withColumn("_redelivered", F.col("received_ts") > F.col("_first"))
    lag_us = micros_between("received_ts", "event_ts")
    hour = F.expr("INTERVAL 1 HOUR")
    return ev.groupBy(F.to_date("received_ts").alias("receive_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_redelivered"), 1)).alias("redelivered"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("received_ts") > F.col("event_ts") + hour, 1)).alias("late"),
        F.count(F.when(F.col("event_ts") > F.col("received_ts"), 1)).alias("early"),
        F.max(lag_us).alias("max_lag_us"))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return late_arrivals(Tables(spark, base).app_events)


PURCHASE_EVENTS_JANUARY_SQL = """
SELECT event_id, received_ts, account_id, purchase_id, value FROM app_events
WHERE lower(trim(event_type)) = 'purchase'
  AND received_ts >= TIMESTAMP '2026-01-01' AND received_ts < TIMESTAMP '2026-02-01'
"""


def purchase_events_between(app_events: DataFrame, start: str = "2026-01-01",
                            end: str = "2026-02-01") -> DataFrame:
    """Chosen columns of purchase events received in [start, end).

    The receive-time range is a plain comparison on the stored column, so it
    reaches the Parquet reader as a pushed filter and skips row groups.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (app_events.filter((F.col("received_ts") >= lo) & (F.col("received_ts") < hi))
            .filter(F.lower(F.trim("event_type")) == "purchase")
            .select("event_id", "received_ts", "account_id", "purchase_id", "value"))


def scan_parquet(spark: SparkSession, base: str) -> DataFrame:
    return purchase_events_between(Tables(spark, base).app_events)


def json_properties(app_events: DataFrame) -> DataFrame:
    """One row per top-level key of each event's JSON object properties.

    JSON is parsed twice per row, both JVM-side: into Spark's variant type,
    whose ``variant_explode`` yields the keys of objects only (invalid JSON and
    non-objects give no rows) and whose schema names each value's type; and
    into a string map, which keeps nested objects and arrays as written (the
    variant type would reorder their keys).  A key repeated in one object
    keeps its last value in both.
    """
    entries = F.map_entries(F.from_json("props", "map<string,string>"))
    # Drop every entry whose key appears again later in the same object.
    last_only = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]))
    ev = events_once(app_events, ["props"]).select(
        "event_id", F.try_parse_json("props").alias("v"), F.map_from_entries(last_only).alias("raw"))
    ev.createOrReplaceTempView("_props_v")
    exploded = ev.sparkSession.sql("""
        SELECT p.event_id, p.raw, x.key, x.value
        FROM _props_v p, LATERAL variant_explode_outer(p.v) x
        WHERE x.key IS NOT NULL""")
    kind = F.schema_of_variant("value")
    value_type = (F.when(kind == "STRING", "string")
                  .when(kind == "BOOLEAN", "boolean")
                  .when(kind == "VOID", "null")
                  .when(kind.startswith("OBJECT"), "object")
                  .when(kind.startswith("ARRAY"), "array")
                  .otherwise("number"))
    text = (F.when(kind == "STRING", F.variant_get("value", "$", "string"))
            .when(kind == "VOID", F.lit("null"))
            .otherwise(F.coalesce(F.element_at("raw", F.col("key")), F.to_json("value"))))
    return exploded.select("event_id", "key", value_type.alias("value_type"), text.alias("value"))


def fn_json_map(spark: SparkSession, base: str) -> DataFrame:
    return json_properties(Tables(spark, base).app_events)


AGENT_CLIENTS_SQL = """
SELECT user_agent,
       CASE WHEN starts_with(user_agent, 'shopapp-ios/') THEN 'ios_app'
            WHEN starts_with(user_agent, 'shopapp-android/') THEN 'android_app'
            WHEN contains(lower(user_agent), '+http') THEN 'bot'
            ELSE 'browser' END AS client,
       count(*) AS rows
FROM app_events GROUP BY user_agent
"""


def _classify_user_agent(agents: pd.Series) -> pd.Series:
    lowered = agents.str.lower()
    out = agents.copy()
    out[:] = "browser"
    out[lowered.str.contains("+http", regex=False)] = "bot"
    out[agents.str.startswith("shopapp-android/")] = "android_app"
    out[agents.str.startswith("shopapp-ios/")] = "ios_app"
    return out


def agent_clients(app_events: DataFrame, classify=_classify_user_agent) -> DataFrame:
    """Rows per user agent with a client family from a caller-supplied pandas function.

    Agents are counted first, so the function runs once per distinct agent,
    in Arrow batches, instead of once per event.
    """
    client_udf = F.pandas_udf(classify, T.StringType())
    counts = app_events.groupBy("user_agent").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("user_agent", client_udf("user_agent").alias("client"), "rows")


def udf_scalar(spark: SparkSession, base: str) -> DataFrame:
    return agent_clients(Tables(spark, base).app_events)
