"""Batch jobs over purchases, their lines, chargebacks and currency quotes."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.cleaning import line_value, upper_code
from shoplake.operators.asof import asof_bucketed
from shoplake.operators.grouped import pandas_group_aggregate
from shoplake.operators.ranking import ntile_of, positions, rank_within
from shoplake.operators.sequence import running_sum
from shoplake.plans.common import (
    HOME_CURRENCY, booked_purchases, distinct_lines, distinct_purchases, with_usd_quote)
from shoplake.sources.tables import Tables

_P = "(SELECT DISTINCT * FROM purchases)"
_L = "(SELECT DISTINCT * FROM purchase_lines)"
# Quote of each purchase: latest of its currency at or before created_ts, greatest rate_id on ties.
_QUOTED = f"""(SELECT p.*, upper(trim(p.currency)) AS cur,
        CASE WHEN upper(trim(p.currency)) = 'USD' THEN NULL ELSE
          (SELECT arg_max(rate_id, (effective_ts, rate_id)) FROM currency_rates r
           WHERE upper(trim(r.currency)) = upper(trim(p.currency)) AND r.effective_ts <= p.created_ts) END AS q_rate_id,
        CASE WHEN upper(trim(p.currency)) = 'USD' THEN 1.0 ELSE
          (SELECT arg_max(usd_per_unit, (effective_ts, rate_id)) FROM currency_rates r
           WHERE upper(trim(r.currency)) = upper(trim(p.currency)) AND r.effective_ts <= p.created_ts) END AS q_rate
   FROM {_P} p)"""


# ---------------------------------------------------------------- statistics

def _values_at(counted: DataFrame, keys: list[str], order: list[str], value: Column,
               ps: dict[str, float]) -> DataFrame:
    """Percentiles of groups given as counts ``_c`` of equal values, in the order of ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = (counted.withColumn("_end", F.sum("_c").over(w))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
               .withColumn("_start", F.col("_end") - F.col("_c")))
    aggs = []
    for name, p in ps.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        holds = lambda i: (F.col("_start") <= i) & (i < F.col("_end"))
        aggs += [F.max(F.when(holds(F.floor(pos)), value)).alias(f"_{name}_lo"),
                 F.max(F.when(holds(F.ceil(pos)), value)).alias(f"_{name}_hi"),
                 F.max(pos - F.floor(pos)).alias(f"_{name}_frac")]
    between = lambda name: F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * F.col(f"_{name}_frac")
    return counted.groupBy(*keys).agg(*aggs).select(*keys, *(between(name).alias(name) for name in ps))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float],
                      accuracy: int = 10_000) -> DataFrame:
    """Exact percentiles with linear interpolation at position p x (n - 1).

    Approximate, then refine, so no task ever orders a whole group:

    1. a mergeable percentile sketch per group (rank error at most n/accuracy)
       brackets each target rank with two values;
    2. one pass for all percentiles keeps the values inside any bracket (about
       4n/accuracy rows for each) and replaces every other value by the nearest bracket
       bound below it, so that equal ones merge before the shuffle;
    3. the counts of these few values, in order, give the exact ranks.

    Groups where a rank falls outside its bracket (never expected) are recomputed from
    all their values instead.
    """
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    eps = 2.0 / accuracy
    probs = [bound for p in ps.values() for bound in (max(0.0, p - eps), min(1.0, p + eps))]
    sketch = v.groupBy(*keys).agg(F.percentile_approx("_v", probs, accuracy).alias("_q"))
    bounds = [F.col("_q")[i] for i in range(len(probs))]
    inside = reduce(or_, ((F.col("_v") >= low) & (F.col("_v") <= high) for low, high in zip(bounds[::2], bounds[1::2])))
    below = F.greatest(*(F.when(bound < F.col("_v"), bound) for bound in bounds))
    counted = (v.join(sketch, keys)
               .select(*keys, F.when(inside, F.col("_v")).otherwise(below).alias("_slot"), (~inside).alias("_merged"))
               .groupBy(*keys, "_slot", "_merged").agg(F.count(F.lit(1)).alias("_c")))
    found = _values_at(counted, keys, ["_slot", "_merged"], F.when(~F.col("_merged"), F.col("_slot")), ps)
    missed = reduce(or_, (F.col(name).isNull() for name in ps))
    redo = v.join(found.filter(missed).select(*keys), keys, "left_semi")
    every_value = redo.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return found.filter(~missed).unionByName(_values_at(every_value, keys, ["_v"], F.col("_v"), ps))


TOTALS_BY_CURRENCY_SQL = f"""
WITH p AS (SELECT purchase_id, upper(trim(currency)) AS currency, CAST(stated_total AS DOUBLE) AS t
           FROM {_P} x WHERE currency IS NOT NULL),
l AS (SELECT purchase_id, count(DISTINCT line_no) AS nl FROM purchase_lines GROUP BY 1),
j AS (SELECT p.*, CAST(coalesce(l.nl, 0) AS DOUBLE) AS nl FROM p LEFT JOIN l USING (purchase_id))
SELECT currency, count(*) AS n, stddev_samp(t) AS stddev,
       CASE WHEN var_pop(t) = 0 OR var_pop(nl) = 0 THEN NULL ELSE corr(t, nl) END AS corr_lines,
       quantile_cont(t, 0.5) AS p50, quantile_cont(t, 0.9) AS p90
FROM j GROUP BY currency
"""


def totals_by_currency(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Spread, line-count correlation and exact percentiles of purchase totals per currency."""
    p = (distinct_purchases(purchases.select("purchase_id", "currency", "stated_total"))
         .withColumn("currency", upper_code("currency")).filter(F.col("currency").isNotNull()))
    n_lines = lines.groupBy("purchase_id").agg(F.count_distinct("line_no").alias("_nl"))
    j = (p.join(n_lines, "purchase_id", "left")
         .withColumn("_nl", F.coalesce("_nl", F.lit(0)).cast("double"))
         .withColumn("_t", F.col("stated_total").cast("double")))
    stats = j.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_t").alias("stddev"),
        F.corr("_t", "_nl").alias("_corr"),
        F.var_pop("_t").alias("_vt"), F.var_pop("_nl").alias("_vl"))
    stats = stats.withColumn("corr_lines", F.when((F.col("_vt") > 0) & (F.col("_vl") > 0),
                                                  F.col("_corr")))
    pct = exact_percentiles(j, ["currency"], "_t", {"p50": 0.5, "p90": 0.9})
    return stats.join(pct, "currency").select("currency", "n", "stddev", "corr_lines", "p50", "p90")


def agg_statistics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return totals_by_currency(t.purchases, t.purchase_lines)


CHANNEL_COUNTRY_CUBE_SQL = f"""
SELECT channel, upper(trim(ship_country)) AS ship_country,
       CAST(grouping(channel, upper(trim(ship_country))) AS INTEGER) AS level,
       count(*) AS purchases, count(DISTINCT account_id) AS accounts
FROM {_P} p GROUP BY CUBE (channel, upper(trim(ship_country)))
"""


def channel_country_cube(purchases: DataFrame) -> DataFrame:
    """Purchase and account counts per channel and ship country with every subtotal."""
    p = distinct_purchases(purchases.select("purchase_id", "account_id", "channel", "ship_country"))
    p = p.withColumn("ship_country", upper_code("ship_country"))
    return (p.cube("channel", "ship_country")
            .agg(F.grouping_id("channel", "ship_country").cast("int").alias("level"),
                 F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct("account_id").alias("accounts"))
            .select("channel", "ship_country", "level", "purchases", "accounts"))


def agg_subtotals(spark: SparkSession, base: str) -> DataFrame:
    return channel_country_cube(Tables(spark, base).purchases)


# ---------------------------------------------------------------- windows

PURCHASE_RANKS_SQL = f"""
SELECT purchase_id, account_id, upper(trim(currency)) AS currency, stated_total,
       CAST(row_number() OVER w AS INTEGER) AS row_num, CAST(rank() OVER w2 AS INTEGER) AS rnk,
       CAST(dense_rank() OVER w2 AS INTEGER) AS dense_rnk, CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM {_P} p WHERE account_id IS NOT NULL AND currency IS NOT NULL
WINDOW w AS (PARTITION BY account_id, upper(trim(currency)) ORDER BY stated_total DESC, purchase_id),
       w2 AS (PARTITION BY account_id, upper(trim(currency)) ORDER BY stated_total DESC)
"""


def purchase_ranks(purchases: DataFrame) -> DataFrame:
    """Rank, dense rank, row number and quartile of each purchase within account and currency."""
    p = (distinct_purchases(purchases.select("purchase_id", "account_id", "currency", "stated_total"))
         .withColumn("currency", upper_code("currency"))
         .filter(F.col("account_id").isNotNull() & F.col("currency").isNotNull()))
    ranked = rank_within(p, ["account_id", "currency"], "stated_total", "purchase_id")
    return ranked.select("purchase_id", "account_id", "currency", "stated_total", "row_num", "rnk",
                         "dense_rnk", F.col("tile").alias("quartile"))


def window_rank(spark: SparkSession, base: str) -> DataFrame:
    return purchase_ranks(Tables(spark, base).purchases)


RUNNING_TOTALS_SQL = f"""
WITH p AS (SELECT purchase_id, account_id, upper(trim(currency)) AS currency, created_ts, stated_total
           FROM {_P} x WHERE account_id IS NOT NULL AND currency IS NOT NULL)
SELECT purchase_id, account_id, currency, created_ts,
       count(*) OVER w AS run_count, CAST(sum(stated_total) OVER w AS DECIMAL(24,2)) AS run_total,
       CAST(sum(stated_total) OVER (PARTITION BY account_id, currency ORDER BY created_ts
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS trail_30d_total
FROM p WINDOW w AS (PARTITION BY account_id, currency ORDER BY created_ts, purchase_id
                    ROWS UNBOUNDED PRECEDING)
"""


def running_totals(purchases: DataFrame, trail_days: int = 30) -> DataFrame:
    """Running count and total, and a trailing-days total, per account and currency.

    Both are prefix sums: the running values come from the day-bucketed
    prefix sum, and the trailing total is the prefix at this purchase's time
    (all purchases at the same instant included) minus the prefix just before
    the window opens, looked up as-of per (account, currency).
    """
    p = (distinct_purchases(purchases.select("purchase_id", "account_id", "currency", "created_ts",
                                             "stated_total"))
         .withColumn("currency", upper_code("currency"))
         .filter(F.col("account_id").isNotNull() & F.col("currency").isNotNull())
         .withColumn("_one", F.lit(1))
         .withColumn("_key", F.struct("account_id", "currency")))
    p = running_sum(p, "_key", "created_ts", "purchase_id", ["_one", "stated_total"],
                    ["run_count", "run_total"])
    # Prefix including every purchase at the same instant: the group's value at its last row.
    at_instant = (p.groupBy("_key", "created_ts")
                  .agg(F.max_by("run_total", "purchase_id").alias("_upto"),
                       F.max("purchase_id").alias("_last_id")))
    queries = p.select("_key", "purchase_id",
                       (F.col("created_ts") - F.expr(f"INTERVAL {trail_days} DAYS")
                        - F.expr("INTERVAL 1 MICROSECOND")).alias("created_ts"))
    refs = at_instant.select("_key", "created_ts", F.col("_last_id").alias("purchase_id"), "_upto")
    before = asof_bucketed(queries, refs, key="_key", ts="created_ts", order="purchase_id",
                           max_age_seconds=10 ** 10, carry=["_upto"])
    before = before.select("purchase_id", F.coalesce("ref__upto", F.lit(0)).alias("_before"))
    out = (p.join(at_instant.select("_key", "created_ts", "_upto"), ["_key", "created_ts"])
           .join(before, "purchase_id"))
    return out.select("purchase_id", "account_id", "currency", "created_ts",
                      F.col("run_count").cast("bigint"),
                      F.col("run_total").cast("decimal(24,2)"),
                      (F.col("_upto") - F.col("_before")).cast("decimal(24,2)").alias("trail_30d_total"))


def window_frames(spark: SparkSession, base: str) -> DataFrame:
    return running_totals(Tables(spark, base).purchases)


# ---------------------------------------------------------------- top-k

TOP_USD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY stated_total DESC, purchase_id) AS INTEGER) AS position,
       purchase_id, account_id, stated_total
FROM {_P} p WHERE upper(trim(currency)) = 'USD'
ORDER BY stated_total DESC, purchase_id LIMIT 100
"""


def top_purchases(purchases: DataFrame, currency: str = HOME_CURRENCY, k: int = 100) -> DataFrame:
    """The k largest purchases in one currency, ties by purchase_id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    k-row merge; the numbering then runs over k rows only.
    """
    p = distinct_purchases(purchases.select("purchase_id", "account_id", "currency", "stated_total"))
    top = (p.filter(upper_code("currency") == currency)
           .orderBy(F.col("stated_total").desc(), F.col("purchase_id").asc()).limit(k))
    w = Window.orderBy(F.col("stated_total").desc(), F.col("purchase_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "purchase_id",
                      "account_id", "stated_total")


def topk_global(spark: SparkSession, base: str) -> DataFrame:
    return top_purchases(Tables(spark, base).purchases)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH u AS (SELECT l.product_id, pr.category_id, sum(l.quantity) AS units
           FROM {_L} l JOIN products pr ON l.product_id = pr.product_id
           WHERE l.quantity > 0 AND pr.category_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS pos FROM u)
SELECT category_id, CAST(pos AS INTEGER) AS position, product_id, CAST(units AS BIGINT) AS units
FROM r WHERE pos <= 5
"""


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by units in each category.

    Units are summed per product before the join (the gift card on 4% of
    lines collapses map-side), so the join and the ranking see one row per
    product.
    """
    units = (distinct_lines(lines.select("purchase_id", "line_no", "product_id", "quantity"))
             .filter(F.col("quantity") > 0)
             .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    cats = products.select("product_id", "category_id").filter(F.col("category_id").isNotNull())
    ranked = units.join(cats, "product_id")
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id"))
    return (ranked.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= k)
            .select("category_id", "position", "product_id", "units"))


def topk_per_group(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_products_per_category(t.purchase_lines, t.products)


# ---------------------------------------------------------------- joins

USD_CONVERSION_SQL = f"""
SELECT purchase_id, cur AS currency, created_ts, CAST(q_rate_id AS INTEGER) AS rate_id,
       CAST(q_rate AS DOUBLE) AS usd_per_unit, CAST(stated_total AS DOUBLE) * q_rate AS usd_total
FROM {_QUOTED} q
"""


def usd_conversion(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Each purchase with the quote in effect when it was made and its USD total."""
    p = (distinct_purchases(purchases.select("purchase_id", "currency", "created_ts", "stated_total"))
         .withColumn("currency", upper_code("currency")))
    q = with_usd_quote(p, rates)
    return q.select("purchase_id", "currency", "created_ts", "rate_id", "usd_per_unit",
                    (F.col("stated_total").cast("double") * F.col("usd_per_unit")).alias("usd_total"))


def join_asof(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return usd_conversion(t.purchases, t.currency_rates)


CURRENCY_MONTH_GRID_SQL = f"""
WITH cur AS (SELECT DISTINCT upper(trim(currency)) AS currency FROM currency_rates UNION SELECT 'USD'),
m AS (SELECT CAST(x AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(x)),
p AS (SELECT upper(trim(currency)) AS currency, CAST(date_trunc('month', created_ts) AS DATE) AS month,
             count(*) AS n FROM {_P} x GROUP BY 1, 2)
SELECT cur.currency, m.month, coalesce(p.n, 0) AS purchases
FROM cur CROSS JOIN m LEFT JOIN p ON p.currency = cur.currency AND p.month = m.month
"""


def currency_month_grid(purchases: DataFrame, rates: DataFrame, first_month: str = "2025-01-01",
                        last_month: str = "2026-06-01") -> DataFrame:
    """Purchase counts on a full currency-by-month grid, zero where nothing was bought.

    The grid's months are generated per currency with ``sequence``; the
    purchase counts are aggregated first and left-joined onto it.
    """
    currencies = (rates.select(upper_code("currency").alias("currency"))
                  .unionByName(rates.sparkSession.range(1).select(F.lit(HOME_CURRENCY).alias("currency")))
                  .distinct())
    grid = currencies.withColumn("month", F.explode(F.sequence(
        F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)), F.expr("INTERVAL 1 MONTH"))))
    counts = (distinct_purchases(purchases.select("purchase_id", "currency", "created_ts"))
              .groupBy(upper_code("currency").alias("currency"),
                       F.trunc(F.to_date("created_ts"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, ["currency", "month"], "left")
            .select("currency", "month", F.coalesce("n", F.lit(0)).alias("purchases")))


def join_cross(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return currency_month_grid(t.purchases, t.currency_rates)


PURCHASE_LINE_PAIRS_SQL = f"""
SELECT coalesce(p.purchase_id, l.purchase_id) AS purchase_id, l.line_no, l.product_id,
       p.created_ts, p.status,
       CASE WHEN p.purchase_id IS NULL THEN 'line_only' WHEN l.purchase_id IS NULL THEN 'purchase_only'
            ELSE 'both' END AS match
FROM {_P} p FULL JOIN {_L} l ON p.purchase_id = l.purchase_id
"""


def purchase_line_pairs(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer pairing of purchases and their lines, with which side matched."""
    p = distinct_purchases(purchases.select("purchase_id", "created_ts", "status"))
    l = distinct_lines(lines.select("purchase_id", "line_no", "product_id"))
    j = p.join(l, p.purchase_id == l.purchase_id, "full")
    match = (F.when(p.purchase_id.isNull(), "line_only").when(l.purchase_id.isNull(), "purchase_only")
             .otherwise("both"))
    return j.select(F.coalesce(p.purchase_id, l.purchase_id).alias("purchase_id"), l.line_no,
                    l.product_id, p.created_ts, p.status, match.alias("match"))


def join_outer(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return purchase_line_pairs(t.purchases, t.purchase_lines)


CHARGEBACK_FLAGS_SQL = """
SELECT DISTINCT p.purchase_id, p.purchase_id IN (SELECT purchase_id FROM chargebacks) AS has_chargeback
FROM purchases p
"""


def chargeback_flags(purchases: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Each purchase once, flagged by whether any chargeback names it.

    The true rows are the semi join and the false rows the anti join; both
    come from one pass: a left join against the distinct disputed ids.
    """
    ids = purchases.select("purchase_id").distinct()
    disputed = chargebacks.select("purchase_id").distinct().withColumn("_hit", F.lit(True))
    return ids.join(disputed, "purchase_id", "left").select(
        "purchase_id", F.coalesce("_hit", F.lit(False)).alias("has_chargeback"))


def join_semi_anti(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chargeback_flags(t.purchases, t.chargebacks)


# ---------------------------------------------------------------- set operations

def _yearly_counts(purchases: DataFrame) -> DataFrame:
    """Per account: purchases in 2025 and in 2026 (guests left out)."""
    p = (distinct_purchases(purchases.select("purchase_id", "account_id", "created_ts"))
         .filter(F.col("account_id").isNotNull())
         .withColumn("_y", F.year("created_ts")))
    return (p.filter(F.col("_y").isin(2025, 2026)).groupBy("account_id")
            .agg(F.count(F.when(F.col("_y") == 2025, 1)).alias("c25"),
                 F.count(F.when(F.col("_y") == 2026, 1)).alias("c26")))


_YEARLY_SQL = f"""(SELECT account_id,
    count(*) FILTER (WHERE year(created_ts) = 2025) AS c25,
    count(*) FILTER (WHERE year(created_ts) = 2026) AS c26
  FROM {_P} p WHERE account_id IS NOT NULL GROUP BY 1)"""

BUYER_UNION_SQL = f"""
SELECT account_id, CAST((c25 > 0)::INT + (c26 > 0)::INT AS INTEGER) AS multiplicity
FROM {_YEARLY_SQL} y WHERE c25 > 0 OR c26 > 0
"""

BUYER_INTERSECTION_SQL = f"""
SELECT account_id, least(c25, c26) AS common FROM {_YEARLY_SQL} y WHERE c25 > 0 AND c26 > 0
"""

BUYER_DIFFERENCE_SQL = f"""
SELECT account_id, c25 - c26 AS excess, c26 = 0 AS lapsed FROM {_YEARLY_SQL} y WHERE c25 > c26
"""


def buyer_union(purchases: DataFrame) -> DataFrame:
    """Accounts buying in 2025 or 2026; multiplicity in the bag union of the two sets."""
    c = _yearly_counts(purchases)
    return c.select("account_id", ((F.col("c25") > 0).cast("int") + (F.col("c26") > 0).cast("int"))
                    .alias("multiplicity"))


def buyer_intersection(purchases: DataFrame) -> DataFrame:
    """Accounts buying in both years; multiplicity in the bag intersection."""
    c = _yearly_counts(purchases).filter((F.col("c25") > 0) & (F.col("c26") > 0))
    return c.select("account_id", F.least("c25", "c26").alias("common"))


def buyer_difference(purchases: DataFrame) -> DataFrame:
    """Bag difference 2025 minus 2026; lapsed marks the set difference (no 2026 purchase)."""
    c = _yearly_counts(purchases).filter(F.col("c25") > F.col("c26"))
    return c.select("account_id", (F.col("c25") - F.col("c26")).alias("excess"),
                    (F.col("c26") == 0).alias("lapsed"))


def set_union(spark: SparkSession, base: str) -> DataFrame:
    return buyer_union(Tables(spark, base).purchases)


def set_intersect(spark: SparkSession, base: str) -> DataFrame:
    return buyer_intersection(Tables(spark, base).purchases)


def set_except(spark: SparkSession, base: str) -> DataFrame:
    return buyer_difference(Tables(spark, base).purchases)


# ---------------------------------------------------------------- filters

ABOVE_AVERAGE_SQL = f"""
WITH p AS (SELECT purchase_id, account_id, upper(trim(currency)) AS currency, stated_total
           FROM {_P} x WHERE account_id IS NOT NULL AND currency IS NOT NULL),
a AS (SELECT account_id, currency, avg(stated_total) AS m, sum(stated_total) AS s, count(*) AS n
      FROM p GROUP BY 1, 2)
SELECT p.purchase_id, p.account_id, p.currency, p.stated_total,
       CAST(round(a.s / a.n, 6) AS DECIMAL(20,6)) AS account_avg
FROM p JOIN a USING (account_id, currency) WHERE p.stated_total * a.n > a.s
"""


def above_account_average(purchases: DataFrame) -> DataFrame:
    """Purchases priced strictly above their account's mean in the same currency.

    The mean per (account, currency) is an aggregate joined back (with
    adaptive skew-join splitting for a busy account); the comparison is exact:
    total x count > sum.
    """
    p = (distinct_purchases(purchases.select("purchase_id", "account_id", "currency", "stated_total"))
         .withColumn("currency", upper_code("currency"))
         .filter(F.col("account_id").isNotNull() & F.col("currency").isNotNull()))
    means = p.groupBy("account_id", "currency").agg(F.sum("stated_total").alias("_s"),
                                                    F.count(F.lit(1)).alias("_n"))
    j = p.join(means, ["account_id", "currency"])
    return (j.filter(F.col("stated_total") * F.col("_n") > F.col("_s"))
            .select("purchase_id", "account_id", "currency", "stated_total",
                    F.round(F.col("_s") / F.col("_n"), 6).cast("decimal(20,6)").alias("account_avg")))


def filter_subquery(spark: SparkSession, base: str) -> DataFrame:
    return above_account_average(Tables(spark, base).purchases)


# ---------------------------------------------------------------- scalar functions

PURCHASE_CALENDAR_SQL = f"""
SELECT purchase_id, CAST(created_ts AS DATE) AS created_date,
       CAST(date_trunc('week', created_ts) AS DATE) AS week_start,
       CAST(date_trunc('month', created_ts) AS DATE) AS month_start,
       CAST(quarter(created_ts) AS INTEGER) AS quarter, CAST(isodow(created_ts) AS INTEGER) AS iso_dow,
       CAST(CAST(created_ts AS DATE) + INTERVAL 1 MONTH AS DATE) AS next_month_same_day,
       CAST(trunc((epoch_us(ingested_ts) - epoch_us(created_ts)) / 86400000000.0) AS INTEGER) AS delay_days,
       ingested_ts > created_ts + INTERVAL 24 HOUR AS late
FROM {_P} p
"""


def purchase_calendar(purchases: DataFrame) -> DataFrame:
    """Calendar fields of each purchase and how long it took to be ingested."""
    p = distinct_purchases(purchases.select("purchase_id", "created_ts", "ingested_ts"))
    d = F.to_date("created_ts")
    delay_us = F.unix_micros(F.col("ingested_ts").cast("timestamp")) - F.unix_micros(
        F.col("created_ts").cast("timestamp"))
    return p.select(
        "purchase_id", d.alias("created_date"),
        F.date_trunc("week", "created_ts").cast("date").alias("week_start"),
        F.trunc(d, "month").alias("month_start"), F.quarter(d).alias("quarter"),
        (F.weekday(d) + 1).alias("iso_dow"), F.add_months(d, 1).alias("next_month_same_day"),
        (delay_us / F.lit(86_400_000_000)).cast("int").alias("delay_days"),
        (F.col("ingested_ts") > F.col("created_ts") + F.expr("INTERVAL 24 HOURS")).alias("late"))


def fn_date(spark: SparkSession, base: str) -> DataFrame:
    return purchase_calendar(Tables(spark, base).purchases)


LINE_MEASURES_SQL = """
SELECT purchase_id, line_no, CAST(round(unit_price, 1) AS DECIMAL(12,1)) AS price_1dp,
       CASE WHEN unit_price > 0 THEN ln(CAST(unit_price AS DOUBLE)) END AS log_price,
       CASE WHEN quantity >= 0 THEN sqrt(quantity) END AS sqrt_qty,
       CAST(CASE WHEN unit_price IS NULL THEN NULL WHEN unit_price < 0 THEN 0 WHEN unit_price >= 500 THEN 11
            ELSE floor(unit_price / 50) + 1 END AS INTEGER) AS price_bucket
FROM purchase_lines
"""


def line_measures(lines: DataFrame) -> DataFrame:
    """Rounded, logged and bucketed measures of every line (copies included)."""
    price = F.col("unit_price")
    return lines.select(
        "purchase_id", "line_no", F.round(price, 1).cast("decimal(12,1)").alias("price_1dp"),
        F.when(price > 0, F.ln(price.cast("double"))).alias("log_price"),
        F.when(F.col("quantity") >= 0, F.sqrt(F.col("quantity").cast("double"))).alias("sqrt_qty"),
        F.width_bucket(price.cast("double"), F.lit(0.0), F.lit(500.0), F.lit(10)).cast("int")
        .alias("price_bucket"))


def fn_math(spark: SparkSession, base: str) -> DataFrame:
    return line_measures(Tables(spark, base).purchase_lines)


LINE_AMOUNTS_SQL = """
SELECT purchase_id, line_no, product_id, quantity,
       CAST(quantity * unit_price AS DECIMAL(23,2)) AS gross,
       CASE WHEN unit_price IS NOT NULL THEN CAST(coalesce(discount, 0) AS DECIMAL(4,3)) END AS discount_eff,
       CAST(quantity * unit_price * (1 - coalesce(discount, 0)) AS DECIMAL(38,5)) AS net,
       quantity < 0 AS is_return,
       CASE WHEN unit_price IS NULL THEN NULL
            WHEN quantity * unit_price * (1 - coalesce(discount, 0)) < 20 THEN 'small'
            WHEN quantity * unit_price * (1 - coalesce(discount, 0)) < 200 THEN 'medium'
            ELSE 'large' END AS size_band
FROM purchase_lines
"""


def line_amounts(lines: DataFrame) -> DataFrame:
    """Gross, effective discount, exact net, return flag and size band of every line."""
    priced = F.col("unit_price").isNotNull()
    gross = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(23,2)")
    disc = F.when(priced, F.coalesce("discount", F.lit(0).cast("decimal(4,3)")).cast("decimal(4,3)"))
    net = line_value()
    band = (F.when(net.isNull(), F.lit(None)).when(net < 20, "small").when(net < 200, "medium")
            .otherwise("large"))
    return lines.select("purchase_id", "line_no", "product_id", "quantity", gross.alias("gross"),
                        disc.alias("discount_eff"), net.alias("net"),
                        (F.col("quantity") < 0).alias("is_return"), band.alias("size_band"))


def project_derive(spark: SparkSession, base: str) -> DataFrame:
    return line_amounts(Tables(spark, base).purchase_lines)


WEIGHTED_DISCOUNT_SQL = f"""
SELECT purchase_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * CAST(coalesce(discount, 0) AS DOUBLE)) / sum(quantity) AS weighted_discount
FROM {_L} l WHERE quantity > 0 GROUP BY 1
"""


def weighted_discount_by_purchase(lines: pd.DataFrame) -> pd.DataFrame:
    """A caller-style aggregate over whole purchases: quantity-weighted mean discount.

    Receives many complete purchases at once and aggregates them with one
    vectorized pandas ``groupby``.
    """
    q = lines["quantity"].astype("float64")
    d = lines["discount"].astype("float64").fillna(0.0)
    g = lines.assign(_qd=q * d, _q=q).groupby("purchase_id", sort=False)
    out = g.agg(lines=("line_no", "size"), units=("quantity", "sum"), _qd=("_qd", "sum"),
                _q=("_q", "sum")).reset_index()
    out["weighted_discount"] = out["_qd"] / out["_q"]
    return out[["purchase_id", "lines", "units", "weighted_discount"]].astype(
        {"lines": "int64", "units": "int64"})


WEIGHTED_DISCOUNT_SCHEMA = "purchase_id long, lines long, units long, weighted_discount double"


def weighted_discounts(lines: DataFrame, aggregate=weighted_discount_by_purchase) -> DataFrame:
    """Quantity-weighted mean discount per purchase through a caller-supplied pandas aggregate.

    The aggregate runs on Arrow batches holding many whole purchases (see
    :func:`shoplake.operators.grouped.pandas_group_aggregate`), not once per
    purchase.
    """
    l = (distinct_lines(lines.select("purchase_id", "line_no", "quantity", "discount"))
         .filter(F.col("quantity") > 0))
    return pandas_group_aggregate(l, ["purchase_id"], aggregate, WEIGHTED_DISCOUNT_SCHEMA)


def udf_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return weighted_discounts(Tables(spark, base).purchase_lines)


# ---------------------------------------------------------------- reconciliation and revenue

TOTAL_MISMATCH_SQL = f"""
WITH l AS (SELECT purchase_id,
                  round(sum(coalesce(quantity * unit_price * (1 - coalesce(discount, 0)), 0)), 2) AS c,
                  bool_or(unit_price IS NULL) AS has_null_price
           FROM {_L} x GROUP BY 1),
p AS (SELECT DISTINCT purchase_id, stated_total FROM purchases)
SELECT p.purchase_id, p.stated_total, CAST(coalesce(l.c, 0) AS DECIMAL(38,2)) AS computed_total,
       CAST(p.stated_total - coalesce(l.c, 0) AS DECIMAL(38,2)) AS difference,
       coalesce(l.has_null_price, false) AS has_null_price
FROM p LEFT JOIN l USING (purchase_id) WHERE p.stated_total <> coalesce(l.c, 0)
"""


def total_mismatches(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Purchases whose stated total differs from the cent-rounded sum of their lines."""
    l = (distinct_lines(lines.select("purchase_id", "line_no", "quantity", "unit_price", "discount"))
         .groupBy("purchase_id")
         .agg(F.sum(F.coalesce(line_value(), F.lit(0))).alias("_sum"),
              F.max(F.col("unit_price").isNull()).alias("has_null_price")))
    p = distinct_purchases(purchases.select("purchase_id", "stated_total"))
    computed = F.round(F.coalesce("_sum", F.lit(0)), 2).cast("decimal(38,2)")
    j = p.join(l, "purchase_id", "left").withColumn("computed_total", computed)
    return (j.filter(F.col("stated_total") != F.col("computed_total"))
            .select("purchase_id", "stated_total", "computed_total",
                    (F.col("stated_total") - F.col("computed_total")).cast("decimal(38,2)").alias("difference"),
                    F.coalesce("has_null_price", F.lit(False)).alias("has_null_price")))


def purchase_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return total_mismatches(t.purchases, t.purchase_lines)


def booked_usd(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Booked purchases with their USD value (null when no quote or currency)."""
    p = booked_purchases(purchases)
    q = with_usd_quote(p, rates)
    return q.withColumn("usd", F.col("stated_total").cast("double") * F.col("usd_per_unit"))


_BOOKED_USD = f"""(SELECT *, CAST(stated_total AS DOUBLE) * q_rate AS usd, lower(trim(status)) AS st
  FROM {_QUOTED} q WHERE lower(trim(status)) NOT IN ('cancelled', 'refunded'))"""

DAILY_USD_REVENUE_SQL = f"""
SELECT CAST(created_ts AS DATE) AS order_date, coalesce(upper(trim(ship_country)), 'UNKNOWN') AS ship_country,
       count(*) AS purchases, coalesce(sum(usd), 0) AS revenue_usd,
       count(*) FILTER (WHERE usd IS NULL) AS unconverted
FROM {_BOOKED_USD} b GROUP BY 1, 2
"""


def daily_usd_revenue(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Booked revenue in USD per day and ship country, with unconvertible purchases counted."""
    b = booked_usd(purchases, rates)
    return b.groupBy(F.to_date("created_ts").alias("order_date"),
                     F.coalesce("ship_country", F.lit("UNKNOWN")).alias("ship_country")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue_usd"),
        F.count(F.when(F.col("usd").isNull(), 1)).alias("unconverted"))


def revenue_usd_daily(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_usd_revenue(t.purchases, t.currency_rates)


ACCOUNT_VALUE_SQL = f"""
WITH b AS {_BOOKED_USD},
cb AS (SELECT c.purchase_id, count(*) AS n, sum(CAST(c.amount AS DOUBLE) * b.q_rate) AS usd
       FROM chargebacks c JOIN b ON c.purchase_id = b.purchase_id GROUP BY 1)
SELECT b.account_id, min(b.created_ts) AS first_purchase_ts, max(b.created_ts) AS last_purchase_ts,
       count(*) AS purchases, coalesce(sum(b.usd), 0) AS revenue_usd,
       CAST(coalesce(sum(cb.n), 0) AS BIGINT) AS chargebacks, coalesce(sum(cb.usd), 0) AS chargeback_usd,
       coalesce(sum(b.usd), 0) - coalesce(sum(cb.usd), 0) AS net_usd
FROM b JOIN accounts a ON a.account_id = b.account_id LEFT JOIN cb ON cb.purchase_id = b.purchase_id
GROUP BY b.account_id
"""


def account_value(purchases: DataFrame, rates: DataFrame, chargebacks: DataFrame,
                  accounts: DataFrame) -> DataFrame:
    """Lifetime booked purchases, USD revenue and chargebacks of every buying account.

    Chargebacks are summed per purchase before meeting the purchases, and
    purchases per account only after that, so no join ever sees a whole
    account's rows at once.
    """
    b = booked_usd(purchases, rates).select("purchase_id", "account_id", "created_ts", "usd",
                                            "usd_per_unit")
    cb = chargebacks.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("_cbn"),
                                                F.sum("amount").alias("_cba"))
    j = b.join(cb, "purchase_id", "left").withColumn(
        "_cbusd", F.col("_cba").cast("double") * F.col("usd_per_unit"))
    per_account = j.groupBy("account_id").agg(
        F.min("created_ts").alias("first_purchase_ts"), F.max("created_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue_usd"),
        F.coalesce(F.sum("_cbn"), F.lit(0)).cast("bigint").alias("chargebacks"),
        F.coalesce(F.sum("_cbusd"), F.lit(0.0)).alias("chargeback_usd"))
    known = accounts.select("account_id")
    return (per_account.join(known, "account_id", "left_semi")
            .withColumn("net_usd", F.col("revenue_usd") - F.col("chargeback_usd")))


def account_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return account_value(t.purchases, t.currency_rates, t.chargebacks, t.accounts)


RFM_SQL = f"""
WITH b AS (SELECT * FROM {_BOOKED_USD} x WHERE account_id IS NOT NULL AND usd IS NOT NULL),
a AS (SELECT account_id, CAST(DATE '2026-07-01' - CAST(max(created_ts) AS DATE) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(usd) AS monetary FROM b GROUP BY 1)
SELECT account_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, account_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, account_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, account_id) AS INTEGER) AS m_score
FROM a
"""


def global_ntile(df: DataFrame, order: list, tiles: int, out: str) -> DataFrame:
    """``ntile`` over the whole table without moving every row to one task.

    Each row's global position comes from range-partitioned positions (see
    :func:`shoplake.operators.ranking.positions`) with no grouping key.
    """
    placed = positions(df, [], order, "_pos", "_total")
    return placed.withColumn(out, ntile_of(F.col("_pos"), F.col("_total"), tiles)).drop("_pos", "_total")


def rfm(purchases: DataFrame, rates: DataFrame, as_of: str = "2026-07-01") -> DataFrame:
    """Recency, frequency and monetary value per buying account, each scored 1 to 5."""
    b = booked_usd(purchases, rates).filter(F.col("account_id").isNotNull() & F.col("usd").isNotNull())
    a = b.groupBy("account_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.to_date(F.max("created_ts"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), F.sum("usd").alias("monetary"))
    a = global_ntile(a, [F.col("recency_days").desc(), F.col("account_id").asc()], 5, "r_score")
    a = global_ntile(a, [F.col("frequency").asc(), F.col("account_id").asc()], 5, "f_score")
    a = global_ntile(a, [F.col("monetary").asc(), F.col("account_id").asc()], 5, "m_score")
    return a.select("account_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                    "m_score")


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rfm(t.purchases, t.currency_rates)


CHARGEBACK_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT purchase_id, channel, CAST(date_trunc('month', created_ts) AS DATE) AS month FROM purchases),
c AS (SELECT purchase_id, bool_or(reason_code = 'fraud') AS fraud FROM chargebacks GROUP BY 1)
SELECT channel, month, count(*) AS purchases, count(c.purchase_id) AS disputed,
       count(*) FILTER (WHERE c.fraud) AS fraud,
       count(c.purchase_id) / count(*) AS dispute_rate,
       (count(*) FILTER (WHERE c.fraud)) / count(*) AS fraud_rate
FROM p LEFT JOIN c USING (purchase_id) GROUP BY 1, 2
"""


def chargeback_rates(purchases: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Monthly dispute and fraud rates of purchases per sales channel."""
    p = distinct_purchases(purchases.select("purchase_id", "channel", "created_ts"))
    c = chargebacks.groupBy("purchase_id").agg(
        F.max(F.col("reason_code") == "fraud").alias("_fraud"))
    j = p.join(c, "purchase_id", "left")
    return (j.groupBy("channel", F.trunc(F.to_date("created_ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count("_fraud").alias("disputed"),
                 F.count(F.when(F.col("_fraud"), 1)).alias("fraud"))
            .withColumn("dispute_rate", F.col("disputed") / F.col("purchases"))
            .withColumn("fraud_rate", F.col("fraud") / F.col("purchases")))


def chargeback_rate_by_channel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return chargeback_rates(t.purchases, t.chargebacks)


COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT account_id, CAST(date_trunc('month', signup_ts) AS DATE) AS cohort FROM accounts),
sz AS (SELECT cohort, count(*) AS n FROM a GROUP BY 1),
g AS (SELECT cohort, CAST(m AS INTEGER) AS months_since, n FROM sz,
      range(0, CAST(datediff('month', cohort, DATE '2026-06-01') + 1 AS BIGINT)) t(m)),
p AS (SELECT DISTINCT a.cohort, p.account_id,
             CAST(datediff('month', a.cohort, CAST(date_trunc('month', p.created_ts) AS DATE)) AS INTEGER) AS ms
      FROM {_P} p JOIN a ON p.account_id = a.account_id),
act AS (SELECT cohort, ms, count(*) AS active FROM p GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, g.months_since, g.n AS cohort_size, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / g.n AS retention
FROM g LEFT JOIN act ON act.cohort = g.cohort AND act.ms = g.months_since
"""


def cohort_retention_table(accounts: DataFrame, purchases: DataFrame,
                           last_month: str = "2026-06-01") -> DataFrame:
    """Share of each signup-month cohort that bought in each later month."""
    a = accounts.select("account_id", F.trunc(F.to_date("signup_ts"), "month").alias("cohort_month"))
    sizes = a.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    end = F.to_date(F.lit(last_month))
    span = F.months_between(end, F.col("cohort_month")).cast("int")
    grid = (sizes.filter(span >= 0)
            .withColumn("months_since", F.explode(F.sequence(F.lit(0), span))))
    p = distinct_purchases(purchases.select("purchase_id", "account_id", "created_ts"))
    bought = (p.join(a, "account_id")
              .select("cohort_month", "account_id",
                      F.months_between(F.trunc(F.to_date("created_ts"), "month"), F.col("cohort_month"))
                      .cast("int").alias("months_since"))
              .distinct()
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active")))
    j = grid.join(bought, ["cohort_month", "months_since"], "left")
    return j.select("cohort_month", F.col("months_since").cast("int"), "cohort_size",
                    F.coalesce("active", F.lit(0)).alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cohort_retention_table(t.accounts, t.purchases)


BASKET_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT l.purchase_id, l.product_id FROM {_L} l
           WHERE l.quantity > 0 AND l.purchase_id IN (SELECT purchase_id FROM purchases)),
n AS (SELECT count(DISTINCT purchase_id) AS n FROM l),
c AS (SELECT product_id, count(*) AS cnt FROM l GROUP BY 1),
pr AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS purchases
       FROM l a JOIN l b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id
       GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT product_a, product_b, purchases, purchases / n.n AS support, purchases / ca.cnt AS confidence,
       (purchases / n.n) / ((ca.cnt / n.n) * (cb.cnt / n.n)) AS lift
FROM pr, n, c ca, c cb WHERE ca.product_id = product_a AND cb.product_id = product_b
"""


def basket_pair_stats(lines: DataFrame, purchases: DataFrame, min_support: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_support`` purchases.

    Products held by fewer than ``min_support`` purchases cannot be in a
    frequent pair, so they are dropped before pairs are formed (the usual
    a-priori cut); pairs are then formed within each basket only.
    """
    ids = distinct_purchases(purchases.select("purchase_id")).select("purchase_id")
    held = (distinct_lines(lines.select("purchase_id", "line_no", "product_id", "quantity"))
            .filter(F.col("quantity") > 0)
            .join(ids, "purchase_id", "left_semi")
            .select("purchase_id", "product_id").distinct())
    n_baskets = held.agg(F.count_distinct("purchase_id")).scalar()
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_x"))
    frequent = held.join(counts.filter(F.col("n_x") >= min_support), "product_id", "left_semi")
    a = frequent.select("purchase_id", F.col("product_id").alias("product_a"))
    b = frequent.select("purchase_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "purchase_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("purchases"))
             .filter(F.col("purchases") >= min_support))
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("n_x").alias("n_a"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("n_x").alias("n_b"))
    j = pairs.join(ca, "product_a").join(cb, "product_b")
    support = F.col("purchases") / n_baskets
    return j.select("product_a", "product_b", "purchases", support.alias("support"),
                    (F.col("purchases") / F.col("n_a")).alias("confidence"),
                    (support / ((F.col("n_a") / n_baskets) * (F.col("n_b") / n_baskets))).alias("lift"))


def basket_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return basket_pair_stats(t.purchase_lines, t.purchases)
