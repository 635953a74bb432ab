"""Merchandising reports: how promotions perform and which categories come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.cleaning import empty_to_null, lower_code, upper_code
from shoplake.operators.sequence import neighbors
from shoplake.plans.common import booked_purchases, distinct_lines, distinct_purchases, with_usd_quote
from shoplake.sources.tables import Tables

# Purchases without a coupon are reported under this code.
NO_COUPON = "NONE"

_QUOTED_BOOKED = """(SELECT p.*, upper(trim(p.currency)) AS cur,
        CASE WHEN upper(trim(p.currency)) = 'USD' THEN 1.0 ELSE
          (SELECT arg_max(usd_per_unit, (effective_ts, rate_id)) FROM currency_rates r
           WHERE upper(trim(r.currency)) = upper(trim(p.currency)) AND r.effective_ts <= p.created_ts) END AS q_rate
   FROM (SELECT DISTINCT * FROM purchases) p
   WHERE lower(trim(p.status)) NOT IN ('cancelled', 'refunded'))"""

COUPON_EFFECTIVENESS_SQL = f"""
WITH b AS (SELECT purchase_id, account_id, created_ts,
                  coalesce(nullif(upper(trim(coupon_code)), ''), 'NONE') AS coupon_code,
                  CAST(stated_total AS DOUBLE) * q_rate AS usd FROM {_QUOTED_BOOKED} q),
n AS (SELECT *, lead(created_ts) OVER (PARTITION BY account_id ORDER BY created_ts, purchase_id) AS next_ts
      FROM b WHERE account_id IS NOT NULL),
f AS (SELECT coupon_code, account_id, arg_min(next_ts, (created_ts, purchase_id)) AS next_ts,
             min(created_ts) AS first_ts
      FROM n GROUP BY 1, 2),
r AS (SELECT coupon_code, count(*) AS accounts,
             count(*) FILTER (WHERE next_ts <= first_ts + INTERVAL 90 DAY) AS repeaters FROM f GROUP BY 1),
t AS (SELECT coupon_code, count(*) AS purchases, coalesce(sum(usd), 0) AS revenue_usd,
             avg(usd) AS avg_order_usd FROM b GROUP BY 1)
SELECT t.coupon_code, t.purchases, coalesce(r.accounts, 0) AS accounts, t.revenue_usd, t.avg_order_usd,
       CASE WHEN coalesce(r.accounts, 0) > 0 THEN r.repeaters / r.accounts END AS repeat_rate
FROM t LEFT JOIN r USING (coupon_code)
"""


def coupon_effectiveness(purchases: DataFrame, rates: DataFrame, repeat_days: int = 90) -> DataFrame:
    """Booked revenue, order value and repeat buying per normalized coupon code.

    Per coupon: booked purchases, distinct buying accounts, USD revenue and
    mean order value (purchases without a quote add nothing), and
    repeat_rate = share of those accounts whose next booked purchase after
    their first purchase with the coupon comes within ``repeat_days``.
    """
    b = with_usd_quote(booked_purchases(purchases), rates).select(
        "purchase_id", "account_id", "created_ts",
        F.coalesce(empty_to_null(upper_code("coupon_code")), F.lit(NO_COUPON)).alias("coupon_code"),
        (F.col("stated_total").cast("double") * F.col("usd_per_unit")).alias("usd"))
    totals = b.groupBy("coupon_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue_usd"),
        F.avg("usd").alias("avg_order_usd"))
    # The account's next purchase after each purchase, skew-safe for busy accounts.
    nxt = neighbors(b.filter(F.col("account_id").isNotNull()), "account_id", "created_ts",
                    "purchase_id", [])
    first = nxt.groupBy("coupon_code", "account_id").agg(
        F.min("created_ts").alias("first_ts"),
        F.min_by("next_created_ts", F.struct("created_ts", "purchase_id")).alias("next_ts"))
    soon = F.col("next_ts") <= F.col("first_ts") + F.expr(f"INTERVAL {int(repeat_days)} DAYS")
    repeat = first.groupBy("coupon_code").agg(F.count(F.lit(1)).alias("accounts"),
                                              F.count(F.when(soon, 1)).alias("_repeaters"))
    j = totals.join(repeat, "coupon_code", "left")
    accounts = F.coalesce("accounts", F.lit(0))
    return j.select("coupon_code", "purchases", accounts.alias("accounts"), "revenue_usd",
                    "avg_order_usd",
                    F.when(accounts > 0, F.col("_repeaters") / F.col("accounts")).alias("repeat_rate"))


def coupon_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return coupon_effectiveness(t.purchases, t.currency_rates)


RETURN_RATES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
p AS (SELECT DISTINCT purchase_id, created_ts, lower(trim(status)) AS status FROM purchases),
j AS (SELECT pr.category_id, CAST(date_trunc('month', p.created_ts) AS DATE) AS month, l.quantity, p.status
      FROM l JOIN p USING (purchase_id) JOIN products pr USING (product_id)
      WHERE pr.category_id IS NOT NULL AND p.status <> 'cancelled')
SELECT category_id, month,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0 AND status = 'refunded'), 0) AS BIGINT)
         AS units_refunded,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_returned,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) > 0 THEN
         (coalesce(sum(quantity) FILTER (WHERE quantity > 0 AND status = 'refunded'), 0)
          + coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0))
         / sum(quantity) FILTER (WHERE quantity > 0) END AS return_rate
FROM j GROUP BY 1, 2
"""


def return_rates(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold, refunded and returned per category and month of purchase.

    Cancelled purchases are left out.  Units come back either with a refund
    of the whole purchase (status refunded) or as return lines (negative
    quantities); return_rate relates both to units sold, null when none sold.
    Lines are summed per (product, month) before the catalog join.
    """
    p = distinct_purchases(purchases.select("purchase_id", "created_ts", "status")).select(
        "purchase_id", F.trunc(F.to_date("created_ts"), "month").alias("month"),
        lower_code("status").alias("status")).filter(F.col("status") != "cancelled")
    q = F.col("quantity")
    per_product = (distinct_lines(lines.select("purchase_id", "line_no", "product_id", "quantity"))
                   .join(p, "purchase_id")
                   .groupBy("product_id", "month").agg(
                       F.sum(F.when(q > 0, q)).alias("sold"),
                       F.sum(F.when((q > 0) & (F.col("status") == "refunded"), q)).alias("refunded"),
                       F.sum(F.when(q < 0, -q)).alias("returned")))
    cats = products.select("product_id", "category_id").filter(F.col("category_id").isNotNull())
    per_cat = (per_product.join(cats, "product_id").groupBy("category_id", "month").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("bigint").alias("units_refunded"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("units_returned")))
    rate = (F.col("units_refunded") + F.col("units_returned")) / F.col("units_sold")
    return per_cat.withColumn("return_rate", F.when(F.col("units_sold") > 0, rate))


def return_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return return_rates(t.purchase_lines, t.purchases, t.products)
