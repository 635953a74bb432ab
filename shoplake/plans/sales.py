"""The sales fact table: purchase lines with what was true when they were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.cleaning import lower_code, upper_code
from shoplake.operators.asof import asof_bucketed
from shoplake.operators.keys import bounded_broadcast
from shoplake.plans.accounts import ACCOUNT_HISTORY_SQL, account_events
from shoplake.plans.catalog import category_paths
from shoplake.plans.common import distinct_purchases, with_usd_quote
from shoplake.plans.ingest import CHECKED_LINES_SQL, check_lines
from shoplake.sources.tables import Tables
from shoplake.sources.warehouse import table_location

FACT_COLUMNS = ("purchase_id", "line_no", "order_date", "status", "channel", "account_id", "version_seq", "segment",
                "country_code", "product_id", "root_category_id", "quantity", "net_amount", "usd_amount")
# Longer than any history: a version holds until the next one, however old it is.
ANY_AGE_SECONDS = 10_000_000_000

LINE_FACTS_SQL = f"""
WITH RECURSIVE l AS (SELECT * FROM ({CHECKED_LINES_SQL}) x WHERE reason IS NULL),
p AS (SELECT DISTINCT * FROM purchases),
h AS ({ACCOUNT_HISTORY_SQL}),
up AS (SELECT category_id, category_id AS above, parent_id FROM categories
       UNION SELECT up.category_id, c.category_id, c.parent_id FROM up JOIN categories c ON c.category_id = up.parent_id),
root AS (SELECT category_id, above AS root_category_id FROM up WHERE parent_id IS NULL),
sold AS (
  SELECT p.*, upper(trim(p.currency)) AS cur,
         (SELECT arg_max(usd_per_unit, (effective_ts, rate_id)) FROM currency_rates r
          WHERE r.currency = upper(trim(p.currency)) AND r.effective_ts <= p.created_ts) AS quote
  FROM p)
SELECT l.purchase_id, l.line_no, CAST(s.created_ts AS DATE) AS order_date, lower(trim(s.status)) AS status, s.channel,
       s.account_id, h.version_seq, h.segment, upper(trim(h.country_code)) AS country_code, l.product_id,
       root.root_category_id, l.quantity, l.net_amount,
       l.net_amount * CASE WHEN s.cur = 'USD' THEN 1.0::DOUBLE ELSE s.quote END AS usd_amount
FROM l JOIN sold s USING (purchase_id)
LEFT JOIN h ON h.account_id = s.account_id AND h.valid_from <= s.created_ts
           AND (h.valid_to IS NULL OR h.valid_to > s.created_ts)
LEFT JOIN products d ON d.product_id = l.product_id
LEFT JOIN root ON root.category_id = d.category_id
"""


def buyers_then(purchases: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Version, segment and country of each purchase's account when it was made.

    One row per purchase with an account; the three are null before the first known
    version and while the account is deleted.  Purchases look up the latest event of their
    account day by day, so neither a busy account nor one with a long history meets in one task.
    """
    bought = (purchases.filter(F.col("account_id").isNotNull())
              .select("purchase_id", "account_id", F.col("created_ts").alias("ts"),
                      F.col("purchase_id").alias("version_seq")))
    known = asof_bucketed(bought, account_events(accounts, changes), "account_id", "ts", "version_seq",
                          ANY_AGE_SECONDS, ["version_seq", "op", "segment", "country_code"])
    there = F.col("ref_op") != "D"
    return known.select("purchase_id", F.when(there, F.col("ref_version_seq")).alias("version_seq"),
                        F.when(there, F.col("ref_segment")).alias("segment"),
                        F.when(there, upper_code("ref_country_code")).alias("country_code"))


def top_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The parentless category above each product's own; products without one are left out."""
    tops = categories.filter(F.col("parent_id").isNull()).select(F.col("category_id").alias("ancestor"))
    roots = (category_paths(categories).join(tops, "ancestor", "left_semi")
             .select("category_id", F.col("ancestor").alias("root_category_id")))
    return products.select("product_id", "category_id").join(F.broadcast(roots), "category_id").drop("category_id")


def line_facts(purchases: DataFrame, lines: DataFrame, accounts: DataFrame, changes: DataFrame,
               products: DataFrame, categories: DataFrame, rates: DataFrame) -> DataFrame:
    """Every good purchase line with its buyer, top category and USD amount at the time of sale.

    Facts don't change afterwards: later account changes and quotes never reach them.
    Guests, unknown products and purchases without a quote keep their lines, with nulls.
    """
    bought = distinct_purchases(purchases).select(
        "purchase_id", "account_id", "created_ts", "channel", lower_code("status").alias("status"),
        upper_code("currency").alias("currency"))
    sold = (with_usd_quote(bought, rates).join(buyers_then(bought, accounts, changes), "purchase_id", "left")
            .withColumn("order_date", F.to_date("created_ts")))
    good = check_lines(lines, purchases).filter(F.col("reason").isNull())
    return (good.join(sold, "purchase_id")
            .join(bounded_broadcast(top_categories(products, categories)), "product_id", "left")
            .withColumn("usd_amount", F.col("net_amount").cast("double") * F.col("usd_per_unit"))
            .select(*FACT_COLUMNS))


def write_line_facts(facts: DataFrame, target: str) -> DataFrame:
    """Write the fact table by order month; a busy month is split over several tasks."""
    (facts.withColumn("order_month", F.date_format("order_date", "yyyy-MM")).hint("rebalance", "order_month")
     .write.mode("overwrite").partitionBy("order_month").parquet(target))
    return facts.sparkSession.read.parquet(target).select(*FACT_COLUMNS)


def purchase_line_facts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base, declared=True)
    facts = line_facts(t.purchases, t.purchase_lines, t.accounts, t.account_changes, t.products, t.categories,
                       t.currency_rates)
    return write_line_facts(facts, table_location(spark, base, "purchase_line_facts"))
