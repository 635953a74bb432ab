"""What shoppers look for and what they leave behind: search conversion and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.cleaning import fold_text, number_or_null
from shoplake.operators.keys import bounded_broadcast
from shoplake.operators.sequence import sessionize
from shoplake.plans.common import events_once
from shoplake.sources.tables import Tables

ABANDONED_CARTS_SQL = """
WITH e AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1),
p AS (SELECT account_id, max(created_ts) AS emptied FROM purchases GROUP BY 1)
SELECT e.account_id, e.product_id, count(*) AS adds, min(event_ts) AS first_added_ts, max(event_ts) AS last_added_ts,
       max_by(CASE WHEN isnan(value) THEN [NULL] ELSE [value] END, (event_ts, event_id))[1] AS price
FROM e LEFT JOIN p ON p.account_id = e.account_id
WHERE lower(trim(event_type)) = 'add_to_cart' AND e.account_id IS NOT NULL AND product_id IS NOT NULL
  AND event_ts IS NOT NULL AND (p.emptied IS NULL OR event_ts > p.emptied)
GROUP BY 1, 2
"""


def abandoned_cart_items(app_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Products that each account has put in its cart since its last purchase, with the last price seen.

    Any purchase empties the cart, whatever was bought and whatever became of it.
    """
    added = (events_once(app_events, ["event_type", "event_ts", "account_id", "product_id", "value"])
             .filter((F.col("event_type") == "add_to_cart") & F.col("account_id").isNotNull()
                     & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull()))
    emptied = (purchases.filter(F.col("account_id").isNotNull()).groupBy("account_id")
               .agg(F.max("created_ts").alias("emptied_ts")))
    return (added.join(bounded_broadcast(emptied), "account_id", "left")
            .filter(F.col("emptied_ts").isNull() | (F.col("event_ts") > F.col("emptied_ts")))
            .groupBy("account_id", "product_id")
            .agg(F.count(F.lit(1)).alias("adds"), F.min("event_ts").alias("first_added_ts"),
                 F.max("event_ts").alias("last_added_ts"),
                 F.max_by(number_or_null("value"), F.struct("event_ts", "event_id")).alias("price")))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return abandoned_cart_items(t.app_events, t.purchases)


def search_conversion(app_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per term and week: device sessions that searched for it, and those that bought afterwards.

    A session counts once per term, in the week in which it began.  It converts if a
    purchase event follows its first search for the term.  Sessions are numbered day by day
    (see :func:`sessionize`) and then shrink to one row per thing searched, so a device
    with endless traffic is never put in order by one task.
    """
    ev = (events_once(app_events, ["device_id", "event_ts", "event_type", "props"])
          .filter(F.col("event_ts").isNotNull()))
    q = F.try_variant_get(F.try_parse_json("props"), "$.q", "variant")
    is_search = (F.col("event_type") == "search") & (F.schema_of_variant(q) == "STRING")
    ev = ev.select("device_id", "event_ts", "event_id", (F.col("event_type") == "purchase").alias("paid"),
                   F.when(is_search, F.variant_get(q, "$", "string")).alias("typed"))
    place = F.struct("event_ts", "event_id")
    in_session = Window.partitionBy("device_id", "session_no")
    typed = (sessionize(ev, "device_id", "event_ts", "event_id", gap_minutes * 60)
             .groupBy("device_id", "session_no", "typed")
             .agg(F.min(place).alias("searched"), F.max(F.when(F.col("paid"), place)).alias("paid"),
                  F.min("event_ts").alias("began"))
             .withColumn("paid", F.max("paid").over(in_session))
             .withColumn("began", F.min("began").over(in_session))
             .filter(F.col("typed").isNotNull()))
    # Spellings that fold to the same term meet here.
    terms = (typed.withColumn("term", fold_text("typed")).filter(F.col("term") != "")
             .groupBy("device_id", "session_no", "term")
             .agg(F.min("searched").alias("searched"), F.max("paid").alias("paid"), F.min("began").alias("began")))
    return (terms.groupBy("term", F.date_trunc("week", "began").cast("date").alias("week"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("paid") > F.col("searched")).alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("sessions")))


def search_conversion_by_term(spark: SparkSession, base: str) -> DataFrame:
    return search_conversion(Tables(spark, base).app_events)
