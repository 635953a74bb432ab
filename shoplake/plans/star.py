"""Queries over the shared TPC-H-like star schema (lineitem, orders, customer, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.keys import bounded_broadcast
from shoplake.sources.tables import Tables

# Yearly line revenue per customer nation of one region, as plain SQL.
STAR_REVENUE_SQL = """
SELECT n.n_name AS nation,
       CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(CAST(l.l_extendedprice AS DECIMAL(12,2))
                * (1 - CAST(l.l_discount AS DECIMAL(3,2)))) AS DECIMAL(28,4)) AS revenue
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE r.r_name = 'ASIA'
GROUP BY 1, 2
"""


def star_revenue(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                 nation: DataFrame, region: DataFrame, region_name: str = "ASIA") -> DataFrame:
    """Yearly revenue of each customer nation in one region.

    The region filter is applied to the tiny dimensions first; the qualifying
    customers then cut orders down before the large lineitem join, and
    Spark's runtime Bloom filter prunes the lineitem scan by order key.
    """
    nations = (nation.join(region.filter(F.col("r_name") == region_name),
                           nation.n_regionkey == region.r_regionkey)
               .select("n_nationkey", "n_name"))
    customers = (customer.select("c_custkey", "c_nationkey")
                 .join(bounded_broadcast(nations), F.col("c_nationkey") == F.col("n_nationkey"))
                 .select("c_custkey", "n_name"))
    region_orders = (orders.select("o_orderkey", "o_custkey", "o_orderdate")
                     .join(customers, F.col("o_custkey") == F.col("c_custkey"))
                     .select("o_orderkey", "o_orderdate", "n_name"))
    lines = lineitem.select("l_orderkey", "l_extendedprice", "l_discount")
    line_revenue = (F.col("l_extendedprice").cast("decimal(12,2)")
                    * (F.lit(1) - F.col("l_discount").cast("decimal(3,2)")))
    return (lines.join(region_orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy(F.col("n_name").alias("nation"),
                     F.year("o_orderdate").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(line_revenue).cast("decimal(28,4)").alias("revenue")))


def join_star_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return star_revenue(t.lineitem, t.orders, t.customer, t.nation, t.region)
