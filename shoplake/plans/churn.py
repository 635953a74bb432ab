"""Churn scores: which buying accounts are likely to buy nothing in the next quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.common import distinct_purchases
from shoplake.session import ensure_checkpoint_dir
from shoplake.sources.tables import Tables
from shoplake.sources.warehouse import table_location

AS_OF = dt.date(2026, 4, 1)
QUARTER_MONTHS = 3
# Earlier quarters whose outcome is known by the as-of date and serves as label.
TRAINING_QUARTERS = 4

# How many months back purchases and events are counted, besides their whole past.
SPANS = (1, 3, 6, 12)
FEATURES = ("purchases", "events", *(f"{kind}_{span}" for kind in ("purchases", "events") for span in SPANS),
            "idle_days", "customer_days", "pace")


def months_before(day: dt.date, months: int) -> dt.date:
    """The first of the month that lies ``months`` months before ``day``'s."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, 1)


def monthly_activity(purchases: DataFrame, app_events: DataFrame, as_of: dt.date) -> DataFrame:
    """Purchases and delivered events per account and month, all from before ``as_of``.

    Everything later is built from this table, which has at most one row per account and
    month; a busy account is added up before it is shuffled.
    """
    before = lambda c: F.col(c) < F.lit(as_of).cast("timestamp_ntz")
    bought = (distinct_purchases(purchases.select("purchase_id", "account_id", "created_ts").filter(before("created_ts")))
              .select("account_id", F.col("created_ts").alias("ts"), F.lit(1).alias("purchase")))
    seen = (app_events.filter(before("received_ts"))
            .select("account_id", F.col("received_ts").alias("ts"), F.lit(0).alias("purchase")))
    bought_ts = F.when(F.col("purchase") == 1, F.col("ts"))
    return (bought.unionByName(seen).filter(F.col("account_id").isNotNull())
            .groupBy("account_id", F.trunc("ts", "month").alias("month"))
            .agg(F.sum("purchase").alias("purchases"), F.sum(1 - F.col("purchase")).alias("events"),
                 F.min(bought_ts).alias("first_ts"), F.max(bought_ts).alias("last_ts")))


def churn_examples(activity: DataFrame, days: list[dt.date]) -> DataFrame:
    """One row per account and day in ``days`` (firsts of months) by which it had bought something.

    Features look at months before the day only.  ``label`` is 1 if the account bought
    nothing in the quarter from that day on, which says something only once the quarter is over.
    """
    cuts = activity.withColumn("day", F.explode(F.array(*(F.lit(day) for day in days))))
    age = F.months_between("day", "month")
    past = age > 0
    counts = {kind: F.sum(F.when(past, F.col(kind))) for kind in ("purchases", "events")}
    counts |= {f"{kind}_{span}": F.sum(F.when(past & (age <= span), F.col(kind)))
               for kind in ("purchases", "events") for span in SPANS}
    next_quarter = F.sum(F.when((age <= 0) & (age > -QUARTER_MONTHS), F.col("purchases")))
    found = cuts.groupBy("account_id", "day").agg(
        *(F.coalesce(value, F.lit(0)).cast("double").alias(name) for name, value in counts.items()),
        F.min(F.when(past, F.col("first_ts"))).alias("first_ts"), F.max(F.when(past, F.col("last_ts"))).alias("last_ts"),
        F.when(F.coalesce(next_quarter, F.lit(0)) > 0, 0.0).otherwise(1.0).alias("label"))
    customer_days = F.datediff("day", "first_ts").cast("double")
    return (found.filter(F.col("first_ts").isNotNull())
            .withColumn("idle_days", F.datediff("day", "last_ts").cast("double"))
            .withColumn("customer_days", customer_days)
            .withColumn("pace", F.col("purchases") / (customer_days + 30))
            .withColumns({name: F.log1p(name) for name in FEATURES if name != "pace"}))


def score_churn(purchases: DataFrame, app_events: DataFrame, model_path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Learn from the quarters before ``as_of``, save the model, and score every buyer with the saved copy.

    Rows from ``as_of`` on are never read into features or labels.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    activity = monthly_activity(purchases, app_events, as_of).checkpoint()
    quarters = [months_before(as_of, QUARTER_MONTHS * k) for k in range(1, TRAINING_QUARTERS + 1)]
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(regParam=0.01, maxIter=100)])
    model.fit(churn_examples(activity, quarters)).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(churn_examples(activity, [as_of]))
    return scored.select("account_id", vector_to_array("probability")[1].alias("churn_score"))


def churn_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return score_churn(t.purchases, t.app_events, table_location(spark, base, "models/churn"))
