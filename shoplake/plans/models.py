"""Model jobs: fraud scoring, behaviour segments, demand forecasts, recommendations.

Features are built with DataFrame operations (joins, pre-aggregations and the
skew-safe prefix sums of :mod:`shoplake.operators.sequence`); models come from
``pyspark.ml`` and are trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.products import top_products
from shoplake.operators.ranking import positions
from shoplake.operators.sequence import running_sum
from shoplake.plans.common import (
    booked_purchases, clean_purchases, distinct_lines, events_once, with_usd_quote)
from shoplake.session import ensure_checkpoint_dir
from shoplake.sources.tables import Tables
from shoplake.sources.warehouse import table_location

# The gift card product: a common vehicle for card fraud.
GIFT_CARD_PRODUCT = 100000000
SCORING_START = "2026-01-01"

# ---------------------------------------------------------------- fraud

CATEGORICAL = ("channel", "currency", "ship_country", "segment")
NUMERIC = ("stated_usd", "log_usd", "log_local", "lines", "units", "gift_share", "max_unit_price",
           "distinct_products", "has_coupon", "guest", "account_age_days", "prior_purchases",
           "country_mismatch", "hour", "no_birth_year", "opt_in", "no_quote")


def fraud_features(purchases: DataFrame, lines: DataFrame, accounts: DataFrame,
                   rates: DataFrame) -> DataFrame:
    """One row per purchase with features known when it was made (never chargebacks).

    Status is left out on purpose: refunds and cancellations happen after the
    fact and would leak the label.
    """
    p = with_usd_quote(clean_purchases(purchases), rates)
    p = p.withColumn("stated_usd", F.col("stated_total").cast("double") * F.col("usd_per_unit"))
    per_purchase = (distinct_lines(lines).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.avg((F.col("product_id") == GIFT_CARD_PRODUCT).cast("double")).alias("gift_share"),
        F.max(F.col("unit_price").cast("double")).alias("max_unit_price"),
        F.count_distinct("product_id").alias("distinct_products")))
    acc = accounts.select("account_id", "signup_ts", "segment",
                          F.upper(F.trim("country_code")).alias("acc_country"),
                          "birth_year", "marketing_opt_in", "updated_ts")
    # Purchases the account made before this one: a skew-safe running count.
    known = p.filter(F.col("account_id").isNotNull()).select("purchase_id", "account_id", "created_ts",
                                                             F.lit(1).alias("_one"))
    prior = running_sum(known, "account_id", "created_ts", "purchase_id", "_one", "_upto")
    prior = prior.select("purchase_id", (F.col("_upto") - 1).alias("prior_purchases"))
    f = (p.join(per_purchase, "purchase_id", "left").join(acc, "account_id", "left")
         .join(prior, "purchase_id", "left"))
    # An account row changed after the purchase says nothing about what was known then.
    known_then = F.col("updated_ts") <= F.col("created_ts")
    f = f.withColumns({c: F.when(known_then, F.col(c))
                       for c in ("segment", "acc_country", "birth_year", "marketing_opt_in")})
    age = F.datediff(F.to_date("created_ts"), F.to_date("signup_ts"))
    return f.select(
        "purchase_id", "created_ts", "channel",
        F.coalesce("currency", F.lit("NONE")).alias("currency"),
        F.coalesce("ship_country", F.lit("NONE")).alias("ship_country"),
        F.coalesce("segment", F.lit("guest")).alias("segment"),
        F.coalesce("stated_usd", F.col("stated_total").cast("double")).alias("stated_usd"),
        F.log1p(F.greatest(F.coalesce("stated_usd", F.col("stated_total").cast("double")), F.lit(0.0)))
        .alias("log_usd"),
        F.log1p(F.greatest(F.col("stated_total").cast("double"), F.lit(0.0))).alias("log_local"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        F.coalesce("gift_share", F.lit(0.0)).alias("gift_share"),
        F.coalesce("max_unit_price", F.lit(0.0)).alias("max_unit_price"),
        F.coalesce("distinct_products", F.lit(0)).cast("double").alias("distinct_products"),
        F.col("coupon_code").isNotNull().cast("double").alias("has_coupon"),
        F.col("account_id").isNull().cast("double").alias("guest"),
        F.coalesce(age, F.lit(-1)).cast("double").alias("account_age_days"),
        F.coalesce("prior_purchases", F.lit(0)).cast("double").alias("prior_purchases"),
        (F.col("acc_country").isNotNull() & F.col("ship_country").isNotNull()
         & (F.col("acc_country") != F.col("ship_country"))).cast("double").alias("country_mismatch"),
        F.hour("created_ts").cast("double").alias("hour"),
        F.col("birth_year").isNull().cast("double").alias("no_birth_year"),
        F.coalesce(F.col("marketing_opt_in").cast("double"), F.lit(0.5)).alias("opt_in"),
        F.col("usd_per_unit").isNull().cast("double").alias("no_quote"))


def fraud_labels(purchases: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """1 when any fraud chargeback names the purchase, else 0."""
    fraud = (chargebacks.filter(F.col("reason_code") == "fraud").select("purchase_id").distinct()
             .withColumn("label", F.lit(1.0)))
    ids = purchases.select("purchase_id").distinct()
    return ids.join(fraud, "purchase_id", "left").select(
        "purchase_id", F.coalesce("label", F.lit(0.0)).alias("label"))


def fraud_pipeline(classifier=None) -> Pipeline:
    """Index and one-hot the categories, assemble features, then a regularized logistic model.

    A linear model on log amounts and one-hot codes stays stable when fraud
    labels are few (tens of positives), where tree ensembles overfit.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_oh" for c in CATEGORICAL]],
                                outputCol="features", handleInvalid="keep")
    model = classifier or LogisticRegression(labelCol="label", featuresCol="features",
                                             regParam=0.01, standardization=True, maxIter=200)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score_fraud(purchases: DataFrame, lines: DataFrame, accounts: DataFrame,
                          chargebacks: DataFrame, rates: DataFrame, model_path: str,
                          split: str = SCORING_START, classifier=None) -> DataFrame:
    """Fit on purchases before ``split``, save the model, score later purchases with the saved copy."""
    feats = fraud_features(purchases, lines, accounts, rates).checkpoint()
    cut = F.lit(split).cast("timestamp_ntz")
    train = feats.filter(F.col("created_ts") < cut).join(fraud_labels(purchases, chargebacks),
                                                         "purchase_id")
    fraud_pipeline(classifier=classifier).fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(feats.filter(F.col("created_ts") >= cut))
    return scored.select("purchase_id",
                         vector_to_array("probability")[1].alias("fraud_score"))


def fraud_model_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return train_and_score_fraud(t.purchases, t.purchase_lines, t.accounts, t.chargebacks,
                                 t.currency_rates, table_location(spark, base, "models/fraud_logreg"))


# ---------------------------------------------------------------- segments

def behaviour_features(purchases: DataFrame, rates: DataFrame, app_events: DataFrame,
                       as_of: str = "2026-07-01") -> DataFrame:
    """Recency, frequency, spend and app activity of every account with a booked purchase."""
    b = with_usd_quote(booked_purchases(purchases), rates).filter(F.col("account_id").isNotNull())
    per = b.groupBy("account_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.to_date(F.max("created_ts"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(F.col("stated_total").cast("double") * F.col("usd_per_unit")), F.lit(0.0))
        .alias("monetary_usd"))
    activity = (app_events.filter(F.col("account_id").isNotNull())
                .groupBy("account_id").agg(F.count(F.lit(1)).alias("events")))
    return per.join(activity, "account_id", "left").withColumn(
        "events", F.coalesce("events", F.lit(0)))


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Assign each account one of k segments by k-means on standardized log features."""
    logged = features.select(
        "*", F.log1p("recency_days").alias("_r"), F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest("monetary_usd", F.lit(0.0))).alias("_m"), F.log1p("events").alias("_e"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m", "_e"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=50)])
    out = pipe.fit(logged).transform(logged)
    return out.select("account_id", F.col("segment").cast("int"), "recency_days", "frequency",
                      "monetary_usd", "events")


def account_segments_kmeans(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kmeans_segments(behaviour_features(t.purchases, t.currency_rates, t.app_events))


# ---------------------------------------------------------------- demand

def weekly_units(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per category and Monday-based week, zero-filled between first and last week.

    A last week that the purchases don't cover to its Sunday is left out.
    """
    booked = booked_purchases(purchases)
    end = booked.agg(F.date_trunc("week", F.date_add(F.max("created_ts").cast("date"), 1)).cast("date")).scalar()
    b = booked.filter(F.col("created_ts") < end).select(
        "purchase_id", F.date_trunc("week", "created_ts").cast("date").alias("week"))
    units = (distinct_lines(lines).filter(F.col("quantity") > 0)
             .groupBy("purchase_id", "product_id").agg(F.sum("quantity").alias("q")))
    per_product = (units.join(b, "purchase_id").groupBy("product_id", "week")
                   .agg(F.sum("q").alias("q")))
    cats = products.select("product_id", "category_id").filter(F.col("category_id").isNotNull())
    sold = (per_product.join(cats, "product_id").groupBy("category_id", "week")
            .agg(F.sum("q").cast("double").alias("units")))
    last = sold.agg(F.max("week")).scalar()
    span = sold.groupBy("category_id").agg(F.min("week").alias("_first"))
    grid = span.select("category_id", F.explode(F.sequence(
        "_first", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return (grid.join(sold, ["category_id", "week"], "left")
            .select("category_id", "week", F.coalesce("units", F.lit(0.0)).alias("units")))


def forecast_weekly(history: DataFrame, horizon: int = 8, fit_weeks: int = 26,
                    end_week=None) -> DataFrame:
    """Forecast ``horizon`` weeks after the history ends, per category.

    Each category gets a least-squares trend over its last ``fit_weeks`` weeks
    (Spark's ``regr_slope``/``regr_intercept`` aggregates), blended half and
    half with the recent mean to damp the trend; forecasts never go below 0.
    """
    end = end_week if end_week is not None else history.agg(F.max("week")).scalar()
    end_col = F.lit(end).cast("date")
    h = history.filter(F.col("week") <= end_col).withColumn(
        "t", (F.datediff("week", end_col) / 7).cast("double"))
    recent = h.filter(F.col("t") > -fit_weeks)
    fit = recent.groupBy("category_id").agg(
        F.coalesce(F.regr_slope("units", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("units", "t"), F.avg("units")).alias("intercept"),
        F.avg("units").alias("mean"))
    steps = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    trend = F.col("intercept") + F.col("slope") * F.col("step")
    return steps.select(
        "category_id", F.date_add(end_col, F.col("step") * 7).alias("week"),
        F.col("step").cast("int").alias("weeks_ahead"),
        F.greatest(F.lit(0.0), 0.5 * trend + 0.5 * F.col("mean")).alias("forecast_units"))


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return forecast_weekly(weekly_units(t.purchase_lines, t.purchases, t.products))


# ---------------------------------------------------------------- recommendations

VIEW_WEIGHT = 1.0
PURCHASE_WEIGHT = 5.0


def interactions(lines: DataFrame, purchases: DataFrame, app_events: DataFrame) -> DataFrame:
    """Implicit feedback per (account, product): views weigh 1, purchased units weigh 5."""
    views = (events_once(app_events, ["account_id", "product_id", "event_type"])
             .filter((F.col("event_type") == "view") & F.col("account_id").isNotNull()
                     & F.col("product_id").isNotNull())
             .groupBy("account_id", "product_id").agg((F.count(F.lit(1)) * VIEW_WEIGHT).alias("w")))
    bought = (distinct_lines(lines).filter(F.col("quantity") > 0)
              .join(clean_purchases(purchases).filter(F.col("account_id").isNotNull())
                    .select("purchase_id", "account_id"), "purchase_id")
              .groupBy("account_id", "product_id")
              .agg((F.sum("quantity") * PURCHASE_WEIGHT).alias("w")))
    return (views.unionByName(bought).groupBy("account_id", "product_id")
            .agg(F.sum("w").cast("float").alias("strength")))


def dense_index(ids: DataFrame, column: str, out: str) -> DataFrame:
    """Number the distinct values of a BIGINT id 1..n (ALS needs INT ids), without the driver."""
    distinct = ids.select(column).distinct()
    return positions(distinct, [], [F.col(column).asc()], out, "_n").drop("_n")


def contenders(products: DataFrame, longest: float, k: int) -> DataFrame:
    """Products that can be among the ``k`` best of some account.

    A product's score is ``popular`` plus the inner product of its ``factors`` with those of
    an account, whose length is ``longest`` at most.  So the scores of a product differ from
    ``popular`` by at most ``reach``, and one that can't reach what ``k`` others always have is out.
    """
    reach = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x * x)) * (longest * (1 + 1e-6))
    bounded = products.withColumn("reach", reach)
    least = [r.least for r in bounded.select((F.col("popular") - F.col("reach")).alias("least"))
             .orderBy(F.desc("least")).limit(k).collect()]
    return bounded.filter(F.col("popular") + F.col("reach") >= min(least, default=0.0)).drop("reach")


def recommend(signals: DataFrame, k: int = 10, rank: int = 16, seed: int = 5,
              popularity_weight: float = 1000.0) -> DataFrame:
    """Top-k products per account: popularity-led, re-ranked by the account's own taste.

    A product's score is the inner product of the account's and product's ALS
    factors (implicit-feedback matrix factorization) plus ``popularity_weight`` x
    the product's normalized log popularity.  On held-out last purchases the
    popularity term carries most of the accuracy, and ALS orders products of
    similar popularity by the account's history.

    The result is exact over all products.  Those that no account can have among its
    best are ruled out first, so work doesn't grow with accounts times products.

    Account and product ids are mapped to dense INT indices first (ALS's id
    type), so any BIGINT id works.
    """
    # Stored once, as every later step reads them.
    ensure_checkpoint_dir(signals.sparkSession)
    signals = signals.checkpoint()
    users = dense_index(signals, "account_id", "_u").checkpoint()
    items = dense_index(signals, "product_id", "_i").checkpoint()
    indexed = signals.join(users, "account_id").join(items, "product_id").select(
        F.col("_u").cast("int").alias("_u"), F.col("_i").cast("int").alias("_i"), "strength")
    als = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True,
              rank=rank, maxIter=10, regParam=0.05, alpha=10.0, seed=seed, checkpointInterval=5)
    model = als.fit(indexed)
    popularity = signals.groupBy("product_id").agg(F.sum("strength").alias("_pop"))
    top_log = popularity.agg(F.max(F.log1p("_pop"))).scalar()
    factors = F.col("features").cast("array<double>")
    products = (model.itemFactors.select(F.col("id").alias("_i"), factors.alias("factors"))
                .join(items, "_i").join(popularity, "product_id")
                .select("product_id", "factors", (F.lit(popularity_weight) * F.log1p("_pop") / top_log).alias("popular")))
    accounts = (model.userFactors.select(F.col("id").alias("_u"), factors.alias("factors")).join(users, "_u"))
    longest = accounts.agg(F.max(F.sqrt(F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x * x)))).first()[0]
    # Popularity is one more factor, which weighs 1 for every account.
    with_factor = lambda id_col, extra: (F.col(id_col).alias("id"), F.concat("factors", F.array(extra)).alias("vector"))
    best = top_products(accounts.select(*with_factor("account_id", F.lit(1.0))),
                        contenders(products, longest or 0.0, k).select(*with_factor("product_id", F.col("popular"))), k)
    return best.select(F.col("id").alias("account_id"), F.col("position").alias("rank"),
                       F.col("partner").alias("product_id"), "score")


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recommend(interactions(t.purchase_lines, t.purchases, t.app_events))
