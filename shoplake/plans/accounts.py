"""Account jobs: identity, change-feed merges, history and the referral graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.cleaning import strip
from shoplake.operators.graph import connected_components, damped_rank_single_link, follow_pointers
from shoplake.operators.keys import first_per_key
from shoplake.operators.sequence import neighbors
from shoplake.sources.tables import Tables
from shoplake.sources.warehouse import table_location

# Columns of an account row image, in table order.
ACCOUNT_COLUMNS = ("account_id", "email", "display_name", "country_code", "segment", "signup_ts",
                   "referrer_id", "birth_year", "marketing_opt_in", "updated_ts")
IMAGE_COLUMNS = ("email", "display_name", "country_code", "segment", "referrer_id", "birth_year",
                 "marketing_opt_in")

SHARED_EMAILS_SQL = """
WITH a AS (SELECT account_id, lower(trim(email)) AS email_norm FROM accounts),
g AS (SELECT email_norm, min(account_id) AS keeper_id, count(*) AS cluster_size FROM a
      WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY 1 HAVING count(*) > 1)
SELECT a.account_id, a.email_norm, g.keeper_id, g.cluster_size FROM a JOIN g USING (email_norm)
"""


def shared_emails(accounts: DataFrame) -> DataFrame:
    """Accounts whose email, ignoring case and surrounding spaces, another account also holds."""
    a = (accounts.select("account_id", F.lower(strip("email")).alias("email_norm"))
         .filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != "")))
    # Cluster figures come from a map-side-combined aggregate, so even an email
    # shared by a huge number of accounts is a few rows per task; joining them
    # back leaves any hot email to adaptive skew-join splitting.
    clusters = (a.groupBy("email_norm")
                .agg(F.min("account_id").alias("keeper_id"), F.count(F.lit(1)).alias("cluster_size"))
                .filter(F.col("cluster_size") > 1))
    return a.join(clusters, "email_norm").select("account_id", "email_norm", "keeper_id",
                                                 "cluster_size")


def duplicate_accounts_by_email(spark: SparkSession, base: str) -> DataFrame:
    return shared_emails(Tables(spark, base).accounts)


# ---------------------------------------------------------------- change feed

def applicable_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes once each, kept only if later than the account's snapshot row."""
    feed = changes.dropDuplicates(["change_seq"])
    snap = accounts.select("account_id", F.col("updated_ts").alias("_snap_ts"))
    return (feed.join(snap, "account_id", "left")
            .filter(F.col("_snap_ts").isNull() | (F.col("changed_ts") > F.col("_snap_ts")))
            .drop("_snap_ts"))


MERGED_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_changes),
ap AS (SELECT c.* FROM c LEFT JOIN accounts a USING (account_id)
       WHERE a.account_id IS NULL OR c.changed_ts > a.updated_ts),
last AS (SELECT * FROM ap QUALIFY row_number() OVER (PARTITION BY account_id
                                                     ORDER BY changed_ts DESC, change_seq DESC) = 1),
ins AS (SELECT account_id, min(changed_ts) AS first_insert FROM c WHERE op = 'I' GROUP BY 1)
SELECT account_id, email, display_name, country_code, segment, signup_ts, referrer_id, birth_year,
       marketing_opt_in, updated_ts FROM accounts WHERE account_id NOT IN (SELECT account_id FROM last)
UNION ALL
SELECT l.account_id, l.email, l.display_name, l.country_code, l.segment,
       coalesce(a.signup_ts, i.first_insert), l.referrer_id, l.birth_year, l.marketing_opt_in,
       l.changed_ts
FROM last l LEFT JOIN accounts a USING (account_id) LEFT JOIN ins i USING (account_id)
WHERE l.op <> 'D'
"""


def deciding_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The last applicable change of each account that has one."""
    return first_per_key(applicable_changes(accounts, changes), ["account_id"],
                         [F.col("changed_ts").desc(), F.col("change_seq").desc()])


def merge_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a change feed into an account snapshot: the last applicable change decides.

    Deletes remove the account, inserts and updates replace its image.  The
    result is a fixed point: merging the same feed into it again changes
    nothing, because every applied change is then no later than the row's
    updated_ts.
    """
    last = deciding_changes(accounts, changes)
    first_insert = (changes.filter(F.col("op") == "I").groupBy("account_id")
                    .agg(F.min("changed_ts").alias("_first_insert")))
    untouched = accounts.join(last.select("account_id"), "account_id", "left_anti")
    snap = accounts.select("account_id", F.col("signup_ts").alias("_snap_signup"))
    changed = (last.filter(F.col("op") != "D")
               .join(snap, "account_id", "left").join(first_insert, "account_id", "left")
               .select("account_id", *IMAGE_COLUMNS[:4],
                       F.coalesce("_snap_signup", "_first_insert").alias("signup_ts"),
                       *IMAGE_COLUMNS[4:], F.col("changed_ts").alias("updated_ts")))
    return untouched.select(*ACCOUNT_COLUMNS).unionByName(changed.select(*ACCOUNT_COLUMNS))


def write_merged_accounts(accounts: DataFrame, changes: DataFrame, target: str) -> DataFrame:
    """Upsert the feed into the snapshot and write the resulting accounts table."""
    merge_changes(accounts, changes).write.mode("overwrite").parquet(target)
    return accounts.sparkSession.read.parquet(target).select(*ACCOUNT_COLUMNS)


def merge_account_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base, declared=True)
    return write_merged_accounts(t.accounts, t.account_changes,
                                 table_location(spark, base, "accounts_merged"))


ACCOUNT_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_changes),
ev AS (
  SELECT account_id, CAST(0 AS BIGINT) AS seq, updated_ts AS ts, 'S' AS op, email, country_code, segment
  FROM accounts
  UNION ALL
  SELECT c.account_id, c.change_seq, c.changed_ts, c.op, c.email, c.country_code, c.segment
  FROM c LEFT JOIN accounts a USING (account_id)
  WHERE a.account_id IS NULL OR c.changed_ts > a.updated_ts),
o AS (SELECT *, lead(ts) OVER (PARTITION BY account_id ORDER BY ts, seq) AS nxt FROM ev)
SELECT account_id, seq AS version_seq, email, country_code, segment, ts AS valid_from, nxt AS valid_to,
       nxt IS NULL AS is_current
FROM o WHERE op <> 'D'
"""


def account_events(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Everything known to have happened to accounts: snapshot rows (op S), then later changes."""
    snap = accounts.select("account_id", F.lit(0).cast("long").alias("version_seq"),
                           F.col("updated_ts").alias("ts"), F.lit("S").alias("op"),
                           "email", "country_code", "segment")
    feed = applicable_changes(accounts, changes).select(
        "account_id", F.col("change_seq").alias("version_seq"), F.col("changed_ts").alias("ts"),
        "op", "email", "country_code", "segment")
    return snap.unionByName(feed)


def account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity-dated versions of every account from the snapshot and the change feed.

    Each version is open until the account's next event; a delete closes the
    open version and starts none.
    """
    events = account_events(accounts, changes)
    # The next event of the same account closes each version; the day-bucketed
    # neighbour lookup keeps an account with a long history off a single task.
    return (neighbors(events, "account_id", "ts", "version_seq", [])
            .withColumnRenamed("next_ts", "valid_to")
            .filter(F.col("op") != "D")
            .select("account_id", "version_seq", "email", "country_code", "segment",
                    F.col("ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def account_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base, declared=True)
    target = table_location(spark, base, "account_history")
    account_history(t.accounts, t.account_changes).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- referral graph

def referral_links(accounts: DataFrame) -> DataFrame:
    """(node, parent, dangling) per account: parent is the referrer when it is an account."""
    known = accounts.select(F.col("account_id").alias("parent"), F.lit(True).alias("_known"))
    return (accounts.select(F.col("account_id").alias("node"), F.col("referrer_id").alias("parent"))
            .join(known, "parent", "left")
            .select("node", F.when(F.col("_known"), F.col("parent")).alias("parent"),
                    (F.col("parent").isNotNull() & F.col("_known").isNull()).alias("dangling")))


def referral_chains(accounts: DataFrame) -> DataFrame:
    """Root referrer and chain length of every account; cycles get a null root."""
    links = referral_links(accounts)
    roots = follow_pointers(links.select("node", "parent"))
    broken = links.select(F.col("node").alias("root"), F.col("dangling").alias("broken"))
    return (roots.join(broken, "root", "left")
            .select(F.col("node").alias("account_id"), F.col("root").alias("root_id"),
                    F.col("depth").cast("int"), F.coalesce("broken", F.lit(False)).alias("broken")))


def referral_depth(spark: SparkSession, base: str) -> DataFrame:
    return referral_chains(Tables(spark, base).accounts)


def referral_influence(accounts: DataFrame) -> DataFrame:
    """Damped random-walk rank of every account over its referral link."""
    links = referral_links(accounts).select("node", F.col("parent").alias("target"))
    ranks = damped_rank_single_link(links)
    return ranks.select(F.col("node").alias("account_id"), "rank")


def referral_influence_rank(spark: SparkSession, base: str) -> DataFrame:
    return referral_influence(Tables(spark, base).accounts)


# ---------------------------------------------------------------- identity graph

def identity_clusters(app_events: DataFrame) -> DataFrame:
    """Accounts that share devices, directly or through chains, grouped into clusters.

    Each device links its accounts to the device's smallest account (a star,
    never all pairs), and connected components of those links give each
    account its cluster's smallest account id.
    """
    pairs = (app_events.filter(F.col("account_id").isNotNull())
             .select("account_id", "device_id").distinct())
    hub = pairs.groupBy("device_id").agg(F.min("account_id").alias("hub"))
    star = pairs.join(hub, "device_id").select(F.col("account_id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(star)
    members = labels.select(F.col("node").alias("account_id"), "component")
    devices = (pairs.join(members, "account_id")
               .groupBy("component").agg(F.count_distinct("device_id").alias("devices")))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return (members.join(sizes, "component").join(devices, "component")
            .select("account_id", F.col("component").alias("component_id"), "accounts", "devices"))


def device_account_components(spark: SparkSession, base: str) -> DataFrame:
    return identity_clusters(Tables(spark, base).app_events)


# ---------------------------------------------------------------- quotes

DAILY_QUOTES_SQL = """
WITH cur AS (SELECT DISTINCT currency FROM currency_rates),
d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(x)),
g AS (SELECT currency, day FROM cur CROSS JOIN d)
SELECT g.currency, g.day,
       (SELECT arg_max(rate_id, (effective_ts, rate_id)) FROM currency_rates r
        WHERE r.currency = g.currency AND r.effective_ts < g.day + INTERVAL 1 DAY) AS rate_id,
       (SELECT arg_max(usd_per_unit, (effective_ts, rate_id)) FROM currency_rates r
        WHERE r.currency = g.currency AND r.effective_ts < g.day + INTERVAL 1 DAY) AS usd_per_unit,
       NOT EXISTS (SELECT 1 FROM currency_rates r WHERE r.currency = g.currency
                   AND CAST(r.effective_ts AS DATE) = g.day) AS filled
FROM g
"""


def daily_quotes(rates: DataFrame, start: str = "2025-01-01", end: str = "2026-06-30") -> DataFrame:
    """A gap-free daily series per currency: the quote in effect at each day's end.

    The day's own last quote wins; days without one carry the previous quote
    forward with ``last(..., ignorenulls)`` over each currency's calendar.
    The rates table is small and does not grow with the shop, so each
    currency's calendar is a short, bounded window.
    """
    r = rates.select("currency", "rate_id", "effective_ts", "usd_per_unit",
                     F.to_date("effective_ts").alias("day"))
    day_last = (r.groupBy("currency", "day")
                .agg(F.max_by(F.struct("rate_id", "usd_per_unit"),
                              F.struct("effective_ts", "rate_id")).alias("q")))
    first = F.to_date(F.lit(start))
    before = (day_last.filter(F.col("day") < first)
              .groupBy("currency").agg(F.max_by("q", "day").alias("_opening")))
    cal = (r.select("currency").distinct()
           .withColumn("day", F.explode(F.sequence(first, F.to_date(F.lit(end))))))
    j = (cal.join(day_last, ["currency", "day"], "left").join(before, "currency", "left"))
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.coalesce(F.last("q", ignorenulls=True).over(w), F.col("_opening"))
    return j.select("currency", "day", carried["rate_id"].alias("rate_id"),
                    carried["usd_per_unit"].alias("usd_per_unit"), F.col("q").isNull().alias("filled"))


def currency_rates_daily_filled(spark: SparkSession, base: str) -> DataFrame:
    return daily_quotes(Tables(spark, base).currency_rates)
