"""Privacy jobs: carrying out account deletions across every table that names accounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.keys import bounded_broadcast
from shoplake.plans.accounts import IMAGE_COLUMNS, deciding_changes
from shoplake.session import ensure_checkpoint_dir
from shoplake.sources.tables import Tables
from shoplake.sources.versions import VersionedTables
from shoplake.sources.warehouse import table_location

TABLES_WITH_ACCOUNTS = ("accounts", "account_changes", "purchases", "app_events")

ERASURE_REPORT_SQL = """
WITH gone AS (
  SELECT account_id FROM (
    SELECT c.account_id, c.op, row_number() OVER (PARTITION BY c.account_id
                                                  ORDER BY c.changed_ts DESC, c.change_seq DESC) AS n
    FROM (SELECT DISTINCT * FROM account_changes) c LEFT JOIN accounts a USING (account_id)
    WHERE a.account_id IS NULL OR c.changed_ts > a.updated_ts) x
  WHERE n = 1 AND op = 'D'),
t AS (
  SELECT 'accounts' AS table_name, account_id IN (FROM gone) AS removed,
         coalesce(referrer_id IN (FROM gone), false) AS cleared FROM accounts
  UNION ALL
  SELECT 'account_changes', account_id IN (FROM gone) AND op <> 'D',
         coalesce(referrer_id IN (FROM gone), false) OR account_id IN (FROM gone) AND coalesce(
           email, display_name, country_code, segment, CAST(referrer_id AS VARCHAR), CAST(birth_year AS VARCHAR),
           CAST(marketing_opt_in AS VARCHAR)) IS NOT NULL
  FROM account_changes
  UNION ALL SELECT 'purchases', false, coalesce(account_id IN (FROM gone), false) FROM purchases
  UNION ALL SELECT 'app_events', false, coalesce(account_id IN (FROM gone), false) FROM app_events)
SELECT table_name, count(*) AS rows_in, count(*) FILTER (WHERE removed) AS rows_removed,
       count(*) FILTER (WHERE cleared AND NOT removed) AS rows_cleared,
       count(*) FILTER (WHERE NOT removed) AS rows_out
FROM t GROUP BY 1
"""


def deleted_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids of accounts whose last applicable change is a deletion."""
    return deciding_changes(accounts, changes).filter(F.col("op") == "D").select("account_id")


def _named(df: DataFrame, column: str, deleted: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose ``column`` names a deleted account."""
    ids = deleted.select(F.col("account_id").alias(column), F.lit(True).alias(flag))
    return df.join(ids, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _blank(df: DataFrame, columns: Sequence[str], where: str) -> DataFrame:
    """Set ``columns`` to null where a flag is set, noting in ``_cleared`` if a value was lost."""
    held = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in columns))
    return (df.withColumn("_cleared", F.col("_cleared") | (F.col(where) & held))
            .withColumns({c: F.when(~F.col(where), F.col(c)) for c in columns}))


def mark_erasures(tables: Mapping[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """Each table with deleted accounts blanked, and flags ``_removed`` and ``_cleared`` per row.

    An account's own row and its inserts and updates are removed; its deletions stay
    without their details.  Purchases and events stay without the account, and accounts
    that it had referred lose their referrer.
    """
    marked = {}
    for name, df in tables.items():
        df = _named(df.withColumn("_cleared", F.lit(False)), "account_id", deleted, "_owner")
        if name in ("accounts", "account_changes"):
            kept = F.lit(False) if name == "accounts" else F.col("op") == "D"
            df = df.withColumn("_removed", F.col("_owner") & ~kept)
            if name == "account_changes":
                df = _blank(df, IMAGE_COLUMNS, "_owner")
            df = _blank(_named(df, "referrer_id", deleted, "_referrer"), ["referrer_id"], "_referrer")
        else:
            df = _blank(df.withColumn("_removed", F.lit(False)), ["account_id"], "_owner")
        marked[name] = df.select(*tables[name].columns, "_removed", "_cleared")
    return marked


def erasure_report(marked: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in, removed, cleared and left per table; reads only the columns that decide."""
    return reduce(DataFrame.unionByName, (
        df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("_removed").alias("rows_removed"),
               F.count_if(F.col("_cleared") & ~F.col("_removed")).alias("rows_cleared"),
               F.count_if(~F.col("_removed")).alias("rows_out"))
        .select(F.lit(name).alias("table_name"), "*") for name, df in marked.items()))


def erase_accounts(tables: Mapping[str, DataFrame], target: VersionedTables) -> DataFrame:
    """Write all tables without deleted accounts as one new version; returns the report.

    Repeating it on its own result removes and clears nothing.  The size of the list of
    deleted accounts is checked before it is broadcast; a longer one is joined by shuffle.
    """
    ensure_checkpoint_dir(tables["accounts"].sparkSession)
    deleted = bounded_broadcast(deleted_accounts(tables["accounts"], tables["account_changes"]).checkpoint())
    marked = mark_erasures(tables, deleted)
    target.replace({name: df.filter(~F.col("_removed")).drop("_removed", "_cleared")
                    for name, df in marked.items()})
    return erasure_report(marked)


def erase_deleted_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Erase deleted accounts from the shop's tables under ``base`` into a new version of them."""
    t = Tables(spark, base, declared=True)
    return erase_accounts({name: getattr(t, name) for name in TABLES_WITH_ACCOUNTS},
                          VersionedTables(spark, table_location(spark, base, "erased")))
