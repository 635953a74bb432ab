"""Ingestion jobs that turn raw exports into clean, written tables.

Every job writes with ``mode("overwrite")``, or overwrites only the
partitions it recomputes, so a rerun on the same input replaces its output
instead of appending to it, and a rerun after a failure converges to the
same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.cleaning import empty_to_null, line_value, lower_code, strip, upper_code
from shoplake.plans.accounts import ACCOUNT_COLUMNS, merge_changes
from shoplake.plans.common import UNBOOKED_STATUSES, distinct_lines
from shoplake.sources.tables import SCHEMAS, SHOP_TABLES, Tables, read_table
from shoplake.sources.warehouse import table_location

# ---------------------------------------------------------------- purchases

PURCHASE_COLUMNS = ("purchase_id", "account_id", "created_ts", "status", "currency", "channel",
                    "ship_country", "coupon_code", "stated_total", "ingested_ts", "purchase_month")


NORMALIZED_PURCHASES_SQL = """
SELECT DISTINCT purchase_id, account_id, created_ts, lower(trim(status)) AS status,
       upper(trim(currency)) AS currency, channel, upper(trim(ship_country)) AS ship_country,
       nullif(upper(trim(coupon_code)), '') AS coupon_code, stated_total, ingested_ts,
       CAST(date_trunc('month', created_ts) AS DATE) AS purchase_month
FROM purchases
"""


def normalize_purchases(raw: DataFrame) -> DataFrame:
    """One row per purchase_id with codes normalized and a purchase month."""
    p = raw.dropDuplicates(["purchase_id"])
    return p.select(
        "purchase_id", "account_id", "created_ts", lower_code("status").alias("status"),
        upper_code("currency").alias("currency"), "channel",
        upper_code("ship_country").alias("ship_country"),
        empty_to_null(upper_code("coupon_code")).alias("coupon_code"), "stated_total", "ingested_ts",
        F.trunc(F.to_date("created_ts"), "month").alias("purchase_month"))


def write_purchases(raw: DataFrame, target: str) -> DataFrame:
    """Write normalized purchases partitioned by month, replacing any earlier run."""
    normalize_purchases(raw).write.mode("overwrite").partitionBy("purchase_month").parquet(target)
    spark = raw.sparkSession
    return spark.read.parquet(target).select(*PURCHASE_COLUMNS)


def ingest_purchases(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "purchases", declared=True)
    return write_purchases(raw, table_location(spark, base, "purchases"))


# ---------------------------------------------------------------- purchase lines

LINE_COLUMNS = ("purchase_id", "line_no", "product_id", "quantity", "unit_price", "discount",
                "net_amount", "reason")

CHECKED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
r AS (SELECT l.*, CASE WHEN l.purchase_id NOT IN (SELECT purchase_id FROM purchases) THEN 'orphan'
                       WHEN quantity <= 0 THEN 'bad_quantity'
                       WHEN unit_price IS NULL THEN 'no_price' END AS reason FROM l)
SELECT purchase_id, line_no, product_id, quantity, unit_price,
       CAST(coalesce(discount, 0) AS DECIMAL(4,3)) AS discount,
       CASE WHEN reason IS NULL THEN CAST(quantity * unit_price * (1 - coalesce(discount, 0)) AS DECIMAL(38,5))
       END AS net_amount, reason
FROM r
"""


def check_lines(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each distinct line once with the first failed check as its reason (null when good)."""
    ids = purchases.select("purchase_id").distinct().withColumn("_known", F.lit(True))
    l = distinct_lines(lines).join(ids, "purchase_id", "left")
    reason = (F.when(F.col("_known").isNull(), "orphan")
              .when(F.col("quantity") <= 0, "bad_quantity")
              .when(F.col("unit_price").isNull(), "no_price"))
    disc = F.coalesce("discount", F.lit(0).cast("decimal(4,3)")).cast("decimal(4,3)")
    return (l.withColumn("reason", reason).withColumn("discount", disc)
            .withColumn("net_amount", F.when(F.col("reason").isNull(), line_value()))
            .select(*LINE_COLUMNS))


def write_lines(lines: DataFrame, purchases: DataFrame, clean_target: str,
                quarantine_target: str) -> tuple[DataFrame, DataFrame]:
    """Write good lines and quarantined lines; together they hold every distinct line once."""
    checked = check_lines(lines, purchases).checkpoint()
    checked.filter(F.col("reason").isNull()).write.mode("overwrite").parquet(clean_target)
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_target)
    spark = lines.sparkSession
    return spark.read.parquet(clean_target), spark.read.parquet(quarantine_target)


def ingest_purchase_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base, declared=True)
    clean, quarantine = write_lines(t.purchase_lines, t.purchases,
                                    table_location(spark, base, "lines_clean"),
                                    table_location(spark, base, "lines_quarantine"))
    return clean.unionByName(quarantine)


# ---------------------------------------------------------------- partner CSV drops

PARTNER_FIELDS = ("order_ref", "email", "sku", "qty", "unit_price", "currency", "ordered_at", "note")
PARTNER_COLUMNS = ("file_name", "line_no", "order_ref", "email", "sku", "qty", "unit_price",
                   "currency", "ordered_at", "note", "reason")

# One RFC 4180 field after its comma: a quoted run with doubled quotes inside, or anything up
# to the next comma.  Possessive repeats never back up, so long fields need no deep stack.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def parse_partner_lines(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Typed order rows from partner CSV lines, each failing line with its first reason.

    Fields are split with one regular expression per line (JVM-side, no
    Python), then validated in a fixed order; resent orders are the good
    lines that are not the first good line of their order_ref.
    """
    line = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r$", "")
    rows = (feed.select("file_name", "line_no", line.alias("line"))
            .filter((F.col("line_no") != 1) & (F.col("line") != ""))
            .withColumn("_raw", F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_CSV_FIELD), 1)))
    # A quoted field loses its outer quotes and its doubled inner quotes.
    rows = rows.withColumn("_f", F.transform("_raw", lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)))
    n = F.size("_f")
    get = lambda i: F.get("_f", i)
    qty, price, at, cur = get(3), get(4), get(6), strip(get(5))
    # Numbers that don't fit their column are as wrong as letters.
    fits = lambda ok: F.coalesce(ok, F.lit(False))
    qty_ok = fits(qty.rlike(r"^[0-9]+$") & (qty.try_cast("int") > 0))
    price_ok = fits(price.rlike(r"^[0-9]+(\.[0-9]{2})?$") & price.try_cast("decimal(12,2)").isNotNull())
    at_ts = F.try_to_timestamp(at, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    at_ok = at.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$") & at_ts.isNotNull()
    cur_ok = cur.rlike("^[A-Za-z]{3}$")
    skus = products.select(F.col("sku").alias("_sku")).distinct().withColumn("_sku_known", F.lit(True))
    rows = rows.join(skus, get(2) == F.col("_sku"), "left")
    reason = (F.when(n != 8, "field_count").when(~qty_ok, "qty").when(~price_ok, "unit_price")
              .when(~at_ok, "ordered_at").when(~cur_ok, "currency")
              .when(F.col("_sku_known").isNull(), "sku"))
    rows = rows.withColumn("reason", reason).withColumn("_ref", get(0))
    # A good line is a resend when an earlier good line (by file, then line)
    # carries the same order_ref.  The first good line per ref is a
    # map-side-combined minimum, so a ref resent many times is no hot group.
    good = F.col("reason").isNull()
    first = (rows.filter(good).groupBy("_ref")
             .agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    rows = rows.join(first, "_ref", "left")
    resend = good & (F.struct("file_name", "line_no") != F.col("_first"))
    rows = rows.withColumn("reason", F.when(resend, "duplicate").otherwise(F.col("reason")))
    keep = F.col("reason").isNull() | (F.col("reason") == "duplicate")
    typed = lambda c: F.when(keep, c)
    return rows.select(
        "file_name", "line_no", typed(get(0)).alias("order_ref"),
        typed(F.lower(strip(get(1)))).alias("email"), typed(get(2)).alias("sku"),
        typed(qty.try_cast("int")).alias("qty"),
        typed(price.try_cast("decimal(12,2)")).alias("unit_price"),
        typed(F.upper(cur)).alias("currency"), typed(at_ts.cast("timestamp_ntz")).alias("ordered_at"),
        typed(empty_to_null(get(7))).alias("note"), "reason")


def write_partner_orders(feed: DataFrame, products: DataFrame, orders_target: str,
                         quarantine_target: str) -> tuple[DataFrame, DataFrame]:
    """Accepted orders and the quarantine (with reasons, resends included) as two tables."""
    parsed = parse_partner_lines(feed, products).checkpoint()
    parsed.filter(F.col("reason").isNull()).write.mode("overwrite").parquet(orders_target)
    parsed.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_target)
    spark = feed.sparkSession
    return spark.read.parquet(orders_target), spark.read.parquet(quarantine_target)


def ingest_partner_feed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base, declared=True)
    orders, quarantine = write_partner_orders(t.partner_feed, t.products,
                                              table_location(spark, base, "partner_orders"),
                                              table_location(spark, base, "partner_quarantine"))
    return orders.unionByName(quarantine).select(*PARTNER_COLUMNS)


# ---------------------------------------------------------------- incremental revenue

DAILY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, created_ts, currency, status FROM purchases),
b AS (SELECT purchase_id, CAST(created_ts AS DATE) AS order_date,
             coalesce(upper(trim(currency)), 'UNKNOWN') AS currency
      FROM p WHERE lower(trim(status)) NOT IN ('cancelled', 'refunded')),
l AS (SELECT purchase_id, sum(quantity * unit_price * (1 - coalesce(discount, 0))) AS v
      FROM (SELECT DISTINCT * FROM purchase_lines) x
      WHERE quantity > 0 AND unit_price IS NOT NULL GROUP BY 1)
SELECT order_date, currency, count(*) AS purchases,
       CAST(coalesce(sum(l.v), 0) AS DECIMAL(38,5)) AS revenue
FROM b LEFT JOIN l USING (purchase_id) GROUP BY 1, 2
"""


def purchase_values(lines: DataFrame) -> DataFrame:
    """Exact revenue per purchase: its distinct lines with quantity > 0 and a price."""
    return (distinct_lines(lines.select("purchase_id", "line_no", "quantity", "unit_price", "discount"))
            .filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
            .groupBy("purchase_id").agg(F.sum(line_value()).alias("_v")))


def daily_revenue_from_values(purchases: DataFrame, values: DataFrame) -> DataFrame:
    """Booked purchases and revenue per order date and currency, from per-purchase values."""
    p = (purchases.dropDuplicates(["purchase_id"])
         .filter(~lower_code("status").isin(*UNBOOKED_STATUSES))
         .select("purchase_id", F.to_date("created_ts").alias("order_date"),
                 F.coalesce(upper_code("currency"), F.lit("UNKNOWN")).alias("currency")))
    return (p.join(values, "purchase_id", "left")
            .groupBy("order_date", "currency")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(38,5)").alias("revenue")))


def daily_revenue_for(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Booked purchases and exact line revenue per order date and currency."""
    return daily_revenue_from_values(purchases, purchase_values(lines))


REVENUE_SCHEMA = "currency string, purchases bigint, revenue decimal(38,5), order_date date"
MERGE_LOG_SCHEMA = "batch bigint, merged_to timestamp_ntz, purchases bigint"


def merge_revenue_batch(purchases: DataFrame, values: DataFrame, after: dt.datetime | None,
                        upto: dt.datetime, target: str) -> None:
    """Merge one ingestion batch: recompute only the order dates it touches.

    ``purchases`` may hold everything; the batch is the part ingested after
    ``after`` and not after ``upto``, and the recomputation sees everything
    ingested until then.  Only the partitions (order dates) the batch touches
    are rewritten, with dynamic partition overwrite, so replaying a batch
    changes nothing.
    """
    known = purchases.filter(F.col("ingested_ts") <= _moment(upto))
    fresh = daily_revenue_from_values(_same_days(known, _ingested_after(known, after)), values)
    (fresh.repartition("order_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(target))


def incremental_revenue(purchases: DataFrame, lines: DataFrame, target: str,
                        batch_months: int = 3) -> DataFrame:
    """Bring the stored daily revenue table up to date and return it.

    A log beside the table tells up to which ``ingested_ts`` purchases are
    merged.  Only later ones are merged now, in batches of at most
    ``batch_months`` months; late purchases update their own (earlier) order
    date.  Without new purchases nothing is written.  A run that was stopped
    goes on with the first batch the log lacks.  If the number of purchases
    already merged has changed, the input was replaced and the table is built
    anew.  The lines of a purchase must arrive no later than the purchase.
    """
    spark = purchases.sparkSession
    log = f"{target}_merged"
    batch, after, merged = _last_merge(spark, log)
    if after is None or _ingested_until(purchases, after) != merged:
        batch, after = batch + 1, None
        _log_merge(spark, log, batch, None, 0)
        (spark.createDataFrame([], REVENUE_SCHEMA)
         .write.mode("overwrite").partitionBy("order_date").parquet(target))
    new = _ingested_after(purchases, after)
    first, last = new.agg(F.min("ingested_ts"), F.max("ingested_ts")).first()
    if last is not None:
        # Values of the purchases on touched days, computed once for all batches.
        touched = _same_days(purchases, new).select("purchase_id")
        values = purchase_values(lines.join(touched, "purchase_id", "left_semi")).checkpoint()
        upto = dt.datetime(first.year, first.month, 1)
        while after is None or after < last:
            upto = _add_months(upto, batch_months)
            end = min(upto, last)
            merge_revenue_batch(purchases, values, after, end, target)
            batch, after = batch + 1, end
            _log_merge(spark, log, batch, end, _ingested_until(purchases, end))
    return (spark.read.schema(REVENUE_SCHEMA).parquet(target)
            .select("order_date", "currency", "purchases", "revenue"))


def _last_merge(spark: SparkSession, log: str) -> tuple[int, dt.datetime | None, int]:
    """The newest entry of a merge log; (0, None, 0) if there is none yet."""
    try:
        entries = spark.read.schema(MERGE_LOG_SCHEMA).parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, 0
    newest = entries.orderBy(F.desc("batch")).first()
    return tuple(newest) if newest else (0, None, 0)


def _log_merge(spark: SparkSession, log: str, batch: int, merged_to: dt.datetime | None, rows: int) -> None:
    (spark.createDataFrame([(batch, merged_to, rows)], MERGE_LOG_SCHEMA).coalesce(1)
     .write.mode("append").parquet(log))


def _moment(at: dt.datetime):
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def _ingested_after(purchases: DataFrame, after: dt.datetime | None) -> DataFrame:
    return purchases if after is None else purchases.filter(F.col("ingested_ts") > _moment(after))


def _ingested_until(purchases: DataFrame, upto: dt.datetime) -> int:
    return purchases.filter(F.col("ingested_ts") <= _moment(upto)).count()


def _same_days(purchases: DataFrame, some: DataFrame) -> DataFrame:
    """The purchases made on any day on which one of ``some`` was made."""
    days = some.select(F.to_date("created_ts").alias("_day")).distinct()
    return purchases.join(days, F.to_date("created_ts").eqNullSafe(F.col("_day")), "left_semi")


def _add_months(d, months: int):
    y, m = divmod(d.month - 1 + months, 12)
    return d.replace(year=d.year + y, month=m + 1)


def incremental_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base, declared=True)
    return incremental_revenue(t.purchases, t.purchase_lines,
                               table_location(spark, base, "daily_revenue"))


# ---------------------------------------------------------------- nightly run

def nightly_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch jobs in dependency order and report the rows each table received.

    Each job reads only raw inputs or tables an earlier job wrote; any failure
    raises and stops the run before later jobs.  All writes overwrite or merge
    what is new, so a rerun after a failure yields the same tables as one clean
    run.
    """
    raw = Tables(spark, base, declared=True)
    report = []
    purchases = write_purchases(raw.purchases, table_location(spark, base, "nightly/purchases"))
    report.append(("ingest_purchases", "purchases", purchases.count()))
    clean, quarantine = write_lines(raw.purchase_lines, purchases,
                                    table_location(spark, base, "nightly/lines_clean"),
                                    table_location(spark, base, "nightly/lines_quarantine"))
    report.append(("ingest_purchase_lines", "lines_clean", clean.count()))
    report.append(("ingest_purchase_lines", "lines_quarantine", quarantine.count()))
    accounts_target = table_location(spark, base, "nightly/accounts")
    merge_changes(raw.accounts, raw.account_changes).write.mode("overwrite").parquet(accounts_target)
    report.append(("merge_account_changes", "accounts", spark.read.parquet(accounts_target).count()))
    orders, rejected = write_partner_orders(raw.partner_feed, raw.products,
                                            table_location(spark, base, "nightly/partner_orders"),
                                            table_location(spark, base, "nightly/partner_quarantine"))
    report.append(("ingest_partner_feed", "partner_orders", orders.count()))
    report.append(("ingest_partner_feed", "partner_quarantine", rejected.count()))
    revenue = incremental_revenue(raw.purchases, raw.purchase_lines,
                                  table_location(spark, base, "nightly/daily_revenue"))
    report.append(("incremental_daily_revenue", "daily_revenue", revenue.count()))
    return spark.createDataFrame(report, "job string, target string, rows bigint")


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    return nightly_run(spark, base)


# ---------------------------------------------------------------- profiling

def value_digest(name: str, kind: T.DataType) -> Column:
    """16 bytes that are the same for equal values only; null for null.

    In a column of floating-point numbers, both zeros are equal, as are all NaNs.
    """
    value = F.col(f"`{name}`")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        value = F.when(value == 0, F.lit(0).cast(kind)).otherwise(value)
    elif isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)
    elif isinstance(kind, (T.ArrayType, T.StructType)):
        value = F.to_json(value, {"ignoreNullFields": "false"})
    return F.unhex(F.md5(value if isinstance(kind, T.BinaryType) else value.cast("string")))


def column_digests(df: DataFrame, table_name: str) -> DataFrame:
    """One small row per value, (``table_name``, ``column_no``, ``digest``); number -1 stands for the whole row."""
    digests = [value_digest(field.name, field.dataType) for field in df.schema]
    # Ones and zeros tell a null from any digest.
    whole = F.unhex(F.md5(F.concat(*(F.coalesce(F.concat(F.lit(b"\1"), F.col(f"_{i}")), F.lit(b"\0"))
                                     for i in range(len(digests))))))
    entries = [F.struct(F.lit(i).alias("column_no"), digest.alias("digest"))
               for i, digest in [(-1, whole), *((i, F.col(f"_{i}")) for i in range(len(digests)))]]
    return (df.select(*(digest.alias(f"_{i}") for i, digest in enumerate(digests)))
            .select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries))))


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct values per column, plus repeated rows and keys.

    All columns of all tables are counted in one aggregation of value digests.  Equal
    digests merge before the shuffle, so frequent values cost little.
    """
    values = reduce(DataFrame.unionByName, (column_digests(df, name) for name, df in tables.items()))
    counts = (values.groupBy("table_name", "column_no", "digest").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("table_name", "column_no").agg(
                  F.sum("n").alias("rows"), F.count("digest").alias("distinct_values"),
                  F.coalesce(F.sum(F.when(F.col("digest").isNull(), F.col("n"))), F.lit(0)).alias("nulls")))
    # From here on there is one row per column, those of empty tables included.
    columns = values.sparkSession.createDataFrame(
        [(name, number, column) for name, df in tables.items() for number, column in [(-1, ""), *enumerate(df.columns)]],
        "table_name string, column_no int, column_name string")
    counts = columns.join(counts, ["table_name", "column_no"], "left").fillna(0, ["rows", "nulls", "distinct_values"])
    table = Window.partitionBy("table_name")
    of = lambda number, value: F.max(F.when(F.col("column_no") == number, value)).over(table)
    keys = F.col("distinct_values") + (F.col("nulls") > 0).cast("long")
    return (counts.withColumn("repeated_rows", F.col("rows") - of(-1, F.col("distinct_values")))
            .withColumn("key_repeats", F.col("rows") - of(0, keys)).filter("column_no >= 0")
            .select("table_name", "column_name", "rows", "nulls", "distinct_values", "repeated_rows", "key_repeats"))


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Profile every column of the raw shop tables."""
    return quality_report({name: read_table(spark, base, name) for name in SHOP_TABLES})


# ---------------------------------------------------------------- partitioned sink

RECEIVED_ON_DAY_SQL = """
SELECT *, CAST(received_ts AS DATE) AS receive_date FROM app_events
WHERE CAST(received_ts AS DATE) = DATE '2025-06-15'
"""


def write_by_receive_date(events: DataFrame, target: str) -> None:
    """Write every delivered event row, partitioned by the date it was received.

    Rows are clustered by date before writing, so a small date gets one file
    instead of one per task.  Adaptive execution splits a large date over as
    many tasks as its size needs.
    """
    dated = events.withColumn("receive_date", F.to_date("received_ts"))
    (dated.hint("rebalance", "receive_date")
     .write.mode("overwrite").partitionBy("receive_date").parquet(target))


def read_receive_date(spark: SparkSession, target: str, day: str) -> DataFrame:
    """Read one receive date back; the filter prunes to that partition's folder."""
    schema = T.StructType([*SCHEMAS["app_events"].fields, T.StructField("receive_date", T.DateType())])
    return (spark.read.schema(schema).parquet(target)
            .filter(F.col("receive_date") == F.to_date(F.lit(day))))


def sink_partitioned(spark: SparkSession, base: str, day: str = "2025-06-15") -> DataFrame:
    target = table_location(spark, base, "app_events_by_receive_date")
    write_by_receive_date(read_table(spark, base, "app_events", declared=True), target)
    return read_receive_date(spark, target, day)


# ---------------------------------------------------------------- export formats

# Writer and reader options that keep every value as it was: spaces, empty
# strings against nulls (nulls are written as the conventional \N marker),
# embedded newlines and microsecond timestamps.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"',
               "nullValue": "\\N", "emptyValue": '""',
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def round_trip(df: DataFrame, schema, fmt: str, target: str) -> DataFrame:
    """Write ``df`` in one format and read it back with a declared schema."""
    spark = df.sparkSession
    if fmt == "csv":
        w = df.write.mode("overwrite")
        for k, v in CSV_OPTIONS.items():
            if v is not None:
                w = w.option(k, v)
        w.csv(target)
        r = spark.read.schema(schema)
        for k, v in CSV_OPTIONS.items():
            if v is not None and k != "emptyValue":
                r = r.option(k, v)
        return r.csv(target)
    if fmt == "jsonl":
        df.write.mode("overwrite").options(**JSON_OPTIONS).json(target)
        return spark.read.schema(schema).options(**JSON_OPTIONS).json(target)
    df.write.mode("overwrite").format(fmt).save(target)
    return spark.read.schema(schema).format(fmt).load(target)


def export_round_trips(spark: SparkSession, accounts: DataFrame, root: str) -> DataFrame:
    """Rows written, rows read back and rows differing (both directions) per format."""
    schema = SCHEMAS["accounts"]
    src = accounts.select(*ACCOUNT_COLUMNS)
    written = src.count()
    report = []
    for fmt in ("csv", "jsonl", "orc"):
        back = round_trip(src, schema, fmt, f"{root}/{fmt}").select(*ACCOUNT_COLUMNS)
        differing = src.exceptAll(back).count() + back.exceptAll(src).count()
        report.append((fmt, written, back.count(), differing))
    return spark.createDataFrame(report, "format string, rows_written bigint, rows_read bigint, "
                                         "rows_differing bigint")


def io_formats(spark: SparkSession, base: str) -> DataFrame:
    return export_round_trips(spark, read_table(spark, base, "accounts", declared=True),
                              table_location(spark, base, "exports"))
