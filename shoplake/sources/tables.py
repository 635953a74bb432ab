"""Loading the shop's raw tables.

Every table is one Parquet dataset named ``<table>.parquet`` under a base
folder.  The raw exports have declared schemas: ingestion jobs read with them
so that a drifting export fails loudly instead of silently changing types.
Reads stay lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.session import apply_runtime_conf

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNT_IMAGE_FIELDS = (
    ("email", T.StringType()),
    ("display_name", T.StringType()),
    ("country_code", T.StringType()),
    ("segment", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("category_id", T.IntegerType()), ("parent_id", T.IntegerType()), ("name", T.StringType())),
    "currency_rates": _schema(
        ("rate_id", T.IntegerType()), ("currency", T.StringType()),
        ("effective_ts", _NTZ), ("usd_per_unit", T.DoubleType())),
    "products": _schema(
        ("product_id", T.LongType()), ("sku", T.StringType()), ("title", T.StringType()),
        ("category_id", T.IntegerType()), ("brand", T.StringType()),
        ("list_price", T.DecimalType(12, 2)), ("tags", T.ArrayType(T.StringType())),
        ("launched_ts", _NTZ)),
    "accounts": _schema(
        ("account_id", T.LongType()), *ACCOUNT_IMAGE_FIELDS,
        ("signup_ts", _NTZ), ("referrer_id", T.LongType()), ("birth_year", T.IntegerType()),
        ("marketing_opt_in", T.BooleanType()), ("updated_ts", _NTZ)),
    "account_changes": _schema(
        ("change_seq", T.LongType()), ("account_id", T.LongType()), ("op", T.StringType()),
        ("changed_ts", _NTZ), *ACCOUNT_IMAGE_FIELDS,
        ("referrer_id", T.LongType()), ("birth_year", T.IntegerType()),
        ("marketing_opt_in", T.BooleanType())),
    "purchases": _schema(
        ("purchase_id", T.LongType()), ("account_id", T.LongType()), ("created_ts", _NTZ),
        ("status", T.StringType()), ("currency", T.StringType()), ("channel", T.StringType()),
        ("ship_country", T.StringType()), ("coupon_code", T.StringType()),
        ("stated_total", T.DecimalType(14, 2)), ("ingested_ts", _NTZ)),
    "purchase_lines": _schema(
        ("purchase_id", T.LongType()), ("line_no", T.IntegerType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(12, 2)),
        ("discount", T.DecimalType(4, 3))),
    "chargebacks": _schema(
        ("chargeback_id", T.LongType()), ("purchase_id", T.LongType()), ("reported_ts", _NTZ),
        ("reason_code", T.StringType()), ("amount", T.DecimalType(14, 2)),
        ("currency", T.StringType())),
    "partner_feed": _schema(
        ("file_name", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())),
    "app_events": _schema(
        ("event_id", T.LongType()), ("event_ts", _NTZ), ("received_ts", _NTZ),
        ("account_id", T.LongType()), ("device_id", T.StringType()),
        ("event_type", T.StringType()), ("page_url", T.StringType()),
        ("product_id", T.LongType()), ("purchase_id", T.LongType()), ("value", T.DoubleType()),
        ("props", T.StringType()), ("user_agent", T.StringType())),
    "embeddings": _schema(
        ("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())),
        ("label", T.IntegerType())),
    "documents": _schema(
        ("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()),
        ("source", T.StringType()), ("n_chars", T.LongType())),
}

# The ten raw tables of the shop, in the order they are profiled.
SHOP_TABLES = (
    "categories", "currency_rates", "products", "accounts", "account_changes",
    "purchases", "purchase_lines", "chargebacks", "partner_feed", "app_events",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table; with ``declared`` the library's schema is enforced.

    Reading also pins the session settings the jobs' results depend on (UTC
    for zone-free timestamps, last-wins JSON keys), so a session built
    elsewhere computes the same results.
    """
    apply_runtime_conf(spark)
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).purchases`` reads that table."""

    def __init__(self, spark: SparkSession, base: str, declared: bool = False):
        self.spark = spark
        self.base = base
        self.declared = declared

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name, self.declared and name in SCHEMAS)
