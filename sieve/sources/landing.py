"""Declared schemas of the landing tables and readers that apply them.

Landing tables arrive as Parquet.  They are read with the declared schema below rather than
with whatever the files infer, so that a changed file type surfaces as a read error or a
schema-conformance finding instead of silently changing downstream types.  Timestamps in
the landing zone are UTC wall-clock values; they are declared as Spark ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sieve.session import ensure_utc

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# Declared landing schemas: column name and Spark type, in file order.
LANDING_SCHEMAS: dict[str, T.StructType] = {
    "contacts": _schema(
        "contact_id bigint, full_name string, email string, phone string, joined_date string, age bigint, "
        "aadhaar string, pan string, gstin string, city string, state_code string, is_active string, "
        "credit_limit string, updated_at timestamp, src_file string, ingested_at timestamp"
    ),
    "contact_changes": _schema(
        "change_id bigint, contact_id bigint, op string, full_name string, email string, phone string, "
        "city string, state_code string, changed_at timestamp, batch_ts timestamp"
    ),
    "order_headers": _schema(
        "order_id string, contact_id bigint, parent_order_id string, order_date string, ship_date string, "
        "closed_date string, status string, channel string, amount string, currency string, "
        "discount_amount double, refund_amount double, gstin string, updated_at timestamp, src_file string, "
        "ingested_at timestamp"
    ),
    "order_lines": _schema(
        "line_id bigint, order_id string, line_no int, sku string, qty double, unit_price double, "
        "discount_pct double, tax_rate double, line_amount double, warehouse string, note string, "
        "delivered_at timestamp, updated_at timestamp, ingested_at timestamp"
    ),
    "product_feed": _schema(
        "sku string, title string, category string, price string, in_stock boolean, weight_kg double, "
        "uom string, launched_on string, description string, updated_at timestamp"
    ),
    "landing_events": _schema(
        "line_id bigint, src_file string, line_no bigint, payload string, received_at timestamp"
    ),
    "state_codes": _schema("state_code string, state_name string, zone string, gst_prefix string"),
    "mail_domains": _schema("domain string, is_disposable boolean"),
    "quality_rules": _schema(
        "rule_id bigint, dataset string, column_name string, rule_type string, params string, "
        "severity string, enabled boolean"
    ),
}

LANDING_TABLES = ["contacts", "contact_changes", "order_headers", "order_lines", "product_feed", "landing_events"]
REFERENCE_TABLES = ["state_codes", "mail_domains", "quality_rules"]

# Business key of each landing table.
PRIMARY_KEYS = {
    "contacts": "contact_id",
    "contact_changes": "change_id",
    "order_headers": "order_id",
    "order_lines": "line_id",
    "product_feed": "sku",
    "landing_events": "line_id",
}

# Foreign keys (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("order_headers", "contact_id", "contacts", "contact_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "sku", "product_feed", "sku"),
    ("contact_changes", "contact_id", "contacts", "contact_id"),
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table from ``base``; landing and reference tables get their declared schema."""
    ensure_utc(spark)
    reader = spark.read
    if declared and name in LANDING_SCHEMAS:
        reader = reader.schema(LANDING_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with the schema its files carry (used to check it against the declaration)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def spark_type_name(dt: T.DataType) -> str:
    """Spark's SQL name of a type; timestamps without time zone read from the landing zone are
    UTC wall-clock values and are reported as ``timestamp``."""
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return dt.simpleString()
