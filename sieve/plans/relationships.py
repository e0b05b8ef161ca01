"""Duplicate and cross-table jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.text import KEY_PLACEHOLDERS, strip
from sieve.operators import duplicates, relationships
from sieve.operators.metrics import union_all
from sieve.operators.value_keys import foreign_keys_by_values
from sieve.sources.landing import FOREIGN_KEYS, LANDING_TABLES, PRIMARY_KEYS, REFERENCE_TABLES, read_table

RELATED_TABLES = ["contacts", "contact_changes", "order_headers", "order_lines", "product_feed"]
WAREHOUSE_TABLES = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def warehouse_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Foreign keys of the warehouse tables, where each table names its key columns differently."""
    return foreign_keys_by_values({t: read_table(spark, base, t) for t in WAREHOUSE_TABLES})


def landing_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate primary keys, fully duplicated rows and surplus repeats per landing table."""
    return union_all([duplicates.duplicate_summary(read_table(spark, base, t), t, PRIMARY_KEYS[t]) for t in LANDING_TABLES])


def business_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Missing and duplicated business keys, placeholders counted as missing."""
    keys = [("contacts", "contact_id"), ("order_headers", "order_id"), ("product_feed", "sku")]
    return union_all([duplicates.business_key_summary(read_table(spark, base, t), t, k, KEY_PLACEHOLDERS) for t, k in keys])


def order_line_repeat_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every order line with ``_is_duplicate`` marking all but one copy of identical rows."""
    return duplicates.flag_repeats(read_table(spark, base, "order_lines"))


def latest_order_versions(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each order header (by updated_at, ingested_at, src_file, status)."""
    orders = read_table(spark, base, "order_headers")
    kept = latest_orders(orders)
    return kept.select("order_id", "status", "amount", "updated_at", "ingested_at", "src_file")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Order headers deduplicated on lower(trim(order_id)), keeping the latest version."""
    key = F.lower(strip("order_id"))
    order = [F.col("updated_at"), F.col("ingested_at"), F.col("src_file"), F.col("status")]
    return duplicates.latest_per_key(orders, key, order)


def landing_relationships(spark: SparkSession, base: str) -> DataFrame:
    """Key relationships between tables, by value overlap, with cardinality and parent side."""
    tables = {t: read_table(spark, base, t) for t in RELATED_TABLES}
    return relationships.discover_relationships(tables)


def landing_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Child key values without a parent, per declared foreign key."""
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        rel = f"{child}.{ccol} -> {parent}.{pcol}"
        frames.append(relationships.orphan_keys(read_table(spark, base, child), ccol, read_table(spark, base, parent), pcol, rel))
    return union_all(frames)


def order_id_sides(spark: SparkSession, base: str) -> DataFrame:
    """Order ids present only in headers or only in lines."""
    return relationships.one_sided_keys(
        read_table(spark, base, "order_headers"), read_table(spark, base, "order_lines"), "order_id", "header_only", "line_only"
    )


def parent_order_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Parent order ids that match no order id."""
    return relationships.self_reference_orphans(read_table(spark, base, "order_headers"), "parent_order_id", "order_id")


def contact_sku_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Contact-to-product bridge through order lines and headers."""
    return relationships.bridge(
        read_table(spark, base, "order_lines"), read_table(spark, base, "order_headers"), "order_id", "contact_id", "sku"
    ).select("contact_id", "sku", "lines")


def landing_join_key_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Columns shared by name across landing tables."""
    return relationships.shared_columns(spark, {t: read_table(spark, base, t) for t in LANDING_TABLES})


def landing_load_order(spark: SparkSession, base: str) -> DataFrame:
    """Load order of the related tables: parents first, busier parents earlier."""
    present = [t for t in RELATED_TABLES if read_table(spark, base, t).columns]
    edges = [(c, p) for c, _, p, _ in FOREIGN_KEYS]
    return relationships.load_order(spark, present, edges)


def contact_id_type_drift(spark: SparkSession, base: str) -> DataFrame:
    """How contact ids are typed in each source: numbers, strings or nulls."""
    events = read_table(spark, base, "landing_events")
    v = F.try_parse_json("payload")
    parsed = events.select(v.alias("v")).where(F.schema_of_variant("v").startswith("OBJECT"))
    frames = [
        relationships.value_kinds(read_table(spark, base, "contacts"), "contacts", "contact_id"),
        relationships.value_kinds(read_table(spark, base, "order_headers"), "order_headers", "contact_id"),
    ]
    for obj in ["order", "contact"]:
        parent = F.try_variant_get("v", f"$.{obj}", "variant")
        child = F.try_variant_get("v", f"$.{obj}.contact_id", "variant")
        rows = parsed.where(F.schema_of_variant(parent).startswith("OBJECT")).select(relationships.json_kind(child).alias("kind"))
        frames.append(rows.groupBy("kind").agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(f"landing_events.{obj}").alias("source"), "kind", "count"))
    return union_all(frames)


def contacts_vs_changes_representation(spark: SparkSession, base: str) -> DataFrame:
    """Whether contacts and contact changes hold the same dataset in two representations."""
    return relationships.same_dataset_check(
        read_table(spark, base, "contacts"), "contacts", read_table(spark, base, "contact_changes"), "contact_changes", "contact_id"
    )


def landing_join_plan(spark: SparkSession, base: str) -> DataFrame:
    """For each discovered relationship: child side, orphan keys, recommended join type and a
    confidence score."""
    tables = {t: read_table(spark, base, t) for t in RELATED_TABLES}
    stats = union_all([
        relationships.relationship_stats(tables[a], a, tables[b], b, c) for a, b, c in relationships.candidate_key_pairs(tables)
    ])
    return relationships.join_plan(stats)


def all_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every landing and reference table."""
    return union_all([
        read_table(spark, base, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in LANDING_TABLES + REFERENCE_TABLES
    ])


# Reference SQL (DuckDB dialect) of the jobs above, used by the tests as second opinions.

ROW_COUNTS_SQL = """
SELECT 'contacts' AS table_name, count(*) AS rows FROM contacts
UNION ALL SELECT 'contact_changes', count(*) FROM contact_changes
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'product_feed', count(*) FROM product_feed
UNION ALL SELECT 'landing_events', count(*) FROM landing_events
UNION ALL SELECT 'state_codes', count(*) FROM state_codes
UNION ALL SELECT 'mail_domains', count(*) FROM mail_domains
UNION ALL SELECT 'quality_rules', count(*) FROM quality_rules
"""

ORPHAN_FOREIGN_KEYS_SQL = """
SELECT 'order_headers.contact_id -> contacts.contact_id' AS relationship, CAST(contact_id AS VARCHAR) AS key_value, count(*) AS rows
FROM order_headers WHERE contact_id IS NOT NULL
  AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
GROUP BY contact_id
UNION ALL
SELECT 'order_lines.order_id -> order_headers.order_id', order_id, count(*)
FROM order_lines WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'order_lines.sku -> product_feed.sku', sku, count(*)
FROM order_lines WHERE sku IS NOT NULL
  AND sku NOT IN (SELECT sku FROM product_feed WHERE sku IS NOT NULL)
GROUP BY sku
UNION ALL
SELECT 'contact_changes.contact_id -> contacts.contact_id', CAST(contact_id AS VARCHAR), count(*)
FROM contact_changes WHERE contact_id IS NOT NULL
  AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
GROUP BY contact_id
"""

ORDER_ID_SIDES_SQL = """
SELECT order_id, 'header_only' AS side FROM (
  SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL
  EXCEPT SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_id, 'line_only' FROM (
  SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL
  EXCEPT SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL)
"""

CONTACT_SKU_BRIDGE_SQL = """
WITH pairs AS (
  SELECT DISTINCT order_id, contact_id FROM order_headers WHERE order_id IS NOT NULL AND contact_id IS NOT NULL)
SELECT p.contact_id, l.sku, count(*) AS lines
FROM order_lines l JOIN pairs p ON l.order_id = p.order_id
WHERE l.sku IS NOT NULL
GROUP BY p.contact_id, l.sku
"""
