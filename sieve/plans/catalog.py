"""Schema jobs over the landing tables and the guarded SQL entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.operators.metrics import union_all
from sieve.sources import catalog
from sieve.sources.landing import LANDING_SCHEMAS, LANDING_TABLES, REFERENCE_TABLES, read_raw, read_table

# Example of a user query answered through the guard: orders per raw status value.
ORDERS_BY_STATUS_SQL = "SELECT status, count(*) AS orders FROM order_headers GROUP BY status ORDER BY orders DESC, status"


def landing_schema_listing(spark: SparkSession, base: str) -> DataFrame:
    """Columns of every landing and reference table as the files report them."""
    return catalog.schema_listing(spark, {t: read_raw(spark, base, t) for t in LANDING_TABLES + REFERENCE_TABLES})


def landing_schema_conformance(spark: SparkSession, base: str) -> DataFrame:
    """Each landing table's file schema against its declared schema."""
    return union_all([catalog.conformance(spark, t, LANDING_SCHEMAS[t], read_raw(spark, base, t)) for t in LANDING_TABLES])


def contact_schema_diff(spark: SparkSession, base: str) -> DataFrame:
    """Schema diff of contacts (version A) against contact changes (version B)."""
    return catalog.schema_diff(spark, read_table(spark, base, "contacts"), read_table(spark, base, "contact_changes"))


def orders_guarded_select(spark: SparkSession, base: str, sql: str = ORDERS_BY_STATUS_SQL, max_rows: int = 10_000) -> DataFrame:
    """A user's read-only SELECT over the order headers, limited to ``max_rows`` rows."""
    return catalog.guarded_select(spark, sql, {"order_headers": read_table(spark, base, "order_headers")}, max_rows)
