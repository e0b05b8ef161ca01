"""Product load: one typed row per product, with invalid values and defaults from lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import text as tx
from sieve.functions.dates import parse_date
from sieve.functions.numbers import clean_double
from sieve.operators.duplicates import latest_per_key
from sieve.operators.metrics import one_row
from sieve.plans.cleaning import PRODUCT_CATEGORIES
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import append_table, write_and_read

# Values of product columns that stand for "unknown", and what a missing value becomes.
INVALID_VALUES = [("price", "0"), ("price", "9999"), ("weight_kg", "0"), ("weight_kg", "-1")]
DEFAULT_VALUES = [("category", "Unknown"), ("uom", "Unknown")]


def typed_products(feed: DataFrame) -> DataFrame:
    """Product rows with trimmed text, canonical categories and typed numbers and dates."""
    text = lambda c: F.nullif(tx.collapse_ws(c), F.lit(""))
    category = text("category")
    spelling = F.create_map(*[F.lit(v) for c in PRODUCT_CATEGORIES for v in (c.lower(), c)])
    price = F.regexp_replace(tx.strip("price"), ",", "").try_cast("decimal(38,10)")
    return feed.select(
        tx.strip("sku").alias("sku"),
        text(F.regexp_replace("title", tx.HTML_TAG, "")).alias("title"),
        F.coalesce(F.element_at(spelling, F.lower(category)), category).alias("category"),
        F.lower(text("uom")).alias("uom"),
        F.when(price >= 0, F.round(price, 2).try_cast("decimal(18,2)")).alias("price"),
        clean_double("weight_kg").alias("weight_kg"),
        F.to_date(parse_date("launched_on")).alias("launched_on"),
        "updated_at",
    )


def apply_lookups(df: DataFrame, invalid: DataFrame, defaults: DataFrame) -> DataFrame:
    """``df`` with the ``invalid`` values (column_name, value) of each column set to null, and
    nulls then set to the column's default (column_name, value).  The lookup tables hold a few
    rows for each column and are read as literals."""
    types = dict(df.dtypes)
    columns: dict[str, Column] = {}
    for c, value in invalid.collect():
        x = columns.get(c, F.col(c))
        columns[c] = F.when(~x.eqNullSafe(F.lit(value).cast(types[c])), x)
    for c, value in defaults.collect():
        columns[c] = F.coalesce(columns.get(c, F.col(c)), F.lit(value).cast(types[c]))
    return df.withColumns(columns)


def latest_products(rows: DataFrame, invalid: DataFrame, defaults: DataFrame) -> DataFrame:
    """The latest row of each sku, cleaned; of rows equally late, the greatest values win."""
    order = [F.col(c) for c in ["updated_at", "price", "weight_kg", "category", "uom", "launched_on", "title"]]
    return latest_per_key(apply_lookups(typed_products(rows), invalid, defaults), F.col("sku"), order)


def clean_products_load(spark: SparkSession, base: str, out_dir: str | None = None, invalid_values: list[tuple[str, str]] = INVALID_VALUES,
                        default_values: list[tuple[str, str]] = DEFAULT_VALUES) -> DataFrame:
    """Cleanse the product feed to the latest row per sku (written), quarantining rows without
    a sku and logging read, quarantined and written counts.  Both lookup tables are written."""
    out_dir = out_dir or run_dir(spark, "products_load")
    run_id = out_dir.rsplit("/", 1)[-1]
    schema = "column_name string, value string"
    invalid = write_and_read(spark.createDataFrame(invalid_values, schema), f"{out_dir}/invalid_values")
    defaults = write_and_read(spark.createDataFrame(default_values, schema), f"{out_dir}/default_values")

    raw = read_table(spark, base, "product_feed")
    keyless = tx.is_blank_or_null("sku")
    append_table(raw.where(keyless).withColumn("run_id", F.lit(run_id)), f"{out_dir}/products_quarantine")
    written = write_and_read(latest_products(raw.where(~keyless), invalid, defaults), f"{out_dir}/products_clean")

    read = one_row(raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(keyless).alias("quarantined")))
    log = [("products", run_id, read["rows"], read["quarantined"], written.count())]
    append_table(spark.createDataFrame(log, "table_name string, run_id string, read bigint, quarantined bigint, written bigint"), f"{out_dir}/run_log")
    return written
