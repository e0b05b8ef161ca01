"""How the figures of order lines go together, and how they change over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import text as tx
from sieve.operators import ranks
from sieve.plans.products import clean_products_load
from sieve.sources.landing import read_table

LINE_FIGURES = ["qty", "unit_price", "discount_pct", "tax_rate", "line_amount"]
PRODUCT_FIGURES = ["price", "weight_kg"]
DEFAULT_CUT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def line_rank_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Spearman correlation of each pair of figures of the order lines (one row for each line_id) and of the clean
    product that each line names, if there is one."""
    lines = read_table(spark, base, "order_lines").dropDuplicates(["line_id"]).select(tx.strip("sku").alias("sku"), *LINE_FIGURES)
    products = clean_products_load(spark, base).select("sku", *PRODUCT_FIGURES)
    return ranks.rank_correlations(lines.join(products, "sku", "left"), [*LINE_FIGURES, *PRODUCT_FIGURES])


def line_periods_compared(spark: SparkSession, base: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Each column of the order lines (one row for each line_id) before ``cut`` and from then on, by time of ingestion:
    shares of missing values and the distance between the two distributions."""
    lines = read_table(spark, base, "order_lines").dropDuplicates(["line_id"])
    return ranks.compare_distributions(lines, F.col("ingested_at") >= F.lit(cut))
