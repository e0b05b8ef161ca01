"""Single-purpose cleaning jobs over the landing tables (one step family each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import pii
from sieve.functions import text as tx
from sieve.functions.dates import parse_date
from sieve.functions.phone import digits_only
from sieve.operators import cleaning
from sieve.operators.metrics import string_columns, union_all
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import write_table

# Product categories in their canonical spelling.
PRODUCT_CATEGORIES = ["Electronics", "Home & Kitchen", "Grocery", "Apparel", "Books", "Toys", "Beauty", "Hardware", "Stationery", "Sports"]

# Order statuses accepted by the order domain.
ORDER_STATUSES = ["pending", "shipped", "delivered", "cancelled", "closed", "returned"]

# Currency spellings and their codes.
CURRENCY_CODES = {"inr": "INR", "rs": "INR", "rs.": "INR", "₹": "INR", "usd": "USD", "$": "USD"}

# Contact age codes that mean "unknown".
AGE_SENTINELS = [-1, 0, 999]
# Credit-limit codes that mean "unknown".
CREDIT_LIMIT_SENTINELS = ["-999", "99999", "-1", "0"]


def standardized_products(spark: SparkSession, base: str) -> DataFrame:
    """Product titles trimmed and collapsed, categories in canonical case, units lower-case."""
    p = read_table(spark, base, "product_feed")
    category = F.coalesce(
        F.element_at(F.create_map(*[x for c in PRODUCT_CATEGORIES for x in (F.lit(c.lower()), F.lit(c))]), F.lower(tx.collapse_ws("category"))),
        tx.strip("category"),
    )
    return p.select("sku", tx.collapse_ws("title").alias("title"), category.alias("category"), F.lower(tx.strip("uom")).alias("uom"))


def median_filled_prices(spark: SparkSession, base: str) -> DataFrame:
    """Order-line prices and discounts with missing values filled by the column median."""
    lines = read_table(spark, base, "order_lines").select("line_id", "unit_price", "discount_pct")
    filled = cleaning.fill_with_median(lines, ["unit_price", "discount_pct"])
    return filled.select("line_id", "unit_price", "discount_pct", "is_missing_unit_price", "is_missing_discount_pct")


def filled_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with missing prices set to the mean, discounts to 0 and notes to empty text;
    missing order ids and skus are flagged."""
    lines = read_table(spark, base, "order_lines").select("line_id", "order_id", "sku", "unit_price", "discount_pct", "note")
    return cleaning.fill_missing(lines, means=["unit_price"], constants={"discount_pct": 0.0, "note": ""}, keys=["order_id", "sku"])


def contact_sentinels_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Contact age and credit limit with sentinel codes replaced by null."""
    c = read_table(spark, base, "contacts")
    return c.select(
        "contact_id",
        cleaning.nullify_values("age", AGE_SENTINELS).alias("age"),
        cleaning.nullify_trimmed_values("credit_limit", CREDIT_LIMIT_SENTINELS).alias("credit_limit"),
    )


def contact_joined_dates(spark: SparkSession, base: str) -> DataFrame:
    """Joined dates parsed by the date rule, with a flag for values that did not parse."""
    c = read_table(spark, base, "contacts")
    joined_on = F.to_date(parse_date("joined_date"))
    return c.select(
        "contact_id",
        "joined_date",
        joined_on.alias("joined_on"),
        (~tx.is_blank_or_null("joined_date") & joined_on.isNull()).alias("is_invalid_joined_date"),
    )


def contact_phone_forms(spark: SparkSession, base: str) -> DataFrame:
    """Phone digits, their SHA-256 hash and a masked form."""
    c = read_table(spark, base, "contacts")
    d = digits_only("phone")
    return c.select(
        "contact_id",
        d.alias("phone_digits"),
        pii.phone_hash("phone").alias("phone_hash"),
        F.when(d.isNotNull(), F.concat(F.lit("***"), F.substring(d, -4, 4))).alias("phone_masked"),
    )


def unit_price_outlier_treatments(spark: SparkSession, base: str) -> DataFrame:
    """Unit-price IQR outliers clipped, capped to the median and flagged."""
    lines = read_table(spark, base, "order_lines").select("line_id", "unit_price")
    return cleaning.treat_outliers(lines, "unit_price").select("line_id", "unit_price", "clipped", "capped", "unit_price_outlier_flagged")


def contact_active_flags(spark: SparkSession, base: str) -> DataFrame:
    """Yes/no-style activity text mapped to 1/0."""
    c = read_table(spark, base, "contacts")
    return c.select("contact_id", "is_active", cleaning.boolean_flag("is_active").alias("is_active_flag"))


def order_dates_without_dummies(spark: SparkSession, base: str) -> DataFrame:
    """Order timestamps with dummy (1 January) and future dates nulled."""
    o = read_table(spark, base, "order_headers")
    return o.select("order_id", "order_date", cleaning.nullify_dummy_and_future(parse_date("order_date")).alias("order_ts"))


def masked_contacts(spark: SparkSession, base: str) -> DataFrame:
    """A shareable copy of contacts with personal data masked."""
    c = read_table(spark, base, "contacts")
    return c.select(
        "contact_id",
        pii.mask_name("full_name").alias("full_name"),
        pii.mask_email("email").alias("email"),
        pii.mask_phone("phone").alias("phone"),
        pii.mask_secret("aadhaar").alias("aadhaar"),
        pii.mask_secret("pan").alias("pan"),
    )


def product_placeholders_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Every string column of the product feed with placeholder tokens set to null."""
    p = read_table(spark, base, "product_feed")
    return p.select(*[cleaning.nullify_placeholders(c).alias(c) for c in string_columns(p)])


def order_line_orphan_modes(spark: SparkSession, base: str) -> DataFrame:
    """Orphan order lines handled four ways: flag, reject, null the key, unknown parent."""
    lines = read_table(spark, base, "order_lines").select("line_id", "order_id")
    parents = read_table(spark, base, "order_headers").where(F.col("order_id").isNotNull()).select("order_id").distinct()
    modes = cleaning.referential_modes(lines, parents, "order_id")
    return union_all([df.select(F.lit(m).alias("mode"), "line_id", "order_id", "is_orphan") for m, df in modes.items()])


def reachable_contacts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Contacts with an e-mail or a phone; the others are written to a quarantine table."""
    c = read_table(spark, base, "contacts")
    reachable = ~tx.is_blank_or_null("email") | ~tx.is_blank_or_null("phone")
    out_dir = out_dir or run_dir(spark, "at_least_one")
    write_table(c.where(~reachable), f"{out_dir}/quarantine_contacts_unreachable", mode="append")
    return c.where(reachable).select("contact_id", "email", "phone")


def order_status_domain(spark: SparkSession, base: str) -> DataFrame:
    """Status domain enforced two ways: drop invalid rows, or null the value (never-drop)."""
    o = read_table(spark, base, "order_headers")
    ok = cleaning.in_domain("status", ORDER_STATUSES)
    clean = F.lower(tx.strip("status"))
    drop = o.where(ok).select(F.lit("drop").alias("mode"), "order_id", clean.alias("status"))
    keep = o.select(F.lit("never_drop").alias("mode"), "order_id", F.when(ok, clean).alias("status"))
    return drop.unionByName(keep)


def order_currency_codes(spark: SparkSession, base: str) -> DataFrame:
    """Currency spellings mapped to ISO codes."""
    o = read_table(spark, base, "order_headers")
    return o.select("order_id", "currency", cleaning.replace_map("currency", CURRENCY_CODES).alias("currency_code"))


def clean_product_titles(spark: SparkSession, base: str) -> DataFrame:
    """Product titles without markup and punctuation."""
    p = read_table(spark, base, "product_feed")
    return p.select("sku", "title", tx.strip_markup("title").alias("title_clean"))
