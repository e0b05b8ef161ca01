"""Quality-check jobs over the landing tables: row, distribution and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.numbers import clean_double, parse_amount
from sieve.functions.text import strip
from sieve.operators import checks, distribution, domain, neardup, outliers
from sieve.operators.metrics import union_all
from sieve.plans.profiling import ASSESSED_TABLES, DATE_STRING_COLUMNS, TEXT_TABLES
from sieve.sources.landing import read_table

# Numeric row checks per table: (column, check).
NUMERIC_CHECKS = {
    "contacts": [("credit_limit", "non_numeric"), ("age", "negative"), ("contact_id", "zero_id"), ("age", "implausible_age")],
    "order_headers": [("amount", "non_numeric"), ("discount_amount", "negative"), ("refund_amount", "negative")],
    "order_lines": [
        ("qty", "negative"), ("unit_price", "negative"), ("line_amount", "negative"),
        ("discount_pct", "implausible_percentage"), ("tax_rate", "implausible_percentage"),
    ],
}

# Known (earlier, later) date pairs per table.
DATE_ORDER_PAIRS = {
    "order_headers": [("order_date", "ship_date"), ("order_date", "closed_date"), ("ship_date", "closed_date")],
    "contacts": [("joined_date", "updated_at")],
    "order_lines": [("updated_at", "delivered_at")],
}

# Free-text columns scanned for personal data.
FREE_TEXT_FIELDS = [("order_lines", "note"), ("product_feed", "description"), ("landing_events", "payload")]

# Date columns whose distribution is checked (strings use the date rule).
DATE_DISTRIBUTION_COLUMNS = {
    "contacts": ["joined_date"],
    "order_headers": ["order_date", "ship_date"],
    "order_lines": ["delivered_at"],
}


def landing_text_hygiene(spark: SparkSession, base: str) -> DataFrame:
    """Text hygiene counts of every string column."""
    return union_all([checks.text_hygiene(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_placeholders_and_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Placeholder tokens and sentinel numbers per column."""
    return union_all([checks.placeholder_and_sentinels(read_table(spark, base, t), t) for t in ASSESSED_TABLES])


def contact_email_checks(spark: SparkSession, base: str) -> DataFrame:
    """Format, disposable-domain and normalisation checks of contact e-mails."""
    return domain.email_checks(read_table(spark, base, "contacts"), read_table(spark, base, "mail_domains"))


def contact_national_ids(spark: SparkSession, base: str) -> DataFrame:
    """Aadhaar, PAN and GSTIN validation of contacts."""
    return domain.india_ids(read_table(spark, base, "contacts"), read_table(spark, base, "state_codes"))


def landing_date_validity(spark: SparkSession, base: str) -> DataFrame:
    """Unparseable, impossible, future and ancient values of the date-string columns."""
    return union_all([checks.date_validity(read_table(spark, base, t), t, cols) for t, cols in DATE_STRING_COLUMNS.items()])


def landing_numeric_checks(spark: SparkSession, base: str) -> DataFrame:
    """Non-numeric text, negatives, zero ids, implausible ages and percentages."""
    return union_all([checks.numeric_violations(read_table(spark, base, t), t, cs) for t, cs in NUMERIC_CHECKS.items()])


def landing_digit_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Digit-only and leading-zero values in text columns."""
    return union_all([checks.digit_patterns(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_date_order(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose later date precedes the earlier one."""
    return union_all([checks.date_order_violations(read_table(spark, base, t), t, ps) for t, ps in DATE_ORDER_PAIRS.items()])


def state_code_domain(spark: SparkSession, base: str) -> DataFrame:
    """State codes of contacts and changes that are not in the state reference table."""
    states = read_table(spark, base, "state_codes")
    return union_all([
        domain.invalid_codes(read_table(spark, base, t), t, "state_code", states, "state_code")
        for t in ["contacts", "contact_changes"]
    ])


def landing_functional_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """City -> state and sku -> unit price values with more than one dependent."""
    contacts = read_table(spark, base, "contacts")
    lines = read_table(spark, base, "order_lines")
    return union_all([
        distribution.functional_dependency(contacts, "city -> state_code", F.lower(strip("city")), F.upper(strip("state_code"))),
        distribution.functional_dependency(lines, "sku -> unit_price", F.col("sku"), clean_double("unit_price").cast("string")),
    ])


def conditional_rule_checks(spark: SparkSession, base: str) -> DataFrame:
    """Required-when, mutual-exclusion and at-least-one rules on orders and contacts."""
    orders = read_table(spark, base, "order_headers")
    contacts = read_table(spark, base, "contacts")
    status = F.lower(strip("status"))

    def blank(c):
        return F.col(c).isNull() | (strip(c) == "")

    order_rules = {
        "ship_date_when_shipped": (status == "shipped") & blank("ship_date"),
        "closed_date_when_closed": (status == "closed") & blank("closed_date"),
        "refund_xor_discount": F.col("refund_amount").isNotNull() & F.col("discount_amount").isNotNull(),
    }
    contact_rules = {"contact_reachable": blank("email") & blank("phone")}
    return union_all([
        checks.conditional_requirements(orders, "order_headers", order_rules),
        checks.conditional_requirements(contacts, "contacts", contact_rules),
    ])


def line_amount_formula_failures(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose line amount disagrees with qty x price x (1 - discount) by over 0.01."""
    lines = read_table(spark, base, "order_lines")
    expected = F.round(F.col("qty") * F.col("unit_price") * (1 - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100), 2)
    present = F.lit(True)
    for c in ["line_amount", "qty", "unit_price"]:
        present = present & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return lines.where(present & (F.abs(F.col("line_amount") - expected) > 0.01)).select(
        "line_id", "line_amount", expected.alias("expected")
    )


def landing_sensitive_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns holding personal data, by name or by content."""
    return union_all([checks.sensitive_columns(read_table(spark, base, t), t) for t in ["contacts", "order_headers", "contact_changes"]])


def free_text_pii_scan(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found inside free-text fields."""
    return union_all([checks.free_text_pii(read_table(spark, base, t), t, c) for t, c in FREE_TEXT_FIELDS])


def name_format_mix(spark: SparkSession, base: str) -> DataFrame:
    """'Last, First' versus 'First Last' mix in contact names."""
    return union_all([checks.name_format(read_table(spark, base, t), t) for t in ["contacts", "contact_changes"]])


def landing_mixed_numeric_text(spark: SparkSession, base: str) -> DataFrame:
    """String columns that mix numbers and text."""
    return union_all([checks.mixed_numeric_text(read_table(spark, base, t), t) for t in TEXT_TABLES]).drop("rows")


def landing_mixed_date_formats(spark: SparkSession, base: str) -> DataFrame:
    """Date columns mixing ISO, US and EU formats or zone marks."""
    return union_all([checks.mixed_date_formats(read_table(spark, base, t), t, cols) for t, cols in DATE_STRING_COLUMNS.items()])


def numeric_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    """IQR outlier rows of order-line quantities, prices and amounts and of order amounts."""
    lines = read_table(spark, base, "order_lines")
    orders = read_table(spark, base, "order_headers")
    return union_all([
        distribution.iqr_outlier_rows(
            lines, "order_lines", {c: clean_double(c) for c in ["qty", "unit_price", "line_amount"]}, F.col("line_id")
        ),
        distribution.iqr_outlier_rows(orders, "order_headers", {"amount": parse_amount("amount").cast("double")}, F.col("order_id")),
    ])


def numeric_zscore_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Values beyond four standard deviations, per numeric column."""
    return union_all([distribution.zscore_outliers(read_table(spark, base, t), t) for t in ["order_lines", "contacts", "product_feed"]])


def numeric_shape_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Precision, round-number and integer-as-float anomalies of double columns."""
    return union_all([distribution.numeric_shape(read_table(spark, base, t), t) for t in ["order_lines", "order_headers", "product_feed"]])


def date_distribution_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Span, January-1, month-end and weekend anomalies of date columns."""
    return union_all([distribution.date_distribution(read_table(spark, base, t), t, cols) for t, cols in DATE_DISTRIBUTION_COLUMNS.items()])


def text_length_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Text values far longer than their column's usual length."""
    return union_all([distribution.string_length_outliers(read_table(spark, base, t), t) for t in ["contacts", "order_lines", "product_feed"]])


def case_insensitive_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Values that differ only by case, with their spellings."""
    return union_all([distribution.case_variants(read_table(spark, base, t), t) for t in TEXT_TABLES])


def contact_ambiguous_booleans(spark: SparkSession, base: str) -> DataFrame:
    """Boolean-like contact columns written with three or more spellings."""
    return distribution.ambiguous_booleans(read_table(spark, base, "contacts"), "contacts")


def frequent_placeholders(spark: SparkSession, base: str) -> DataFrame:
    """Frequent values that look like placeholders."""
    return union_all([distribution.systematic_placeholders(read_table(spark, base, t), t) for t in TEXT_TABLES]).drop("rows")


def contact_name_tokens(spark: SparkSession, base: str) -> DataFrame:
    """All-caps names among mixed case and doubled first words in contact names."""
    return union_all([checks.name_tokens(read_table(spark, base, t), t, ["full_name"]) for t in ["contacts", "contact_changes"]])


def contact_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of contact ids whose name, e-mail, phone and city read alike (token-sorted
    similarity at or above 0.92)."""
    contacts = read_table(spark, base, "contacts")
    fields = ["full_name", "email", "phone", "city"]
    present = contacts.where(F.greatest(*[F.col(c).isNotNull() for c in fields]))
    text = F.concat_ws(" | ", *[F.coalesce(F.col(c), F.lit("None")) for c in fields])
    pairs = neardup.near_duplicate_pairs(present, "contact_id", text)
    return pairs.select(F.col("id_a").alias("contact_id_a"), F.col("id_b").alias("contact_id_b"), "similarity")


def order_line_multivariate_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Order lines far from the joint distribution of quantity, price, discount and amount
    (squared Mahalanobis distance in the top 2 %)."""
    lines = read_table(spark, base, "order_lines")
    return outliers.mahalanobis_outliers(lines, "line_id", ["qty", "unit_price", "discount_pct", "line_amount"]).where("is_outlier")


# Reference SQL (DuckDB dialect) of the jobs above, used by the tests as second opinions.
# Trimming removes white space at both ends, as the library's strip does for ASCII text.

CONDITIONAL_RULES_SQL = """
WITH o AS (
  SELECT lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s,
         ship_date, closed_date, refund_amount, discount_amount FROM order_headers)
SELECT 'ship_date_when_shipped' AS rule, 'order_headers' AS dataset,
       count(*) FILTER (WHERE s = 'shipped' AND (ship_date IS NULL OR regexp_replace(ship_date, '^\\s+|\\s+$', '', 'g') = '')) AS violations FROM o
UNION ALL
SELECT 'closed_date_when_closed', 'order_headers',
       count(*) FILTER (WHERE s = 'closed' AND (closed_date IS NULL OR regexp_replace(closed_date, '^\\s+|\\s+$', '', 'g') = '')) FROM o
UNION ALL
SELECT 'refund_xor_discount', 'order_headers',
       count(*) FILTER (WHERE refund_amount IS NOT NULL AND discount_amount IS NOT NULL) FROM o
UNION ALL
SELECT 'contact_reachable', 'contacts',
       count(*) FILTER (WHERE (email IS NULL OR regexp_replace(email, '^\\s+|\\s+$', '', 'g') = '')
                          AND (phone IS NULL OR regexp_replace(phone, '^\\s+|\\s+$', '', 'g') = '')) FROM contacts
"""
