"""What to do with each column, decided by the values it holds and not by its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.numbers import parse_amount
from sieve.operators.metrics import dtypes, string_columns, union_all
from sieve.operators.profile import value_frequencies
from sieve.operators.semantics import semantic_types

LONGEST_PATTERN = 40
EMAIL_WITHIN = r"[^\s@\"]@[^\s@\"]+\.[a-zA-Z]{2,}"
# Kinds that semantic typing recognises by the form of single values.
FORMS = ["uuid", "email", "url", "ip_address", "date", "national_id", "boolean_like", "phone"]


def value_pattern(value: Column) -> Column:
    """The form of a text: each run of letters as 'a', each digit as '9', signs as they are; 'text' for long forms."""
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), r"\p{N}", "9"), r"(?U)\s+", " ")
    return F.when(F.length(form) > LONGEST_PATTERN, "text").otherwise(form)


def column_forms(df: DataFrame) -> DataFrame:
    """Counts of each column: rows, filled, n_distinct, most (rows of the most frequent value), pattern (the most frequent
    form, with pattern_rows), and rows that hold a number, a fraction, a JSON object or an e-mail address.

    Each distinct value is judged once, with the number of its rows."""
    rows_where = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    value = F.col("value")
    number = parse_amount(value)
    by_form = value_frequencies(df, df.columns).groupBy("column_name", value_pattern(value).alias("pattern")).agg(
        F.sum("count").alias("n"), F.count("value").alias("n_distinct"), F.max("count").alias("most"),
        rows_where(number.isNotNull()).alias("numbers"), rows_where(number != F.floor(number)).alias("fractions"),
        rows_where(value.rlike(r"^\s*\{(?s).*\}\s*$")).alias("objects"), rows_where(value.rlike(EMAIL_WITHIN)).alias("emails"),
    )
    filled = lambda c: F.when(F.col("pattern").isNotNull(), F.col(c))
    return by_form.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(filled("n")), F.lit(0)).alias("filled"), F.sum("n_distinct").alias("n_distinct"), F.max(filled("most")).alias("most"),
        F.max(F.when(F.col("pattern").isNotNull(), F.struct("n", "pattern"))).alias("top"),
        *[F.sum(c).alias(c) for c in ("numbers", "fractions", "objects", "emails")],
    ).select("*", F.col("top.pattern").alias("pattern"), F.col("top.n").alias("pattern_rows")).drop("top")


def column_treatments(df: DataFrame, dataset: str) -> DataFrame:
    """One row for each column: kind, sensitivity (high, medium, low), fill_strategy, and the figures behind them.

    kind: a form such as 'email' or 'date' that most values have; else 'json', 'identifier' (hardly any value twice, or
    long numbers of one form), 'measure', 'category' (each value ten times or more on average), 'name' (mostly two
    words), 'free_text' or 'text'; 'unknown' without values.  fill_strategy: 'median' for measures; 'most_frequent' for
    categories and flags where one value has half of the rows, else 'constant'; 'never' for identifiers; 'leave' for all others."""
    typed = {T.TimestampType: "date", T.TimestampNTZType: "date", T.DateType: "date", T.BooleanType: "boolean_like"}
    known = lambda c, t: df.sparkSession.range(1).select(F.lit(c).alias("column_name"), F.lit(typed.get(type(t))).cast("string").alias("typed"))
    out = union_all([known(c, t) for c, t in dtypes(df).items()]).join(column_forms(df), "column_name", "left")
    if string_columns(df):
        out = out.join(semantic_types(df, dataset).select("column_name", "semantic_type"), "column_name", "left")
    else:
        out = out.withColumn("semantic_type", F.lit(None).cast("string"))

    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("filled")), F.lit(0.0))
    digits = F.length(F.regexp_replace("pattern", "[^9]", ""))
    one_form = (share("pattern_rows") >= 0.9) & (digits >= 5)
    numeric = share("numbers") >= 0.8
    kind = (
        F.when(F.coalesce(F.col("filled"), F.lit(0)) == 0, "unknown")
        .when(F.col("typed").isNotNull(), F.col("typed"))
        .when(share("objects") >= 0.9, "json")
        .when(F.col("semantic_type").isin(FORMS), F.col("semantic_type"))
        .when(numeric & (share("fractions") > 0.01), "measure")
        .when(one_form | (share("n_distinct") >= 0.9) & (numeric | (digits >= 3)), "identifier")
        .when(numeric, "measure")
        .when(F.col("semantic_type") == "free_text", "free_text")
        .when(share("n_distinct") <= 0.1, "category")
        .when(F.col("pattern") == "a a", "name")
        .otherwise("text")
    )
    judged = out.withColumn("kind", kind)
    personal = F.col("kind").isin("email", "phone", "name", "ip_address") | (share("emails") >= 0.01)
    fill = (
        F.when(F.col("kind") == "measure", "median")
        .when(F.col("kind").isin("category", "boolean_like"), F.when(share("most") >= 0.5, "most_frequent").otherwise("constant"))
        .when(F.col("kind").isin("identifier", "uuid"), "never")
        .otherwise("leave")
    )
    return judged.select(
        F.lit(dataset).alias("dataset"), "column_name", "kind",
        F.when(F.col("kind") == "national_id", "high").when(personal, "medium").otherwise("low").alias("sensitivity"),
        fill.alias("fill_strategy"), "pattern", F.try_divide("pattern_rows", "filled").alias("pattern_share"),
        (1 - F.try_divide("filled", "rows")).alias("missing_share"), F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("distinct_values"),
    )
