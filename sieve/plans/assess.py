"""Full assessment of the landing tables: profile, issues, relationships and scores.

One run writes four tables below its folder (profile, issues, relationships, scores) and
returns the issues table.  What several checks need (issue counts and the frequencies of
values) is written there too, so that it is calculated once.  Every issue row has one schema, whatever check found it:

    dataset, column_name, issue_type, severity, count, fraction, message, fixability
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import checks, distribution, profile
from sieve.operators import scoring as score_ops
from sieve.operators.metrics import union_all
from sieve.plans import checks as check_jobs
from sieve.plans import profiling, relationships, scoring
from sieve.session import run_dir
from sieve.sources.landing import LANDING_TABLES, read_table
from sieve.sources.sinks import write_and_read

ISSUE_COLUMNS = ["dataset", "column_name", "issue_type", "severity", "count", "fraction", "message", "fixability"]


def _issue(df: DataFrame, dataset: Column, column: Column, issue_type: Column, severity: str, count: Column,
           message: Column, fixability: str) -> DataFrame:
    return df.select(
        dataset.alias("dataset"), column.alias("column_name"), issue_type.alias("issue_type"), F.lit(severity).alias("severity"),
        count.cast("bigint").alias("count"), F.lit(None).cast("double").alias("fraction"), message.alias("message"),
        F.lit(fixability).alias("fixability"),
    )


def distribution_issues(spark: SparkSession, base: str, relations: DataFrame, frequencies: dict[str, DataFrame]) -> DataFrame:
    """Distribution and table-level findings in the issue schema, from the tables, their
    ``relations`` and the value ``frequencies`` of each."""
    lit = F.lit

    def every_table(check) -> DataFrame:
        return union_all([check(read_table(spark, base, t), t) for t in LANDING_TABLES])

    def by_frequency(check) -> DataFrame:
        return union_all([check(read_table(spark, base, t), t, freq=frequencies[t]) for t in LANDING_TABLES])

    frames = [
        _issue(check_jobs.numeric_iqr_outliers(spark, base).groupBy("dataset", "column_name").count(),
               F.col("dataset"), F.col("column_name"), lit("iqr_outliers"), "medium", F.col("count"),
               F.format_string("%d values outside 1.5 IQR", F.col("count")), "auto"),
        _issue(check_jobs.numeric_zscore_outliers(spark, base).where("outliers > 0"), F.col("dataset"), F.col("column_name"),
               lit("zscore_outliers"), "medium", F.col("outliers"), F.format_string("%d values beyond 4 standard deviations", F.col("outliers")), "auto"),
        _issue(by_frequency(profile.low_variance), F.col("dataset"), F.col("column_name"), lit("low_variance"), "low",
               F.col("rows"), F.format_string("dominant value '%s' holds %.3f", F.col("dominant_value"), F.col("share")), "manual"),
        _issue(check_jobs.numeric_shape_anomalies(spark, base).where("precision_anomaly or round_anomaly or integer_as_float"),
               F.col("dataset"), F.col("column_name"), lit("numeric_shape"), "low", F.col("n"),
               F.format_string("integer share %.3f", F.col("int_share")), "manual"),
        _issue(check_jobs.date_distribution_anomalies(spark, base).where("wide_span or jan1 or month_end or weekend"),
               F.col("dataset"), F.col("column_name"), lit("date_distribution"), "low", F.col("n"),
               F.format_string("span %.1f years, jan-1 %.3f, month-end %.3f, weekend %.3f", "span_years", "jan1_share", "month_end_share", "weekend_share"),
               "manual"),
        _issue(every_table(distribution.string_length_outliers).where("long_values > 0"), F.col("dataset"), F.col("column_name"),
               lit("string_length_outlier"), "low", F.col("long_values"), F.format_string("%d values longer than %.0f", F.col("long_values"), F.col("limit")), "manual"),
        _issue(by_frequency(distribution.case_variants).groupBy("dataset", "column_name").agg(F.sum("rows").alias("rows")),
               F.col("dataset"), F.col("column_name"), lit("case_inconsistency"), "low", F.col("rows"), lit("values differ only by case"), "auto"),
        _issue(check_jobs.contact_ambiguous_booleans(spark, base), lit("contacts"), F.col("column_name"), lit("ambiguous_boolean"), "low",
               F.size("variants"), F.concat(lit("spellings: "), F.array_join("variants", ", ")), "auto"),
        _issue(by_frequency(distribution.systematic_placeholders), F.col("dataset"), F.col("column_name"), lit("systematic_placeholder"), "medium",
               F.col("rows"), F.format_string("'%s' holds %.3f", F.col("value"), F.col("share")), "auto"),
        _issue(check_jobs.landing_mixed_date_formats(spark, base).where("mixed_formats or tz_inconsistent"), F.col("dataset"), F.col("column_name"),
               lit("mixed_date_formats"), "medium", F.col("iso") + F.col("us") + F.col("eu"), lit("several date formats in one column"), "auto"),
        _issue(every_table(checks.mixed_numeric_text), F.col("dataset"), F.col("column_name"), lit("mixed_numeric_text"), "medium",
               F.col("rows"), F.format_string("numeric share %.3f", F.col("parse_rate")), "manual"),
        _issue(relationships.landing_orphans(spark, base).groupBy("relationship").agg(F.sum("rows").alias("rows")),
               F.split("relationship", r"\.")[0], F.split(F.split("relationship", r"\.")[1], " ")[0], lit("orphan_foreign_key"), "medium",
               F.col("rows"), F.col("relationship"), "auto"),
        _issue(relations.where("cardinality = 'M:N'"), F.col("left_table"), F.col("column_name"),
               lit("many_to_many"), "medium", F.col("overlap"), F.concat_ws(" ", "left_table", "right_table", "column_name"), "manual"),
    ]
    return union_all(frames)


def assess_landing_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Assess every landing table; writes profile, relationships, issues and scores, and
    returns the issues with their dataset's score."""
    out_dir = out_dir or run_dir(spark, "assessment")
    write_and_read(profiling.landing_column_profile(spark, base), f"{out_dir}/profile")
    relations = write_and_read(relationships.landing_relationships(spark, base), f"{out_dir}/relationships")
    counts, summary = scoring.landing_issues(spark, base, LANDING_TABLES)
    counts = write_and_read(counts, f"{out_dir}/issue_counts")
    frequencies = {
        t: write_and_read(profile.value_frequencies(df, df.columns, include_null=False), f"{out_dir}/frequencies/{t}")
        for t in LANDING_TABLES for df in [read_table(spark, base, t)]
    }
    row_issues = scoring.issue_manifest(counts).select(
        "dataset", "column_name", "issue_type", "severity", F.col("rows").alias("count"),
        F.lit(None).cast("double").alias("fraction"),
        F.format_string("%d rows fail %s", F.col("rows"), F.col("issue_type")).alias("message"),
        F.when(F.col("auto_fixable"), "auto").otherwise("manual").alias("fixability"),
    )
    table_rows = summary.select("dataset", F.col("rows").alias("table_rows"))
    issues = union_all([row_issues, distribution_issues(spark, base, relations, frequencies)]).join(table_rows, "dataset", "left")
    issues = issues.withColumn("fraction", F.try_divide(F.col("count"), F.col("table_rows"))).select(*ISSUE_COLUMNS)
    issues = write_and_read(issues, f"{out_dir}/issues")
    scores = write_and_read(score_ops.dq_scores(counts, summary), f"{out_dir}/scores")
    return issues.join(scores.withColumnRenamed("score", "dataset_score"), "dataset", "left")
