"""Cleaning that follows from what is found: text problems become steps, the steps run, and the tables are
assessed again."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import text as tx
from sieve.operators.cleaning import Step, apply_steps, column_step
from sieve.operators.metrics import stack_values, string_columns, union_all
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import write_and_read

TABLES = ["contacts", "order_headers", "order_lines", "product_feed"]


class TextIssue(NamedTuple):
    """A text problem, the step that mends it, and the kind of step that reports name."""

    name: str
    step: str
    params: dict
    action: str


# In the order in which the steps run; each one is judged on what the steps before it leave.
TEXT_ISSUES = [
    TextIssue("control_characters", "regex_replace", {"pattern": tx.CONTROL}, "regex_replace"),
    TextIssue("markup", "remove_tags", {}, "regex_replace"),
    TextIssue("white_space", "collapse_whitespace", {}, "trim"),
    TextIssue("no_content", "nullify_punctuation", {"tokens": tx.PLACEHOLDERS}, "nullify_punctuation"),
]


def assess_text(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each text column that has values: how many rows each issue affects (``issue_rows``, in the order
    of TEXT_ISSUES), how many rows cleaning would change and make null, and the number of distinct values.

    Equal values are counted before they are judged, so a frequent value costs no more than a rare one."""
    stacked = [
        stack_values(df, string_columns(df)).select(F.lit(name).alias("dataset"), "column_name", F.col("value").alias("v0"))
        for name, df in tables.items()
    ]
    judged = union_all(stacked).where("v0 IS NOT NULL").groupBy("dataset", "column_name", "v0").agg(F.count(F.lit(1)).alias("n"))
    for i, issue in enumerate(TEXT_ISSUES):
        judged = judged.withColumn(f"v{i + 1}", column_step(issue.step, f"v{i}", issue.params))
    last = f"v{len(TEXT_ISSUES)}"
    rows_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    # a value that a step made null is no issue of the steps after it
    affected = [rows_where(F.col(f"v{i}").isNotNull() & ~F.col(f"v{i}").eqNullSafe(F.col(f"v{i + 1}"))) for i in range(len(TEXT_ISSUES))]
    return judged.groupBy("dataset", "column_name").agg(
        F.array(*affected).alias("issue_rows"),
        rows_where(~F.col("v0").eqNullSafe(F.col(last))).alias("changed_rows"),
        rows_where(F.col(last).isNull()).alias("nulled_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def found_issues(assessed: DataFrame) -> DataFrame:
    """One row for each issue that a column has, with the rows affected and its place in the order of steps."""
    issues = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(x.name).alias("issue_type"), F.lit(x.step).alias("step"), F.col("issue_rows")[i].alias("affected_rows"))
        for i, x in enumerate(TEXT_ISSUES)
    ])
    return assessed.select("dataset", "column_name", F.inline(issues)).where("affected_rows > 0")


def clean_by_found_issues(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Find text problems in the landing tables, run the steps that mend them, and look again.

    Written below ``out_dir``: ``issues`` with the rows that each affects, the ordered ``steps``, the
    cleaned tables below ``clean``, and ``issues_left``, which is empty unless a step failed to do its work.
    Returns one row for each text column with a changed value.  No row is dropped."""
    out_dir = out_dir or run_dir(spark, "issue_cleaning")
    tables = {name: read_table(spark, base, name) for name in TABLES}
    before = write_and_read(assess_text(tables), f"{out_dir}/assessed")
    issues = write_and_read(found_issues(before), f"{out_dir}/issues")
    plan = write_and_read(issues.select("dataset", "step_no", "column_name", "step"), f"{out_dir}/steps")

    params = {x.step: x.params for x in TEXT_ISSUES}
    steps: dict[str, list[Step]] = {name: [] for name in TABLES}
    for row in plan.orderBy("step_no", "column_name").collect():  # at most one for each column and issue
        steps[row.dataset].append(Step(row.step, row.column_name, params[row.step]))
    clean = {name: write_and_read(apply_steps(df, steps[name]), f"{out_dir}/clean/{name}") for name, df in tables.items()}

    after = write_and_read(assess_text(clean), f"{out_dir}/assessed_again")
    write_and_read(found_issues(after), f"{out_dir}/issues_left")
    taken = [F.when(F.col("issue_rows")[i] > 0, F.lit(x.action)) for i, x in enumerate(TEXT_ISSUES)]
    left = after.select("dataset", "column_name", F.col("distinct_values").alias("distinct_after"))
    return before.where("changed_rows > 0").join(left, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", F.array_distinct(F.array_compact(F.array(*taken))).alias("actions"),
        "changed_rows", "nulled_rows", F.coalesce("distinct_after", F.lit(0)).cast("bigint").alias("distinct_after"),
    )
