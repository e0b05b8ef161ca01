"""The nested event feed as linked tables: one for the events and one for each kind of list in them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.nested_json import records_of
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import write_and_read

RECORD_KEYS = ["line_id", "positions", "parent_table", "parent_positions"]


def plain_names(names: list[str], taken: list[str]) -> dict[str, str]:
    """A name of letters, digits and underscores for each of ``names``, all different and none of them ``taken``."""
    plain: dict[str, str] = {}
    for name in sorted(names):
        short = re.sub(r"\W+", "_", name.lower()).strip("_") or "unnamed"
        while short in taken or short in plain.values():
            short += "_"
        plain[name] = short
    return plain


def field_types(records: DataFrame) -> DataFrame:
    """The type that holds all values of each field (table_name, name): bigint, double, boolean or string."""
    fields = records.select("table_name", F.inline("fields"))
    only = lambda kind: F.coalesce(F.bool_and(F.when(F.col("kind") != "null", F.col("kind") == kind)), F.lit(False))
    whole = F.bool_and(F.when(F.col("kind") == "number", F.col("value").rlike(r"^-?\d{1,18}$")))
    kind = F.when(only("number") & whole, "bigint").when(only("number"), "double").when(only("boolean"), "boolean").otherwise("string")
    return fields.groupBy("table_name", "name").agg(kind.alias("type"))


def typed_table(records: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Records of one table with a column for each (field, column, type), and the key of their parent record."""
    values = F.map_from_entries(F.transform("fields", lambda f: F.struct(f["name"], f["value"])))
    parent = F.when(F.size("positions") > 0, F.slice("positions", F.lit(1), F.size("positions") - 1))
    keyed = records.select("line_id", "positions", "parent_table", parent.alias("parent_positions"), values.alias("_values"))
    return keyed.select(*RECORD_KEYS, *[F.try_element_at("_values", F.lit(name)).try_cast(kind).alias(column) for name, column, kind in columns])


def event_feed_to_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Take every payload apart into records and return them: line_id, table_name, positions, fields.

    Which tables and columns there are follows from the payloads.  Each table is written below ``tables`` with typed
    columns; ``columns`` says which field became which column.  Payloads that aren't JSON objects, or couldn't be
    rebuilt (a key twice, or with a dot), go to ``quarantine`` with the reason.  Re-deliveries are kept."""
    out_dir = out_dir or run_dir(spark, "event_tables")
    parsed = read_table(spark, base, "landing_events").withColumn("parsed", records_of("payload"))
    lines = write_and_read(parsed.select("*", "parsed.*").drop("parsed"), f"{out_dir}/parsed_lines")
    lines.where("problem IS NOT NULL").drop("records").write.parquet(f"{out_dir}/quarantine")
    records = write_and_read(lines.where("problem IS NULL").select("line_id", F.inline("records")), f"{out_dir}/records")

    types: dict[str, dict[str, str]] = {name: {} for name, in records.select("table_name").distinct().collect()}
    for table, name, kind in field_types(records).collect():  # one row for each field of the feed
        types[table][name] = kind
    folders, catalog = plain_names(list(types), []), []
    for table, fields in types.items():
        columns = [(name, column, fields[name]) for name, column in plain_names(list(fields), RECORD_KEYS).items()]
        catalog += [(table, folders[table], *column) for column in columns]
        typed_table(records.where(F.col("table_name") == table), columns).write.parquet(f"{out_dir}/tables/{folders[table]}")
    spark.createDataFrame(catalog, "table_name string, folder string, name string, column_name string, type string").write.parquet(f"{out_dir}/columns")
    return records.select("line_id", "table_name", "positions", "fields")
