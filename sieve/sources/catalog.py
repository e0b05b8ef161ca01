"""Schemas and read-only SQL over registered tables.

Schema operators read only metadata (``DataFrame.schema``); their small results are built
from the schema on the driver.  ``guarded_select`` lets a user run one read-only SELECT over
temporary views and refuses everything else before Spark sees it (``spark.sql`` would run a
DDL or DML statement eagerly).
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.sources.landing import spark_type_name

# Words that make a statement something other than a read-only query.
FORBIDDEN_WORDS = [
    "insert", "update", "delete", "merge", "drop", "create", "alter", "truncate", "grant", "revoke",
    "refresh", "cache", "uncache", "set", "reset", "add", "load", "msck", "use", "analyze",
    "repair", "export", "import", "call", "declare", "execute",
    "reflect", "try_reflect", "java_method",  # these run any Java method
]


class RejectedQuery(ValueError):
    """The SQL text is not a single read-only SELECT."""


def schema_rows(df: DataFrame) -> list[tuple[str, int, str, bool]]:
    return [(f.name, i + 1, spark_type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)]


def schema_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position, data_type, nullable) of every table."""
    rows = [(t, c, pos, typ, nullable) for t, df in tables.items() for c, pos, typ, nullable in schema_rows(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, nullable boolean")


def conformance(spark: SparkSession, dataset: str, declared: T.StructType, actual: DataFrame) -> DataFrame:
    """Declared versus actual columns: ok, missing, extra, type_mismatch or moved."""
    dec = {f.name: (i, spark_type_name(f.dataType)) for i, f in enumerate(declared.fields)}
    act = {f.name: (i, spark_type_name(f.dataType)) for i, f in enumerate(actual.schema.fields)}
    rows = []
    for name in list(dec) + [n for n in act if n not in dec]:
        d, a = dec.get(name), act.get(name)
        if d and not a:
            status = "missing"
        elif a and not d:
            status = "extra"
        elif d[1] != a[1]:
            status = "type_mismatch"
        elif d[0] != a[0]:
            status = "moved"
        else:
            status = "ok"
        rows.append((dataset, name, d[1] if d else None, a[1] if a else None, status))
    return spark.createDataFrame(rows, "dataset string, column_name string, expected_type string, actual_type string, status string")


def schema_diff(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """Columns added (only in B), removed (only in A) or with a changed type."""
    ta = {f.name: spark_type_name(f.dataType) for f in a.schema.fields}
    tb = {f.name: spark_type_name(f.dataType) for f in b.schema.fields}
    rows = []
    for name in list(ta) + [n for n in tb if n not in ta]:
        if name not in tb:
            rows.append((name, "removed", ta[name], None))
        elif name not in ta:
            rows.append((name, "added", None, tb[name]))
        elif ta[name] != tb[name]:
            rows.append((name, "type_changed", ta[name], tb[name]))
    return spark.createDataFrame(rows, "column_name string, change string, type_a string, type_b string")


def _strip_literals_and_comments(sql: str) -> str:
    sql = re.sub(r"--[^\n]*", " ", sql)
    sql = re.sub(r"/\*.*?\*/", " ", sql, flags=re.S)
    sql = re.sub(r"'(?:[^'\\]|\\.|'')*'", "''", sql)
    sql = re.sub(r'"(?:[^"\\]|\\.)*"', '""', sql)
    return re.sub(r"`[^`]*`", "``", sql)


def check_select(sql: str) -> str:
    """The statement without a trailing ';' if it is one read-only SELECT (or WITH ... SELECT);
    raises ``RejectedQuery`` otherwise."""
    text = sql.strip().rstrip(";").strip()
    bare = _strip_literals_and_comments(text)
    if ";" in bare:
        raise RejectedQuery("only one statement is allowed")
    words = re.findall(r"[A-Za-z_]+", bare.lower())
    if not words or words[0] not in ("select", "with"):
        raise RejectedQuery("only SELECT queries are allowed")
    bad = sorted(set(words) & set(FORBIDDEN_WORDS))
    if bad:
        raise RejectedQuery(f"statement contains {', '.join(bad)}")
    if re.search(r"\b(from|join)\s+\w+\s*\.\s*``", bare, re.I):
        raise RejectedQuery("files can't be read by path")
    return text


def check_relations(spark: SparkSession, sql: str, allowed: set[str]) -> None:
    """Raises ``RejectedQuery`` if the statement reads anything but the ``allowed`` views and what it
    defines itself.  Looks at the statement as Spark parses it, before any name is looked up."""
    nodes, read, known = [json.loads(spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toJSON())], set(), {f"[{x.lower()}]" for x in allowed}
    while nodes:
        node = nodes.pop()
        if isinstance(node, list):
            nodes += node
        elif isinstance(node, dict):
            nodes += node.values()
            if node.get("class", "").endswith(".UnresolvedRelation"):
                read.add(node["multipartIdentifier"].lower())
            known |= {f"[{x['_1'].lower()}]" for x in node.get("cteRelations", [])}
    outside = sorted(x for x in read if x not in known or not re.fullmatch(r"\[\w+\]", x))  # paths and other databases have several parts
    if outside:
        raise RejectedQuery(f"can't read {', '.join(outside)}")


def guarded_select(spark: SparkSession, sql: str, tables: dict[str, DataFrame], max_rows: int = 10_000) -> DataFrame:
    """Run one read-only SELECT over ``tables`` (registered as temporary views) with a row
    limit; anything else raises ``RejectedQuery`` before Spark runs any of it."""
    text = check_select(sql)
    check_relations(spark, text, set(tables))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text).limit(max_rows)


def preview(df: DataFrame, rows: int = 10_000) -> DataFrame:
    """The first ``rows`` rows of a table (a limit; no full scan is needed)."""
    return df.limit(rows)


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables and views the session's catalog knows, with database and type."""
    rows = [(t.name, t.database, t.tableType, t.isTemporary) for t in spark.catalog.listTables()]
    return spark.createDataFrame(rows, "table_name string, database string, table_type string, is_temporary boolean")


def describe_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """(dataset, rows, columns) of loaded datasets, counted by Spark."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns"))
              for n, df in datasets.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
