"""Assertions that users write as text, as Spark conditions.

The text is read as a Python expression but never run.  Only the forms below are known; everything else is refused,
and so are comparisons of different kinds, such as a text with a number.  A test on a missing value (null, NaN) is
unknown, as in SQL.  A division by zero is unknown too."""

from __future__ import annotations

import ast
import operator
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import text as tx
from sieve.functions.numbers import clean_double

COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge}
ARITHMETIC = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: F.try_divide}
NULL_TESTS = {"isnull": Column.isNull, "isna": Column.isNull, "notnull": Column.isNotNull, "notna": Column.isNotNull}
# Tests and changes of text, by the name after '.str.', with the kind of their result.
TEXT_CALLS = {
    "len": ("number", F.length), "strip": ("text", tx.strip),
    "isalpha": ("boolean", lambda c: c.rlike(r"\A\p{L}+\z")), "isspace": ("boolean", lambda c: c.rlike(rf"(?U)\A{tx.WS}+\z")),
}
TEXT_TESTS = {
    "contains": lambda c, pattern: c.rlike(f"(?U){pattern}"), "match": lambda c, pattern: c.rlike(rf"(?U)\A(?:{pattern})"),
    "startswith": Column.startswith, "endswith": Column.endswith,
}


class Refused(Exception):
    """The text holds something that assertions may not use."""


class Term(NamedTuple):
    """Part of an assertion: text, number, boolean, time, or null for the literal None."""

    kind: str
    value: Column


def _kind(data_type: T.DataType) -> str:
    kinds = {"text": T.StringType, "boolean": T.BooleanType, "number": T.NumericType, "time": (T.TimestampType, T.TimestampNTZType, T.DateType)}
    return next((kind for kind, types in kinds.items() if isinstance(data_type, types)), "other")


class _Reader:
    def __init__(self, df: DataFrame) -> None:
        self.df, self.types = df, {f.name: f.dataType for f in df.schema.fields}

    def need(self, term: Term, *kinds: str) -> Column:
        if term.kind not in (*kinds, "null"):
            raise Refused(f"{term.kind} where {' or '.join(kinds)} is needed")
        return term.value

    def literal(self, node: ast.expr) -> object:
        if isinstance(node, ast.Constant) and (node.value is None or type(node.value) in (str, int, float, bool)):
            too_long = type(node.value) is int and abs(node.value) >= 2**63
            return float(node.value) if too_long else node.value
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub) and isinstance(node.operand, ast.Constant) and type(node.operand.value) in (int, float):
            return -self.literal(node.operand)
        raise Refused("no literal")

    def read(self, node: ast.expr) -> Term:
        if isinstance(node, ast.Constant):
            value = self.literal(node)
            kind = {type(None): "null", str: "text", bool: "boolean"}.get(type(value), "number")
            return Term(kind, F.lit(value))
        if isinstance(node, ast.Name) and node.id in self.types:
            column = F.col(f"`{node.id}`")
            fractional = isinstance(self.types[node.id], (T.DoubleType, T.FloatType))
            return Term(_kind(self.types[node.id]), clean_double(column) if fractional else column)
        if isinstance(node, ast.BoolOp):
            parts = [self.need(self.read(part), "boolean") for part in node.values]
            joined = parts[0]
            for part in parts[1:]:
                joined = joined & part if isinstance(node.op, ast.And) else joined | part
            return Term("boolean", joined)
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
            return Term("boolean", ~self.need(self.read(node.operand), "boolean"))
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
            value = self.need(self.read(node.operand), "number").cast("double")
            return Term("number", -value if isinstance(node.op, ast.USub) else value)
        if isinstance(node, ast.BinOp) and type(node.op) in ARITHMETIC:
            sides = [self.need(self.read(side), "number").cast("double") for side in (node.left, node.right)]
            return Term("number", clean_double(ARITHMETIC[type(node.op)](*sides)))
        if isinstance(node, ast.Compare) and all(type(op) in COMPARISONS for op in node.ops):
            terms, holds = [self.read(x) for x in (node.left, *node.comparators)], F.lit(True)
            for op, a, b in zip(node.ops, terms, terms[1:]):
                if a.kind == "other" or b.kind == "other":
                    raise Refused("values without order")
                self.need(a, b.kind if b.kind != "null" else a.kind)
                holds = holds & COMPARISONS[type(op)](a.value, b.value)
            return Term("boolean", holds)
        if isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute) and not node.keywords:
            return self.call(node.func, node.args)
        raise Refused(f"{type(node).__name__} isn't allowed")

    def call(self, function: ast.Attribute, arguments: list[ast.expr]) -> Term:
        name, of = function.attr, function.value
        if isinstance(of, ast.Attribute) and of.attr == "str":
            text = self.need(self.read(of.value), "text")
            if name in TEXT_CALLS and not arguments:
                kind, change = TEXT_CALLS[name]
                return Term(kind, change(text))
            if name in TEXT_TESTS and len(arguments) == 1 and isinstance(wanted := self.literal(arguments[0]), str):
                if name in ("contains", "match"):
                    self.df.sparkSession.range(1).select(TEXT_TESTS[name](F.lit(""), wanted)).collect()  # fails for a wrong pattern
                return Term("boolean", TEXT_TESTS[name](text, wanted))
        elif name in NULL_TESTS and not arguments:
            return Term("boolean", NULL_TESTS[name](self.read(of).value))
        elif name == "isin" and len(arguments) == 1 and isinstance(arguments[0], (ast.List, ast.Tuple)):
            term = self.read(of)
            wanted = [x for x in map(self.literal, arguments[0].elts) if x is not None]
            for x in wanted:
                self.need(term, "text" if isinstance(x, str) else "boolean" if isinstance(x, bool) else "number")
            return Term("boolean", F.when(term.value.isNotNull(), term.value.isin(wanted)))
        raise Refused(f"{name} isn't allowed")


def as_condition(text: str, df: DataFrame) -> Column:
    """The condition on rows of ``df`` that an assertion states; Refused for all that isn't allowed."""
    try:
        reader = _Reader(df)
        return reader.need(reader.read(ast.parse(text.strip(), mode="eval").body), "boolean")
    except (SyntaxError, ValueError, RecursionError, MemoryError, PySparkException) as problem:
        raise Refused(str(problem)) from problem
