"""Nested JSON objects as flat records, one for the object itself and one for each element of its lists of objects."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS = """struct<problem: string, records: array<struct<table_name: string, parent_table: string, positions: array<int>,
    fields: array<struct<name: string, kind: string, value: string>>>>>"""
LONGEST_NUMBER = 10_000  # digits; an exponent could ask for any number of zeros


def _object(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated_key")
    if any("." in key for key in found):
        raise ValueError("dot_in_key")
    return found


def _number(text: str) -> Decimal:
    number = Decimal(text)
    if abs(number.adjusted()) > LONGEST_NUMBER:
        raise ValueError("number_too_long")
    return number


def _constant(text: str) -> None:
    raise ValueError("malformed")  # NaN and Infinity aren't JSON


def to_text(value: object) -> str:
    """JSON text; numbers as plain decimals without needless zeros."""
    if isinstance(value, Decimal):
        plain = format(value, "f")
        plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
        return plain if value else "0"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{to_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(to_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _kind_and_value(value: object) -> tuple[str, str | None]:
    if value is None:
        return "null", None
    if isinstance(value, str):
        return "string", value
    kind = "boolean" if isinstance(value, bool) else "number" if isinstance(value, Decimal) else "json"
    return kind, to_text(value)


def _add_record(record: dict, table: str, parent: str | None, positions: list[int], records: list[tuple]) -> None:
    fields: list[tuple] = []
    records.append((table, parent, positions, fields))

    def fold(part: dict, prefix: str) -> None:
        for key, value in part.items():
            name = prefix + key
            if isinstance(value, dict) and value:
                fold(value, f"{name}.")
            elif isinstance(value, list) and value and all(isinstance(x, dict) for x in value):
                for i, element in enumerate(value):
                    _add_record(element, f"{table}.{name}" if positions else name, table, [*positions, i], records)
            else:
                fields.append((name, *_kind_and_value(value)))

    fold(record, "")
    fields.sort()


def json_records(payload: str | None) -> tuple[str | None, list[tuple]]:
    """The records of a payload, or the problem that keeps it from being taken apart and put together again."""
    if payload is None or not payload.strip():
        return "empty", []
    try:
        content = json.loads(payload, object_pairs_hook=_object, parse_int=_number, parse_float=_number, parse_constant=_constant)
        if not isinstance(content, dict):
            return "no_object", []
        if "\\u" in payload:
            to_text(content).encode()  # fails for half a surrogate pair, which no text column can hold
        records: list[tuple] = []
        _add_record(content, "event", None, [], records)
        return None, records
    except RecursionError:
        return "nested_too_deeply", []
    except ValueError as problem:
        known = str(problem) in ("repeated_key", "dot_in_key", "number_too_long")
        return str(problem) if known else "malformed", []


def records_of(payload) -> Column:
    return F.udf(json_records, RECORDS, useArrow=True)(payload)
