"""Indian national identifiers: Aadhaar (Verhoeff check digit), PAN and GSTIN formats.

The Verhoeff check runs as a native higher-order expression (``transform`` + ``aggregate``
over the digit array), so it stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import col_

# Verhoeff multiplication table of the dihedral group D5 (d[j][k]).
VERHOEFF_D = [
    [0, 1, 2, 3, 4, 5, 6, 7, 8, 9],
    [1, 2, 3, 4, 0, 6, 7, 8, 9, 5],
    [2, 3, 4, 0, 1, 7, 8, 9, 5, 6],
    [3, 4, 0, 1, 2, 8, 9, 5, 6, 7],
    [4, 0, 1, 2, 3, 9, 5, 6, 7, 8],
    [5, 9, 8, 7, 6, 0, 4, 3, 2, 1],
    [6, 5, 9, 8, 7, 1, 0, 4, 3, 2],
    [7, 6, 5, 9, 8, 2, 1, 0, 4, 3],
    [8, 7, 6, 5, 9, 3, 2, 1, 0, 4],
    [9, 8, 7, 6, 5, 4, 3, 2, 1, 0],
]

# Verhoeff position permutation table (p[pos % 8][digit]).
VERHOEFF_P = [
    [0, 1, 2, 3, 4, 5, 6, 7, 8, 9],
    [1, 5, 7, 6, 2, 8, 3, 0, 9, 4],
    [5, 8, 0, 3, 7, 9, 6, 1, 4, 2],
    [8, 9, 1, 6, 0, 4, 3, 5, 2, 7],
    [9, 4, 5, 3, 1, 2, 6, 8, 7, 0],
    [4, 2, 8, 6, 5, 7, 3, 9, 0, 1],
    [2, 7, 9, 3, 8, 0, 6, 4, 1, 5],
    [7, 0, 4, 6, 9, 1, 3, 2, 5, 8],
]

PAN_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]$"
GSTIN_PATTERN = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][1-9A-Z]Z[0-9A-Z]$"


def _table_literal(rows: list[list[int]]) -> str:
    return "array(" + ", ".join("array(" + ", ".join(str(v) for v in r) + ")" for r in rows) + ")"


def remove_spaces(c) -> Column:
    return F.regexp_replace(col_(c), r"\s", "")


def verhoeff_checksum_zero(digits: Column) -> Column:
    """True when the Verhoeff checksum over all digits of a digit string is 0."""
    d, p = F.expr(_table_literal(VERHOEFF_D)), F.expr(_table_literal(VERHOEFF_P))
    permuted = F.transform(
        F.reverse(F.split(digits, "")),
        lambda x, i: F.element_at(F.element_at(p, (i % 8) + 1), x.cast("int") + 1),
    )
    folded = F.aggregate(permuted, F.lit(0), lambda acc, v: F.element_at(F.element_at(d, acc + 1), v + 1))
    return folded == 0


def aadhaar_valid(c) -> Column:
    """12 digits after removing spaces, first digit 2-9, Verhoeff checksum 0; null for null."""
    s = remove_spaces(c)
    shaped = s.rlike(r"^[2-9][0-9]{11}$")
    return F.when(col_(c).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when(shaped, verhoeff_checksum_zero(s)).otherwise(F.lit(False))
    )


def pan_valid(c) -> Column:
    return F.when(col_(c).isNull(), F.lit(None).cast("boolean")).otherwise(remove_spaces(c).rlike(PAN_PATTERN))


def gstin_valid(c) -> Column:
    return F.when(col_(c).isNull(), F.lit(None).cast("boolean")).otherwise(remove_spaces(c).rlike(GSTIN_PATTERN))
