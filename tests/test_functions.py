"""Column functions: date rule, numbers, identifiers, phones, text and masks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sieve.functions import ids, pii, text
from sieve.functions.dates import impossible_date, parse_date
from sieve.functions.numbers import parse_amount, parse_number
from sieve.functions.phone import national_phone, phone_bucket


def one_column(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_date_rule_formats_and_order(spark):
    got = one_column(spark, [
        "2024-03-05 10:11:12", "2024-03-05T10:11:12Z", "2024-03-05 10:11:12+05:30", " 2024-03-05 ",
        "05-03-2024", "04/11/2024", "11/19/2024", "2024/03/05", "2025-02-30", "1900-01-01", "junk", None, "0000-00-00",
    ], parse_date)
    assert got[0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[1] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[2] == dt.datetime(2024, 3, 5, 4, 41, 12)  # offset applied, result in UTC
    assert got[3] == dt.datetime(2024, 3, 5)
    assert got[4] == dt.datetime(2024, 3, 5)  # dd-MM-yyyy
    assert got[5] == dt.datetime(2024, 11, 4)  # dd/MM/yyyy wins over MM/dd/yyyy
    assert got[6] == dt.datetime(2024, 11, 19)  # only MM/dd/yyyy gives a real date
    assert got[7] == dt.datetime(2024, 3, 5)
    assert got[8:] == [None, None, None, None, None]


def test_impossible_dates(spark):
    got = one_column(spark, ["2025-02-30", "31-04-2024", "2024-02-29", "2024-13-01", "05/05/2024", None], impossible_date)
    assert got == [True, True, False, True, False, None]


def test_numbers(spark):
    assert one_column(spark, [" 12,000.50 ", "1e5", "N/A", "", None, "-3"], parse_number) == [12000.5, 100000.0, None, None, None, -3.0]
    amounts = one_column(spark, ["₹217.53", "Rs. 1,234.50", "217", "invalid", " -5 "], parse_amount)
    assert [None if a is None else float(a) for a in amounts] == [217.53, 1234.5, 217.0, None, -5.0]


def verhoeff_check_digit(body: str) -> str:
    c = 0
    for i, ch in enumerate(reversed(body)):
        c = ids.VERHOEFF_D[c][ids.VERHOEFF_P[(i + 1) % 8][int(ch)]]
    inverse = [0, 4, 3, 2, 1, 5, 6, 7, 8, 9]
    return str(inverse[c])


def test_aadhaar_verhoeff(spark):
    body = "23456789012"
    good = body + verhoeff_check_digit(body)
    bad = body + str((int(verhoeff_check_digit(body)) + 1) % 10)
    spaced = f"{good[:4]} {good[4:8]} {good[8:]}"
    starts_with_one = "1" + good[1:]
    got = one_column(spark, [good, bad, spaced, starts_with_one, "abc", None], ids.aadhaar_valid)
    assert got == [True, False, True, False, False, None]


def test_pan_and_gstin(spark):
    assert one_column(spark, ["ABCDE1234F", "abcde1234f", "ABCDE123F", None], ids.pan_valid) == [True, False, False, None]
    assert one_column(spark, ["27ABCDE1234F1Z5", "27ABCDE1234F1Z", None], ids.gstin_valid) == [True, False, None]


def test_phones(spark):
    assert one_column(spark, ["+91 98765 43210", "098765-43210", "9876543210", "12345", None], national_phone) == [
        "9876543210", "9876543210", "9876543210", None, None]
    assert one_column(spark, ["+91 98765 43210", "09876543210", "9876543210", "abc", "  ", None], phone_bucket) == [
        "e164", "national", "national", "invalid", "empty", "empty"]


def test_text_predicates(spark):
    values = ["  padded", "ok", "", "two  spaces", "<b>x</b>", "!!!", "tab\there", "naïve", "Ã©", None]
    assert one_column(spark, values, text.is_padded) == [True, False, False, False, False, False, False, False, False, None]
    assert one_column(spark, values, text.is_punct_only) == [False, False, False, False, False, True, False, False, False, None]
    assert one_column(spark, values, text.has_control) == [False] * 9 + [None]  # a tab is not a control finding
    assert one_column(spark, ["a\x01b"], text.has_control) == [True]
    assert one_column(spark, values, text.has_mojibake)[8] is True
    assert one_column(spark, ["\t a  b  "], text.collapse_ws) == ["a b"]


def test_masks(spark):
    assert one_column(spark, ["john.doe@mail.test", "nomail", None], pii.mask_email) == ["jo***@mail.test", "***", None]
    assert one_column(spark, ["Priya Sharma", "Ravi", None], pii.mask_name) == ["Pr***ma", "***", None]
    assert one_column(spark, ["+91 98765-43210", None], pii.mask_phone) == ["***3210", None]
