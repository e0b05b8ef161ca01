"""Text predicates and normalisers, all as native Spark column expressions.

White space follows Python's notion (Unicode white space plus the ASCII separators
U+001C-U+001F), so that trimming here and trimming in the source systems agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character (Unicode white space and the ASCII information separators).
WS = r"[\s\x{1C}-\x{1F}]"
# The same characters, listed.
WS_CHARACTERS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Tokens that stand for "no value" in free-form string columns.
PLACEHOLDERS = [
    "", "-", "--", "n/a", "na", "none", "null", "nil", "unknown", "missing", "undefined",
    "tbd", "tba", "test", "dummy", "placeholder", "?", "??", "???",
    "0000-00-00", "1900-01-01", "9999-12-31",
]

# Tokens that make a business key missing.
KEY_PLACEHOLDERS = ["", "n/a", "na", "none", "null", "unknown", "-", "tbd", "test", "dummy"]

# Numbers that source systems use as "no value" codes.
SENTINEL_NUMBERS = [-999, -9999, 999, 9999, 99999, -1, -99, -100, -1000, 12345, 123456]

HTML_TAG = r"<[a-zA-Z][^>]*>|</[a-zA-Z]+>"
# Control characters other than tab and line breaks.
CONTROL = r"[\x{00}-\x{08}\x{0B}\x{0C}\x{0E}-\x{1F}\x{7F}]"
MOJIBAKE = "Ã|Â|â€|�"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col_(c), F.lit(WS_CHARACTERS))


def collapse_ws(c) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip(c), rf"(?U){WS}+", " ")


def is_padded(c) -> Column:
    return col_(c).rlike(rf"(?U)^{WS}|{WS}$")


def is_blank(c) -> Column:
    return col_(c).rlike(rf"(?U)^{WS}*$")


def is_blank_or_null(c) -> Column:
    return col_(c).isNull() | is_blank(c)


def has_double_space(c) -> Column:
    return F.instr(col_(c), "  ") > 0


def has_html(c) -> Column:
    return col_(c).rlike(HTML_TAG)


def is_punct_only(c) -> Column:
    """Non-empty and without any letter or digit of any script."""
    return (F.length(col_(c)) > 0) & ~col_(c).rlike(r"[\p{L}\p{N}]")


def has_control(c) -> Column:
    return col_(c).rlike(r"[\x{00}-\x{08}\x{0A}-\x{1F}\x{7F}]")


def has_non_ascii(c) -> Column:
    return col_(c).rlike(r"[^\x{00}-\x{7F}]")


def has_mojibake(c) -> Column:
    return col_(c).rlike(MOJIBAKE)


def is_placeholder(c, tokens=None) -> Column:
    return F.lower(strip(c)).isin(tokens if tokens is not None else PLACEHOLDERS)


def without_tags(c) -> Column:
    """Remove HTML tags until none is left: taking out an inner tag can join the halves of an outer one.
    Each pass takes at least one '<', which bounds the passes; few values need a second one."""
    once = F.regexp_replace(col_(c), HTML_TAG, "")
    passes = F.sequence(F.lit(1), F.length(once) - F.length(F.replace(once, F.lit("<"), F.lit(""))))
    rest = F.aggregate(passes, once, lambda text, _: F.regexp_replace(text, HTML_TAG, ""))
    return F.when(has_html(once), rest).otherwise(once)


def strip_markup(c) -> Column:
    """Remove HTML tags and entities, then every character that is not a letter, digit,
    underscore or white space, then trim and collapse; an empty result becomes null."""
    no_tags = F.regexp_replace(col_(c), r"<[^>]*>", "")
    no_entities = F.regexp_replace(no_tags, r"&[a-zA-Z]+;", "")
    words_only = F.regexp_replace(no_entities, r"(?U)[^\w\s]", "")
    out = collapse_ws(words_only)
    return F.when(out == "", F.lit(None)).otherwise(out)


def title_from_list(c, allowed: list[str]) -> Column:
    """Map a value case-insensitively onto the spelling in ``allowed``; unmatched values are kept
    trimmed and collapsed."""
    v = collapse_ws(c)
    mapping = F.create_map(*[x for a in allowed for x in (F.lit(a.lower()), F.lit(a))])
    return F.coalesce(F.element_at(mapping, F.lower(v)), v)
