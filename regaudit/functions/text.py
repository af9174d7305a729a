"""Column expressions on text: file tokens, address parts and cell tests.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Matching is exact throughout: nothing is trimmed or
case-folded, and ``(?s)`` keeps ``.`` matching line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the last '/' of a path.
BASE_NAME_RE = r"([^/]*)$"
# Text of a base name between its first '_' and its last '.'.
TOKEN_RE = r"(?s)^[^_]*_(.*)\.[^.]*$"
# Shortest non-empty prefix that is followed by '@'.
LOCAL_PART_RE = r"(?s)^(.+?)@"
# Whatever follows that prefix and its '@'.
DOMAIN_RE = r"(?s)^.+?@(.*)$"
# An optional minus and ASCII digits, nothing else.
INTEGER_RE = r"^-?[0-9]+\z"
# Only white space (or nothing at all).
BLANK_RE = r"^\s*\z"
# Plain ASCII digits.
DIGITS_RE = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """File name of a path, without its folders."""
    return F.regexp_extract(_col(path), BASE_NAME_RE, 1)


def batch_token(path) -> Column:
    """Batch token of a registration file: base name between first '_' and last '.'.

    Folder names never contribute, and the result is '' when the name has no
    '_', no '.' after it, or nothing in between.
    """
    return F.regexp_extract(base_name(path), TOKEN_RE, 1)


def email_local(email) -> Column:
    """Local part of an address, or NULL when there is none.

    'a@b@c' gives 'a', '@@x' gives '@', '@x' and 'nobody' give NULL.
    """
    return F.nullif(F.regexp_extract(_col(email), LOCAL_PART_RE, 1), F.lit(""))


def email_domain(email) -> Column:
    """Text after the local part and its '@'; NULL when there is no local part."""
    e = _col(email)
    return F.when(email_local(e).isNotNull(), F.regexp_extract(e, DOMAIN_RE, 1))


def is_integer(text) -> Column:
    """True when the cell is an optional '-' followed by ASCII digits."""
    return F.coalesce(_col(text).rlike(INTEGER_RE), F.lit(False))


def is_blank(text) -> Column:
    """True when the cell is empty or white space only."""
    return F.coalesce(_col(text).rlike(BLANK_RE), F.lit(True))


def is_digits(text) -> Column:
    return F.coalesce(_col(text).rlike(DIGITS_RE), F.lit(False))


def matches(text, pattern: str) -> Column:
    """Null-safe regular-expression test (NULL text never matches)."""
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def equals(text, value: str) -> Column:
    """Null-safe exact comparison with a constant."""
    return F.coalesce(_col(text) == F.lit(value), F.lit(False))


def contains(text, word: str) -> Column:
    """Case-sensitive substring test, false on NULL."""
    return F.coalesce(_col(text).contains(word), F.lit(False))


def blank_to_empty(c) -> Column:
    """NULL becomes ''; other values are kept as they are."""
    return F.coalesce(_col(c), F.lit(""))
