"""Column expressions on dates: follow-up due dates and token dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, '-', a one- or two-digit month, '-', a one- or two-digit day.
DUE_DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Eight leading digits of a token, read as yyyyMMdd.
TOKEN_DATE_RE = r"^[0-9]{8}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_due(text) -> Column:
    """Due date written as year-month-day, or NULL for anything else.

    Unpadded months and days are accepted; spaces, other formats, junk and
    impossible dates give NULL. ANSI mode never raises here.
    """
    t = _col(text)
    return F.when(t.rlike(DUE_DATE_RE), F.try_to_date(t, "yyyy-M-d"))


def token_date(token) -> Column:
    """Date from the first eight characters of a batch token, or NULL."""
    t = _col(token)
    return F.when(t.rlike(TOKEN_DATE_RE), F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))


def date_lit(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def iso_date(d: _dt.date) -> str:
    return d.strftime("%Y-%m-%d")


def next_due(as_of: _dt.date, days: int) -> str:
    """Follow-up date ``days`` calendar days after the run date, as yyyy-mm-dd."""
    return iso_date(as_of + _dt.timedelta(days=days))
