"""Lenient reading of reviewer answers as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent; nothing else.
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def to_number(text) -> Column:
    """The cell as a double when it is a plain decimal number, else NULL.

    'NaN', 'inf', '1d', ' 2', 'Yes' and '' give NULL, so a missing count
    never satisfies a comparison.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
