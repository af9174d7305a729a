"""Folded text: how names and addresses look once case, accents and spacing are ignored."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Unicode lists as white space.
WHITE_SPACE_RE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_text(text: str) -> str:
    """Lower case without locale rules, canonically decomposed, without combining marks, single inner spaces only."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE_RE.sub(" ", plain).strip(" ")


@F.arrow_udf(T.StringType())
def _folded(texts: pa.Array) -> pa.Array:
    return pa.array([None if text is None else fold_text(text) for text in texts.to_pylist()], pa.string())


def folded(text: str | Column) -> Column:
    """:func:`fold_text` of a column; apply it to distinct values, as it runs in Python."""
    return _folded(F.col(text) if isinstance(text, str) else text)
