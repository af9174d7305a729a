"""Warning and action messages appended to ledger text cells.

Each message ends in ';' so a cell is a sequence of codes that can be split
and counted. Values from the row are shown as they are, NULL as ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(name: str) -> Column:
    """A bare message, e.g. 'ALUMNI_EMAIL;'."""
    return F.lit(f"{name};")


def with_values(name: str, *parts) -> Column:
    """A message naming row values: 'NAME(v1 v2, v3);'.

    ``parts`` are columns or literal separators given as ``("sep",)`` tuples,
    so callers control spacing exactly.
    """
    pieces = [F.lit(f"{name}(")]
    for p in parts:
        if isinstance(p, tuple):
            pieces.append(F.lit(p[0]))
        else:
            pieces.append(F.coalesce(_col(p), F.lit("")))
    pieces.append(F.lit(");"))
    return F.concat(*pieces)


def append_if(text, condition: Column, message: Column) -> Column:
    """Append ``message`` to ``text`` where ``condition`` holds; keep earlier text."""
    return F.concat(F.coalesce(_col(text), F.lit("")),
                    F.when(F.coalesce(condition, F.lit(False)), message).otherwise(F.lit("")))


def has_code(text, name: str) -> Column:
    """True when a ';'-terminated code list holds ``name`` (with or without values)."""
    t = F.concat(F.lit(";"), F.coalesce(_col(text), F.lit("")))
    return t.contains(f";{name};") | t.contains(f";{name}(")
