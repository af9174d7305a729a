"""Re-registrations that exact matching misses: the same name or local part in other case, accents or spacing.

The ledger's names are folded once for each distinct value and reduced to
distinct folded ones, so a name that many rows share costs one comparison and
cannot multiply the day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regaudit.functions.folding import folded
from regaudit.operators.flags import with_email_local
from regaudit.operators.joins import restrict_to_keys

NAMES = ["first_name", "last_name"]


def _hidden(rows: DataFrame, ledger: DataFrame, columns: list[str], flag: str) -> DataFrame:
    """``rows`` with ``flag``: some ledger row has the same folded values, but none the same exact ones."""
    keys = [f"_f_{c}" for c in columns]
    blank = F.concat(*keys) == ""

    def with_folded(values: DataFrame) -> DataFrame:
        return values.select(*columns, *[folded(c).alias(k) for c, k in zip(columns, keys)]).filter(~blank)

    own = with_folded(rows.select(*columns).dropna().distinct()).checkpoint()
    alike = restrict_to_keys(with_folded(ledger.select(*columns).distinct()).select(*keys), own, keys).distinct()
    exact = restrict_to_keys(ledger.select(*columns), own, columns).distinct()
    found = (own.join(alike, keys, "left_semi").join(exact, columns, "left_anti")
             .select(*columns, F.lit(True).alias(flag)))
    return rows.join(found, columns, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def hidden_reregistrations(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """New registrations with name_hidden or local_hidden: matches that only folding shows.

    Names match as a pair and local parts on the ledger's stored value; blank ones match nothing.
    """
    rows = _hidden(with_email_local(candidates), ledger, NAMES, "name_hidden")
    rows = _hidden(rows, ledger, ["email_local"], "local_hidden")
    return rows.filter("name_hidden or local_hidden").select(
        "source_file", "line_no", *NAMES, "email", "name_hidden", "local_hidden")
