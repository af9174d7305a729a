"""Column expressions used by the operators (all built-in Spark functions)."""

from regaudit.functions.dates import date_lit, next_due, parse_due, token_date
from regaudit.functions.messages import append_if, code, has_code, with_values
from regaudit.functions.numbers import to_number
from regaudit.functions.text import (
    base_name,
    batch_token,
    blank_to_empty,
    contains,
    email_domain,
    email_local,
    equals,
    is_blank,
    is_digits,
    is_integer,
    matches,
)

__all__ = [
    "append_if", "base_name", "batch_token", "blank_to_empty", "code", "contains",
    "date_lit", "email_domain", "email_local", "equals", "has_code", "is_blank",
    "is_digits", "is_integer", "matches", "next_due", "parse_due", "to_number",
    "token_date", "with_values",
]
