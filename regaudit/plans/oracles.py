"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<query>.sql`` file is a full statement over views named after
the tables. Shared common table expressions live in ``sql/_<name>.sql`` and
are pulled in with ``{{_name}}`` or ``{{_name:arg:arg}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_CURRENT_TRIAGE = {
    "r4": "in_backend = 'No' AND has_duplicate = 'No'",
    "r5": "has_duplicate = 'Yes'",
    "r6": "has_licenses = 'No' AND has_duplicate = 'No'",
    "r7": "has_licenses = 'No' AND has_duplicate = 'Yes'",
}
_EARLY_TRIAGE = {
    "r4": "(in_backend = 'No' OR coalesce(cnt <= 0, false))",
    "r5": "coalesce(cnt > 1, false)",
    "r6": "has_licenses = 'No'",
    "r7": "false",
}


def _fragment(name: str, args: list[str]) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text().strip()
    if name == "_flags":
        early = len(args) > 1 and args[1] == "early"
        subs = {
            "source": args[0] if args else "uk",
            "names": "" if early else "first_name || ' ' || last_name || ', ' || ",
            "local": "" if early else "coalesce(email_local, '') || ', ' || ",
        }
    elif name == "_triage":
        subs = {"ledger": args[0] if args else "ledger",
                **(_EARLY_TRIAGE if len(args) > 1 and args[1] == "early" else _CURRENT_TRIAGE)}
    else:
        subs = {}
    for k, v in subs.items():
        text = text.replace("{{" + k + "}}", v)
    return text


def expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        parts = m.group(1).split(":")
        return _fragment(parts[0], parts[1:])
    return re.sub(r"\{\{(_[a-z_]+(?::[a-z_]+)*)\}\}", sub, text)


def load_oracles() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = expand(path.read_text())
    return out
