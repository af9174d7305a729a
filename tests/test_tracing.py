"""Lost people and files, sources of ledger rows, and files sent twice. All people are made up."""

from __future__ import annotations

import datetime as dt

from frames import deliveries, registrations

from regaudit.operators.resent import resent_files

DAY = dt.date(2025, 12, 3)
NOON = dt.datetime(2025, 12, 3, 12)


def test_common_rows_pair_no_files_but_small_ones(spark):
    def person(file, n, name):
        return (file, n, name, None, f"{name}@x.example", "Student", None, NOON)

    rows = [person(f"f{k}", 1, "kiosk") for k in range(6)]  # a row that all files have
    rows += [person(f"f{k}", n, f"p{k}-{n}") for k in range(4) for n in range(2, 21)]
    rows += [person("g", n, f"p0-{n}") for n in range(3, 21)] + [person("g", 50 + n, f"q{n}") for n in range(2)]  # 18 of 20
    rows += [person("h", n, f"p1-{n}") for n in range(4, 21)] + [person("h", 50 + n, f"r{n}") for n in range(3)]  # 17 of 20
    found = {tuple(r) for r in resent_files(registrations(spark, rows)).collect()}
    kiosk_only = {("f5", "f4", 1, 1, 1)} | {(f, e, 1, 1 if f == "f5" else 20, 20 if f == "f5" else 1)
                                            for f, e in [("f5", f"f{k}") for k in range(4)]}
    kiosk_only |= {("f4", f"f{k}", 1, 1, 20) for k in range(4)}
    assert found == kiosk_only | {("g", "f0", 18, 20, 20)}
