"""Skewed input: one person key holds a third of all rows, many rows share blank names.

All registrants below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from compare import differences

from regaudit.plans import analytics, intake, reports
from regaudit.plans.oracles import load_oracles
from regaudit.sources.tables import DELIVERIES_SCHEMA, LEDGER_SCHEMA, REGISTRATIONS_SCHEMA, REVIEW_EDITS_SCHEMA

HEADER = ["FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL"]


def build_tables(spark, root):
    rnd = random.Random(7)
    files = [f"in_box/s_{i % 3}/reg_202512{1 + i // 4:02d}{'-1' if i % 4 == 3 else ''}.csv" for i in range(12)]
    regs = []
    for n in range(3000):
        f = files[n % len(files)]
        line = 2 + n // len(files)
        if n % 3 == 0:
            row = ("Kiosk", "Tester", "kiosk.tester@campus.example", "Student")
        elif n % 7 == 0:
            row = (None, "", f"anon{n}@mail.example", "Guest")
        else:
            p = rnd.randrange(400)
            row = (f"F{p % 50}", f"L{p % 40}", f"u{p}@{'campus' if p % 2 else 'mail'}.example",
                   rnd.choice(["Student", "Staff", "Alumni", "student"]))
        regs.append((f, line) + row + (None, None))
    ledger = []
    for i in range(1, 301):
        p = rnd.randrange(400)
        ledger.append((i, i if i % 5 else None, dt.date(2025, 11, 1), "", "", f"F{p % 50}", f"L{p % 40}",
                       f"u{p}@campus.example", "Student", f"u{p}", "", "", "", "", "", "", "", ""))
    ledger.append((301, None, None, "", "", "Kiosk", "Tester", "kiosk.tester@campus.example", "Staff",
                   "kiosk.tester", "", "", "", "", "", "", "", ""))
    deliveries = [(f, dt.datetime(2025, 12, 4), HEADER, None, 3 if i < 4 else None) for i, f in enumerate(files)]
    tables = {
        "registrations": spark.createDataFrame(regs, REGISTRATIONS_SCHEMA),
        "ledger": spark.createDataFrame(ledger, LEDGER_SCHEMA),
        "deliveries": spark.createDataFrame(deliveries, DELIVERIES_SCHEMA),
        "review_edits": spark.createDataFrame([], REVIEW_EDITS_SCHEMA),
    }
    for name, df in tables.items():
        df.repartition(5).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    return build_tables(spark, str(tmp_path_factory.mktemp("skewed")))


@pytest.mark.parametrize("name", ["daily_intake", "suspicious_registrations", "name_repeat_flags",
                                  "local_repeat_flags", "top_registration_keys", "repeat_registrants",
                                  "daily_registration_counts", "email_domain_counts", "cross_domain_local_parts"])
def test_skewed_queries_match_sql(spark, skewed, name):
    module = intake if hasattr(intake, name) else reports
    df = getattr(module, name)(spark, skewed)
    _, _, only_spark, only_sql = differences(df, load_oracles()[name], skewed)
    assert not only_spark and not only_sql


def test_skewed_clusters(spark, skewed):
    from test_sketches_and_clusters import brute_force_clusters
    regs = spark.read.parquet(os.path.join(skewed, "registrations.parquet")).select(
        "source_file", "line_no", "first_name", "last_name", "email")
    got = {(r.source_file, r.line_no): ((r.cluster_file, r.cluster_line), r.cluster_size)
           for r in analytics.registrant_clusters(spark, skewed).collect()}
    assert got == brute_force_clusters([tuple(r) for r in regs.collect()])


def test_hot_key_is_a_heavy_local_part(spark, skewed):
    got = {r.email_local for r in analytics.approx_heavy_local_parts(spark, skewed).collect()}
    assert "kiosk.tester" in got
