"""CSV intake files, the versioned ledger store and the stage jobs.

The registrants below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from frames import deliveries, edits, ledger_rows

from regaudit.config import DEFAULT_CONFIG
from regaudit.plans import jobs
from regaudit.sources.csv_files import read_registration_files
from regaudit.sources.export import export_review, read_review_sheet


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def landing(root):
    write(os.path.join(root, "in_box/site_a/reg_20251201.csv"),
          "FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL\n"
          "Ann,Lee,alee@campus.example,Student\n"
          '"Bo, Jr",Kim,bkim@campus.example,Staff\n'
          "Cy,Ng,,\n")
    write(os.path.join(root, "in_box/site_a/reg_20251202.csv"),
          "COMPANY EMAIL,FIRST NAME,LAST NAME,LABEL,COMPANY,REGISTERED AT\n"
          "dw@campus.example,Di,Wu ,Student,\"Acme \"\"Labs\"\"\",2025-12-01 10:00:00\n"
          "ALEE@campus.example,ann,lee,Student,,\n")
    write(os.path.join(root, "in_box/site_a/reg_20251203.csv"),
          "FIRST NAME,LAST NAME,COMPANY EMAIL\nEd,Fox,efox@campus.example\n")
    return [("in_box/site_a/reg_20251201.csv", ["FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL"]),
            ("in_box/site_a/reg_20251202.csv",
             ["COMPANY EMAIL", "FIRST NAME", "LAST NAME", "LABEL", "COMPANY", "REGISTERED AT"]),
            ("in_box/site_a/reg_20251203.csv", ["FIRST NAME", "LAST NAME", "COMPANY EMAIL"])]


def test_csv_files_map_headers_by_name(spark, scratch):
    manifest = landing(scratch)
    rows = {(r.source_file, r.line_no): r for r in read_registration_files(spark, scratch, manifest).collect()}
    assert len(rows) == 6
    a = rows[("in_box/site_a/reg_20251201.csv", 3)]
    assert (a.first_name, a.last_name, a.email) == ("Bo, Jr", "Kim", "bkim@campus.example")
    c = rows[("in_box/site_a/reg_20251201.csv", 4)]
    assert (c.email, c.label) == (None, None)
    d = rows[("in_box/site_a/reg_20251202.csv", 2)]
    assert (d.first_name, d.last_name, d.email, d.company) == ("Di", "Wu ", "dw@campus.example", 'Acme "Labs"')
    assert d.registered_at == dt.datetime(2025, 12, 1, 10, 0)
    assert rows[("in_box/site_a/reg_20251203.csv", 2)].label is None


def test_csv_header_disagreeing_with_manifest_fails(spark, scratch):
    manifest = landing(scratch)
    wrong = [(manifest[1][0], ["FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL", "COMPANY", "REGISTERED AT"])]
    with pytest.raises(Exception):
        read_registration_files(spark, scratch, wrong).collect()


def test_line_numbers_across_file_splits(spark, scratch):
    lines = ["FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL"] + [f"F{i},L{i},p{i}@x.example,Student" for i in range(5000)]
    write(os.path.join(scratch, "big/reg_20251201.csv"), "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_registration_files(spark, scratch, [("big/reg_20251201.csv", lines[0].split(","))])
        pairs = {(r.line_no, r.first_name) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert pairs == {(i + 2, f"F{i}") for i in range(5000)}


def test_export_round_trip_keeps_odd_text(spark, scratch):
    odd = [" lead", "trail ", "\ttab", 'q"uote', "com,ma", "new\nline", "Zoë", "é", ""]
    led = ledger_rows(spark, [dict(first_name=v, notes=v, number=i if i % 2 else None) for i, v in enumerate(odd)])
    path = export_review(led, os.path.join(scratch, "sheet"))
    back = read_review_sheet(spark, path)
    got = sorted((r.row_id, r.first_name, r.notes, r.number) for r in back.collect())
    want = sorted((r.row_id, r.first_name, r.notes, r.number) for r in led.collect())
    assert got == want


def stepwise_replay(spark, batch, ledger, config=DEFAULT_CONFIG):
    """Brute force: run intake once per token date in order, growing the ledger."""
    from pyspark.sql import functions as F
    from regaudit.config import LEDGER_COLUMNS
    from regaudit.operators import intake as I
    keyed = batch.withColumn("_day", F.substring("batch_token", 1, 8))
    days = sorted(r["_day"] for r in keyed.select("_day").distinct().collect())
    current, out = ledger, []
    for day in days:
        d = dt.datetime.strptime(day, "%Y%m%d").date()
        rows = I.intake(keyed.filter(F.col("_day") == day).drop("_day"), current, config.with_(as_of=d))
        rows = rows.checkpoint(eager=True)
        out.extend(rows.collect())
        current = current.unionByName(I.as_ledger_rows(rows).select(*LEDGER_COLUMNS))
    return out


def test_replay_days_matches_day_by_day(spark):
    from frames import registrations
    from regaudit.operators.batch import pending_batch
    files = ["s/reg_20251201.csv", "s/reg_20251202.csv", "s/reg_20251202-1.csv", "s/reg_20251203.csv"]
    regs = registrations(spark, [
        (files[0], 2, "Ann", "Lee", "ann@x.example", "Student"),
        (files[0], 3, "Eve", "Ash", None, "Student"),
        (files[1], 2, "Ann", "Lee", "ann@x.example", "Student"),
        (files[1], 3, "Bo", "Kim", "ann@y.example", "Staff"),
        (files[2], 2, "Bo", "Kim", "bo@y.example", "Staff"),
        (files[2], 3, "Fay", "Orr", "nobody", "Staff"),
        (files[3], 2, "Ann", "Lee", "ann@z.example", "Alumni"),
        (files[3], 3, "Gus", "Pym", "", "Student"),
        (files[3], 4, "Bo", "Kim", "bo@y.example", "Staff"),
    ])
    batch = pending_batch(regs, deliveries(spark, files))
    led = ledger_rows(spark, [dict(first_name="Cy", email="cy@x.example", email_local="cy")])
    got = {r.row_id: r for r in jobs.replay_days(batch, led, DEFAULT_CONFIG).collect()}
    want = {r.row_id: r for r in stepwise_replay(spark, batch, led)}
    assert {k: tuple(v) for k, v in got.items()} == {k: tuple(v) for k, v in want.items()}
    assert (got[2].first_name, got[2].processed_on) == ("Eve", dt.date(2025, 12, 1))
    assert any(r.warnings.startswith("NAME_SEEN(Ann Lee") for r in got.values())


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_replay_matches_day_by_day_on_tables(spark, medium_dir, odd_dir, which):
    from regaudit.operators.batch import pending_batch
    from regaudit.sources.tables import read_deliveries, read_ledger, read_registrations
    d = medium_dir if which == "medium" else odd_dir
    batch = pending_batch(read_registrations(spark, d), read_deliveries(spark, d))
    led = read_ledger(spark, d)
    got = sorted(tuple(r) for r in jobs.replay_days(batch, led, DEFAULT_CONFIG).collect())
    want = sorted(tuple(r) for r in stepwise_replay(spark, batch, led))
    assert got == want


def test_csv_quoted_line_breaks_and_unknown_columns(spark, scratch):
    # made-up registrants; one name holds a line break inside quotes
    header = ["NOTE", "FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL"]
    write(os.path.join(scratch, "in/reg_20251205.csv"),
          ",".join(header) + "\n"
          'x,"Ann\nMarie",Lee,am@campus.example,Student\n'
          "y,Bo,Kim,bk@campus.example, Staff\n")
    rows = sorted(read_registration_files(spark, scratch, [("in/reg_20251205.csv", header)],
                                          multi_line=True).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.first_name, r.label) for r in rows] == [(2, "Ann\nMarie", "Student"), (3, "Bo", " Staff")]
    assert "NOTE" not in rows[0].asDict()
