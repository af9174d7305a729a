"""Hand-worked cases for intake, triage, numbering and the earlier rules.

All names and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from frames import by, deliveries, ledger_rows, registrations
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, EARLY_CONFIG
from regaudit.operators import intake as I
from regaudit.operators import numbering as N
from regaudit.operators import triage as T
from regaudit.operators.batch import pending_batch

F1, F2 = "in_box/site_1/reg_20251201.csv", "in_box/site_1/reg_20251202.csv"


def intake_inputs(spark):
    ledger = ledger_rows(spark, [
        dict(first_name="Ann", last_name="Lee", email="alee@campus.example", label="Student", email_local="alee"),
        dict(first_name="Bo", last_name="Kim", email="bkim@campus.example", label="Staff", email_local="bkim"),
        dict(first_name="Bo", last_name="Kim", email="bkim@campus.example", label="Staff", email_local="bkim"),
        dict(first_name="Gil", last_name="Fox", email="bad-address", label="Student", email_local=""),
    ])
    regs = registrations(spark, [
        (F1, 2, "Ann", "Lee", "alee@campus.example", "Student"),
        (F1, 3, "Cy", "Ng", "cng@campus.example", "Student"),
        (F1, 4, "Ann", "Lee", "ann.lee.wg19@biz.campus.example", "Student"),
        (F1, 5, "Bo", "Kim", "bkim@campus.example", "Student"),
        (F1, 6, "Di", "Roy", "droy@campus.example", "Student"),
        (F2, 2, "Cy", "Ng", "cng@campus.example", "Student"),
        (F2, 3, "Di", "Roy", "droy@mail.example", "Student"),
        (F2, 4, "NA", "Null", "nobody", "Staff"),
        (F2, 5, "Ed", "Wu", None, "Staff"),
        (F2, 6, "Bo", "Kim", "bkim@campus.example", "Staff"),
        (F2, 7, "ann", "lee", "ALEE@campus.example", "Student"),
    ])
    return ledger, pending_batch(regs, deliveries(spark, [F1, F2]))


def codes(warnings):
    return "".join(part.split("(")[0] + ";" for part in warnings.split(";") if part)


def test_intake_golden(spark):
    ledger, batch = intake_inputs(spark)
    out = by(I.intake(batch, ledger, DEFAULT_CONFIG), "row_id")
    got = {(r.first_name, r.email): (rid, codes(r.warnings)) for rid, r in out.items()}
    assert got == {
        ("Bo", "bkim@campus.example"): (5, "NAME_SEEN;LOCAL_SEEN;"),
        ("Ann", "ann.lee.wg19@biz.campus.example"): (6, "ALUMNI_EMAIL;NAME_SEEN;"),
        ("Cy", "cng@campus.example"): (7, ""),
        ("NA", "nobody"): (8, "LOCAL_REPEAT;"),
        ("Di", "droy@campus.example"): (9, "NAME_REPEAT;LOCAL_REPEAT;"),
        ("Di", "droy@mail.example"): (10, "NAME_REPEAT;LOCAL_REPEAT;"),
        ("Ed", ""): (11, "LOCAL_REPEAT;"),
        ("ann", "ALEE@campus.example"): (12, ""),
    }
    cy = out[7]
    assert cy.batch_token == "20251202"
    assert out[9].warnings == ("NAME_REPEAT(Di Roy, 20251201);LOCAL_REPEAT(droy, 20251201);")
    assert out[8].warnings == "LOCAL_REPEAT(, 20251202);"
    assert out[8].email_local == "" and out[8].processed_on == dt.date(2025, 12, 3)


def test_intake_again_adds_nothing(spark):
    ledger, batch = intake_inputs(spark)
    first = I.intake(batch, ledger, DEFAULT_CONFIG)
    grown = ledger.unionByName(I.as_ledger_rows(first).select(*ledger.columns))
    assert I.intake(batch, grown, DEFAULT_CONFIG).count() == 0


def test_early_intake_rules(spark):
    ledger, batch = intake_inputs(spark)
    out = I.intake(batch, ledger, EARLY_CONFIG).collect()
    assert {r.batch_token for r in out} == {"20251201"}
    # exact-row collapse keeps both Cy Ng rows only if their token differs; one token for all here
    assert sum(1 for r in out if r.first_name == "Cy") == 1
    # ledger rows hold '' as token, so no known key is dropped
    assert any(r.first_name == "Ann" and r.email == "alee@campus.example" for r in out)
    di = [r for r in out if r.first_name == "Di"][0]
    assert di.warnings == "NAME_REPEAT(20251201);LOCAL_REPEAT(20251201);"


TRIAGE = [
    # case, new, label, grad_year, notes, in_backend, has_duplicate, has_licenses, due,
    # out_label, out_actions, out_draft, out_due
    ("t01", True, "Student", "2027", "", "Yes", "No", "Yes", "", "Student", "", "", ""),
    ("t02", True, "Student", "ALUM", "", "Yes", "No", "Yes", "", "Alumni", "CHANGE_TO_ALUMNI;UNASSIGN_LICENSES;", "", ""),
    ("t03", True, "Alumni", "ALUM", "", "No", "No", "No", "", "Alumni", "", "", ""),
    ("t04", True, "Student", "N/A", "Staff", "No", "No", "No", "", "Staff", "CHANGE_TO_STAFF;CREATE_ACCOUNT;", "READY", ""),
    ("t05", True, "Student", "2028", "PhD", "Yes", "No", "No", "", "Faculty/PhD", "CHANGE_TO_FACULTY;ASSIGN_LICENSES;", "", ""),
    ("t06", True, "Alumni", "Unknown", "", "Yes", "Yes", "No", "", "Student",
     "CHANGE_TO_STUDENT;PICK_ACCOUNT;ASSIGN_IF_KEPT;", "WHICH(t06@campus.example)", "2025-12-10"),
    ("t07", True, "Faculty/PhD", "2020", "Faculty", "Yes", "No", "Yes", "", "Student", "CHANGE_TO_STUDENT;", "", ""),
    ("t08", True, "Staff", "N/A", "Staff, PhD", "Yes", "No", "Yes", "", "Faculty/PhD", "CHANGE_TO_FACULTY;", "", ""),
    ("t09", True, "Staff", "Unknown", "PhD", "Yes", "No", "Yes", "", "Staff", "", "", ""),
    ("t10", False, "Student", "ALUM", "", "Yes", "Yes", "Yes", "2025-12-03", "Student", "SEND_FOLLOWUP;", "FOLLOWUP", ""),
    ("t11", True, "Student", "2027", "", "Yes", "Yes", "Yes", "2025-12-01", "Student",
     "SEND_FOLLOWUP;PICK_ACCOUNT;", "WHICH(t11@campus.example)", "2025-12-10"),
    ("t12", True, "Student", "ALUM", "", "No", "No", "No", "2025-12-04", "Student", "", "", "2025-12-04"),
    ("t13", True, "Student", "ALUM", "", "No", "No", "No", "soon", "Student", "", "", "soon"),
    ("t14", True, "Student", "2027", "", "No", "Yes", "No", "", "Student",
     "PICK_ACCOUNT;ASSIGN_IF_KEPT;", "WHICH(t14@campus.example)", "2025-12-10"),
    ("t15", True, "Student", "2027", "", "No", "", "No", "", "Student", "", "", ""),
    ("t16", True, "Student", "2027", "", "no", "No", "no", "", "Student", "", "", ""),
]


def test_triage_golden(spark):
    rows = [dict(first_name=c[0], email=f"{c[0]}@campus.example", batch_token="20251202" if c[1] else "",
                 label=c[2], grad_year=c[3], notes=c[4], in_backend=c[5], has_duplicate=c[6],
                 has_licenses=c[7], followup_due=c[8]) for c in TRIAGE]
    out = {r.first_name: r for r in T.recommend(ledger_rows(spark, rows), DEFAULT_CONFIG).collect()}
    for c in TRIAGE:
        r = out[c[0]]
        assert (r.label, r.actions, r.email_text, r.followup_due) == c[9:], c[0]


def test_numbering_golden(spark):
    rows = [
        dict(last_name="Lee", number=7, processed_on=dt.date(2025, 11, 1)),
        dict(last_name="Kim", number=3, processed_on=dt.date(2025, 11, 1)),
        dict(last_name="Zed", processed_on=dt.date(2025, 12, 3)),
        dict(last_name="Abe", processed_on=dt.date(2025, 12, 3), actions="CREATE_ACCOUNT;"),
        dict(last_name="Moe", processed_on=dt.date(2025, 12, 2), actions="UNASSIGN_LICENSES;"),
        dict(last_name="Abe"),
    ]
    out = by(N.assign_numbers(ledger_rows(spark, rows)), "row_id")
    assert [out[i].number for i in range(1, 7)] == [7, 3, 9, 10, 8, 11]
    assert [out[i].assigned for i in range(1, 7)] == [False, False, True, True, True, True]


def test_numbering_is_stable_across_partitionings(spark):
    rows = [dict(last_name=f"N{i % 7}", first_name=f"F{i % 3}", processed_on=dt.date(2025, 12, 1 + i % 3),
                 actions="" if i % 2 else "X;") for i in range(300)]
    led = ledger_rows(spark, rows)
    ref = {r.row_id: r.number for r in N.assign_numbers(led.coalesce(1)).collect()}
    for parts in (3, 17):
        got = {r.row_id: r.number for r in N.assign_numbers(led.repartition(parts)).collect()}
        assert got == ref
    assert sorted(ref.values()) == list(range(1, 301))


EARLY = [
    ("v1", "0", "", "No", "CREATE_ACCOUNT;"),
    ("v2", "No", "Yes", "No", "CREATE_ACCOUNT;"),
    ("v3", "2", "", "No", "PICK_ACCOUNT;ASSIGN_LICENSES;"),
    ("v4", "1", "", "Yes", ""),
    ("v5", "Yes", "", "No", "ASSIGN_LICENSES;"),
]


def test_early_rules_golden(spark):
    rows = [dict(first_name=c[0], email=f"{c[0]}@x.example", batch_token="20251202", label="Student",
                 in_backend=c[1], has_duplicate=c[2], has_licenses=c[3]) for c in EARLY]
    out = {r.first_name: r for r in T.recommend(ledger_rows(spark, rows), EARLY_CONFIG).collect()}
    for c in EARLY:
        assert out[c[0]].actions == c[4], c[0]
    assert out["v3"].email_text == "WHICH(v3@x.example)" and out["v3"].followup_due == "2025-12-10"


def test_eligibility_after_followups(spark):
    rows = [dict(batch_token="t", followup_due="2025-12-01"), dict(batch_token="t", followup_due="2025-12-31"),
            dict(batch_token="", followup_due=""), dict(batch_token="t", followup_due="")]
    df = T.mark_eligible(T.due_followups(ledger_rows(spark, rows), DEFAULT_CONFIG))
    assert [r._eligible for r in df.orderBy("row_id").collect()] == [True, False, False, True]
    assert df.filter(F.col("_r1")).count() == 1


def test_first_token_counts_a_header_only_file(spark):
    from regaudit.operators.batch import tag_first_token
    from regaudit.operators.deliveries import accepted_pending_files
    empty = "in_box/site_0/reg_20251130.csv"
    dl = deliveries(spark, [empty, F1, F2])
    _, batch = intake_inputs(spark)
    tagged = tag_first_token(batch, accepted_pending_files(dl))
    assert {r.batch_token for r in tagged.collect()} == {"20251130"}


def test_number_gaps_and_repeated_followups(spark):
    from regaudit.operators.reports import number_gaps, repeated_followups
    led = ledger_rows(spark, [dict(number=n, actions=a) for n, a in [
        (3, "SEND_FOLLOWUP;"), (4, "SEND_FOLLOWUP;PICK_ACCOUNT;SEND_FOLLOWUP;"), (4, ""), (9, "X_SEND_FOLLOWUP;"),
        (None, "SEND_FOLLOWUP;SEND_FOLLOWUP;SEND_FOLLOWUP;"), (10, "")]])
    gaps = sorted(tuple(r) for r in number_gaps(led).collect())
    assert gaps == [(1, 2, 2), (5, 8, 4)]
    chased = {r.row_id: r.followups for r in repeated_followups(led).collect()}
    assert chased == {2: 2, 5: 3}


def test_empty_inputs(spark):
    from regaudit.operators.reports import number_gaps
    from regaudit.plans.triage import triage_ledger
    ledger, batch = intake_inputs(spark)
    assert I.intake(batch.limit(0), ledger, DEFAULT_CONFIG).count() == 0
    empty_ledger = ledger.limit(0)
    rows = I.intake(batch, empty_ledger, DEFAULT_CONFIG).collect()
    assert sorted(r.row_id for r in rows) == list(range(1, 11))
    numbered = ledger_rows(spark, [dict(number=i) for i in (1, 2, 5)])
    assert sorted(r.number for r in N.assign_numbers(numbered).collect()) == [1, 2, 5]
    assert number_gaps(empty_ledger).count() == 0
    assert triage_ledger(empty_ledger, DEFAULT_CONFIG).count() == 0
