"""Column expressions on single values, including awkward inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regaudit.config import alumni_pattern
from regaudit.functions import batch_token, email_domain, email_local, is_integer, matches, parse_due, to_number


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("email,local", [
    ("a@b@c", "a"), ("@x", None), ("@@x", "@"), (" Ann@x", " Ann"), ("nobody", None), ("", None),
    (None, None), ("line\nbreak@x", "line\nbreak"), ("kiosk.tester@campus.example", "kiosk.tester"),
])
def test_email_local(spark, email, local):
    assert one(spark, email_local, email) == local


def test_email_domain(spark):
    assert one(spark, email_domain, "a@b@c") == "b@c"
    assert one(spark, email_domain, "@x") is None
    assert one(spark, email_domain, "x@ Dom ") == " Dom "


@pytest.mark.parametrize("path,token", [
    ("inbound/site_000/2025/09/reg_20250910.csv", "20250910"),
    ("in_box/a_b/reg_20251201-1.csv", "20251201-1"),
    ("site_1/reg_2025_12_01.csv.bak", "2025_12_01.csv"),
    ("site_1/registrations.csv", ""),
    ("site_1/reg_.csv", ""),
    ("site_1/reg_20251201", ""),
    ("site_1/a.b_c", ""),
])
def test_batch_token(spark, path, token):
    assert one(spark, batch_token, path) == token


@pytest.mark.parametrize("email,expected", [
    ("ann.lee.wg19@biz.campus.example", True),
    ("ann.lee.wg19@mycampus.example", True),
    ("ann.lee.wg19@campus.example", True),
    ("ann.lee.Wg19@campus.example", False),
    ("ann-marie.lee.wg19@campus.example", False),
    (" ann.lee.wg19@campus.example", False),
    ("ann.lee.wg19@campus.example ", False),
    ("ann.lee.wg19@campus.example\n", False),
    ("ann.lee.wg19@x.biz.campus.example", False),
    ("ann.lee.wg1@campus.example", False),
    ("", False),
    (None, False),
])
def test_alumni_pattern(spark, email, expected):
    assert one(spark, lambda c: matches(c, alumni_pattern("campus.example")), email) is expected


@pytest.mark.parametrize("text,expected", [
    ("2025-12-03", "2025-12-03"), ("2025-12-3", "2025-12-03"), ("2025-1-5", "2025-01-05"),
    ("12/05/2025", None), ("soon", None), (" 2025-12-03", None), ("2025-12-03 ", None),
    ("2025-02-30", None), ("", None), ("TBD", None), ("20251203", None), ("2025-12-003", None),
])
def test_parse_due(spark, text, expected):
    got = one(spark, parse_due, text)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("text,expected", [
    ("2", 2.0), ("-0", -0.0), ("+3", 3.0), ("1.5", 1.5), ("1e3", 1000.0), ("2E-1", 0.2),
    ("Yes", None), ("No", None), ("", None), (" 2", None), ("NaN", None), ("inf", None), ("1d", None),
])
def test_to_number(spark, text, expected):
    assert one(spark, to_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2027", True), ("-1", True), ("12345", True), (" 2027", False), ("2027.0", False), ("", False),
    ("ALUM", False), (None, False),
])
def test_is_integer(spark, text, expected):
    assert one(spark, is_integer, text) is expected
