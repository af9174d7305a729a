"""Raw registration files: hand-worked cases of quotes, line ends, headers and damage, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest
from frames import deliveries

from regaudit.sources.landing import LANDING_SCHEMA, _check, check_landed_files, parse_file, read_landed_records

HEADER = "FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL"


def landed(spark, files):
    rows = [(name, dt.datetime(2025, 12, 3, 7), content) for name, content in files.items()]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.mark.parametrize("text, records", [
    ("a,b,c,d", [["a", "b", "c", "d"]]),
    ("a,b,c,d\r\n\r\n \t\r\ne,f,g,h\r", [["a", "b", "c", "d"], ["e", "f", "g", "h"]]),
    ('"a\r\n\r\n  \nb",x,y,z\n', [["a\r\n\r\n  \nb", "x", "y", "z"]]),
    ('"a,""b""",c"d"e, "f",g\n', [['a,"b"', 'c"d"e', ' "f"', "g"]]),
    ('"a"bc,007,N/A,  \n', [["abc", "007", "N/A", "  "]]),
    ('"  "\n,\n', [["  "], ["", ""]]),
    ("a\n" + "x" * 200_000 + "\n", [["a"], ["x" * 200_000]]),
    ("a b\x0bc\x85d,\0\n", [["a b\x0bc\x85d", "\0"]]),
])
def test_records(text, records):
    for mark in (b"", b"\xef\xbb\xbf"):
        for lead in ("", "\n \n"):
            names = HEADER.split(",")
            assert parse_file(mark + (lead + HEADER + "\n" + text).encode()) == ("accepted", names, records)


@pytest.mark.parametrize("content, status", [
    (b"", "header"), (b" \n\t\r\n", "header"), (None, "header"), (b"\xef\xbb\xbf", "header"),
    (b"FIRST NAME,LAST NAME,COMPANY EMAIL\n", "header"), (HEADER.encode() + b",LABEL\n", "header"), (HEADER.lower().encode(), "header"),
    (HEADER.encode() + b"\nJos\xe9,b,c,d\n", "encoding"), (HEADER.encode() + b"\na,b,c,d,e\n", "record"),
    (HEADER.encode() + b'\na,b,c,"d\n', "record"), (HEADER.encode() + b',"x\na,b,c,d\n', "record"),
    (HEADER.encode(), "accepted"), (HEADER.encode() + b",x,x\n", "accepted"),
])
def test_statuses(content, status):
    assert parse_file(content)[0] == status


def test_checking_keeps_no_records():
    # Made-up files: the records of one take about 30 MB as lists.
    content = (HEADER + "\n" + "a,b,c,d\n" * 200_000).encode()
    batch = pa.RecordBatch.from_pydict({"source_file": ["f"] * 3, "landed_at": [None] * 3, "content": [content] * 3, "byte_size": [0] * 3})
    tracemalloc.start()
    [checked] = _check(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert checked["records"].to_pylist() == [200_000] * 3 and peak < 8 * len(content)


def test_files_are_checked_and_read(spark):
    files = {
        "in/reg_20251203.csv": b'LABEL,site code,LAST NAME,"FIRST NAME",COMPANY EMAIL,CONSENT\nStudent,7,Lee,Ann,a@x.example\n',
        "in/reg_20251204.csv": HEADER.encode(),
        "in/reg_old.csv": HEADER.encode() + b"\na,b,c,d",
        "in/nothing.csv": HEADER.encode() + b"\na,b,c,d",
        "in/no_token\xe9": b"\xff",
    }
    manifest = deliveries(spark, ["in/reg_old.csv", "in/reg_20251204.csv"], loaded={"in/reg_old.csv": 4})
    checked = {r.source_file: r for r in check_landed_files(landed(spark, files), manifest).collect()}
    assert {name: r.status for name, r in checked.items()} == dict(zip(files, ["accepted", "accepted", "loaded", "token", "encoding"]))
    assert [(r.records, r.byte_size) for r in checked.values() if r.status == "accepted"] == \
        [(r.records, len(files[r.source_file])) for r in checked.values() if r.header]
    assert checked["in/reg_20251204.csv"].records == 0 and checked["in/reg_old.csv"].header is None
    [row] = read_landed_records(landed(spark, files), manifest).collect()
    assert tuple(row) == ("in/reg_20251203.csv", 1, "Ann", "Lee", "a@x.example", "Student", ["site code", "CONSENT"], ["7", ""])
