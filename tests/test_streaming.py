"""Streaming intake and counts: restarts neither lose nor repeat files, results equal batch.

The registrants below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from compare import normalise, spark_rows
from regaudit.operators.batch import pending_batch
from regaudit.sources.tables import DELIVERIES_SCHEMA, REGISTRATIONS_SCHEMA
from regaudit.streaming import counts_stream as CS

HEADER = ["FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL"]
FILES = {
    "site/reg_20251201.csv": ["Ann,Lee,ann@campus.example,Student", "Bo,Kim,bo@campus.example,Staff"],
    "site/reg_20251202.csv": ["Ann,Lee,ann@campus.example,Student", "Cy,Ng,bo@mail.example,Student"],
    "site/reg_20251203.csv": ["Di,Roy,di@campus.example,Student", "Bo,Kim,bo2@campus.example,Staff"],
    "site/reg_20251204.csv": ["Ed,Wu,ed@campus.example,Student"],
}


def put(landing, name):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(HEADER) + "\n" + "\n".join(FILES[name]) + "\n")


def test_counts_keep_no_state(spark, scratch):
    rows = spark.createDataFrame([("s/reg_20251201.csv", i, "Ann", "Lee", "a@x.example", "Student", None, None) for i in range(6)], REGISTRATIONS_SCHEMA)
    rows.repartition(3).write.parquet(f"{scratch}/rows")
    manifest = spark.createDataFrame([("s/reg_20251201.csv", dt.datetime(2025, 12, 4), HEADER, None, None)], DELIVERIES_SCHEMA)
    manifest.write.parquet(f"{scratch}/manifest")
    for _ in range(2):  # the second start finds nothing new
        streams = [*CS.start_registration_counts(spark, f"{scratch}/rows", f"{scratch}/a", f"{scratch}/ck-a", files_per_trigger=1),
                   *CS.start_delivery_validation(spark, f"{scratch}/manifest", f"{scratch}/rows", f"{scratch}/b", f"{scratch}/ck-b", 1)]
        for query in streams:
            query.awaitTermination()
            assert not any(progress.stateOperators for progress in query.recentProgress)
        assert [tuple(r) for r in CS.registration_counts_result(spark, f"{scratch}/a").collect()] == [("20251201", "Student", 6, 1)]
        assert [r.data_rows for r in CS.delivery_validation_result(spark, f"{scratch}/b").collect()] == [6]


def test_registration_count_stream(spark, scratch):
    rows = spark.createDataFrame(
        [("s/reg_20251201.csv", i, f"F{i % 3}", "L", None, None if i % 4 == 0 else "Student", None, None)
         for i in range(2, 40)],
        "source_file string, line_no long, first_name string, last_name string, email string, label string, "
        "company string, registered_at timestamp")
    for i in range(3):
        rows.filter(f"line_no % 3 = {i}").coalesce(1).write.parquet(os.path.join(scratch, "rows", f"p{i}"))
    for q in CS.start_registration_counts(spark, os.path.join(scratch, "rows"), os.path.join(scratch, "out"),
                                          os.path.join(scratch, "ck"), files_per_trigger=1):
        q.awaitTermination()
    from regaudit.operators.reports import registration_counts
    got = CS.registration_counts_result(spark, os.path.join(scratch, "out"))
    assert normalise(spark_rows(got)) == normalise(spark_rows(registration_counts(rows)))
