"""Jobs over several days: extra columns, raw files, whole sheets, late edits, and stops in between. All people are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import deliveries, edits
from regaudit.sources.csv_files import read_registration_files

HEADER = "FIRST NAME,LAST NAME,COMPANY EMAIL,LABEL"


@pytest.mark.parametrize("form", ["{}", "{}//", "file:{}/./", "file://{}/x/../"])
def test_any_form_of_the_landing_folder(spark, scratch, form):
    os.makedirs(f"{scratch}/in"), os.makedirs(f"{scratch}/x")
    with open(f"{scratch}/in/reg_1.csv", "w") as f:
        f.write(HEADER + "\nAnn,Lee,a@x.example,Student\n")
    [row] = read_registration_files(spark, form.format(scratch), [("in/reg_1.csv", HEADER.split(","))]).collect()
    assert (row.source_file, row.line_no) == ("in/reg_1.csv", 2)
