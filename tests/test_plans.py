"""Plan shape: core queries stay JVM-side and never window all rows in one partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from regaudit.plans import intake, reports, triage

CORE = [
    (intake, "daily_intake"), (intake, "suspicious_registrations"), (intake, "early_intake"),
    (intake, "delivery_validation"), (triage, "daily_triage"), (triage, "reviewed_ledger"),
    (triage, "numbering_order"), (triage, "triage_recommendations"), (reports, "ledger_validation"),
    (reports, "repeat_registrants"), (reports, "intake_warning_summary"),
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", CORE, ids=[n for _, n in CORE])
def test_core_plans(spark, small_dir, module, name):
    plan = physical_plan(getattr(module, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    # The only window allowed is the offsets window over one row per partition.
    for spec in re.findall(r"Arguments: \[.*?windowspecdefinition\((.*?)\)", plan):
        assert "_pos_part" in spec, spec


def test_registration_scan_is_pruned(spark, small_dir):
    plan = physical_plan(intake.registration_batch(spark, small_dir))
    scan = plan[plan.index("registrations.parquet"):]
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", scan).group(1)
    assert "GreaterThanOrEqual(source_file" in pushed and "LessThanOrEqual(source_file" in pushed
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
    assert "company" not in read_schema and "registered_at" not in read_schema
