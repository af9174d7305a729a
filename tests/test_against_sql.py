"""Every query with reference SQL returns exactly the rows DuckDB computes.

Runs on the smallest scale and on the copy with NULLs, repeated rows and
repeated keys. The reference SQL lives beside the queries in the library.
"""

from __future__ import annotations

import pytest
from compare import differences

from regaudit.plans import analytics, cycle, intake, reports, tracing, triage
from regaudit.plans.oracles import load_oracles

ORACLES = load_oracles()
MODULES = (intake, triage, reports, analytics, cycle, tracing)


def query_function(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    df = query_function(name)(spark, data_dir)
    n_spark, n_sql, only_spark, only_sql = differences(df, ORACLES[name], data_dir)
    assert not only_spark and not only_sql, (n_spark, n_sql, only_spark, only_sql)
