"""Queries and jobs over a folder of audit tables.

* :mod:`regaudit.plans.intake` - delivery checks, the pending batch, intake flags, daily and
  replayed intake, and the earlier intake rules.
* :mod:`regaudit.plans.triage` - review, triage rules, numbering and presentation orders.
* :mod:`regaudit.plans.reports` - summaries, history reports and ledger checks.
* :mod:`regaudit.plans.analytics` - approximate counts, heavy local parts, registrant clusters.
* :mod:`regaudit.plans.jobs` - stage jobs that commit new versions of a ledger store.
* ``sql/`` - reference SQL stating what the queries return, used by the tests.

Every query takes ``(spark, data_dir)`` and returns a DataFrame without writing anything.
"""
