"""Command line for the daily jobs: ``python -m regaudit <command> ...``.

Commands work on a versioned store (see :mod:`regaudit.sources.ledger_store`):

* ``init``    start a store from Parquet tables (ledger and delivery manifest)
* ``intake``  load the pending registration files from a landing folder
* ``land``    load raw registration files from a table of their bytes
* ``review``  apply reviewers' edits (Parquet table or an edited review sheet)
* ``triage``  review (optional), triage, number and export the reviewers' sheet
* ``replay``  intake the pending files once per token date, in date order
* ``stream``  run intake as a stream over the landing folder until it is drained
* ``export``  write the latest ledger as the reviewers' sheet

Run it with ``spark-submit -m regaudit`` or ``python -m regaudit``; on a
cluster, set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG
from regaudit.session import build_session


def _config(args):
    cfg = DEFAULT_CONFIG
    if getattr(args, "as_of", None):
        cfg = cfg.with_(as_of=dt.date.fromisoformat(args.as_of))
    if getattr(args, "domain", None):
        cfg = cfg.with_(domain=args.domain)
    if getattr(args, "early", False):
        cfg = cfg.with_(profile="early")
    return cfg


def _registrations(spark, store, args):
    from regaudit.sources.csv_files import read_registration_files
    pending = store.read_deliveries().filter(F.col("loaded_run").isNull())
    from regaudit.operators.deliveries import accepted_pending_files
    accepted = accepted_pending_files(pending).select("source_file")
    manifest = pending.join(accepted, "source_file", "left_semi").select("source_file", "header")
    return read_registration_files(spark, args.landing, manifest, multi_line=args.multi_line), manifest


def _edits(spark, args):
    if args.edits:
        from regaudit.sources.tables import REVIEW_EDITS_SCHEMA
        return spark.read.parquet(args.edits).select([F.col(f.name).cast(f.dataType) for f in REVIEW_EDITS_SCHEMA])
    if args.sheet:
        from regaudit.operators.review import sheet_edits
        from regaudit.sources.export import read_review_sheet
        return sheet_edits(read_review_sheet(spark, args.sheet), args.reviewer,
                           dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="regaudit", description=__doc__.splitlines()[0])
    parser.add_argument("--store", required=True, help="root folder of the versioned ledger store")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("init")
    p.add_argument("--ledger", required=True)
    p.add_argument("--deliveries", required=True)
    p = sub.add_parser("deliver")
    p.add_argument("--deliveries", required=True, help="Parquet table of newly delivered files")
    p = sub.add_parser("land")
    p.add_argument("--files", required=True, help="Parquet table of landed files: source_file, landed_at, content")
    p.add_argument("--as-of")
    p.add_argument("--domain")
    for name in ("intake", "replay", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--multi-line", action="store_true", help="allow quoted line breaks in the files")
        p.add_argument("--as-of")
        p.add_argument("--domain")
        p.add_argument("--early", action="store_true")
        if name == "stream":
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--files-per-trigger", type=int)
    for name in ("review", "triage"):
        p = sub.add_parser(name)
        p.add_argument("--edits", help="Parquet table of review edits")
        p.add_argument("--sheet", help="an edited reviewers' sheet (CSV)")
        p.add_argument("--reviewer", default="sheet")
        if name == "triage":
            p.add_argument("--as-of")
            p.add_argument("--early", action="store_true")
            p.add_argument("--export")
    p = sub.add_parser("export")
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from regaudit.plans import jobs
    from regaudit.sources.export import export_review
    from regaudit.sources.ledger_store import LedgerStore
    store = LedgerStore(spark, args.store)
    result = {}
    if args.command == "init":
        v = store.import_tables(spark.read.parquet(args.ledger), spark.read.parquet(args.deliveries))
        result = {"version": v.seq}
    elif args.command == "deliver":
        result = {"version": jobs.record_deliveries(store, spark.read.parquet(args.deliveries)).seq}
    elif args.command == "intake":
        rows, files = _registrations(spark, store, args)
        r = jobs.run_intake(store, rows, _config(args), files_read=files)
        result = {"version": r.version.seq, "added": r.rows.count(),
                  "rejected": [x.source_file for x in r.rejected.collect()]}
    elif args.command == "land":
        from regaudit.sources.landing import LANDING_SCHEMA
        r = jobs.run_landing(store, spark.read.parquet(args.files).select(*LANDING_SCHEMA.names), _config(args))
        result = {"version": r.version.seq, "added": r.rows.count(), "refused": r.rejected.count()}
    elif args.command == "replay":
        rows = jobs.run_replay(store, _registrations(spark, store, args)[0], _config(args))
        result = {"version": store.latest().seq, "added": rows.count()}
    elif args.command == "stream":
        from regaudit.streaming.intake_stream import StreamSettings, publish_intake, start_intake_stream
        settings = StreamSettings(args.landing, args.checkpoint, args.files_per_trigger, multi_line=args.multi_line)
        start_intake_stream(spark, store, settings, _config(args)).awaitTermination()
        result = {"version": publish_intake(store, settings, _config(args)).seq}
    elif args.command == "review":
        r = jobs.run_review(store, _edits(spark, args))
        result = {"version": r.version.seq, "orphan_edits": r.rejected.count()}
    elif args.command == "triage":
        r = jobs.run_triage(store, _edits(spark, args), _config(args), export_path=args.export)
        result = {"version": r.version.seq}
    elif args.command == "export":
        export_review(store.read_ledger(), args.out)
        result = {"out": args.out}
    print(json.dumps(result))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
