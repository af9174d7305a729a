"""Jobs that read a ledger version, run a stage and commit a new version.

* :func:`record_deliveries` adds newly delivered files to the manifest.
* :func:`record_landed_files` does so for files known only by their raw bytes, once they are checked.
* :func:`run_landing` takes such files into the ledger, with every extra column that they bring.
* :func:`run_intake` appends today's new rows and marks their files loaded.
* :func:`run_review` applies reviewers' edits and quarantines unknown rows.
* :func:`run_triage` applies reviewers' edits, refuses an untouched ledger,
  quarantines edits for unknown rows, triages, numbers and commits.
* :func:`run_sheet` takes a reviewed sheet back as whole rows.
* :func:`run_open_days` runs intake, review and triage for every day that still has files or edits.
* :func:`requeue_lost_files` puts files of which nobody reached the ledger back in line for intake.
* :func:`restore_sources` gives ledger rows back the company and registration time of their source.
* :func:`replay_days` / :func:`run_replay` replay intake once per token date, in date order.
* :func:`import_ledger_sheet` starts a ledger from a sheet kept elsewhere.

Nothing here overwrites data: every version is written to new folders and
becomes visible only when its commit record is written (see
:mod:`regaudit.sources.ledger_store`), so a rerun after a crash starts from
the last committed version and adds no row twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T_
from pyspark.sql import functions as F

from regaudit.config import DEFAULT_CONFIG, LEDGER_COLUMNS, LEDGER_HEADERS, REGISTRATION_HEADERS, REQUIRED_HEADERS, AuditConfig
from regaudit.operators import deliveries as D
from regaudit.operators import intake as I
from regaudit.operators import numbering as N
from regaudit.operators import review as RV
from regaudit.operators import triage as T
from regaudit.operators.batch import landed_batch, pending_batch
from regaudit.operators.cycle import on_day, open_days
from regaudit.operators.joins import restrict_to_keys
from regaudit.operators.ordering import assign_positions
from regaudit.operators.replay import replay_intake
from regaudit.operators.sheets import latest_sheet, reload_sheet, unknown_sheet_rows
from regaudit.operators.tracing import files_lost_whole, ledger_sources, lost_registrations, with_sources
from regaudit.plans.triage import triage_ledger
from regaudit.sources.export import READ_OPTIONS, export_review, sheet_number
from regaudit.sources.landing import ACCEPTED, LOADED, check_landed_files
from regaudit.sources.ledger_store import LedgerStore, Version, extra_columns
from regaudit.sources.tables import DELIVERIES_SCHEMA, normalize_ledger


# Extra headers that the registrations table has columns for.
REGISTERED_EXTRAS = {header: name for header, name in REGISTRATION_HEADERS.items() if header not in REQUIRED_HEADERS}


class ReviewUnchanged(RuntimeError):
    """Triage was asked to run on a ledger nobody has reviewed since intake."""


@dataclass
class StageResult:
    version: Version
    rows: DataFrame
    rejected: DataFrame | None = None


def mark_loaded(deliveries: DataFrame, loaded_files: DataFrame, run_id: int) -> DataFrame:
    """The manifest with ``loaded_run`` set on the files just loaded."""
    flag = loaded_files.select("source_file", F.lit(True).alias("_now"))
    return (deliveries.join(flag, "source_file", "left")
            .withColumn("loaded_run", F.when(F.col("_now"), F.lit(run_id)).otherwise(F.col("loaded_run")))
            .drop("_now"))


def record_deliveries(store: LedgerStore, deliveries: DataFrame) -> Version:
    """Add files to the manifest as not yet loaded; files it already lists stay as they are."""
    base = store.latest()
    known = store.read_deliveries(base)
    new = (deliveries.select(*[F.col(f.name).cast(f.dataType) for f in DELIVERIES_SCHEMA.fields if f.name != "loaded_run"])
           .dropDuplicates(["source_file"]).join(known, "source_file", "left_anti")
           .withColumn("loaded_run", F.lit(None).cast("bigint")))
    manifest = store.write_table(known.unionByName(new), "deliveries")
    return store.commit(base.ledger_paths if base else [], manifest, {"kind": "deliveries"}, base)


def _fresh_edits(store: LedgerStore, base: Version | None, edits: DataFrame) -> tuple[DataFrame, list[str]]:
    """The edits that no earlier version has applied, without outdated cells, and the folders of all edits then applied."""
    applied = list(base.meta.get("applied_edits", [])) if base else []
    earlier = store.spark.read.schema(edits.schema).parquet(*applied) if applied else None
    path = store.write_table(edits.subtract(earlier) if applied else edits, "edits")
    fresh = store.spark.read.schema(edits.schema).parquet(path)
    return RV.without_outdated(fresh, earlier) if applied else fresh, [*applied, path]


def _ledger_columns(rows: DataFrame) -> list[str]:
    """Declared ledger columns, then those that files brought along."""
    return [*LEDGER_COLUMNS, *(name for name, _ in extra_columns(rows))]


def _first_free_row_id(base: Version | None, ledger: DataFrame) -> int:
    """The row id after the largest ever given, even if its row was removed since."""
    return max(I.next_row_id(ledger), (base.meta.get("last_row_id", 0) if base else 0) + 1)


def run_intake(store: LedgerStore, registrations: DataFrame, config: AuditConfig = DEFAULT_CONFIG,
               batch_id: int | None = None, files_read: DataFrame | None = None, delivered_on: dt.date | None = None) -> StageResult:
    """Append the pending files' new rows to the ledger as a new version.

    ``files_read`` (source_file) are the files that were read to get
    ``registrations``, those without rows included; only they are marked loaded.
    Without it, these are the files that have rows. With ``delivered_on`` only
    that day's deliveries count.
    """
    base = store.latest()
    ledger = store.read_ledger(base)
    deliveries = store.read_deliveries(base)
    run_id = store.next_run_id()
    files = deliveries if delivered_on is None else on_day(deliveries, "delivered_at", delivered_on)
    new_rows = I.as_ledger_rows(I.intake(pending_batch(registrations, files), ledger, config,
                                         D.accepted_pending_files(files), _first_free_row_id(base, ledger)))
    appended = store.write_table(new_rows, "ledger-append")
    rejected = D.rejected_files(files.filter(F.col("loaded_run").isNull()))
    rejected_path = store.write_table(rejected, "rejected-files")
    read = (registrations if files_read is None else files_read).select("source_file").distinct()
    loaded = D.accepted_pending_files(files).join(read, "source_file", "left_semi")
    manifest = store.write_table(mark_loaded(deliveries, loaded, run_id), "deliveries")
    meta = {"kind": "intake", "run_id": run_id, "as_of": config.as_of.isoformat(), "batch_id": batch_id,
            "rejected_path": rejected_path, "appended_path": appended, "extra_columns": extra_columns(new_rows)}
    version = store.commit((base.ledger_paths if base else []) + [appended], manifest, meta, base)
    spark = store.spark
    return StageResult(version, spark.read.parquet(appended), spark.read.parquet(rejected_path))


def _record_landed(store: LedgerStore, base: Version | None, files: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """(checked files, manifest with the accepted ones, what the version must keep) of landed files."""
    known = store.read_deliveries(base)
    spark = store.spark
    checked = spark.read.parquet(store.write_table(check_landed_files(files, known), "landed-files"))
    new = (checked.filter(F.col("status") == ACCEPTED).join(known, "source_file", "left_anti")
           .select("source_file", F.col("landed_at").alias("delivered_at"), "header", "byte_size", F.lit(None).cast("bigint").alias("loaded_run")))
    refused = checked.filter(~F.col("status").isin(ACCEPTED, LOADED)).select("source_file", "landed_at", "status")
    paths = list(base.meta.get("refused_files", [])) if base else []
    if paths:
        refused = refused.join(spark.read.parquet(*paths), refused.columns, "left_anti")
    return checked, known.unionByName(new), {"refused_files": [*paths, store.write_table(refused, "refused-files")]}


def record_landed_files(store: LedgerStore, files: DataFrame) -> StageResult:
    """Add usable landed files to the manifest as not yet loaded, and put the others in quarantine.

    ``files`` has each file's path, landing time and bytes (see
    :mod:`regaudit.sources.landing`). Files that the manifest lists stay as they
    are there, so a second run records nothing. ``rows`` of the result are all
    files with their status; ``rejected`` are all files ever refused.
    """
    base = store.latest()
    checked, manifest, meta = _record_landed(store, base, files)
    version = store.commit(base.ledger_paths if base else [], store.write_table(manifest, "deliveries"), {"kind": "deliveries", **meta}, base)
    return StageResult(version, checked, store.spark.read.parquet(*meta["refused_files"]))


def header_columns(headers: list[str], known: dict[str, str]) -> dict[str, str]:
    """The ledger column for each extra header, existing ones first.

    A header that differs from another column only by letter case, or bears the
    name of one of the ledger's own, gets a number behind it.
    """
    columns = dict(known)
    taken = {c.lower() for c in [*LEDGER_COLUMNS, *columns.values()]}
    for header in sorted(set(headers) - set(columns)):
        name = wanted = REGISTRATION_HEADERS.get(header) or header.translate(str.maketrans(".`", "__")).strip() or "unnamed"
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{wanted} {number}"
        taken.add(name.lower())
        columns[header] = name
    return columns


def _spread(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a column for each extra header in place of the lists of names and values."""
    def value(header: str):
        at = F.array_position("extra_names", header)
        text = F.coalesce(F.get("extra_values", (at - 1).cast("int")), F.lit(""))
        return F.try_to_timestamp(text) if columns[header] == "registered_at" else text
    return rows.withColumns({name: value(header) for header, name in columns.items()}).drop("extra_names", "extra_values")


def run_landing(store: LedgerStore, files: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> StageResult:
    """Take landed files into the ledger from their bytes, as a new version.

    Usable files are recorded in the manifest and marked loaded, others go to
    quarantine. The ledger gets a column for each new header. A file already
    loaded is passed over, so a rerun adds nobody twice.
    """
    base = store.latest()
    ledger = store.read_ledger(base)
    checked, manifest, meta = _record_landed(store, base, files)
    accepted = checked.filter(F.col("status") == ACCEPTED)
    new_rows = I.intake(landed_batch(files, store.read_deliveries(base)), ledger, config, start_row_id=_first_free_row_id(base, ledger))
    headers = accepted.select(F.explode("header").alias("name")).distinct().filter(~F.col("name").isin(REQUIRED_HEADERS))
    columns = header_columns([r["name"] for r in headers.collect()], base.meta.get("header_columns", REGISTERED_EXTRAS) if base else REGISTERED_EXTRAS)
    rows = _spread(I.as_ledger_rows(new_rows), columns)
    appended = store.write_table(rows, "ledger-append")
    run_id = store.next_run_id()
    deliveries = store.write_table(mark_loaded(manifest, accepted, run_id), "deliveries")
    version = store.commit((base.ledger_paths if base else []) + [appended], deliveries, {
        "kind": "intake", "run_id": run_id, "as_of": config.as_of.isoformat(), "appended_path": appended,
        "extra_columns": extra_columns(rows), "header_columns": columns, **meta}, base)
    return StageResult(version, store.spark.read.parquet(appended), store.spark.read.parquet(*meta["refused_files"]))


def run_review(store: LedgerStore, edits: DataFrame) -> StageResult:
    """Apply reviewers' edits to the latest ledger and commit the reviewed ledger.

    Edits for row ids the ledger lacks are quarantined (written with the
    version and returned as ``rejected``), never applied.
    """
    base = store.latest()
    ledger = store.read_ledger(base)
    edits, applied = _fresh_edits(store, base, edits)
    orphans_path = store.write_table(RV.orphan_edits(edits, ledger), "orphan-edits")
    known = edits.join(restrict_to_keys(ledger.select("row_id"), edits, ["row_id"]), "row_id", "left_semi")
    path = store.write_table(RV.apply_edits(ledger, known).select(_ledger_columns(ledger)), "ledger")
    version = store.commit([path], base.deliveries_path if base else None,
                           {"kind": "review", "orphan_edits_path": orphans_path, "applied_edits": applied,
                            "last_row_id": _first_free_row_id(base, ledger) - 1}, base)
    spark = store.spark
    return StageResult(version, spark.read.parquet(path), spark.read.parquet(orphans_path))


def run_triage(store: LedgerStore, edits: DataFrame | None, config: AuditConfig = DEFAULT_CONFIG,
               export_path: str | None = None, hold_back: bool = False) -> StageResult:
    """Review, triage and number the latest ledger; commit it as a new version.

    With ``edits`` the reviewers' edits are applied first and triage refuses
    to run when they change nothing; edits for unknown rows are quarantined.
    Edits that an earlier version applied are skipped, so each counts once.
    With ``edits=None`` the latest version is taken as already reviewed. With
    ``hold_back`` edits that change nothing are recorded, in a version of kind
    ``held-back`` whose ledger is as it was, and nothing fails.
    """
    base = store.latest()
    ledger = store.read_ledger(base)
    meta = {"kind": "triage", "as_of": config.as_of.isoformat(), "profile": config.profile,
            "last_row_id": _first_free_row_id(base, ledger) - 1}
    if edits is not None:
        edits, meta["applied_edits"] = _fresh_edits(store, base, edits)
        change = RV.review_changes(ledger, edits).first()
        if not change["changed"] and hold_back:
            meta |= {"kind": "held-back", "orphan_edits_path": store.write_table(RV.orphan_edits(edits, ledger), "orphan-edits")}
            return StageResult(store.commit(base.ledger_paths, base.deliveries_path, meta, base), ledger)
        if not change["changed"]:
            raise ReviewUnchanged("no reviewer edit changes the ledger; triage not run")
        meta["orphan_edits_path"] = store.write_table(RV.orphan_edits(edits, ledger), "orphan-edits")
        known = edits.join(restrict_to_keys(ledger.select("row_id"), edits, ["row_id"]), "row_id", "left_semi")
        reviewed = RV.apply_edits(ledger, known)
        first_number = N.next_number_after_review(ledger, known)
    else:
        reviewed = ledger
        first_number = None
    triaged = T.drop_rule_columns(triage_ledger(reviewed, config, first_number)).select(_ledger_columns(ledger))
    path = store.write_table(triaged, "ledger")
    version = store.commit([path], base.deliveries_path if base else None, meta, base)
    result = store.read_ledger(version)
    if export_path:
        export_review(result, export_path)
    return StageResult(version, result)


def run_sheet(store: LedgerStore, sheets: DataFrame) -> StageResult:
    """Take the last of the reviewed ``sheets`` as the new state of its rows, in a new version.

    Corrected names and addresses apply like all other cells. Rows that the ledger
    lacks go to quarantine and are returned as ``rejected``. ``rows`` has a column
    ``changed`` that lists each row's changed cells. Fails, and commits nothing, when the sheet changes and
    removes nothing: triage must not run on such a ledger.
    """
    base = store.latest()
    ledger = store.read_ledger(base)
    sheet = latest_sheet(sheets)
    path = store.write_table(reload_sheet(ledger, sheet), "reloaded-sheet")
    rows = store.spark.read.parquet(path)
    if rows.filter(F.size("changed") > 0).isEmpty() and rows.count() == ledger.count():
        raise ReviewUnchanged("the sheet changes nothing")
    unknown = store.write_table(unknown_sheet_rows(sheet, ledger), "unknown-sheet-rows")
    version = store.commit([path], base.deliveries_path, {"kind": "review", "unknown_rows_path": unknown,
                                                          "last_row_id": _first_free_row_id(base, ledger) - 1}, base)
    return StageResult(version, rows, store.spark.read.parquet(unknown))


def run_open_days(store: LedgerStore, registrations: DataFrame, edits: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Intake, review and triage of each day with files or edits still open; returns the days held back.

    Every stage commits a version. A day is open while a file delivered on it is
    not loaded or an edit saved on it is not applied, so a rerun after a stop goes
    on where the last committed stage left off. A day whose edits change nothing
    is held back: its new rows stay new.
    """
    base = store.latest()
    applied = base.meta.get("applied_edits", [])
    fresh = edits.subtract(store.spark.read.schema(edits.schema).parquet(*applied)) if applied else edits
    held = []
    for day in open_days(D.accepted_pending_files(store.read_deliveries(base)).join(store.read_deliveries(base), "source_file"), fresh):
        today = config.with_(as_of=day)
        run_intake(store, registrations, today, delivered_on=day)
        if run_triage(store, on_day(edits, "edited_at", day), today, hold_back=True).version.meta["kind"] == "held-back":
            held.append(day)
    return held


def requeue_lost_files(store: LedgerStore, registrations: DataFrame) -> StageResult:
    """Mark files lost whole as not yet loaded, so that the next intake takes them again.

    ``rows`` of the result are all people lost; ``rejected`` are the files put back.
    """
    base = store.latest()
    deliveries = store.read_deliveries(base)
    path = store.write_table(lost_registrations(registrations, deliveries, store.read_ledger(base)), "lost-people")
    lost = store.spark.read.parquet(path)
    files = store.spark.read.parquet(store.write_table(files_lost_whole(lost), "lost-files"))
    again = files.select("source_file", F.lit(True).alias("_again"))
    manifest = (deliveries.join(again, "source_file", "left")
                .withColumn("loaded_run", F.when(F.col("_again").isNull(), F.col("loaded_run"))).drop("_again"))
    version = store.commit(base.ledger_paths, store.write_table(manifest, "deliveries"), {"kind": "deliveries", "lost_people_path": path}, base)
    return StageResult(version, lost, files)


def restore_sources(store: LedgerStore, registrations: DataFrame) -> StageResult:
    """Commit the ledger with company and registered_at filled in from each row's source; all else stays as it is."""
    base = store.latest()
    ledger = store.read_ledger(base)
    rows = with_sources(ledger, ledger_sources(ledger, registrations, store.read_deliveries(base)))
    path = store.write_table(rows, "ledger")
    version = store.commit([path], base.deliveries_path, {"kind": "sources", "extra_columns": extra_columns(rows)}, base)
    return StageResult(version, store.read_ledger(version))


def replay_days(batch: DataFrame, ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row that one intake per token date, in date order, appends (single pass)."""
    return replay_intake(batch, ledger, config).drop("token_day")


def run_replay(store: LedgerStore, registrations: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replay the pending files day by day on the latest version, one committed version per date.

    The rows of all days are computed once; each day's share is then written
    and committed in date order, with that day's files marked loaded. A date
    that brings nobody new gets its version too.
    """
    base = store.latest()
    ledger = store.read_ledger(base)
    deliveries = store.read_deliveries(base)
    rows = replay_intake(pending_batch(registrations, deliveries), ledger, config).checkpoint(eager=True)
    extra = extra_columns(I.as_ledger_rows(rows.drop("token_day")))
    files = D.accepted_pending_files(deliveries).withColumn("_day", F.substring("batch_token", 1, 8))
    paths = list(base.ledger_paths if base else [])
    manifest = deliveries
    for day in sorted(r["_day"] for r in files.select("_day").distinct().collect()):
        run_id = store.next_run_id()
        day_rows = rows.filter(F.col("token_day") == day)
        paths.append(store.write_table(I.as_ledger_rows(day_rows.drop("token_day")), "ledger-append"))
        manifest_path = store.write_table(mark_loaded(manifest, files.filter(F.col("_day") == day), run_id),
                                          "deliveries")
        manifest = store.spark.read.parquet(manifest_path)
        base = store.commit(list(paths), manifest_path, {"kind": "intake", "run_id": run_id, "token_day": day,
                                                          "extra_columns": extra}, base)
    return rows.drop("token_day")


def review_positions(ledger: DataFrame) -> DataFrame:
    """The sheet's row order: number (missing last), then row id."""
    return assign_positions(ledger.select("row_id", "number"), [F.asc_nulls_last("number"), "row_id"])


def import_ledger_sheet(spark: SparkSession, path: str, first_row_id: int = 1) -> DataFrame:
    """Ledger rows from a sheet under the original headers, row ids in sheet order.

    Blank cells become ''; a blank Number is NULL, a whole number is kept and
    any other Number text fails the import. Sheet order is record order in
    the file (files in name order), recovered as for registration files.
    """
    header_names = [h for _, h in LEDGER_HEADERS]
    schema = T_.StructType([T_.StructField(h, T_.StringType()) for h in header_names])
    raw = (spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_block", F.col("_metadata.file_block_start"))
           .withColumn("_mid", F.monotonically_increasing_id()))
    cols = []
    for name, header in LEDGER_HEADERS:
        c = F.col(f"`{header}`")
        if name == "number":
            c = sheet_number(c)
        elif name == "processed_on":
            c = F.try_to_date(c, "yyyy-MM-dd")
        cols.append(c.alias(name))
    rows = raw.select("_file", "_block", "_mid", *cols)
    ordered = assign_positions(rows, ["_file", "_block", "_mid"], name="row_id", start=first_row_id)
    return normalize_ledger(ordered.drop("_file", "_block", "_mid"))

