"""Steps that update the invoice table and the import ledger in the same transaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.errors import (
    IncompleteOutputError,
    JobError,
    NoInputError,
    input_faults_as_job_errors,
)
from tallyworks.functions.dates import timestamp_literal, utc_now
from tallyworks.operators import exports, import_audit, ingest
from tallyworks.plans.imports.batch import ImportBatch
from tallyworks.session import materialize, run_concurrently
from tallyworks.sources.warehouse import (
    Transaction,
    Warehouse,
    is_scan_clustered,
    get_affected_partitions,
)

log = logging.getLogger(__name__)

SELECTED_EXPORTS_TABLE = "chosen_exports"
MIGRATION_REPORT = "take_over"


def import_exports(
    warehouse: Warehouse,
    dates_to_reload: Sequence[date] = (),
    rebuild: bool = False,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Import all dates, or only ``dates_to_reload``, and return the files that were considered.

    Other dates and their audit findings are preserved unless ``rebuild`` is set.
    """
    if rebuild and dates_to_reload:
        raise ValueError("a rebuild covers all dates")
    batch = ImportBatch(warehouse, dates_to_reload, policy, reused=True)
    dates = get_affected_partitions("invoices", batch.chosen)
    if not dates:
        requested_dates = ", ".join(map(str, dates_to_reload))
        raise NoInputError(f"no usable export file for {requested_dates or 'any date'}")
    if not rebuild and not warehouse.inputs:
        migrate_legacy_invoices(warehouse)
    with warehouse.transaction() as tx:
        stage_import(tx, batch, None if rebuild else dates)
        tx.report(
            "import",
            _build_import_report(dates, dates_to_reload) | {"rebuild": rebuild},
        )
    return batch.files


def reload_dates(
    warehouse: Warehouse,
    dates: Sequence[date],
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> None:
    """Reload the given extraction dates from their latest files, reporting dates with no files."""
    if not dates:
        raise ValueError("name at least one date to reload")
    migrate_legacy_invoices(warehouse)
    try:
        import_exports(warehouse, dates, policy=policy)
    except NoInputError as error:
        log.warning("nothing reloaded: %s", error)
        with warehouse.transaction() as tx:
            tx.report("import", _build_import_report([], dates))


def _build_import_report(
    imported_dates: Sequence[date], requested_dates: Sequence[date]
) -> dict[str, object]:
    missing_dates = ", ".join(
        str(day) for day in requested_dates if day not in imported_dates
    )
    return {"extraction_dates": sorted(imported_dates), "without_files": missing_dates}


def stage_import(
    tx: Transaction, batch: ImportBatch, dates: Sequence[date] | None
) -> None:
    """Stage a batch's invoices, ledger rows and findings, overwriting ``dates`` (all if None)."""
    spark = tx.warehouse.spark
    measure_lookups = partial(
        ingest.measure_lookups, batch.team_members, batch.companies
    )
    run_concurrently(spark, batch.parse_once, measure_lookups)
    activity, classified = run_concurrently(
        spark,
        lambda: materialize(ingest.summarize_activity(batch.conformed)),
        lambda: batch.classified,
    )
    team_activity = ingest.attribute_members(activity, batch.team_members)
    findings_by_table = {
        "missing_systems": exports.find_missing_exports(batch.chosen),
        "unknown_users": import_audit.unknown_users(activity, batch.team_members),
        "unknown_doc_types": import_audit.find_unknown_document_types(team_activity),
    }
    for table, findings in findings_by_table.items():
        tx.replace_where(table, findings, in_extraction_dates(dates))
    windows = materialize(ingest.compute_import_windows(team_activity))
    replace_extractions(
        tx, dates, ingest.load(classified, windows), windows, batch.chosen
    )


def migrate_legacy_invoices(warehouse: Warehouse) -> None:
    """Partition invoices that have no ledger by extraction date so that imports preserve them.

    The commit records the source version so that outputs published from it don't appear stale.
    """
    if warehouse.holds("import_ledger") or not warehouse.has("invoices"):
        return
    with suppress(NoInputError), warehouse.transaction() as tx:
        if warehouse.holds("invoices"):
            tx.replace(
                "import_ledger",
                _with_import_timestamp(
                    ingest.ledger_of_classified(tx.read("invoices"))
                ),
            )
        else:
            tx.report(MIGRATION_REPORT, {tx.version: warehouse.version("invoices")})
            invoices = warehouse.read("invoices")
            _stage_classified_invoices(
                tx, invoices, is_scan_clustered("invoices", invoices)
            )


def replace_extractions(
    tx: Transaction,
    dates: Sequence[date] | None,
    invoices: DataFrame,
    windows: DataFrame,
    selected_files: DataFrame,
) -> None:
    """Stage an overwrite of the invoices and ledger rows for ``dates``, or all dates if None."""
    tx.replace("invoices", invoices, partitions=dates)
    ledger = _with_import_timestamp(
        ingest.ledger(windows, selected_files, tx.read("invoices", dates))
    )
    tx.replace_where("import_ledger", ledger, in_extraction_dates(dates))


def replace_invoices(warehouse: Warehouse, invoices: DataFrame) -> None:
    """Overwrite the table with already classified invoices and verify the written row count."""
    with input_faults_as_job_errors(), warehouse.transaction() as tx:
        _stage_classified_invoices(tx, invoices)


def _stage_classified_invoices(
    tx: Transaction, invoices: DataFrame, clustered: bool = False
) -> None:
    input_metrics = Observation()
    output_metrics = Observation()
    tx.replace(
        "invoices",
        invoices.observe(input_metrics, F.count("*").alias("rows")),
        clustered=clustered,
    )
    if not tx.partition_versions("invoices"):
        raise NoInputError("there are no invoices to load")
    # The ledger already counts the written rows, so reuse its total to avoid a second scan.
    ledger = _with_import_timestamp(ingest.ledger_of_classified(tx.read("invoices")))
    tx.replace(
        "import_ledger",
        ledger.observe(output_metrics, F.sum("total_rows").alias("rows")),
    )
    if tx.warehouse.holds(SELECTED_EXPORTS_TABLE):
        tx.replace(SELECTED_EXPORTS_TABLE, tx.read(SELECTED_EXPORTS_TABLE).limit(0))
    tx.wait_for("import_ledger")
    # Input re-read after executor loss is observed twice, so recount it, but only on a mismatch.
    if (written_count := output_metrics.get["rows"]) != input_metrics.get[
        "rows"
    ] and written_count != invoices.count():
        raise IncompleteOutputError(
            f"{input_metrics.get['rows']} invoices were given but {written_count} stored"
        )
    tx.report("import", {"stored_rows": written_count, "rebuild": True})


def plan_archive(
    warehouse: Warehouse,
    extraction_date: date | None = None,
    strict: bool = False,
    files: DataFrame | None = None,
) -> None:
    """Write the archive plan for incoming files, using the stored ledger if one exists.

    Pass ``files`` from an import that has just run to avoid listing them again.
    """
    batch = ImportBatch(warehouse)
    ledger = (
        warehouse.read("import_ledger")
        if warehouse.has("import_ledger")
        else batch.windows
    )
    if extraction_date:
        ledger = ledger.filter(F.col("extraction_date") == extraction_date)
        if strict and ledger.isEmpty():
            raise JobError(f"{extraction_date} has not been imported")
    with warehouse.transaction() as tx:
        tx.replace("archive_plan", exports.plan_archive(files or batch.files, ledger))


def in_extraction_dates(dates: Sequence[date] | None) -> Column:
    """Return a predicate matching the given extraction dates, or all rows if ``dates`` is None."""
    return F.lit(True) if dates is None else F.col("extraction_date").isin(*dates)


def _with_import_timestamp(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("imported_at", timestamp_literal(utc_now()))
