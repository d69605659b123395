"""Jobs that ingest source files and load invoices."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.errors import NoInputError
from tallyworks.operators import exports, ingest, reclassification, summaries
from tallyworks.plans import defaults
from tallyworks.plans.imports import deliveries, landed, steps
from tallyworks.plans.imports.batch import ImportBatch
from tallyworks.plans.imports.queries import check_ledger
from tallyworks.sources import csv_files, landing, workbooks
from tallyworks.sources.warehouse import Warehouse, get_affected_partitions

log = logging.getLogger(__name__)


def extract_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extraction_date: date | None = None,
    latest: bool = False,
) -> DataFrame:
    """Catalogue the export files and flag the one selected for each date and source system.

    Covers all files, a single ``extraction_date`` or, with ``latest``, the latest usable date.
    Systems with no file for a selected date are recorded in ``missing_systems``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    batch = ImportBatch(warehouse, reused=True)
    target_date = batch.latest_date() if latest else extraction_date
    date_filter = (
        F.col("extraction_date") == target_date
        if latest or target_date
        else F.lit(True)
    )
    with warehouse.transaction() as tx:
        tx.replace(
            "missing_systems",
            exports.find_missing_exports(batch.chosen.filter(date_filter)),
        )
    return exports.build_file_catalog(batch.files, batch.chosen).filter(date_filter)


def load_extractions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Import all ERP extractions and return the stored invoices.

    Also writes ``import_ledger`` and the reports ``missing_systems``, ``unknown_users`` and
    ``unknown_doc_types``. A ``rebuild`` drops stored extractions that no longer have a file.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    steps.import_exports(warehouse, rebuild=rebuild, policy=policy)
    return ingest.as_loaded_rows(warehouse.read("invoices"))


def reload_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extraction_date: date = defaults.EXTRACTION_DATE,
    latest: bool = False,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Reload one extraction from its latest files and summarise the resulting table.

    With ``latest``, the latest date that has a file is reloaded. No other extraction is
    rewritten. A date with no files is reported and skipped.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    if latest:
        extraction_date = ImportBatch(warehouse).latest_date() or extraction_date
    steps.reload_dates(warehouse, [extraction_date], policy)
    return summaries.summarize_ownership(warehouse.read_or_empty("invoices"))


def bootstrap_invoices(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the invoice table and its ledger from CSV files of already classified invoices."""
    warehouse = Warehouse.for_job(spark, None, output_dir)
    steps.replace_invoices(
        warehouse, csv_files.read_classified_invoices(spark, csv_dir)
    )
    return warehouse.read("invoices").selectExpr(*csv_files.CLASSIFIED_INVOICE_COLUMNS)


def take_over_history(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    output_dir: str | None = None,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Load classified CSV history, then import the ERP exports and return the reconciled ledger.

    The import overwrites only dates that have an export. Other historical dates are preserved.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    steps.replace_invoices(
        warehouse, csv_files.read_classified_invoices(spark, csv_dir)
    )
    try:
        steps.import_exports(warehouse, policy=policy)
    except NoInputError as error:
        log.warning("nothing imported on top of the history: %s", error)
    return (
        check_ledger(spark, warehouse.root.path)
        .filter("status != 'no_ledger'")
        .drop("status")
    )


def archive_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extraction_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the imported incoming files and their target archive folders, without moving them.

    With ``strict``, requesting a date that has not been imported raises an error.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    steps.plan_archive(warehouse, extraction_date, strict)
    return warehouse.read("archive_plan")


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the cells of all ERP and corrections workbooks and record ``unreadable_workbooks``."""
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    raw_files = warehouse.read("raw_files")
    rows = workbooks.scan(raw_files)
    with warehouse.transaction() as tx:
        tx.replace("unreadable_workbooks", landing.get_failed_files(rows, raw_files))
    return workbooks.cells(rows)


def land_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Ingest source files into the raw tables for downstream jobs and return the file registry.

    Reads ``drop_dir`` if given, otherwise the ``raw_files`` and ``upload_files`` tables. Previously
    landed files are retained unless superseded by a newer readable version. After the first run,
    the warehouse's four raw tables contain only landed rows.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    deliveries.land(warehouse, drop_dir)
    return warehouse.read(deliveries.FILE_REGISTRY_TABLE).drop(
        "source", "digest", "file_no"
    )


def import_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    extraction_date: date | None = None,
    latest: bool = False,
    rebuild: bool = False,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Land new ERP workbooks, import the affected dates and return the full run log.

    Alternatively, import one ``extraction_date`` or the ``latest`` date, preferring incoming files
    over archived ones, or ``rebuild`` the table from all landed workbooks. Empty workbooks are
    still eligible for selection. If a date ends up with no team rows, its invoices and ledger row
    are deleted. Writes the same tables as ``load_extractions``, plus the file registry
    (``landed_files``) and ``import_runs``.
    """
    if sum(map(bool, (extraction_date, latest, rebuild))) > 1:
        raise ValueError("choose one of extraction_date, latest and rebuild")
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    deliveries.land(warehouse, drop_dir, ["erp_rows"])
    files = landed.get_current_exports(warehouse)
    if extraction_date or latest:
        landed.import_date(warehouse, files, extraction_date, policy)
    else:
        landed.import_pending_dates(warehouse, files, rebuild, policy)
    return landed.read_import_runs(warehouse)


def reclassify_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Reclassify all stored invoices using the current logins, countries and upload rules.

    No export files are needed. Returns the changed values and appends them to
    ``reclassified_values`` under a new ``run_no``. Only affected extractions are rewritten,
    all in one commit. A dry run returns the same rows and writes nothing.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    audit_table = "reclassified_values"
    tables = map(warehouse.read, ("invoices", "team_members", "companies"))
    reclassified = reclassification.reclassify(*tables, policy)
    changes = reclassification.get_changed_values(reclassified)
    if dry_run:
        return changes
    run_no = warehouse.report(audit_table).get("run_no", 0) + 1
    with warehouse.transaction() as tx:
        tx.append(audit_table, changes.withColumn("run_no", F.lit(run_no)))
        logged_changes = (
            tx.read(audit_table).filter(F.col("run_no") == run_no).drop("run_no")
        )
        if dates := get_affected_partitions("invoices", logged_changes):
            # If the table exists only in the inputs, it must be written to the warehouse in full.
            partitions = dates if warehouse.holds("invoices") else None
            invoices = reclassified.filter(steps.in_extraction_dates(partitions)).drop(
                "before"
            )
            tx.replace("invoices", invoices, partitions)
        tx.report(audit_table, {"run_no": run_no, "extraction_dates": sorted(dates)})
    return logged_changes
