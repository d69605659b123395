"""Incremental import of landed workbooks, limited to dates whose file selection has changed.

The file registry determines which workbook version is selected for each date and source system.
Each import commits that selection to ``chosen_exports`` together with the invoices. A date is
*pending* when the two differ because a file was added, superseded or outranked by another.
Change detection therefore reads no invoices or raw rows, and if a run stops after landing its
files, the next run catches up.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.errors import NoInputError
from tallyworks.operators import exports
from tallyworks.operators.frames import diff_rows
from tallyworks.plans.imports import steps
from tallyworks.plans.imports.batch import ImportBatch
from tallyworks.plans.imports.deliveries import FILE_REGISTRY_TABLE
from tallyworks.schemas import INPUT_TABLES
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Transaction, Warehouse, get_affected_partitions

log = logging.getLogger(__name__)

IMPORT_RUNS_TABLE = "import_runs"

_EXPORT_KEY = ["extraction_date", "source_system"]
_SELECTION_SCHEMA = {
    "extraction_date": "date",
    "source_system": "string",
    "digest": "string",
}
_RUN_SCHEMA = {
    "run_no": "int",
    "extraction_date": "date",
    "source_system": "string",
    "folder": "string",
    "file_name": "string",
    "week_start": "date",
    "week_end": "date",
    "rows_before": "bigint",
    "rows_after": "bigint",
    "total_amount": "decimal(28,2)",
}


def get_current_exports(warehouse: Warehouse) -> DataFrame:
    """Return each landed ERP workbook's current version, with its full folder path in ``upload``."""
    entries = warehouse.read(FILE_REGISTRY_TABLE).filter(
        "table_name = 'erp_rows' AND status = 'current'"
    )
    files = entries.withColumns({"upload": F.col("folder"), "folder": F.col("place")})
    return exports.with_export_name(files)


def read_import_runs(warehouse: Warehouse) -> DataFrame:
    """Read the log of imported files and before/after invoice counts per run, date and system."""
    return warehouse.read_own(IMPORT_RUNS_TABLE, _RUN_SCHEMA)


def has_pending_dates(warehouse: Warehouse, files: DataFrame) -> bool:
    """Return whether ``import_pending_dates`` would change any date."""
    return bool(
        _get_pending_dates(warehouse, exports.choose_files(files, False, "digest"))
    )


def import_pending_dates(
    warehouse: Warehouse,
    files: DataFrame,
    rebuild: bool = False,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> None:
    """Select exports from ``files`` and import the pending dates, or ``rebuild`` the whole table.

    If a date has no remaining file, its invoices, ledger row and audit findings are deleted.
    """
    selected_files = materialize(exports.choose_files(files, False, "upload", "digest"))
    if rebuild and selected_files.isEmpty():
        raise NoInputError("no usable export file for any date")
    dates = None if rebuild else _get_pending_dates(warehouse, selected_files)
    pending_files = selected_files.filter(steps.in_extraction_dates(dates))
    _commit_import_run(warehouse, dates, pending_files, pending_files, policy)


def import_date(
    warehouse: Warehouse,
    files: DataFrame,
    extraction_date: date | None = None,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> None:
    """Import one date (the latest by default), preferring incoming files over archived ones.

    Incremental runs then skip the date until its files change. A date with no files is reported
    and left unchanged.
    """
    candidates = files.filter(exports.is_candidate())
    target_date = extraction_date or candidates.agg(F.max("extraction_date")).first()[0]
    date_files = candidates.filter(F.col("extraction_date") == target_date)
    selected_files = materialize(
        exports.choose_files(date_files, True, "upload", "digest")
    )
    if selected_files.isEmpty():
        log.warning(
            "nothing imported: no usable export file for %s", target_date or "any date"
        )
        _commit_import_run(
            warehouse,
            [],
            selected_files,
            selected_files,
            policy,
            without_files=target_date,
        )
    else:
        _commit_import_run(
            warehouse,
            [target_date],
            selected_files,
            exports.choose_files(date_files, False, "digest"),
            policy,
        )


def _get_pending_dates(warehouse: Warehouse, selected_files: DataFrame) -> list[date]:
    changes = diff_rows(
        selected_files.select(*_SELECTION_SCHEMA),
        warehouse.read_own(steps.SELECTED_EXPORTS_TABLE, _SELECTION_SCHEMA),
    )
    return get_affected_partitions("invoices", changes)


def _commit_import_run(
    warehouse: Warehouse,
    dates: list[date] | None,
    selected_files: DataFrame,
    default_selection: DataFrame,
    policy: UploadPolicy,
    **report_fields: object,
) -> None:
    """Commit a numbered import run that overwrites ``dates``, or all dates if None."""
    if dates and not warehouse.inputs:
        steps.migrate_legacy_invoices(warehouse)
    run_no = warehouse.report(IMPORT_RUNS_TABLE).get("run_no", 0) + 1
    with warehouse.transaction() as tx:
        if dates != []:
            selection = default_selection.select(*_SELECTION_SCHEMA)
            tx.replace_where(
                steps.SELECTED_EXPORTS_TABLE,
                selection,
                steps.in_extraction_dates(dates),
            )
            batch = ImportBatch.of_landed(
                warehouse, selected_files.drop("upload", "digest"), dates, policy
            )
            steps.stage_import(tx, batch, dates)
            tx.append(
                IMPORT_RUNS_TABLE,
                _build_run_log_rows(tx, run_no, selected_files, dates),
            )
        tx.report(
            IMPORT_RUNS_TABLE,
            {
                "run_no": run_no,
                "extraction_dates": dates and sorted(dates),
                **report_fields,
            },
        )


def _build_run_log_rows(
    tx: Transaction, run_no: int, selected_files: DataFrame, dates: list | None
) -> DataFrame:
    previous_invoices = tx.warehouse.read_own(
        "invoices", INPUT_TABLES["invoices"], dates
    )
    metric_dfs = [
        previous_invoices.groupBy(*_EXPORT_KEY).agg(F.count("*").alias("rows_before")),
        tx.read("invoices", dates)
        .groupBy(*_EXPORT_KEY)
        .agg(F.count("*").alias("rows_after"), F.sum("amount").alias("total_amount")),
    ]
    run_log = selected_files.withColumns(
        {"run_no": F.lit(run_no), "folder": F.col("upload")}
    )
    for metric_df in metric_dfs:
        run_log = run_log.join(F.broadcast(metric_df), _EXPORT_KEY, "left")
    return (
        run_log.join(F.broadcast(tx.read("import_ledger")), "extraction_date", "left")
        .fillna(0, ["rows_before", "rows_after"])
        .select(
            *[F.col(name).cast(data_type) for name, data_type in _RUN_SCHEMA.items()]
        )
    )
