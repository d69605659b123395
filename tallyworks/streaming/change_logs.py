"""Incrementally update absences and credit overrides as change files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import change_files, overrides
from tallyworks.plans.corrections import logs
from tallyworks.plans.corrections.logs import ChangeLog
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Transaction, Warehouse, get_affected_partitions
from tallyworks.streaming import runner

_MAX_APPENDED_BATCHES = 500


def stream_calendar_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge calendar files into the absences as they arrive; return live rows and tombstones."""
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    files = runner.read_table_stream(spark, data_dir, "change_files", files_per_batch)
    return _follow(logs.CALENDAR, files, warehouse, poll_seconds)


def stream_credit_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge credit files into the overrides as they arrive; return live rows and tombstones."""
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    files = runner.read_table_stream(spark, data_dir, "change_files", files_per_batch)
    return _follow(logs.CREDIT, files, warehouse, poll_seconds)


def _follow(
    log: ChangeLog, files: DataFrame, warehouse: Warehouse, poll_seconds: int | None
) -> DataFrame:
    runner.run_transactional_stream(
        files, warehouse, _get_stream_name(log), partial(_stage, log=log), poll_seconds
    )
    if not warehouse.report(_get_stream_name(log)):
        # No files have arrived yet, but tombstones in the initial state must still be applied.
        with warehouse.transaction() as tx:
            _stage(tx, warehouse.empty(dict(files.dtypes)), log)
    return log.state(warehouse.read(log.table))


def _get_stream_name(log: ChangeLog) -> str:
    return f"stream_{log.kind}_changes"


def _stage(tx: Transaction, files: DataFrame, log: ChangeLog) -> None:
    """Merge a micro-batch. After the first, cost scales with batch size rather than table size.

    Stored rows carry the rank of their last change, so a late file cannot overwrite newer changes.
    """
    warehouse = tx.warehouse
    validated = materialize(log.check(warehouse, files))
    events = change_files.get_accepted_events(validated)
    if not warehouse.report(_get_stream_name(log)):
        tx.replace(log.table, log.apply(warehouse.read_or_empty(log.table), events))
    elif log is logs.CREDIT:
        _append_overrides(tx, events)
    elif months := get_affected_partitions(log.table, events):
        tx.replace(
            log.table, log.apply(warehouse.read(log.table, months), events), months
        )

    rejected = change_files.get_rejected_files(
        change_files.get_file_verdicts(validated), files
    )
    if not warehouse.holds(log.quarantine):
        tx.append(log.quarantine, rejected)
        return
    newly_rejected = rejected.join(
        warehouse.read(log.quarantine), "file_id", "left_anti"
    )
    if not newly_rejected.isEmpty():
        tx.append(log.quarantine, newly_rejected)


def _append_overrides(tx: Transaction, events: DataFrame) -> None:
    """Append changed rows for merge-on-read.

    Compact instead once the appended row count reaches the compacted row count, or the number of
    appended batches reaches ``_MAX_APPENDED_BATCHES``.
    """
    warehouse = tx.warehouse
    table = logs.CREDIT.table
    event_count = events.count()
    if not event_count:
        return
    appended_batches = len(warehouse.folders(table)) - 1
    row_counts = warehouse.report("appended_overrides") if appended_batches else {}
    row_counts = row_counts or {
        "compacted": warehouse.read(table).count(),
        "appended": 0,
    }
    appended_rows = row_counts["appended"] + event_count
    if (
        appended_rows < row_counts["compacted"]
        and appended_batches < _MAX_APPENDED_BATCHES
    ):
        tx.append(table, overrides.as_rows(events))
        tx.report("appended_overrides", row_counts | {"appended": appended_rows})
    else:
        tx.replace(table, overrides.apply_changes(warehouse.read(table), events))
