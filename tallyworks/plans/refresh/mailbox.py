"""Mailbox refresh pipeline: ingest the list exports, replace the tables and publish the report."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.mailbox_lists import (
    ACTION_LOG,
    LISTS,
    OPEN_EMAILS,
    OWNER_WEEKS,
    MailboxList,
)
from tallyworks.operators import mailbox, snapshots
from tallyworks.plans import defaults
from tallyworks.plans.imports import deliveries
from tallyworks.plans.mailbox.jobs import stage_report
from tallyworks.plans.mailbox.tables import Snapshots
from tallyworks.plans.refresh.run_log import RunLog
from tallyworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RAW_TABLE = "snapshot_rows"


def mailbox_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    dry_run: bool = False,
) -> DataFrame:
    """Ingest the list exports, replace the six mailbox tables, and publish the report from them.

    Each list's latest valid file replaces its table. A list without one keeps its rows, even if
    their source file has since been superseded by a rejected version. The tables and the report
    are committed atomically. Failure reasons are recorded in ``landed_files`` for unreadable files
    and in ``rejected_snapshots`` for rejected ones; the 'mailbox_refresh' report holds file and row
    counts. Returns per-owner metrics, with mailbox totals under a null owner. A dry run returns and
    logs the same results without modifying the warehouse.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    if dry_run:
        return _preview_service_sheet(warehouse, drop_dir, as_of)
    with RunLog(warehouse, "mailbox_refresh") as run:
        run.require("land list exports", deliveries.land, drop_dir, [_RAW_TABLE])
        run.require("replace tables and publish", _replace_and_publish, as_of)
    published_tables = map(
        warehouse.read, ("sla_owners", "sla_headline", OPEN_EMAILS.table)
    )
    return mailbox.build_service_sheet(*published_tables, as_of)


def _replace_and_publish(warehouse: Warehouse, as_of: datetime) -> None:
    snapshot_set = Snapshots(warehouse.read(_RAW_TABLE))
    with warehouse.transaction() as tx:
        tx.replace(
            "rejected_snapshots", snapshots.get_rejected_files(snapshot_set.tallies)
        )
        for spec in _get_lists_to_replace(warehouse, snapshot_set):
            tx.replace(spec.table, snapshot_set.table(spec))
        tables = {spec.name: tx.read(spec.table) for spec in LISTS}
        stage_report(tx, as_of, tables)
        tx.report(
            "mailbox_refresh",
            _collect_refresh_metrics(
                warehouse.read(deliveries.FILE_REGISTRY_TABLE), snapshot_set, tables
            ),
        )


def _preview_service_sheet(
    warehouse: Warehouse, drop_dir: str | None, as_of: datetime
) -> DataFrame:
    delivery = deliveries.Delivery(warehouse, drop_dir, [_RAW_TABLE])
    snapshot_set = Snapshots(delivery.preview(_RAW_TABLE))
    lists_to_replace = _get_lists_to_replace(warehouse, snapshot_set)
    tables = {
        spec.name: (
            snapshot_set.table(spec)
            if spec in lists_to_replace
            else warehouse.read(spec.table)
        )
        for spec in LISTS
    }
    log.info(
        "mailbox_refresh, dry run: %s",
        _collect_refresh_metrics(delivery.receipts, snapshot_set, tables),
    )
    open_emails, actions, owner_weeks = (
        tables[spec.name] for spec in (OPEN_EMAILS, ACTION_LOG, OWNER_WEEKS)
    )
    week = mailbox.get_current_week(open_emails, actions, owner_weeks, as_of)
    owner_summary = mailbox.summarize_owners(open_emails, actions, week)
    headline_metrics = mailbox.compute_headline_metrics(
        open_emails, actions, owner_weeks, week, as_of
    )
    return mailbox.build_service_sheet(
        owner_summary, headline_metrics, open_emails, as_of
    )


def _get_lists_to_replace(
    warehouse: Warehouse, snapshot_set: Snapshots
) -> list[MailboxList]:
    """Return lists with a current file, plus those with no table yet, which are created empty."""
    return [
        spec
        for spec in LISTS
        if spec.name in snapshot_set.current_files or not warehouse.has(spec.table)
    ]


def _collect_refresh_metrics(
    file_registry: DataFrame, snapshot_set: Snapshots, tables: dict[str, DataFrame]
) -> dict:
    """Return status counts for all files ever delivered, and the row count of each loaded list."""
    mailbox_files = file_registry.filter(
        F.nvl("table_name", F.lit(_RAW_TABLE)) == _RAW_TABLE
    )
    ingested_files = snapshots.get_file_status(
        snapshot_set.tallies, snapshot_set.current_files
    )
    statuses = ingested_files.select("status").union(
        mailbox_files.filter("status != 'current'").select("status")
    )
    file_counts = dict(statuses.groupBy("status").count().collect())
    row_counts = dict(
        mailbox.compute_freshness(tables).select("list_name", "row_count").collect()
    )
    return {
        "files_loaded": file_counts.get("current", 0),
        "files_failed": file_counts.get("unreadable", 0)
        + file_counts.get("rejected", 0),
        "files_skipped": file_counts.get("skipped", 0),
        "files_superseded": file_counts.get("superseded", 0),
        "rows_loaded": {name: row_counts[name] for name in snapshot_set.current_files},
    }
