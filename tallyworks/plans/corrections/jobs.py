"""Jobs that ingest and apply corrections."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import utc_now
from tallyworks.operators import absences, change_files, intake, overrides, sheets
from tallyworks.operators.frames import union_all
from tallyworks.plans.corrections import logs, steps
from tallyworks.schemas import INPUT_TABLES
from tallyworks.session import materialize, run_concurrently
from tallyworks.sources.warehouse import Transaction, Warehouse


def reassign_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Apply the sheet's reassignment rules and return each invoice's current and original owner.

    Rules are applied in order and may have a cap. Invalid rules are recorded in
    ``skipped_rules``. The job is idempotent: a rerun reassigns no additional invoices.
    """
    invoices = steps.reassign(
        Warehouse.for_job(spark, data_dir, output_dir), week, dry_run
    )
    return invoices.select(
        "invoice_id", "team_member", "original_team_member", "last_rule"
    )


def apply_calendar_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Merge calendar change files into the absences and return active rows and tombstones.

    A file with any validation error is rejected in full and goes to ``rejected_calendar_files``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    return absences.state(steps.apply_log(warehouse, logs.CALENDAR, dry_run))


def apply_credit_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Merge credit change files into the overrides and return active rows and tombstones.

    A file with any validation error is rejected in full and goes to ``rejected_credit_files``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    return overrides.state(steps.apply_log(warehouse, logs.CREDIT, dry_run))


def upsert_sheet_absences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the manually maintained absence sheet and return the active absences.

    Invalid rows are recorded in ``skipped_absence_rows``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    active_absences = steps.upsert_absence_sheet(warehouse, week, dry_run).filter(
        absences.is_active()
    )
    return active_absences.select(
        "week_start", *absences.DAY_KEYS, "absence_type", "origin"
    )


def purge_legacy_absences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete absences that did not come from the calendar and return the remaining rows."""
    remaining_absences = steps.purge_legacy(
        Warehouse.for_job(spark, data_dir, output_dir)
    )
    return remaining_absences.selectExpr(*INPUT_TABLES["absences"])


def seed_absence_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_by: str = "migration",
) -> DataFrame:
    """Migrate the absence sheet to the calendar log and return the generated add events.

    The events are appended to ``calendar_queue`` as new change files for the next calendar run.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    rows = sheets.parse_absence_rows(
        warehouse.read("sheet_rows"), warehouse.read("team_members")
    )
    events = absences.build_seed_events(rows.filter(sheets.is_valid()))
    files = absences.build_seed_files(
        events, utc_now(), created_by, tag=f"seed-{uuid.uuid4().hex}"
    )
    with warehouse.transaction() as tx:
        tx.append(logs.CALENDAR.queue, files)
    return events


def intake_change_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate change requests against the strict intake rules and return a verdict for each.

    Accepted requests are appended to ``calendar_queue`` or ``credit_queue`` unless already
    queued. Rejected requests are recorded in ``refused_requests``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    requests = warehouse.read("change_files")
    validated = materialize(intake.validate_requests(requests))
    is_accepted = F.col("verdict") == change_files.ACCEPTED
    with warehouse.transaction() as tx:
        for log in logs.BOTH:
            new_requests = validated.filter(
                is_accepted & (F.col("kind") == log.kind)
            ).select(requests.columns)
            if warehouse.holds(log.queue):
                new_requests = new_requests.join(
                    warehouse.read(log.queue), "file_id", "left_anti"
                )
            tx.append(log.queue, new_requests)
        tx.replace("refused_requests", validated.filter(~is_accepted))
    return validated.select("file_id", "verdict")


def quarantine_change_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each calendar and credit file as a whole and quarantine the rejected files."""
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    with warehouse.transaction() as tx:
        verdicts = run_concurrently(
            spark, *[partial(_quarantine_invalid_changes, tx, log) for log in logs.BOTH]
        )
    return union_all(verdicts)


def _quarantine_invalid_changes(tx: Transaction, log: logs.ChangeLog) -> DataFrame:
    files = log.files(tx.warehouse)
    verdicts = materialize(
        change_files.get_file_verdicts(log.check(tx.warehouse, files))
    )
    tx.replace(log.quarantine, change_files.get_rejected_files(verdicts, files))
    return verdicts
