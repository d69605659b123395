"""Read-only queries for mailbox lists and SLA metrics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.mailbox_lists import (
    ACTION_LOG,
    FOLDER_HISTORY,
    OPEN_EMAILS,
    OWNER_WEEKS,
    SUMMARY_LISTS,
)
from tallyworks.operators import mailbox, paging, snapshots
from tallyworks.operators.mailbox import Week
from tallyworks.plans import defaults
from tallyworks.plans.mailbox.tables import (
    Snapshots,
    load_all_tables,
    load_email_tables,
    load_summary_tables,
)
from tallyworks.sources.warehouse import Warehouse

_SUMMARY_COLUMNS = """
    row_id list_name folder_path owner_name snapshot_date week_start week_end open_count
    unread_count net_change folder_count start_count start_unread_count net_unread_change
    oldest_received_at last_seen_at last_snapshot_at weekly_status source_updated_at
""".split()


def derive_supplier_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each email's supplier key from the sender domain, falling back to name and subject."""
    return mailbox.get_supplier_keys(*load_email_tables(Warehouse(spark, data_dir)))


def snapshot_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cause snapshot files to be rejected, so the exports can be fixed."""
    return snapshots.get_bad_rows(
        snapshots.parse_all(Warehouse(spark, data_dir).read("snapshot_rows"))
    )


def assign_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keys that are stable across exports to the current snapshots' emails and actions."""
    records = Snapshots.of(
        Warehouse(spark, data_dir), [OPEN_EMAILS, ACTION_LOG]
    ).records()
    return records.select("row_id", "list_name", "email_key", "action_key")


def sla_load_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current snapshot of open emails into a typed table, one row per email."""
    return Snapshots.of(Warehouse(spark, data_dir), [OPEN_EMAILS]).table(OPEN_EMAILS)


def sla_load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current snapshot of the action log into a typed table, one row per action."""
    return Snapshots.of(Warehouse(spark, data_dir), [ACTION_LOG]).table(ACTION_LOG)


def sla_load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the current snapshots of the four folder and owner summaries."""
    records = Snapshots.of(Warehouse(spark, data_dir), SUMMARY_LISTS).records()
    return snapshots.deduplicate_records(records, SUMMARY_LISTS).selectExpr(
        *_SUMMARY_COLUMNS
    )


def sla_weekly_history(
    spark: SparkSession, data_dir: str, limit: int = mailbox.WEEKLY_HISTORY_ROWS
) -> DataFrame:
    """List the most recent weekly owner summaries."""
    return mailbox.get_weekly_history(
        *load_summary_tables(Warehouse(spark, data_dir), OWNER_WEEKS), limit
    )


def sla_daily_history(
    spark: SparkSession, data_dir: str, limit: int = mailbox.DRILL_DOWN_ROWS
) -> DataFrame:
    """List the most recent daily folder counts."""
    return mailbox.get_daily_history(
        *load_summary_tables(Warehouse(spark, data_dir), FOLDER_HISTORY), limit
    )


def sla_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and data freshness for each of the six lists and the mailbox overall."""
    return mailbox.compute_freshness(load_all_tables(Warehouse(spark, data_dir)))


def sla_weekly_flow(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Compare received and actioned email counts for the current mailbox week."""
    warehouse = Warehouse(spark, data_dir)
    tables = *load_email_tables(warehouse), *load_summary_tables(warehouse, OWNER_WEEKS)
    return mailbox.compute_weekly_flow(
        *tables, mailbox.get_current_week(*tables, as_of)
    )


def sla_backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Report the age and overdue status of each owner's open emails."""
    return mailbox.compute_backlog_aging(
        Warehouse(spark, data_dir).read("open_emails"), as_of
    )


def sla_resolution_time(
    spark: SparkSession, data_dir: str, week: Week = defaults.MAILBOX_WEEK
) -> DataFrame:
    """Compute the resolution time and credited owner of each email actioned in the week."""
    return mailbox.compute_resolution_times(
        Warehouse(spark, data_dir).read("email_actions"), week
    )


def sla_owner_summary(
    spark: SparkSession, data_dir: str, week: Week = defaults.MAILBOX_WEEK
) -> DataFrame:
    """Summarise each owner's backlog, weekly flow, throughput, resolution time and staffing."""
    return mailbox.summarize_owners(
        *load_email_tables(Warehouse(spark, data_dir)), week
    )


def sla_supplier_summary(
    spark: SparkSession, data_dir: str, week: Week = defaults.MAILBOX_WEEK
) -> DataFrame:
    """Summarise open, received and actioned emails per supplier and owner."""
    return mailbox.summarize_suppliers(
        *load_email_tables(Warehouse(spark, data_dir)), week
    )


def sla_oldest_open(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    limit: int = mailbox.DRILL_DOWN_ROWS,
) -> DataFrame:
    """List the oldest open emails with their age."""
    return mailbox.get_oldest_open_emails(
        Warehouse(spark, data_dir).read("open_emails"), as_of, limit
    )


def sla_search_open(
    spark: SparkSession,
    data_dir: str,
    text: str = defaults.EMAIL_SEARCH_TEXT,
    as_of: datetime = defaults.AS_OF,
    page: int = 1,
    page_size: int = 25,
) -> DataFrame:
    """Search all open emails by sender, subject, owner or folder; return a page, oldest first."""
    matches = mailbox.search_open_emails(
        Warehouse(spark, data_dir).read("open_emails"), text
    )
    page_df = paging.get_page(matches, mailbox.OLDEST_FIRST, page, page_size)
    return mailbox.select_open_email_details(page_df, as_of, "sort_no", "hit_count")


def sla_recent_actions(
    spark: SparkSession, data_dir: str, limit: int = mailbox.DRILL_DOWN_ROWS
) -> DataFrame:
    """List the latest actions with their resolution times."""
    return mailbox.get_recent_actions(
        Warehouse(spark, data_dir).read("email_actions"), limit
    )


def sla_backlog_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.BACKLOG_FROM,
    last_day: date = defaults.BACKLOG_UNTIL,
) -> DataFrame:
    """Rebuild each owner's end-of-day backlog from the open emails and the action log."""
    return mailbox.compute_backlog_history(
        *load_email_tables(Warehouse(spark, data_dir)), first_day, last_day
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly median and tail percentiles of time to action, since averages hide skew."""
    return mailbox.estimate_wait_percentiles(
        Warehouse(spark, data_dir).read("email_actions")
    )
