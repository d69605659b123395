"""Loaders for the six mailbox tables in a warehouse. Missing tables are treated as empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyworks.mailbox_lists import ACTION_LOG, OPEN_EMAILS, SUMMARY_LISTS, MailboxList
from tallyworks.operators import snapshots
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Warehouse


class Snapshots:
    """Snapshot files for all or selected lists, parsed once, with each list's current file."""

    def __init__(self, raw_df: DataFrame, lists: Sequence[MailboxList] = ()) -> None:
        parsed = (
            snapshots.parse_lists(raw_df, lists)
            if lists
            else snapshots.parse_all(raw_df)
        )
        self._parsed = materialize(parsed)
        self.tallies = snapshots.count_file_records(self._parsed)
        self.current_files = snapshots.current_files(self.tallies)

    @classmethod
    def of(cls, warehouse: Warehouse, lists: Sequence[MailboxList] = ()) -> Snapshots:
        """Load the snapshots stored in a warehouse."""
        return cls(warehouse.read_or_empty("snapshot_rows"), lists)

    def records(self) -> DataFrame:
        """Return the records of all current files, including duplicates."""
        return snapshots.get_file_records(self._parsed, self.current_files.values())

    def table(self, mailbox_list: MailboxList) -> DataFrame:
        """Build a list's table from its current file."""
        return snapshots.build_list_table(
            self._parsed, mailbox_list, self.current_files
        )


def load_email_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Load the open emails and the action log."""
    return warehouse.read_or_empty("open_emails"), warehouse.read_or_empty(
        "email_actions"
    )


def load_summary_tables(warehouse: Warehouse, *lists: MailboxList) -> list[DataFrame]:
    """Load each list's table, falling back to its current snapshot if it was never imported."""
    never_imported = [spec for spec in lists if not warehouse.has(spec.table)]
    snapshot_set = Snapshots.of(warehouse, never_imported) if never_imported else None
    return [
        (
            snapshot_set.table(spec)
            if spec in never_imported
            else warehouse.read(spec.table)
        )
        for spec in lists
    ]


def load_all_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load all six tables, keyed by list name."""
    lists = (OPEN_EMAILS, ACTION_LOG, *SUMMARY_LISTS)
    tables = (
        *load_email_tables(warehouse),
        *load_summary_tables(warehouse, *SUMMARY_LISTS),
    )
    return {spec.name: table for spec, table in zip(lists, tables, strict=True)}
