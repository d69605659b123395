"""Input table schemas and the storage layout of warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

CELLS_TYPE = "array<struct<heading: string, cell_text: string>>"
SOURCE_FILE_SCHEMA = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}

INPUT_TABLES: dict[str, dict[str, str]] = {
    "invoices": {
        "invoice_id": "bigint",
        "extraction_date": "date",
        "week_start": "date",
        "week_end": "date",
        "source_system": "string",
        "document_type": "string",
        "entry_date": "date",
        "posting_date": "date",
        "document_date": "date",
        "user_id": "string",
        "team_member": "string",
        "original_team_member": "string",
        "document_number": "string",
        "vendor_name": "string",
        "company_code": "string",
        "country": "string",
        "amount": "decimal(18,2)",
        "reference": "string",
        "session_name": "string",
        "is_csv": "int",
        "supplier_number": "string",
        "payment_block": "string",
        "is_reversal": "int",
    },
    "erp_rows": {
        "row_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "cells": CELLS_TYPE,
    },
    "team_members": {
        "team_member": "string",
        "is_former": "boolean",
        "daily_target": "int",
        "logins": "array<struct<source_system: string, user_id: string>>",
    },
    "companies": {
        "company_code": "string",
        "country": "string",
        "upload_rules": "array<struct<supplier_number: string, reference_prefix: string>>",
    },
    "sheet_rows": {"row_no": "bigint", "sheet": "string", "cells": "array<string>"},
    "absences": {
        "absence_id": "bigint",
        "week_start": "date",
        "team_member": "string",
        "absence_date": "date",
        "absence_type": "string",
        "origin": "string",
        "deleted_at": "timestamp_ntz",
    },
    "credit_overrides": {
        "override_id": "string",
        "week_start": "date",
        "credit_date": "date",
        "from_member": "string",
        "to_member": "string",
        "credit_count": "bigint",
        "work_type": "string",
        "country": "string",
        "company_code": "string",
        "document_type": "string",
        "reference": "string",
        "reason": "string",
        "created_at": "timestamp_ntz",
        "created_by": "string",
        "deleted_at": "timestamp_ntz",
    },
    "change_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body_text": "string",
    },
    "open_emails": {
        "email_key": "string",
        "received_at": "timestamp_ntz",
        "sender_email": "string",
        "sender_name": "string",
        "subject": "string",
        "owner_name": "string",
        "folder_path": "string",
        "sla_status": "string",
        "source_updated_at": "timestamp_ntz",
    },
    "email_actions": {
        "action_key": "string",
        "email_key": "string",
        "received_at": "timestamp_ntz",
        "actioned_at": "timestamp_ntz",
        "sender_email": "string",
        "sender_name": "string",
        "subject": "string",
        "owner_name": "string",
        "action_type": "string",
        "folder_path": "string",
        "source_updated_at": "timestamp_ntz",
    },
    "snapshot_rows": {
        "row_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "cells": CELLS_TYPE,
    },
    "raw_files": SOURCE_FILE_SCHEMA,
    "upload_files": SOURCE_FILE_SCHEMA,
}

_CHANGE_RANK_TYPE = (
    "struct<file_name: string, file_id: bigint, is_add: boolean, entry_no: int>"
)

# Row-level metadata that makes jobs safe to rerun; null on rows that no job has modified.
METADATA_COLUMNS: dict[str, dict[str, str]] = {
    "invoices": {
        "last_rule": "bigint",
        "member_before_rules": "string",
        "original_before_rules": "string",
    },
    "absences": {"changed_by": "string", "change_rank": _CHANGE_RANK_TYPE},
    "credit_overrides": {"change_rank": _CHANGE_RANK_TYPE},
}


class Partitioning(NamedTuple):
    """A table's partition column, and the SQL expression to derive it if it is not in the table.

    ``is_clustered`` means rows are already grouped by partition, so no shuffle is needed.
    """

    column: str
    derived_from: str | None = None
    is_clustered: bool = False


PARTITIONING = {
    "invoices": Partitioning("extraction_date"),
    "invoice_detail": Partitioning("extraction_date", is_clustered=True),
    "invoice_counts": Partitioning("extraction_date"),
    "member_slices": Partitioning("extraction_date"),
    "trend_cube": Partitioning("extraction_date"),
    "member_cubes": Partitioning(
        "chunk", "if(tier = 'core', tier, string(week_start))", is_clustered=True
    ),
    "owner_throughput": Partitioning("week_start"),
    "absences": Partitioning("absence_month", "trunc(absence_date, 'month')"),
    "erp_rows": Partitioning("export_day", "substr(file_name, -15, 10)"),
    "actioned_emails": Partitioning("week_start"),
    "arrived_team_rows": Partitioning("extraction_date"),
    "arrived_snapshot_rows": Partitioning("list_name"),
}

# Merge-on-read tables append changes as rows: (key, version column). The highest version wins.
MERGE_ON_READ_KEYS = {"credit_overrides": ("override_id", "change_rank")}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_stored_columns(table: str) -> dict[str, str]:
    """Return an input table's columns followed by its metadata columns."""
    return {**INPUT_TABLES[table], **METADATA_COLUMNS.get(table, {})}
