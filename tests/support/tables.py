"""Small input tables for tests. All names, addresses and amounts here are made up."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.domain import EXPORT_HEADINGS, SYSTEMS
from tallyworks.schemas import INPUT_TABLES

Record = dict[str, Any]

# A Friday extraction and the working days of the week that it covers.
EXTRACTION_DATE = date(2025, 7, 4)
FRI, MON, TUE, WED, THU = (
    EXTRACTION_DATE - timedelta(days=before) for before in (7, 4, 3, 2, 1)
)
NOON = datetime(2025, 8, 1, 12)

_ARROW_SCALAR_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}
_EMAIL_DEFAULTS = dict.fromkeys(
    ("sender_email", "sender_name", "subject", "owner_name", "folder_path"), ""
)
_DEFAULTS: dict[str, Record] = {
    "invoices": {
        "extraction_date": EXTRACTION_DATE,
        "week_start": FRI,
        "week_end": THU,
        "source_system": "SYS-A",
        "document_type": "KR",
        "entry_date": MON,
        "team_member": "Ada",
        "company_code": "1000",
        "country": "North",
        "amount": Decimal("-1.00"),
        "is_csv": 0,
        "is_reversal": 0,
    },
    "erp_rows": {"folder": "incoming", "landed_at": NOON, "cells": []},
    "team_members": {"is_former": False},
    "sheet_rows": {"sheet": "Overrides"},
    "absences": {
        "week_start": FRI,
        "team_member": "Ada",
        "absence_date": MON,
        "absence_type": "Holiday",
        "origin": "calendar",
    },
    "credit_overrides": {
        "week_start": FRI,
        "credit_date": MON,
        "from_member": "Ada",
        "to_member": "Bo",
        "credit_count": 1,
        "work_type": "manual",
        "created_at": NOON,
        **dict.fromkeys(
            ("country", "company_code", "document_type", "reference", "reason"), ""
        ),
    },
    "change_files": {"folder": "pending", "landed_at": NOON},
    "open_emails": {
        **_EMAIL_DEFAULTS,
        "received_at": NOON,
        "sla_status": "",
        "source_updated_at": NOON,
    },
    "email_actions": {
        **_EMAIL_DEFAULTS,
        "email_key": "email",
        "action_type": "",
        **dict.fromkeys(("received_at", "actioned_at", "source_updated_at"), NOON),
    },
    "snapshot_rows": {"modified_at": NOON},
    "raw_files": {"folder": "drop", "modified_at": NOON},
    "upload_files": {"folder": "upload", "modified_at": NOON},
}

ROSTER = [
    {"team_member": name, "logins": [(system, name.upper()) for system in SYSTEMS]}
    for name in ("Ada", "Bo", "Cy")
]
COMPANIES = [
    {"company_code": "1000", "country": "North"},
    {
        "company_code": "K2",
        "country": "South",
        "upload_rules": [("77", None), ("88", "UP-")],
    },
]


def fill_defaults(table: str, rows: list[Record]) -> list[Record]:
    """The rows with defaults for the columns that they leave out, and rising keys."""
    key, key_type = next(iter(INPUT_TABLES[table].items()))
    first = 9 if table == "sheet_rows" else 1
    blank = dict.fromkeys(INPUT_TABLES[table]) | _DEFAULTS.get(table, {})
    return [
        blank | {key: number if key_type == "bigint" else f"k{number:04d}"} | row
        for number, row in enumerate(rows, first)
    ]


def to_arrow_table(table: str, rows: list[Record]) -> pa.Table:
    """The completed rows under the table's declared schema."""

    def arrow_type(kind: str) -> pa.DataType:
        fields = [(name, pa.string()) for name in re.findall(r"(\w+):", kind)]
        return pa.list_(pa.struct(fields)) if fields else _ARROW_SCALAR_TYPES[kind]

    schema = pa.schema(
        [(name, arrow_type(kind)) for name, kind in INPUT_TABLES[table].items()]
    )
    return pa.Table.from_pylist(fill_defaults(table, rows), schema)


def write_tables(folder: Path, **rows: list[Record]) -> str:
    """Write all input tables: the given rows, a small roster and company list, and else nothing."""
    folder.mkdir(parents=True, exist_ok=True)
    rows = {"team_members": ROSTER, "companies": COMPANIES} | rows
    for table in INPUT_TABLES:
        content = to_arrow_table(table, rows.get(table, []))
        pq.write_table(content, folder / f"{table}.parquet", row_group_size=250)
    return str(folder)


def read_table(folder: str | Path, table: str) -> list[Record]:
    """An input table's rows."""
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def export_row(
    system: str = "SYS-B",
    day: date = EXTRACTION_DATE,
    folder: str = "incoming",
    **fields: Any,
) -> Record:
    """A row of an ERP export, posted by Ada unless ``fields`` say otherwise."""
    cells = [
        (EXPORT_HEADINGS[system][field], None if value is None else str(value))
        for field, value in ({"user_id": "ADA"} | fields).items()
    ]
    return {
        "folder": folder,
        "file_name": f"{system}_{day:%d_%m_%Y}.xlsx",
        "cells": cells,
    }


def reassignment_rule_row(
    to_member: str,
    from_member: str | None = None,
    cap: object = None,
    days: str = "FULL WEEK",
    supplier: str | None = None,
    week: date = FRI,
    company: str = "1000",
) -> Record:
    """A row of the reassignment sheet."""
    scope = "SUPPLIER" if supplier else "ALL"
    count = None if cap is None else str(cap)
    return {
        "cells": [
            str(week),
            days,
            company,
            scope,
            supplier,
            from_member,
            to_member,
            count,
        ]
    }


def calendar_file(tag: str, **body: Any) -> Record:
    """A calendar change file; files sort by ``tag``."""
    return {
        "file_name": f"invoice_calendar_{tag}.json",
        "body_text": json.dumps(body, default=str),
    }


def credit_file(tag: str, **body: Any) -> Record:
    """A credit override change file; files sort by ``tag``."""
    return calendar_file(tag, **body) | {
        "file_name": f"invoice_production_overrides_{tag}.json"
    }


def snapshot_row(file_name: str, **cells: str | None) -> Record:
    """A row of a mailbox list export, with keywords as headings."""
    return {"file_name": file_name, "cells": list(cells.items())}
