"""Builders for test uploads, as table rows or files on disk. All content is synthetic."""

from __future__ import annotations

import os
from datetime import UTC, timedelta
from pathlib import Path

from tests.support.tables import MON, NOON
from tests.support.xlsx import build_workbook


def file(
    file_id: int, folder: str, file_name: str, content: bytes, hours_later: int = 0
) -> dict:
    """Build a row for a file landing table."""
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "file_bytes": content,
        "modified_at": NOON + timedelta(hours=hours_later),
    }


def export(*document_numbers: str, user: str = "ADA") -> bytes:
    """Build a SYS-A workbook with one posting of -1 for each document number."""
    headers = [
        "Document Number",
        "User Name",
        "Posting Date",
        "Company Code Currency Value",
    ]
    rows = [headers, *([number, user, MON, -1] for number in document_numbers)]
    return build_workbook({"Export": dict(enumerate(rows, 1))})


def write_uploads(landing_dir: Path, *uploads: dict) -> str:
    """Write files to their upload folders and return a glob pattern matching all uploads."""
    for upload in uploads:
        path = landing_dir / upload["folder"] / upload["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(upload["file_bytes"])
        os.utime(path, (upload["modified_at"].replace(tzinfo=UTC).timestamp(),) * 2)
    return f"{landing_dir}/*"
