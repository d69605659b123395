"""Tests that split reads of large classified invoice CSVs match whole-file reads. All data is synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest

from tallyworks import plans
from tallyworks.errors import JobError
from tallyworks.sources import csv_files, file_parts
from tallyworks.sources.csv_files import (
    CLASSIFIED_INVOICE_COLUMNS,
    read_classified_invoices,
)
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import settings

COLUMNS = list(CLASSIFIED_INVOICE_COLUMNS)
DEFAULTS_BY_TYPE = {"date": "2025-07-04", "string": "x"}


def make_history_csv(prefix: str, num_rows: int, columns: list[str] = COLUMNS) -> bytes:
    """Build an invoice CSV whose vendor names contain quotes, commas and line breaks."""
    rng, buffer = random.Random(prefix), io.StringIO()
    defaults = {
        column: DEFAULTS_BY_TYPE.get(dtype, "0")
        for column, dtype in CLASSIFIED_INVOICE_COLUMNS.items()
    }
    writer = csv.DictWriter(buffer, columns)
    writer.writeheader()
    for i in range(num_rows):
        vendor_name = "".join(
            rng.choices(["é", " ", '"', ",", "\n", "\r\n", "\\"], k=i % 40)
        )
        writer.writerow(
            defaults
            | {"document_number": f"{prefix}{i:03}", "vendor_name": vendor_name}
        )
    return buffer.getvalue().encode()


@pytest.fixture
def folder(tmp_path, monkeypatch) -> Path:
    """Create an input directory and lower the size thresholds so files of a few KB are split."""
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 2000)
    monkeypatch.setattr(file_parts, "PART_BYTES", 500)
    (tmp_path / "history").mkdir()
    return tmp_path / "history"


def test_split_read_matches_whole_file_read_and_preserves_order(
    spark, folder, monkeypatch
):
    (folder / "a.csv").write_bytes(
        "\N{BYTE ORDER MARK}".encode() + make_history_csv("a", 150)
    )
    (folder / "b.csv").write_bytes(make_history_csv("b", 60, sorted(COLUMNS)).rstrip())
    (folder / "c.csv").write_bytes(make_history_csv("c", 3))

    def collect_invoices() -> list:
        invoices = read_classified_invoices(spark, str(folder))
        rows_with_task = invoices.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
        return sorted(rows_with_task, key=lambda row: row.document_number)

    with settings(spark, {"files.maxPartitionBytes": "5000"}):
        split_rows = collect_invoices()
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1 << 20)
    assert [row[1:-1] for row in split_rows] == [
        row[1:-1] for row in collect_invoices()
    ]
    ids = [row.invoice_id for row in split_rows]
    assert len(set(ids)) == 213 and ids[:210] == sorted(ids[:210])
    assert len({row.task for row in split_rows[:150]}) > 2


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (make_history_csv("a", 30) + b"too,short\n", "malformed record in a.csv"),
        (make_history_csv("a", 30) + b"\xff\n", "a.csv is not UTF-8"),
        (make_history_csv("a", 30).replace(b"country", b"region"), "CSV headings"),
    ],
    ids=["ragged", "encoding", "heading"],
)
def test_malformed_large_file_fails_load(spark, folder, out, content, message):
    (folder / "a.csv").write_bytes(content)
    with pytest.raises(JobError, match=message):
        plans.bootstrap_invoices(spark, str(folder), out)
    assert not Warehouse(spark, out).holds("invoices")
