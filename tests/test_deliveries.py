"""Tests that deliveries are read once, import only changed dates, and can retract an export.

All files are synthetic test data, including the deliberately corrupted ones.
"""

from __future__ import annotations

from datetime import date

import pytest

from tallyworks import plans, streaming
from tallyworks.errors import NoInputError
from tallyworks.operators import ingest
from tallyworks.plans.imports.deliveries import Delivery
from tallyworks.sources import handed_in
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import failing, lookup, rows, settings
from tests.support.files import export, file, write_uploads
from tests.support.tables import MON

JUNE, JULY = date(2025, 6, 27), date(2025, 7, 4)
OF_JUNE = "SYS-A_27_06_2025.xlsx"
OF_JULY = "SYS-A_04_07_2025.xlsx"
LARGE_EXPORT = export(*map(str, range(500)))
# Spark rejects files above this size, so any job that reads one fails.
FILE_SIZE_LIMIT_CONF = {"sources.binaryFile.maxLength": str(len(LARGE_EXPORT) // 2)}


def read_stored_invoices(spark, output_dir) -> list[tuple]:
    return rows(
        Warehouse(spark, output_dir).read("invoices"),
        "extraction_date",
        "document_number",
    )


def test_imports_only_changed_or_requested_dates(spark, tables, out, monkeypatch):
    def run_import(*files: dict, **options):
        return plans.import_deliveries(
            spark, tables(raw_files=list(files)), out, **options
        )

    run_import(
        file(1, "a/incoming", OF_JUNE, export("j")),
        file(2, "a/archive/2025/07", OF_JULY, export("filed 1", "filed 2")),
        file(3, "a", "notes.txt", b"hello"),
        file(4, "a/pending", "invoice_calendar_a.json", b"{}"),
    )
    june_version = Warehouse(spark, out).partition_versions("invoices")[str(JUNE)]
    run_import(
        file(5, "b/incoming", OF_JULY, export("new")),
        file(6, "b/incoming", OF_JUNE, b"cut", 1),
    )
    run_import(latest=True)
    run_import()
    assert read_stored_invoices(spark, out) == [(JUNE, "j"), (JULY, "new")]
    run_import(extraction_date=MON)
    assert Warehouse(spark, out).report("import_runs")["without_files"] == str(MON)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "ledger", failing)
        run_import(file(7, "c/archive/2025/07", OF_JULY, export(), hours_later=1))
    assert read_stored_invoices(spark, out) == [(JUNE, "j"), (JULY, "new")]
    assert rows(run_import().drop("source_system")) == [
        (1, JUNE, "a/incoming", OF_JUNE, MON, MON, 0, 1, -1),
        (1, JULY, "a/archive/2025/07", OF_JULY, MON, MON, 0, 2, -2),
        (3, JULY, "b/incoming", OF_JULY, MON, MON, 2, 1, -1),
        (6, JULY, "c/archive/2025/07", OF_JULY, None, None, 1, 0, None),
    ]
    warehouse = Warehouse(spark, out)
    assert warehouse.partition_versions("invoices") == {str(JUNE): june_version}
    assert rows(warehouse.read("import_ledger"), "extraction_date") == [(JUNE,)]
    assert warehouse.read("missing_systems").count() == 8
    assert lookup(warehouse.read("landed_files"), "file_id", "status") == {
        **dict.fromkeys((1, 5, 7), "current"),
        **{2: "superseded", 3: "skipped", 6: "unreadable"},
    }


def test_only_rebuild_drops_history_without_source_workbook(spark, tables):
    history = [{"extraction_date": JUNE, "document_number": "old"}]
    data_dir = tables(
        invoices=history, raw_files=[file(1, "a/incoming", OF_JULY, export("new"))] * 2
    )
    plans.import_deliveries(spark, data_dir, data_dir)
    assert read_stored_invoices(spark, data_dir) == [(JUNE, "old"), (JULY, "new")]
    plans.import_deliveries(spark, data_dir, data_dir, rebuild=True)
    assert read_stored_invoices(spark, data_dir) == [(JULY, "new")]
    assert Warehouse(spark, data_dir).read("erp_rows").count() == 1
    with pytest.raises(NoInputError):
        plans.import_deliveries(spark, tables(), rebuild=True)


def test_upload_takes_precedence_over_raw_file_on_version_tie(spark, tables, out):
    raw, upload = (
        [file(1, "a/incoming", OF_JULY, export(text))] for text in ("raw", "upload")
    )
    plans.land_files(spark, tables(raw_files=raw, upload_files=upload), out)
    assert Warehouse(spark, out).read("erp_rows").first().cells[0].cell_text == "upload"


@pytest.mark.parametrize(("named_files", "hours_later"), [(100, -1), (0, 1), (0, -1)])
def test_reads_only_new_files_with_a_target_table(
    spark, tables, tmp_path, out, monkeypatch, named_files, hours_later
):
    monkeypatch.setattr(handed_in, "NAMED_FILES", named_files)
    landing_dir = tmp_path / "drop 100% +é"
    plans.land_files(
        spark,
        tables(),
        out,
        write_uploads(landing_dir, file(1, "a+ é/incoming", OF_JUNE, LARGE_EXPORT)),
    )
    uploads = write_uploads(
        landing_dir,
        file(2, "b/incoming", OF_JULY, export("x"), hours_later),
        file(3, "b", "holidays.xlsx", LARGE_EXPORT, hours_later=2),
        file(4, "b/pending", "invoice_calendar_a.json", b"{}", hours_later=3),
    )
    with settings(spark, FILE_SIZE_LIMIT_CONF):
        file_status_df = plans.land_files(spark, tables(), out, uploads)
    assert rows(file_status_df, "folder", "status", "row_count") == [
        ("a+ é/incoming", "current", 500),
        ("b", "skipped", 0),
        ("b/incoming", "current", 1),
        ("b/pending", "current", 1),
    ]


def test_streaming_from_directory_matches_batch_import(
    spark, tables, tmp_path, out, monkeypatch
):
    data_dir = tables()
    landing_dir = tmp_path / "drop folder"
    uploads = write_uploads(
        landing_dir,
        file(1, "a/incoming", OF_JULY, LARGE_EXPORT),
        file(2, "a/incoming", OF_JUNE, export("first"), hours_later=1),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(ingest, "ledger", failing)
        streaming.stream_deliveries(spark, data_dir, out, uploads, files_per_batch=1)
    with settings(spark, FILE_SIZE_LIMIT_CONF):
        assert streaming.stream_deliveries(spark, data_dir, out, uploads).count() == 501
        write_uploads(
            landing_dir,
            file(3, "a/incoming", OF_JUNE, export("overwritten"), hours_later=2),
            file(
                4, "b/archive/2025/07", OF_JULY, export("backdated"), hours_later=-900
            ),
        )
        streaming.stream_deliveries(spark, data_dir, out, uploads)
    assert read_stored_invoices(spark, out) == [
        (JUNE, "overwritten"),
        (JULY, "backdated"),
    ]

    plans.import_deliveries(spark, data_dir, f"{out}-batch", uploads)
    stream_warehouse = Warehouse(spark, out)
    batch_warehouse = Warehouse(spark, f"{out}-batch")
    for table in ("invoices", "import_ledger", "missing_systems", "chosen_exports"):
        stream_df, batch_df = (
            w.read(table).drop("invoice_id", "imported_at")
            for w in (stream_warehouse, batch_warehouse)
        )
        assert rows(stream_df) == rows(batch_df)


def test_stream_ingests_workbook_that_was_empty_when_discovered(
    spark, tables, tmp_path, out, monkeypatch
):
    data_dir = tables()
    landing_dir = tmp_path / "drop"
    uploads = write_uploads(landing_dir, file(1, "a/incoming", OF_JULY, b""))
    assert streaming.stream_deliveries(spark, data_dir, out, uploads).isEmpty()
    write_uploads(
        landing_dir, file(1, "a/incoming", OF_JULY, export("copied"), hours_later=1)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "ledger", failing)
        streaming.stream_deliveries(spark, data_dir, out, uploads)
    streaming.stream_deliveries(spark, data_dir, out, uploads)
    assert read_stored_invoices(spark, out) == [(JULY, "copied")]

    run_report = Warehouse(spark, out).report("import_runs")
    streaming.stream_deliveries(spark, data_dir, out, uploads)
    assert Warehouse(spark, out).report("import_runs") == run_report


def test_streams_from_delivery_tables(spark, tables):
    data_dir = tables(
        raw_files=[file(1, "a/incoming", OF_JUNE, export("raw"))],
        upload_files=[file(1, "b/incoming", OF_JULY, export("upload", user="bo"))],
    )
    actual = rows(
        streaming.stream_deliveries(spark, data_dir), "document_number", "team_member"
    )
    assert actual == [("raw", "Ada"), ("upload", "Bo")]
    assert streaming.stream_deliveries(spark, tables()).isEmpty()


def test_file_missing_at_read_time_does_not_supersede_current_version(
    spark, tables, out
):
    data_dir = tables(raw_files=[file(1, "a/incoming", OF_JULY, export("x"))])
    plans.land_files(spark, data_dir, out)
    source_warehouse = Warehouse(
        spark, tables(raw_files=[file(2, "b/incoming", OF_JULY, b"", 1)])
    )
    discovered_files = handed_in.from_tables(
        {"raw_files": source_warehouse.read("raw_files")}
    )
    file_status_df = Delivery(
        Warehouse(spark, out), announced=discovered_files
    ).receipts
    assert rows(file_status_df, "status", "problem") == [
        ("current", None),
        ("unreadable", "vanished"),
    ]
