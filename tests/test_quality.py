"""Tests for hygiene scans, redaction, the release gate and schema migration.

All accounts, paths, addresses and corrupted text in this module are synthetic.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tallyworks import plans
from tallyworks.schemas import INPUT_TABLES
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import rows
from tests.support.tables import to_arrow_table
from tests.support.xlsx import build_workbook


def test_hygiene_scan_applies_checks_by_file_type(spark, tables):
    workbook = build_workbook(
        {"First": {1: ["clean", 12]}, "Last": {7: ["ap@acme.example", "x@y.example"]}}
    )
    guid = "123E4567-E89B-42D3-A456-426614174000"
    cases = [
        (
            "clean.txt",
            "Café \N{PAPERCLIP}\t\r\nhttp://localhost:80 http://127.0.0.1/".encode(),
            [],
        ),
        *[
            ("c.txt", b"clean" + bytes([code]), ["control"])
            for code in (0x00, 0x07, 0x0B, 0x1F)
        ],
        ("far.log", b"x" * 300_000 + b" http://localhost.example \x7f", ["del", "url"]),
        ("id.txt", f"{guid} Ã©".encode(), ["guid", "mojibake"]),
        ("near.txt", f"{guid}0 a@b.c a@b.example-".encode(), []),
        ("lost.txt", "\N{REPLACEMENT CHARACTER}".encode(), ["mojibake", "replacement"]),
        ("latin.json", b"\xe9 ap@acme.example", ["invalid_utf8"]),
        ("half.txt", b"\xed\xa0\x80", ["invalid_utf8"]),
        ("escaped.json", b'{"a": "\\u0007", "a": 1}', []),
        ("empty.JSON", b"", ["invalid_json"]),
        ("marked.json", "\N{BYTE ORDER MARK}{}".encode(), ["invalid_json"]),
        ("book.XLSX", workbook, ["email"]),
        ("cut.xlsx", workbook[:99], ["bad_workbook"]),
    ]
    data = tables(
        raw_files=[
            {"file_name": name, "file_bytes": content} for name, content, _ in cases
        ]
    )
    assert rows(plans.file_hygiene_scan(spark, data)) == [
        (file_id, finding)
        for file_id, case in enumerate(cases, 1)
        for finding in case[2]
    ]


def test_denylist_scan_uses_caller_supplied_terms(spark, tables):
    matching = ["(A.B)", "GROẞHANDEL", "gross-han del", "x.TMP.y"]
    non_matching = ["a.bc", "axb", "gross\nhandel", "tmp"]
    data = tables(
        invoices=[{"vendor_name": t} for t in matching]
        + [{"reference": t} for t in non_matching]
    )
    hits = plans.denylist_scan(
        spark, data, tokens=["a.b", "Großhandel"], fragments=[".tmp"]
    )
    assert rows(hits) == [
        ("invoices", "vendor_name", *hit)
        for hit in [("fragment", 1, 1), ("token", 1, 1), ("token", 2, 2)]
    ]
    assert plans.denylist_scan(spark, data, tokens=[], fragments=[]).isEmpty()


def test_redacts_known_values_then_absolute_paths_to_end_of_line(spark, tables, out):
    expected_by_line = {
        r"started by veldomar\OVRANA": "started by <HOST_IDENTITY>",
        r"read e:\profiles\ovrana\a.ini": r"read <USER_PROFILE>\a.ini",
        "": None,
        "D:\\Desk\\pack to G:/old\rand more": "<PACK_ROOT> to <ABSOLUTE_PATH>",
        "see https://help.example/a, not 1c:\\x": "see https://help.example/a, not 1c:\\x",
    }
    contents = {
        "a.log": "\r\n".join(expected_by_line).encode() + b"\n",
        "b.log": b"\xff",
        "c.LOG": b"x",
    }
    data = tables(
        raw_files=[{"file_name": name, "file_bytes": b} for name, b in contents.items()]
    )
    assert rows(plans.redact_messages(spark, data, out)) == [
        (1, line_no, line)
        for line_no, line in enumerate(expected_by_line.values(), 1)
        if line
    ]
    assert rows(Warehouse(spark, out).read("undecodable_logs"), "file_name") == [
        ("b.log",)
    ]


def test_redacts_longest_values_first_with_literal_placeholders(spark, tables):
    data = tables(
        raw_files=[{"file_name": "a.log", "file_bytes": "ÖZ.Li and öz".encode()}]
    )
    redacted = plans.redact_messages(
        spark, data, known_values={"öz": "$1", "": "?", "öz.li": "\\n"}
    )
    assert rows(redacted, "message") == [("\\n and $1",)]


def test_release_manifest_lists_failed_checks(spark, tables, out):
    data = tables(invoices=[{"reference": "", "document_type": None}])
    assert rows(plans.contract_check(spark, data, out), "status") == [("RED",)]
    manifest = Warehouse(spark, out).read("release_manifest")
    assert rows(manifest, "failed") == [("missing_ids,no_doc_type_facets",)]


def test_schema_evolution_adds_missing_columns_and_preserves_data(spark, tmp_path, out):
    migrations = {
        "invoices": ("original_team_member", [{}, {"original_team_member": "Bo"}]),
        "absences": ("origin", [{}, {}, {"origin": None}]),
    }
    for table, (added_column, input_rows) in migrations.items():
        folder = Path(tmp_path, "old", f"{table}.parquet")
        arrow_table = to_arrow_table(table, input_rows)
        folder.mkdir(parents=True)
        pq.write_table(arrow_table[:1].drop_columns(added_column), folder / "a.parquet")
        pq.write_table(arrow_table[1:], folder / "b.parquet")
    for _ in range(2):
        assert rows(plans.evolve_schema(spark, str(tmp_path / "old"), out)) == [
            ("absences", 1, "weekly_overrides"),
            ("absences", 2, "calendar"),
            ("absences", 3, "weekly_overrides"),
            ("invoices", 1, None),
            ("invoices", 2, "Bo"),
        ]
    stored = rows(Warehouse(spark, out).read("invoices"), *INPUT_TABLES["invoices"])
    input_rows = to_arrow_table("invoices", migrations["invoices"][1]).to_pylist()
    assert stored == [tuple(row.values()) for row in input_rows]
