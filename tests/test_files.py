"""Tests for reading workbooks and list exports and landing them as raw tables.

All files are synthetic test data, including the deliberately corrupted ones.
"""

from __future__ import annotations

import csv
import io
import json

import pytest

from tallyworks import plans
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import lookup, rows
from tests.support.tables import EXTRACTION_DATE, read_table
from tests.support.xlsx import RawCell, build_workbook


def files(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"file_name": name, "file_bytes": content} for name, content in contents.items()
    ]


@pytest.mark.parametrize("shared", [True, False])
def test_reads_first_sheet_as_one_row_per_cell(spark, tables, shared):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>'
    )
    styled_cells = [
        RawCell(' s="2"><v>45842.75</v>'),
        RawCell(' s="3"><v>12</v>'),
        RawCell(' s="1"><v>1E+20</v>'),
    ]
    sheet = {
        1: [" a&b ", None, "\xa0"],
        4: [EXTRACTION_DATE, 1.50, RawCell("><v>1.10</v>"), rich_text],
        5: styled_cells,
    }
    workbook = build_workbook(
        {"Export": sheet | {6: [None] * 27 + ["far"]}, "Notes": {1: ["x"]}}, shared
    )
    cells_df = plans.scan_workbooks(
        spark, tables(raw_files=files({"a.XLSX": workbook}))
    )
    assert rows(cells_df, "row_no", "column_no", "cell_text") == [
        (1, 1, " a&b "),
        *[
            (4, n, text)
            for n, text in enumerate(["2025-07-04", "1.5", "1.10", "rich"], 1)
        ],
        *[(5, n, text) for n, text in enumerate(["2025-07-04", "12", "1E+20"], 1)],
        (6, 28, "far"),
    ]


def test_skips_correction_sheet_headers_and_records_corrupt_workbooks(
    spark, tables, out
):
    sheet = {row_no: [f"row {row_no}"] for row_no in (1, 2, 8, 9)}
    workbook = build_workbook({"Help": sheet, "Absences": sheet, "Overrides": sheet})
    malformed_workbook = build_workbook(
        {"Export": {1: ["fine"], 2: [RawCell("><v>1</x>")]}}
    )
    contents = {
        "a.xlsx": workbook,
        "cut.xlsx": workbook[:200],
        "xml.xlsx": malformed_workbook,
        "b.xls": workbook,
    }
    cells_df = plans.scan_workbooks(spark, tables(raw_files=files(contents)), out)
    assert rows(cells_df, "sheet", "row_no") == [
        *[("Absences", n) for n in (2, 8, 9)],
        ("Overrides", 9),
    ]
    unreadable_df = Warehouse(spark, out).read("unreadable_workbooks")
    assert rows(unreadable_df, "file_name") == [("cut.xlsx",), ("xml.xlsx",)]
