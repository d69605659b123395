"""Read cell values from many .xlsx workbooks in one scan.

Spark has no reader for this format, so each task unzips its own files. Only values are read:
formulas are ignored, and formatting is used only to detect dates.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import reduce
from itertools import zip_longest
from typing import Any
from xml.etree import ElementTree as xml
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import FIRST_DATA_ROW
from tallyworks.errors import UnreadableFileError
from tallyworks.functions.dates import SPREADSHEET_EPOCH
from tallyworks.functions.text import has_extension, trim
from tallyworks.operators.frames import ensure_parallelism
from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.rowwise import flat_map
from tallyworks.session import materialize

# Takes a workbook's sheet names in tab order; returns the sheets to read and each one's first row.
SheetSelector = Callable[[list[str]], dict[str, int]]

BAD_WORKBOOK_ERROR = "bad_workbook"

# IDs of the built-in .xlsx number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
# Python treats four separator control characters as whitespace, but Unicode does not.
_NOT_BLANK = re.compile(r"[\S\x1c-\x1f]")
_FORMAT_LITERAL_PATTERN = r'"[^"]*"|\[[^\]]*\]|\\.'


def first_sheet(names: list[str]) -> dict[str, int]:
    """Select all rows of the first sheet."""
    return dict.fromkeys(names[:1], 1)


def all_sheets(names: list[str]) -> dict[str, int]:
    """Select all rows of every sheet."""
    return dict.fromkeys(names, 1)


def correction_sheets(names: list[str]) -> dict[str, int]:
    """Select the data rows of any correction sheets in the workbook."""
    return {name: FIRST_DATA_ROW[name] for name in names if name in FIRST_DATA_ROW}


def data_sheets(names: list[str]) -> dict[str, int]:
    """Select the data rows of the correction sheets, falling back to the first sheet."""
    return correction_sheets(names) or first_sheet(names)


def scan(
    raw_files: DataFrame, sheet_selector: SheetSelector = data_sheets
) -> DataFrame:
    """Return one row per sheet row, with cells by position, or a ``problem`` row for a bad file."""

    def parse_file(file: Any) -> Iterator[tuple]:
        try:
            for row in read_workbook(file.file_bytes, sheet_selector):
                yield file.file_id, *row, None
        except UnreadableFileError as error:
            yield file.file_id, None, None, None, str(error)

    workbooks = raw_files.filter(has_extension("file_name", "xlsx")).select(
        "file_id", "file_bytes"
    )
    schema = "file_id bigint, sheet string, row_no bigint, cells array<string>, problem string"
    rows = materialize(
        flat_map(ensure_parallelism(workbooks, "file_id"), parse_file, schema)
    )
    # Rows are streamed, so a corrupt file may emit some before failing. Drop that partial output.
    corrupt_files = rows.filter("problem IS NOT NULL")
    return join_lookup(
        rows, corrupt_files.select("file_id"), ["file_id"], "left_anti"
    ).union(corrupt_files)


def cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-blank cell, with its 1-based column number."""
    cell = F.posexplode("cells").alias("column_no", "cell_text")
    return (
        sheet_rows.select("file_id", "sheet", "row_no", cell)
        .filter(trim("cell_text") != "")
        .withColumn("column_no", F.col("column_no") + 1)
    )


def read_workbook(
    content: bytes, sheet_selector: SheetSelector
) -> Iterator[tuple[str, int, list]]:
    """Yield (sheet, row number, cells) per selected row. A corrupt file may raise mid-iteration."""
    try:
        workbook = _Workbook(ZipFile(io.BytesIO(content)))
        for sheet, first_row in sheet_selector(list(workbook.sheets)).items():
            yield from (
                (sheet, row_no, values)
                for row_no, values in workbook.rows(sheet)
                if row_no >= first_row
            )
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt archive can fail in the zip, deflate or XML layer, each with its own exceptions.
        raise UnreadableFileError(BAD_WORKBOOK_ERROR) from error


def read_non_blank_rows(
    content: bytes, sheet_selector: SheetSelector
) -> Iterator[tuple[str, int, list]]:
    """Yield the selected rows that have a non-blank cell, replacing blank cells with null."""
    for sheet, row_no, values in read_workbook(content, sheet_selector):
        normalized = [
            value if value and _NOT_BLANK.search(value) else None for value in values
        ]
        if any(normalized):
            yield sheet, row_no, normalized


def read_rows_with_headers(content: bytes) -> Iterator[list[tuple[str, str | None]]]:
    """Yield the first sheet's non-blank data rows as (header, value) pairs; row 1 is the header."""
    headers: list[str | None] = []
    for _, row_no, values in read_non_blank_rows(content, first_sheet):
        if row_no == 1:
            headers = values
        else:
            yield [
                (header, value)
                for header, value in zip_longest(headers, values)
                if header
            ]


class _Workbook:
    def __init__(self, archive: ZipFile) -> None:
        self._archive = archive
        workbook = xml.fromstring(archive.read("xl/workbook.xml"))
        relationships = xml.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        paths_by_id = {
            k.get("Id"): posixpath.join("/xl", k.get("Target")).lstrip("/")
            for k in relationships
        }
        self.sheets = {
            sheet.get("name"): next(
                paths_by_id[v] for k, v in sheet.items() if k.endswith("}id")
            )
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        uses_1904_epoch = any(p.get("date1904") in ("1", "true") for p in workbook)
        self._epoch = date(1904, 1, 1) if uses_1904_epoch else SPREADSHEET_EPOCH
        self._strings = [
            _extract_text(item) for item in self._optional("xl/sharedStrings.xml")
        ]
        self._date_styles = _date_styles(self._optional("xl/styles.xml"))

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no = 0
        for _, row in xml.iterparse(self._archive.open(self.sheets[sheet])):
            if row.tag.endswith("}row"):
                row_no = int(row.get("r", row_no + 1))
                values, column_no = {}, 0
                for cell in row:
                    column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                    values[column_no] = self._value(cell)
                yield row_no, [values.get(c + 1) for c in range(max(values, default=0))]
                row.clear()

    def _value(self, cell: xml.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return _extract_text(cell)
        value = next((child.text for child in cell if child.tag.endswith("}v")), None)
        if value and cell_type == "s":
            return self._strings[int(value)]
        if value and cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            try:
                return (self._epoch + timedelta(days=float(value))).isoformat()
            except OverflowError:
                return value
        return value

    def _optional(self, path: str) -> xml.Element:
        exists = path in self._archive.namelist()
        return (
            xml.fromstring(self._archive.read(path))
            if exists
            else xml.Element("absent")
        )


def _extract_text(element: xml.Element) -> str:
    """Concatenate the text runs of a string element, skipping phonetic hints."""
    if element.tag.endswith("}t"):
        return element.text or ""
    return "".join(
        _extract_text(child) for child in element if not child.tag.endswith("}rPh")
    )


def _date_styles(styles: xml.Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = re.sub(
            _FORMAT_LITERAL_PATTERN, "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = "d" in code or "y" in code
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        style
        for style, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    if len(letters) > len("XFD"):
        raise ValueError(f"{cell_ref} lies beyond the last column")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
