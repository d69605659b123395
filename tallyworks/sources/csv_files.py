"""Standard CSV I/O that round-trips surrounding spaces, quotes, backslashes and line breaks."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import to_iso_date
from tallyworks.operators.frames import number_rows, union_all
from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.rowwise import flat_map, map_columns
from tallyworks.schemas import INPUT_TABLES, to_ddl
from tallyworks.sources.large_csv import parts_of_lines, parse_rows, stretches

CLASSIFIED_INVOICE_COLUMNS = {
    name: dtype
    for name, dtype in INPUT_TABLES["invoices"].items()
    if name != "invoice_id"
}
# Spark cannot split multiline CSV files, so files above this size are read in parts.
WHOLE_FILE_BYTES = 512 << 20

# By default, Spark escapes quotes with backslashes, trims values on write, and treats a NUL
# next to a quote as an escape character.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COLUMN_COUNT = len(CLASSIFIED_INVOICE_COLUMNS)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RAW_SCHEMA = to_ddl(
    dict.fromkeys(
        [*CLASSIFIED_INVOICE_COLUMNS, "ragged", "file_name", "fault"], "string"
    )
)
# Ids for large files start above the range that monotonically_increasing_id() uses for small ones.
_FIRST_LARGE_ID, _IDS_PER_FILE = 1 << 57, 1 << 36


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write one file per partition to a new folder. File names sort in partition order."""
    frame.write.options(**_CSV_OPTIONS).csv(folder, header=True)


def read_classified_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Read invoices from CSV files with the expected columns in any order, and assign ids.

    Each file is opened and parsed once, by position. The task reads the header first and reorders
    the columns, so files need not be probed or grouped by layout. Only files larger than
    ``WHOLE_FILE_BYTES`` are pre-scanned, so that they can be parsed in parallel; these must be
    valid UTF-8. In both cases, ids increase with the record's position in its file.

    Empty fields become null. The read fails on an unknown, missing or duplicate column name, a
    record with the wrong number of fields, or a value that cannot be cast to its column's type.
    """
    # Using LF as the record separator preserves line breaks inside quoted fields.
    fields = dict.fromkeys(
        [*map("field{}".format, range(_COLUMN_COUNT)), "ragged"], "string"
    )
    records = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=to_ddl(fields), columnNameOfCorruptRecord="ragged", multiLine=True
    )
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    file_cols = ["_metadata.file_name", F.xxhash64("_metadata.file_path").alias("file")]
    raw_df = map_columns(
        records.filter(~is_large).select("*", *file_cols),
        _in_declared_order,
        _RAW_SCHEMA,
    )
    raw_df = raw_df.withColumn("invoice_id", F.monotonically_increasing_id())
    file_key = F.struct(*file_cols).alias("file")
    large_files = (
        spark.read.format("binaryFile").load(path).filter(is_large).select(file_key)
    )
    if not large_files.isEmpty():
        line_cols = [
            F.expr("_metadata.file_block_start AS split"),
            F.expr("binary(value) AS line"),
        ]
        lines = (
            spark.read.text(path, lineSep="\n")
            .filter(is_large)
            .select(file_key, *line_cols)
        )
        raw_df = raw_df.unionByName(_read_large_file_records(large_files, lines))

    cast_cols = [
        name for name, dtype in CLASSIFIED_INVOICE_COLUMNS.items() if dtype != "string"
    ]
    typed_df = raw_df.withColumn("texts", F.struct(*cast_cols)).withColumns(
        {c: _cast_column(c) for c in cast_cols}
    )
    cast_failures = [
        f"texts.{name} IS NOT NULL AND {name} IS NULL" for name in cast_cols
    ]
    is_malformed = F.expr(" OR ".join(["ragged IS NOT NULL", *cast_failures]))
    record_error = F.when(
        is_malformed, F.concat(F.lit("malformed record in "), "file_name")
    )
    error = F.coalesce("fault", record_error)
    invoice_id = F.when(error.isNull(), F.col("invoice_id")).otherwise(
        F.raise_error(error)
    )
    return typed_df.select(invoice_id.alias("invoice_id"), *CLASSIFIED_INVOICE_COLUMNS)


def _read_large_file_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse a text scan of large files into the ``_RAW_SCHEMA`` columns plus ``invoice_id``."""
    chunks, files_without_records = stretches(parts_of_lines(lines))
    numbered_chunks = join_lookup(
        chunks, number_rows(files, ["file"], "file_no"), ["file"]
    )
    unreadable_files = files_without_records.filter("problem IS NOT NULL")
    errors = unreadable_files.selectExpr(
        "concat(file.file_name, ' is not UTF-8') AS fault"
    )
    return union_all(
        [
            flat_map(
                numbered_chunks, _parse_chunk, f"{_RAW_SCHEMA}, invoice_id bigint"
            ),
            errors,
        ]
    )


def _parse_chunk(stretch: Any) -> Iterator[tuple]:
    file_name = stretch.file[0]
    nulls = [None] * _COLUMN_COUNT
    if error := _get_header_error(stretch.headings):
        yield *nulls, None, file_name, error, None
        return
    indices = list(map(stretch.headings.index, CLASSIFIED_INVOICE_COLUMNS))
    id_offset = _FIRST_LARGE_ID + stretch.file_no * _IDS_PER_FILE
    for position, fields in enumerate(parse_rows(stretch.text), stretch.before):
        if len(fields) != _COLUMN_COUNT:
            yield *nulls, ",".join(fields), file_name, None, None
        elif position:
            yield *[
                fields[i] or None for i in indices
            ], None, file_name, None, id_offset + position


def _get_header_error(names: list[str]) -> str | None:
    if sorted(names) == sorted(CLASSIFIED_INVOICE_COLUMNS):
        return None
    mismatches = sorted(set(names) ^ set(CLASSIFIED_INVOICE_COLUMNS)) or "repeats"
    return f"unknown, missing or repeated CSV headings: {mismatches}"


def _cast_column(name: str) -> Column:
    dtype = CLASSIFIED_INVOICE_COLUMNS[name]
    return to_iso_date(F.col(name)) if dtype == "date" else F.col(name).try_cast(dtype)


def _in_declared_order(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Reorder each file's columns using its header. Each task reads whole files sequentially."""
    current_key = layout = None
    for batch in batches:
        file_keys = batch["file"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(file_keys[1:] != file_keys[:-1]) + 1, len(batch)]
        ):
            if file_keys[start] != current_key:
                current_key = file_keys[start]
                layout = _CsvLayout(batch[start : start + 1])
                # Keep an invalid header row so its error is reported even if no records follow.
                start += layout.fault is None
            yield layout.arrange(batch[start:end])


class _CsvLayout:
    """Column order and line ending inferred from a header; ``fault`` holds any header error."""

    def __init__(self, header: pa.RecordBatch) -> None:
        *cells, corrupt_record = (
            column[0].as_py() for column in header.columns[: _COLUMN_COUNT + 1]
        )
        line = (
            corrupt_record.rstrip()
            if corrupt_record
            else ",".join(cell or "" for cell in cells)
        )
        self._is_crlf = line.endswith("\r")
        self._names = next(
            csv.reader(line.removeprefix(_BYTE_ORDER_MARK).splitlines()), []
        )
        self.fault = _get_header_error(self._names)

    def arrange(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Return string columns in schema order, then ``ragged``, ``file_name`` and ``fault``."""
        names = list(CLASSIFIED_INVOICE_COLUMNS) if self.fault else self._names
        columns = dict(zip(names, batch.columns, strict=False))
        # An unquoted last field keeps the CR of a CRLF, even if a quoted header shows no CR.
        is_string = CLASSIFIED_INVOICE_COLUMNS[names[-1]] == "string"
        cr_pattern = r"\A\r\z" if is_string and not self._is_crlf else r"\r\z"
        last_column = pc.replace_substring_regex(columns[names[-1]], cr_pattern, "")
        columns[names[-1]] = pc.if_else(pc.equal(last_column, ""), None, last_column)
        errors = pa.repeat(pa.scalar(self.fault, pa.string()), len(batch))
        ordered_columns = [columns[name] for name in CLASSIFIED_INVOICE_COLUMNS]
        return [*ordered_columns, batch["ragged"], batch["file_name"], errors]
