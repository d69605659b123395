"""Parse large CSV files in parallel, with the same records and positions as a sequential read.

Files are split into *parts* at line feeds. A line feed may fall inside a quoted field, so a part's
initial quote state is unknown. Each part is therefore scanned twice, as quoted and as unquoted.
A sequential pass over the summaries, one small row per part, resolves each part's actual state and
record offset. Any fragment that continues a record is then moved to the part where that record
starts, and all parts are parsed in parallel.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import decode_utf8
from tallyworks.operators.frames import union_all
from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.rowwise import flat_map, fold_groups
from tallyworks.schemas import CELLS_TYPE
from tallyworks.session import materialize
from tallyworks.sources import file_parts
from tallyworks.sources.file_parts import PART_KEY

SEPARATOR = b"\n"

Record = list[tuple[str, str | None]]

_SCAN_STATE_TYPE = "struct<records: bigint, ends_quoted: boolean, continued: int>"


def parse_rows(text: str) -> Iterator[list[str]]:
    """Parse CSV text into lists of fields, allowing quoted line breaks and skipping empty lines."""
    return filter(None, _make_csv_reader(io.StringIO(text, newline=""), len(text)))


def as_record(headings: list[str], values: list[str]) -> Record:
    """Pair headings with values, padding with nulls. Duplicate headings keep the last value."""
    return list(dict(zip(headings, chain(values, repeat(None)), strict=False)).items())


def parts_of_lines(lines: DataFrame) -> DataFrame:
    """Build parts from a text scan that uses ``SEPARATOR`` as its line separator."""
    return file_parts.from_lines(lines, SEPARATOR)


def records(parts: DataFrame) -> DataFrame:
    """Parse each ``file``'s parts (``start``, ``part``) into records (``position``, ``cells``).

    A file without records yields one placeholder row, with ``problem`` set if it is invalid UTF-8.
    """
    chunks, files_without_records = stretches(parts)
    schema = (
        f"{file_parts.get_file_key_ddl(parts)}, position bigint, cells {CELLS_TYPE}"
    )
    return union_all([flat_map(chunks, _parse_part, schema), files_without_records])


def stretches(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return record-aligned chunks, and the files without records, each with any ``problem``.

    Each chunk has its ``text``, its ``file``, that file's ``headings``, and the number of rows
    ``before`` it, including the header.
    """
    file_ddl = file_parts.get_file_key_ddl(parts)
    text = decode_utf8("part")
    text = F.when(
        F.col("start") == 0, F.regexp_replace(text, r"\A\x{FEFF}", "")
    ).otherwise(text)
    scan_schema = f"{file_ddl}, start bigint, text string, unquoted {_SCAN_STATE_TYPE}, quoted {_SCAN_STATE_TYPE}"
    scanned_parts = materialize(
        flat_map(parts.select(*PART_KEY, text.alias("text")), _scan_part, scan_schema)
    )
    summaries = scanned_parts.withColumn("is_text", F.isnotnull("text")).drop("text")
    boundary_schema = f"{file_ddl}, start bigint, before bigint, continued int, owner bigint, problem string"
    boundaries = materialize(
        fold_groups(
            summaries,
            ["file"],
            ["is_text", "start"],
            _resolve_part_boundaries,
            boundary_schema,
        )
    )

    resolved_parts = join_lookup(
        scanned_parts, boundaries.filter("start IS NOT NULL"), PART_KEY
    )
    owners = resolved_parts.filter("before IS NOT NULL")
    continuations = resolved_parts.filter("continued > 0")
    chunks = file_parts.align_to_record_boundaries(
        owners, continuations, F.left("text", "continued")
    )
    chunks = chunks.select("file", "before", "text")
    headers = flat_map(
        chunks.filter("before = 0"), _headings, f"{file_ddl}, headings array<string>"
    )
    chunks_with_headers = join_lookup(chunks, materialize(headers), ["file"])
    return chunks_with_headers, boundaries.filter("start IS NULL").select(
        "file", "problem"
    )


def _make_csv_reader(lines: Iterable[str], char_count: int) -> Any:
    csv.field_size_limit(max(csv.field_size_limit(), char_count + 1))
    return csv.reader(lines)


def _scan_part(part: Any) -> Iterator[tuple]:
    lines = io.StringIO(part.text or "", newline="").readlines()
    yield *part, _scan_lines(lines, is_quoted=False), _scan_lines(lines, is_quoted=True)


def _scan_lines(lines: list[str], is_quoted: bool) -> tuple[int, bool, int]:
    """Return the number of records that start in these lines, whether the lines end inside quotes,
    and the number of leading characters that continue a previous record."""
    # Append an empty sentinel line, which parses as an empty row only if no quoted field is open.
    reader = _make_csv_reader(
        chain(['"'] * is_quoted, lines, ["\n"]), sum(map(len, lines))
    )
    row, record_count = is_quoted and next(reader), 0
    fragment_length = sum(map(len, lines[: reader.line_num - 1])) if is_quoted else 0
    for row in reader:
        record_count += bool(row)
    return record_count, bool(row), fragment_length


def _resolve_part_boundaries(summaries: Iterator[Any]) -> Iterator[tuple]:
    """Resolve each part's record offset and owner. Invalid UTF-8 sorts first and fails the file."""
    offset, is_quoted, owner = 0, False, None
    for part in summaries:
        if not part.is_text:
            yield part.file, None, None, None, None, "invalid_utf8"
            return
        record_count, is_quoted, fragment_length = (
            part.quoted if is_quoted else part.unquoted
        )
        yield part.file, part.start, (
            offset if record_count else None
        ), fragment_length, owner, None
        offset = offset + record_count
        owner = part.start if record_count else owner
    if offset <= 1:
        yield part.file, None, None, None, None, None


def _headings(part: Any) -> Iterator[tuple]:
    yield part.file, next(parse_rows(part.text))


def _parse_part(part: Any) -> Iterator[tuple]:
    for position, values in enumerate(parse_rows(part.text), part.before):
        if position:
            yield part.file, position, as_record(part.headings, values)
