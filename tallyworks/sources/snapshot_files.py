"""Parse mailbox list exports, whose format and headers vary from file to file.

Spark's CSV and JSON readers need one schema for all files, so each task decodes its own files
into (header, text) pairs. Large files are only split at that stage, then parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyworks.errors import UnreadableFileError
from tallyworks.functions.text import has_extension
from tallyworks.operators.frames import union_all
from tallyworks.operators.rowwise import flat_map
from tallyworks.operators.snapshots import list_of_file
from tallyworks.schemas import CELLS_TYPE
from tallyworks.session import materialize
from tallyworks.sources import file_parts, large_csv, large_json
from tallyworks.sources.file_parts import PART_KEY, cut
from tallyworks.sources.large_csv import Record, as_record, parse_rows
from tallyworks.sources.large_json import loads, get_record_keys, extract_records
from tallyworks.sources.workbooks import read_rows_with_headers

# Readers for files that are too large for one task, keyed by extension.
TEXT_FORMATS = {"csv": large_csv, "json": large_json}
DECODED_SCHEMA = f"""position bigint, cells {CELLS_TYPE}, problem string,
    large struct<format: string, list_name: string, file_size: bigint, part: binary>"""

_PARTS_PER_TASK = 2
_SEPARATORS = {
    extension: reader.SEPARATOR for extension, reader in TEXT_FORMATS.items()
}


def route_files(raw_files: DataFrame) -> DataFrame:
    """Filter to CSV and JSON files and add ``list_name``, which is null if no list matches."""
    files = raw_files.filter(has_extension("file_name", *TEXT_FORMATS))
    return files.withColumn("list_name", list_of_file())


def scan(routed_files: DataFrame) -> DataFrame:
    """Return one checkpointed row per record.

    A file without records produces one placeholder row, with ``problem`` set if it is unreadable.
    """
    files = routed_files.filter("list_name IS NOT NULL")
    file_key = F.struct("file_id", "list_name").alias("file")
    files = files.select(file_key, "list_name", "file_name", "file_bytes")
    schema = f"file struct<file_id: bigint, list_name: string>, {DECODED_SCHEMA}"
    records = parse_parts_and_checkpoint(
        flat_map(files, partial(decode, file_parts.PART_BYTES), schema)
    )
    return records.selectExpr("file.*", "position AS record_no", "cells", "problem")


def decode(part_bytes: int, file: Any) -> Iterator[tuple]:
    """Yield a file's records, or its unparsed parts if it is a large text file.

    Each row holds the ``file`` key followed by the ``DECODED_SCHEMA`` columns.
    """
    extension = _get_extension(file.file_name)
    file_size = len(file.file_bytes)
    if extension in _SEPARATORS and file_size > part_bytes:
        for start, part in cut(file.file_bytes, _SEPARATORS[extension], part_bytes):
            yield file.file, start, None, None, (
                extension,
                file.list_name,
                file_size,
                part,
            )
        return
    position = 0
    try:
        records = parse_records(file.file_name, file.file_bytes, file.list_name)
        for position, record in enumerate(records, 1):
            yield file.file, position, record, None, None
        if not position:
            yield file.file, None, None, None, None
    except UnreadableFileError as error:
        yield file.file, None, None, str(error), None


def parse_parts_and_checkpoint(
    decoded: DataFrame, extra_parts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Checkpoint decoded rows, replacing large-file parts with their parsed records.

    ``extra_parts`` supplies additional parts to parse, keyed by format.
    """
    observation = Observation()
    part_counts = [
        F.count_if(F.col("large.format") == file_format).alias(file_format)
        for file_format in TEXT_FORMATS
    ]
    decoded = materialize(decoded.observe(observation, *part_counts))
    record_dfs = [decoded.filter("large IS NULL").drop("large")]
    for file_format, reader in TEXT_FORMATS.items():
        part_dfs = (
            [extra_parts[file_format]]
            if extra_parts and file_format in extra_parts
            else []
        )
        if part_count := observation.get[file_format]:
            format_parts = decoded.selectExpr("file", "position AS start", "large.*")
            format_parts = format_parts.filter(F.col("format") == file_format)
            part_dfs.append(
                format_parts.repartition(part_count // _PARTS_PER_TASK + 1, *PART_KEY)
            )
        if part_dfs:
            record_dfs.append(materialize(reader.records(union_all(part_dfs))))
    return union_all(record_dfs)


def cells(records: DataFrame) -> DataFrame:
    """Explode records into one row per record and header."""
    return records.select("file_id", "list_name", "record_no", F.inline("cells"))


def parse_records(file_name: str, content: bytes, list_name: str) -> Iterable[Record]:
    """Return a file's records lazily. Only a workbook can fail after the first record."""
    extension = _get_extension(file_name)
    if extension == "xlsx":
        return read_rows_with_headers(content)
    text = decode_utf8(content)
    return (
        _parse_csv_records(text)
        if extension == "csv"
        else _parse_json_records(text, list_name)
    )


def decode_utf8(content: bytes) -> str:
    """Decode bytes as strict UTF-8, raising ``UnreadableFileError`` if they are invalid."""
    try:
        return content.decode()
    except UnicodeDecodeError as error:
        raise UnreadableFileError("invalid_utf8") from error


def _get_extension(file_name: str) -> str:
    return file_name.rpartition(".")[2].lower()


def _parse_csv_records(text: str) -> Iterator[Record]:
    rows = parse_rows(text.removeprefix("\N{BYTE ORDER MARK}"))
    return map(partial(as_record, next(rows, [])), rows)


def _parse_json_records(text: str, list_name: str) -> Iterator[Record]:
    items = loads(text)
    if isinstance(items, dict):
        items = next(filter(None, map(items.get, get_record_keys(list_name))), [])
    if not isinstance(items, list):
        raise UnreadableFileError("no_record_array")
    return extract_records(items)
