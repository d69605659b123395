"""Ingest source files into the raw tables that jobs read.

A file's ``folder`` holds its upload name and, after the first '/', its subfolder (``place``), such
as 'incoming'. The file name determines the target table. Files with the same table, name and (for
exports and change files) ``place`` are *versions* of one file; the latest readable one is current.

Every version ever received has a *file registry* entry with one of these statuses:

- 'current': its records are in the table;
- 'superseded': a newer version has replaced it;
- 'unreadable': it could not be read, for the reason in ``problem``;
- 'skipped': its name matches no target table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import SYSTEMS
from tallyworks.errors import UnreadableFileError
from tallyworks.functions.text import first_matching_label, has_extension
from tallyworks.operators import change_files, exports
from tallyworks.operators.frames import number_rows, ensure_parallelism, union_all
from tallyworks.operators.lookups import join_large, join_lookup
from tallyworks.operators.rowwise import flat_map
from tallyworks.operators.snapshots import list_of_file
from tallyworks.schemas import INPUT_TABLES
from tallyworks.sources import file_parts
from tallyworks.sources.snapshot_files import (
    DECODED_SCHEMA,
    TEXT_FORMATS,
    decode_utf8,
    decode,
    parse_parts_and_checkpoint,
)
from tallyworks.sources.workbooks import correction_sheets, read_non_blank_rows

CORRECTIONS_WORKBOOK = "weekly_overrides.xlsx"
# The columns that identify a row's source file in each table.
FILE_IDENTITY_KEYS = {
    "erp_rows": ["folder", "file_name"],
    "sheet_rows": [],
    "change_files": ["folder", "file_name"],
    "snapshot_rows": ["file_name"],
}
FILE_REGISTRY_SCHEMA = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "place": "string",
    "table_name": "string",
    "status": "string",
    "problem": "string",
    "row_count": "bigint",
    "source": "string",
    "digest": "string",
    "file_no": "bigint",
}

_RECORD_SCHEMA = f"file string, {DECODED_SCHEMA}, sheet string, texts array<string>, body_text string"
_FILES_PER_EXPORT = 1 << 14
_ROWS_PER_EXPORT = 1 << 24
_ROWS_PER_SNAPSHOT = 1 << 30


def with_target_table(files: DataFrame) -> DataFrame:
    """Add each file's ``place``, ``list_name`` and target ``table_name`` (null if none matches)."""
    name = F.col("file_name")
    is_change_file = name.rlike(rf"\A(?:{'|'.join(change_files.NAME_PREFIX.values())})")
    is_snapshot = has_extension(name, *TEXT_FORMATS, "xlsx") & F.isnotnull("list_name")
    target_table = first_matching_label(
        erp_rows=exports.parse_extraction_date().isNotNull(),
        sheet_rows=name == CORRECTIONS_WORKBOOK,
        change_files=is_change_file & name.endswith(".json"),
        snapshot_rows=is_snapshot,
    )
    return files.withColumn("list_name", list_of_file()).withColumns(
        {
            "place": F.regexp_extract("folder", "(?s)/(.*)", 1),
            "table_name": target_table,
        }
    )


def read_records(
    files: DataFrame, parts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Parse and checkpoint records from files with a target table and large snapshots' ``parts``.

    Every file yields at least one row, possibly with a null position. The last row of an unreadable
    file has ``problem`` set.
    """
    routed_files = files.filter("table_name IS NOT NULL").selectExpr(
        "digest AS file", "table_name", "list_name", "file_name", "file_bytes"
    )
    parse_file = partial(_parse_file, file_parts.PART_BYTES)
    decoded_df = flat_map(
        ensure_parallelism(routed_files, "file"), parse_file, _RECORD_SCHEMA
    )
    return parse_parts_and_checkpoint(decoded_df, parts).withColumnRenamed(
        "file", "digest"
    )


def _parse_file(part_bytes: int, file: Any) -> Iterator[tuple]:
    def make_row(
        position=None, problem=None, sheet=None, texts=None, body_text=None
    ) -> tuple:
        return file.file, position, None, problem, None, sheet, texts, body_text

    try:
        if file.table_name == "change_files":
            yield make_row(1, body_text=decode_utf8(file.file_bytes))
        elif file.table_name == "sheet_rows":
            for sheet, row_no, texts in read_non_blank_rows(
                file.file_bytes, correction_sheets
            ):
                yield make_row(row_no, sheet=sheet, texts=texts)
            yield make_row()
        else:
            yield from (
                (*record, None, None, None) for record in decode(part_bytes, file)
            )
    except UnreadableFileError as error:
        yield make_row(problem=str(error))


def resolve_file_status(
    registry: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Add new files to the registry and recompute ``status``, keeping the old status in ``was``.

    Ties on modification time are broken by the greatest folder, then file id, then source name, so
    the result does not depend on ingestion order.
    """
    parse_results = records.groupBy("digest").agg(
        F.max("problem").alias("problem"),
        F.when(F.count("problem") == 0, F.count("position")).alias("row_count"),
    )
    # A file can be deleted or overwritten after it is listed but before it is read.
    missing_error = F.when(
        F.isnotnull("table_name") & F.isnull("row_count"), "vanished"
    )
    new_entries = files.join(parse_results, "digest", "left")
    new_entries = new_entries.withColumn(
        "problem", F.coalesce("problem", missing_error)
    ).fillna({"row_count": 0})
    all_entries = (
        union_all([registry, new_entries])
        .select(*FILE_REGISTRY_SCHEMA)
        .withColumn("was", F.col("status"))
    )
    folder_keyed_tables = [
        table for table, columns in FILE_IDENTITY_KEYS.items() if "folder" in columns
    ]
    subfolder_key = F.when(
        F.col("table_name").isin(folder_keyed_tables), F.col("place")
    )
    latest_versions = (
        all_entries.filter("table_name IS NOT NULL AND problem IS NULL")
        .groupBy("table_name", "file_name", subfolder_key)
        .agg(
            F.expr(
                "max(struct(modified_at, folder, file_id, source, digest)).digest AS digest"
            )
        )
        .selectExpr("digest", "true AS is_newest")
    )
    status = first_matching_label(
        skipped=F.isnull("table_name"),
        unreadable=F.isnotnull("problem"),
        current=F.col("is_newest"),
        otherwise="superseded",
    )
    return (
        all_entries.join(latest_versions, "digest", "left")
        .withColumn("status", status)
        .drop("is_newest")
    )


def is_newly_current() -> Column:
    """Return whether an entry from ``resolve_file_status`` has just become current."""
    return F.expr("status = 'current' AND was IS NULL")


def is_newly_superseded() -> Column:
    """Return whether an entry from ``resolve_file_status`` has just stopped being current."""
    return F.expr("status != 'current' AND was <=> 'current'")


def is_renumbered() -> Column:
    """Return whether an already current registry entry was assigned a new ``file_no``."""
    return F.expr("is_numbered AND was IS NOT NULL")


def assign_file_numbers(registry: DataFrame) -> DataFrame:
    """Return the registry entries whose rows need writing, each with a new, unique ``file_no``.

    These are the newly current files and any current change files with the same name. ``file_no``
    sets precedence among same-named change files, so it must follow ``modified_at``, then ``place``.
    """
    name_keys = ["table_name", "file_name"]
    new_files = registry.filter(is_newly_current())
    existing_change_files = registry.filter(
        "status = 'current' AND was = 'current' AND table_name = 'change_files'"
    )
    same_name_files = join_large(
        existing_change_files,
        new_files.select(*name_keys).distinct(),
        name_keys,
        "left_semi",
    )
    numbered_files = number_rows(
        union_all([new_files, same_name_files]), [*name_keys, "modified_at", "place"]
    )
    max_file_no = registry.agg(F.max("file_no")).first()[0] or 0
    return numbered_files.withColumn("file_no", F.col("sort_no") + max_file_no).drop(
        "sort_no"
    )


def build_raw_table_rows(
    table: str, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build a raw table's rows from the ``records`` of newly current files."""
    files = registry.filter(F.col("table_name") == table)
    id_offset = F.col("file_no") * _ROWS_PER_SNAPSHOT
    if table == "erp_rows":
        files = exports.with_export_name(files)
        id_offset = _export_row_id_offset()
    files = files.withColumn("first_id", id_offset).filter(is_newly_current())
    files = files.select(
        "digest", "place", "file_name", "modified_at", "file_no", "first_id"
    )
    # A file without records yields a placeholder row, so an empty snapshot can replace the last.
    if table != "snapshot_rows":
        records = records.filter("position IS NOT NULL")
    rows = join_lookup(records, files, ["digest"]).withColumns(
        {
            "folder": F.col("place"),
            "landed_at": F.col("modified_at"),
            "file_id": F.col("file_no"),
            "row_no": F.col("position"),
            "row_id": F.col("first_id") + F.zeroifnull("position"),
            "cells": F.col("texts" if table == "sheet_rows" else "cells"),
        }
    )
    return rows.select(*INPUT_TABLES[table])


def _export_row_id_offset() -> Column:
    """Return an export's row id offset, which increases with extraction date, then source system.

    Files with the same date and system are ranked by when they first became current, so a file's
    row ids stay stable across later loads.
    """
    export_keys = ["extraction_date", "source_system"]
    first_file_no = F.min("file_no").over(
        Window.partitionBy(*export_keys, "place", "file_name")
    )
    rank = F.dense_rank().over(
        Window.partitionBy(*export_keys).orderBy(first_file_no.asc_nulls_last())
    )
    rank = F.when(rank < _FILES_PER_EXPORT, rank).otherwise(
        F.raise_error("too many exports")
    )
    day_index = F.date_diff("extraction_date", F.expr("DATE '0000-01-01'")).cast(
        "bigint"
    )
    system_index = F.array_position(F.lit(sorted(SYSTEMS)), F.col("source_system"))
    return (
        (day_index * len(SYSTEMS) + system_index) * _FILES_PER_EXPORT + rank
    ) * _ROWS_PER_EXPORT


def get_failed_files(rows: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Return the id, folder, name and ``problem`` of each file that failed to parse."""
    errors = rows.filter("problem IS NOT NULL").select("file_id", "problem")
    return raw_files.select("file_id", *exports.FILE_KEYS).join(errors, "file_id")
