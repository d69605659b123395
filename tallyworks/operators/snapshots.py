"""Mailbox list snapshots: map files to lists, parse their fields, and select each list's file.

Rows from any combination of lists are parsed in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    format_canonical_timestamp,
    to_utc_time,
    truncate_to_seconds,
)
from tallyworks.functions.keys import to_canonical_json, build_stable_key, supplier_key
from tallyworks.functions.numbers import sum_or_zero, to_whole_number
from tallyworks.functions.text import clean_cell, first_matching_label, fold_name
from tallyworks.functions.values import built_once, complex_literal, let
from tallyworks.mailbox_lists import LISTS, MailboxList
from tallyworks.operators.frames import keep_last, ensure_parallelism, with_computed

_FILE_KEYS = ["file_name", "list_name"]
_MAX_PUSHDOWN_FILES = 200


@built_once
def list_of_file() -> Column:
    """Return the list matching ``file_name``, or null if none does or the format is unsupported."""
    file_name = F.col("file_name")
    extension = F.substring_index(file_name, ".", -1)
    stem = fold_name(F.left(file_name, F.length(file_name) - F.length(extension)))

    def match_list_name(normalized: Column) -> Column:
        matches = {
            spec.name: normalized.contains(spec.name.lower().replace("_", ""))
            for spec in LISTS
        }
        return first_matching_label(**matches)

    return F.when(
        F.lower(extension).isin("json", "csv", "xlsx"), let(stem, match_list_name)
    )


def parse(rows: DataFrame, lists: Sequence[MailboxList]) -> DataFrame:
    """Replace ``cells`` with the typed fields of each row's ``list_name``, and add ``fault``.

    Every field in ``lists`` gets a column, which is null where the row's list lacks that field.
    ``fault`` names an empty required field or an unparseable date, timestamp or number. It is '' for
    a valid row and null for a row that holds no record.
    """
    fields = list(dict.fromkeys(field for spec in lists for field in spec.aliases))
    headers, values, fault = _parsing_expressions()
    parsed = (
        with_computed(rows, "_headings", headers)
        .withColumn("_values", values)
        .withColumn("fault", fault)
        .selectExpr(
            "*", *[f"{_field_value_sql(f)}.{_field_type(f)} AS {f}" for f in fields]
        )
    )
    for field, value in _fallbacks().items():
        if field in fields:
            parsed = parsed.withColumn(field, value)
    return parsed.selectExpr("row_id", *_FILE_KEYS, "fault", *fields)


def _field_type(field: str) -> str:
    if field.endswith(("_count", "_change")):
        return "number"
    if field.endswith(("_date", "_start", "_end")):
        return "day"
    return "time" if field.endswith("_at") else "text"


def _field_value_sql(field: str) -> str:
    matching_lists = [spec for spec in LISTS if field in spec.aliases]
    positions = ", ".join(
        f"'{spec.name}', {list(spec.aliases).index(field)}" for spec in matching_lists
    )
    return f"get(_values, map({positions})[list_name])"


@built_once
def _parsing_expressions() -> tuple[Column, Column, Column]:
    """Build the normalized ``_headings``, ``_values`` and ``fault`` expressions, in dependency order.

    They iterate over the fields of the row's list, which keeps the query plan small and avoids
    evaluating the fields of other lists.
    """
    list_schemas = {
        spec.name: [
            {
                "name": f,
                "type": _field_type(f),
                "is_required": f in spec.required,
                "aliases": aliases,
            }
            for f, aliases in spec.aliases.items()
        ]
        for spec in LISTS
    }
    field_schema = "struct<name: string, type: string, is_required: boolean, aliases: array<string>>"
    fields = complex_literal(list_schemas, f"map<string, array<{field_schema}>>")[
        F.col("list_name")
    ]
    # Reverse the headers so that the last cell is used when a header is duplicated.
    headers = F.array_join(F.reverse(F.transform("cells.heading", fold_name)), ",", "")
    values = F.zip_with(fields, F.transform(fields, _field_text), _parse_field)
    fault = F.coalesce(
        F.array_min(F.zip_with(fields, "_values", _field_fault)), F.lit("")
    )
    return headers, values, F.when(F.isnotnull("cells"), fault)


def _field_text(field: Column) -> Column:
    """Return the cleaned cell for the field's first alias present in the row, even if it is blank."""
    offset_from_end = F.aggregate(
        field["aliases"],
        F.lit(0),
        lambda acc, alias: F.when(acc > 0, acc).otherwise(
            F.find_in_set(alias, "_headings")
        ),
    )
    return clean_cell(F.get("cells", F.size("cells") - offset_from_end)["cell_text"])


def _field_fault(field: Column, value: Column) -> Column:
    is_unparsed = (
        value["number"].isNull() & value["time"].isNull() & value["day"].isNull()
    )
    prefix = F.when(value["text"] == "", F.when(field["is_required"], "missing ")).when(
        (field["type"] != "text") & is_unparsed, "unreadable "
    )
    return F.concat(prefix, field["name"])


def _parse_field(field: Column, text: Column) -> Column:
    field_type = field["type"]
    timestamp = to_utc_time(text)
    number = F.when(text == "", 0).otherwise(to_whole_number(text))
    return F.struct(
        text.alias("text"),
        F.when(field_type == "number", number).alias("number"),
        F.when(field_type == "time", timestamp).alias("time"),
        F.when(field_type == "day", timestamp.cast("date")).alias("day"),
    )


@built_once
def _fallbacks() -> dict[str, Column]:
    """Return the fallback expressions for empty fields, in dependency order."""
    received_at, actioned_at = (
        format_canonical_timestamp(
            F.col(field), F.expr(f"{_field_value_sql(field)}.text")
        )
        for field in ("received_at", "actioned_at")
    )
    email_payload = to_canonical_json(
        received_at=received_at,
        sender_email=F.col("sender_email"),
        subject=F.col("subject"),
    )
    action_payload = F.concat_ws("|", "email_key", actioned_at, "action_type")
    modified_at = truncate_to_seconds(F.col("modified_at"))
    return {
        "source_updated_at": F.coalesce("source_updated_at", modified_at),
        "email_key": build_stable_key(F.col("email_key"), "email_", email_payload),
        "action_key": build_stable_key(F.col("action_key"), "action_", action_payload),
    }


def parse_all(snapshot_rows: DataFrame) -> DataFrame:
    """Parse every row using the schema of the list that its file belongs to, if any."""
    return parse(_with_list_name(ensure_parallelism(snapshot_rows, "row_id")), LISTS)


def parse_lists(snapshot_rows: DataFrame, lists: Sequence[MailboxList]) -> DataFrame:
    """Parse the rows of ``lists``. If few files match, push a file name filter down to the scan."""
    is_requested = F.col("list_name").isin([spec.name for spec in lists])
    files = _with_list_name(snapshot_rows.select("file_name").distinct()).filter(
        is_requested
    )
    file_names = [file.file_name for file in files.take(_MAX_PUSHDOWN_FILES + 1)]
    if len(file_names) <= _MAX_PUSHDOWN_FILES:
        snapshot_rows = snapshot_rows.filter(F.col("file_name").isin(file_names))
    return parse(
        _with_list_name(ensure_parallelism(snapshot_rows, "row_id")).filter(
            is_requested
        ),
        lists,
    )


def _with_list_name(rows: DataFrame) -> DataFrame:
    return with_computed(rows, "list_name", list_of_file())


def get_bad_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its alphabetically first fault."""
    # A filter on the parsed column itself would be pushed down and parse every row again.
    rows = with_computed(
        parsed.select("row_id", *_FILE_KEYS, "fault"), "fault", F.col("fault")
    )
    return rows.filter(F.col("fault") != "")


def count_file_records(parsed: DataFrame) -> DataFrame:
    """Count ``records`` per file and fault. Partial counts for a file can be unioned."""
    return parsed.groupBy(*_FILE_KEYS, "fault").agg(F.count("fault").alias("records"))


def merge_record_counts(record_counts: DataFrame) -> DataFrame:
    """Sum unioned partial counts into one row per file and fault."""
    return record_counts.groupBy(*_FILE_KEYS, "fault").agg(
        F.sum("records").alias("records")
    )


def _file_totals(record_counts: DataFrame) -> DataFrame:
    bad_count = F.when(F.col("fault") != "", F.col("records"))
    return record_counts.groupBy(*_FILE_KEYS).agg(
        F.sum("records").alias("rows_read"), sum_or_zero(bad_count).alias("bad_rows")
    )


def get_file_status(
    record_counts: DataFrame, current_file_by_list: Mapping[str, str]
) -> DataFrame:
    """Return each file's status, given the current file of each list."""
    status = first_matching_label(
        skipped=F.isnull("list_name"),
        rejected=F.col("bad_rows") > 0,
        current=F.col("file_name").isin(list(current_file_by_list.values())),
        otherwise="superseded",
    )
    return _file_totals(record_counts).select(
        *_FILE_KEYS, status.alias("status"), "rows_read", "bad_rows"
    )


def get_rejected_files(record_counts: DataFrame) -> DataFrame:
    """Return the files that have bad rows, with the bad row count and distinct faults of each."""
    reason = F.array_join(F.sort_array(F.collect_set("fault")), ", ").alias("reason")
    fault_counts = record_counts.filter(F.col("fault") != "")
    return fault_counts.groupBy(*_FILE_KEYS).agg(
        F.sum("records").alias("bad_rows"), reason
    )


def current_files(record_counts: DataFrame) -> dict[str, str]:
    """Return each list's current file, if any: the last by name among files with no bad rows."""
    latest_exprs = [
        f"max(if(list_name = '{spec.name}', file_name, NULL)) {spec.name}"
        for spec in LISTS
    ]
    latest = (
        _file_totals(record_counts)
        .filter("bad_rows = 0")
        .selectExpr(*latest_exprs)
        .first()
        .asDict()
    )
    return {
        list_name: file_name for list_name, file_name in latest.items() if file_name
    }


def get_file_records(parsed: DataFrame, files: Iterable[str]) -> DataFrame:
    """Return the records of the given valid files, including duplicates."""
    return parsed.filter(F.col("file_name").isin(list(files)) & F.isnotnull("fault"))


def deduplicate_records(records: DataFrame, lists: Sequence[MailboxList]) -> DataFrame:
    """Deduplicate by list and key, keeping the last record in file order."""
    key_cases = [
        f"WHEN '{spec.name}' THEN concat_ws(' ', {', '.join(spec.key)})"
        for spec in lists
    ]
    keyed = records.withColumn(
        "_key", F.expr(f"CASE list_name {' '.join(key_cases)} END")
    )
    return keep_last(keyed, ["list_name", "_key"], "row_id").drop("_key")


def build_list_table(
    parsed: DataFrame, mailbox_list: MailboxList, files: Mapping[str, str]
) -> DataFrame:
    """Build a list's table from its file in ``files``. The table is empty if it has no file."""
    records = get_file_records(parsed, [files.get(mailbox_list.name)])
    projected = records.selectExpr("row_id", *mailbox_list.aliases)
    deduplicated = keep_last(projected, mailbox_list.key, "row_id")
    if "supplier_key" in mailbox_list.columns:
        deduplicated = deduplicated.withColumn("supplier_key", supplier_key())
    return deduplicated.selectExpr(*mailbox_list.columns)
