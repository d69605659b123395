"""Validate the dashboard's JSON change files at file level and flatten them into events.

``read_calendar_files`` and ``read_credit_files`` return validated rows: one per entry, or one for a
file without entries, each with its file's ``verdict``. Verdicts and events both derive from these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import ABSENCE_TYPES, WORK_TYPES
from tallyworks.functions import strict_json as js
from tallyworks.functions.dates import (
    FRIDAY,
    to_iso_date,
    to_sheet_date,
    to_utc_time,
    week_start_date,
)
from tallyworks.functions.keys import to_canonical_json, build_stable_key
from tallyworks.functions.text import (
    first_matching_label,
    default_if_empty,
    trim_to_empty,
    anchor_pattern,
)
from tallyworks.functions.values import built_once
from tallyworks.operators.frames import ensure_parallelism
from tallyworks.operators.lookups import flag_known, join_lookup

CALENDAR, CREDIT = "calendar", "credit"
ACCEPTED = "accepted"
ADD, DELETE = "add", "delete"

# File name prefixes and header identifiers written by the dashboard.
NAME_PREFIX = {CALENDAR: "invoice_calendar_", CREDIT: "invoice_production_overrides_"}
APP = "payables-desk"
CREDIT_FEATURE = "production-credit-overrides"

CALENDAR_FIELDS = ("member", "date", "type")
OPTIONAL_CREDIT_FIELDS = (
    "country",
    "company_code",
    "document_type",
    "reference",
    "reason",
)
CREDIT_FIELDS = (
    "override_id",
    "week_start",
    "date",
    "from_member",
    "to_member",
    "count",
    "work_type",
    *OPTIONAL_CREDIT_FIELDS,
)

EVENT_COLUMNS = ["file_id", "op", "entry_no", "file_name"]
ABSENCE_VALUES = ["team_member", "absence_date", "week_start", "absence_type"]
OVERRIDE_VALUES = [
    "week_start",
    "credit_date",
    "from_member",
    "to_member",
    "credit_count",
    "work_type",
    *OPTIONAL_CREDIT_FIELDS,
]

_SECTIONS = ("added", "deleted")
_HEADER_FIELDS = ("version", "app", "feature", "created_at", "created_by", *_SECTIONS)


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Add the marked JSON ``body``, its ``header`` fields, and the added and deleted arrays."""
    return (
        files.withColumn("body", _marked_body())
        .withColumn("header", js.extract_fields(F.col("body"), _HEADER_FIELDS))
        .withColumns({name: js.elements(F.col(f"header.{name}")) for name in _SECTIONS})
    )


@built_once
def _marked_body() -> Column:
    return js.mark(F.col("body_text"))


def read_calendar_files(files: DataFrame, team_members: DataFrame) -> DataFrame:
    """Parse and validate the entries of the calendar files."""
    is_add = F.col("op") == ADD
    absence_date = F.col("absence_date")
    entries = (
        _entries(files, CALENDAR, CALENDAR_FIELDS)
        .withColumnRenamed("member", "team_member")
        .withColumn("absence_date", to_sheet_date(F.col("date")))
        .withColumn("week_start", week_start_date(FRIDAY, absence_date))
        .withColumn("absence_type", F.when(is_add, F.col("type")))
        .transform(flag_known, "team_member", team_members, "is_known")
    )
    is_valid = (
        F.col("is_known")
        & absence_date.isNotNull()
        & (~is_add | F.col("type").isin(*ABSENCE_TYPES))
    )
    return _with_verdicts(entries, is_valid, ABSENCE_VALUES)


def read_credit_files(
    files: DataFrame, team_members: DataFrame, companies: DataFrame
) -> DataFrame:
    """Parse, normalise and validate credit override entries, and assign them stable IDs."""
    is_add = F.col("op") == ADD
    credit_date = F.col("credit_date")
    country = F.col("country")
    raw_week = F.col("week_start")
    raw_count = F.col("count")
    count = F.when(
        raw_count.rlike(anchor_pattern(r"\d+")), raw_count.try_cast("bigint")
    )
    count = count.otherwise(js.as_number(F.col("entry.count")).try_cast("bigint"))
    week = F.when(raw_week == "", week_start_date(FRIDAY, credit_date)).otherwise(
        to_iso_date(raw_week)
    )
    company_countries = companies.selectExpr("company_code", "country AS seat")
    entries = (
        _entries(files, CREDIT, CREDIT_FIELDS)
        .withColumn("credit_date", to_iso_date(F.col("date")))
        .withColumns(
            {
                "week_start": week,
                "credit_count": count,
                "work_type": F.lower("work_type"),
                "company_code": F.upper("company_code"),
                "document_type": F.upper("document_type"),
            }
        )
        .transform(flag_known, "from_member", team_members, "from_known")
        .transform(flag_known, "to_member", team_members, "to_known")
        .transform(join_lookup, company_countries, ["company_code"], "left")
    )
    has_company = F.col("company_code") != ""
    company_country = F.col("seat")
    is_valid_add = (
        credit_date.isNotNull()
        & F.isnotnull("week_start")
        & F.expr(
            "from_known AND to_known AND from_member != to_member AND credit_count > 0"
        )
        & F.col("work_type").isin(*WORK_TYPES)
        & (
            ~has_company
            | (
                company_country.isNotNull()
                & ((country == "") | (country == company_country))
            )
        )
    )
    entries = entries.withColumns(
        {
            "is_sound": F.when(is_add, is_valid_add).otherwise(
                F.col("override_id") != ""
            ),
            "country": F.when(has_company, company_country).otherwise(country),
        }
    ).withColumns({name: F.when(is_add, F.col(name)) for name in OVERRIDE_VALUES})
    validated = _with_verdicts(
        entries, F.col("is_sound"), ["override_id", *OVERRIDE_VALUES]
    )
    return validated.withColumn("override_id", _override_id())


@built_once
def _override_id() -> Column:
    text_fields = (
        "company_code",
        "country",
        "document_type",
        "from_member",
        "reference",
        "to_member",
    )
    content = to_canonical_json(
        count=F.col("credit_count"),
        date=F.col("credit_date").cast("string"),
        **{name: F.col(name) for name in (*text_fields, "work_type")},
    )
    return build_stable_key(F.col("override_id"), "prod_", content)


def _entries(files: DataFrame, kind: str, fields: Sequence[str]) -> DataFrame:
    """Explode files into one row per entry, with trimmed string fields and any file-level error."""
    file_name = F.col("file_name")
    matching_files = files.filter(
        file_name.startswith(NAME_PREFIX[kind]) & file_name.endswith(".json")
    )
    values = F.expr(f"array({', '.join(f'entry.{field}' for field in fields)})")
    return (
        parse_envelopes(ensure_parallelism(matching_files, "file_id"))
        .withColumns(_file_metadata_columns(kind))
        .selectExpr(
            "file_id",
            "file_name",
            *_file_metadata_columns(kind),
            "posexplode_outer(concat(added, deleted)) AS (position, entry)",
        )
        .withColumn("entry", js.extract_fields(F.col("entry"), fields))
        .withColumn("texts", F.transform(values, _field_text))
        .selectExpr(
            "*",
            f"if(position < adds, '{ADD}', '{DELETE}') AS op",
            "if(position < adds, position, position - adds) + 1 AS entry_no",
            *[f"texts[{index}] AS {field}" for index, field in enumerate(fields)],
        )
    )


def _trimmed_text(value: Column) -> Column:
    return trim_to_empty(js.as_text(value))


def _field_text(value: Column) -> Column:
    """Convert an entry field to trimmed text. A numeric zero means the field was left empty."""
    return F.when(js.as_number(value) == 0, "").otherwise(_trimmed_text(value))


@built_once
def _file_metadata_columns(kind: str) -> dict[str, Column]:
    created_at, created_by = (
        _trimmed_text(F.col(f"header.created_{suffix}")) for suffix in ("at", "by")
    )
    return {
        "kind": F.lit(kind),
        "fault": _envelope_error(kind),
        "created_at": F.coalesce(to_utc_time(created_at), "landed_at"),
        "created_by": default_if_empty(created_by, "unknown"),
        "adds": F.size("added"),
    }


def _envelope_error(kind: str) -> Column:
    body, header = F.col("body"), F.col("header")

    def has_unexpected_value(name: str, expected: str) -> Column:
        return header[name].isNotNull() & ~js.is_one_of(header[name], expected)

    def is_invalid_section(name: str) -> Column:
        return ~js.is_array(header[name]) & js.has_field(body, name)

    return first_matching_label(
        bad_json=body.isNull(),
        not_object=~js.is_object(body),
        wrong_app=has_unexpected_value("app", APP),
        wrong_feature=F.lit(kind == CREDIT)
        & has_unexpected_value("feature", CREDIT_FEATURE),
        bad_section=is_invalid_section("added") | is_invalid_section("deleted"),
        empty=F.size("added") + F.size("deleted") == 0,
    )


def _with_verdicts(
    entries: DataFrame, is_valid: Column, value_columns: Sequence[str]
) -> DataFrame:
    # Each file is a single input row, so partitioning by file creates no hot key at any file count.
    all_valid = F.bool_and(is_valid.eqNullSafe(True)).over(
        Window.partitionBy("file_id")
    )
    verdict = F.coalesce("fault", F.when(all_valid, ACCEPTED).otherwise("bad_entry"))
    return entries.withColumn("verdict", verdict).selectExpr(
        *EVENT_COLUMNS,
        "kind",
        "verdict",
        "position",
        "created_at",
        "created_by",
        *value_columns,
    )


def get_file_verdicts(validated: DataFrame) -> DataFrame:
    """Return one row per file with its kind and verdict: 'accepted' or the rejection reason."""
    return validated.filter("position IS NULL OR position = 0").select(
        "file_id", "kind", "verdict"
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the entries of the accepted files."""
    return validated.filter(F.col("verdict") == ACCEPTED)


def get_rejected_files(verdicts: DataFrame, files: DataFrame) -> DataFrame:
    """Return the full record of each rejected file, with its verdict."""
    return files.join(verdicts.filter(F.col("verdict") != ACCEPTED), "file_id")


def count_files_and_entries(validated: DataFrame) -> DataFrame:
    """Count processed and rejected files, and added and deleted entries, in a single row."""
    is_accepted = F.col("verdict") == ACCEPTED
    is_first_row = F.zeroifnull("position") == 0
    return validated.agg(
        F.count_if(is_first_row & is_accepted).alias("files_processed"),
        F.count_if(is_first_row & ~is_accepted).alias("files_rejected"),
        F.count_if(is_accepted & (F.col("op") == ADD)).alias("entries_added"),
        F.count_if(is_accepted & (F.col("op") == DELETE)).alias("entries_deleted"),
    )


def count_unapplied(flagged_events: DataFrame) -> DataFrame:
    """Count each file's adds, deletes, and events where ``is_applied`` is false."""
    unapplied_count = F.count_if(~F.col("is_applied"))
    return flagged_events.groupBy("file_id", "kind").agg(
        F.count_if(F.col("op") == ADD).alias("add_count"),
        F.count_if(F.col("op") == DELETE).alias("delete_count"),
        unapplied_count.alias("unapplied_count"),
        (unapplied_count > 0).alias("needs_apply"),
    )


def change_rank() -> Column:
    """Return the event sort key: file, deletes before adds, then position. Ignores arrival time."""
    return F.struct(
        "file_name", "file_id", (F.col("op") == ADD).alias("is_add"), "entry_no"
    )
