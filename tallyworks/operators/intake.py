"""Strict validation of change requests before they are queued.

Unlike the later validation of queued files, this needs no roster and does no normalization:
headers are required, values must have the correct JSON type, and nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import ABSENCE_TYPES, WORK_TYPES
from tallyworks.functions import strict_json as js
from tallyworks.functions.text import first_matching_label, trim, anchor_pattern
from tallyworks.operators import change_files as changes
from tallyworks.operators.change_files import CALENDAR, CALENDAR_FIELDS, CREDIT_FIELDS
from tallyworks.operators.frames import ensure_parallelism

MAX_BODY_BYTES = 1_000_000

_NAME_SUFFIX_PATTERN = r"pending_\d{4}(?:-\d\d){5}_[A-Za-z0-9._-]+\.json"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``kind`` and ``verdict`` (the first failed check, or 'accepted')."""
    name, header = F.col("file_name"), F.col("header")
    kinds = {
        k: name.rlike(anchor_pattern(prefix + _NAME_SUFFIX_PATTERN))
        for k, prefix in changes.NAME_PREFIX.items()
    }
    is_calendar = F.col("kind") == CALENDAR
    is_valid_calendar = _all("added", CALENDAR_FIELDS, _is_absence)
    is_valid_calendar &= _all("deleted", CALENDAR_FIELDS, _has_member_and_date)
    is_valid_credit = _all("added", CREDIT_FIELDS, _is_override)
    is_valid_credit &= _all(
        "deleted",
        ["override_id"],
        lambda entry: _is_non_blank_string(entry["override_id"]),
    )
    checks = {
        "name": F.isnotnull("kind"),
        "body": js.is_object(F.col("body"))
        & (F.octet_length("body_text") <= MAX_BODY_BYTES),
        "header": header["version"].isin("1", "1.0")
        & js.is_one_of(header["app"], changes.APP)
        & _is_non_blank_string(header["created_at"])
        & _is_non_blank_string(header["created_by"])
        & (is_calendar | js.is_one_of(header["feature"], changes.CREDIT_FEATURE)),
        "sections": js.is_array(header["added"]) & js.is_array(header["deleted"]),
        "entry": F.when(is_calendar, is_valid_calendar).otherwise(is_valid_credit),
    }
    failures = {check: ~passed.eqNullSafe(True) for check, passed in checks.items()}
    verdict = first_matching_label(otherwise=changes.ACCEPTED, **failures)
    return (
        changes.parse_envelopes(ensure_parallelism(requests, "file_id"))
        .withColumn("kind", first_matching_label(**kinds))
        .select(*requests.columns, "kind", verdict.alias("verdict"))
    )


def _all(
    section: str, fields: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    entries = F.transform(section, lambda entry: js.extract_fields(entry, fields))
    return F.forall(entries, predicate)


def _is_non_blank_string(value: Column) -> Column:
    return js.is_string(value) & (trim(js.as_text(value)) != "")


def _matches_date_format(value: Column) -> Column:
    return js.as_text(value).rlike(anchor_pattern(r"\d{4}-\d\d-\d\d"))


def _has_member_and_date(entry: Column) -> Column:
    return _is_non_blank_string(entry["member"]) & _matches_date_format(entry["date"])


def _is_absence(entry: Column) -> Column:
    return _has_member_and_date(entry) & js.is_one_of(entry["type"], *ABSENCE_TYPES)


def _is_override(entry: Column) -> Column:
    is_valid = (
        _matches_date_format(entry["date"])
        & _is_non_blank_string(entry["from_member"])
        & _is_non_blank_string(entry["to_member"])
        & (entry["from_member"] != entry["to_member"])
        & entry["count"].rlike(anchor_pattern(r"[1-9]\d*"))
        & js.is_one_of(entry["work_type"], *WORK_TYPES)
    )
    for field in changes.OPTIONAL_CREDIT_FIELDS:
        is_valid &= entry[field].isNull() | js.is_string(entry[field])
    return is_valid
