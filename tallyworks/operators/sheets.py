"""Parse the manually maintained corrections workbook: reassignment rules and legacy absences.

Every non-blank row is returned with all its failed checks in ``errors``; '' means the row is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import ABSENCE_TYPES, ABSENCES_SHEET, FIRST_DATA_ROW, RULES_SHEET
from tallyworks.functions.dates import to_sheet_date
from tallyworks.functions.numbers import to_whole_number
from tallyworks.functions.text import format_failed_checks, trim, trim_to_null
from tallyworks.operators.lookups import flag_known

RULE_CELLS = (
    "week_start",
    "day_list",
    "company_code",
    "rule_scope",
    "supplier_number",
    "from_member",
    "to_member",
    "invoice_cap",
)
ABSENCE_CELLS = ("week_start", "team_member", "absence_date", "absence_type")

WHOLE_COMPANY, ONE_SUPPLIER = "ALL", "SUPPLIER"
_EVERY_DAY = "FULL WEEK"
_DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri"]


def is_valid() -> Column:
    """Return whether a validated row has no errors."""
    return F.col("errors") == ""


def parse_weekdays() -> Column:
    """Parse ``day_list`` into weekday numbers (Monday is 0), or null if the list is invalid."""
    day_names = F.array_remove(F.transform(F.split("day_list", ","), trim), "")
    day_numbers = F.transform(
        day_names, lambda name: F.array_position(F.lit(_DAY_NAMES), name) - 1
    )
    return (
        F.when(F.upper("day_list") == _EVERY_DAY, F.lit(list(range(7))))
        .when(F.array_min(day_numbers) >= 0, F.array_distinct(day_numbers))
        .cast("array<int>")
    )


def parse_reassignment_rules(
    sheet_rows: DataFrame,
    team_members: DataFrame,
    companies: DataFrame,
    first_row: int = FIRST_DATA_ROW[RULES_SHEET],
) -> DataFrame:
    """Parse and validate the rules that reassign envoy invoices from one member to another."""
    cap = to_whole_number(F.col("invoice_cap"))
    scope = F.col("rule_scope")
    rules = (
        _cells_to_columns(sheet_rows, RULES_SHEET, first_row, RULE_CELLS)
        .withColumns(
            {
                "week_start": to_sheet_date(F.col("week_start")),
                "rule_scope": F.upper(scope),
                "invoice_cap": F.when(cap > 0, cap),
            }
        )
        .transform(flag_known, "to_member", team_members, "to_known")
        .transform(flag_known, "from_member", team_members, "from_known")
        .transform(flag_known, "company_code", companies, "company_known")
    )
    errors = format_failed_checks(
        week=F.isnull("week_start"),
        to_member=~F.col("to_known"),
        company=~F.col("company_known"),
        scope=scope.isNull() | ~scope.isin(WHOLE_COMPANY, ONE_SUPPLIER),
        supplier=(scope == ONE_SUPPLIER) & F.isnull("supplier_number"),
        days=parse_weekdays().isNull(),
        from_member=F.isnotnull("from_member") & ~F.col("from_known"),
    )
    return rules.select("row_no", *RULE_CELLS, errors.alias("errors"))


def parse_absence_rows(
    sheet_rows: DataFrame,
    team_members: DataFrame,
    first_row: int = FIRST_DATA_ROW[ABSENCES_SHEET],
) -> DataFrame:
    """Parse and validate absences. ``week_start`` is used as entered, even if it is not a Friday."""
    absences = (
        _cells_to_columns(sheet_rows, ABSENCES_SHEET, first_row, ABSENCE_CELLS)
        .withColumns(
            {c: to_sheet_date(F.col(c)) for c in ("week_start", "absence_date")}
        )
        .transform(flag_known, "team_member", team_members, "member_known")
    )
    absence_type = F.col("absence_type")
    errors = format_failed_checks(
        week=F.isnull("week_start"),
        member=~F.col("member_known"),
        date=F.isnull("absence_date"),
        type=absence_type.isNull() | ~absence_type.isin(*ABSENCE_TYPES),
    )
    return absences.select("row_no", *ABSENCE_CELLS, errors.alias("errors"))


def _cells_to_columns(
    rows: DataFrame, sheet: str, first_row: int, columns: Sequence[str]
) -> DataFrame:
    is_data_row = (F.col("sheet") == sheet) & (F.col("row_no") >= first_row)
    has_text = trim(F.array_join("cells", "")) != ""
    cells = [
        trim_to_null(F.get("cells", i)).alias(name) for i, name in enumerate(columns)
    ]
    return rows.filter(is_data_row & has_text).select("row_no", *cells)
