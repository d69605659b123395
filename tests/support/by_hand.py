"""Sequential pure-Python reference implementations of the order-dependent rules."""

from __future__ import annotations

from collections import Counter

from tallyworks.domain import WORK_TYPES
from tests.support.tables import Record


def reference_reassignments(invoices: list[Record], rules: list[Record]) -> list[tuple]:
    """Apply valid ``rules`` and return each invoice's ID, member, original member and last rule."""
    sorted_invoices = sorted(
        map(dict, invoices), key=lambda row: (row["entry_date"], row["invoice_id"])
    )
    for rule in sorted(rules, key=lambda row: row["row_no"]):
        matches = [row for row in sorted_invoices if _matches(rule, row)]
        for row in matches[: rule["invoice_cap"]]:
            if row["original_team_member"] is None:
                row["original_team_member"] = row["team_member"]
            row.update(team_member=rule["to_member"], last_rule=rule["row_no"])
    columns = ("invoice_id", "team_member", "original_team_member", "last_rule")
    return [tuple(map(row.get, columns)) for row in sorted_invoices]


def _matches(rule: Record, row: Record) -> bool:
    days = rule["day_list"]
    return (
        row["is_csv"] == 2
        and (row["week_start"], row["company_code"])
        == (rule["week_start"], rule["company_code"])
        and (days.upper() == "FULL WEEK" or f"{row['entry_date']:%a}" in days)
        and (
            rule["rule_scope"] == "ALL"
            or row["supplier_number"] == rule["supplier_number"]
        )
        and rule["from_member"] in (None, row["team_member"])
    )


def reference_transfers(
    invoices: list[Record], roster: set[str], overrides: list[Record]
) -> list[tuple]:
    """Apply non-deleted overrides, transferring one credit at a time.

    Return each applied override's ID, extraction date, and daily and weekly credits transferred.
    """
    sort_keys = ("credit_date", "from_member", "to_member", "override_id")
    active_overrides = sorted(
        (o for o in overrides if not o["deleted_at"]),
        key=lambda o: [*map(o.get, sort_keys)],
    )
    transfers = []
    for extraction_date in {row["extraction_date"] for row in invoices}:
        extraction_rows = [
            row for row in invoices if row["extraction_date"] == extraction_date
        ]
        week = min(row["week_start"] for row in extraction_rows)
        for work_type_code, work_type in enumerate(WORK_TYPES):
            rows = [row for row in extraction_rows if row["is_csv"] == work_type_code]
            counts = _count_credits(
                [row for row in rows if row["team_member"] in roster]
            )
            transfers += [
                (
                    override["override_id"],
                    extraction_date,
                    *_apply_override(counts, override, roster),
                )
                for override in active_overrides
                if rows
                and (override["week_start"], override["work_type"]) == (week, work_type)
            ]
    return transfers


def _count_credits(rows: list[Record]) -> Counter:
    return Counter(
        (period, row["team_member"], group_key)
        for row in rows
        for period in (row["entry_date"], "week")
        for group_key in (
            "total",
            ("country", row["country"] or "Other"),
            ("type", row["document_type"]),
        )
    )


def _apply_override(
    counts: Counter, override: Record, roster: set[str]
) -> tuple[int, int]:
    from_member, to_member, credit_date = (
        override[key] for key in ("from_member", "to_member", "credit_date")
    )
    document_type = override["document_type"] or (
        "1H" if override["work_type"] == "envoy" else ""
    )
    group_keys = [
        "total",
        *[
            key
            for key in (("country", override["country"]), ("type", document_type))
            if key[1]
        ],
    ]

    def get_available_credits(period: object) -> int:
        return min(counts[period, from_member, group_key] for group_key in group_keys)

    if not {from_member, to_member} <= roster:
        return 0, 0
    transfer_limit = max(
        0, min(override["credit_count"], get_available_credits("week"))
    )
    days = sorted({period for period, _, _ in counts} - {"week"})
    allocation_order = [d for d in days if d >= credit_date] + [
        d for d in days[::-1] if d < credit_date
    ]
    credit_days = [
        day for day in allocation_order for _ in range(get_available_credits(day))
    ][:transfer_limit]
    weekly_count = len(credit_days) or transfer_limit
    for period in credit_days + ["week"] * weekly_count:
        for group_key in group_keys:
            counts[period, from_member, group_key] -= 1
            counts[period, to_member, group_key] += 1
    return len(credit_days), weekly_count
