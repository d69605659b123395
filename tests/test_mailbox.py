"""Tests for mailbox snapshots and the SLA report."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tallyworks import plans
from tests.support.checks import lookup, rows

MONDAY = date(2025, 7, 28)
FRIDAY = date(2025, 8, 1)


def july_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 7, day, hour)


def test_throughput_falls_back_to_owner_history_then_team_average(spark, tables):
    def make_action(owner: str, email_key: str, day: int) -> dict:
        return {
            "owner_name": owner,
            "email_key": email_key,
            "received_at": july_datetime(1),
            "actioned_at": july_datetime(day),
        }

    data = tables(
        open_emails=[{"owner_name": owner} for owner in ("Bo", "Bo", "Bo", "Bo", "")],
        email_actions=[
            *[
                make_action("Ada", "a", 29),
                make_action("Bo", "b", 7),
                make_action("Bo", "c", 13),
            ],
            *[make_action("Bo", "b", 14), make_action("Bo", "b", 15)],
        ],
    )
    summary = plans.sla_owner_summary(spark, data)
    assert rows(summary, "sort_no", "owner_name", "throughput", "people_needed") == [
        (1, "Bo", Decimal("1.50"), 3),
        (2, "Unassigned", Decimal("0.33"), 3),
        (3, "Ada", Decimal("1.00"), 0),
    ]
