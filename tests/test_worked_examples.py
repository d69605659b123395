"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyworks import plans
from tests.support.checks import lookup, rows
from tests.support.tables import (
    EXTRACTION_DATE,
    FRI,
    MON,
    NOON,
    ROSTER,
    THU,
    TUE,
    credit_file,
    export_row,
    snapshot_row,
    write_tables,
)

WEEK = timedelta(days=7)
NEXT_EXTRACTION_DATE = EXTRACTION_DATE + WEEK
FIRST = (EXTRACTION_DATE, FRI, THU)
SECOND = (NEXT_EXTRACTION_DATE, EXTRACTION_DATE, THU + WEEK)
SECOND_WINDOW_FIELDS = dict(
    zip(("extraction_date", "week_start", "week_end"), SECOND, strict=True)
)
SECOND_WINDOW_FIELDS["entry_date"] = MON + WEEK


def july_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 7, day, hour)


def sha256_prefix(text: str, length: int) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:length]


def make_report_runner(spark, folder: Path, **tables: list[dict]):
    data = write_tables(folder, **tables)
    return lambda report_name, *columns: rows(
        getattr(plans, report_name)(spark, data), *columns
    )


@pytest.fixture(scope="module")
def office(spark, tmp_path_factory):
    """Return a report runner for two weeks of team activity.

    In the first week, Ada has three invoices and transfers one credit to Bo, who has one invoice.
    """
    invoices = [
        {"amount": Decimal("-10.50")},
        {"amount": Decimal("4.00"), "is_reversal": 1},
        {
            "entry_date": TUE,
            "is_csv": 1,
            "country": "",
            "document_type": "KG",
            "amount": None,
        },
        {"team_member": "Bo", "source_system": "UK", "is_csv": 2, "country": None},
        {"team_member": None, "document_type": None},
        *[SECOND_WINDOW_FIELDS | {"team_member": "Cy"}] * 2,
        SECOND_WINDOW_FIELDS,
    ]
    return make_report_runner(
        spark,
        tmp_path_factory.mktemp("office"),
        invoices=invoices,
        team_members=[
            ROSTER[0] | {"daily_target": 2},
            ROSTER[1],
            ROSTER[2] | {"is_former": True},
        ],
        credit_overrides=[
            {},
            {"from_member": "Cy", "credit_count": 3},
            {"to_member": "Gone"},
            {"week_start": FRI - WEEK},
            {"deleted_at": NOON},
        ],
        absences=[
            {},
            {"team_member": "Bo", "absence_type": "Half Day"},
            {"team_member": "Bo", "deleted_at": NOON},
            *[{"team_member": "Cy", "week_start": EXTRACTION_DATE}] * 6,
        ],
        email_actions=[
            {"owner_name": "Ada", "actioned_at": actioned_at, "email_key": key}
            for key, actioned_at in (
                ("a", july_datetime(1)),
                ("a", july_datetime(2)),
                ("b", july_datetime(3, 23)),
                ("b", july_datetime(4)),
            )
        ],
    )


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Return a report runner for three ERP export files.

    One file exercises every import stage, one is superseded, and one is ignored.
    """
    archive_fields = {"folder": "archive/2025/07"}
    reversal_fields = {
        "document_type": "1H",
        "amount": " 1.005",
        "company_code": "1000.0",
    }
    erp_rows = [
        export_row(
            **archive_fields,
            **reversal_fields,
            entry_date=f"{FRI} 09:30:00",
            document_number=" 007.0",
        ),
        export_row(
            **archive_fields, entry_date=MON, document_number="007", user_id=" b\xa0o"
        ),
        export_row(**archive_fields, entry_date=EXTRACTION_DATE, document_number="nan"),
        export_row(**archive_fields, entry_date="2025-02-30", amount="1,5"),
        export_row(**archive_fields, entry_date=MON, user_id="nan"),
        export_row(entry_date=MON),
        export_row(folder="desktop", entry_date=MON),
    ]
    folder = tmp_path_factory.mktemp("exports")
    return make_report_runner(
        spark,
        folder,
        erp_rows=erp_rows,
        invoices=[{}, {"entry_date": TUE}, SECOND_WINDOW_FIELDS],
    )


ARCHIVED_FILE = ("archive/2025/07", "SYS-B_04_07_2025.xlsx")
EXPECTED_IMPORT_REPORTS = {
    "import_window": [FIRST],
    "import_row_outcomes": [
        (*ARCHIVED_FILE, "duplicate", 1, 2),
        (*ARCHIVED_FILE, "loaded", 1, 1),
        (*ARCHIVED_FILE, "no_entry_date", 1, 4),
        (*ARCHIVED_FILE, "not_team", 1, 5),
        (*ARCHIVED_FILE, "outside_window", 1, 3),
        ("desktop", ARCHIVED_FILE[1], "ignored_file", 1, 7),
        ("incoming", ARCHIVED_FILE[1], "superseded_file", 1, 6),
    ],
    "batch_profile": [
        (EXTRACTION_DATE, "before_window", None, None, 4, 3, 0, 1, 1),
        (EXTRACTION_DATE, "member", "Ada", None, 1, 0, 0, 1, 1),
        (EXTRACTION_DATE, "member", "Bo", None, 1, 1, 0, 0, 0),
        (EXTRACTION_DATE, "member_country", "Ada", "North", 1, 0, 0, 1, 1),
        (EXTRACTION_DATE, "member_country", "Bo", "Other", 1, 1, 0, 0, 0),
        (EXTRACTION_DATE, "total", None, None, 2, 1, 0, 1, 1),
    ],
    "reconcile_imports": [
        (*FIRST, 1, 2, MON, TUE, "differs", True),
        (
            NEXT_EXTRACTION_DATE,
            None,
            None,
            None,
            1,
            MON + WEEK,
            MON + WEEK,
            "no_ledger",
            False,
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_IMPORT_REPORTS)
def test_import_reports(exports, name):
    assert exports(name) == EXPECTED_IMPORT_REPORTS[name]


def test_conformed_fields(exports):
    columns = (
        "row_id",
        "entry_date",
        "user_id",
        "document_number",
        "company_code",
        "amount",
    )
    assert exports("conform_sources", *columns) == [
        (1, FRI, "ADA", "007", "1000", Decimal("1.01")),
        (2, MON, "BO", "007", None, None),
        (3, EXTRACTION_DATE, "ADA", None, None, None),
        (4, None, "ADA", None, None, None),
        (5, MON, "", None, None, None),
    ]


@pytest.fixture(scope="module")
def mailbox(spark, tmp_path_factory):
    """Return a report runner for a sample mailbox.

    Email a was actioned and reopened, b is open, and c was closed by a second action.
    """

    def make_action(
        key: str, owner: str, received_at: datetime, actioned_at: datetime
    ) -> dict:
        timestamps = {"received_at": received_at, "actioned_at": actioned_at}
        return {"email_key": key, "owner_name": owner, **timestamps}

    weekly_file = "SLA_Weekly_Owner_Summary.csv"
    daily_file = "SLA_Folder_Summary_Daily_History.csv"
    day_first_timestamps = {"ReceivedAt": "1/7/2025", "ActionedAt": "2/7/2025 09:05"}
    current_week = {"WeekStart": "2025-07-28", "WeekEnd": "1/8/2025"}
    return make_report_runner(
        spark,
        tmp_path_factory.mktemp("mailbox"),
        open_emails=[
            {
                "email_key": "a",
                "received_at": july_datetime(27, 23),
                "sender_email": " X@y@Mill.Example. ",
            },
            {
                "email_key": "b",
                "received_at": july_datetime(28),
                "owner_name": "Ada",
                "sender_name": "NaN",
            }
            | {"subject": "2nd REMINDER!"},
        ],
        email_actions=[
            make_action("a", "", july_datetime(30), july_datetime(29)),
            make_action("c", "Bo", july_datetime(28), july_datetime(29)),
            make_action("c", "Ada", july_datetime(28), july_datetime(31, 3)),
        ],
        snapshot_rows=[
            snapshot_row(weekly_file, **current_week, Owner="Bo", NetChange="-2.9"),
            snapshot_row(weekly_file, **current_week, Owner="Ada", NetChange="7"),
            snapshot_row(
                weekly_file, WeekStart="2025-07-21", WeekEnd="2025-07-25", Owner="Ada"
            ),
            snapshot_row(daily_file, Date="2025-07-30", Folder="In", OpenCount="1"),
            snapshot_row(
                daily_file, Date="2025-07-31", Folder="In", Modified="2025-08-09"
            ),
            snapshot_row(
                daily_file, Date="2025-07-31", Folder="In", Modified="2025-08-02"
            ),
            snapshot_row("SLA_Folder_Audit_State.csv", Folder="In", OpenCount="many"),
            snapshot_row(
                "SLA_Email_Tracker.csv",
                ReceivedAt="2025-07-01T12:00+02:00",
                Subject="é",
            ),
            snapshot_row("SLA_Action_Log.csv", EmailKey="k", **day_first_timestamps),
        ],
    )


EXPECTED_MAILBOX_REPORTS = {
    "sla_backlog_aging": [("Ada", 4, False, 1), ("Unassigned", 5, True, 1)],
    "sla_resolution_time": [
        ("a", "k0001", "Unassigned", 0),
        ("c", "k0003", "Ada", Decimal("3.13")),
    ],
    "sla_weekly_flow": [(date(2025, 7, 28), date(2025, 8, 1), 3, 2, 1, 5)],
    "sla_daily_history": [
        (date(2025, 7, 30), "In", 2, "", 1, 0, 0),
        (date(2025, 7, 31), "In", 1, "", 0, 0, 0),
    ],
    "sla_freshness": [
        (*source_stats, datetime(2025, 8, 2))
        for source_stats in (
            ("SLA_Action_Log", 3, NOON),
            ("SLA_Email_Tracker", 2, NOON),
            ("SLA_Folder_Audit_State", 0, None),
            ("SLA_Folder_Summary_Daily_History", 2, datetime(2025, 8, 2)),
            ("SLA_Folder_Summary_FAST", 0, None),
            ("SLA_Weekly_Owner_Summary", 3, NOON),
        )
    ],
    "snapshot_faults": [
        (
            7,
            "SLA_Folder_Audit_State.csv",
            "SLA_Folder_Audit_State",
            "unreadable open_count",
        )
    ],
    "derive_supplier_keys": [
        *[
            ("action", f"k000{n}", f"unknown:{sha256_prefix('||', 16)}")
            for n in (1, 2, 3)
        ],
        ("open", "a", "mill.example"),
        ("open", "b", "name-subject:2nd-reminder"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_MAILBOX_REPORTS)
def test_mailbox_reports(mailbox, name):
    assert mailbox(name) == EXPECTED_MAILBOX_REPORTS[name]


def test_backlog_history(mailbox):
    history = mailbox("sla_backlog_history")
    assert len(history) == 2 * 123
    assert [
        (owner, day.day, *counts) for owner, day, *counts in history if any(counts)
    ] == [
        ("Ada", 28, 2, 0, 2, 0),
        ("Ada", 29, 0, 0, 2, 0),
        ("Ada", 30, 0, 0, 2, 0),
        ("Ada", 31, 0, 1, 1, 0),
        ("Ada", 1, 0, 0, 1, 0),
        ("Unassigned", 27, 1, 0, 1, 0),
        *[("Unassigned", day, 0, 0, 1, 0) for day in (28, 29, 30, 31)],
        ("Unassigned", 1, 0, 0, 1, 1),
    ]


def test_weekly_history(mailbox):
    history = mailbox("sla_weekly_history", "sort_no", "owner_name", "net_change")
    assert history == [(1, "Ada", 7), (2, "Bo", -2), (3, "Ada", 0)]


def test_open_email_search(mailbox):
    assert mailbox("sla_search_open", "sort_no", "email_key", "hit_count") == [
        (1, "b", 1)
    ]


def test_stable_keys(mailbox):
    hash_input = (
        r'{"received_at":"2025-07-01T10:00:00Z","sender_email":"","subject":"\u00e9"}'
    )
    assert mailbox("assign_stable_keys") == [
        (8, "SLA_Email_Tracker", f"email_{sha256_prefix(hash_input, 24)}", None),
        (
            9,
            "SLA_Action_Log",
            "k",
            f"action_{sha256_prefix('k|2025-07-02T09:05:00|', 24)}",
        ),
    ]


def test_text_hygiene_counts_each_cell_once_per_finding(spark, tables):
    # Synthetic addresses and deliberately corrupted text.
    vendor_names = [
        "Café 🙂\tclean\r\n http://localhost:80 http://127.0.0.1/",
        "CafÃ© and again Ã©",
        "lost \ufffd",
        "bell \x07 and \x7f",
        "a@b.example, c@d.example HTTPS://localhost.example",
        "123E4567-e89b-12d3-a456-426614174000",
        "f123e4567-e89b-12d3-a456-426614174000",
    ]
    data = tables(invoices=[{"vendor_name": name} for name in vendor_names])
    findings_df = plans.text_hygiene_scan(spark, data)
    expected_counts = Counter(
        "control del email guid mojibake mojibake replacement url".split()
    )
    assert rows(findings_df) == [
        ("invoices", "vendor_name", *item) for item in expected_counts.items()
    ]


def test_accepts_large_and_deeply_nested_json(spark, tables):
    values = ['"' + "x" * 21_000_000 + '"', "9" * 1101, "[" * 1100 + "]" * 1100]
    bodies = [
        f'{{"note": {value}, "deleted": [{{"override_id": "a"}}]}}' for value in values
    ]
    bodies.append(f'{{"note": {values[1]}, "added": null}}')
    data = tables(
        change_files=[credit_file("a") | {"body_text": body} for body in bodies],
        raw_files=[
            {"file_name": "a.json", "file_bytes": body.encode()} for body in bodies
        ],
    )
    verdicts = lookup(plans.quarantine_change_files(spark, data), "file_id", "verdict")
    assert verdicts == {1: "accepted", 2: "accepted", 3: "accepted", 4: "bad_section"}
    assert plans.file_hygiene_scan(spark, data).isEmpty()


def test_absence_deduplication_keeps_last_stored_record(spark, tables):
    data = tables(absences=[{}, {"absence_type": "Other"}, {"week_start": MON}])
    absences_df = plans.apply_calendar_changes(spark, data)
    assert rows(absences_df, "week_start", "absence_type") == [
        (FRI, "Other"),
        (MON, "Holiday"),
    ]


def test_purges_only_active_non_calendar_absences(spark, tables):
    legacy_absences = [
        {"origin": origin} for origin in (None, "weekly_overrides", "Calendar")
    ]
    data = tables(absences=[{}, *legacy_absences, {"origin": None, "deleted_at": NOON}])
    assert rows(plans.purge_legacy_absences(spark, data), "absence_id") == [(1,), (5,)]
