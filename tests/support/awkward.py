"""Random input tables drawn from a few edge-case values, so keys collide and rules interact.

All data is synthetic, including the deliberately malformed text and the addresses.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyworks.domain import EXPORT_FIELDS, EXPORT_HEADINGS, SYSTEMS, WORK_TYPES
from tallyworks.mailbox_lists import LISTS, MailboxList
from tests.support.tables import EXTRACTION_DATE, FRI, NOON, Record

NBSP = "\N{NO-BREAK SPACE}"
MEMBERS = [
    "Ada",
    "Bo",
    "Cy",
    "Öz",
    "ada",
    "Unassigned",
    "\N{PAPERCLIP}",
    "\N{FULLWIDTH TILDE}",
]
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "nan",
        "None",
        "Café Noir",
        "CAFÉ",
        "a\r\nb",
        'say "hi", \\ok',
        "\x07\x1f",
        "x\x7f",
    ),
    *(
        "Ã©",
        "\N{REPLACEMENT CHARACTER}",
        "ap@acme.example",
        "zq-1",
        "Van-to rix",
        "OMBREL KEST",
    ),
    *(
        "http://localhost/x",
        "HTTPS://far.example",
        "123e4567-e89b-42d3-a456-426614174000",
    ),
    *(
        " UP-1",
        "QuorVex Ltd",
        f"{NBSP}BULKLOAD\t",
        "\N{PAPERCLIP}\\u00e9",
        "x" * 70 + " y",
    ),
    " " * 3000 + 'long "text".0 ' * 1000 + "ledger-vault",
]
_WEEKS = [
    FRI,
    FRI - timedelta(days=7),
    FRI - timedelta(days=14),
    FRI + timedelta(days=3),
]
_DOCUMENT_TYPES = ["KR", "KR", "1H", "1H", "KG", "RE", "kr", "1H ", ""]
_COUNTRIES = ["Ostrevia", "Ostrevia", "South", "Other", ""]
_ABSENCE_TYPES = ["Holiday", "Sickness", "Other", "Half Day"]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate edge-case rows for all tables except ``raw_files``."""
    generator = _EdgeCaseGenerator(seed)
    row_counts = {
        "invoices": 900,
        "erp_rows": 900,
        "sheet_rows": 260,
        "absences": 90,
        "credit_overrides": 220,
        "change_files": 320,
        "open_emails": 40,
        "email_actions": 300,
    }
    tables = {
        table: [getattr(generator, table)(n) for n in range(count)]
        for table, count in row_counts.items()
    }
    return tables | {
        "team_members": [generator.team_member(name) for name in MEMBERS],
        "companies": [
            {
                "company_code": "1000",
                "country": "Ostrevia",
                "upload_rules": [("7", None), None],
            },
            {
                "company_code": "K2",
                "country": "South",
                "upload_rules": [("8", "UP-"), ("8", "U")],
            },
            {
                "company_code": "3",
                "country": "Other",
                "upload_rules": [("07", ""), (None, None)],
            },
            {"company_code": "4", "country": "South", "upload_rules": None},
        ],
        "snapshot_rows": generator.snapshot_rows(),
    }


class _EdgeCaseGenerator(Random):
    def one(self, *values: object) -> object:
        return self.choice(values)

    def rarely(
        self, default: object, *edge_cases: object, chance: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < chance else default

    def day(self, start: date = FRI, span: int = 8) -> date:
        return start + timedelta(days=self.randrange(span))

    def moment(self) -> datetime:
        days = self.rarely(
            self.randrange(-12, 3), -50_000, -130, -122, -60, 9, chance=0.15
        )
        seconds = self.one(0, 0, 432, 431.999999, 43200, 86399.5)
        return datetime(2025, 8, 1) + timedelta(days=days, seconds=seconds)

    def typed_date(self, day: date) -> str:
        excel_serial = (day - date(1899, 12, 30)).days
        text = self.one(
            str(day), f"{day.day}/{day.month}/{day.year}", f" {excel_serial}{NBSP}"
        )
        return self.rarely(
            text, "31/2/2025", "2025-7-4", "", None, f"{day} 00:00:00", chance=0.04
        )

    def team_member(self, name: str) -> Record:
        logins = [(system, self.one("U1", "U2", "U3", "U4")) for system in SYSTEMS]
        return {
            "team_member": name,
            "is_former": self.random() < 0.2,
            "daily_target": self.one(None, 0, -1, 3, 7),
            "logins": self.rarely(
                logins, None, [], [None, ("UK", ""), (None, "U1")], chance=0.3
            ),
        }

    def invoices(self, row_index: int) -> Record:
        week = self.choice(_WEEKS)
        return {
            "invoice_id": (row_index * 7919) % 1009 - 100,
            "extraction_date": week + timedelta(days=self.one(7, 7, 7, 5)),
            "week_start": self.rarely(week, week + timedelta(days=7), chance=0.02),
            "week_end": self.rarely(
                week + timedelta(days=6), week + timedelta(days=4), chance=0.01
            ),
            "source_system": self.choice(SYSTEMS[:2]),
            "document_type": self.one(*_DOCUMENT_TYPES, None),
            "entry_date": self.day(week, 7),
            "posting_date": self.one(FRI, None),
            "team_member": self.one(*MEMBERS[:-1], "Ada", "Ada", "Gone", "", None),
            "original_team_member": self.rarely(None, "Bo", ""),
            "document_number": self.rarely(str(self.randrange(40)), None, ""),
            "vendor_name": self.one(*EDGE_CASE_TEXTS, None),
            "company_code": self.one("1000", "1000", "K2", "9", None),
            "country": self.one(*_COUNTRIES, None),
            "amount": self.rarely(Decimal(self.randrange(-50, 10)) / 4, None),
            "reference": self.one(*EDGE_CASE_TEXTS, None),
            "is_csv": self.rarely(self.one(0, 1, 2, 2), 3, -1, chance=0.03),
            "supplier_number": self.one("7", "07", "8", "", None),
            "is_reversal": self.rarely(0, 1, 2),
        }

    def erp_rows(self, _: int) -> Record:
        system = self.choice(SYSTEMS)
        extraction_date = EXTRACTION_DATE + timedelta(days=self.one(0, 0, 7, 10, 14))
        file_name = f"{system}_{extraction_date:%d_%m_%Y}.xlsx"
        posting_date = self.day(EXTRACTION_DATE - timedelta(days=9), 12)
        dates = [
            str(posting_date),
            f" {posting_date} 09:30:00",
            f"{posting_date}T09:30:00",
            "2025-02-30",
            "",
            None,
        ]
        ids = ["7", "7.0", f"{NBSP}8 ", "07", "nan", "None.0", "7.0.0", "", None]
        choices = {
            "document_type": _DOCUMENT_TYPES,
            "user_id": ["U1", " u2", f"U{NBSP}3", "U4", "U9", "U9", "nan", "NaN", None],
            "company_code": ["1000", "1000.0", "K2", "k2", "3", "4", None],
            "amount": [
                "-5",
                "+1.005",
                " 0.004",
                "1,5",
                "1e3",
                ".5",
                "9" * 17,
                "nan",
                None,
            ],
            "supplier_number": ids,
            "document_number": ids[:3],
            **dict.fromkeys(("entry_date", "posting_date", "document_date"), dates),
        }
        cells = [
            (
                EXPORT_HEADINGS[system].get(field),
                self.choice(choices.get(field, EDGE_CASE_TEXTS)),
            )
            for field in EXPORT_FIELDS
            for _ in range(self.rarely(1, 0, 2, chance=0.15))
        ]
        cells += self.rarely(
            [], [("Entry Date", str(posting_date))], [None], [("user name", "U1")]
        )
        return {
            "folder": self.rarely(
                "incoming", "archive/2025/07", "archive/a/b", "archive/x", chance=0.01
            ),
            "file_name": self.rarely(
                file_name,
                file_name.upper(),
                f"{file_name}\n",
                "UK_31_06_2025.xlsx",
                chance=0.03,
            ),
            "cells": self.rarely(self.sample(cells, len(cells)), [], chance=0.02),
        }

    def sheet_rows(self, row_index: int) -> Record:
        week = self.typed_date(self.choice(_WEEKS[:2]))
        member = self.rarely(self.choice(MEMBERS), "X")
        sheets = {
            "Absences": [
                week,
                member,
                self.typed_date(self.day()),
                self.one(*_ABSENCE_TYPES, "half day"),
            ],
            "Overrides": [
                week,
                self.rarely(
                    self.one("FULL WEEK", " full week", "Mon, Tue,,Mon", "Fri"),
                    "mon",
                    ",",
                    "Sat",
                ),
                self.rarely(self.one("1000", " K2"), "k2", None),
                self.rarely(self.one("ALL", "all", "Supplier"), "ANY", None),
                self.one("7", "07", "8", None),
                self.one(None, " ", *MEMBERS[:4], "Gone"),
                member,
                self.one(
                    None, "1", "2.9", "+3", "0.9", "-1", "all", "9" * 19, "9" * 18
                ),
            ],
        }
        sheet = self.one("Absences", "Overrides", "Overrides")
        cells = self.rarely(
            sheets[sheet], None, [], [" ", None], sheets[sheet][:3], [None] * 9 + ["n"]
        )
        return {"row_no": row_index + 1, "sheet": sheet, "cells": cells}

    def absences(self, _: int) -> Record:
        return {
            "week_start": self.one(FRI, *_WEEKS, None),
            "team_member": self.one(*MEMBERS, "Gone"),
            "absence_date": self.day(span=16),
            "absence_type": self.one(*_ABSENCE_TYPES, None),
            "origin": self.one("calendar", "calendar", "weekly_overrides", None),
            "deleted_at": self.rarely(None, NOON, chance=0.2),
        }

    def credit_overrides(self, _: int) -> Record:
        week = self.choice(_WEEKS[:2])
        return {
            "week_start": self.rarely(week, EXTRACTION_DATE),
            "credit_date": self.day(week - timedelta(days=1), 9),
            "from_member": self.rarely(self.choice(MEMBERS), "Gone"),
            "to_member": self.rarely(self.choice(MEMBERS), "Gone"),
            "credit_count": self.one(1, 1, 2, 3, 8, 2**62, 0, -2),
            "work_type": self.rarely(self.choice(WORK_TYPES), "Manual"),
            "country": self.one("", *_COUNTRIES),
            "document_type": self.one("", "", "KR", "1H", "KG"),
            "reason": self.choice(EDGE_CASE_TEXTS),
            "deleted_at": self.rarely(None, NOON),
        }

    def change_files(self, _: int) -> Record:
        file_type = self.one("calendar", "production_overrides")
        make_entry = (
            self.calendar_entry if file_type == "calendar" else self.credit_entry
        )
        body = {
            "version": self.rarely(1, "1", 2, 1.0, True),
            "app": self.rarely("payables-desk", None, "other", 5),
            "feature": self.rarely("production-credit-overrides", None, "other"),
            "created_at": self.rarely("2025-07-01T10:00:00Z", " ", 7),
            "created_by": self.rarely(" Ada", " ", None),
            "added": self.rarely(
                [make_entry() for _ in range(self.randrange(3))], None, "[]", {}, ["{}"]
            ),
            "deleted": self.rarely(
                [make_entry() for _ in range(self.randrange(2))], [None], [[]], 0
            ),
        }
        body = {key: value for key, value in body.items() if self.random() > 0.03}
        text = json.dumps(
            body, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        file_name = f"invoice_{file_type}_pending_2025-07-01-10-00-{self.randrange(40):02d}_a.json"
        return {
            "folder": self.one("pending", "processed"),
            "file_name": self.rarely(
                file_name,
                file_name.upper(),
                f"{file_name}.tmp",
                f"invoice_{file_type}_.json",
            ),
            "body_text": self.rarely(
                f" {text}\n", None, "", text[:-1], f"{text} x", f"[{text}]", "null"
            ),
        }

    def calendar_entry(self) -> Record:
        day = self.day(span=16)
        return {
            "member": self.rarely(self.choice(MEMBERS), " Bo ", "Gone", None),
            "date": self.one(
                str(day),
                str(day),
                self.typed_date(day),
                (day - date(1899, 12, 30)).days,
            ),
            "type": self.rarely(self.choice(_ABSENCE_TYPES), " Other", "other", None),
        }

    def credit_entry(self) -> Record:
        from_member, to_member = self.sample(MEMBERS, 2)
        return {
            "override_id": self.rarely(
                f" k{self.randrange(200, 240):04d}", "", None, chance=0.3
            ),
            "week_start": self.rarely(
                self.one(None, "", str(FRI)), "27/6/2025", chance=0.03
            ),
            "date": self.rarely(str(self.day()), "2025-02-30", 45835, chance=0.03),
            "from_member": from_member,
            "to_member": self.rarely(
                to_member, f"{to_member} ", f" {from_member}", "Gone"
            ),
            "count": self.rarely(self.one(1, 4, " 007"), 0, 2.5, True, "x", 10**19),
            "work_type": self.rarely(self.choice(WORK_TYPES), "CSV", "other"),
            "country": self.one(None, "", "", "South"),
            "company_code": self.rarely(self.one(None, "", "k2"), 1000, "9"),
            "document_type": self.one(None, "kr", "1H"),
            "reference": self.choice(EDGE_CASE_TEXTS),
        }

    def _email(self) -> Record:
        return {
            "received_at": self.moment(),
            "sender_email": self.one(
                " AP@Acme.Example. ", "a@b@c.example", "x@ .", "NaN", "Scan", ""
            ),
            "sender_name": self.one("", "NONE", "Acme Ltd", "İ", "---"),
            "subject": self.choice(EDGE_CASE_TEXTS),
            "source_updated_at": self.moment(),
        }

    def open_emails(self, row_index: int) -> Record:
        owner = self.one("", "New", *MEMBERS[:4])
        return self._email() | {"email_key": f"e{3 * row_index}", "owner_name": owner}

    def email_actions(self, row_index: int) -> Record:
        return self._email() | {
            "email_key": f"e{self.randrange(100)}",
            "actioned_at": self.moment(),
            "owner_name": self.rarely(self.one("", *MEMBERS), f"Temp {row_index % 7}"),
        }

    def snapshot_rows(self) -> list[Record]:
        rows = []
        for mailbox_list in LISTS:
            name_variant = mailbox_list.name.lower().replace("_", " ")
            # Every list has one valid file; any later file may be invalidated by a malformed cell.
            valid_file = f"{mailbox_list.name}_1.csv"
            later_files = [f"{mailbox_list.name}_2.JSON", f"{name_variant}.xlsx"]
            for file_name in (
                valid_file,
                *later_files,
                f"{name_variant}.txt",
                "contacts.csv",
            ):
                error_rate = 0 if file_name == valid_file else self.one(0, 0.02)
                for _ in range(self.one(12, 30)):
                    cells = self.rarely(
                        self.snapshot_cells(mailbox_list, error_rate), None
                    )
                    rows.append({"file_name": file_name, "cells": cells})
        shuffled = self.sample(rows, len(rows))
        return [
            row | {"modified_at": NOON + timedelta(seconds=0.75)} for row in shuffled
        ]

    def snapshot_cells(
        self, mailbox_list: MailboxList, error_rate: float
    ) -> list[tuple]:
        cells = [
            (
                self.one(alias, alias.upper(), "_".join(alias)),
                self.snapshot_cell(field, error_rate),
            )
            for field, aliases in mailbox_list.aliases.items()
            for alias in self.choices(
                aliases, k=self.one(1, 2, field in mailbox_list.required)
            )
        ]
        return self.sample(cells, len(cells))

    def snapshot_cell(self, field: str, error_rate: float) -> str | None:
        if field.endswith(("_count", "_change")):
            return self.rarely(
                self.one("3", " -2.9", "+0.5", "", "NaN", None),
                "1e3",
                chance=error_rate,
            )
        if field.endswith(("_at", "_date", "_start", "_end")):
            day = self.day(date(2025, 7, 30 if field == "week_end" else 26), 3)
            time_suffix = self.one(
                "", "T23:30-05:30", " 00:10:59.9999999+02:00", "T08:00:00Z", " 08:00"
            )
            text = self.one(
                f"{day}{time_suffix}",
                f"{day}{time_suffix}",
                f"{day.day}/{day.month}/2025 07:05",
            )
            is_optional = field.startswith(("source", "last", "oldest"))
            return self.rarely(
                self.one(text, "NaT") if is_optional else text,
                "2025",
                chance=error_rate,
            )
        if field.endswith("_key"):
            return self.one("", "none", f" k{self.randrange(9)}")
        return self.choice(
            EDGE_CASE_TEXTS[4:]
            if field in ("folder_path", "owner_name")
            else EDGE_CASE_TEXTS
        )
