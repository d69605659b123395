"""Tests for applying change files and the absence sheet to their target tables."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime
from pathlib import Path

import pytest

from tallyworks import plans
from tallyworks.operators import absences
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import lookup, rows
from tests.support.tables import FRI, MON, NOON, TUE, WED, calendar_file, credit_file

MONDAY_ABSENCE = {"member": "Ada", "date": MON, "type": "Sickness"}
TRANSFER = {
    "date": MON,
    "from_member": "Ada",
    "to_member": "Bo",
    "count": 2,
    "work_type": "csv",
}
HEADER = {
    "version": 1,
    "app": "payables-desk",
    "created_at": "now",
    "created_by": "Ada",
}


def absence_row(*cells: object) -> dict:
    return {"sheet": "Absences", "cells": list(map(str, cells))}


def test_deletes_apply_before_inserts_and_across_all_weeks(spark, tables):
    tuesday = MONDAY_ABSENCE | {"date": TUE}
    wednesday = MONDAY_ABSENCE | {"date": WED}
    data_dir = tables(
        absences=[
            {"week_start": MON, "absence_date": day, "origin": None}
            for day in (MON, TUE)
        ],
        change_files=[
            calendar_file(
                "b",
                added=[MONDAY_ABSENCE, tuesday],
                deleted=[MONDAY_ABSENCE, wednesday],
            ),
            calendar_file("a", added=[wednesday]),
        ],
    )
    assert rows(plans.apply_calendar_changes(spark, data_dir)) == [
        ("Ada", MON, FRI, False, "Sickness", "calendar"),
        ("Ada", TUE, FRI, False, "Sickness", "calendar"),
        ("Ada", TUE, MON, False, "Holiday", None),
        ("Ada", WED, None, True, None, None),
    ]


def test_validation_uses_strict_json_and_keeps_last_duplicate_key(spark, tables, out):
    entry = json.dumps(MONDAY_ABSENCE, default=str)
    cases = {
        f'{{"app": "other", "app": null, "added": 1, "added": [{entry}]}}': "accepted",
        f'{{"\\u0061dded": [{{"member": 1, {entry[1:]}], "x": {{"k": 1, "k": 2}}}}': "accepted",
        f'{{"added": [{entry}], "added": null}}': "bad_section",
        json.dumps({"added": f"[{entry}]"}): "bad_section",
        json.dumps({"added": [entry]}): "bad_entry",
        f'{{"added": [{entry}], "version": NaN}}': "bad_json",
        f'{{"added": [{entry}],}}': "bad_json",
        f'{{"added": [{entry}]}}{{}}': "bad_json",
        '"{}"': "not_object",
        "{}": "empty",
    }
    data_dir = tables(
        change_files=[calendar_file("a") | {"body_text": body} for body in cases]
    )
    verdicts = lookup(
        plans.quarantine_change_files(spark, data_dir, out), "file_id", "verdict"
    )
    assert list(verdicts.values()) == list(cases.values())
    rejected = lookup(
        Warehouse(spark, out).read("rejected_calendar_files"), "body_text", "verdict"
    )
    assert rejected == {
        body: verdict for body, verdict in cases.items() if verdict != "accepted"
    }


def test_stores_override_with_derived_id_author_and_timestamp(spark, tables, out):
    audit_fields = {"created_by": " Cy ", "created_at": "2025-07-01T10:00:00+02:00"}
    data_dir = tables(
        change_files=[
            credit_file(
                "a",
                added=[TRANSFER | {"company_code": "k2", "reference": "é"}],
                **audit_fields,
            ),
            credit_file("b", deleted=[{"override_id": "never-added"}])
            | {"folder": "processed"},
            credit_file(
                "c",
                added=[TRANSFER, TRANSFER | {"company_code": "K2", "country": "North"}],
            ),
        ]
    )
    plans.apply_credit_changes(spark, data_dir, out)
    canonical_json = (
        '{"company_code":"K2","count":2,"country":"South","date":"2025-06-30","document_type":"",'
        '"from_member":"Ada","reference":"\\u00e9","to_member":"Bo","work_type":"csv"}'
    )
    expected_id = "prod_" + hashlib.sha256(canonical_json.encode()).hexdigest()[:24]
    warehouse = Warehouse(spark, out)
    overrides_df = warehouse.read("credit_overrides")
    assert rows(
        overrides_df, "override_id", "created_by", "created_at", "deleted_at"
    ) == [
        ("never-added", "unknown", NOON, NOON),
        (expected_id, "Cy", datetime(2025, 7, 1, 8), None),
    ]
    assert warehouse.report("credit_changes") == {
        "files_processed": 2,
        "files_rejected": 1,
        "entries_added": 1,
        "entries_deleted": 1,
    }
    assert rows(warehouse.read("rejected_credit_files"), "file_id", "verdict") == [
        (3, "bad_entry")
    ]


@pytest.mark.parametrize(
    "job",
    [
        plans.apply_calendar_changes,
        plans.apply_credit_changes,
        plans.upsert_sheet_absences,
    ],
    ids=lambda job: job.__name__,
)
def test_dry_run_matches_real_run_and_rerun_is_idempotent(spark, awkward, out, job):
    dry_run_rows = rows(job(spark, awkward, out, dry_run=True))
    assert not Path(out).exists()
    assert rows(job(spark, awkward, out)) == dry_run_rows
    assert rows(job(spark, awkward, out)) == dry_run_rows


def test_sheet_upsert_keeps_tombstones_and_records_all_errors(spark, tables, out):
    data_dir = tables(
        absences=[{"deleted_at": NOON}],
        sheet_rows=[
            absence_row(FRI, "Ada", MON, "Other"),
            absence_row(MON, "Bo", MON, "Other"),
            absence_row(FRI, "Gone", "31/6/2025", "other"),
        ],
    )
    active_df = plans.upsert_sheet_absences(spark, data_dir, out, week=FRI)
    assert rows(active_df) == [(FRI, "Ada", MON, "Other", "weekly_overrides")]
    warehouse = Warehouse(spark, out)
    assert rows(warehouse.read("absences"), "deleted_at") == [(None,), (NOON,)]
    assert rows(warehouse.read("skipped_absence_rows"), "errors") == [
        ("member,date,type",)
    ]


def test_reseeding_appends_files_and_replay_keeps_last_row_per_key(spark, tables, out):
    absence_types = ("Holiday", "Other", "bad", "Half Day")
    data_dir = tables(
        sheet_rows=[absence_row(MON, "Ada", MON, kind) for kind in absence_types]
    )
    for _ in range(2):
        events_df = plans.seed_absence_log(spark, data_dir, out)
    assert rows(events_df, "row_no", "entry_no") == [(9, 1), (10, 2), (12, 3)]
    assert (
        Warehouse(spark, out)
        .read("calendar_queue")
        .select("file_name")
        .distinct()
        .count()
        == 2
    )
    applied_df = plans.apply_calendar_changes(spark, data_dir, out)
    assert rows(applied_df) == [("Ada", MON, FRI, False, "Half Day", "calendar")]
