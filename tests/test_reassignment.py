"""Tests for ordered reassignment rules, applied in one or multiple blocks."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tallyworks import plans
from tallyworks.operators import reassignment, sheets
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import lookup, rows
from tests.support.tables import EXTRACTION_DATE, FRI, read_table, reassignment_rule_row

ENVOY_FIELDS = {"is_csv": 2}
NEXT_WEEK_FIELDS = ENVOY_FIELDS | {
    "week_start": EXTRACTION_DATE,
    "extraction_date": EXTRACTION_DATE + timedelta(days=7),
}


def test_reassignment_is_idempotent_and_reverts_deleted_rules(spark, tables, out):
    data = tables(
        invoices=[ENVOY_FIELDS] * 3,
        sheet_rows=[
            reassignment_rule_row("Bo", "Ada", 1),
            reassignment_rule_row("Nobody", days="Sun"),
        ],
    )
    first_run = rows(plans.reassign_invoices(spark, data, out))
    assert rows(plans.reassign_invoices(spark, data, out)) == first_run
    warehouse = Warehouse(spark, out)
    metrics = warehouse.report("reassignment")
    assert metrics == {"rules_applied": 1, "rules_skipped": 1, "rows_updated": 1}
    assert lookup(warehouse.read("skipped_rules"), "row_no", "errors") == {
        10: "to_member,days"
    }
    without_rules = plans.reassign_invoices(spark, tables(), out)
    assert rows(without_rules) == [(n, "Ada", None, None) for n in (1, 2, 3)]


def test_reassigning_one_week_leaves_other_weeks_unchanged(spark, tables, out):
    rule_rows = [
        reassignment_rule_row("Bo"),
        reassignment_rule_row("Cy", week=EXTRACTION_DATE),
        reassignment_rule_row("Nobody"),
    ]
    data = tables(invoices=[ENVOY_FIELDS, NEXT_WEEK_FIELDS], sheet_rows=rule_rows)
    for week, expected_owners in (
        (FRI, {1: "Bo", 2: "Ada"}),
        (EXTRACTION_DATE, {1: "Bo", 2: "Cy"}),
    ):
        result = plans.reassign_invoices(spark, data, out, week=week)
        assert lookup(result, "invoice_id", "team_member") == expected_owners
        assert rows(Warehouse(spark, out).read("skipped_rules"), "row_no") == [(11,)]


def test_dry_run_writes_no_output(spark, tables, out):
    data = tables(invoices=[ENVOY_FIELDS], sheet_rows=[reassignment_rule_row("Bo")])
    assert rows(plans.reassign_invoices(spark, data, out, dry_run=True)) == [
        (1, "Bo", "Ada", 9)
    ]
    assert not Path(out).exists()
