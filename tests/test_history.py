"""Tests for reclassifying historical invoices and computing invoice age at entry."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tallyworks import plans
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import rows
from tests.support.tables import (
    EXTRACTION_DATE,
    MON,
    ROSTER,
    THU,
    reassignment_rule_row,
)


def test_reclassification_logs_changes_and_rewrites_only_affected_partitions(
    spark, tables, out
):
    invoices = [
        {
            "user_id": "BO",
            "company_code": "K2",
            "supplier_number": "77",
            "document_type": "1H",
        },
        {"user_id": "BO", "original_team_member": "Cy", "country": ""},
        {
            "user_id": "GUEST",
            "document_type": "1H-CSV",
            "is_csv": 1,
            "amount": Decimal(1),
        },
        {"extraction_date": THU, "user_id": "ADA"},
    ]
    data_dir = tables(invoices=invoices)
    expected = [
        (1, "country", "North", "South"),
        (1, "document_type", "1H", "1H-CSV"),
        (1, "is_csv", "0", "1"),
        (1, "team_member", "Ada", "Bo"),
        (2, "country", "", "North"),
        (2, "original_team_member", "Cy", "Bo"),
        (3, "document_type", "1H-CSV", "1H"),
        (3, "is_csv", "1", "2"),
        (3, "is_reversal", "0", "1"),
    ]
    dry_run_df = plans.reclassify_history(spark, data_dir, out, dry_run=True)
    assert (
        rows(dry_run_df.drop("extraction_date")) == expected and not Path(out).exists()
    )

    plans.reload_extraction(spark, data_dir, out)
    old_versions = Warehouse(spark, out).partition_versions("invoices")
    assert rows(plans.reclassify_history(spark, data_dir, out)) == rows(dry_run_df)
    new_versions = Warehouse(spark, out).partition_versions("invoices")
    assert [day for day in new_versions if new_versions[day] != old_versions[day]] == [
        str(EXTRACTION_DATE)
    ]

    assert plans.reclassify_history(spark, data_dir, out).isEmpty()
    assert Warehouse(spark, out).partition_versions("invoices") == new_versions
    assert Warehouse(spark, out).read("reclassified_values").count() == len(expected)


def test_removing_rule_reverts_invoices_to_reclassified_owner(spark, tables, out):
    base_tables = {"invoices": [{"is_csv": 2, "document_type": "1H", "user_id": "BO"}]}
    data_dir = tables(
        **base_tables, sheet_rows=[reassignment_rule_row("Cy")], team_members=ROSTER
    )
    plans.reassign_invoices(spark, data_dir, out)
    changes_df = plans.reclassify_history(spark, data_dir, out)
    assert rows(changes_df, "field_name", "new_value") == [
        ("original_team_member", "Bo")
    ]
    assert rows(plans.reassign_invoices(spark, tables(**base_tables), out)) == [
        (1, "Bo", None, None)
    ]


def test_invoice_aging_deduplicates_documents(spark, tables):
    def make_invoice(age_days: int, **fields) -> dict:
        return {"document_date": MON - timedelta(days=age_days)} | fields

    duplicates = [
        make_invoice(90, extraction_date=THU),
        make_invoice(10),
        make_invoice(70),
    ]
    invoices = [invoice | {"document_number": "7"} for invoice in duplicates]
    invoices += [
        *map(make_invoice, (-3, 1, 1, 2, 2, 2, 3)),
        {},
        {"is_csv": -1, "company_code": None},
    ]
    assert rows(plans.invoice_aging(spark, tables(invoices=invoices))) == [
        (date(2025, 6, 1), None, None, 1, 1, None, None, None, None),
        (date(2025, 6, 1), "1000", "manual", 9, 1, Decimal("2.63"), 2, 10, 10),
    ]
