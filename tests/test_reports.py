"""Tests for invoice report parameters, sort order and exports, and for data mart publishing."""

from __future__ import annotations

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyworks import plans
from tallyworks.errors import NoInputError
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import (
    count_scanned_rows,
    rows,
    settings,
)
from tests.support.tables import EXTRACTION_DATE, FRI


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (plans.member_daily_performance, ["team_member", "entry_date"]),
        (plans.member_weekly_totals, ["extraction_date", "team_member"]),
        (plans.trend_weekly, ["extraction_date"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_are_sorted(spark, awkward, plan, order):
    result = plan(spark, awkward)
    actual_order = [tuple(row[column] for column in order) for row in result.collect()]
    assert actual_order == rows(result, *order)


def test_summary_views_are_queryable_with_sql(spark, small_sample):
    plans.register_views(spark, small_sample)
    totals_match = spark.sql(
        "SELECT sum(total) = (SELECT count(*) FROM invoices) FROM v_weekly_summary"
    )
    assert rows(totals_match) == [(True,)]


class TestPublication:
    def weeks(self, *weeks_ago: int) -> list[dict]:
        offsets = [timedelta(weeks=n) for n in weeks_ago]
        return [
            {"extraction_date": EXTRACTION_DATE - offset, "week_start": FRI - offset}
            for offset in offsets
        ]

    def chunks(self, spark, out) -> list[str]:
        return sorted(
            f.rpartition("=")[2] for f in Warehouse(spark, out).folders("member_cubes")
        )

    def test_removes_stale_partitions(self, spark, tables, out):
        plans.publish_marts(spark, tables(invoices=self.weeks(0, 1, 2, 3)), out)
        assert self.chunks(spark, out) == ["2025-06-06", "2025-06-13", "core"]
        plans.publish_marts(spark, tables(invoices=self.weeks(0, 1, 3)), out)
        assert self.chunks(spark, out) == ["2025-06-06", "core"]

    def test_writes_no_output_without_invoices(self, spark, tables, out):
        with pytest.raises(NoInputError):
            plans.publish_marts(spark, tables(), out)
        assert not Path(out).exists()


def test_publish_marts_scans_invoices_twice(spark, tables, monkeypatch):
    data = tables(invoices=[{}] * 10, credit_overrides=[{}])
    rows_read = count_scanned_rows(monkeypatch, spark, "invoices")
    plans.publish_marts(spark, data)
    assert rows_read.value == 2 * 10
