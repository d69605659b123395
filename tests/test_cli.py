"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

from tallyworks import cli
from tests.support.checks import rows
from tests.support.tables import MON


def test_prints_or_saves_result(spark, tables, out, capsys):
    data_dir = tables(invoices=[{"extraction_date": MON}])
    argv = ["kpi_overview", data_dir, "--extraction-date", str(MON)]
    assert cli.main(argv, spark) == 0
    assert "total_invoices" in capsys.readouterr().out
    assert cli.main([*argv, "--save", out], spark) == 0
    assert rows(spark.read.parquet(out), "total_invoices") == [(1,)]
