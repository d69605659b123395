"""Read-only scans for text that must not be released."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import hygiene
from tallyworks.plans import defaults
from tallyworks.schemas import INPUT_TABLES
from tallyworks.sources import workbooks
from tallyworks.sources.warehouse import Warehouse

STORED_TABLES = (
    "invoices",
    "absences",
    "credit_overrides",
    "open_emails",
    "email_actions",
)


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return {
        name: warehouse.read(name).selectExpr(*INPUT_TABLES[name])
        for name in STORED_TABLES
    }


def text_hygiene_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored values containing corrupted characters, addresses, GUIDs or external links."""
    return hygiene.count_findings(_read_stored_tables(spark, data_dir))


def denylist_scan(
    spark: SparkSession,
    data_dir: str,
    tokens: Sequence[str] = defaults.DENIED_TOKENS,
    fragments: Sequence[str] = defaults.DENIED_FRAGMENTS,
) -> DataFrame:
    """Count stored values containing denylisted terms, identifying each term only by its number."""
    return hygiene.count_denylist_matches(
        _read_stored_tables(spark, data_dir), tokens, fragments
    )


def file_hygiene_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan raw files for invalid encoding or JSON, unreadable workbooks and text hygiene issues."""
    raw_files = Warehouse(spark, data_dir).read("raw_files")
    return hygiene.get_file_findings(
        raw_files, workbooks.scan(raw_files, workbooks.all_sheets)
    )
