"""Reports over the stored invoices. All rows are counted, regardless of the assigned member."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import aging, summaries
from tallyworks.plans import defaults
from tallyworks.schemas import METADATA_COLUMNS
from tallyworks.sources.warehouse import Warehouse


def _invoices(
    spark: SparkSession, data_dir: str, extraction_date: date | None = None
) -> DataFrame:
    df = Warehouse(spark, data_dir).read("invoices").drop(*METADATA_COLUMNS["invoices"])
    return (
        df.filter(F.col("extraction_date") == extraction_date)
        if extraction_date
        else df
    )


def latest_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices in the latest extraction."""
    return summaries.latest_extraction(_invoices(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and amounts by member, entry date and work type."""
    return summaries.summarize(_invoices(spark, data_dir), "entry_date", "team_member")


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and amounts by member and extraction, with countries served."""
    invoices = _invoices(spark, data_dir)
    return summaries.summarize(invoices, "team_member", countries_served="country")


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and amounts by country and extraction, with active members."""
    return summaries.summarize(
        _invoices(spark, data_dir), "country", members_active="team_member"
    )


def doc_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and amounts by document type and extraction."""
    return summaries.summarize(_invoices(spark, data_dir), "document_type")


def system_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and amounts by ERP system and extraction, with active members."""
    invoices = _invoices(spark, data_dir)
    return summaries.summarize(invoices, "source_system", members_active="team_member")


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register temp views for ``invoices`` and its six standard summaries (as ``v_<name>``)."""
    _invoices(spark, data_dir).createOrReplaceTempView("invoices")
    for query in (
        latest_extraction,
        daily_summary,
        weekly_summary,
        country_summary,
        doc_type_summary,
        system_summary,
    ):
        query(spark, data_dir).createOrReplaceTempView(f"v_{query.__name__}")


def kpi_overview(
    spark: SparkSession, data_dir: str, extraction_date: date = defaults.EXTRACTION_DATE
) -> DataFrame:
    """Return one extraction's volume, active members, working days and daily average."""
    return summaries.compute_headline_metrics(
        _invoices(spark, data_dir, extraction_date)
    )


def member_daily_performance(
    spark: SparkSession, data_dir: str, extraction_date: date = defaults.EXTRACTION_DATE
) -> DataFrame:
    """Count each member's invoices per day within one extraction."""
    group_keys = ["team_member", "entry_date"]
    return summaries.ordered_counts(
        _invoices(spark, data_dir, extraction_date), group_keys, order=group_keys
    )


def member_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's invoices per extraction, sorted for plotting on the trend page."""
    group_keys = [*summaries.PERIOD_COLUMNS, "team_member"]
    sort_keys = ["extraction_date", "team_member"]
    return summaries.ordered_counts(_invoices(spark, data_dir), group_keys, sort_keys)


def country_breakdown(
    spark: SparkSession, data_dir: str, extraction_date: date = defaults.EXTRACTION_DATE
) -> DataFrame:
    """Rank the countries in one extraction by invoice count."""
    return summaries.compute_breakdown(
        _invoices(spark, data_dir, extraction_date), "country"
    )


def doc_type_breakdown(
    spark: SparkSession, data_dir: str, extraction_date: date = defaults.EXTRACTION_DATE
) -> DataFrame:
    """Rank the document types in one extraction by invoice count."""
    return summaries.compute_breakdown(
        _invoices(spark, data_dir, extraction_date), "document_type"
    )


def trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored extraction with its volume and value, oldest first."""
    return summaries.compute_trend(_invoices(spark, data_dir))


def all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored periods for the week selector, newest first.

    Uses the import ledger if it exists, since it also records imports that wrote no rows.
    """
    warehouse = Warehouse(spark, data_dir)
    source_table = "import_ledger" if warehouse.has("import_ledger") else "invoices"
    return summaries.list_periods(warehouse.read(source_table))


def approx_supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct suppliers and documents per country and month, counting overlaps once."""
    return summaries.estimate_distinct(_invoices(spark, data_dir))


def invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise document age at entry by month, company and work type, to find bottlenecks.

    Documents are deduplicated across extractions.
    """
    return aging.summarize_ages(aging.compute_document_ages(_invoices(spark, data_dir)))
