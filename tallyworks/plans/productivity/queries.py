"""Productivity reports for the full roster, including former members and those with no activity."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import cubes, reassignment, transfers
from tallyworks.operators.frames import for_each_period, union_all
from tallyworks.plans import defaults
from tallyworks.plans.productivity.book import CreditAttribution
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Warehouse


def _load_credit_attribution(spark: SparkSession, data_dir: str) -> CreditAttribution:
    return CreditAttribution(Warehouse(spark, data_dir))


def member_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's invoices per slice and day, by country, type and quality."""
    attribution = _load_credit_attribution(spark, data_dir)
    worked_days = cubes.get_worked_days(attribution.earned, attribution.team_members)
    return cubes.build_zero_filled_cube(
        attribution.earned, attribution.team_members, worked_days
    )


def member_week_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's invoices per slice, by country, type and quality."""
    attribution = _load_credit_attribution(spark, data_dir)
    slices = attribution.earned.select(*cubes.SLICE_KEYS).distinct()
    return cubes.build_zero_filled_cube(
        attribution.earned, attribution.team_members, slices
    )


def member_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's available working days in each extraction's week."""
    attribution = _load_credit_attribution(spark, data_dir)
    member_weeks = attribution.with_working_days(
        for_each_period(attribution.team_members, attribution.extractions)
    )
    return member_weeks.select(
        "extraction_date", "team_member", "week_start", "absent_days", "working_days"
    )


def week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slices with their label, days worked and tier: 'core' (recent) or 'history'."""
    return _load_credit_attribution(spark, data_dir).week_index


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries and document types available in the dashboard's filters."""
    attribution = _load_credit_attribution(spark, data_dir)
    return cubes.filter_facets(attribution.earned, attribution.team_members)


def transfer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the active credit overrides in order and return the credit each one transferred."""
    transfers_df = _load_credit_attribution(spark, data_dir).moves
    return transfers_df.select(
        "override_id", "extraction_date", "moved_daily", "moved_weekly"
    )


def override_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrides that silently transferred less credit than requested, with the reason."""
    attribution = _load_credit_attribution(spark, data_dir)
    return transfers.find_shortfalls(
        attribution.overrides, attribution.moves, attribution.team_members
    )


def transferred_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and weekly cubes after all transfers. Weekly rows have a null entry date."""
    warehouse = Warehouse(spark, data_dir)
    invoice_counts = materialize(
        cubes.preaggregate_invoices(warehouse.read("invoices"))
    )
    return CreditAttribution.of_counts(warehouse, invoice_counts).cube()
