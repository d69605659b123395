"""Aggregate counts and amounts over stored invoices, without applying the roster or credit transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import OTHER_COUNTRY, WORK_TYPES
from tallyworks.functions.numbers import rounded_ratio
from tallyworks.functions.text import default_if_empty
from tallyworks.operators.frames import number_rows

PERIOD_COLUMNS = ["extraction_date", "week_start", "week_end"]

# 2^14 hashes per sketch: exact up to that cardinality, with about 0.8 percent error above it.
_SKETCH_BITS = 14


def work_type_split() -> list[Column]:
    """Return aggregate expressions for the total row count and the count per work type."""
    type_counts = [
        F.count_if(F.col("is_csv") == i).alias(name)
        for i, name in enumerate(WORK_TYPES)
    ]
    return [F.count("*").alias("total"), *type_counts]


def _total_amount() -> Column:
    return F.sum("amount").alias("total_amount")


def summarize(invoices: DataFrame, *keys: str, **distinct_counts: str) -> DataFrame:
    """Aggregate work type counts, amount and any named distinct counts per period and ``keys``."""
    distinct_aggs = [
        F.count_distinct(column).alias(name) for name, column in distinct_counts.items()
    ]
    return invoices.groupBy(*PERIOD_COLUMNS, *keys).agg(
        *work_type_split(), _total_amount(), *distinct_aggs
    )


def ordered_counts(invoices: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return total and work type counts per ``keys``, sorted for display."""
    return invoices.groupBy(*keys).agg(*work_type_split()).orderBy(*order)


def summarize_ownership(invoices: DataFrame) -> DataFrame:
    """Aggregate each member's invoices per extraction and system, including the reassigned count."""
    return invoices.groupBy("extraction_date", "source_system", "team_member").agg(
        *work_type_split(),
        F.count("original_team_member").alias("reassigned"),
        _total_amount(),
    )


def list_periods(invoices: DataFrame) -> DataFrame:
    """List the stored extractions and the periods they cover, newest first."""
    return (
        invoices.select(*PERIOD_COLUMNS)
        .distinct()
        .orderBy(F.desc("extraction_date"), *PERIOD_COLUMNS[1:])
    )


def latest_extraction(invoices: DataFrame) -> DataFrame:
    """Return all rows with the latest extraction date."""
    latest_date = invoices.agg(F.max("extraction_date")).scalar()
    return invoices.filter(F.col("extraction_date") == latest_date)


def compute_headline_metrics(invoices: DataFrame) -> DataFrame:
    """Return one row with invoice counts, active members, working days and the daily average."""
    invoice_count = F.count("*")
    working_days = F.count_distinct("entry_date")
    return invoices.agg(
        invoice_count.alias("total_invoices"),
        F.count_distinct("team_member").alias("active_members"),
        working_days.alias("working_days"),
        rounded_ratio(invoice_count, working_days, places=1)
        .cast("double")
        .alias("daily_avg"),
        *[
            F.sum((F.col("is_csv") == code).cast("int")).alias(f"{name}_total")
            for code, name in enumerate(WORK_TYPES)
        ],
    )


def compute_breakdown(invoices: DataFrame, key: str) -> DataFrame:
    """Return the count and amount per value of ``key``, numbered by descending count."""
    totals = invoices.groupBy(key).agg(F.count("*").alias("total"), _total_amount())
    return number_rows(totals, [F.desc("total"), key])


def compute_trend(invoices: DataFrame) -> DataFrame:
    """Return the counts and amount per extraction, oldest first."""
    bounds = [F.min(bound).alias(bound) for bound in ("week_start", "week_end")]
    return (
        invoices.groupBy("extraction_date")
        .agg(*bounds, *work_type_split(), _total_amount())
        .orderBy("extraction_date")
    )


def estimate_distinct(invoices: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and documents per country and month, and per country overall.

    Theta sketches keep the smallest hashes seen, so an estimate depends only on the set of values,
    not on order or duplicates, and monthly sketches merge into the country total without a rescan.
    """

    def build_sketch(column: str, *scope_columns: str) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(*scope_columns, column))
        return F.theta_sketch_agg(hashed, _SKETCH_BITS)

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_column, _SKETCH_BITS))

    monthly_sketches = invoices.groupBy(
        default_if_empty("country", OTHER_COUNTRY).alias("country"),
        F.trunc("entry_date", "month").alias("entry_month"),
    ).agg(
        F.count("*").alias("row_count"),
        build_sketch("supplier_number").alias("suppliers"),
        build_sketch("document_number", "source_system").alias("documents"),
    )
    keys = ["country", "entry_month"]
    return monthly_sketches.groupingSets([keys, ["country"]], *keys).agg(
        F.sum("row_count").alias("row_count"),
        estimate_cardinality("suppliers").alias("approx_suppliers"),
        estimate_cardinality("documents").alias("approx_documents"),
    )
