"""Read-only queries for previewing import stages and auditing imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.operators import exports, import_audit, ingest
from tallyworks.plans import defaults
from tallyworks.plans.imports.batch import ImportBatch
from tallyworks.sources.warehouse import Warehouse


def missing_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source systems with no export for a date that other systems delivered, for follow-up."""
    return exports.find_missing_exports(ImportBatch(Warehouse(spark, data_dir)).chosen)


def conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the five systems' exports to one typed schema, cleaning IDs, dates and amounts."""
    return ImportBatch(Warehouse(spark, data_dir)).conformed.selectExpr(
        *ingest.CONFORMED_COLUMNS
    )


def classify_invoices(
    spark: SparkSession, data_dir: str, policy: UploadPolicy = DEFAULT_UPLOAD_POLICY
) -> DataFrame:
    """Enrich the team's rows with team member, country, work type and reversal flag."""
    batch = ImportBatch(Warehouse(spark, data_dir), policy=policy)
    return batch.classified.selectExpr(*ingest.CLASSIFIED_COLUMNS)


def import_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the date range that each extraction would be filtered to on import."""
    return ImportBatch(Warehouse(spark, data_dir)).windows


def import_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extraction's expected ledger row: date range, source systems and row counts."""
    return ImportBatch(Warehouse(spark, data_dir)).ledger


def unknown_users(
    spark: SparkSession, data_dir: str, min_rows: int = import_audit.BUSY_USER_ROWS
) -> DataFrame:
    """Find high-volume user IDs that match no team login, which may indicate a missing mapping."""
    batch = ImportBatch(Warehouse(spark, data_dir))
    activity = ingest.summarize_activity(batch.conformed)
    return import_audit.unknown_users(activity, batch.team_members, min_rows)


def unknown_doc_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document types in the team's rows that have no label."""
    batch = ImportBatch(Warehouse(spark, data_dir))
    team_activity = ingest.attribute_members(
        ingest.summarize_activity(batch.conformed), batch.team_members
    )
    return import_audit.find_unknown_document_types(team_activity)


def upload_rule_hits(
    spark: SparkSession,
    data_dir: str,
    policy: UploadPolicy = defaults.PROPOSED_UPLOAD_POLICY,
) -> DataFrame:
    """Count matches per bulk-upload rule to find unused or redundant rules before an import."""
    warehouse = Warehouse(spark, data_dir)
    team_rows = ImportBatch(warehouse).team_rows
    return import_audit.upload_rule_hits(team_rows, warehouse.read("companies"), policy)


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extraction's work types and reversals: overall, per member and per country."""
    return import_audit.batch_profile(
        ImportBatch(Warehouse(spark, data_dir)).classified
    )


def import_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's raw rows by outcome: loaded, or the stage at which they were dropped."""
    batch = ImportBatch(Warehouse(spark, data_dir), reused=True)
    return import_audit.count_row_outcomes(
        batch.files, batch.chosen, batch.conformed, batch.team_members
    )


def reconcile_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored invoices against what a fresh import would load, per extraction."""
    warehouse = Warehouse(spark, data_dir)
    return import_audit.reconcile(
        ImportBatch(warehouse).ledger, warehouse.read("invoices")
    )


def check_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored ledger against the stored invoices without reading any exports.

    ``status`` flags row count mismatches and stored extractions that have no ledger row.
    """
    warehouse = Warehouse(spark, data_dir)
    invoices = warehouse.read_or_empty("invoices")
    ledger = ingest.ledger_of_classified(invoices.limit(0))
    if warehouse.has("import_ledger"):
        ledger = warehouse.read("import_ledger")
    return import_audit.reconcile(
        ledger, invoices, F.sum("amount").alias("total_amount")
    )


def overlapping_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are double-counted in reports because extractions overlap."""
    return import_audit.find_overlapping_documents(
        Warehouse(spark, data_dir).read("invoices")
    )
