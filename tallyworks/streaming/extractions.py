"""Incrementally update the invoice table and its ledger as export rows arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.operators import exports, ingest
from tallyworks.operators.exports import FILE_KEYS
from tallyworks.operators.lookups import join_lookup
from tallyworks.plans.imports.steps import replace_extractions
from tallyworks.schemas import INPUT_TABLES
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Transaction, Warehouse, get_affected_partitions
from tallyworks.streaming import runner


def stream_extractions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Reload the extractions affected by new export rows and return the invoices.

    A late-arriving file can supersede another file, shift the window or contain a document's first
    occurrence, so an extraction is always rebuilt from all its rows. Rows are classified once, on
    arrival, and stored in ``arrived_team_rows``, partitioned by date.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    stream_df = runner.read_table_stream(spark, data_dir, "erp_rows", files_per_batch)
    runner.run_transactional_stream(
        stream_df,
        warehouse,
        "stream_extractions",
        partial(_stage, policy=policy),
        poll_seconds,
    )
    if not warehouse.holds("invoices"):
        return ingest.as_loaded_rows(warehouse.empty(INPUT_TABLES["invoices"]))
    return ingest.as_loaded_rows(warehouse.read("invoices"))


def _stage(tx: Transaction, rows: DataFrame, policy: UploadPolicy) -> None:
    warehouse = tx.warehouse
    listing_df = exports.list_files(rows).select(
        *FILE_KEYS, "extraction_date", "source_system"
    )
    candidate_files_df = materialize(listing_df).filter(exports.is_candidate())
    affected_dates = get_affected_partitions("invoices", candidate_files_df)
    if not affected_dates:
        return
    conformed_df = ingest.conform(join_lookup(rows, candidate_files_df, FILE_KEYS))
    team_members_df = warehouse.read("team_members")
    companies_df = warehouse.read("companies")
    tx.append(
        "arrived_team_rows",
        ingest.classify(conformed_df, team_members_df, companies_df, policy),
    )
    all_files_df = runner.union_with_existing(
        warehouse, "arrived_files", candidate_files_df
    )
    tx.replace("arrived_files", all_files_df.distinct())

    selected_files_df = materialize(
        exports.choose_files(
            all_files_df.filter(F.col("extraction_date").isin(affected_dates))
        )
    )
    classified_df = tx.read("arrived_team_rows", affected_dates).join(
        F.broadcast(selected_files_df), FILE_KEYS, "left_semi"
    )
    windows_df = materialize(ingest.compute_windows_from_rows(classified_df))
    replace_extractions(
        tx,
        affected_dates,
        ingest.load(classified_df, windows_df),
        windows_df,
        selected_files_df,
    )
