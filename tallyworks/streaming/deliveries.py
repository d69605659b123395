"""Incrementally update the invoice table and its ledger as ERP workbooks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.operators import ingest
from tallyworks.operators.frames import union_all
from tallyworks.plans.imports import landed
from tallyworks.plans.imports.deliveries import FILE_REGISTRY_TABLE, Delivery
from tallyworks.schemas import INPUT_TABLES
from tallyworks.sources import handed_in, landing
from tallyworks.sources.warehouse import Warehouse
from tallyworks.streaming import runner


def stream_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Ingest workbooks from a drop directory or the delivery tables and return the invoices.

    Each micro-batch is equivalent to one ``import_deliveries`` run, so the two jobs can alternate
    on the same warehouse. The stream contains only file metadata, so files already in the file
    registry are not read again, even when a batch is replayed.

    Spark discovers each path only once, so a workbook does not trigger a batch if it is overwritten
    in place or was still empty when discovered. It is picked up with the next batch of newer files
    or once the stream has drained the directory. Overwritten files are also picked up on restart.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)

    def ingest_files(files_df: DataFrame, only_if_pending: bool = False) -> None:
        Delivery(warehouse, drop_dir, ["erp_rows"], files_df).commit()
        current_exports = landed.get_current_exports(warehouse)
        if not only_if_pending or landed.has_pending_dates(warehouse, current_exports):
            landed.import_pending_dates(warehouse, current_exports, policy=policy)

    def list_files() -> DataFrame:
        return handed_in.from_folder(spark, drop_dir).select(handed_in.LISTING_COLUMNS)

    def filter_registered_files(files_df: DataFrame) -> DataFrame:
        return files_df.join(
            warehouse.read_own(FILE_REGISTRY_TABLE, landing.FILE_REGISTRY_SCHEMA),
            "file_id",
            "left_semi",
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if drop_dir:
            # Spark processes files oldest first, so no later batch will cover older files.
            listing_df = list_files()
            min_modified_at = batch_df.agg(F.min("modified_at")).scalar()
            older_files_df = listing_df.filter(F.col("modified_at") < min_modified_at)
            batch_df = union_all(
                [filter_registered_files(listing_df), older_files_df, batch_df]
            ).distinct()
        ingest_files(batch_df)

    if drop_dir and poll_seconds is not None and warehouse.holds(FILE_REGISTRY_TABLE):
        ingest_files(filter_registered_files(list_files()), only_if_pending=True)
    stream_df = _read_listing_stream(spark, data_dir, drop_dir, files_per_batch)
    runner.run_foreach_batch(
        stream_df, warehouse, "stream_deliveries", process_batch, poll_seconds
    )
    if drop_dir and poll_seconds is None and warehouse.holds(FILE_REGISTRY_TABLE):
        ingest_files(list_files(), only_if_pending=True)
    invoices_df = warehouse.read_own("invoices", INPUT_TABLES["invoices"])
    return ingest.as_loaded_rows(invoices_df).drop("row_id")


def _read_listing_stream(
    spark: SparkSession,
    data_dir: str,
    drop_dir: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    if drop_dir:
        reader = runner.build_file_stream_reader(
            spark, handed_in.BINARY_FILE_SCHEMA, files_per_batch
        )
        files_df = reader.format("binaryFile").load(drop_dir, recursiveFileLookup=True)
        return handed_in.select_file_metadata(files_df, drop_dir)
    tables = {
        name: runner.read_table_stream(spark, data_dir, name, files_per_batch)
        for name in handed_in.SOURCE_FILE_TABLES
    }
    return handed_in.from_tables(tables).select(handed_in.LISTING_COLUMNS)
