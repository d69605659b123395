"""Incrementally update the mailbox tables and owner throughput as snapshots and actions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.mailbox_lists import LISTS
from tallyworks.operators import mailbox, snapshots
from tallyworks.operators.frames import union_all
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Transaction, Warehouse, get_affected_partitions
from tallyworks.streaming import runner

_OWNER_WEEK_KEY = ["owner_name", "week_start"]
_THROUGHPUT_SCHEMA = {
    "owner_name": "string",
    "week_start": "date",
    "action_count": "bigint",
    "emails_actioned": "bigint",
    "last_actioned_at": "timestamp_ntz",
}
_LIST_STATE_SCHEMA = {
    "list_name": "string",
    "file_name": "string",
    "row_count": "bigint",
    "latest_update": "timestamp_ntz",
}


def stream_sla_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sync the six mailbox tables to their latest valid snapshots and return a summary of each.

    A late-arriving invalid row rejects its file and restores the previous snapshot, so the parsed
    rows of all files are retained in ``arrived_snapshot_rows``, partitioned by list.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    stream_df = runner.read_table_stream(
        spark, data_dir, "snapshot_rows", files_per_batch
    )
    runner.run_transactional_stream(
        stream_df, warehouse, "stream_sla_snapshots", _stage_snapshots, poll_seconds
    )
    current_files = warehouse.report("streamed_snapshots")
    summary_dfs = [
        warehouse.read(mailbox_list.table).agg(
            F.lit(mailbox_list.name).alias("list_name"),
            F.lit(current_files[mailbox_list.name]).alias("file_name"),
            F.count("*").alias("row_count"),
            F.max("source_updated_at").alias("latest_update"),
        )
        for mailbox_list in LISTS
        if mailbox_list.name in current_files
    ]
    return union_all([warehouse.empty(_LIST_STATE_SCHEMA), *summary_dfs])


def _stage_snapshots(tx: Transaction, rows: DataFrame) -> None:
    """Overwrite each table whose current snapshot file has changed or received new rows."""
    parsed_df = materialize(snapshots.parse_all(rows)).filter("list_name IS NOT NULL")
    tx.append("arrived_snapshot_rows", parsed_df)
    batch_counts_df = materialize(snapshots.count_file_records(parsed_df))
    all_counts_df = runner.union_with_existing(
        tx.warehouse, "arrived_snapshot_tallies", batch_counts_df
    )
    tx.replace("arrived_snapshot_tallies", snapshots.merge_record_counts(all_counts_df))
    tx.replace("rejected_snapshots", snapshots.get_rejected_files(all_counts_df))

    previous_files = tx.warehouse.report("streamed_snapshots")
    current_files = snapshots.current_files(all_counts_df)
    updated_files_df = batch_counts_df.filter(
        F.col("file_name").isin(list(current_files.values()))
    )
    updated_lists = get_affected_partitions("arrived_snapshot_rows", updated_files_df)
    for mailbox_list in LISTS:
        if mailbox_list.name in updated_lists or previous_files.get(
            mailbox_list.name
        ) != current_files.get(mailbox_list.name):
            list_rows_df = tx.read("arrived_snapshot_rows", [mailbox_list.name])
            tx.replace(
                mailbox_list.table,
                snapshots.build_list_table(list_rows_df, mailbox_list, current_files),
            )
    tx.report("streamed_snapshots", current_files)


def stream_owner_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain weekly action and distinct email counts per owner in ``owner_throughput``.

    Previously counted emails are stored in ``actioned_emails``, partitioned by week. Each batch
    reads only the affected partitions, and no state is kept in memory between batches.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    actions = runner.read_table_stream(
        spark, data_dir, "email_actions", files_per_batch
    ).select(mailbox.owner(), mailbox.action_week(), "email_key", "actioned_at")
    runner.run_transactional_stream(
        actions, warehouse, "stream_owner_throughput", _stage_throughput, poll_seconds
    )
    if not warehouse.holds("owner_throughput"):
        return warehouse.empty(_THROUGHPUT_SCHEMA)
    return warehouse.read("owner_throughput")


def _stage_throughput(tx: Transaction, actions: DataFrame) -> None:
    """Merge a batch's actions and new emails into the metrics, overwriting only affected weeks."""
    warehouse = tx.warehouse
    dedup_keys = [*_OWNER_WEEK_KEY, "email_key"]
    email_stats_df = materialize(
        actions.groupBy(*dedup_keys).agg(
            F.count("*").alias("action_count"),
            F.max("actioned_at").alias("last_actioned_at"),
        )
    )
    new_emails_df = email_stats_df.select(*dedup_keys)
    existing_dfs = []
    affected_weeks = None
    if warehouse.holds("actioned_emails"):
        affected_weeks = get_affected_partitions("actioned_emails", email_stats_df)
        new_emails_df = new_emails_df.join(
            warehouse.read("actioned_emails", affected_weeks), dedup_keys, "left_anti"
        )
        new_emails_df = materialize(new_emails_df)
        existing_dfs = [warehouse.read("owner_throughput", affected_weeks)]
    tx.append("actioned_emails", new_emails_df)
    combined_df = union_all(
        [
            *existing_dfs,
            email_stats_df,
            new_emails_df.selectExpr("*", "1L AS emails_actioned"),
        ]
    )
    throughput_df = combined_df.groupBy(*_OWNER_WEEK_KEY).agg(
        F.sum("action_count").alias("action_count"),
        F.sum("emails_actioned").alias("emails_actioned"),
        F.max("last_actioned_at").alias("last_actioned_at"),
    )
    tx.replace("owner_throughput", throughput_df, affected_weeks)
