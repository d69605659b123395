"""Helpers for streaming input tables and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyworks.errors import JobError
from tallyworks.schemas import INPUT_TABLES, to_ddl
from tallyworks.sources.warehouse import Transaction, Warehouse

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files using its declared schema.

    Raises ``JobError`` if the table was committed by a job: later commits may overwrite its rows,
    which an append-only stream cannot represent.
    """
    source = Warehouse(spark, data_dir)
    while source.inputs and not source.holds(table):
        source = source.inputs
    if source.holds(table):
        raise JobError(
            f"{table} was written by a job and cannot be streamed; run the batch job"
        )
    reader = build_file_stream_reader(
        spark, to_ddl(INPUT_TABLES[table]), files_per_batch
    )
    # A literal path must be a directory; a glob pattern also matches single-file tables.
    return reader.parquet(source.root / f"{{{table}}}.parquet")


def union_with_existing(
    warehouse: Warehouse, table: str, batch_df: DataFrame
) -> DataFrame:
    """Union a batch with the rows that previous batches wrote to ``table``, if any."""
    return (
        warehouse.read(table).unionByName(batch_df)
        if warehouse.holds(table)
        else batch_df
    )


def run_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    stage_batch: Callable[[Transaction, DataFrame], None],
    poll_seconds: int | None = None,
) -> None:
    """Run ``stage_batch`` on each micro-batch and commit its writes in a single transaction.

    The batch ID is committed with the tables, so a batch replayed after a restart is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.report(stream_name).get("batch_id") == batch_id:
            # A stateful stream must still evaluate the batch to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction() as tx:
            stage_batch(tx, batch_df)
            tx.report(stream_name, {"batch_id": batch_id})

    run_foreach_batch(stream_df, warehouse, stream_name, commit_batch, poll_seconds)


def run_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``batch_handler``; a restart may replay the last batch.

    Runs until all available input is processed, or until stopped if ``poll_seconds`` is set.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start(checkpointLocation=warehouse.root / f"streams/{stream_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
