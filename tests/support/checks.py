"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.schemas import INPUT_TABLES
from tallyworks.sources.warehouse import Transaction, Warehouse

NO_COALESCE_CONF = {"adaptive.coalescePartitions.enabled": "false"}
# Lower the AQE thresholds so a partition of a few kilobytes counts as skewed.
LOW_SKEW_THRESHOLD_CONF = NO_COALESCE_CONF | {
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "adaptive.skewJoin.skewedPartitionFactor": "2",
    "adaptive.advisoryPartitionSizeInBytes": "100",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(v is not None, v) for v in r]
    )


def lookup(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Return a dict mapping ``key_col`` to ``value_col``, asserting that keys are unique."""
    pairs = rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=str)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    result = connection.execute(sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    expected = [(name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes]
    assert df.dtypes == expected, f"columns are {df.dtypes}, not {expected}"
    assert_same_rows(df.collect(), result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this shows the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings. Keys omit the 'spark.sql.' prefix."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(column_fn(df.text)).collect()]


def count_scanned_rows(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession, table: str
) -> Accumulator:
    """Patch ``Warehouse.read`` to count rows read from a table in all later steps and actions."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read

    def read_with_counter(warehouse: Warehouse, name: str, *args: object) -> DataFrame:
        df = original_read(warehouse, name, *args)
        is_source = name == table and (warehouse.holds(name) or not warehouse.inputs)
        return _with_row_counter(df, rows_read) if is_source else df

    monkeypatch.setattr(Warehouse, "read", read_with_counter)
    return rows_read


def count_transaction_rows_read(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession, table: str
) -> Accumulator:
    """Patch ``Transaction.read`` to count rows read from a table before transactions commit."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Transaction.read

    def read_with_counter(tx: Transaction, name: str, *args: object) -> DataFrame:
        df = original_read(tx, name, *args)
        return _with_row_counter(df, rows_read) if name == table else df

    monkeypatch.setattr(Transaction, "read", read_with_counter)
    return rows_read


def _with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def failing(*_: object, **__: object) -> None:
    """Raise ``OSError`` to simulate a failed step. The path in the message is fictitious."""
    raise OSError("disk full at /srv/desk/store")
