"""``mapInArrow`` helpers for logic Spark cannot express natively: file formats and ordered rules.

Rows are streamed to Python in Arrow batches, so a task holds one batch in memory at a time rather
than a whole partition or group.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyworks

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tallyworks)

RowFunction = Callable[[Iterator[Any]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000


def map_rows(df: DataFrame, func: RowFunction, schema: str) -> DataFrame:
    """Pass each partition's rows, as named tuples, through a function that yields tuples."""
    column_names = df.columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        row_type = namedtuple("Row", column_names)
        return func(
            chain.from_iterable(
                map(row_type, *map(_values, b.columns)) for b in batches
            )
        )

    return _map_batches(df, map_partition, schema)


def flat_map(
    df: DataFrame, func: Callable[[Any], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row to zero or more output rows."""
    return map_rows(df, lambda rows: chain.from_iterable(map(func, rows)), schema)


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: RowFunction,
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``. Spark sorts them and may spill to disk."""

    def apply_to_groups(rows: Iterator[Any]) -> Iterator[tuple]:
        for _, group in groupby(rows, attrgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_groups,
        schema,
    )


def fold_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: RowFunction,
    schema: str,
) -> DataFrame:
    """Like ``fold_groups``, but pass each group as columnar chunks (named tuples of NumPy arrays).

    Only string and date columns may contain nulls, and key columns must be non-null.
    """
    column_names = df.columns

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Any]]:
        chunk_type = namedtuple("Stretch", column_names)
        for batch in batches:
            columns = chunk_type(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            key_columns = [getattr(columns, key) for key in keys]
            key_changed = np.logical_or.reduce(
                [values[1:] != values[:-1] for values in key_columns]
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            ):
                key = [values[start] for values in key_columns]
                yield key, chunk_type(*(values[start:end] for values in columns))

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(iter_chunks(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return _map_batches(sorted_df, apply_to_groups, schema)


def map_columns(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Pass each partition's Arrow batches through a function that yields lists of columns."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, output_schema)


def _map_batches(df: DataFrame, func: RowFunction, schema: str) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in batched(func(batches), _OUTPUT_BATCH_ROWS):
            yield list(zip(*chunk, strict=True))

    return map_columns(df, map_partition, schema)


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, with structs as tuples and null arrays as empty lists."""
    if pa.types.is_list(column.type):
        items = _values(column.values)
        return [items[start:end] for start, end in pairwise(_values(column.offsets))]
    if pa.types.is_struct(column.type):
        return list(zip(*map(_values, column.flatten()), strict=True))
    # Converting via NumPy is much faster, but would cast integer columns with nulls to float.
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
