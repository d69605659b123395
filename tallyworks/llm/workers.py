"""Helpers for running vectorized code on executors, over text slices that fit in worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyworks.llm.arrays import run_start_mask
from tallyworks.operators.rowwise import map_columns

SLICE_BYTES = 4 << 20


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for tasks to call.

    Each Python worker deserializes the object once and reuses it across tasks, caches included.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value():
        payload = broadcast.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]

    return get_value


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Flat-map record batches with ``func``, which yields output batches as lists of columns."""
    return map_columns(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but first slice each batch by the byte size of its ``text`` column."""

    def process_batch(batch):
        for batch_slice in slices(batch["text"]):
            yield from func(batch[batch_slice])

    return map_batches(df, process_batch, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Stream each group through ``func`` in its own task. ``group_col`` holds zero-based ids."""

    def split_by_group(batches):
        for batch in batches:
            group_ids = batch[group_col].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(group_ids)), len(batch)]
            ):
                yield int(group_ids[start]), batch[start:end]

    def process_partition(batches):
        for group_id, group in groupby(split_by_group(batches), itemgetter(0)):
            yield from func(group_id, map(itemgetter(1), group))

    partitioned_df = df.repartitionById(num_groups, group_col).sortWithinPartitions(
        group_col, *sort_cols
    )
    return map_columns(partitioned_df, process_partition, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str, text_col: str
) -> Column:
    """Apply ``func`` to slices of ``text_col`` as an Arrow UDF. Other columns stay in the JVM."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts):
        chunks = [
            pa.array(func(texts[batch_slice]), arrow_type)
            for batch_slice in slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(F.col(text_col).cast("string"))


def slices(texts: pa.Array) -> list[slice]:
    """Return slices of consecutive, unsplit texts that start in the same ``SLICE_BYTES`` range."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]
