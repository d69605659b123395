"""General DataFrame transformations, designed so that a hot key never overloads a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.session import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ensure_parallelism(frame: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an input that is expensive to parse but has too few partitions for the cores.

    An input that already has enough partitions for the cluster is returned unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, partition_key)
        if 2 * frame.rdd.getNumPartitions() < cores
        else frame
    )


def with_computed(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Spark inlines a regular column into the higher-order functions and filters that use it, which
    repeats the computation. It cannot inline the output of a generator.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def keep_first(
    frame: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Null keys are equal."""
    return _keep_one(frame, keys, order_by, F.min_by)


def keep_last(
    frame: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Null keys are equal."""
    return _keep_one(frame, keys, order_by, F.max_by)


def _keep_one(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Use an aggregate instead of a window so that duplicates are combined before the shuffle.
    values = F.expr(f"struct({', '.join(c for c in frame.columns if c not in keys)})")
    deduplicated = frame.groupBy(*keys).agg(agg_func(values, order_by).alias("_kept"))
    return deduplicated.selectExpr(
        *[c if c in keys else f"_kept.{c}" for c in frame.columns]
    )


def global_window() -> WindowSpec:
    """Return a window over all rows. It runs in one task, so use it on small, bounded data only."""
    return Window.partitionBy(F.lit(0))


def top_rows(
    frame: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``sort_no``. Each task keeps only that many."""
    row_number = F.row_number().over(global_window().orderBy(*order_by))
    return (
        frame.orderBy(*order_by)
        .limit(limit)
        .withColumn("sort_no", row_number.cast("bigint"))
    )


def number_rows(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "sort_no",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers, globally or per group, without moving the rows to a single task.

    Rows are range-partitioned by a sort and numbered within each partition. Only the per-partition
    row counts are gathered, to compute the offsets that give the overall row numbers.
    """
    ordered = frame.orderBy(*within, *order_by).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    ordered = materialize(ordered).withColumn(
        "_partition", F.shiftright("_id", _ROW_BITS)
    )
    partition_keys = [*within, "_partition"]
    group_window = Window.partitionBy(*within) if within else global_window()
    cumulative_rows = F.sum("_rows").over(group_window.orderBy("_partition"))
    offsets = (
        ordered.groupBy(*partition_keys)
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(*partition_keys, (cumulative_rows - F.col("_last_id")).alias("_shift"))
    )
    row_number = F.col("_id") + F.col("_shift")
    # There is one offset per partition and group, so broadcasting is only safe without groups.
    offsets = offsets if within else F.broadcast(offsets)
    return ordered.join(offsets, partition_keys).select(
        *frame.columns, row_number.alias(name)
    )


def with_running_total(
    frame: DataFrame,
    value_column: str,
    name: str,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total of ``value_column`` per group, for groups of any size.

    A sort range-partitions the groups. Each partition is summed independently, and only the
    partition subtotals are gathered per group.
    """
    ordered = frame.orderBy(*within, *order_by).withColumn(
        "_partition", F.spark_partition_id()
    )
    ordered = materialize(ordered)
    partition_keys = [*within, "_partition"]
    cumulative_subtotal = F.sum("_total").over(
        Window.partitionBy(*within).orderBy("_partition")
    )
    subtotals = ordered.groupBy(*partition_keys).agg(
        F.sum(value_column).alias("_total")
    )
    offsets = subtotals.select(
        *partition_keys, (cumulative_subtotal - F.col("_total")).alias("_shift")
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_shift") + F.sum(value_column).over(window)
    return ordered.join(offsets, partition_keys).select(
        *frame.columns, running_total.alias(name)
    )


def for_each_period(frame: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join every row with every period, for reports that include members with no activity.

    ``periods`` must be keyed by dates, so that its size is bounded regardless of data volume. It is
    sent to the tasks as a single array, and ``frame`` is never broadcast.
    """
    periods_array = periods.agg(F.collect_list(F.struct("*"))).scalar()
    # The input is far smaller than the output, so repartition before exploding.
    num_partitions = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(num_partitions, frame.columns[0]).select(
        "*", F.inline(periods_array)
    )


def max_group_size(frame: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    sizes = frame.groupBy(*keys).agg(F.count("*").alias("size"))
    largest = sizes.orderBy(F.desc("size")).first()
    return largest["size"] if largest else 0


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed = [left.withColumn("_sign", F.lit(-1)), right.withColumn("_sign", F.lit(1))]
    count_diffs = (
        union_all(signed).groupBy(*left.columns).agg(F.sum("_sign").alias("_sign"))
    )
    return count_diffs.filter("_sign != 0").drop("_sign")
