"""Join a large, possibly skewed table to a lookup table with one row per key.

Rosters, logins and rules are small for one office but grow with the data, so they are broadcast
only after a size check. Above the threshold, and for tables that grow with the fact data, both
sides are shuffled and adaptive query execution (AQE) splits any skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20

_SLOT_BYTES = 8


def once_per_frame[T](derive: Callable[[DataFrame], T]) -> Callable[[DataFrame], T]:
    """Memoize ``derive`` per DataFrame instance for as long as that instance is referenced."""
    cache: WeakKeyDictionary[DataFrame, T] = WeakKeyDictionary()

    @wraps(derive)
    def wrapper(frame: DataFrame) -> T:
        return (
            cache[frame] if frame in cache else cache.setdefault(frame, derive(frame))
        )

    return wrapper


def join_lookup(
    frame: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it fits within ``BROADCAST_BYTES``.

    Supports inner, left, semi and anti joins. The table should be cheap to compute, as its size
    is measured unless the caller passes an upper bound in bytes as ``size``.
    """
    if (size_in_bytes(table) if size is None else size) <= BROADCAST_BYTES:
        return frame.join(F.broadcast(table), list(keys), how)
    # Without the hint, Spark might still broadcast the table based on its compressed size.
    return join_large(frame, table.hint("merge"), keys, how)


def join_large(
    frame: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size. Its rows are replicated only for skewed partitions."""
    # AQE can split a skewed join only if both sides were shuffled specifically for it. A dedicated
    # join key ensures that, even if the table is already partitioned by these columns.
    join_key = F.struct(*keys)
    lookup = table.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    joined = frame.withColumn("_key", join_key).join(lookup, "_key", how)
    return joined.select(*keys, *joined.drop("_key", *keys).columns)


def flag_known(frame: DataFrame, column: str, known: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` for whether ``column`` is in the first (key) column of ``known``."""
    keyed = frame.withColumn("_value", F.col(column))
    joined = join_lookup(keyed, _build_known_lookup(known), ["_value"], "left")
    return joined.withColumn(flag, F.expr("_is_known <=> true")).drop(
        "_value", "_is_known"
    )


def measure_known(known: DataFrame) -> None:
    """Precompute the lookup size for ``flag_known`` so the check can overlap with other work."""
    size_in_bytes(_build_known_lookup(known))


@once_per_frame
def _build_known_lookup(known: DataFrame) -> DataFrame:
    # Fixed column names let checks on different columns reuse one size estimate and one broadcast.
    return known.selectExpr(f"{known.columns[0]} AS _value", "true AS _is_known")


def total_bytes(table: DataFrame, *columns: str) -> Column:
    """Build an aggregate that estimates the uncompressed size of ``columns`` (default: all)."""
    fields = ", ".join(columns) or "*"
    slot_count = len(columns or table.columns) + 1
    row_bytes = f"octet_length(string(struct({fields}))) + {_SLOT_BYTES * slot_count}"
    return F.expr(f"ifnull(sum({row_bytes}), 0)")


@once_per_frame
def size_in_bytes(table: DataFrame) -> int:
    """Estimate a table's uncompressed size in bytes."""
    return table.agg(total_bytes(table)).collect()[0][0]
