"""Shuffle large numbers of small records between logical partitions as rows of packed arrays.

Per-row overhead would be several times the size of a record, so records are batched into *packets*.
A column that is constant within a packet, such as the sender, stores its value only once.

Each logical partition, identified by ``place``, sends to at most ``fan_out`` others. With more
partitions than that, the shuffle takes multiple stages: records first go to an intermediate
partition in the id range containing their target, and are repacked for successively narrower
ranges. Each partition handles about as much data as it sent, and packet size does not depend on
the number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyworks.llm.arrays import (
    run_start_mask,
    from_bytes,
    counts_to_offsets,
    to_bytes,
)

FAN_OUT = 4096

_TARGETS_PER_TASK = 16


def group_by_target(df: DataFrame, num_targets: int) -> GroupedData:
    """Group rows by ``place``, spreading groups evenly across tasks, unlike hash partitioning."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets_per_task = min(max(num_targets // shuffle_partitions, 1), _TARGETS_PER_TASK)
    return df.repartitionById(-(-num_targets // targets_per_task), "place").groupBy(
        "place"
    )


@dataclass(frozen=True)
class Packets:
    """Packs and routes records that have a ``target`` partition and NumPy-typed ``fields``."""

    places: int
    fields: dict[str, type]
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if not 2 <= self.fan_out <= 1 << 16:
            raise ValueError("fan_out must be between 2 and 65536")

    @property
    def schema(self) -> str:
        """The DDL schema of a DataFrame of packets."""
        return ", ".join(["place int", *(f"{name} binary" for name in self._types)])

    def pack(self, sender: int, /, **records: np.ndarray | int) -> pa.Table:
        """Build a partition's outgoing packets. A scalar field value applies to all records."""
        return self._toward(self._spans[0], sender, records)

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets and group them by their records' target partition."""
        for range_size in self._spans[1:]:
            packets = group_by_target(packets, self.places).applyInArrow(
                self._relay(range_size), self.schema
            )
        return group_by_target(packets, self.places)

    def unpack(self, packets: pa.Table, name: str) -> np.ndarray:
        """Decode one field for all records in the packets. The first field is never collapsed."""
        values, stored_counts = self._stored(packets, name)
        first_field = next(iter(self.fields))
        if name == first_field:
            return values
        repeats = self._stored(packets, first_field)[1] // stored_counts
        return np.repeat(values, np.repeat(repeats, stored_counts))

    @property
    def _types(self) -> dict[str, type]:
        return {**self.fields, "target": np.int32}

    @property
    def _spans(self) -> list[int]:
        range_sizes = [1]
        while range_sizes[0] * self.fan_out < self.places:
            range_sizes.insert(0, range_sizes[0] * self.fan_out)
        return range_sizes

    def _stored(self, packets: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes(packets[name].combine_chunks())
        values = data.view(self._types[name])
        return values, np.diff(offsets) // values.itemsize

    def _relay(self, range_size: int) -> Callable[[pa.Table], pa.Table]:
        def repack(packets):
            records = {name: self.unpack(packets, name) for name in self._types}
            return self._toward(range_size, packets["place"][0].as_py(), records)

        return repack

    def _toward(self, range_size: int, sender: int, records: dict) -> pa.Table:
        """Build one packet for each partition range that contains a target."""
        range_ids = records["target"].astype(np.int32) // range_size
        # Casting to 16 bits lets NumPy use a linear-time radix sort.
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        bounds = np.append(np.flatnonzero(run_start_mask(range_ids[order])), len(order))
        range_starts = range_ids[order[bounds[:-1]]] * range_size
        columns = {
            "place": range_starts
            + sender % np.minimum(range_size, self.places - range_starts)
        }
        for name, dtype in self._types.items():
            values = np.broadcast_to(np.asarray(records[name], dtype), order.shape)[
                order
            ]
            packed = (
                from_bytes(values, bounds)
                if len(columns) == 1
                else _collapse_constant_segments(values, bounds)
            )
            columns[name] = packed.cast(pa.binary())
        return pa.table(columns)


def _collapse_constant_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the segments delimited by ``bounds``, storing a constant segment as a single value."""
    starts, sizes = bounds[:-1], np.diff(bounds)
    is_varying = np.minimum.reduceat(values, starts) != np.maximum.reduceat(
        values, starts
    )
    is_stored = np.repeat(is_varying, sizes)
    is_stored[starts] = True
    return from_bytes(
        values[is_stored], counts_to_offsets(np.where(is_varying, sizes, 1))
    )
