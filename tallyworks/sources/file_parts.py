"""Split large text files into *parts* that can be read in parallel.

A part is a row with a ``file`` key, a ``start`` sort key and its bytes in ``part``. Parts end at a
separator, which may fall inside a record. Each format's reader finds the record boundaries and
moves any leading fragment to its *owner*: the part in which that record starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.rowwise import map_rows
from tallyworks.session import materialize

PART_BYTES = 8 << 20
PART_KEY = ["file", "start"]


def get_file_key_ddl(parts: DataFrame) -> str:
    """Return the DDL for the ``file`` key column, whose type is chosen by the caller."""
    return f"file {dict(parts.dtypes)['file']}"


def cut(
    content: bytes, separator: bytes, part_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Split an in-memory file into parts, yielding each part's start offset and content."""
    start = 0
    while start < len(content):
        end = content.find(separator, start + part_bytes - 1) + 1 or len(content)
        yield start, content[start:end]
        start = end


def from_lines(lines: DataFrame, separator: bytes) -> DataFrame:
    """Build parts from a text scan's ``file``, ``split`` (byte offset) and ``line`` columns.

    Runs without a shuffle. The separator is appended to every line, even a last line that had none.
    """
    part_bytes = PART_BYTES

    def build_parts(rows: Iterator[Any]) -> Iterator[tuple]:
        for (file, start), split_rows in groupby(
            rows, lambda row: (row.file, row.split)
        ):
            buffer = bytearray()
            for row in split_rows:
                if len(buffer) >= part_bytes:
                    yield file, start, bytes(buffer)
                    # Adding 1 is safe: start is only a sort key, and a split never has more
                    # parts than bytes.
                    start, buffer = start + 1, bytearray()
                buffer += row.line + separator
            yield file, start, bytes(buffer)

    return map_rows(
        lines, build_parts, f"{get_file_key_ddl(lines)}, start bigint, part binary"
    )


def align_to_record_boundaries(
    owners: DataFrame, continuations: DataFrame, fragment: Column
) -> DataFrame:
    """Align each owner's ``text`` to whole records: drop its first ``continued`` characters and
    append the ``fragment`` of every continuation whose ``owner`` matches its ``start``.
    """
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("start", fragment.alias("text")))
    )
    suffixes = materialize(
        continuations.groupBy("file", "owner")
        .agg(F.array_join(sorted_fragments["text"], "").alias("ending"))
        .withColumnRenamed("owner", "start")
    )
    aligned_text = F.expr("concat(substr(text, continued + 1), ifnull(ending, ''))")
    return (
        join_lookup(owners, suffixes, PART_KEY, "left")
        .withColumn("text", aligned_text)
        .drop("ending")
    )
