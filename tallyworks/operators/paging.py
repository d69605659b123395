"""Text search and pagination for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.frames import number_rows, top_rows

MAX_SHALLOW_PAGE_ROWS = 10_000


def search(df: DataFrame, columns: Sequence[str], query: str) -> DataFrame:
    """Return rows where any of ``columns`` contains ``query`` as a literal, ignoring case."""
    return df.filter(
        reduce(or_, [F.lower(column).contains(query.lower()) for column in columns])
    )


def get_page(
    df: DataFrame, order_by: Sequence[Column | str], page: int, size: int
) -> DataFrame:
    """Return one page (1-based), with each row's ``sort_no`` and the total ``hit_count``.

    Shallow pages merge the top N rows of each partition. For deep pages that would send too many
    rows to a single task, so a distributed sort is used instead.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size are counted from 1")
    end_row = page * size
    numbered = (
        top_rows(df, order_by, end_row)
        if end_row <= MAX_SHALLOW_PAGE_ROWS
        else number_rows(df, order_by)
    )
    page_rows = numbered.filter(F.col("sort_no").between(end_row - size + 1, end_row))
    return page_rows.withColumn("hit_count", df.agg(F.count("*")).scalar())
