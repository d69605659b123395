"""Tests for generic DataFrame transformations and data skew handling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyworks.operators import frames, lookups, paging
from tallyworks.operators.rowwise import fold_groups
from tests.support.checks import (
    NO_COALESCE_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    get_physical_plan,
    rows,
    settings,
)


def test_assigns_row_numbers_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS n", "string(id % 2) AS parity")
    with settings(spark, NO_COALESCE_CONF):
        global_df = frames.number_rows(df, [F.desc("n")])
        grouped_df = frames.number_rows(df, ["n"], within=["parity"])
        assert global_df.rdd.getNumPartitions() > 1
        assert rows(global_df, "n", "sort_no") == [(n, 1000 - n) for n in range(1000)]
        assert rows(grouped_df, "n", "sort_no") == [
            (n, n // 2 + 1) for n in range(1000)
        ]


def test_deduplicates_by_key_treating_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(None, 2, "b"), (None, 1, None), ("k", 3, "c")], ["key", "n", "v"]
    )
    assert rows(frames.keep_first(df, ["key"], "n")) == [(None, 1, None), ("k", 3, "c")]
    assert rows(frames.keep_last(df, ["key"], "n")) == [(None, 2, "b"), ("k", 3, "c")]


def test_fold_groups_preserves_order_across_arrow_batches(spark):
    def collect_values(group):
        yield (str([row.n for row in group]),)

    df = spark.range(20).selectExpr(
        "id % 2 AS key", "nullif(9007199254741011 - id, 9007199254741011) n"
    )
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": "3"}):
        actual = rows(fold_groups(df, ["key"], ["n"], collect_values, "numbers string"))
    even, odd = (list(range(2**53 + start, 2**53 + 19, 2)) for start in (0, 1))
    assert actual == [(str(even),), (str([None, *odd]),)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_when_small_and_splits_skew_when_large(
    spark, monkeypatch, how
):
    facts_df = spark.range(800, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, nullif(id, 7)) key", "id"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS value")
    expected = rows(facts_df.join(lookup_df, "key", how))
    broadcast_df = lookups.join_lookup(facts_df, lookup_df, ["key"], how)
    assert rows(broadcast_df) == expected and "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    )

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1000)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        shuffled_df = lookups.join_lookup(
            facts_df, lookup_df.repartition("key"), ["key"], how
        )
        assert rows(shuffled_df) == expected and "Broadcast" not in get_physical_plan(
            shuffled_df
        )
        assert "Generate" not in get_physical_plan(
            shuffled_df
        ), "no row of the table is copied"
        rows_with_task = shuffled_df.withColumn(
            "task", F.spark_partition_id()
        ).collect()
        assert (
            max(Counter(row.task for row in rows_with_task).values())
            < len(expected) / 2
        )


def test_large_lookup_is_not_broadcast_despite_small_compressed_size(spark, tmp_path):
    spark.range(700, numPartitions=1).selectExpr(
        "id", "repeat('x', 100000) AS text"
    ).write.parquet(str(tmp_path / "table"))
    assert sum(file.stat().st_size for file in (tmp_path / "table").iterdir()) < 1 << 20
    lookup_df = spark.read.parquet(str(tmp_path / "table"))
    assert "Broadcast" not in get_physical_plan(
        lookups.join_lookup(spark.range(10**9), lookup_df, ["id"])
    )


def test_deep_pagination_uses_distributed_row_numbering(spark):
    with settings(spark, NO_COALESCE_CONF):
        page_df = paging.get_page(
            spark.range(30_001), [F.desc("id")], page=10_000, size=3
        )
    assert rows(page_df) == [(n, 30_001 - n, 30_001) for n in (1, 2, 3)]
    assert "TakeOrderedAndProject" not in get_physical_plan(page_df)
