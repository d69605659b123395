"""Tests that the Bloom filter replacing a semi join has no false negatives and few false positives."""

from __future__ import annotations

import pytest

from tallyworks.operators.membership import bloom_might_contain


@pytest.fixture
def files(spark):
    return spark.range(300_000).selectExpr(
        "id", "nullif(string(id % 3), '0') AS source"
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(1 << 20, 270), (60_000, 8_000), (1, None)]
)
def test_no_false_negatives_at_any_filter_size(files, max_bytes, most_others):
    matched_df = files.filter(
        bloom_might_contain(files.filter("id % 10 = 0"), files.columns, max_bytes)
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == 30_000
    assert most_others is None or false_positives <= most_others


def test_empty_key_set_matches_no_rows(files):
    assert files.filter(bloom_might_contain(files.limit(0), ["id"])).isEmpty()
