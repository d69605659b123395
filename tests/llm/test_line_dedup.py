"""Tests that line deduplication removes common lines and preserves all other content."""

from __future__ import annotations

import random

import pytest

from tallyworks.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    reference_line_dedup,
)
from tests.support.checks import assert_same_rows, rows, settings

# Use many small partitions and Arrow batches so that keys span both kinds of boundary.
SMALL_BATCH_CONF = {
    "adaptive.coalescePartitions.enabled": "false",
    "execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.mark.parametrize(("min_documents", "keep_first"), [(10, False), (2, True)])
def test_drop_common_lines_matches_reference(spark, min_documents, keep_first):
    rng = random.Random(min_documents)
    line_pool = (
        [f"Line {n}" for n in range(60)] + ["hot"] * 30 + ["", " ", "Über", "über"]
    )

    def generate_line() -> str:
        return rng.choice([str, str.upper, " {}\r".format])(rng.choice(line_pool))

    input_rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 15))))
        for n in range(120)
    ]
    input_rows += [*make_edge_case_rows(200), input_rows[0], (None, "hot\nLine 1")]
    docs_df = make_documents_df(spark, input_rows)
    with settings(spark, SMALL_BATCH_CONF):
        deduped_df = drop_common_lines(docs_df, min_documents, keep_first)
        actual = rows(deduped_df, "doc_id", "text", "keep_bitmap")
    assert deduped_df.columns == docs_df.columns
    expected = reference_line_dedup(input_rows, min_documents, keep_first)
    assert_same_rows(actual, [(*row, "mine") for row in expected])


def test_keep_bitmap_stores_only_run_boundaries(spark):
    long_text = "own\n" * 3 + "menu\n" * 30_000 + "mine\nMENU "
    bitmaps_df = build_keep_bitmaps(
        make_documents_df(spark, [(1, long_text), (2, "menu"), (3, "other")]), 2
    )
    assert rows(bitmaps_df, "document.doc_id", "keep_bitmap") == [
        (1, [3, 30_003, 30_004, 30_005]),
        (2, [0, 1]),
    ]
